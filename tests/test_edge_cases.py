"""Edge cases on small hand-made rows: month choice across a year end, payload rejection reasons,
a revenue day with neither weather nor a calendar row."""

import datetime as dt

from kedai.plans.forecast import payload_rows, rejected_payloads
from kedai.plans.sales import SalesModel
from kedai.schemas import FORECAST_HOURLY


def test_latest_month_across_year_end(spark):
    # A made-up export whose lines straddle December 2023 and January 2024, plus junk dates.
    exports = spark.createDataFrame([(1, "K", "R1", "Receipt;Order Date;Total Amount", dt.datetime(2024, 2, 1))],
                                    "export_id bigint, kota string, kasir string, header string, "
                                    "diekspor_pada timestamp_ntz")
    cols = ("export_id", "baris", "outlet", "receipt", "order_date", "produk", "qty", "total_amount",
            "net_amount", "payment", "pelanggan", "varian", "catatan")
    raw = [(1, 1, "2023-12-31 22:00:00", "10.000"), (1, 2, "2024-01-02 10:00:00", "20.000"),
           (1, 3, "2024-01-02T11:00:00", "Rp 5.000"), (1, 4, "#N/A", "7.000"), (1, 5, None, "1.000")]
    schema = ", ".join(f"{c} {'bigint' if c in ('export_id', 'baris') else 'string'}" for c in cols)
    lines = spark.createDataFrame([(e, b, "K", str(b), d, "Kopi", "1", a, None, "Tunai", None, None, None)
                                   for e, b, d, a in raw], schema)
    model = SalesModel(lines, exports, materialize=False)
    assert [tuple(r) for r in model.months.collect()] == [(1, dt.date(2024, 1, 1))]
    daily = [tuple(r) for r in model.current_daily().collect()]
    assert daily == [("K", dt.date(2024, 1, 2), 20000)]


def test_payload_rejection_reasons(spark):
    # Made-up payloads: a valid one, one without hourly data, one with a short array.
    good = (["2024-01-05T14:00", "2024-01-05T15:00"], [29.5, 28.0], [33.0, 31.5], [70.0, 81.0], [2, 53],
            [6.0, 9.5], [0.0, 0.6], [60.0, None])
    short = (["2024-01-05T14:00", "2024-01-05T15:00"], [29.5], [33.0, 31.5], [70.0, 81.0], [2, 53],
             [6.0, 9.5], [0.0, 0.6], [60.0, 1.0])
    schema = f"payload_id bigint, kota string, diambil_pada timestamp_ntz, hourly {FORECAST_HOURLY.simpleString()}"
    t = dt.datetime(2024, 1, 5, 2)
    payloads = spark.createDataFrame([(1, "K", t, good), (2, "K", t, None), (3, "K", t, short)], schema)
    reasons = {r.payload_id: r.alasan for r in rejected_payloads(payloads).collect()}
    assert reasons == {2: "hourly_kosong", 3: "panjang_tidak_sama"}
    rows = payload_rows(payloads).orderBy("waktu").collect()
    assert [(r.payload_id, r.kondisi, r.cloudiness) for r in rows] == [(1, "Clouds", 60.0), (1, "Unknown", None)]


def test_options_null_labels_weekend_set_and_code_table(spark):
    from kedai.functions import rain_bucket, temperature_bucket
    from kedai.operators.weather import explode_hourly
    from kedai.plans.calendar import build_calendar, holidays_frame

    df = spark.createDataFrame([(None,), (0.0,)], "x double")
    got = [tuple(r) for r in df.select(rain_bucket(df.x, True), temperature_bucket(df.x, True)).collect()]
    assert got == [(None, None), ("Tidak Hujan", "Dingin")]
    cal = build_calendar(spark, holidays_frame(spark, []), "2024-01-05", "2024-01-07", weekend_days=(5, 6))
    assert [r.is_weekend for r in cal.orderBy("tanggal").collect()] == [False, True, True]
    # A made-up code table that also knows drizzle code 53.
    payload = spark.createDataFrame(
        [(1, (["2024-01-05T14:00"], [29.5], [33.0], [70.0], [53], [6.0], [0.6], [60.0]))],
        f"payload_id bigint, hourly {FORECAST_HOURLY.simpleString()}")
    row = explode_hourly(payload, ["payload_id"], codes={53: ("Drizzle", "Gerimis Sedang")}).first()
    assert (row.kondisi, row.deskripsi) == ("Drizzle", "Gerimis Sedang")
