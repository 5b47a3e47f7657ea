"""Planning ahead: products to prepare for coming days, and the training table for revenue forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kedai.functions.weather import rain_bucket
from kedai.operators.weather import daily_weather
from kedai.plans.calendar import calendar_for_dates
from kedai.plans.forecast import FORECAST_DAILY_OUTLOOK_SQL, FORECAST_ROWS_SQL, daily_outlook, payload_rows
from kedai.plans.revenue import CURRENT_DAILY_SQL
from kedai.plans.sales import SALES_BASE_SQL, SalesModel
from kedai.plans.weather import DAILY_WEATHER_SQL_BODY
from kedai.sources.tables import read_table


def expected_quantities(lines: DataFrame, weather: DataFrame, outlook: DataFrame) -> DataFrame:
    """Expected quantity of each product on the days of ``outlook``, from past days with the same kind of rain.

    ``lines`` are sales lines with their ``qty`` text, ``weather`` the past daily summary. The mean is over all of the
    outlet's selling days of that kind, so days without the product count as 0.
    """
    digits = F.trim("qty")
    number = F.coalesce(F.when(digits.rlike(r"^[0-9]+\z"), digits.try_cast("bigint")), F.lit(0))
    days = lines.groupBy("kota", "tanggal", "produk").agg(F.sum(number).alias("qty"))
    rain = weather.where(F.col("total_hujan").isNotNull()).select(
        "kota", "tanggal", rain_bucket(F.col("total_hujan")).alias("kategori_hujan"))
    past = days.join(rain, ["kota", "tanggal"])
    kind = ["kota", "kategori_hujan"]
    seen = past.select(*kind, "tanggal").distinct().groupBy(*kind).agg(F.count(F.lit(1)).alias("hari_acuan"))
    sold = past.where(F.col("produk").isNotNull()).groupBy(*kind, "produk").agg(F.sum("qty").alias("qty"))
    return (outlook.select("kota", "tanggal", "kategori_hujan").join(sold.join(seen, kind), kind)
            .select("kota", "tanggal", "produk", "kategori_hujan", "hari_acuan",
                    (F.col("qty") / F.col("hari_acuan")).alias("perkiraan_qty")))


def product_demand_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected quantity of each product per outlet on coming days, by the newest forecast."""
    return expected_quantities(
        SalesModel.read(spark, data_dir).current_lines(extra=("qty",)),
        daily_weather(read_table(spark, data_dir, "cuaca_historis")), daily_outlook(read_table(spark, data_dir, "prakiraan_cuaca")))


def known_forecasts(payloads: DataFrame) -> DataFrame:
    """For each outlet and day, the afternoon summary of the last forecast fetched before that day began."""
    days = daily_weather(payload_rows(payloads), keys=("kota", "payload_id", "diambil_pada"))
    known = days.where(F.col("diambil_pada") < F.col("tanggal").cast("timestamp_ntz"))
    return known.groupBy("kota", "tanggal").agg(F.max_by(
        F.struct("diambil_pada", "avg_suhu", "total_hujan"), F.struct("diambil_pada", "payload_id")).alias("f")).select(
        "kota", "tanggal", F.col("f.diambil_pada").alias("prakiraan_pada"), "f.avg_suhu", "f.total_hujan")


def training_set(daily: DataFrame, payloads: DataFrame, daftar_libur: DataFrame) -> DataFrame:
    """Each outlet-day's revenue beside what was known before that day: forecast weather, past revenue and calendar."""
    past = lambda first, last: Window.partitionBy("kota").orderBy(F.unix_date("tanggal")).rangeBetween(first, last)
    revenue = daily.withColumns({
        "pendapatan_7_hari_lalu": F.max("total_pendapatan").over(past(-7, -7)),
        "rata_28_hari": F.sum("total_pendapatan").over(past(-28, -1)) / F.count("total_pendapatan").over(past(-28, -1))})
    calendar = calendar_for_dates(daily.select("tanggal").distinct(), daftar_libur).select("tanggal", "is_weekend", "is_libur")
    # One row per date, so its size is bounded by the span of days.
    return (revenue.join(known_forecasts(payloads), ["kota", "tanggal"], "left").join(F.broadcast(calendar), "tanggal", "left")
            .select("kota", "tanggal", "total_pendapatan", "prakiraan_pada", "avg_suhu", "total_hujan", "pendapatan_7_hari_lalu",
                    "rata_28_hari", "is_weekend", "is_libur"))


def revenue_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training table for revenue forecasts without anything that was only known later."""
    return training_set(SalesModel.read(spark, data_dir).current_daily(), read_table(spark, data_dir, "prakiraan_cuaca"),
                        read_table(spark, data_dir, "daftar_libur"))


# -- reference SQL (DuckDB) for tests ------------------------------------------------

PRODUCT_DEMAND_OUTLOOK_SQL = "WITH " + SALES_BASE_SQL + f""",
w AS ({DAILY_WEATHER_SQL_BODY}),
k AS (SELECT kota, tanggal, CASE WHEN total_hujan = 0 THEN 'Tidak Hujan' WHEN total_hujan <= 2 THEN 'Hujan Ringan'
              WHEN total_hujan <= 5 THEN 'Hujan Sedang' ELSE 'Hujan Lebat' END AS kategori_hujan
      FROM w WHERE total_hujan IS NOT NULL),
pl AS (SELECT cl.*, k.kategori_hujan, CASE WHEN regexp_full_match(trim(qty), '[0-9]+') THEN trim(qty)::bigint ELSE 0 END AS q
       FROM cl JOIN k USING (kota, tanggal)),
hr AS (SELECT kota, kategori_hujan, count(DISTINCT tanggal) AS hari_acuan FROM pl GROUP BY ALL),
sq AS (SELECT kota, kategori_hujan, produk, sum(q) AS q FROM pl WHERE produk IS NOT NULL GROUP BY ALL),
ol AS ({FORECAST_DAILY_OUTLOOK_SQL})
SELECT kota, ol.tanggal, produk, kategori_hujan, hari_acuan, q / hari_acuan AS perkiraan_qty
FROM ol JOIN sq USING (kota, kategori_hujan) JOIN hr USING (kota, kategori_hujan)
"""

REVENUE_TRAINING_SET_SQL = CURRENT_DAILY_SQL + ", " + FORECAST_ROWS_SQL + """,
pd AS (""" + DAILY_WEATHER_SQL_BODY.replace("SELECT kota,", "SELECT payload_id, diambil_pada, kota,").replace(
    "FROM cuaca_historis", "FROM fx").replace("GROUP BY kota,", "GROUP BY payload_id, diambil_pada, kota,") + """),
kf AS (SELECT kota, tanggal, arg_max_null((diambil_pada, avg_suhu, total_hujan), (diambil_pada, payload_id)) AS f
       FROM pd WHERE diambil_pada < tanggal GROUP BY ALL)
SELECT nd.kota, nd.tanggal, nd.total_pendapatan, f[1] AS prakiraan_pada, f[2] AS avg_suhu, f[3] AS total_hujan,
       (SELECT max(total_pendapatan) FROM nd p WHERE p.kota = nd.kota AND p.tanggal = nd.tanggal - 7) AS pendapatan_7_hari_lalu,
       (SELECT avg(total_pendapatan) FROM nd p WHERE p.kota = nd.kota AND p.tanggal BETWEEN nd.tanggal - 28 AND nd.tanggal - 1)
         AS rata_28_hari,
       isodow(nd.tanggal) >= 5 AS is_weekend,
       isodow(nd.tanggal) >= 5 OR nd.tanggal IN (SELECT tanggal FROM daftar_libur) AS is_libur
FROM nd LEFT JOIN kf ON kf.kota = nd.kota AND kf.tanggal = nd.tanggal
"""
