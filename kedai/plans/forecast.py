"""Forecast payloads: flattening, loading into the hourly weather table, and forecast analytics.

A payload is one fetch for one outlet: parallel hourly arrays starting at 00:00 of the
fetch date and covering ``FORECAST_DAYS`` days. Loading a fetch replaces that outlet's
rows in the fetch's range. Ranges are whole days, so "time inside a range" is the same
as "date of the time is one of the range's days": every range test below is an
equi-join on (kota, day) rather than a range join, and the covered-day sets are small
(outlets x days).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kedai.functions.weather import rain_bucket, temperature_bucket
from kedai.operators.dedup import latest_per_key
from kedai.operators.loads import covered_days, replace_covered
from kedai.operators.weather import daily_weather, explode_hourly, hourly_columns, payload_problem
from kedai.plans.weather import DAILY_WEATHER_SQL_BODY, hourly_store, with_month
from kedai.schemas import FORECAST_BODY, FORECAST_DAYS, HOURLY_COLUMNS, WEATHER_CODES
from kedai.session import materialize, scratch_dir
from kedai.sources.files import write_csv
from kedai.sources.store import TableStore, distinct_values
from kedai.sources.tables import read_table

log = logging.getLogger(__name__)

EXPLODED_COLUMNS = ("payload_id", "diambil_pada", *HOURLY_COLUMNS)

# -- pure functions ------------------------------------------------------------------


def payload_rows(payloads: DataFrame) -> DataFrame:
    """Hourly rows of every valid payload, with ``payload_id``, ``diambil_pada`` and ``weather_code``."""
    rows = explode_hourly(payloads, ["payload_id", "kota", F.col("diambil_pada").cast("timestamp_ntz")
                                     .alias("diambil_pada")])
    return rows.select(*EXPLODED_COLUMNS, "weather_code")


def valid_payloads(payloads: DataFrame) -> DataFrame:
    return payloads.where(payload_problem(F.col("hourly")).isNull())


def rejected_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads that give no rows, with the reason (no hourly object, missing or uneven arrays)."""
    return (payloads.withColumn("alasan", payload_problem(F.col("hourly")))
            .where(F.col("alasan").isNotNull())
            .select("payload_id", "kota", "diambil_pada", "alasan"))


def fetch_ranges(payloads: DataFrame) -> DataFrame:
    """(kota, covered day) of every valid payload's range."""
    return covered_days(valid_payloads(payloads).select("kota", "diambil_pada"), ["kota"], "diambil_pada",
                        FORECAST_DAYS)


def range_end_instants(payloads: DataFrame) -> DataFrame:
    """(kota, 00:00 right after each valid payload's range) for the closed-range variant."""
    return (valid_payloads(payloads)
            .select("kota", F.date_add(F.to_date("diambil_pada"), FORECAST_DAYS).cast("timestamp_ntz").alias("_at"))
            .distinct())


def newest_forecast(payloads: DataFrame) -> DataFrame:
    """Per (kota, waktu) the hourly row of the latest fetch (diambil_pada, then payload_id), whole."""
    rows = payload_rows(payloads).drop("weather_code")
    return hourly_columns(latest_per_key(rows, ["kota", "waktu"], ["diambil_pada", "payload_id"]))


def forecast_ingest(hourly: DataFrame, payloads: DataFrame, inclusive_end: bool = False,
                    newest: DataFrame | None = None) -> DataFrame:
    """The hourly table after loading all payloads at once.

    New rows are those of :func:`newest_forecast`, which ``newest`` may hold already. Old rows are removed when a valid payload of the same outlet covers their time
    (``[00:00 of the fetch date, + FORECAST_DAYS days)``; with ``inclusive_end`` the final
    00:00 too). All other old rows stay exactly as stored.
    """
    instants = range_end_instants(payloads) if inclusive_end else None
    kept = replace_covered(hourly_columns(hourly), "waktu", ["kota"], fetch_ranges(payloads), instants)
    return kept.unionByName(newest_forecast(payloads) if newest is None else newest)


def _order(ts: str = "diambil_pada", pid: str = "payload_id"):
    return F.struct(F.col(ts).alias("t"), F.col(pid).alias("p"))


def forecast_replay(hourly: DataFrame, payloads: DataFrame) -> DataFrame:
    """The hourly table after applying valid payloads one at a time in fetch order, each
    deleting its outlet's range and then inserting its own rows.

    Computed in one pass: a payload row survives when no later payload of the same outlet
    covers its day; an old row survives when no payload covers it.
    """
    fetch_days = F.explode(F.sequence(F.to_date("diambil_pada"),
                                      F.date_add(F.to_date("diambil_pada"), FORECAST_DAYS - 1)))
    last_cover = (valid_payloads(payloads).select("kota", "diambil_pada", "payload_id", fetch_days.alias("_day"))
                  .groupBy("kota", "_day").agg(F.max(_order()).alias("_last")))
    covers = last_cover.select("kota", "_day")
    rows = payload_rows(payloads).withColumn("_day", F.to_date("waktu"))
    survivors = (rows.join(last_cover, ["kota", "_day"], "left")
                 .where(F.col("_last").isNull() | (F.col("_last") <= _order())))
    kept = replace_covered(hourly_columns(hourly), "waktu", ["kota"], covers)
    return kept.unionByName(hourly_columns(survivors))


# -- jobs ----------------------------------------------------------------------------


def forecast_payload_explode(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """One labelled row per hour of each valid payload; invalid payloads are quarantined."""
    payloads = read_table(spark, data_dir, "prakiraan_cuaca")
    store = TableStore(spark, store_root or scratch_dir(spark, "store"))
    store.write_audit("prakiraan_cuaca_ditolak", rejected_payloads(payloads))
    return payload_rows(payloads).drop("weather_code")


def weather_code_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours per forecast weather code with the labels the decoder gives them."""
    rows = payload_rows(read_table(spark, data_dir, "prakiraan_cuaca"))
    return (rows.groupBy("weather_code")
            .agg(F.first("kondisi").alias("kondisi"), F.first("deskripsi").alias("deskripsi"),
                 F.count(F.lit(1)).alias("jumlah_jam")))


def ingest_into_store(store: TableStore, payloads: DataFrame, inclusive_end: bool = False,
                      table: str = "cuaca_historis") -> dict[str, int]:
    """Load payloads into the store's hourly table, rewriting only the month partitions they touch.

    Validates before writing; the touched months are rebuilt from their current rows,
    staged, then published with a dynamic partition overwrite.
    """
    spark = store.spark
    rejected = rejected_payloads(payloads)
    store.write_audit(f"{table}_prakiraan_ditolak", rejected)
    newest = materialize(newest_forecast(payloads), "newest-forecast")
    # An hour without a readable time is stored too, in the partition of the null month.
    touched = fetch_ranges(payloads).select("_day").union(newest.select(F.to_date("waktu")))
    if inclusive_end:
        touched = touched.union(range_end_instants(payloads).select(F.to_date("_at").alias("_day")))
    months = distinct_values(touched.select(F.trunc("_day", "month")))
    if not months:
        counts = {"removed": 0, "inserted": 0, "payloads_rejected": rejected.count()}
        store.report(table, counts)
        return counts
    in_scope = store.read_partitions(table, "bulan", months).drop("bulan")
    before, inserted = in_scope.count(), newest.count()
    staged = store.replace_partitions(table, with_month(forecast_ingest(in_scope, payloads, inclusive_end, newest)),
                                      ["bulan"], months)
    counts = {"removed": before + inserted - store.staged_rows(table, staged), "inserted": inserted,
              "payloads_rejected": spark.read.parquet(store.path(f"{table}_prakiraan_ditolak")).count()}
    store.report(table, counts)
    return counts


def weather_forecast_ingest(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Daily weather job: load forecast payloads, replacing each outlet's forecast range."""
    store = hourly_store(spark, data_dir, store_root)
    ingest_into_store(store, read_table(spark, data_dir, "prakiraan_cuaca"))
    return store.read("cuaca_historis").select(*HOURLY_COLUMNS)


def weather_range_replace_inclusive(spark: SparkSession, data_dir: str, store_root: str | None = None
                                    ) -> DataFrame:
    """Forecast load whose delete range also covers 00:00 right after the last forecast day."""
    store = hourly_store(spark, data_dir, store_root)
    ingest_into_store(store, read_table(spark, data_dir, "prakiraan_cuaca"), inclusive_end=True)
    return store.read("cuaca_historis").select(*HOURLY_COLUMNS)


def forecast_load_replay(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Catch-up replay of forecast runs in fetch order; records the last applied payload so a
    restart resumes after it."""
    store = hourly_store(spark, data_dir, store_root)
    payloads = read_table(spark, data_dir, "prakiraan_cuaca")
    marker = store.last_marker("replay_cuaca_historis")
    if marker:
        at, pid = marker.split("|")
        t = F.lit(at).cast("timestamp_ntz")
        payloads = payloads.where((F.col("diambil_pada") > t) | ((F.col("diambil_pada") == t)
                                                                & (F.col("payload_id") > int(pid))))
    months = distinct_values(fetch_ranges(payloads).select("_day").union(payload_rows(payloads).select(F.to_date("waktu")))
                             .select(F.trunc("_day", "month")))
    in_scope = store.read_partitions("cuaca_historis", "bulan", months).select(*HOURLY_COLUMNS)
    store.replace_partitions("cuaca_historis", with_month(forecast_replay(in_scope, payloads)), ["bulan"], months)
    last = valid_payloads(payloads).select(F.max(_order()).alias("x")).first()["x"]
    if last is not None:
        store.mark("replay_cuaca_historis", f"{last['t'].isoformat(sep=' ')}|{last['p']}")
    return store.read("cuaca_historis").select(*HOURLY_COLUMNS)


def snapshot_upsert(snapshot: DataFrame, payloads: DataFrame) -> DataFrame:
    """Merge decoded forecast hours into a snapshot by (kota, waktu), nothing deleted by range.

    Per key the batch row of the latest fetch wins whole; keys only in the snapshot keep
    the snapshot's last row in stored order (file, then row position); snapshot rows
    without a time stay unchanged. Forecast hours without a time have no key and are left out.
    """
    stored = snapshot.select(*HOURLY_COLUMNS, F.col("_metadata.file_path").alias("_f"),
                             F.col("_metadata.row_index").alias("_i"))
    batch = payload_rows(payloads).where(F.col("waktu").isNotNull())
    undated = stored.where(F.col("waktu").isNull()).select(*HOURLY_COLUMNS)
    ranked = stored.where(F.col("waktu").isNotNull()).select(
        *HOURLY_COLUMNS,
        F.struct(F.lit(0).alias("src"), F.lit(None).cast("timestamp_ntz").alias("t"),
                 F.lit(None).cast("bigint").alias("p"), F.col("_f").alias("f"), F.col("_i").alias("i")).alias("_o"),
    ).unionByName(batch.select(
        *HOURLY_COLUMNS,
        F.struct(F.lit(1).alias("src"), F.col("diambil_pada").alias("t"), F.col("payload_id").alias("p"),
                 F.lit(None).cast("string").alias("f"), F.lit(None).cast("bigint").alias("i")).alias("_o"),
    ))
    best = latest_per_key(ranked, ["kota", "waktu"], ["_o"])
    return best.select(*HOURLY_COLUMNS).unionByName(undated)


def weather_snapshot_upsert(spark: SparkSession, data_dir: str, export_path: str | None = None,
                            store_root: str | None = None) -> DataFrame:
    """Merge forecast hours into the weather snapshot and export it as CSV sorted by outlet and time.

    The snapshot is read from the data folder and the result written elsewhere, so the
    snapshot is never overwritten while it is read.
    """
    merged = snapshot_upsert(read_table(spark, data_dir, "cuaca_historis"),
                             read_table(spark, data_dir, "prakiraan_cuaca"))
    store = TableStore(spark, store_root or scratch_dir(spark, "store"))
    store.overwrite("cuaca_snapshot", merged)
    result = store.read("cuaca_snapshot").select(*HOURLY_COLUMNS)
    write_csv(result, export_path or f"{store.root}/export/cuaca_warkop.csv", order_by=["kota", "waktu"])
    return result


def forecast_errors(forecast: DataFrame, history: DataFrame) -> DataFrame:
    """Per lead day, forecast hours (from :func:`payload_rows`) against the values measured for the same outlet-hour.

    A value counts as measured when it was loaded after its hour; the latest such load holds, nulls included.
    """
    measured = latest_per_key(
        history.where(F.col("dimuat_pada") > F.col("waktu")).select("kota", "waktu", "suhu", "curah_hujan", "dimuat_pada", "muat_id"),
        ["kota", "waktu"], ["dimuat_pada", "muat_id"]).select(
        "kota", "waktu", F.col("suhu").alias("_suhu"), F.col("curah_hujan").alias("_curah_hujan"))
    ahead = forecast.where(F.col("waktu") > F.col("diambil_pada")).select(
        "kota", "waktu", "suhu", "curah_hujan", F.datediff(F.to_date("waktu"), F.to_date("diambil_pada")).alias("lead"))
    aggregates = []
    for column, name in (("suhu", "suhu"), ("curah_hujan", "hujan")):
        error = F.nanvl(F.col(column) - F.col(f"_{column}"), F.lit(None).cast("double"))
        aggregates += [F.count(error).alias(f"n_{name}"), F.avg(F.abs(error)).alias(f"mae_{name}"),
                       F.avg(error).alias(f"bias_{name}")]
    return ahead.join(measured, ["kota", "waktu"]).groupBy("lead").agg(*aggregates)


def forecast_accuracy_against_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far forecast temperature and rain were from what was measured later, by days ahead."""
    return forecast_errors(payload_rows(read_table(spark, data_dir, "prakiraan_cuaca")),
                           read_table(spark, data_dir, "riwayat_muat_cuaca"))


# -- raw response bodies -------------------------------------------------------------

def parse_bodies(bodies: DataFrame) -> DataFrame:
    """Parse raw response bodies against a fixed schema; adds ``hourly`` and a reject ``alasan``.

    A body is usable when it is a JSON object whose ``hourly`` object holds all eight arrays
    with equal lengths. Numbers are read as double; weather codes that are whole numbers
    become int, any other value a NULL code.
    """
    doc = F.from_json(F.col("body"), FORECAST_BODY)
    is_object = F.json_object_keys(F.col("body")).isNotNull()
    parsed = bodies.withColumn("_doc", F.when(is_object, doc))
    hourly = F.col("_doc.hourly")
    codes = F.transform(hourly.getField("weather_code"), lambda x: F.when(x == F.floor(x), x.try_cast("int")))
    typed = F.when(hourly.isNotNull(), hourly.withField("weather_code", codes))
    return (parsed.withColumn("hourly", typed)
            .withColumn("alasan", F.when(~is_object, F.lit("json_tidak_valid"))
                        .otherwise(payload_problem(F.col("hourly"))))
            .drop("_doc"))


def forecast_json_ingest(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Raw forecast bodies to labelled hourly rows; unusable bodies are quarantined with a reason."""
    parsed = parse_bodies(read_table(spark, data_dir, "prakiraan_mentah"))
    store = TableStore(spark, store_root or scratch_dir(spark, "store"))
    tally = Observation("bodies")
    parsed = parsed.observe(tally, F.count_if(F.col("alasan").isNull()).alias("parsed"),
                            F.count_if(F.col("alasan").isNotNull()).alias("rejected"))
    store.write_audit("prakiraan_mentah_ditolak",
                    parsed.where(F.col("alasan").isNotNull()).select("mentah_id", "kota", "diambil_pada", "alasan"))
    store.report("prakiraan_mentah", tally.get)
    rows = explode_hourly(parsed.where(F.col("alasan").isNull()),
                          ["mentah_id", "kota", F.col("diambil_pada").cast("timestamp_ntz").alias("diambil_pada")])
    return rows.select("mentah_id", "diambil_pada", *HOURLY_COLUMNS)


def load_responses(store: TableStore, bodies: DataFrame, table: str = "cuaca_historis") -> dict[str, int]:
    """Load raw response bodies into the store's hourly table, replacing each outlet's forecast range.

    A usable body covers ``FORECAST_DAYS`` days from the date it was fetched; every old row there goes, also where the
    body lacks the hour. Of several values for an hour the one fetched last wins, then the greater ``mentah_id``, then the
    later position. Unusable bodies (``prakiraan_mentah_ditolak``) remove nothing; hours without a readable time or outside
    the range (``prakiraan_mentah_jam_ditolak``) are not loaded.
    """
    fetched = F.col("diambil_pada").cast("timestamp_ntz").alias("diambil_pada")
    parsed = materialize(parse_bodies(bodies).select("mentah_id", "kota", fetched, "hourly", "alasan"), "response-bodies")
    unusable = parsed.where(F.col("alasan").isNotNull()).drop("hourly")
    usable = parsed.where(F.col("alasan").isNull())
    days = covered_days(usable, ["kota"], "diambil_pada", FORECAST_DAYS)
    ahead = F.datediff(F.to_date("waktu"), F.to_date("diambil_pada"))
    hours = explode_hourly(usable, ["mentah_id", "kota", "diambil_pada"], position="posisi").withColumn(
        "alasan", F.when(F.col("waktu").isNull(), "waktu_tidak_valid").when(~ahead.between(0, FORECAST_DAYS - 1), "di_luar_rentang"))
    newest = materialize(hourly_columns(latest_per_key(hours.where(F.col("alasan").isNull()), ["kota", "waktu"],
                                                       ["diambil_pada", "mentah_id", "posisi"])), "newest-responses")
    store.write_audit("prakiraan_mentah_ditolak", unusable)
    store.write_audit("prakiraan_mentah_jam_ditolak", hours.where(F.col("alasan").isNotNull()))
    months = distinct_values(days.select(F.trunc("_day", "month")))
    counts = {"bodies_rejected": unusable.count(), "removed": 0, "inserted": newest.count()}
    if months:
        old = hourly_columns(store.read_partitions(table, "bulan", months))
        before = old.count()
        new = replace_covered(old, "waktu", ["kota"], days).unionByName(newest)
        staged = store.replace_partitions(table, with_month(new), ["bulan"], months)
        counts["removed"] = before + counts["inserted"] - store.staged_rows(table, staged)
    store.report(table, counts)
    return counts


def forecast_responses_to_hourly(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Load raw forecast response bodies into the hourly weather table."""
    store = hourly_store(spark, data_dir, store_root)
    load_responses(store, read_table(spark, data_dir, "prakiraan_mentah"))
    return store.read("cuaca_historis").select(*HOURLY_COLUMNS)


# -- forecast analytics --------------------------------------------------------------

def forecast_revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per outlet-hour forecast by two or more fetches: first against last fetched values."""
    rows = payload_rows(read_table(spark, data_dir, "prakiraan_cuaca"))
    vals = F.struct("suhu", "curah_hujan", "kondisi")
    # One row per (outlet-hour, fetch) first, so counting fetches needs no distinct aggregate.
    per_fetch = (rows.groupBy("kota", "waktu", "payload_id")
                 .agg(F.first("diambil_pada").alias("diambil_pada"), F.first(vals).alias("v")))
    per_key = (per_fetch.groupBy("kota", "waktu")
               .agg(F.count(F.lit(1)).alias("versi"),
                    F.min_by("v", _order()).alias("a"), F.max_by("v", _order()).alias("b"))
               .where(F.col("versi") >= 2))
    return per_key.select("kota", "waktu", "versi", F.col("a.suhu").alias("suhu_awal"),
                          F.col("b.suhu").alias("suhu_akhir"), F.col("a.curah_hujan").alias("hujan_awal"),
                          F.col("b.curah_hujan").alias("hujan_akhir"),
                          (~F.col("a.kondisi").eqNullSafe(F.col("b.kondisi"))).alias("kondisi_berubah"))


def forecast_stability_by_lead_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute temperature difference from the newest forecast, by days of lead time."""
    rows = payload_rows(read_table(spark, data_dir, "prakiraan_cuaca"))
    ref = (rows.groupBy("kota", "waktu")
           .agg(F.max_by(F.struct(F.col("suhu").alias("s"), F.col("payload_id").alias("p")), _order()).alias("r")))
    other = (rows.join(ref, ["kota", "waktu"])
             .where((F.col("payload_id") != F.col("r.p")) & F.col("suhu").isNotNull() & F.col("r.s").isNotNull()))
    lead = F.datediff(F.to_date("waktu"), F.to_date("diambil_pada")).cast("int")
    return (other.groupBy(lead.alias("lead"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(F.col("suhu") - F.col("r.s"))).alias("mae_suhu")))


def latest_payloads(payloads: DataFrame) -> DataFrame:
    """The newest valid payload of each outlet (by fetch time, then id)."""
    valid = valid_payloads(payloads)
    newest = valid.groupBy("kota").agg(F.max_by("payload_id", _order()).alias("payload_id"))
    return valid.join(newest, ["kota", "payload_id"], "left_semi")


def daily_outlook(payloads: DataFrame) -> DataFrame:
    """Afternoon summary per outlet and day from each outlet's newest forecast, with buckets."""
    rows = payload_rows(latest_payloads(payloads))
    summary = daily_weather(rows)
    return summary.select("kota", "tanggal", "avg_suhu", "total_hujan", "kondisi_dominan",
                          rain_bucket(F.col("total_hujan")).alias("kategori_hujan"),
                          temperature_bucket(F.col("avg_suhu")).alias("kategori_suhu"))


def forecast_daily_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlook for coming days per outlet from its newest forecast."""
    return daily_outlook(read_table(spark, data_dir, "prakiraan_cuaca"))


def outlet_forecast_coverage(spark: SparkSession, data_dir: str, start: str = "2026-06-24",
                             end: str = "2026-06-30") -> DataFrame:
    """Active outlets: coordinates present, latest valid fetch, and window days without a fetch."""
    outlets = read_table(spark, data_dir, "lokasi").where(F.col("aktif"))
    valid = valid_payloads(read_table(spark, data_dir, "prakiraan_cuaca")).select("kota", "diambil_pada")
    day = F.to_date("diambil_pada")
    window_days = F.datediff(F.lit(end).cast("date"), F.lit(start).cast("date")) + 1
    fetched = valid.groupBy("kota").agg(
        F.max("diambil_pada").alias("payload_terakhir"),
        F.count_distinct(F.when(day.between(F.lit(start).cast("date"), F.lit(end).cast("date")), day)).alias("n"))
    return (outlets.join(fetched, "kota", "left")
            .select("site_id", "kota",
                    (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).alias("punya_koordinat"),
                    F.col("payload_terakhir").cast("timestamp_ntz").alias("payload_terakhir"),
                    (window_days - F.coalesce(F.col("n"), F.lit(0))).cast("int").alias("hari_tanpa_prakiraan")))


# -- reference SQL (DuckDB) for tests ------------------------------------------------

_DECODE = "CASE weather_code " + " ".join(
    f"WHEN {code} THEN '{labels[0]}'" for code, labels in sorted(WEATHER_CODES.items())) + " ELSE 'Unknown' END"
_DECODE_FINE = "CASE weather_code " + " ".join(
    f"WHEN {code} THEN '{labels[1]}'" for code, labels in sorted(WEATHER_CODES.items())) + " ELSE 'Tidak Diketahui' END"

FORECAST_ROWS_SQL = rf"""
vp AS (SELECT * FROM prakiraan_cuaca
       WHERE hourly IS NOT NULL AND len(hourly.time) = len(hourly.temperature_2m)
         AND len(hourly.time) = len(hourly.apparent_temperature) AND len(hourly.time) = len(hourly.relative_humidity_2m)
         AND len(hourly.time) = len(hourly.weather_code) AND len(hourly.time) = len(hourly.wind_speed_10m)
         AND len(hourly.time) = len(hourly.precipitation) AND len(hourly.time) = len(hourly.cloud_cover)),
ux AS (SELECT payload_id, kota, diambil_pada, unnest(hourly.time) AS t, unnest(hourly.temperature_2m) AS suhu,
              unnest(hourly.apparent_temperature) AS suhu_terasa, unnest(hourly.relative_humidity_2m) AS kelembapan,
              unnest(hourly.weather_code) AS weather_code, unnest(hourly.wind_speed_10m) AS kecepatan_angin,
              unnest(hourly.precipitation) AS curah_hujan, unnest(hourly.cloud_cover) AS cloudiness
       FROM vp),
fx AS (SELECT payload_id, diambil_pada,
              CASE WHEN regexp_full_match(t, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}')
                   THEN TRY_CAST(replace(t, 'T', ' ') AS TIMESTAMP) END AS waktu,
              kota, suhu, suhu_terasa, kelembapan, {_DECODE} AS kondisi, {_DECODE_FINE} AS deskripsi,
              kecepatan_angin, curah_hujan, cloudiness, weather_code
       FROM ux)
"""

FORECAST_PAYLOAD_EXPLODE_SQL = "WITH " + FORECAST_ROWS_SQL + """
SELECT payload_id, diambil_pada, waktu, kota, suhu, suhu_terasa, kelembapan, kondisi, deskripsi, kecepatan_angin,
       curah_hujan, cloudiness FROM fx
"""

WEATHER_CODE_DECODE_SQL = "WITH " + FORECAST_ROWS_SQL + """
SELECT weather_code, any_value(kondisi) AS kondisi, any_value(deskripsi) AS deskripsi, count(*) AS jumlah_jam
FROM fx GROUP BY weather_code
"""

_INGEST_SQL = "WITH " + FORECAST_ROWS_SQL + """,
nw AS (SELECT kota, waktu, arg_max((suhu, suhu_terasa, kelembapan, kondisi, deskripsi, kecepatan_angin, curah_hujan,
                                    cloudiness), (diambil_pada, payload_id)) AS r
       FROM fx GROUP BY kota, waktu),
cov AS (SELECT DISTINCT kota, (CAST(diambil_pada AS DATE) + CAST(i AS INTEGER)) AS d FROM vp, range(15) t(i)),
ends AS (SELECT DISTINCT kota, CAST(CAST(diambil_pada AS DATE) + 15 AS TIMESTAMP) AS e FROM vp)
SELECT waktu, kota, suhu, suhu_terasa, kelembapan, kondisi, deskripsi, kecepatan_angin, curah_hujan, cloudiness
FROM cuaca_historis o
WHERE NOT EXISTS (SELECT 1 FROM cov WHERE cov.kota = o.kota AND cov.d = CAST(o.waktu AS DATE)) {extra}
UNION ALL
SELECT waktu, kota, r[1], r[2], r[3], r[4], r[5], r[6], r[7], r[8] FROM nw
"""

WEATHER_FORECAST_INGEST_SQL = _INGEST_SQL.replace("{extra}", "")
WEATHER_RANGE_REPLACE_INCLUSIVE_SQL = _INGEST_SQL.replace(
    "{extra}", "AND NOT EXISTS (SELECT 1 FROM ends WHERE ends.kota = o.kota AND ends.e = o.waktu)")

FORECAST_LOAD_REPLAY_SQL = "WITH " + FORECAST_ROWS_SQL + """,
cov AS (SELECT kota, (CAST(diambil_pada AS DATE) + CAST(i AS INTEGER)) AS d, diambil_pada, payload_id
        FROM vp, range(15) t(i)),
lc AS (SELECT kota, d, max((diambil_pada, payload_id)) AS l FROM cov GROUP BY kota, d)
SELECT waktu, kota, suhu, suhu_terasa, kelembapan, kondisi, deskripsi, kecepatan_angin, curah_hujan, cloudiness
FROM cuaca_historis o
WHERE NOT EXISTS (SELECT 1 FROM lc WHERE lc.kota = o.kota AND lc.d = CAST(o.waktu AS DATE))
UNION ALL
SELECT fx.waktu, fx.kota, suhu, suhu_terasa, kelembapan, kondisi, deskripsi, kecepatan_angin, curah_hujan, cloudiness
FROM fx LEFT JOIN lc ON lc.kota = fx.kota AND lc.d = CAST(fx.waktu AS DATE)
WHERE lc.l IS NULL OR lc.l <= (fx.diambil_pada, fx.payload_id)
"""

FORECAST_REVISION_CHANGES_SQL = "WITH " + FORECAST_ROWS_SQL + """
SELECT kota, waktu, count(DISTINCT payload_id) AS versi,
       arg_min_null(suhu, (diambil_pada, payload_id)) AS suhu_awal,
       arg_max_null(suhu, (diambil_pada, payload_id)) AS suhu_akhir,
       arg_min_null(curah_hujan, (diambil_pada, payload_id)) AS hujan_awal,
       arg_max_null(curah_hujan, (diambil_pada, payload_id)) AS hujan_akhir,
       arg_min_null(kondisi, (diambil_pada, payload_id)) IS DISTINCT FROM arg_max_null(kondisi, (diambil_pada, payload_id))
         AS kondisi_berubah
FROM fx GROUP BY kota, waktu HAVING count(DISTINCT payload_id) >= 2
"""

FORECAST_STABILITY_SQL = "WITH " + FORECAST_ROWS_SQL + """,
rf AS (SELECT kota, waktu, arg_max((suhu, payload_id), (diambil_pada, payload_id)) AS r FROM fx GROUP BY kota, waktu)
SELECT CAST(CAST(fx.waktu AS DATE) - CAST(fx.diambil_pada AS DATE) AS INTEGER) AS lead, count(*) AS n,
       avg(abs(fx.suhu - rf.r[1])) AS mae_suhu
FROM fx JOIN rf USING (kota, waktu)
WHERE fx.payload_id <> rf.r[2] AND fx.suhu IS NOT NULL AND rf.r[1] IS NOT NULL
GROUP BY 1
"""

OUTLET_FORECAST_COVERAGE_SQL = "WITH " + FORECAST_ROWS_SQL + """,
f AS (SELECT kota, max(diambil_pada) AS payload_terakhir,
             count(DISTINCT CAST(diambil_pada AS DATE)) FILTER (
               WHERE CAST(diambil_pada AS DATE) BETWEEN DATE '2026-06-24' AND DATE '2026-06-30') AS n
      FROM vp GROUP BY kota)
SELECT site_id, l.kota, latitude IS NOT NULL AND longitude IS NOT NULL AS punya_koordinat, f.payload_terakhir,
       CAST(7 - coalesce(f.n, 0) AS INTEGER) AS hari_tanpa_prakiraan
FROM lokasi l LEFT JOIN f USING (kota) WHERE aktif
"""

FORECAST_DAILY_OUTLOOK_SQL = "WITH " + FORECAST_ROWS_SQL + """,
lp AS (SELECT kota, arg_max(payload_id, (diambil_pada, payload_id)) AS pid FROM vp GROUP BY kota),
lr AS (SELECT fx.* FROM fx JOIN lp ON fx.payload_id = lp.pid),
w AS (""" + DAILY_WEATHER_SQL_BODY.replace("FROM cuaca_historis", "FROM lr") + """)
SELECT kota, tanggal, avg_suhu, total_hujan, kondisi_dominan,
       CASE WHEN total_hujan = 0 THEN 'Tidak Hujan' WHEN total_hujan <= 2 THEN 'Hujan Ringan'
            WHEN total_hujan <= 5 THEN 'Hujan Sedang' ELSE 'Hujan Lebat' END AS kategori_hujan,
       CASE WHEN avg_suhu < 26 THEN 'Dingin' WHEN avg_suhu BETWEEN 26 AND 27 THEN 'Hangat'
            WHEN avg_suhu <= 28 THEN 'Normal' ELSE 'Panas' END AS kategori_suhu
FROM w
"""

FORECAST_JSON_INGEST_SQL = rf"""
WITH b AS (SELECT mentah_id, kota, diambil_pada, body FROM prakiraan_mentah
           WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.hourly') = 'OBJECT'),
h AS (SELECT mentah_id, kota, diambil_pada,
             CAST(json_extract(body, '$.hourly.time') AS VARCHAR[]) AS a0,
             CAST(json_extract(body, '$.hourly.temperature_2m') AS DOUBLE[]) AS a1,
             CAST(json_extract(body, '$.hourly.apparent_temperature') AS DOUBLE[]) AS a2,
             CAST(json_extract(body, '$.hourly.relative_humidity_2m') AS DOUBLE[]) AS a3,
             CAST(json_extract(body, '$.hourly.weather_code') AS DOUBLE[]) AS a4,
             CAST(json_extract(body, '$.hourly.wind_speed_10m') AS DOUBLE[]) AS a5,
             CAST(json_extract(body, '$.hourly.precipitation') AS DOUBLE[]) AS a6,
             CAST(json_extract(body, '$.hourly.cloud_cover') AS DOUBLE[]) AS a7
      FROM b),
ok AS (SELECT * FROM h WHERE len(a0) = len(a1) AND len(a0) = len(a2) AND len(a0) = len(a3) AND len(a0) = len(a4)
                        AND len(a0) = len(a5) AND len(a0) = len(a6) AND len(a0) = len(a7)),
ux AS (SELECT mentah_id, kota, diambil_pada, unnest(a0) AS t, unnest(a1) AS suhu, unnest(a2) AS suhu_terasa,
              unnest(a3) AS kelembapan, unnest(a4) AS wc, unnest(a5) AS kecepatan_angin, unnest(a6) AS curah_hujan,
              unnest(a7) AS cloudiness FROM ok),
cx AS (SELECT *, CASE WHEN wc = floor(wc) THEN CAST(wc AS INTEGER) END AS weather_code FROM ux)
SELECT mentah_id, diambil_pada,
       CASE WHEN regexp_full_match(t, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}')
            THEN TRY_CAST(replace(t, 'T', ' ') AS TIMESTAMP) END AS waktu,
       kota, suhu, suhu_terasa, kelembapan, {_DECODE} AS kondisi, {_DECODE_FINE} AS deskripsi,
       kecepatan_angin, curah_hujan, cloudiness
FROM cx
"""

FORECAST_RESPONSES_TO_HOURLY_SQL = FORECAST_JSON_INGEST_SQL.replace(
    "SELECT mentah_id, kota, diambil_pada, unnest(a0) AS t,",
    "SELECT mentah_id, kota, diambil_pada, unnest(range(len(a0))) AS pos, unnest(a0) AS t,").replace(
    """cx AS (SELECT *, CASE WHEN wc = floor(wc) THEN CAST(wc AS INTEGER) END AS weather_code FROM ux)
SELECT mentah_id,""", """cx AS (SELECT *, CASE WHEN wc = floor(wc) THEN CAST(wc AS INTEGER) END AS weather_code FROM ux),
jam AS (SELECT pos, mentah_id,""") + """),
k AS (SELECT kota, waktu, arg_max((suhu, suhu_terasa, kelembapan, kondisi, deskripsi, kecepatan_angin, curah_hujan,
                                   cloudiness), (diambil_pada, mentah_id, pos)) AS r
      FROM jam WHERE CAST(waktu AS DATE) - CAST(diambil_pada AS DATE) BETWEEN 0 AND 14 GROUP BY kota, waktu)
SELECT * FROM cuaca_historis o
WHERE NOT EXISTS (SELECT 1 FROM ok WHERE ok.kota = o.kota
                  AND CAST(o.waktu AS DATE) - CAST(ok.diambil_pada AS DATE) BETWEEN 0 AND 14)
UNION ALL SELECT waktu, kota, r[1], r[2], r[3], r[4], r[5], r[6], r[7], r[8] FROM k
"""
