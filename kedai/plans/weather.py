"""Hourly weather table jobs: the daily summary, typing and loading landed files, audits."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kedai.functions.parsing import parse_decimal, parse_weather_time
from kedai.operators.dedup import distinct_rows, latest_per_key
from kedai.operators.loads import upsert
from kedai.operators.weather import daily_weather, hourly_columns
from kedai.schemas import AFTERNOON_HOURS, HOURLY_COLUMNS, UNKNOWN_WEATHER, WEATHER_CODES
from kedai.session import scratch_dir
from kedai.sources.store import TableStore, distinct_values
from kedai.sources.tables import read_table

log = logging.getLogger(__name__)

DAILY_WEATHER_VIEW = "v_cuaca_harian"
DAILY_WEATHER_COLUMNS = (
    "kota", "tanggal", "avg_suhu", "avg_suhu_terasa", "avg_kelembapan", "avg_angin", "total_hujan",
    "avg_cloudiness", "kondisi_dominan", "deskripsi_dominan",
)


def daily_weather_summary(spark: SparkSession, data_dir: str, register: bool = True) -> DataFrame:
    """Daily afternoon (14-23 h) weather per outlet from the hourly table, registered as a view."""
    summary = daily_weather(read_table(spark, data_dir, "cuaca_historis")).select(*DAILY_WEATHER_COLUMNS)
    if register:
        summary.createOrReplaceTempView(DAILY_WEATHER_VIEW)
    return summary


# -- landed per-day weather files ------------------------------------------------------

def type_weather_files(berkas: DataFrame) -> DataFrame:
    """Type the text fields of landed weather file rows, keeping every row.

    Unparseable times and measures become NULL; labels and outlet names stay as stored.
    """
    return berkas.select(
        "berkas", F.col("dimuat_pada").cast("timestamp_ntz").alias("dimuat_pada"), "baris",
        parse_weather_time(F.col("waktu")).alias("waktu"),
        "kota",
        *[parse_decimal(F.col(m)).alias(m) for m in ("suhu", "suhu_terasa", "kelembapan")],
        "kondisi", "deskripsi",
        *[parse_decimal(F.col(m)).alias(m) for m in ("kecepatan_angin", "curah_hujan", "cloudiness")],
    )


def weather_type_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the landed per-day weather files."""
    return type_weather_files(read_table(spark, data_dir, "cuaca_berkas"))


def merge_weather_files(hourly: DataFrame, typed: DataFrame) -> DataFrame:
    """Upsert typed file rows into the hourly table by (kota, waktu).

    Rows without a time are not loaded. Per key the row with the latest landing time, then
    the greater line number, wins; every old copy of that key goes; other rows stay as stored.
    """
    loadable = typed.where(F.col("waktu").isNotNull())
    latest = latest_per_key(loadable.drop("berkas"), ["kota", "waktu"], ["dimuat_pada", "baris"])
    # NULL-safe keys: a file row without an outlet name replaces itself on a reload.
    return upsert(hourly_columns(hourly), hourly_columns(latest), ["kota", "waktu"], null_safe=True)


def with_month(hourly: DataFrame) -> DataFrame:
    """Add the hourly table's partition column, the first day of the month of ``waktu``."""
    return hourly.withColumn("bulan", F.trunc(F.to_date("waktu"), "month"))


def hourly_store(spark: SparkSession, data_dir: str, store_root: str | None) -> TableStore:
    """A store whose month-partitioned ``cuaca_historis`` starts from the data folder's table."""
    store = TableStore(spark, store_root or scratch_dir(spark, "store"))
    store.seed("cuaca_historis", with_month(hourly_columns(read_table(spark, data_dir, "cuaca_historis"))),
               partition_by=["bulan"])
    return store


def load_weather_files(store: TableStore, berkas: DataFrame, table: str = "cuaca_historis") -> dict[str, int]:
    """Upsert landed file rows into the store's hourly table, rewriting only the months they touch.

    Rows whose time does not parse are quarantined in ``cuaca_berkas_ditolak``.
    """
    typed = type_weather_files(berkas)
    quarantined = typed.where(F.col("waktu").isNull()).withColumn("alasan", F.lit("waktu_tidak_valid"))
    store.write_audit("cuaca_berkas_ditolak", quarantined)
    tally = Observation("files")
    typed = typed.observe(tally, F.count_if(F.col("waktu").isNotNull()).alias("loaded"),
                          F.count_if(F.col("waktu").isNull()).alias("quarantined"))
    months = distinct_values(typed.where(F.col("waktu").isNotNull()).select(F.trunc(F.to_date("waktu"), "month")))
    if not months:
        counts = {"loaded": 0, "quarantined": quarantined.count()}
        store.report(table, counts)
        return counts
    in_scope = store.read_partitions(table, "bulan", months).drop("bulan")
    store.replace_partitions(table, with_month(merge_weather_files(in_scope, typed)), ["bulan"], months)
    counts = tally.get
    store.report(table, counts)
    return counts


def weather_file_load(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Load landed weather files into the hourly table (typed, then upserted, latest file wins).

    Only the months the files touch are rebuilt, staged and published, so a rerun after a
    stop leaves the same table.
    """
    store = hourly_store(spark, data_dir, store_root)
    load_weather_files(store, read_table(spark, data_dir, "cuaca_berkas"))
    return store.read("cuaca_historis").select(*HOURLY_COLUMNS)


def weather_file_append(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Append every typed file row to the hourly table by column name, removing nothing."""
    store = hourly_store(spark, data_dir, store_root)
    typed = with_month(hourly_columns(type_weather_files(read_table(spark, data_dir, "cuaca_berkas"))))
    # The touched months are rewritten as their current rows plus the new ones, so publishing
    # the staged months again after a stop cannot add the rows twice.
    current = store.read_partitions("cuaca_historis", "bulan", distinct_values(typed.select("bulan")))
    before = current.count()
    staged = store.replace_partitions("cuaca_historis", current.unionByName(typed), ["bulan"])
    store.report("cuaca_historis", {"appended": store.staged_rows("cuaca_historis", staged) - before})
    return store.read("cuaca_historis").select(*HOURLY_COLUMNS)


# -- audits and cleaning ---------------------------------------------------------------

def weather_hourly_dedup(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Rewrite the hourly table without exact duplicate rows; conflicting versions all stay."""
    store = hourly_store(spark, data_dir, store_root)
    hourly = store.read("cuaca_historis").select(*HOURLY_COLUMNS)
    before = hourly.count()
    staged = store.overwrite("cuaca_historis", with_month(distinct_rows(hourly)), partition_by=["bulan"])
    store.report("cuaca_historis", {"removed": before - store.staged_rows("cuaca_historis", staged)})
    return store.read("cuaca_historis").select(*HOURLY_COLUMNS)


def weather_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlet-hours stored more than once, with how many rows and how many distinct versions."""
    hourly = read_table(spark, data_dir, "cuaca_historis").where(F.col("waktu").isNotNull())
    # A narrow count per outlet-hour finds the repeated hours; only their rows are grouped whole.
    repeated = (hourly.groupBy("kota", "waktu").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1).select(F.col("kota").alias("_k"), F.col("waktu").alias("_w")))
    candidates = hourly.join(repeated, hourly["kota"].eqNullSafe(repeated["_k"]) & (hourly["waktu"] == repeated["_w"]),
                             "left_semi")
    versions = candidates.groupBy(*HOURLY_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (versions.groupBy("kota", "waktu")
            .agg(F.sum("n").alias("jumlah_baris"), F.count(F.lit(1)).alias("jumlah_versi"))
            .where(F.col("jumlah_baris") > 1)
            .withColumn("bertentangan", F.col("jumlah_versi") > 1))


def weather_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per outlet and day of its span, the hours (all day and 14-23 h) without any weather row."""
    hourly = read_table(spark, data_dir, "cuaca_historis", ["kota", "waktu"]).where(F.col("waktu").isNotNull())
    hours = hourly.select("kota", F.to_date("waktu").alias("tanggal"), F.hour("waktu").alias("jam")).distinct()
    per_day = hours.groupBy("kota", "tanggal").agg(
        F.count(F.lit(1)).alias("jam_ada"),
        F.count_if(F.col("jam").between(*AFTERNOON_HOURS)).alias("jam_siang_ada"))
    spans = hourly.groupBy("kota").agg(F.min(F.to_date("waktu")).alias("a"), F.max(F.to_date("waktu")).alias("b"))
    days = spans.select("kota", F.explode(F.sequence("a", "b")).alias("tanggal"))
    afternoon = AFTERNOON_HOURS[1] - AFTERNOON_HOURS[0] + 1
    return (days.join(per_day, ["kota", "tanggal"], "left")
            .select("kota", "tanggal",
                    F.coalesce("jam_ada", F.lit(0)).cast("int").alias("jam_ada"),
                    (24 - F.coalesce("jam_ada", F.lit(0))).cast("int").alias("jam_hilang"),
                    (afternoon - F.coalesce("jam_siang_ada", F.lit(0))).cast("int").alias("jam_siang_hilang")))


def decoder_pairs_condition(kondisi: str = "kondisi", deskripsi: str = "deskripsi"):
    """True when (kondisi, deskripsi) is a pair the forecast decoder can produce."""
    pairs = list(WEATHER_CODES.values()) + [UNKNOWN_WEATHER]
    cond = F.lit(False)
    for k, d in sorted(set(pairs)):
        cond = cond | ((F.col(kondisi) == k) & (F.col(deskripsi) == d))
    return F.coalesce(cond, F.lit(False))


def weather_label_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored label pairs the forecast decoder can never produce, with row and outlet counts."""
    hourly = read_table(spark, data_dir, "cuaca_historis", ["kota", "kondisi", "deskripsi"])
    pairs = hourly.groupBy("kondisi", "deskripsi").agg(
        F.count(F.lit(1)).alias("jumlah_baris"), F.count_distinct("kota").alias("jumlah_kota"))
    return pairs.where(~decoder_pairs_condition())


# -- reference SQL (DuckDB) for tests ------------------------------------------------

def _mean2(c: str) -> str:
    return f"round(avg((CASE WHEN isnan({c}) THEN NULL ELSE {c} END)::decimal(18,6))::decimal(22,10), 2)::double"


def _sum2(c: str) -> str:
    return f"round(sum((CASE WHEN isnan({c}) THEN NULL ELSE {c} END)::decimal(18,6)), 2)::double"


DAILY_WEATHER_SQL_BODY = f"""
SELECT kota, CAST(waktu AS DATE) AS tanggal,
       {_mean2('suhu')} AS avg_suhu, {_mean2('suhu_terasa')} AS avg_suhu_terasa,
       {_mean2('kelembapan')} AS avg_kelembapan, {_mean2('kecepatan_angin')} AS avg_angin,
       {_sum2('curah_hujan')} AS total_hujan, {_mean2('cloudiness')} AS avg_cloudiness,
       mode() WITHIN GROUP (ORDER BY kondisi) AS kondisi_dominan,
       mode() WITHIN GROUP (ORDER BY deskripsi) AS deskripsi_dominan
FROM cuaca_historis
WHERE waktu IS NOT NULL AND hour(waktu) BETWEEN 14 AND 23
GROUP BY kota, CAST(waktu AS DATE)
"""

DAILY_WEATHER_SUMMARY_SQL = DAILY_WEATHER_SQL_BODY

WEATHER_DUPLICATE_AUDIT_SQL = """
WITH v AS (SELECT waktu, kota, suhu, suhu_terasa, kelembapan, kondisi, deskripsi, kecepatan_angin, curah_hujan,
                  cloudiness, count(*) AS n
           FROM cuaca_historis WHERE waktu IS NOT NULL GROUP BY ALL)
SELECT kota, waktu, sum(n)::bigint AS jumlah_baris, count(*) AS jumlah_versi, count(*) > 1 AS bertentangan
FROM v GROUP BY kota, waktu HAVING sum(n) > 1
"""

WEATHER_HOURLY_DEDUP_SQL = "SELECT DISTINCT * FROM cuaca_historis"

WEATHER_LABEL_MISMATCH_SQL = """
SELECT kondisi, deskripsi, count(*) AS jumlah_baris, count(DISTINCT kota) AS jumlah_kota
FROM cuaca_historis
WHERE NOT coalesce((kondisi, deskripsi) IN (('Clear','Cerah'), ('Clouds','Sebagian Berawan'), ('Clouds','Berawan'),
      ('Clouds','Mendung'), ('Fog','Berkabut'), ('Fog','Kabut'), ('Drizzle','Gerimis'), ('Rain','Hujan Ringan'),
      ('Rain','Hujan Sedang'), ('Rain','Hujan Lebat'), ('Rain','Hujan Lokal'), ('Thunderstorm','Badai Petir'),
      ('Unknown','Tidak Diketahui')), false)
  OR kondisi IS NULL OR deskripsi IS NULL
GROUP BY kondisi, deskripsi
"""

WEATHER_COVERAGE_GAPS_SQL = """
WITH h AS (SELECT DISTINCT kota, CAST(waktu AS DATE) AS tanggal, hour(waktu) AS jam
           FROM cuaca_historis WHERE waktu IS NOT NULL),
s AS (SELECT kota, min(tanggal) AS a, max(tanggal) AS b FROM h GROUP BY kota),
d AS (SELECT kota, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS tanggal FROM s),
c AS (SELECT kota, tanggal, count(*) AS ada, count(*) FILTER (WHERE jam BETWEEN 14 AND 23) AS siang
      FROM h GROUP BY ALL)
SELECT d.kota, d.tanggal, CAST(coalesce(ada, 0) AS INTEGER) AS jam_ada,
       CAST(24 - coalesce(ada, 0) AS INTEGER) AS jam_hilang, CAST(10 - coalesce(siang, 0) AS INTEGER) AS jam_siang_hilang
FROM d LEFT JOIN c USING (kota, tanggal)
"""

WEATHER_TYPE_COERCION_SQL = """
SELECT berkas, dimuat_pada, baris,
       CASE WHEN regexp_full_match(trim(waktu), '\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}(:\\d{2})?')
            THEN TRY_CAST(replace(trim(waktu), 'T', ' ') AS TIMESTAMP) END AS waktu,
       kota,
       CASE WHEN regexp_full_match(trim(suhu), '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)') THEN TRY_CAST(trim(suhu) AS DOUBLE) END AS suhu,
       CASE WHEN regexp_full_match(trim(suhu_terasa), '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)') THEN TRY_CAST(trim(suhu_terasa) AS DOUBLE) END AS suhu_terasa,
       CASE WHEN regexp_full_match(trim(kelembapan), '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)') THEN TRY_CAST(trim(kelembapan) AS DOUBLE) END AS kelembapan,
       kondisi, deskripsi,
       CASE WHEN regexp_full_match(trim(kecepatan_angin), '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)') THEN TRY_CAST(trim(kecepatan_angin) AS DOUBLE) END AS kecepatan_angin,
       CASE WHEN regexp_full_match(trim(curah_hujan), '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)') THEN TRY_CAST(trim(curah_hujan) AS DOUBLE) END AS curah_hujan,
       CASE WHEN regexp_full_match(trim(cloudiness), '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)') THEN TRY_CAST(trim(cloudiness) AS DOUBLE) END AS cloudiness
FROM cuaca_berkas
"""

_TYPED_CTE = "t AS (" + WEATHER_TYPE_COERCION_SQL + ")"

WEATHER_FILE_LOAD_SQL = "WITH " + _TYPED_CTE + """,
k AS (SELECT kota, waktu, arg_max((suhu, suhu_terasa, kelembapan, kondisi, deskripsi, kecepatan_angin, curah_hujan,
                                   cloudiness), (dimuat_pada, baris)) AS r
      FROM t WHERE waktu IS NOT NULL GROUP BY kota, waktu)
SELECT waktu, kota, suhu, suhu_terasa, kelembapan, kondisi, deskripsi, kecepatan_angin, curah_hujan, cloudiness
FROM cuaca_historis o
WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.kota IS NOT DISTINCT FROM o.kota AND k.waktu = o.waktu)
UNION ALL SELECT waktu, kota, r[1], r[2], r[3], r[4], r[5], r[6], r[7], r[8] FROM k
"""

WEATHER_FILE_APPEND_SQL = "WITH " + _TYPED_CTE + """
SELECT waktu, kota, suhu, suhu_terasa, kelembapan, kondisi, deskripsi, kecepatan_angin, curah_hujan, cloudiness
FROM cuaca_historis
UNION ALL
SELECT waktu, kota, suhu, suhu_terasa, kelembapan, kondisi, deskripsi, kecepatan_angin, curah_hujan, cloudiness FROM t
"""
