"""Calendar dimension: holiday list, generated calendar, checks and the insert-if-absent load.

The calendar is bounded by construction (one row per day of a range), so it is the one
dimension that is always broadcast and may be numbered with a global ordering.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.functions.calendar import day_name, day_note, is_leave_day, is_weekend
from kedai.operators.loads import assign_ids, greatest_id, insert_missing, split_valid
from kedai.schemas import (
    CALENDAR, CALENDAR_COLUMNS, CALENDAR_DAY_NAME_MAX, CALENDAR_NOTE_MAX, CALENDAR_TABLE, WEEKEND_DAYS,
)
from kedai.session import scratch_dir
from kedai.sources.files import read_csv, write_csv
from kedai.sources.store import TableStore
from kedai.sources.tables import read_table

log = logging.getLogger(__name__)

# -- pure functions ------------------------------------------------------------------


def holiday_list(daftar_libur: DataFrame) -> DataFrame:
    """One row per listed date: the name of the entry with the greatest ``urutan`` (names kept
    exactly as stored), how many entries list the date, and the leave-day flag."""
    return (daftar_libur.groupBy("tanggal")
            .agg(F.max_by("nama", "urutan").alias("nama"), F.count(F.lit(1)).alias("jumlah_entri"))
            .select("tanggal", "nama", "jumlah_entri", is_leave_day(F.col("nama")).alias("is_cuti_bersama")))


def holidays_frame(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """A holiday list from (tanggal, nama) pairs, numbered in the given order as ``urutan``."""
    numbered = [(i + 1, d, n) for i, (d, n) in enumerate(rows)]
    return spark.createDataFrame(numbered, "urutan bigint, tanggal date, nama string")


def date_range(spark: SparkSession, start: str, end: str) -> DataFrame:
    """Every date from ``start`` to ``end`` inclusive, one row each."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("tanggal"))


def calendar_for_dates(dates: DataFrame, daftar_libur: DataFrame,
                       weekend_days: Sequence[int] = WEEKEND_DAYS) -> DataFrame:
    """Calendar rows for the given dates (column ``tanggal``) from the holiday list.

    The holiday side is restricted to the dates asked for and is unique per date, so it
    is at most as large as the calendar itself and is broadcast.
    """
    holidays = holiday_list(daftar_libur).select("tanggal", "nama")
    wanted = holidays.join(dates.select("tanggal").distinct(), "tanggal", "left_semi")
    named = dates.join(F.broadcast(wanted), "tanggal", "left")
    weekend = is_weekend(F.col("tanggal"), weekend_days)
    listed = F.col("nama").isNotNull()
    return named.select(
        "tanggal",
        day_name(F.col("tanggal")).alias("nama_hari"),
        (weekend | listed).alias("is_libur"),
        weekend.alias("is_weekend"),
        listed.alias("is_libur_nasional"),
        is_leave_day(F.col("nama")).alias("is_cuti_bersama"),
        day_note(F.col("nama"), weekend, day_name(F.col("tanggal"))).alias("keterangan"),
    )


def build_calendar(spark: SparkSession, daftar_libur: DataFrame, start: str, end: str,
                   weekend_days: Sequence[int] = WEEKEND_DAYS) -> DataFrame:
    """The calendar for ``start`` to ``end`` inclusive; weekend days are weekday numbers, Monday = 0."""
    return calendar_for_dates(date_range(spark, start, end), daftar_libur, weekend_days)


def split_calendar(calendar: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with ``alasan``) by the calendar table's column limits.

    Lengths count characters, not bytes; the first failing rule names the reason.
    """
    rules = (
        ("tanggal_kosong", F.col("tanggal").isNull()),
        ("nama_hari_terlalu_panjang", F.char_length("nama_hari") > CALENDAR_DAY_NAME_MAX),
        ("keterangan_terlalu_panjang", F.char_length("keterangan") > CALENDAR_NOTE_MAX),
    )
    return split_valid(calendar, rules, "alasan")


def calendar_totals(calendar: DataFrame) -> DataFrame:
    """Per calendar year: days, days off, weekend days, listed holidays and leave days."""
    return (calendar.groupBy(F.year("tanggal").alias("tahun"))
            .agg(F.count(F.lit(1)).alias("jumlah_hari"),
                 F.count_if(F.col("is_libur")).alias("jumlah_libur"),
                 F.count_if(F.col("is_weekend")).alias("jumlah_weekend"),
                 F.count_if(F.col("is_libur_nasional")).alias("jumlah_libur_nasional"),
                 F.count_if(F.col("is_cuti_bersama")).alias("jumlah_cuti_bersama")))


def calendar_differences(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored dates whose fresh row differs in any calendar column (NULL-safe comparison)."""
    compared = [c for c in CALENDAR_COLUMNS if c != "tanggal"]
    s = stored.select("tanggal", *[F.col(c).alias(f"s_{c}") for c in compared])
    f = fresh.select("tanggal", *[F.col(c).alias(f"f_{c}") for c in compared])
    both = s.join(f, "tanggal", "left")
    diff = F.array_sort(F.filter(
        F.array(*[F.when(~F.col(f"s_{c}").eqNullSafe(F.col(f"f_{c}")), F.lit(c)) for c in compared]),
        lambda x: x.isNotNull()))
    return (both.select("tanggal", diff.alias("kolom_beda"), F.col("s_keterangan").alias("keterangan_lama"),
                        F.col("f_keterangan").alias("keterangan_baru"))
            .where(F.size("kolom_beda") > 0))


# -- jobs ----------------------------------------------------------------------------


def holiday_list_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holiday dimension: one name per listed date, the later list entry winning."""
    return holiday_list(read_table(spark, data_dir, "daftar_libur"))


def calendar_build(spark: SparkSession, data_dir: str, start: str = "2026-01-01", end: str = "2026-12-31",
                   stage_path: str | None = None) -> DataFrame:
    """Build the calendar for a date range and stage it as a headed CSV file.

    Returns the staged rows read back (the note of a working day is the empty string).
    """
    calendar = build_calendar(spark, read_table(spark, data_dir, "daftar_libur"), start, end)
    path = stage_path or scratch_dir(spark, "calendar") + f"/hari_libur_{start}_{end}.csv"
    write_csv(calendar.coalesce(1), path, order_by=["tanggal"])
    return read_csv(spark, path, CALENDAR, blank_as_empty=["keterangan"])


def calendar_reject_report(spark: SparkSession, data_dir: str, start: str = "2025-01-01",
                           end: str = "2026-12-31") -> DataFrame:
    """Calendar rows over a range that the table would reject, with the first broken rule."""
    calendar = build_calendar(spark, read_table(spark, data_dir, "daftar_libur"), start, end)
    _, rejected = split_calendar(calendar)
    return rejected.select("tanggal", "keterangan", "alasan",
                           F.char_length("keterangan").cast("int").alias("panjang"))


def calendar_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar totals per year of the stored calendar table."""
    return calendar_totals(read_table(spark, data_dir, "hari_libur"))


def calendar_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored calendar dates whose values differ from a fresh build with the current holiday list."""
    stored = read_table(spark, data_dir, "hari_libur")
    fresh = calendar_for_dates(stored.select("tanggal"), read_table(spark, data_dir, "daftar_libur"))
    return calendar_differences(stored, fresh)


def load_calendar(store: TableStore, staged_path: str, table: str = "hari_libur") -> dict[str, int]:
    """Insert staged calendar days that the table lacks; reject rows that break its limits.

    Creates the table if absent. Stored rows are never rewritten: new rows are appended
    with ids after the greatest stored id, by date. Rejected rows go to ``<table>_ditolak``
    with their reason. A missing staged file is skipped. Returns the counts.
    """
    spark = store.spark
    store.ensure(table, CALENDAR_TABLE)
    try:
        incoming = read_csv(spark, staged_path, CALENDAR, blank_as_empty=["keterangan"]).cache()
        incoming.count()
    except Exception as exc:  # a staged calendar that is absent is skipped, not an error
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        log.warning("no staged calendar at %s; skipping the load", staged_path)
        return {"inserted": 0, "present": 0, "rejected": 0}
    existing = store.read(table)
    valid, rejected = split_calendar(incoming)
    new_rows = insert_missing(existing, valid, ["tanggal"]).cache()
    counts = {"inserted": new_rows.count(), "rejected": rejected.count()}
    counts["present"] = valid.count() - counts["inserted"]
    store.write_audit(f"{table}_ditolak", rejected)
    numbered = assign_ids(new_rows, greatest_id(existing), "tanggal").select(*CALENDAR_TABLE.fieldNames())
    store.append(table, numbered, key=["tanggal"])
    incoming.unpersist()
    new_rows.unpersist()
    store.report(table, counts)
    return counts


def _calendar_store(spark: SparkSession, data_dir: str, store_root: str | None) -> TableStore:
    store = TableStore(spark, store_root or scratch_dir(spark, "store"))
    stored = read_table(spark, data_dir, "hari_libur", on_missing="empty", schema=CALENDAR_TABLE)
    store.seed("hari_libur", stored.select(*CALENDAR_TABLE.fieldNames()))
    return store


def calendar_load(spark: SparkSession, data_dir: str, start: str = "2026-01-01", end: str = "2026-12-31",
                  store_root: str | None = None) -> DataFrame:
    """Calendar load: stage the range's calendar, insert the days hari_libur lacks, return the table."""
    store = _calendar_store(spark, data_dir, store_root)
    staged = f"{store.root}/_incoming/hari_libur_{start}_{end}.csv"
    calendar_build(spark, data_dir, start, end, stage_path=staged)
    load_calendar(store, staged)
    return store.read("hari_libur").select(*CALENDAR_TABLE.fieldNames())


def calendar_year_backfill(spark: SparkSession, data_dir: str, years: Iterable[int] = (2025, 2026, 2027),
                           store_root: str | None = None) -> DataFrame:
    """Load the calendar one year at a time, each load seeing the table the previous one left."""
    store = _calendar_store(spark, data_dir, store_root)
    for year in years:
        start, end = f"{year}-01-01", f"{year}-12-31"
        staged = f"{store.root}/_incoming/hari_libur_{year}.csv"
        calendar_build(spark, data_dir, start, end, stage_path=staged)
        counts = load_calendar(store, staged)
        log.info("calendar backfill %s: %s", year, counts)
    return store.read("hari_libur").select(*CALENDAR_TABLE.fieldNames())


# -- reference SQL (DuckDB) for tests ------------------------------------------------

HOLIDAY_LIST_SQL = """
SELECT tanggal, arg_max(nama, urutan) AS nama, count(*) AS jumlah_entri,
       contains(arg_max(nama, urutan), 'Cuti Bersama') AS is_cuti_bersama
FROM daftar_libur GROUP BY tanggal
"""

CALENDAR_2026_SQL = """
WITH h AS (SELECT tanggal, arg_max(nama, urutan) AS nama FROM daftar_libur GROUP BY tanggal),
d AS (SELECT CAST(x AS DATE) AS tanggal FROM range(DATE '2026-01-01', DATE '2027-01-01', INTERVAL 1 DAY) t(x)),
c AS (
  SELECT d.tanggal,
         ['Senin','Selasa','Rabu','Kamis','Jumat','Sabtu','Minggu'][isodow(d.tanggal)] AS nama_hari,
         isodow(d.tanggal) >= 5 AS is_weekend, h.nama IS NOT NULL AS is_libur_nasional, h.nama
  FROM d LEFT JOIN h USING (tanggal))
SELECT tanggal, nama_hari, is_weekend OR is_libur_nasional AS is_libur, is_weekend, is_libur_nasional,
       coalesce(contains(nama, 'Cuti Bersama'), false) AS is_cuti_bersama,
       CASE WHEN nama IS NOT NULL THEN nama WHEN is_weekend THEN 'Akhir Pekan (' || nama_hari || ')' ELSE '' END
         AS keterangan
FROM c
"""

CALENDAR_SUMMARY_SQL = """
SELECT CAST(year(tanggal) AS INTEGER) AS tahun, count(*) AS jumlah_hari,
       count(*) FILTER (WHERE is_libur) AS jumlah_libur, count(*) FILTER (WHERE is_weekend) AS jumlah_weekend,
       count(*) FILTER (WHERE is_libur_nasional) AS jumlah_libur_nasional,
       count(*) FILTER (WHERE is_cuti_bersama) AS jumlah_cuti_bersama
FROM hari_libur GROUP BY 1
"""

CALENDAR_REJECTS_SQL = """
WITH h AS (SELECT tanggal, arg_max(nama, urutan) AS nama FROM daftar_libur GROUP BY tanggal),
d AS (SELECT CAST(x AS DATE) AS tanggal FROM range(DATE '2025-01-01', DATE '2027-01-01', INTERVAL 1 DAY) t(x)),
c AS (SELECT d.tanggal, ['Senin','Selasa','Rabu','Kamis','Jumat','Sabtu','Minggu'][isodow(d.tanggal)] AS nama_hari,
             CASE WHEN h.nama IS NOT NULL THEN h.nama
                  WHEN isodow(d.tanggal) >= 5
                  THEN 'Akhir Pekan (' || ['Senin','Selasa','Rabu','Kamis','Jumat','Sabtu','Minggu'][isodow(d.tanggal)]
                       || ')'
                  ELSE '' END AS keterangan
      FROM d LEFT JOIN h USING (tanggal))
SELECT tanggal, keterangan,
       CASE WHEN tanggal IS NULL THEN 'tanggal_kosong' WHEN length(nama_hari) > 10 THEN 'nama_hari_terlalu_panjang'
            ELSE 'keterangan_terlalu_panjang' END AS alasan,
       CAST(length(keterangan) AS INTEGER) AS panjang
FROM c WHERE tanggal IS NULL OR length(nama_hari) > 10 OR length(keterangan) > 100
"""

_FRESH_CTE = """
h AS (SELECT tanggal, arg_max(nama, urutan) AS nama FROM daftar_libur GROUP BY tanggal),
f AS (SELECT d.tanggal, ['Senin','Selasa','Rabu','Kamis','Jumat','Sabtu','Minggu'][isodow(d.tanggal)] AS nama_hari,
             isodow(d.tanggal) >= 5 OR h.nama IS NOT NULL AS is_libur, isodow(d.tanggal) >= 5 AS is_weekend,
             h.nama IS NOT NULL AS is_libur_nasional, coalesce(contains(h.nama, 'Cuti Bersama'), false) AS is_cuti_bersama,
             CASE WHEN h.nama IS NOT NULL THEN h.nama
                  WHEN isodow(d.tanggal) >= 5
                  THEN 'Akhir Pekan (' || ['Senin','Selasa','Rabu','Kamis','Jumat','Sabtu','Minggu'][isodow(d.tanggal)] || ')'
                  ELSE '' END AS keterangan
      FROM {dates} d LEFT JOIN h USING (tanggal))
"""

CALENDAR_DRIFT_CHECK_SQL = "WITH " + _FRESH_CTE.replace("{dates}", "(SELECT tanggal FROM hari_libur)") + """,
c AS (SELECT s.tanggal, list_sort(list_filter([
        CASE WHEN s.is_cuti_bersama IS DISTINCT FROM f.is_cuti_bersama THEN 'is_cuti_bersama' END,
        CASE WHEN s.is_libur IS DISTINCT FROM f.is_libur THEN 'is_libur' END,
        CASE WHEN s.is_libur_nasional IS DISTINCT FROM f.is_libur_nasional THEN 'is_libur_nasional' END,
        CASE WHEN s.is_weekend IS DISTINCT FROM f.is_weekend THEN 'is_weekend' END,
        CASE WHEN s.keterangan IS DISTINCT FROM f.keterangan THEN 'keterangan' END,
        CASE WHEN s.nama_hari IS DISTINCT FROM f.nama_hari THEN 'nama_hari' END], lambda x: x IS NOT NULL)) AS kolom_beda,
        s.keterangan AS keterangan_lama, f.keterangan AS keterangan_baru
      FROM hari_libur s LEFT JOIN f USING (tanggal))
SELECT * FROM c WHERE len(kolom_beda) > 0
"""


def _calendar_load_sql(first: str, after_last: str) -> str:
    dates = (f"(SELECT CAST(x AS DATE) AS tanggal FROM range(DATE '{first}', DATE '{after_last}', INTERVAL 1 DAY) t(x))")
    return "WITH " + _FRESH_CTE.replace("{dates}", dates) + """,
n AS (SELECT * FROM f WHERE length(nama_hari) <= 10 AND length(keterangan) <= 100
        AND tanggal NOT IN (SELECT tanggal FROM hari_libur))
SELECT id, tanggal, nama_hari, is_libur, is_weekend, is_libur_nasional, is_cuti_bersama, keterangan FROM hari_libur
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM hari_libur) + row_number() OVER (ORDER BY tanggal), tanggal, nama_hari,
       is_libur, is_weekend, is_libur_nasional, is_cuti_bersama, keterangan FROM n
"""


CALENDAR_LOAD_SQL = _calendar_load_sql("2026-01-01", "2027-01-01")
# Years are loaded in ascending order, so numbering all inserted days of 2025-2027 by date at once
# gives the same ids as three successive loads.
CALENDAR_YEAR_BACKFILL_SQL = _calendar_load_sql("2025-01-01", "2028-01-01")
