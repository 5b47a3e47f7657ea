"""The daily revenue table: month reloads from sales exports, rebuilds, checks and profiles.

The table (``pendapatan_harian``: tanggal, kota, total_pendapatan) is stored partitioned by
month (``bulan``), so a reload rewrites only the months it touches.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kedai.functions.calendar import day_name
from kedai.functions.weather import whole_mean
from kedai.operators.loads import replace_months
from kedai.plans.sales import SALES_BASE_SQL, SalesModel
from kedai.session import materialize, scratch_dir
from kedai.sources.store import TableStore, distinct_values
from kedai.sources.tables import read_table

log = logging.getLogger(__name__)

TABLE = "pendapatan_harian"
COLUMNS = ("tanggal", "kota", "total_pendapatan")


def with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("bulan", F.trunc("tanggal", "month"))


def require_dates(rows: DataFrame, col: str = "tanggal") -> None:
    """Fail the whole load, before any write, if any row lacks a valid date."""
    if not rows.where(F.col(col).isNull()).isEmpty():
        raise ValueError(f"refusing to load: rows with a null {col}")


def revenue_store(spark: SparkSession, data_dir: str, store_root: str | None) -> TableStore:
    store = TableStore(spark, store_root or scratch_dir(spark, "store"))
    store.seed(TABLE, with_month(read_table(spark, data_dir, TABLE, list(COLUMNS))), partition_by=["bulan"])
    return store


def reload_months(store: TableStore, new: DataFrame) -> dict[str, int]:
    """Validate ``new`` daily rows, then rewrite only the months they touch in the store's table.

    Each touched month partition is rebuilt from its surviving old rows plus the new rows,
    staged, and published with a dynamic partition overwrite. Row counts are observed
    during that single write.
    """
    new = materialize(new.select(*COLUMNS), "daily-revenue")  # a row per outlet and day, used several times below
    require_dates(new)
    months = distinct_values(new.select(F.trunc("tanggal", "month")))
    if not months:
        counts = {"inserted": 0, "removed": 0}
        store.report(TABLE, counts)
        return counts
    old = store.read_partitions(TABLE, "bulan", months).drop("bulan")
    before, inserted = old.count(), new.count()
    staged = store.replace_partitions(TABLE, with_month(replace_months(old, new, "tanggal", ["kota"])), ["bulan"], months)
    counts = {"inserted": inserted, "removed": before + inserted - store.staged_rows(TABLE, staged)}
    store.report(TABLE, counts)
    return counts


def revenue_month_reload(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Reload every outlet-month covered by current exports into pendapatan_harian."""
    store = revenue_store(spark, data_dir, store_root)
    new = SalesModel.read(spark, data_dir).current_daily().select(*COLUMNS)
    reload_months(store, new)
    return store.read(TABLE).select(*COLUMNS)


def daily_revenue_rebuild(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Rebuild pendapatan_harian from scratch out of all current exports (month-partitioned)."""
    store = TableStore(spark, store_root or scratch_dir(spark, "store"))
    daily = SalesModel.read(spark, data_dir).current_daily()
    require_dates(daily)
    store.overwrite(TABLE, with_month(daily.select(*COLUMNS)), partition_by=["bulan"])
    return store.read(TABLE).select("kota", "tanggal", "total_pendapatan")


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored against freshly computed daily revenue, per outlet and day, within the outlet-months
    present on both sides."""
    stored = (read_table(spark, data_dir, TABLE).groupBy("kota", "tanggal")
              .agg(F.sum("total_pendapatan").alias("tersimpan")))
    fresh = SalesModel.read(spark, data_dir).current_daily().withColumnRenamed("total_pendapatan", "baru")
    both_months = (stored.select("kota", F.trunc("tanggal", "month").alias("bulan")).distinct()
                   .join(fresh.select("kota", F.trunc("tanggal", "month").alias("bulan")).distinct(),
                         ["kota", "bulan"]))
    joined = with_month(stored.join(fresh, ["kota", "tanggal"], "full")).join(both_months, ["kota", "bulan"], "left_semi")
    return joined.select("kota", "tanggal", "tersimpan", "baru",
                         (F.col("baru") - F.col("tersimpan")).alias("selisih"))


def export_replay(old: DataFrame, model: SalesModel, after: tuple[str, int] | None = None
                  ) -> tuple[DataFrame, DataFrame]:
    """Apply exports one by one in export order, each replacing its outlet's whole month.

    Done as one set operation: each (kota, month) is decided by the last export touching
    it, and old rows survive only in months no export touches. Returns (table, last export).
    """
    daily = model.daily_per_export()
    info = model.exports.select("export_id", "kota", "diekspor_pada")
    applied = daily.join(info, "export_id")
    if after is not None:
        at = F.lit(after[0]).cast("timestamp_ntz")
        later = (F.col("diekspor_pada") > at) | ((F.col("diekspor_pada") == at) & (F.col("export_id") > after[1]))
        applied = applied.where(later)
    last = (applied.groupBy("kota", "bulan")
            .agg(F.max_by("export_id", F.struct("diekspor_pada", "export_id")).alias("export_id")))
    new_rows = applied.join(last, ["kota", "bulan", "export_id"], "left_semi").select(*COLUMNS)
    kept = with_month(old.select(*COLUMNS)).join(last.select("kota", "bulan"), ["kota", "bulan"], "left_anti")
    final_export = applied.select(F.max(F.struct("diekspor_pada", "export_id")).alias("x"))
    return kept.drop("bulan").unionByName(new_rows), final_export


def revenue_reload_replay(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Replay per-file month reloads in export order; records the last applied export so a
    restart resumes after it."""
    store = revenue_store(spark, data_dir, store_root)
    marker = store.last_marker("replay_pendapatan_harian")
    after = None
    if marker:
        at, export_id = marker.split("|")
        after = (at, int(export_id))
    model = SalesModel.read(spark, data_dir)
    months = distinct_values(model.daily_per_export().select("bulan"))
    in_scope = store.read_partitions(TABLE, "bulan", months).drop("bulan")
    table, last = export_replay(in_scope, model, after)
    store.replace_partitions(TABLE, with_month(table), ["bulan"], months)
    row = last.first()["x"]
    if row is not None:
        store.mark("replay_pendapatan_harian", f"{row['diekspor_pada'].isoformat(sep=' ')}|{row['export_id']}")
    return store.read(TABLE).select(*COLUMNS)


# -- profiles of the stored table ------------------------------------------------------

def daily_totals(revenue: DataFrame) -> DataFrame:
    """One row per (kota, tanggal): stored rows of the same day summed."""
    return revenue.groupBy("kota", "tanggal").agg(F.sum("total_pendapatan").alias("total_pendapatan"))


def monthly_revenue_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per outlet with the change against the previous calendar month."""
    revenue = read_table(spark, data_dir, TABLE)
    months = (revenue.groupBy("kota", F.trunc("tanggal", "month").alias("bulan"))
              .agg(F.count_distinct("tanggal").alias("hari"), F.sum("total_pendapatan").alias("total")))
    prev = months.select("kota", F.add_months("bulan", 1).alias("bulan"), F.col("total").alias("prev"))
    return (months.join(prev, ["kota", "bulan"], "left")
            .select("kota", "bulan", "hari", "total",
                    F.when(F.col("prev") != 0, F.col("total") / F.col("prev") - 1).alias("perubahan")))


def revenue_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday revenue profile per outlet: days, mean daily total and share of the outlet's total."""
    days = daily_totals(read_table(spark, data_dir, TABLE))
    per_day = (days.groupBy("kota", day_name(F.col("tanggal")).alias("nama_hari"))
               .agg(F.count(F.lit(1)).alias("hari"), whole_mean(F.col("total_pendapatan")).alias("rata_pendapatan"),
                    F.sum("total_pendapatan").alias("_total")))
    site_total = F.sum("_total").over(Window.partitionBy("kota"))
    return per_day.select("kota", "nama_hari", "hari", "rata_pendapatan",
                          F.when(site_total != 0, F.col("_total") / site_total).alias("pangsa"))


def revenue_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates inside each outlet's revenue history with no revenue row."""
    revenue = read_table(spark, data_dir, TABLE, ["kota", "tanggal"])
    spans = revenue.groupBy("kota").agg(F.min("tanggal").alias("a"), F.max("tanggal").alias("b"))
    days = spans.select("kota", F.explode(F.sequence("a", "b")).alias("tanggal"))
    missing = days.join(revenue.distinct(), ["kota", "tanggal"], "left_anti")
    return missing.select("kota", "tanggal", day_name(F.col("tanggal")).alias("nama_hari"))


def top_revenue_days_per_site(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` best revenue days of each outlet, ties to the earlier date."""
    days = daily_totals(read_table(spark, data_dir, TABLE))
    rank = F.row_number().over(Window.partitionBy("kota").orderBy(F.desc("total_pendapatan"), "tanggal"))
    return (days.withColumn("peringkat", rank).where(F.col("peringkat") <= k)
            .select("kota", F.col("peringkat").cast("int").alias("peringkat"), "tanggal", "total_pendapatan"))


# -- reference SQL (DuckDB) for tests ------------------------------------------------

CURRENT_DAILY_SQL = "WITH " + SALES_BASE_SQL + """,
nd AS (SELECT kota, tanggal, sum(jumlah)::bigint AS total_pendapatan FROM cl GROUP BY kota, tanggal)
"""

DAILY_REVENUE_REBUILD_SQL = CURRENT_DAILY_SQL + "SELECT kota, tanggal, total_pendapatan FROM nd"

REVENUE_MONTH_RELOAD_SQL = CURRENT_DAILY_SQL + """
SELECT tanggal, kota, total_pendapatan FROM pendapatan_harian p
WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.kota = p.kota AND v.bulan = date_trunc('month', p.tanggal)::date)
UNION ALL SELECT tanggal, kota, total_pendapatan FROM nd
"""

REVENUE_RECONCILIATION_SQL = CURRENT_DAILY_SQL + """,
st AS (SELECT kota, tanggal, sum(total_pendapatan)::bigint AS tersimpan FROM pendapatan_harian GROUP BY ALL),
bm AS (SELECT DISTINCT kota, date_trunc('month', tanggal)::date AS bulan FROM st
       INTERSECT SELECT DISTINCT kota, date_trunc('month', tanggal)::date FROM nd)
SELECT coalesce(st.kota, nd.kota) AS kota, coalesce(st.tanggal, nd.tanggal) AS tanggal, st.tersimpan,
       nd.total_pendapatan AS baru, nd.total_pendapatan - st.tersimpan AS selisih
FROM st FULL JOIN nd ON st.kota = nd.kota AND st.tanggal = nd.tanggal
WHERE (coalesce(st.kota, nd.kota), date_trunc('month', coalesce(st.tanggal, nd.tanggal))::date) IN (SELECT (kota, bulan) FROM bm)
"""

REVENUE_RELOAD_REPLAY_SQL = "WITH " + SALES_BASE_SQL + """,
d AS (SELECT l.export_id, any_value(l.kota) AS kota, any_value(l.diekspor_pada) AS diekspor_pada, m.bulan,
             CAST(waktu_order AS DATE) AS tanggal, sum(jumlah)::bigint AS total_pendapatan
      FROM l JOIN m USING (export_id) WHERE date_trunc('month', waktu_order)::date = m.bulan
      GROUP BY l.export_id, m.bulan, CAST(waktu_order AS DATE)),
lst AS (SELECT kota, bulan, arg_max(export_id, (diekspor_pada, export_id)) AS export_id FROM d GROUP BY ALL)
SELECT tanggal, kota, total_pendapatan FROM pendapatan_harian p
WHERE NOT EXISTS (SELECT 1 FROM lst WHERE lst.kota = p.kota AND lst.bulan = date_trunc('month', p.tanggal)::date)
UNION ALL SELECT d.tanggal, d.kota, d.total_pendapatan FROM d JOIN lst USING (kota, bulan, export_id)
"""

MONTHLY_REVENUE_BY_SITE_SQL = """
WITH m AS (SELECT kota, date_trunc('month', tanggal)::date AS bulan, count(DISTINCT tanggal) AS hari,
                  sum(total_pendapatan)::bigint AS total FROM pendapatan_harian GROUP BY ALL)
SELECT a.kota, a.bulan, a.hari, a.total,
       CASE WHEN b.total <> 0 THEN a.total / b.total - 1 END AS perubahan
FROM m a LEFT JOIN m b ON a.kota = b.kota AND b.bulan = (a.bulan - INTERVAL 1 MONTH)::date
"""

REVENUE_BY_WEEKDAY_SQL = """
WITH d AS (SELECT kota, tanggal, sum(total_pendapatan) AS t FROM pendapatan_harian GROUP BY ALL),
w AS (SELECT kota, ['Senin','Selasa','Rabu','Kamis','Jumat','Sabtu','Minggu'][isodow(tanggal)] AS nama_hari,
             count(*) AS hari, avg(t) AS rata_pendapatan, sum(t) AS s FROM d GROUP BY ALL)
SELECT kota, nama_hari, hari, rata_pendapatan,
       CASE WHEN sum(s) OVER (PARTITION BY kota) <> 0 THEN s / sum(s) OVER (PARTITION BY kota) END AS pangsa
FROM w
"""

REVENUE_MISSING_DAYS_SQL = """
WITH s AS (SELECT kota, min(tanggal) AS a, max(tanggal) AS b FROM pendapatan_harian GROUP BY kota),
d AS (SELECT kota, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS tanggal FROM s)
SELECT kota, tanggal, ['Senin','Selasa','Rabu','Kamis','Jumat','Sabtu','Minggu'][isodow(tanggal)] AS nama_hari
FROM d WHERE NOT EXISTS (SELECT 1 FROM pendapatan_harian p WHERE p.kota = d.kota AND p.tanggal = d.tanggal)
"""

TOP_REVENUE_DAYS_PER_SITE_SQL = """
WITH d AS (SELECT kota, tanggal, sum(total_pendapatan)::bigint AS total_pendapatan FROM pendapatan_harian GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY kota ORDER BY total_pendapatan DESC, tanggal) AS rn FROM d)
SELECT kota, CAST(rn AS INTEGER) AS peringkat, tanggal, total_pendapatan FROM r WHERE rn <= 5
"""
