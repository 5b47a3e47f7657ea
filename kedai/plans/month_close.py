"""Month close: whether every register has delivered the whole month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.plans.sales import SALES_BASE_SQL, SalesModel

REGISTER = ["kota", "kasir"]


def incomplete_months(exports: DataFrame, months: DataFrame, versions: DataFrame) -> DataFrame:
    """Registers and months whose sales exports are missing, incomplete or counted for another month.

    An export names the month in which its period ends. ``months`` holds the month that each export's lines belong to,
    ``versions`` the current export of each register and month. A register is checked from its own first month on, for
    every month that any export names. ``masalah`` is the first fault that applies: ``tidak_ada`` (no export names the
    month), ``salah_bulan`` (none of those that do counts for it) or ``sebagian`` (the current one leaves out a day).
    """
    named = exports.withColumn("bulan", F.trunc("periode_akhir", "month"))
    current = versions.select(*REGISTER, "bulan", "export_id", F.lit(True).alias("_current"))
    whole = (F.col("periode_mulai") <= F.col("bulan")) & (F.col("periode_akhir") >= F.last_day("bulan"))
    delivered = named.join(current, [*REGISTER, "bulan", "export_id"], "left").groupBy(*REGISTER, "bulan").agg(
        F.max_by("export_id", F.struct("diekspor_pada", "export_id")).alias("export_id"),
        F.count("_current").alias("_current"), F.count_if(F.col("_current") & whole).alias("_whole"))
    first = named.groupBy(*REGISTER).agg(F.min("bulan").alias("_first"))
    every_month = F.broadcast(named.select("bulan").distinct())  # one row per calendar month
    fault = (F.when(F.col("export_id").isNull(), "tidak_ada").when(F.col("_current") == 0, "salah_bulan")
             .when(F.col("_whole") == 0, "sebagian"))
    return (first.join(every_month, F.col("bulan") >= F.col("_first")).join(delivered, [*REGISTER, "bulan"], "left")
            .withColumn("masalah", fault).where(F.col("masalah").isNotNull())
            .join(months.select("export_id", F.col("bulan").alias("bulan_terbaca")), "export_id", "left")
            .select(*REGISTER, "bulan", "masalah", "export_id", "bulan_terbaca"))


def sales_month_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which registers' sales exports leave a month's revenue incomplete."""
    model = SalesModel.read(spark, data_dir)
    return incomplete_months(model.exports, model.months, model.versions)


# -- reference SQL (DuckDB) for tests ------------------------------------------------

SALES_MONTH_CHECK_SQL = "WITH " + SALES_BASE_SQL + """,
x AS (SELECT *, date_trunc('month', periode_akhir)::date AS named FROM ekspor_penjualan),
r AS (SELECT kota, kasir, min(named) AS awal FROM x GROUP BY ALL),
g AS (SELECT r.kota, r.kasir, b.named AS bulan FROM r, (SELECT DISTINCT named FROM x) b WHERE b.named >= r.awal),
c AS (SELECT g.*, (SELECT arg_max(export_id, (diekspor_pada, export_id)) FROM x
                   WHERE x.kota = g.kota AND x.kasir = g.kasir AND x.named = g.bulan) AS export_id,
             (SELECT max(v.export_id) FROM v WHERE v.kota = g.kota AND v.kasir = g.kasir AND v.bulan = g.bulan) AS kini
      FROM g),
f AS (SELECT c.*, CASE WHEN c.export_id IS NULL THEN 'tidak_ada'
                       WHEN k.export_id IS NULL OR k.named <> c.bulan THEN 'salah_bulan'
                       WHEN k.periode_mulai > c.bulan OR k.periode_akhir < last_day(c.bulan) THEN 'sebagian' END AS masalah
      FROM c LEFT JOIN x k ON k.export_id = c.kini)
SELECT kota, kasir, f.bulan, masalah, export_id, m.bulan AS bulan_terbaca FROM f LEFT JOIN m USING (export_id)
WHERE masalah IS NOT NULL
"""
