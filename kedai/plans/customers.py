"""What customers buy together, and whether they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kedai.plans.sales import SALES_BASE_SQL, SalesModel
from kedai.session import materialize


def basket_kinds(lines: DataFrame) -> DataFrame:
    """Each distinct set of products (``produk``, sorted) on a receipt, with the number of receipts (``struk``).

    Menus are short, so most receipts share their set with many others; what follows works on sets instead of receipts.
    """
    baskets = lines.where(F.col("receipt").isNotNull() & F.col("produk").isNotNull()).groupBy("export_id", "receipt").agg(
        F.array_sort(F.collect_set("produk")).alias("produk"))
    return baskets.groupBy("produk").agg(F.count(F.lit(1)).alias("struk"))


def product_pairs(kinds: DataFrame) -> DataFrame:
    """Pairs of products found in the same basket: how many baskets hold both, their share, and the lift over chance."""
    later = lambda a, i: F.transform(F.slice("produk", i + 2, F.size("produk")), lambda b: F.struct(a.alias("a"), b.alias("b")))
    pairs = kinds.select(F.inline(F.flatten(F.transform("produk", later))), "struk").groupBy("a", "b").agg(F.sum("struk").alias("struk"))
    single = kinds.select(F.explode("produk").alias("p"), "struk").groupBy("p").agg(F.sum("struk").cast("double").alias("n"))
    total = kinds.agg(F.sum("struk").cast("double").alias("total"))
    return (pairs.join(single.select(F.col("p").alias("a"), F.col("n").alias("n_a")), "a")
            .join(single.select(F.col("p").alias("b"), F.col("n").alias("n_b")), "b")
            .crossJoin(F.broadcast(total))  # one row
            .select(F.col("a").alias("produk_a"), F.col("b").alias("produk_b"), "struk",
                    (F.col("struk") / F.col("total")).alias("dukungan"),
                    (F.col("struk") / F.col("n_a") * F.col("total") / F.col("n_b")).alias("lift")))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which products are bought together on one receipt, and how much more often than chance."""
    return product_pairs(materialize(basket_kinds(SalesModel.read(spark, data_dir).current_lines()), "baskets"))


def retention(lines: DataFrame) -> DataFrame:
    """Members by month of first purchase (``kohort``), and how many of them buy ``bulan_ke`` months later."""
    months = lines.where(F.col("pelanggan").isNotNull()).groupBy("pelanggan", F.trunc("tanggal", "month").alias("_month")).agg(
        F.sum("jumlah").alias("jumlah"))
    cohorts = months.withColumn("kohort", F.min("_month").over(Window.partitionBy("pelanggan")))
    number = lambda day: 12 * F.year(day) + F.month(day)
    counts = cohorts.groupBy("kohort", (number("_month") - number("kohort")).cast("int").alias("bulan_ke")).agg(
        F.count(F.lit(1)).alias("anggota"), F.sum("jumlah").alias("pendapatan"))
    # Every member buys in the first month, so the greatest count of a cohort is its size.
    return counts.select("kohort", "bulan_ke", "anggota",
                         (F.col("anggota") / F.max("anggota").over(Window.partitionBy("kohort"))).alias("retensi"), "pendapatan")


def member_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do loyalty members come back: members by first month, and how many buy in each later month."""
    return retention(SalesModel.read(spark, data_dir).current_lines())


# -- reference SQL (DuckDB) for tests ------------------------------------------------

PRODUCTS_BOUGHT_TOGETHER_SQL = "WITH " + SALES_BASE_SQL + """,
b AS (SELECT DISTINCT export_id, receipt, produk FROM cl WHERE receipt IS NOT NULL AND produk IS NOT NULL),
n AS (SELECT count(*) AS total FROM (SELECT DISTINCT export_id, receipt FROM b)),
s AS (SELECT produk, count(*) AS n FROM b GROUP BY produk),
p AS (SELECT x.produk AS a, y.produk AS b, count(*) AS struk
      FROM b x JOIN b y ON x.export_id = y.export_id AND x.receipt = y.receipt AND x.produk < y.produk GROUP BY ALL)
SELECT p.a AS produk_a, p.b AS produk_b, struk, struk / total AS dukungan, struk * total / (x.n * y.n) AS lift
FROM p JOIN s x ON x.produk = p.a JOIN s y ON y.produk = p.b, n
"""

MEMBER_RETENTION_COHORTS_SQL = "WITH " + SALES_BASE_SQL + """,
f AS (SELECT pelanggan, date_trunc('month', min(tanggal))::date AS kohort FROM cl WHERE pelanggan IS NOT NULL GROUP BY ALL),
z AS (SELECT kohort, count(*) AS n FROM f GROUP BY kohort)
SELECT kohort, datediff('month', kohort, tanggal)::integer AS bulan_ke, count(DISTINCT pelanggan) AS anggota,
       count(DISTINCT pelanggan) / any_value(n) AS retensi, sum(jumlah)::bigint AS pendapatan
FROM cl JOIN f USING (pelanggan) JOIN z USING (kohort) GROUP BY ALL
"""
