"""Sales exports to daily revenue.

A point-of-sale export is one file of item lines for one outlet register. Each export is
read as text, its amount column chosen from its header (``net amount`` if present, else
``total amount``), its lines' order times parsed and amounts cleaned. An export reloads
one month: the latest calendar month among its parseable lines. Per outlet, register and
month, the export exported last is the current one.

Scale: the only passes over the (large) line table are one aggregate to
(export, day) and, for line-level outputs, one join with the per-export table. All the
per-export decisions (month, current version) are made on that small aggregate.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kedai.functions.parsing import amount_column_choice, clean_amount, header_names, parse_order_time
from kedai.session import materialize as materialize_frame
from kedai.session import scratch_dir
from kedai.sources.files import dealt_by_file
from kedai.sources.store import TableStore
from kedai.sources.tables import read_table

log = logging.getLogger(__name__)

LINE_COLUMNS = (
    "export_id", "baris", "outlet", "receipt", "order_date", "produk", "qty", "total_amount", "net_amount",
    "payment", "pelanggan", "varian", "catatan",
)

# -- pure functions ------------------------------------------------------------------


def export_headers(exports: DataFrame) -> DataFrame:
    """Per export: normalized header names and the chosen revenue column."""
    kolom = header_names(F.col("header"))
    return exports.select("export_id", kolom.alias("kolom"), amount_column_choice(kolom).alias("kolom_pendapatan"))


def clean_lines(lines: DataFrame, exports: DataFrame, how: str = "inner") -> DataFrame:
    """Sales lines with the parsed order time (``waktu_order``) and the cleaned amount (``jumlah``).

    The amount comes from ``net_amount`` when the export's header names it, else from
    ``total_amount`` - one choice per file, never a per-line fallback. ``how="left"`` keeps
    lines whose export is unknown (their amount is read from ``total_amount``).
    """
    info = exports.select("export_id", "kota", "kasir", "diekspor_pada",
                          F.array_contains(header_names(F.col("header")), "net amount").alias("_net"))
    joined = lines.join(info, "export_id", how)
    amount = F.when(F.coalesce(F.col("_net"), F.lit(False)), F.col("net_amount")).otherwise(F.col("total_amount"))
    return joined.withColumns({
        "waktu_order": parse_order_time(F.col("order_date")),
        "jumlah": clean_amount(amount),
    }).drop("_net")


def export_days(cleaned: DataFrame) -> DataFrame:
    """Per (export, order date): lines, amount sum, zero and negative amounts.

    Lines whose time does not parse form the row with a NULL date. Partial aggregation
    runs before the shuffle, so a hot outlet's many lines collapse per task.
    """
    return (cleaned.groupBy("export_id", F.to_date("waktu_order").alias("tanggal"))
            .agg(F.count(F.lit(1)).alias("baris"), F.sum("jumlah").alias("jumlah"),
                 F.count_if(F.col("jumlah") == 0).alias("nol"), F.count_if(F.col("jumlah") < 0).alias("negatif")))


def export_months(days: DataFrame) -> DataFrame:
    """Per export with a parseable line: ``bulan``, the first day of its latest month."""
    return (days.where(F.col("tanggal").isNotNull())
            .groupBy("export_id").agg(F.max(F.trunc("tanggal", "month")).alias("bulan")))


def month_line_counts(days: DataFrame, months: DataFrame) -> DataFrame:
    """Per export: lines kept in its month, parseable lines outside it and unparseable lines."""
    in_month = F.trunc("tanggal", "month") == F.col("bulan")
    return (days.join(months, "export_id", "left").groupBy("export_id")
            .agg(F.first("bulan", ignorenulls=True).alias("bulan"),
                 F.sum(F.when(in_month, F.col("baris")).otherwise(0)).alias("baris_dipakai"),
                 F.sum(F.when(F.col("tanggal").isNotNull() & ~F.coalesce(in_month, F.lit(False)),
                              F.col("baris")).otherwise(0)).alias("baris_dibuang"),
                 F.sum(F.when(F.col("tanggal").isNull(), F.col("baris")).otherwise(0)).alias("baris_tidak_valid"),
                 F.sum("baris").alias("baris_total"),
                 F.sum("nol").alias("jumlah_nol"), F.sum("negatif").alias("jumlah_negatif")))


def export_daily_revenue(days: DataFrame, months: DataFrame) -> DataFrame:
    """Per (export, date) in the export's month: the day's amount sum."""
    return (days.join(months, "export_id")
            .where(F.trunc("tanggal", "month") == F.col("bulan"))
            .select("export_id", "tanggal", F.col("jumlah").alias("total_pendapatan"), "bulan"))


def export_versions(months: DataFrame, exports: DataFrame) -> DataFrame:
    """Per (kota, kasir, bulan): the current export (latest export time, then larger id) and
    how many exports cover that month."""
    tagged = months.join(exports.select("export_id", "kota", "kasir", "diekspor_pada"), "export_id")
    return (tagged.groupBy("kota", "kasir", "bulan")
            .agg(F.max_by("export_id", F.struct("diekspor_pada", "export_id")).alias("export_id"),
                 F.count(F.lit(1)).alias("jumlah_versi")))


class SalesModel:
    """The per-export facts of a set of exports and lines, computed once and reused."""

    def __init__(self, lines: DataFrame, exports: DataFrame, materialize: bool = True):
        self.lines = lines
        self.exports = exports
        self.cleaned = clean_lines(lines, exports)
        days = export_days(self.cleaned)
        if materialize:
            # The (export, day) aggregate is small but feeds several branches that prune it
            # differently; computing it once and cutting the lineage keeps the line table to a
            # single scan for all per-export decisions.
            days = materialize_frame(days, "sales-days")
        self.days = days
        self.months = export_months(self.days)
        self.versions = export_versions(self.months, exports)

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> SalesModel:
        return cls(read_table(spark, data_dir, "rincian_penjualan"), read_table(spark, data_dir, "ekspor_penjualan"))

    def daily_per_export(self) -> DataFrame:
        return export_daily_revenue(self.days, self.months)

    def current(self) -> DataFrame:
        """(export_id, kota, kasir, bulan) of every current export."""
        return self.versions.select("export_id", "kota", "kasir", "bulan")

    def current_daily(self) -> DataFrame:
        """Per (kota, tanggal): revenue summed over current exports (one row per day with a kept line)."""
        per_export = self.daily_per_export().join(self.current().select("export_id", "kota"), "export_id")
        return (per_export.groupBy("kota", "tanggal")
                .agg(F.sum("total_pendapatan").alias("total_pendapatan")))

    def current_lines(self, extra: tuple[str, ...] = ()) -> DataFrame:
        """Cleaned lines of current exports inside their export's month, repeats kept.

        ``extra`` names further line columns to carry (for example ``payment``).
        """
        current = self.current().select("export_id", "bulan")
        kept = (self.cleaned.join(current, "export_id")
                .where(F.trunc(F.to_date("waktu_order"), "month") == F.col("bulan")))
        return kept.select("export_id", "baris", "kota", "kasir", F.to_date("waktu_order").alias("tanggal"),
                           "waktu_order", "receipt", "produk", "pelanggan", "jumlah", *extra)


# -- jobs ----------------------------------------------------------------------------


def sales_amount_column_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export: normalized header names and the revenue column it uses."""
    return export_headers(read_table(spark, data_dir, "ekspor_penjualan"))


def sales_line_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sales line (all kept): parsed order time and cleaned amount from the export's column."""
    cleaned = clean_lines(read_table(spark, data_dir, "rincian_penjualan"),
                          read_table(spark, data_dir, "ekspor_penjualan"), how="left")
    return cleaned.select("export_id", "baris", "waktu_order", "jumlah")


def export_latest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export: the month it reloads and how many lines that month keeps or drops."""
    model = SalesModel.read(spark, data_dir)
    counts = month_line_counts(model.days, model.months).where(F.col("bulan").isNotNull())
    return (counts.join(model.exports.select("export_id", "kota", "kasir"), "export_id")
            .select("export_id", "kota", "kasir", "bulan", "baris_dipakai", "baris_dibuang", "baris_tidak_valid"))


def export_version_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current export per outlet, register and month, and the number of versions."""
    return SalesModel.read(spark, data_dir).versions.select("kota", "kasir", "bulan", "export_id", "jumlah_versi")


def stage_daily_revenue(daily: DataFrame, path: str) -> None:
    """Stage daily rows as headed CSV, one folder per export, rows ordered by date."""
    (dealt_by_file(daily, "export_id").sortWithinPartitions("export_id", "tanggal")
     .write.mode("overwrite").option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).partitionBy("export_id").csv(path))


STAGED_DAILY = T.StructType([
    T.StructField("kota", T.StringType()),
    T.StructField("tanggal", T.DateType()),
    T.StructField("total_pendapatan", T.LongType()),
    T.StructField("export_id", T.LongType()),
])


def sales_daily_revenue(spark: SparkSession, data_dir: str, stage_path: str | None = None) -> DataFrame:
    """Daily revenue per export in the export's month; staged as CSV per export, returned from the stage."""
    model = SalesModel.read(spark, data_dir)
    daily = (model.daily_per_export().join(model.exports.select("export_id", "kota"), "export_id")
             .select("export_id", "kota", "tanggal", "total_pendapatan"))
    path = stage_path or scratch_dir(spark, "sales-daily")
    stage_daily_revenue(daily, path)
    staged = (spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False).schema(STAGED_DAILY).csv(path))
    return staged.select("export_id", "kota", "tanggal", "total_pendapatan")


def current_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-level sales fact: cleaned lines counted toward revenue, from current exports only."""
    return SalesModel.read(spark, data_dir).current_lines()


def sales_rejected_lines(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Lines the revenue job ignores (bad order date, or outside the export's month), quarantined."""
    model = SalesModel.read(spark, data_dir)
    tagged = model.cleaned.join(model.months, "export_id", "left").select(
        "export_id", "baris", "order_date",
        F.when(F.col("waktu_order").isNull(), F.lit("tanggal_tidak_valid"))
        .when(F.trunc(F.to_date("waktu_order"), "month") != F.col("bulan"), F.lit("di_luar_bulan"))
        .alias("alasan"))
    rejected = tagged.where(F.col("alasan").isNotNull())
    store = TableStore(spark, store_root or scratch_dir(spark, "store"))
    path = store.write_audit("rincian_penjualan_ditolak", rejected)
    return spark.read.parquet(path)


def repeated_line_groups(lines: DataFrame) -> DataFrame:
    """Groups of two or more lines equal in every column (NULL equal to NULL), with their size.

    Equal lines share (export_id, baris), so a narrow count on those two columns finds the
    candidates first; only candidate lines are shuffled whole to be grouped by every column.
    """
    shared = (lines.groupBy("export_id", "baris").agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") > 1).drop("n"))
    candidates = lines.join(shared, ["export_id", "baris"], "left_semi")
    return (candidates.groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("kali"))
            .where(F.col("kali") > 1))


def sales_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines stored more than once, identical in every field, with how often each occurs."""
    groups = repeated_line_groups(read_table(spark, data_dir, "rincian_penjualan"))
    return groups.select("export_id", "baris", "receipt", "order_date", "kali")


def sales_export_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export: lines, unparseable dates, lines outside its month, zero and negative amounts,
    repeated lines and whether it uses the net amount column."""
    model = SalesModel.read(spark, data_dir)
    counts = month_line_counts(model.days, model.months)
    repeats = (repeated_line_groups(model.lines).groupBy("export_id")
               .agg(F.sum(F.col("kali") - 1).alias("baris_berulang")))
    headers = export_headers(model.exports)
    zero = F.lit(0).cast("bigint")
    return (model.exports.select("export_id", "kota")
            .join(counts, "export_id", "left").join(repeats, "export_id", "left").join(headers, "export_id", "left")
            .select("export_id", "kota",
                    F.coalesce("baris_total", zero).alias("baris_total"),
                    F.coalesce("baris_tidak_valid", zero).alias("tanggal_tidak_valid"),
                    F.coalesce("baris_dibuang", zero).alias("di_luar_bulan"),
                    F.coalesce("jumlah_nol", zero).alias("jumlah_nol"),
                    F.coalesce("jumlah_negatif", zero).alias("jumlah_negatif"),
                    F.coalesce("baris_berulang", zero).alias("baris_berulang"),
                    (F.coalesce(F.col("kolom_pendapatan"), F.lit("")) == "net amount").alias("pakai_net_amount")))


def daily_ticket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per outlet and day: receipts, lines, revenue and mean receipt value of counted lines."""
    lines = SalesModel.read(spark, data_dir).current_lines()
    receipts = (lines.groupBy("kota", "tanggal", "export_id", "receipt")
                .agg(F.count(F.lit(1)).alias("baris"), F.sum("jumlah").alias("pendapatan")))
    return (receipts.groupBy("kota", "tanggal")
            .agg(F.count(F.lit(1)).alias("struk"), F.sum("baris").alias("baris"),
                 F.sum("pendapatan").alias("pendapatan"))
            .withColumn("rata_struk", F.col("pendapatan") / F.col("struk")))


def approx_member_count(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct loyalty members per outlet and month (HyperLogLog++, ``rsd`` error)."""
    lines = SalesModel.read(spark, data_dir).current_lines()
    return (lines.groupBy("kota", F.trunc("tanggal", "month").alias("bulan"))
            .agg(F.approx_count_distinct("pelanggan", rsd).cast("double").alias("anggota")))


def payment_mix_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """How customers pay on weekends, weekdays and days off: per outlet, day type and payment method
    (trimmed, lower-cased; empty or missing as ``tidak diketahui``), lines, revenue and the share of
    that outlet and day type's revenue. Days outside the calendar are weekdays that are not off."""
    lines = SalesModel.read(spark, data_dir).current_lines(extra=("payment",))
    per_day = (lines.groupBy("kota", "tanggal", F.lower(F.trim("payment")).alias("metode"))
               .agg(F.count(F.lit(1)).alias("baris"), F.sum("jumlah").alias("pendapatan")))
    calendar = read_table(spark, data_dir, "hari_libur").select("tanggal", "is_weekend", "is_libur")
    # The calendar is one row per day, so its size is bounded by its day span.
    labelled = per_day.join(F.broadcast(calendar), "tanggal", "left").select(
        "kota", F.when(F.col("is_weekend"), "Weekend").otherwise("Weekday").alias("tipe_hari"),
        F.coalesce(F.col("is_libur"), F.lit(False)).alias("is_libur"),
        F.when(F.coalesce(F.col("metode"), F.lit("")) == "", "tidak diketahui").otherwise(F.col("metode"))
        .alias("metode_bayar"), "baris", "pendapatan")
    mix = (labelled.groupBy("kota", "tipe_hari", "is_libur", "metode_bayar")
           .agg(F.sum("baris").alias("baris"), F.sum("pendapatan").alias("pendapatan")))
    total = F.sum("pendapatan").over(Window.partitionBy("kota", "tipe_hari", "is_libur"))
    return mix.withColumn("pangsa", F.when(total != 0, F.col("pendapatan") / total))


# -- reference SQL (DuckDB) for tests ------------------------------------------------

SALES_BASE_SQL = r"""
e AS (
  SELECT export_id, kota, kasir, diekspor_pada,
         list_transform(string_split(header, ';'), lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))) AS kolom
  FROM ekspor_penjualan),
l AS (
  SELECT r.*, e.kota, e.kasir, e.diekspor_pada,
         CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
              THEN TRY_CAST(replace(order_date, 'T', ' ') AS TIMESTAMP) END AS waktu_order,
         coalesce(CASE WHEN regexp_full_match(replace(replace(
                    CASE WHEN list_contains(e.kolom, 'net amount') THEN net_amount ELSE total_amount END,
                    '.', ''), ',', ''), '-?\d+')
                  THEN TRY_CAST(replace(replace(
                    CASE WHEN list_contains(e.kolom, 'net amount') THEN net_amount ELSE total_amount END,
                    '.', ''), ',', '') AS BIGINT) END, 0) AS jumlah
  FROM rincian_penjualan r JOIN e USING (export_id)),
m AS (SELECT export_id, max(date_trunc('month', waktu_order))::date AS bulan FROM l
      WHERE waktu_order IS NOT NULL GROUP BY export_id),
v AS (SELECT e.kota, e.kasir, m.bulan, arg_max(m.export_id, (e.diekspor_pada, m.export_id)) AS export_id,
             count(*) AS jumlah_versi
      FROM m JOIN e USING (export_id) GROUP BY ALL),
cl AS (SELECT l.*, CAST(l.waktu_order AS DATE) AS tanggal FROM l JOIN v USING (export_id)
       WHERE date_trunc('month', l.waktu_order)::date = v.bulan)
"""

SALES_AMOUNT_COLUMN_CHOICE_SQL = r"""
WITH e AS (SELECT export_id,
    list_transform(string_split(header, ';'), lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))) AS kolom
  FROM ekspor_penjualan)
SELECT export_id, kolom, CASE WHEN list_contains(kolom, 'net amount') THEN 'net amount'
                              WHEN list_contains(kolom, 'total amount') THEN 'total amount' END AS kolom_pendapatan
FROM e
"""

SALES_LINE_CLEANING_SQL = "WITH " + SALES_BASE_SQL + "SELECT export_id, baris, waktu_order, jumlah FROM l"

EXPORT_LATEST_MONTH_SQL = "WITH " + SALES_BASE_SQL + """
SELECT l.export_id, any_value(l.kota) AS kota, any_value(l.kasir) AS kasir, m.bulan,
       count(*) FILTER (WHERE date_trunc('month', waktu_order)::date = m.bulan) AS baris_dipakai,
       count(*) FILTER (WHERE waktu_order IS NOT NULL AND date_trunc('month', waktu_order)::date <> m.bulan)
         AS baris_dibuang,
       count(*) FILTER (WHERE waktu_order IS NULL) AS baris_tidak_valid
FROM l JOIN m USING (export_id) GROUP BY l.export_id, m.bulan
"""

EXPORT_VERSION_SELECTION_SQL = "WITH " + SALES_BASE_SQL + "SELECT kota, kasir, bulan, export_id, jumlah_versi FROM v"

SALES_DAILY_REVENUE_SQL = "WITH " + SALES_BASE_SQL + """
SELECT l.export_id, any_value(l.kota) AS kota, CAST(waktu_order AS DATE) AS tanggal, sum(jumlah)::bigint AS total_pendapatan
FROM l JOIN m USING (export_id) WHERE date_trunc('month', waktu_order)::date = m.bulan
GROUP BY l.export_id, CAST(waktu_order AS DATE)
"""

CURRENT_SALES_LINES_SQL = "WITH " + SALES_BASE_SQL + """
SELECT export_id, baris, kota, kasir, tanggal, waktu_order, receipt, produk, pelanggan, jumlah FROM cl
"""

SALES_REJECTED_LINES_SQL = "WITH " + SALES_BASE_SQL + """
SELECT export_id, baris, order_date,
       CASE WHEN waktu_order IS NULL THEN 'tanggal_tidak_valid' ELSE 'di_luar_bulan' END AS alasan
FROM l LEFT JOIN m USING (export_id)
WHERE waktu_order IS NULL OR date_trunc('month', waktu_order)::date <> m.bulan
"""

SALES_REPEATED_LINES_SQL = """
SELECT export_id, baris, receipt, order_date, count(*) AS kali FROM rincian_penjualan GROUP BY ALL HAVING count(*) > 1
"""

SALES_EXPORT_QUALITY_REPORT_SQL = "WITH " + SALES_BASE_SQL + """,
rep AS (SELECT export_id, sum(n - 1)::bigint AS baris_berulang FROM (
          SELECT export_id, count(*) AS n FROM rincian_penjualan
          GROUP BY export_id, baris, outlet, receipt, order_date, produk, qty, total_amount, net_amount, payment,
                   pelanggan, varian, catatan) GROUP BY export_id),
q AS (SELECT export_id, count(*) AS baris_total, count(*) FILTER (WHERE waktu_order IS NULL) AS tanggal_tidak_valid,
             count(*) FILTER (WHERE waktu_order IS NOT NULL AND date_trunc('month', waktu_order)::date <> m.bulan)
               AS di_luar_bulan,
             count(*) FILTER (WHERE jumlah = 0) AS jumlah_nol, count(*) FILTER (WHERE jumlah < 0) AS jumlah_negatif
      FROM l LEFT JOIN m USING (export_id) GROUP BY export_id)
SELECT e.export_id, e.kota, coalesce(q.baris_total, 0) AS baris_total,
       coalesce(q.tanggal_tidak_valid, 0) AS tanggal_tidak_valid, coalesce(q.di_luar_bulan, 0) AS di_luar_bulan,
       coalesce(q.jumlah_nol, 0) AS jumlah_nol, coalesce(q.jumlah_negatif, 0) AS jumlah_negatif,
       coalesce(rep.baris_berulang, 0) AS baris_berulang, list_contains(e.kolom, 'net amount') AS pakai_net_amount
FROM e LEFT JOIN q USING (export_id) LEFT JOIN rep USING (export_id)
"""

DAILY_TICKET_COUNTS_SQL = "WITH " + SALES_BASE_SQL + """
SELECT kota, tanggal, count(DISTINCT (export_id, coalesce(receipt, chr(0) || 'null'))) AS struk, count(*) AS baris,
       sum(jumlah)::bigint AS pendapatan,
       sum(jumlah) / count(DISTINCT (export_id, coalesce(receipt, chr(0) || 'null'))) AS rata_struk
FROM cl GROUP BY kota, tanggal
"""

PAYMENT_MIX_BY_DAY_TYPE_SQL = "WITH " + SALES_BASE_SQL + """,
pl AS (SELECT cl.kota, CASE WHEN h.is_weekend THEN 'Weekend' ELSE 'Weekday' END AS tipe_hari,
              coalesce(h.is_libur, false) AS is_libur,
              CASE WHEN coalesce(lower(trim(cl.payment)), '') = '' THEN 'tidak diketahui' ELSE lower(trim(cl.payment)) END
                AS metode_bayar, cl.jumlah
       FROM cl LEFT JOIN hari_libur h ON h.tanggal = cl.tanggal),
mx AS (SELECT kota, tipe_hari, is_libur, metode_bayar, count(*) AS baris, sum(jumlah)::bigint AS pendapatan
       FROM pl GROUP BY ALL)
SELECT *, CASE WHEN sum(pendapatan) OVER (PARTITION BY kota, tipe_hari, is_libur) <> 0
               THEN pendapatan / sum(pendapatan) OVER (PARTITION BY kota, tipe_hari, is_libur) END AS pangsa
FROM mx
"""
