"""Landed raw files: point-of-sale exports (semicolon CSV) and forecast responses (JSON).

A sales export is read with every field as text, never inferring types, since inference
would turn ``25.000`` into 25.0. Header names are trimmed and lower-cased (inner spaces
kept), and the revenue column is chosen per file: ``net amount`` if the file has it,
else ``total amount``. Files with different headers bind columns by position in one CSV
scan, so each header layout is read on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.functions.parsing import clean_amount, parse_order_time
from kedai.schemas import FORECAST_BODY


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its name with outer white space removed, lower-cased."""
    return df.toDF(*[c.strip().lower() for c in df.columns])


def first_present(df: DataFrame, names: Sequence[str]) -> str:
    """The first of ``names`` that is a column of ``df`` (a per-file choice, not a per-row one)."""
    for name in names:
        if name in df.columns:
            return name
    raise ValueError(f"none of {list(names)} in {df.columns}")


def read_sales_export(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read semicolon-separated export files sharing one header layout, every field as text.

    Returns the lines with normalized column names; a missing path raises ``PATH_NOT_FOUND``.
    """
    df = (spark.read.option("header", True).option("sep", ";").option("inferSchema", False)
          .option("escape", '"').option("multiLine", True)
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .csv(path if isinstance(path, str) else list(path)))
    return normalize_headers(df)


def export_amounts(lines: DataFrame, date_col: str = "order date",
                   amount_cols: Sequence[str] = ("net amount", "total amount")) -> DataFrame:
    """Order time and cleaned amount of each line of one export layout.

    Lines whose order time does not parse are kept with a NULL ``waktu_order``.
    """
    amount = first_present(lines, amount_cols)
    return lines.select(parse_order_time(F.col(f"`{date_col}`")).alias("waktu_order"),
                        clean_amount(F.col(f"`{amount}`")).alias("jumlah"))


def read_forecast_files(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Landed forecast responses, one JSON document per file, against the fixed body schema.

    Adds the file path as ``berkas``; documents without ``hourly`` keep a NULL one and are
    rejected downstream like any invalid payload.
    """
    df = spark.read.schema(FORECAST_BODY).option("multiLine", True).json(path if isinstance(path, str) else list(path))
    codes = F.transform(F.col("hourly.weather_code"), lambda x: F.when(x == F.floor(x), x.try_cast("int")))
    return df.select(F.col("_metadata.file_path").alias("berkas"),
                     F.when(F.col("hourly").isNotNull(), F.col("hourly").withField("weather_code", codes))
                     .alias("hourly"))
