"""Reading the landed and loaded tables of a data folder.

Each table is a Parquet file or folder named ``<table>.parquet`` inside the folder.
Only the needed columns are selected, so the scan reads just those columns.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None,
               on_missing: str = "error", schema: T.StructType | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``.

    A missing table raises ``PATH_NOT_FOUND`` by default; with ``on_missing="empty"`` it
    gives an empty frame of ``schema`` instead (for inputs that may legitimately be absent).
    """
    try:
        df = spark.read.parquet(table_path(data_dir, name))
    except AnalysisException:
        if on_missing != "empty" or schema is None:
            raise
        df = spark.createDataFrame([], schema)
    return df.select(*columns) if columns else df


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a whole database table or view through JDBC (the driver jar must be on the classpath)."""
    return spark.read.jdbc(url, table, properties=properties or {})
