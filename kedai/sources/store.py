"""A folder of Parquet tables that the loads rewrite safely.

Parquet folders have no transactions, so every rewrite goes through two steps:

1. the new content is written to a fresh staging folder (``_staging/<table>/<run>``),
   and a ``staged`` entry is appended to the store's log;
2. the staged copy is published onto the table (a full overwrite, or a dynamic
   partition overwrite that replaces only the partitions present in the new content),
   and a ``published`` entry is appended.

A job never reads and overwrites the same files in one step. If a run stops between
the two steps, the next access to the table publishes the staged copy again, which is
idempotent, so a rerun after a stop leaves the same table. The log also records job
progress markers (for example the last forecast payload a replay applied).
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

# Upper bound on rows per written file, so one large partition still gives files of bounded size.
MAX_RECORDS_PER_FILE = 2_000_000

LOG_SCHEMA = T.StructType([
    T.StructField("logged_at", T.TimestampNTZType()),
    T.StructField("seq", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("partition_by", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("note", T.StringType()),
])


def distinct_values(df: DataFrame) -> list:
    """The distinct values of a one-column frame of partition keys (calendar months, a small bounded set)."""
    return [r[0] for r in df.distinct().collect()]


class TableStore:
    """Parquet tables under ``root``, rewritten through staging with a progress log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._seq = 0
        # Tables this instance has already recovered or seen; both facts only ever become true.
        self._recovered: set[str] = set()
        self._existing: set[str] = set()
        # The log, read once and then kept current by this instance (one writer per store).
        self._entries: list[dict] | None = None

    # -- paths and reads -------------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        if name in self._existing:
            return True
        try:
            self._table(name)
        except AnalysisException:
            return False
        self._existing.add(name)
        return True

    def _schema(self, name: str) -> T.StructType | None:
        """The columns the table was last written with; an empty table has no file to tell them."""
        notes = [e["note"] for e in self.log_entries(name) if e["event"] == "schema"]
        return T.StructType.fromJson(json.loads(notes[-1])) if notes else None

    def _keep_schema(self, name: str, df: DataFrame) -> None:
        known = self._schema(name)
        if known is None or known.simpleString() != df.schema.simpleString():
            self._log(name, uuid.uuid4().hex, "schema", note=df.schema.json())

    def _table(self, name: str, location: str | None = None) -> DataFrame:
        schema = self._schema(name)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(location or self.path(name))

    def staged_rows(self, name: str, staged: str) -> int:
        """How many rows a staged copy of the table holds."""
        return self._table(name, staged).count()

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Read a table, finishing an interrupted publish first."""
        self.recover(name)
        if schema is not None and not self.exists(name):
            return self.spark.createDataFrame([], schema)
        return self._table(name)

    def read_partitions(self, name: str, column: str, wanted: Sequence) -> DataFrame:
        """Rows of the partitions whose ``column`` value is in ``wanted``, None included.

        The filter is a literal list, so it prunes partitions at planning time.
        """
        cond = F.col(column).isin([v for v in wanted if v is not None])
        if None in wanted:
            cond = cond | F.col(column).isNull()
        return self.read(name).where(cond)

    # -- the log ----------------------------------------------------------------------
    def _log(self, name: str, run_id: str, event: str, mode: str = "", partition_by: Sequence[str] = (),
             location: str = "", note: str = "") -> None:
        """Append one entry; entries are ordered by (logged_at, seq)."""
        self._seq += 1
        row = (dt.datetime.now(), self._seq, name, run_id, event, mode, ",".join(partition_by), location, note)
        entry = self.spark.range(1).select(*[F.lit(v).cast(f.dataType).alias(f.name)
                                             for v, f in zip(row, LOG_SCHEMA.fields)])
        entry.write.mode("append").parquet(f"{self.root}/_log")
        self._read_log().append(dict(zip(LOG_SCHEMA.fieldNames(), row)))

    def _read_log(self) -> list[dict]:
        if self._entries is None:
            try:
                rows = self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/_log").collect()
                self._entries = sorted((r.asDict() for r in rows), key=lambda e: (e["logged_at"], e["seq"]))
            except AnalysisException:
                self._entries = []
        return self._entries

    def log_entries(self, name: str) -> list[dict]:
        """This table's log entries in order."""
        return [e for e in self._read_log() if e["table_name"] == name]

    def mark(self, name: str, note: str) -> None:
        """Record a progress marker for ``name`` (for example the last applied input)."""
        self._log(name, uuid.uuid4().hex, "marker", note=note)

    def report(self, name: str, counts: dict) -> None:
        """Record a load's counts in the log (and the Python log)."""
        note = json.dumps(counts, sort_keys=True, default=str)
        log.info("%s: %s", name, note)
        self._log(name, uuid.uuid4().hex, "counts", note=note)

    def last_marker(self, name: str) -> str | None:
        markers = [e for e in self.log_entries(name) if e["event"] == "marker"]
        return markers[-1]["note"] if markers else None

    # -- writes -----------------------------------------------------------------------
    def recover(self, name: str) -> None:
        """Publish again any staged copy whose publish did not finish (checked once per instance)."""
        if name in self._recovered:
            return
        self._recovered.add(name)
        staged: dict[str, dict] = {}
        done: set[str] = set()
        for e in self.log_entries(name):
            if e["event"] == "staged":
                staged[e["run_id"]] = e
            elif e["event"] == "published":
                done.add(e["run_id"])
        for run_id, e in staged.items():
            if run_id not in done:
                parts = [p for p in (e["partition_by"] or "").split(",") if p]
                key = [k for k in (e["note"] or "").split(",") if k]
                self._publish(name, run_id, e["location"], e["mode"], parts, key)

    def _publish(self, name: str, run_id: str, staged: str, mode: str, partition_by: Sequence[str],
                 key: Sequence[str] = ()) -> None:
        """Copy the staged rows onto the table. ``key`` names the key of appended rows; for a partition overwrite it
        holds the partitions that are to be left empty."""
        rows = self._table(name, staged)
        if mode == "append" and key and self.exists(name):
            # Appending is made idempotent by skipping rows whose key is already stored.
            stored = self._table(name).select(*key)
            rows = rows.join(stored, list(key), "left_anti").select(*rows.columns)
        writer = rows.write
        if mode == "partitions":
            writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        elif mode == "append":
            writer = writer.mode("append")
        else:
            writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(self.path(name))
        if mode == "partitions":
            # An overwrite by partition leaves those alone that have no new rows, so they are emptied one by one.
            for folder in key:
                rows.limit(0).drop(*partition_by).write.mode("overwrite").parquet(f"{self.path(name)}/{folder}")
        self._existing.add(name)
        self._log(name, run_id, "published", mode, partition_by, staged, ",".join(key))

    def _write(self, name: str, df: DataFrame, mode: str, partition_by: Sequence[str],
               key: Sequence[str] = (), touched: Sequence = ()) -> str:
        self.recover(name)
        self._keep_schema(name, df)
        run_id = uuid.uuid4().hex
        staged = f"{self.root}/_staging/{name}/{run_id}"
        writer = (df.hint("rebalance", *partition_by) if partition_by else df).write.mode("error")
        if partition_by:
            # Staged files are laid out per partition, so publishing them copies file for file.
            writer = writer.partitionBy(*partition_by)
        writer.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(staged)
        if mode == "partitions" and touched:
            filled = {r[0] for r in self._table(name, staged).select(*partition_by).distinct().collect()}
            key = [f"{partition_by[0]}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for v in touched if v not in filled]
        self._log(name, run_id, "staged", mode, partition_by, staged, ",".join(key))
        self._publish(name, run_id, staged, mode, partition_by, key)
        return staged

    def overwrite(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Replace the whole table with ``df``."""
        return self._write(name, df, "overwrite", partition_by)

    def replace_partitions(self, name: str, df: DataFrame, partition_by: Sequence[str], touched: Sequence = ()) -> str:
        """Replace the partitions present in ``df`` and empty the other ``touched`` ones; the rest keep their files."""
        if not self.exists(name):
            return self._write(name, df, "overwrite", partition_by)
        return self._write(name, df, "partitions", partition_by, touched=touched)

    def append(self, name: str, df: DataFrame, key: Sequence[str], partition_by: Sequence[str] = ()) -> str:
        """Add ``df``'s rows to the table, creating it if absent.

        Rows whose ``key`` is already stored are skipped, so publishing the same
        staged rows twice (after a stop) adds them once.
        """
        return self._write(name, df, "append", partition_by, key)

    def ensure(self, name: str, schema: T.StructType, partition_by: Sequence[str] = ()) -> None:
        """Create an empty table with ``schema`` if it does not exist yet."""
        self.seed(name, self.spark.createDataFrame([], schema), partition_by)

    def write_audit(self, name: str, df: DataFrame) -> str:
        """Overwrite an audit table (quarantine, rejects) directly.

        Audit tables are rewritten whole by every run and feed no load, so they skip the
        staging protocol; a stopped run leaves them to be rewritten by the next one.
        """
        df.write.mode("overwrite").parquet(self.path(name))
        self._existing.add(name)
        return self.path(name)

    def seed(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Create the table from ``df`` when it does not exist yet.

        A new table is written in place, after a ``seeding`` log entry: a folder left by an
        interrupted seed (``seeding`` without ``published``) is ours and is written again, while
        a folder this store did not create is never touched.
        """
        self.recover(name)
        events = {(e["run_id"], e["event"]) for e in self.log_entries(name)}
        unfinished = [run for run, event in events if event == "seeding" and (run, "published") not in events]
        if self.exists(name) and not unfinished:
            return
        self._keep_schema(name, df)
        run_id = unfinished[0] if unfinished else uuid.uuid4().hex
        if not unfinished:
            self._log(name, run_id, "seeding", "overwrite", partition_by, self.path(name))
        writer = (df.hint("rebalance", *partition_by) if partition_by else df).write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(self.path(name))
        self._existing.add(name)
        self._log(name, run_id, "published", "overwrite", partition_by, self.path(name))
