"""Session helpers: a local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "kedai") -> SparkSession:
    """A local-mode session with the settings the jobs expect (AQE on, UI off, UTC)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a
    local-mode session without one gets a fresh temporary folder; on a cluster an
    unset folder is an error, since a machine-local path would not be shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:  # a Spark Connect session has no SparkContext; the conf setting is all there is
        if not root:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster") from None
        return root
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="kedai-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/kedai/{purpose}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (for ``mapInPandas`` and friends).

    Zips the package once per application and adds it with ``addPyFile``, the same as
    passing it to ``--py-files``.
    """
    import pathlib
    import zipfile

    import kedai

    try:
        sc = spark.sparkContext
        app = sc.applicationId
    except Exception:  # a Spark Connect session ships code as artifacts instead
        sc, app = None, spark.sessionId if hasattr(spark, "sessionId") else "connect"
    if app in _SHIPPED:
        return
    root = pathlib.Path(kedai.__file__).resolve().parent
    archive = pathlib.Path(tempfile.mkdtemp(prefix="kedai-pkg-")) / "kedai.zip"
    with zipfile.ZipFile(archive, "w") as zf:
        for path in sorted(root.rglob("*.py")):
            zf.write(path, path.relative_to(root.parent))
    if sc is not None:
        sc.addPyFile(str(archive))
    else:
        spark.addArtifacts(str(archive), pyfile=True)
    _SHIPPED.add(app)


def materialize(df, purpose: str):
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage like ``checkpoint()``, but computes the data a single time and keeps
    it readable if an executor is lost.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
