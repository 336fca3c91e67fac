"""Session helpers: a sensible local session and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "landfall") -> SparkSession:
    """A local session configured like the cluster jobs expect (AQE on, UTC, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint folder). Only a local-mode session without one gets a fresh
    folder of its own; a cluster session without one is an error, because a
    machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="landfall-ckpt-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/landfall/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df, drop_shuffles: bool = False):
    """Writes ``df`` once to the shared checkpoint folder and cuts its lineage.

    Used where one result feeds several writes, so that the work behind it
    runs once and a lost executor costs a re-read, not a recomputation.
    With ``drop_shuffles``, Spark deletes that work's shuffle files at once and not
    when the driver happens to collect garbage (from Spark 4.1 on; older versions ignore it).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    if not drop_shuffles:
        return df.checkpoint()
    before = spark.conf.get(_DROP_SHUFFLES, None)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        return df.select("*").checkpoint()  # the setting holds for data frames made under it
    finally:
        if before is None:
            spark.conf.unset(_DROP_SHUFFLES)
        else:
            spark.conf.set(_DROP_SHUFFLES, before)


def stored(df):
    """Like :func:`materialize`, but the work runs once: the rows are written as Parquet and read back, maybe in other partitions."""
    path = scratch_folder(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
