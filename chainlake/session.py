"""Session settings the jobs rely on, and where jobs keep their working files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job needs regardless of who built the session:
# UTC wall clock, timestamps written as INT64 micros (so Parquet min/max
# statistics exist and time filters can skip row groups), runtime re-planning.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply :data:`SESSION_SETTINGS` to a session owned by someone else."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def bound_batches(spark: SparkSession) -> None:
    """Let Spark pass texts to Python in batches of a few megabytes.

    By default a batch may hold 64 MB, which every running task keeps several times, in
    the JVM and in its Python worker.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write staged batches, stored tables of one-off runs and stream
    checkpoints below it.  The setting must name storage every executor can
    reach; it is read from the session and never invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return current.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below :func:`work_root` for one run."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialise(df: DataFrame, name: str = "step") -> DataFrame:
    """Write ``df`` once below :func:`work_root` and return it read back.

    Later steps start from the written files, so a lost executor costs nothing
    that came before, and the shuffle files of the steps so far are released
    when the write ends.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    release = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(release, "false")
    spark.conf.set(release, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(release, before)
    return spark.read.schema(df.schema).parquet(path)
