"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainlake.sources.store import COMPRESSION
from chainlake.sources.tables import path_exists

BATCH_COLUMN = "_batch_id"


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet files landing in ``path``, in arrival order."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def land(spark: SparkSession, batch: DataFrame, bronze: str, batch_id: int) -> DataFrame:
    """Write a micro-batch's rows to the bronze table under its batch id.

    Overwriting only that batch's partition makes a replayed batch land the
    same rows again instead of twice.
    """
    (batch.withColumn(BATCH_COLUMN, F.lit(batch_id))
          .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION)
          .partitionBy(BATCH_COLUMN).parquet(bronze))
    return spark.read.parquet(bronze).filter(F.col(BATCH_COLUMN) == batch_id).drop(BATCH_COLUMN)


def landed(spark: SparkSession, bronze: str, schema: T.StructType) -> DataFrame | None:
    """Every row landed so far (all batches)."""
    if not path_exists(spark, bronze):
        return None
    return spark.read.schema(schema).parquet(bronze).drop(BATCH_COLUMN)


def run_available(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None],
                  name: str, output_mode: str = "append") -> None:
    """Process everything available through ``handler``, then stop."""
    query = (stream.writeStream.queryName(name).option("checkpointLocation", checkpoint).outputMode(output_mode)
                   .trigger(availableNow=True).foreachBatch(handler).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
