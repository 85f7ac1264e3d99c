"""Appending a batch whose schema has gained columns to a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainlake.operators.merge import append_new_columns
from chainlake.session import new_work_dir
from chainlake.sources.store import remove_path, stage_batch


def append_evolving(spark: SparkSession, path: str, batch: DataFrame) -> DataFrame:
    """Append ``batch`` to the Parquet table at ``path`` under the merged schema.

    New columns are appended to the schema and are NULL on old rows; no column
    is ever dropped.  When only columns were added, the batch is appended as
    new files and old files are read with the merged schema.  When a shared
    column changes type, old files cannot be read under the wider type, so the
    table is rewritten once under the merged schema (staged first).
    """
    stored = spark.read.option("mergeSchema", "true").parquet(path)
    merged = append_new_columns(stored, batch)
    old_types = {f.name.lower(): f.dataType for f in stored.schema.fields}
    widened = any(f.name.lower() in old_types and old_types[f.name.lower()] != f.dataType
                  for f in merged.schema.fields)
    if widened:
        staging = new_work_dir(spark, "staged_schema")
        staged = stage_batch(spark, merged, staging)
        staged.write.mode("overwrite").parquet(path)
        remove_path(spark, staging)
    else:
        batch_part = append_new_columns(stored.limit(0), batch)
        batch_part.write.mode("append").parquet(path)
    return (spark.read.schema(merged.schema).option("mergeSchema", "true").parquet(path))
