"""Scans of upstream relations and of a job's own stored state.

A table is addressed by a storage root plus a logical name, so the same job
runs against development and production roots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from chainlake import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Scan an upstream relation by logical name with its declared schema."""
    schema = schema or schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_target(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The stored state of an incremental table, or ``None`` when absent.

    With the declared schema no file footer has to be read first; columns that older
    files lack are null.
    """
    if not path_exists(spark, path):
        return None
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def read_seed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load a small lookup file (CSV with a header) with a declared schema."""
    return spark.read.csv(path, header=True, schema=schema)


def read_seed_or_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A small lookup kept by hand: ``<root>/<name>.csv`` if there is one, else the table."""
    seed = f"{root.rstrip('/')}/{name}.csv"
    if path_exists(spark, seed):
        return read_seed(spark, seed, schemas.TABLES[name])
    return read_table(spark, root, name)
