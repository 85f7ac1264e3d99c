"""Replacing rows of a stored table: delete+insert, merge upsert, range merge,
and schema evolution by appending columns.

All of them compute the new table state as a DataFrame; writing it back is
left to :mod:`chainlake.sources.store`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def delete_insert(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                  present: DataFrame | None = None) -> DataFrame:
    """Delete every target row whose key occurs in the batch, then insert the batch.

    Keys compare with plain equality, so a NULL key part never matches and
    such rows are never deleted.  ``present`` may give the batch's keys that the
    target has, where these are known.
    """
    batch_keys = batch.select(*keys).distinct() if present is None else present
    kept = target.join(batch_keys, list(keys), "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def merge_upsert(target: DataFrame, source: DataFrame, key: str,
                 predicate: Column | None = None, present: DataFrame | None = None) -> DataFrame:
    """Update target rows matched on ``key`` and insert the rest; never delete.

    Only target rows satisfying ``predicate`` can match; the others stay as
    they are even when the source carries their key.  Expressed as an
    anti-join of the eligible target rows plus the whole source, which is the
    same as a full outer join picking the source side of each match.
    ``present`` may give the source's keys that eligible rows have, where these are known.
    """
    eligible = F.coalesce(predicate, F.lit(False)) if predicate is not None else F.lit(True)
    flagged = target.withColumn("__eligible", eligible)
    source_keys = source.select(key).distinct() if present is None else present
    replaced_away = (flagged.filter("__eligible")
                            .join(source_keys, key, "left_anti")
                            .drop("__eligible"))
    untouchable = flagged.filter(~F.col("__eligible")).drop("__eligible")
    return (untouchable.unionByName(replaced_away)
                       .unionByName(source.select(*target.columns)))


def column_bounds(df: DataFrame, col: str):
    """Inclusive minimum and maximum of ``col`` (one scalar aggregate)."""
    row = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    return (row["lo"], row["hi"]) if row is not None else (None, None)


def range_merge(target: DataFrame, source: DataFrame, key: str, range_col: str) -> DataFrame:
    """Upsert where only target rows inside the source's own range of
    ``range_col`` can match.  An empty source has no bounds and changes nothing."""
    lo, hi = column_bounds(source, range_col)
    if lo is None:
        return target
    return merge_upsert(target, source, key, F.col(range_col).between(F.lit(lo), F.lit(hi)))


_NUMERIC_RANK = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4,
                 T.DecimalType: 5, T.FloatType: 6, T.DoubleType: 7}


def wider_type(a: T.DataType, b: T.DataType) -> T.DataType:
    """The type both values fit in: the same type, the wider number, else text."""
    if a == b:
        return a
    ra, rb = _NUMERIC_RANK.get(type(a)), _NUMERIC_RANK.get(type(b))
    if ra and rb:
        if isinstance(a, T.DecimalType) and isinstance(b, T.DecimalType):
            return T.DoubleType()
        return a if ra >= rb else b
    return T.StringType()


def _as_text(col: Column, dtype: T.DataType) -> Column:
    # Plain decimal digits for numbers, never scientific notation.
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.when(col == F.floor(col), col.cast("decimal(38,0)").cast("string")).otherwise(
            col.cast("string"))
    return col.cast("string")


def append_new_columns(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Bag union of ``target`` and ``batch`` under an evolved schema.

    Columns: the target's in order, then those only the batch has, in batch
    order; names match ignoring case.  A column missing on one side is NULL
    there; a column typed differently takes the wider type.
    """
    t_fields = {f.name.lower(): f for f in target.schema.fields}
    b_fields = {f.name.lower(): f for f in batch.schema.fields}
    order = [f.name for f in target.schema.fields] + \
            [f.name for f in batch.schema.fields if f.name.lower() not in t_fields]
    merged: dict[str, T.DataType] = {}
    for name in order:
        low = name.lower()
        tf, bf = t_fields.get(low), b_fields.get(low)
        merged[name] = (wider_type(tf.dataType, bf.dataType) if tf and bf
                        else (tf or bf).dataType)

    def shape(df: DataFrame, fields: dict[str, T.StructField]) -> DataFrame:
        cols = []
        for name in order:
            f, dtype = fields.get(name.lower()), merged[name]
            if f is None:
                cols.append(F.lit(None).cast(dtype).alias(name))
            elif isinstance(dtype, T.StringType) and not isinstance(f.dataType, T.StringType):
                cols.append(_as_text(F.col(f.name), f.dataType).alias(name))
            else:
                cols.append(F.col(f.name).cast(dtype).alias(name))
        return df.select(*cols)

    return shape(target, t_fields).unionByName(shape(batch, b_fields))
