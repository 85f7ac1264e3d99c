"""Keep one row per key: the latest by an ordering, with a deterministic tie-break."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlake.operators.joins import is_small
from chainlake.session import materialise


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   tiebreak: Sequence[Column] = ()) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order``, then ``tiebreak``.

    NULL sorts below every value, and NULL keys form one group.  Spark keeps only
    the best row per key of each task before the shuffle, so a hot key (or the
    NULL key) costs one row per task, and columns that nobody uses afterwards are
    not read.  Rows that agree in all sort columns are interchangeable; callers
    name enough of them.  Descending or NULLS-first orderings are expressed by
    the caller through negation or ``coalesce``.
    """
    best_first = Window.partitionBy(*keys).orderBy(*[c.desc_nulls_last() for c in [*order, *tiebreak]])
    return df.withColumn("__place", F.row_number().over(best_first)).filter("__place = 1").drop("__place")


def latest_whole_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                      max_repeated: int) -> DataFrame:
    """The rows of :func:`latest_per_key`, for wide rows that seldom share their keys.

    A row whose keys' hash occurs once is the latest of its keys, so it stays where it
    is; only the others are shuffled.  With more than ``max_repeated`` repeated hashes
    all rows are.
    """
    hashed = df.withColumn("__hash", F.xxhash64(*keys))
    repeated = materialise(hashed.groupBy("__hash").count().filter("count > 1").select("__hash"), "repeated")
    if not is_small(repeated, max_repeated):
        return latest_per_key(df, keys, order)
    repeated = F.broadcast(repeated)
    versions = latest_per_key(hashed.join(repeated, "__hash", "left_semi"), keys, order)
    return hashed.join(repeated, "__hash", "left_anti").unionByName(versions).drop("__hash")


def distinct_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The distinct values of ``keys``."""
    return df.select(*keys).distinct()


def descending_text(col: Column) -> Column:
    """A sort key that orders text in reverse (code point) order.

    Used inside a maximum to prefer the smallest text: each character is
    negated, and a trailing sentinel keeps a prefix ahead of its extensions.
    """
    codes = F.transform(F.split(col, ""), lambda c: -F.ascii(c))
    return F.concat(codes, F.array(F.lit(1)))
