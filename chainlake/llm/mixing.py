"""Mix the sources of a corpus to target weights by Pareto order sampling.

Each source gets a target in words.  The whole part of target / source size is the
number of copies that every document of the source is certain of; the rest is drawn.
A document with inclusion probability p gets the rank

    (u / (1 - u)) / (p / (1 - p)),    u uniform, fixed by doc_id and seed,

and the lowest ranks of a source are taken until its words are used up, so the sample's
size is fixed and does not vary with the draw.  The document at the border is cut.

Null texts and texts without words have size 0 and are taken 0 times; null sources are a
source of their own; rows that agree in doc_id and size are interchangeable; an empty
table gives an empty mix.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlake.session import materialise

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
SEED = 20
# A source's documents are counted in so many classes of rank; only the class at the
# border of the sample is put in order.
CLASSES = 4096


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE,
                   most: int = MOST_COPIES) -> DataFrame:
    """``(source, source_size)`` with the words each source is to give, ``target``.

    Sources by code point, null last, get the weights in turn and split ``share`` times
    all words.  A source gives at most ``most`` times its words; what it leaves goes to the
    others by weight.  With the sources in order of the level (words per unit of weight) at
    which they are full, the level after the full ones is the greatest that any prefix gives.
    One row per source goes through one task.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1)) \
                   .withColumn("full", most * F.col("source_size"))
    everyone = Window.partitionBy()
    before = (Window.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last())
                    .rowsBetween(Window.unboundedPreceding, -1))
    total = F.sum("source_size").over(everyone) * F.lit(float(share))
    left = total - F.coalesce(F.sum("full").over(before), F.lit(0))
    weight_left = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = F.max("level").over(everyone)
    return (weighed.withColumn("level", left / weight_left)
                   .withColumn("target", F.least(F.col("full").cast("double"), F.col("weight") * level))
                   .select("source", "source_size", "target"))


def uniform(*keys: str | Column, seed: int = SEED) -> Column:
    """A number between 0 and 1 (both excluded) that the keys and the seed fix."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 12)
    return (bits + 0.5) / float(1 << 52)


def pareto_rank(u: Column, p: Column) -> Column:
    """The odds of ``u`` over the odds of ``p``, mapped from 0..infinity to 0..1 in order."""
    ratio = (u / (1 - u)) / (p / (1 - p))
    return ratio / (1 + ratio)


def mix_sources(documents: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE,
                most: int = MOST_COPIES, seed: int = SEED) -> DataFrame:
    """``(doc_id, source, size, source_size, target, taken)`` per document: the words it
    has, its source has, its source is to give, and the mix takes (repeats counted)."""
    sized = materialise(documents.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mix")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # Stored, so that Spark knows the size and broadcasts a small one past a large source.
    sources = materialise(source_targets(sources, weights, share, most)
                          .withColumn("whole", F.floor(copies)).withColumn("chance", copies - F.floor(copies))
                          .withColumn("rest", F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long")), "sources")

    def with_source(rows: DataFrame, of: DataFrame) -> DataFrame:
        return rows.join(of.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")

    ranked = (with_source(sized, sources)
              .withColumn("rank", F.when(F.col("chance") > 0, pareto_rank(uniform("doc_id", "size", seed=seed), F.col("chance"))).otherwise(1.0))
              .withColumn("class", F.least(F.floor(F.col("rank") * CLASSES), F.lit(CLASSES - 1))))
    upto = Window.partitionBy("source").orderBy("class")
    border = materialise(ranked.groupBy("source", "class").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
                               .withColumn("before", F.sum("words").over(upto) - F.col("words"))
                               .filter(F.col("before") <= F.col("rest"))
                               .groupBy("source").agg(F.max(F.struct("class", "before")).alias("border")), "borders")
    drawn = with_source(ranked, border)
    at = F.col("border.class")
    in_order = Window.partitionBy("source").orderBy("rank", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    room = F.col("rest") - F.col("border.before") - F.coalesce(F.sum("size").over(in_order), F.lit(0))
    clear = drawn.filter(F.col("class") != at).withColumn("extra", F.when(F.col("class") < at, F.col("size")).otherwise(0))
    cut = drawn.filter(F.col("class") == at).withColumn("extra", F.greatest(F.lit(0), F.least(F.col("size"), room)))
    return clear.unionByName(cut).select("doc_id", "source", "size", "source_size", "target",
                                         (F.col("whole") * F.col("size") + F.col("extra")).cast("long").alias("taken"))


def mixed_texts(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """The corpus that a mix of :func:`mix_sources` describes: every document, all columns,
    once per copy taken, the last copy cut to the words left.  ``doc_id`` must be unique."""
    columns = documents.columns
    plan = mix.filter("taken > 0").select(F.col("doc_id").alias("__id"), F.col("size").alias("__size"), F.col("taken").alias("__taken"))
    words = F.regexp_extract_all("text", F.lit(f"({WORD})"), F.lit(1))
    part = F.expr("__taken % __size").cast("int")
    texts = F.concat(F.array_repeat("text", F.floor(F.col("__taken") / F.col("__size")).cast("int")),
                     F.when(part > 0, F.array(F.array_join(F.slice(words, F.lit(1), part), " "))).otherwise(F.array().cast("array<string>")))
    return (documents.join(plan, F.col("doc_id") == F.col("__id")).withColumn("__text", F.explode(texts))
                     .withColumn("text", F.col("__text")).select(*columns))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix of all ``documents`` takes from each."""
    return mix_sources(spark.read.parquet(f"{root}/documents.parquet")).drop("source")
