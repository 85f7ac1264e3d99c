"""Remove repeated lines: an exact set-similarity join over the words of lines.

A line is the set of its words.  Lines with equal sets are one class, represented by
the first of them (by document id, then line number).  Two classes match when the
Jaccard similarity of their sets is at least the threshold; then the later one is
removed, and so are all later lines of either class.  What is left of the corpus is the
first line of every class that matches no earlier one.

The join orders the words of a line from rare to common.  Similar sets must share a
word in a short prefix, so only lines that meet there are compared.  Length, position
and a parity bitmap (which never misses a match) thin them out, and the rest is
verified on the words themselves, for which the texts are read again.  A line needs only
one earlier match to go, so each word's list proposes the earliest few candidates of each
line.  Lines whose proposals all fail and that had more candidates are compared with all
of them inside the lists.  For that, the lists are first cut down to the lines that take
part in any such pair, and only these get their word sets.  Groups of copies therefore
cost memory and disk in proportion to their size.

Steps that need a small part of the corpus first pass it through a sieve, a bitmap of
fixed size that every task holds, so that the rest of the texts and lists is not moved.

Lines without words stay.  Null texts have no lines.  Rows that share an id are taken
to be the same document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainlake.llm.words import distinct, mix, word_blocks
from chainlake.session import bound_batches, materialise

SIMILARITY = 0.8
WORDS = r"[^ \t\x0B\f\r\n]+"
# A word is known by 44 bits of its hash, so that it fits one number with its line in a
# block.  The upper bits name a bucket; words are counted per bucket, a table of fixed
# size: any fixed order of words gives a right join, a better one fewer candidates.
WORD_BITS = np.uint64(44)
COUNT_BITS = 20
TAIL_BITS = np.uint64(24)
COUNT_ROW = 4096
PAIRS_AT_ONCE = 20_000
PROPOSED = 4
SIEVE_BITS = 26
SIEVE_ROW = 4096  # bytes in a bitmap of Spark's bitmap functions
LINE = "key long, doc_id long, line int, words int, odd long, even long, prefix array<long>"


def _lines(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The lines of a batch that are not empty, with the row and line number of each."""
    split = pc.split_pattern(batch.column("text"), "\n")
    lines, row = split.flatten(), pc.list_parent_indices(split).to_numpy()
    number = np.arange(len(row)) - np.searchsorted(row, row)
    filled = np.flatnonzero(pc.binary_length(lines).to_numpy())
    return lines.take(pa.array(filled)), row[filled], number[filled]


def _word_ranks(texts: DataFrame) -> tuple[np.ndarray, int]:
    """The place of each hash bucket of words, from rare to common over all texts, and how
    many buckets hold at most one word of the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, dtype=np.int64)
        for batch in batches:
            for block in word_blocks(batch.column("text")):
                np.add.at(total, (block.hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64), 1)
        yield rows(range(len(total) // COUNT_ROW), total)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            counts = batch.column("counts").flatten().to_numpy().reshape(-1, COUNT_ROW)
            for part, row in zip(batch.column("part").to_pylist(), counts):
                sums[part] = sums.get(part, 0) + row
        if sums:
            yield rows(sums, np.concatenate(list(sums.values())))

    def rows(parts, counts: np.ndarray) -> pa.RecordBatch:
        lists = pa.ListArray.from_arrays(np.arange(0, len(counts) + 1, COUNT_ROW, dtype=np.int32), pa.array(counts))
        return pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), lists], ["part", "counts"])

    schema = "part int, counts array<long>"
    found = texts.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).toArrow()
    total = np.zeros(1 << COUNT_BITS, dtype=np.int64)
    for part, counts in zip(found["part"].to_pylist(), found["counts"]):
        total[part * COUNT_ROW:(part + 1) * COUNT_ROW] = counts.values.to_numpy()
    ranks = np.empty(len(total), dtype=np.uint32)
    ranks[np.argsort(total, kind="stable")] = np.arange(len(total), dtype=np.uint32)
    return ranks, int((total <= 1).sum())


def line_classes(texts: DataFrame, threshold: float) -> DataFrame:
    """The first line of every set of words: its number of words, their parity bitmap, and
    the prefix of rare words of which any similar line shares one."""
    ranks, single = _word_ranks(texts)
    shared = texts.sparkSession.sparkContext.broadcast(ranks)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, row, number = _lines(batch)
            for block in word_blocks(lines):
                if not len(block.hashes):
                    continue
                owner = np.repeat(np.arange(len(block), dtype=np.uint64), np.diff(block.offsets))
                rank = shared.value[(block.hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64)].astype(np.uint64)
                tail = (block.hashes >> np.uint64(20)) & np.uint64((1 << 24) - 1)
                both = distinct((owner << WORD_BITS) | (rank << TAIL_BITS) | tail)
                owner, word = (both >> WORD_BITS).astype(np.int64), both & np.uint64((1 << 44) - 1)
                start = np.flatnonzero(np.diff(owner, prepend=-1))
                size = np.diff(np.append(start, len(owner)))
                mixed = mix(word)
                bit, odd = np.uint64(1) << (mixed & np.uint64(63)), (mixed & np.uint64(64)) > 0
                length = size - np.ceil(threshold * size - 1e-9).astype(np.int64) + 1
                kept = np.arange(len(owner)) < np.repeat(start + length, size)
                kept &= (word >> TAIL_BITS) >= np.uint64(single)  # a word that occurs once is not shared
                ends = np.concatenate([[0], np.cumsum(np.add.reduceat(kept.astype(np.int32), start))])
                prefix = pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(word[kept].view(np.int64)))
                at = owner[start] + block.first
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.add.reduceat(mixed, start).view(np.int64)), batch.column("doc_id").take(pa.array(row[at])),
                     pa.array(number[at], pa.int32()), pa.array(size, pa.int32()),
                     *[pa.array(np.bitwise_xor.reduceat(np.where(side, bit, np.uint64(0)), start).view(np.int64))
                       for side in (odd, ~odd)], prefix],
                    ["key", "doc_id", "line", "words", "odd", "even", "prefix"])

    first = F.min(F.struct("doc_id", "line", "words", "odd", "even", "prefix"))
    return texts.mapInArrow(describe, LINE).groupBy("key").agg(first.alias("first")).select("first.*")


def _common(sets: pa.ListArray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many words each pair of sets shares."""
    out = []
    for first in range(0, len(left), PAIRS_AT_ONCE):
        words = []
        for side in (left[first:first + PAIRS_AT_ONCE], right[first:first + PAIRS_AT_ONCE]):
            lists = sets.take(pa.array(side))
            pair = pc.list_parent_indices(lists).to_numpy().astype(np.uint64)
            words.append((pair << WORD_BITS) | lists.flatten().to_numpy().view(np.uint64))
        words = np.sort(np.concatenate(words))
        again = words[1:][words[1:] == words[:-1]] >> WORD_BITS
        out.append(np.bincount(again.astype(np.int64), minlength=len(side)))
    return np.concatenate(out) if out else np.zeros(0, dtype=np.int64)


def _per_word(postings: DataFrame, work: Callable[[pa.Table], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """Apply ``work`` to tables of postings that hold whole lists, one list per word, each
    in the order of its lines."""

    def in_order(table: pa.Table) -> pa.Table:
        # Spark sorts by one number much faster than by three.
        return table.take(pa.array(np.lexsort([table[c].to_numpy() for c in ("line", "doc_id", "word")])))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest is not None else table
            word = table["word"].to_numpy()
            cut = int(np.searchsorted(word, word[-1])) if len(word) else 0  # the last list may go on
            if cut:
                yield from work(in_order(table.slice(0, cut)))
            rest = table.slice(cut)
        if rest is not None:
            yield from work(in_order(rest))

    return postings.repartition("word").sortWithinPartitions("word").mapInArrow(meet, schema)


def _filter(table: pa.Table, threshold: float) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that tells which pairs of postings may match by length, position and
    parity bitmap."""
    size, place = (table[c].to_numpy() for c in ("words", "place"))
    odd, even = (table[c].to_numpy().view(np.uint64) for c in ("odd", "even"))  # bits of signed numbers count wrongly

    def fits(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        a, b = size[left], size[right]
        out = np.minimum(a, b) >= threshold * np.maximum(a, b) - 1e-9
        at = np.flatnonzero(out)  # length alone rules out most pairs
        left, right, a, b = left[at], right[at], a[at], b[at]
        shared = np.ceil(threshold / (1 + threshold) * (a + b) - 1e-9)
        out[at] = ((np.minimum(place[left], place[right]) + np.minimum(a - place[left], b - place[right]) >= shared)
                   & (np.bitwise_count(odd[left] ^ odd[right]).astype(int)
                      + np.bitwise_count(even[left] ^ even[right]) <= a + b - 2 * shared))
        return out

    return fits


def _candidates(postings: DataFrame, threshold: float) -> DataFrame:
    """``(doc_id, line, to_doc, to_line, more)``: per word and line the earliest lines before
    it that may match, and whether there may be more of them.  If postings have a ``set`` of
    words, only those marked ``open`` look for a partner, and it is one that does match."""
    exact = "set" in postings.columns
    enough = 1 if exact else PROPOSED

    def pairs(table: pa.Table) -> Iterator[pa.RecordBatch]:
        word, size, fit = table["word"].to_numpy(), table["words"].to_numpy(), _filter(table, threshold)
        start = np.searchsorted(word, word)
        active = np.flatnonzero(np.arange(len(word)) > start)
        if exact:
            sets = table["set"].combine_chunks()
            active = active[table["open"].to_numpy()[active]]
        later, earlier, rank = [], [], 0
        found, more = np.zeros(len(word), dtype=np.int8), np.zeros(len(word), dtype=bool)
        while len(active):
            other = start[active] + rank
            fits = fit(active, other)
            if exact:
                at = np.flatnonzero(fits)
                common = _common(sets, active[at], other[at])
                fits[at] = common >= threshold * (size[active[at]] + size[other[at]] - common) - 1e-9
            later.append(active[fits])
            earlier.append(other[fits])
            found[active[fits]] += 1
            rank += 1
            active = active[start[active] + rank < active]
            full = found[active] == enough
            more[active[full]] = True
            active = active[~full]
        if later:
            x, y = np.concatenate(later), np.concatenate(earlier)
            yield from pa.table({"doc_id": table["doc_id"].take(pa.array(x)), "line": table["line"].take(pa.array(x)),
                                 "to_doc": table["doc_id"].take(pa.array(y)), "to_line": table["line"].take(pa.array(y)),
                                 "more": pa.array(more[x])}).to_batches()

    return _per_word(postings, pairs, "doc_id long, line int, to_doc long, to_line int, more boolean").distinct()


def _contenders(postings: DataFrame, threshold: float) -> DataFrame:
    """The postings that are one side of a pair that may match and whose later line is
    ``open``: rows of the input, however many pairs they form."""

    def mark(table: pa.Table) -> Iterator[pa.RecordBatch]:
        word, fit = table["word"].to_numpy(), _filter(table, threshold)
        start, found = np.searchsorted(word, word), np.zeros(len(word), dtype=bool)
        active, rank = np.flatnonzero((np.arange(len(word)) > start) & table["open"].to_numpy()), 0
        while len(active):
            other = start[active] + rank
            fits = fit(active, other)
            found[active[fits]] = found[other[fits]] = True
            rank += 1
            active = active[start[active] + rank < active]
        yield from table.filter(pa.array(found)).to_batches()

    return _per_word(postings, mark, postings.schema)


def _slot(*keys: np.ndarray) -> np.ndarray:
    """The bit of the sieve that stands for a key of one or more numbers."""
    mixed = np.zeros(len(keys[0]), dtype=np.uint64)
    for key in keys:
        mixed = mix(mixed + key.astype(np.int64).view(np.uint64))
    return (mixed >> np.uint64(64 - SIEVE_BITS)).astype(np.int64)


def _sieve(keys: DataFrame) -> Callable[..., np.ndarray]:
    """A function for the workers that is true for all rows of ``keys`` and few others."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = _slot(*[column.to_numpy() for column in batch.columns])
            yield pa.RecordBatch.from_arrays([pa.array(slots + 1)], ["slot"])  # Spark's bitmaps count from one

    found = (keys.mapInArrow(place, "slot long")
                 .select(F.bitmap_bucket_number("slot").alias("part"), F.bitmap_bit_position("slot").alias("bit"))
                 .repartition("part").groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).toArrow())
    bits = np.zeros(1 << (SIEVE_BITS - 3), dtype=np.uint8)
    for part, row in zip(found["part"].to_pylist(), found["bits"].to_pylist()):
        bits[(part - 1) * SIEVE_ROW:part * SIEVE_ROW] = np.frombuffer(row, dtype=np.uint8)
    shared = keys.sparkSession.sparkContext.broadcast(bits)

    def holds(*keys: np.ndarray) -> np.ndarray:
        slot = _slot(*keys)
        return (shared.value[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 > 0

    return holds


def _words_of(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """``(doc_id, line, set)``: the distinct words of the given lines and of a few others."""
    wanted = _sieve(lines)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, row, number = _lines(batch)
            doc = batch.column("doc_id").to_numpy()[row]
            at = pa.array(np.flatnonzero(wanted(doc, number)))
            words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(own.take(at)))
            yield pa.RecordBatch.from_arrays([pa.array(doc).take(at), pa.array(number, pa.int32()).take(at), words],
                                             ["doc_id", "line", "words"])

    return texts.mapInArrow(pick, "doc_id long, line int, words array<string>").select(
        "doc_id", "line", F.array_distinct("words").alias("set"))


def _verify(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """``(doc_id, line, matched, more)`` per proposed line: does one of its candidates match,
    and may it have others?"""
    pairs = materialise(pairs, "pairs")
    ends = pairs.select("doc_id", "line").union(pairs.select("to_doc", "to_line"))
    sets = materialise(_words_of(ends, texts), "sets")
    both = (pairs.join(sets.withColumnRenamed("set", "ours"), ["doc_id", "line"])
                 .join(sets.toDF("to_doc", "to_line", "theirs"), ["to_doc", "to_line"])
                 .withColumn("common", F.size(F.array_intersect("ours", "theirs"))))
    similar = F.col("common") >= F.lit(threshold) * (F.size("ours") + F.size("theirs") - F.col("common")) - 1e-9
    return both.groupBy("doc_id", "line").agg(F.max(similar).alias("matched"), F.max("more").alias("more"))


def _search_all(failed: DataFrame, classes: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """``(doc_id, line)`` of the ``failed`` lines that match any earlier line."""
    # A written table has a known size, so Spark broadcasts it only if it is small.
    asked = materialise(
        classes.join(failed, ["doc_id", "line"]).select("doc_id", "line", "words", F.explode("prefix").alias("word"))
               .groupBy("word").agg(F.max(F.struct("doc_id", "line")).alias("last"), F.min("words").alias("least"),
                                    F.max("words").alias("most")), "asked")
    wanted = _sieve(asked.select("word"))

    @F.arrow_udf("array<struct<place:int,word:long>>")
    def hits(prefix: pa.Array) -> pa.Array:
        word, line = prefix.flatten(), pc.list_parent_indices(prefix).to_numpy()
        place = np.arange(len(line)) - np.searchsorted(line, line)
        at = np.flatnonzero(wanted(word.to_numpy()))
        ends = np.searchsorted(line[at], np.arange(len(prefix) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(
            [pa.array(place[at], pa.int32()), word.take(pa.array(at))], ["place", "word"]))

    # Only lines before the last one that asks, and of a length that can match, take part.
    useful = ((F.struct("doc_id", "line") <= F.col("last")) & (F.col("words") >= threshold * F.col("least") - 1e-9)
              & (threshold * F.col("words") <= F.col("most") + 1e-9))
    lists = (classes.select("doc_id", "line", "words", "odd", "even", F.explode(hits("prefix")).alias("hit"))
                    .select("doc_id", "line", "words", "odd", "even", "hit.*")
                    .join(asked, "word").filter(useful).drop("last", "least", "most")
                    .join(failed.withColumn("open", F.lit(True)), ["doc_id", "line"], "left")
                    .withColumn("open", F.coalesce("open", F.lit(False))))
    postings = materialise(_contenders(lists, threshold), "postings")
    hashes = F.transform("set", lambda word: F.shiftrightunsigned(F.xxhash64(word), 64 - int(WORD_BITS)))
    sets = _words_of(postings.select("doc_id", "line"), texts).withColumn("set", hashes)
    return _candidates(postings.join(sets, ["doc_id", "line"]), threshold).select("doc_id", "line").distinct()


def kept_lines(documents: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """``(doc_id, line)``: first lines of their class that match no earlier class."""
    bound_batches(documents.sparkSession)
    texts = (documents.filter("doc_id IS NOT NULL AND text IS NOT NULL")
                      .select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    classes = materialise(line_classes(texts, threshold), "lines")
    postings = classes.select("doc_id", "line", "words", "odd", "even", F.posexplode("prefix").alias("place", "word"))
    checked = materialise(_verify(_candidates(postings, threshold), texts, threshold), "checked")
    matched = checked.filter("matched").select("doc_id", "line")
    failed = materialise(checked.filter("more AND NOT matched").select("doc_id", "line"), "failed")
    if not failed.isEmpty():
        matched = matched.union(materialise(_search_all(failed, classes, texts, threshold), "matched"))
    return classes.select("doc_id", "line").join(matched, ["doc_id", "line"], "left_anti")


def _remaining(text: Column, kept: Column, known: Column) -> Column:
    """``(text, before, after)``: the text without the lines that have words and are not in
    ``kept``, and how many lines with words it had and has.  Texts that are not ``known``
    stay as they are."""

    @F.arrow_udf("struct<text:string,before:int,after:int>")
    def remove(texts: pa.Array, numbers: pa.Array, known: pa.Array) -> pa.Array:
        out = []
        for value, keep, has_id in zip(texts.to_pylist(), numbers.to_pylist(), known.to_pylist()):
            own = [] if value is None else value.split("\n")
            filled = [i for i, line in enumerate(own) if line.strip(" \t\x0b\f\r")]
            gone = set(filled).difference(keep or ()) if has_id else set()
            if gone:
                value = "\n".join(line for i, line in enumerate(own) if i not in gone)
            out.append((value, len(filled), len(filled) - len(gone)))
        value, before, after = zip(*out) if out else ([], [], [])
        return pa.StructArray.from_arrays(
            [pa.array(value, pa.string()), pa.array(before, pa.int32()), pa.array(after, pa.int32())], ["text", "before", "after"])

    return remove(text, kept, known)


def without_repeated_lines(documents: DataFrame, threshold: float = SIMILARITY, keep_emptied: bool = False,
                           with_counts: bool = False) -> DataFrame:
    """The documents with repeated lines removed from ``text``, other columns as they were.

    A document of which no line is left goes, unless ``keep_emptied``.  ``with_counts`` adds
    ``lines_before`` and ``lines_after``, the number of lines that have words.
    """
    kept = kept_lines(documents, threshold).groupBy(F.col("doc_id").alias("kept_doc")).agg(
        F.collect_list("line").alias("kept_line"))
    # The lists are short beside the texts, so these need not be sorted for the join.
    joined = documents.alias("d").join(kept.alias("k").hint("shuffle_hash"),
                                       F.col("d.doc_id").cast("long") == F.col("k.kept_doc"), "left")
    if not keep_emptied:
        had_words = F.coalesce(F.col("d.text").rlike(WORDS), F.lit(False)) & F.col("d.doc_id").isNotNull()
        joined = joined.filter(F.col("k.kept_doc").isNotNull() | ~had_words)
    left = _remaining(F.col("d.text"), F.col("k.kept_line"), F.col("d.doc_id").isNotNull())
    counts = [left["before"].alias("lines_before"), left["after"].alias("lines_after")] if with_counts else []
    return joined.select(*[left["text"].alias(c) if c == "text" else F.col(f"d.`{c}`") for c in documents.columns], *counts)


def dedup_documents(spark, root: str) -> DataFrame:
    """``(doc_id, text, lines_before, lines_after)`` of every document of ``documents``."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return without_repeated_lines(documents, keep_emptied=True, with_counts=True)
