"""Find texts that contain benchmark items, also when passages were reordered.

Greedy string tiling: texts that share a run of words with an item are compared with
it.  The longest run of words that both still have unmarked becomes a tile, again and
again, until no run of the shortest length is left; windows of each length are
compared by rolling (Karp-Rabin) hashes.  The share of the item's words under tiles is
its coverage, whatever the order of the passages in the text.

The benchmark is the query set: it is cut into blocks of bounded size, each block is
broadcast, and every text is read whole against every block.  Case and ASCII
punctuation are ignored.  Null and empty texts match nothing, nor do items with fewer
words than the shortest tile; equal items are reported under each of their ids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.llm.words import PLAIN, gram_hashes, gram_owner, rolling_hashes, word_blocks

SHORTEST_TILE = 5
MIN_COVERAGE = 0.5
BLOCK_BYTES = 16 << 20


@dataclass
class ItemBlock:
    """A block of items: their words, and where each run of the shortest length starts."""

    ids: list
    words: list[np.ndarray]
    seeds: np.ndarray
    seed_item: np.ndarray
    seed_place: np.ndarray
    shortest: int

    def __post_init__(self) -> None:
        # A quick first test: is any seed equal in its last 20 bits?
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[self.seeds & np.uint64((1 << 20) - 1)] = True


def index_items(ids: list, texts: pa.Array, shortest: int) -> ItemBlock:
    words, seeds, items, places = [], [], [], []
    for block in word_blocks(pc.utf8_lower(texts), PLAIN):
        words += [block.hashes[a:b] for a, b in zip(block.offsets, block.offsets[1:])]
        at, owner = gram_owner(block.offsets, shortest)
        seeds.append(gram_hashes(block.hashes, shortest)[at])
        items.append(owner + block.first)
        places.append(at - block.offsets[owner])
    none = np.zeros(0, dtype=np.int64)
    joined = np.concatenate([none.astype(np.uint64), *seeds])
    order = np.argsort(joined, kind="stable")
    return ItemBlock(ids, words, joined[order], np.concatenate([none, *items])[order],
                     np.concatenate([none, *places])[order], shortest)


def greedy_tiles(item: np.ndarray, text: np.ndarray, shortest: int, longest: int) -> list[tuple[int, int, int]]:
    """``(item place, text place, length)`` of non-overlapping common runs, longest first."""
    tiles: list[tuple[int, int, int]] = []
    taken_item, taken_text = np.zeros(len(item), dtype=bool), np.zeros(len(text), dtype=bool)
    length = min(longest, len(item), len(text))
    while length >= shortest and (~taken_item).sum() >= shortest:
        left, right = (_free_windows(w, t, length) for w, t in ((item, taken_item), (text, taken_text)))
        hashes, at_item, at_text = np.intersect1d(left[0], right[0], return_indices=True)
        found = False
        for i, j in sorted(zip(left[1][at_item].tolist(), right[1][at_text].tolist())):
            if not (taken_item[i:i + length].any() or taken_text[j:j + length].any()):
                taken_item[i:i + length] = taken_text[j:j + length] = found = True
                tiles.append((i, j, length))
        if not found:  # another window of this length may have become the first of its kind
            length -= 1
    return tiles


def _free_windows(words: np.ndarray, taken: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    used = np.concatenate([[0], np.cumsum(taken)])
    free = np.flatnonzero(used[length:] == used[:-length])
    return rolling_hashes(words, length)[free], free


def find_items(texts: pa.Array, block: ItemBlock) -> Iterator[tuple[int, int, list[tuple[int, int, int]]]]:
    """``(text, item, tiles)`` for every text and item that share a seed."""
    if not len(block.seeds):
        return
    for part in word_blocks(pc.utf8_lower(texts), PLAIN):
        grams = gram_hashes(part.hashes, block.shortest)
        near = np.flatnonzero(block.maybe[grams & np.uint64((1 << 20) - 1)])
        low = np.searchsorted(block.seeds, grams[near])
        hit = block.seeds[np.minimum(low, len(block.seeds) - 1)] == grams[near]
        near, low = near[hit], low[hit]
        owner = np.searchsorted(part.offsets, near, "right") - 1
        inside = near + block.shortest <= part.offsets[owner + 1]
        near, low, owner = near[inside], low[inside], owner[inside]
        high = np.searchsorted(block.seeds, grams[near], "right")
        seed = np.repeat(low - np.cumsum(high - low) + (high - low), high - low) + np.arange((high - low).sum())
        place, owner = np.repeat(near, high - low), np.repeat(owner, high - low)
        item = block.seed_item[seed]
        order = np.lexsort((place, item, owner))
        place, owner, item, seed = place[order], owner[order], item[order], seed[order]
        pairs = np.flatnonzero(np.diff(owner, prepend=-1) | np.diff(item, prepend=-1))
        for a, b in zip(pairs, np.append(pairs[1:], len(owner))):
            # Only words under a seed can be under a tile; a zero parts what was apart.
            covered = np.unique(place[a:b, None] + np.arange(block.shortest))
            gaps = np.flatnonzero(np.diff(covered) > 1) + 1
            words = np.insert(part.hashes[covered], gaps, 0)
            where = np.insert(covered, gaps, -1) - part.offsets[owner[a]]
            tiles = greedy_tiles(block.words[item[a]], words, block.shortest, b - a + block.shortest - 1)
            yield (part.first + int(owner[a]), int(item[a]), [(i, int(where[j]), n) for i, j, n in tiles])


def benchmark_finders(spark: SparkSession, benchmark: DataFrame, shortest: int = SHORTEST_TILE,
                      min_coverage: float = MIN_COVERAGE, block_bytes: int = BLOCK_BYTES,
                      ) -> list[Callable[[str | Column], Column]]:
    """Column functions, one per block of the benchmark.

    Each turns a text into an array of the items found in it: ``item_id``,
    ``coverage`` and ``tiles`` (``item_word``, ``text_word``, ``words``).
    """
    size = benchmark.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-size // block_bytes))
    kind = benchmark.schema["item_id"].dataType.simpleString()
    tile = "struct<item_word:int,text_word:int,words:int>"

    def finder(number: int) -> Callable[[str | Column], Column]:
        rows = (benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number)
                         .select("item_id", "text").toArrow())
        shared = spark.sparkContext.broadcast(
            index_items(rows["item_id"].to_pylist(), rows["text"].combine_chunks(), shortest))

        @F.arrow_udf(f"array<struct<item_id:{kind},coverage:double,tiles:array<{tile}>>>")
        def find(texts: pa.Array) -> pa.Array:
            block, found = shared.value, [[] for _ in range(len(texts))]
            for text, item, tiles in find_items(texts, block):
                coverage = sum(n for _, _, n in tiles) / len(block.words[item])
                if coverage >= min_coverage:
                    found[text].append({"item_id": block.ids[item], "coverage": coverage, "tiles": [
                        {"item_word": i, "text_word": j, "words": n} for i, j, n in tiles]})
            item_type = pa.from_numpy_dtype(np.int64) if kind == "bigint" else pa.int32() if kind == "int" else pa.string()
            return pa.array(found, pa.list_(pa.struct([
                ("item_id", item_type), ("coverage", pa.float64()), ("tiles", pa.list_(pa.struct([
                    ("item_word", pa.int32()), ("text_word", pa.int32()), ("words", pa.int32())])))])))

        return find

    return [finder(number) for number in range(blocks)]


def contaminated(spark: SparkSession, documents: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """``(doc_id, item_id, coverage, tiles)`` for every item found in a document."""
    found = F.flatten(F.array(*[find("text") for find in benchmark_finders(spark, benchmark, **settings)]))
    return documents.select("doc_id", F.explode(found).alias("found")).select("doc_id", "found.*")


def without_benchmark(spark: SparkSession, documents: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """The documents in which no benchmark item was found, all columns as they were."""
    found = [F.size(find("text")) for find in benchmark_finders(spark, benchmark, **settings)]
    total = found[0]
    for more in found[1:]:
        total = total + more
    return documents.filter(total == 0)


def find_contaminated(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark items found in each document of ``documents``."""
    return contaminated(spark, spark.read.parquet(f"{root}/documents.parquet"),
                        spark.read.parquet(f"{root}/benchmark.parquet"))
