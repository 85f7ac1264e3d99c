"""Byte-level BPE: texts to token ids and back, with DuckDB inside each partition.

A text is split by a pattern into pieces, and each piece is encoded by itself.  The
distinct new pieces of a batch become rows of tokens and places, one row per byte at
first.  A recursive query joins neighbouring tokens with the merge table and contracts
the leftmost pair of lowest rank of every piece, until no piece has a pair left.
Decoding joins ids with the vocabulary and concatenates the bytes in order.

Encoded pieces are remembered in the Python worker up to a bound.  The time for one
piece grows with the square of its length; the split keeps pieces short in ordinary
text.  Null texts are encoded as empty ones, and both decode to empty bytes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RANK_FILE = "byte_bpe_50k.tiktoken"
# The split pattern of the rank files; white space is the Unicode property, spelled
# out because libraries differ in what a bare \s takes in.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{IsWhite_Space}\p{L}\p{N}]+"
           r"|\p{IsWhite_Space}+(?!\P{IsWhite_Space})|\p{IsWhite_Space}+")
PIECES_READ = 500_000
PIECES_KEPT = 600_000
PIECES_AT_ONCE = 30_000
TOKENS_AT_ONCE = 250_000

# A token may arise from any two tokens whose bytes it joins, so there is a row for
# every such split; its id is the rank of the merge.
MERGES_SQL = """
    CREATE TABLE merges AS
    SELECT l.id * 4294967296 + r.id AS pair, t.id AS merged
    FROM (SELECT id, token, unnest(range(2, length(token), 2)) AS cut FROM vocabulary) t
    JOIN vocabulary l ON l.token = t.token[:t.cut]
    JOIN vocabulary r ON r.token = t.token[t.cut + 1:]
"""

# ``spot`` numbers the tokens of all pieces in order, ``next`` is the token after, and
# ``pair`` the rank of their merge, then the spot; so the least pair of a piece is the
# leftmost of lowest rank.  Contracting it changes this token and the one before, and
# drops the one after.  A piece without a pair leaves the recursion; its last step is
# its encoding.
ENCODE_SQL = """
    WITH RECURSIVE state(step, piece, spot, id, next, pair) AS (
        SELECT 0, b.piece, b.spot, b.id, b.next, m.merged * 1099511627776 + b.spot
        FROM (SELECT piece, spot, id,
                     CASE WHEN lead(piece) OVER (ORDER BY spot) = piece THEN lead(id) OVER (ORDER BY spot) END AS next
              FROM bytes) b
        LEFT JOIN merges m ON m.pair = b.id * 4294967296 + b.next
      UNION ALL
        SELECT b.step + 1, b.piece, b.spot, b.id, b.next,
               CASE WHEN b.changed THEN m.merged * 1099511627776 + b.spot ELSE b.pair END
        FROM (SELECT step, piece, spot, pair, pair = best OR after = best AS changed,
                     CASE WHEN pair = best THEN best // 1099511627776 ELSE id END AS id,
                     CASE WHEN pair = best THEN beyond WHEN after = best THEN best // 1099511627776 ELSE next END AS next
              FROM (SELECT s.*, g.best, lag(s.pair) OVER w AS before, lead(s.pair) OVER w AS after,
                           lead(s.next) OVER w AS beyond
                    FROM state s JOIN (SELECT piece, min(pair) AS best FROM state GROUP BY piece
                                       HAVING min(pair) IS NOT NULL) g ON g.piece = s.piece
                    WINDOW w AS (ORDER BY s.spot))
              WHERE before IS DISTINCT FROM best) b
        LEFT JOIN merges m ON m.pair = CASE WHEN b.changed THEN b.id * 4294967296 + b.next END
    )
    SELECT piece, id FROM state JOIN (SELECT piece, max(step) AS step FROM state GROUP BY piece) USING (piece, step)
    ORDER BY spot
"""

# One thread reads the sorted rows, so each text's bytes are joined in order.
DECODE_SQL = """
    SELECT text, string_agg(token, '') AS bytes
    FROM (SELECT text, place, token FROM ids JOIN vocabulary USING (id) ORDER BY place) GROUP BY text
"""


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file in the order of their ids."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


def _list_ends(lists: pa.ListArray) -> np.ndarray:
    """Where each list ends in the flattened values, after a leading zero."""
    return np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy().astype(np.int64))])


class Codec:
    """Encoder and decoder of one Python worker over its own in-memory DuckDB."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.tokens = tokens
        self.byte_ids = np.zeros(256, dtype=np.int64)
        for i, token in enumerate(tokens):
            if len(token) == 1:
                self.byte_ids[token[0]] = i
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "150MB"})
        vocabulary = pa.table({"id": pa.array(range(len(tokens)), pa.int64()),
                               "token": pa.array([t.hex() for t in tokens])})
        self.db.register("given", vocabulary)
        self.db.execute("CREATE TABLE vocabulary AS SELECT * FROM given")
        self.db.unregister("given")
        self.has_merges = False
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ends, self.ids = np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.int32)

    def _learn(self, pieces: list[bytes]) -> None:
        """Encode new pieces and append their ids to what is known."""
        if not self.has_merges:
            self.db.execute(MERGES_SQL)
            self.has_merges = True
        lengths, ids = [], []
        for first in range(0, len(pieces), PIECES_AT_ONCE):
            part = pieces[first:first + PIECES_AT_ONCE]
            piece = np.repeat(np.arange(len(part)), [len(p) for p in part])
            given = self.byte_ids[np.frombuffer(b"".join(part), dtype=np.uint8)]
            self.db.register("bytes", pa.table({"piece": piece, "spot": np.arange(len(piece)), "id": given}))
            out = self.db.sql(ENCODE_SQL).to_arrow_table()
            self.db.unregister("bytes")
            lengths.append(np.bincount(out["piece"].to_numpy(), minlength=len(part)))
            ids.append(out["id"].to_numpy().astype(np.int32))
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate(lengths))])
        self.ids = np.concatenate([self.ids, *ids])

    def encode(self, texts: pa.ListArray) -> pa.Array:
        """Ids per text, given the pieces of each text."""
        pieces, ends = texts.flatten(), _list_ends(texts)
        parts, counts = [self.ids[:0]], [np.zeros(1, dtype=np.int64)]
        for first in range(0, len(pieces), PIECES_READ):
            coded = pieces[first:first + PIECES_READ].cast(pa.binary()).dictionary_encode()
            distinct = coded.dictionary.to_pylist()
            new = [p for p in distinct if p not in self.known]
            if len(new) + len(self.known) > PIECES_KEPT:
                self._forget()
                new = distinct
            if new:
                self._learn(new)
            codes = np.fromiter(map(self.known.__getitem__, distinct), dtype=np.int64)[coded.indices.to_numpy()]
            start, size = self.ends[codes], self.ends[codes + 1] - self.ends[codes]
            parts.append(self.ids[np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)])
            counts.append(size)
        offsets = np.cumsum(np.concatenate(counts))[ends]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(parts)))

    def decode(self, ids: pa.Array) -> pa.Array:
        flat, ends, out, first = ids.flatten(), _list_ends(ids), [b""] * len(ids), 0
        while first < len(ids):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + TOKENS_AT_ONCE, "right")) - 1)
            size = np.diff(ends[first:last + 1])
            rows = pa.table({"text": np.repeat(np.arange(first, last), size), "place": np.arange(int(size.sum())),
                             "id": flat[ends[first]:ends[last]].cast(pa.int64())})
            self.db.register("ids", rows)
            for text, token in self.db.execute(DECODE_SQL).fetchall():
                out[text] = bytes.fromhex(token)
            self.db.unregister("ids")
            first = last
        return pa.array(out, pa.binary())


_CODECS: dict[int, Codec] = {}


def _codec(shared) -> Codec:
    """The worker's codec for a broadcast vocabulary; only the latest one is kept."""
    if shared.id not in _CODECS:
        _CODECS.clear()
        _CODECS[shared.id] = Codec(shared.tokens)
    return _CODECS[shared.id]


class _Shared:
    """A broadcast vocabulary together with a name that workers can remember it by."""

    def __init__(self, broadcast, name: int) -> None:
        self.broadcast, self.id = broadcast, name

    @property
    def tokens(self) -> list[bytes]:
        return self.broadcast.value


def bpe(spark: SparkSession, rank_file: str) -> tuple[Callable[[str | Column], Column], Callable[[str | Column], Column]]:
    """Two column functions for a rank file: text to ``array<int>``, and ids to bytes."""
    tokens = read_ranks(rank_file)
    shared = _Shared(spark.sparkContext.broadcast(tokens), hash(tuple(tokens)))

    @F.arrow_udf("array<int>")
    def encode_pieces(pieces: pa.Array) -> pa.Array:
        return _codec(shared).encode(pieces)

    def encode(text: str | Column) -> Column:
        return encode_pieces(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PATTERN), F.lit(0)))

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return _codec(shared).decode(ids)

    return encode, decode


def token_digests(spark: SparkSession, documents: DataFrame, rank_file: str, with_ids: bool = False) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)``: ids and their decoding, as
    digests; and ``ids`` themselves if asked for."""
    encode, decode = bpe(spark, rank_file)
    return (documents.select("doc_id", encode("text").alias("ids"))
                     .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                             F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                             F.sha2(decode("ids"), 256).alias("decoded_sha256"), *["ids"] * with_ids))


def digest_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; the rank file lies in ``tokenizer_dir``,
    by default the folder that ``TOKENIZER_DIR`` names."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_digests(spark, spark.read.parquet(f"{root}/documents.parquet"), os.path.join(folder, RANK_FILE))
