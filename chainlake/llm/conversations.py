"""Repair conversations whose turns don't alternate, at the least cost of edits.

A conversation is in order if the initials of its roles read ``(s?(ua)+)?``: perhaps a
system turn, then user and assistant in turn.  Every turn is kept (0), given another role
(1) or deleted (2); turns without text may be inserted (5).  Blank and repeated turns must
be deleted; keeping a truncated turn costs 5 more.  The audit holds one letter per edit in
order, K, R, D or I; of equally cheap audits the least in ASCII order counts.

The roles are aligned to the alternating string as Wagner and Fischer align two strings:
one table holds the costs for every length of the target, one column each.  The cost of a
plain repair bounds how far from the diagonal a cell can be worth visiting (Ukkonen's
band).  Long conversations are aligned in blocks of turns, joined by the cost that remains
after each possible last role, so work grows with the number of turns.

Turns are ordered by ``turn`` (null first), then role and text.  A null role is an unknown
one, a null text is blank, a null conversation is one conversation; a table without rows
gives none.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from chainlake.session import materialise

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
NEVER = 1 << 40
ROLES = {"s": "system", "u": "user", "a": "assistant"}
START = "^"
# What may follow each last role: a target that begins with this one.
NEXT = {START: "us", "s": "u", "a": "u", "u": "a"}
AT_THE_END = {START: 0, "s": NEVER, "u": NEVER, "a": 0}
BLOCK = 512
SPACE = r"\x20\x09-\x0D"


class Alignment:
    """Costs of turning the first i turns of a block into the first j roles of the
    alternating string that begins with ``first``, for all i and j within the band.

    ``turned[i]`` holds the costs where turn i was the last edit, ``padded[i]`` those with
    roles inserted after it.  Column c of row i stands for j = i + c - ``low``.
    """

    def __init__(self, roles: str, faults: str, first: str) -> None:
        self.roles, n = roles, len(roles)
        bound = incumbent(roles, faults, first)
        self.low, high = min(bound // DELETE, n), bound // INSERT
        self.target = (first + "ua" * (n + high))[:n + high + 1] if first != "u" else "ua" * ((n + high) // 2 + 1)
        if first == "a":
            self.target = "au" * ((n + high) // 2 + 1)
        width = self.low + high + 1
        wanted = np.frombuffer(self.target.encode(), np.uint8)
        dear = np.arange(width) * INSERT
        self.turned = np.full((n + 1, width), NEVER)
        self.padded = np.full((n + 1, width), NEVER)
        self.step = np.full((n, width), NEVER)
        self.turned[0, self.low] = 0
        self.inserts_from = 1 if first == "s" else 0  # a system turn is never inserted
        for i in range(n + 1):
            if i:
                self.turned[i] = self.padded[i - 1] + self.step[i - 1]
                self.turned[i, :-1] = np.minimum(self.turned[i, :-1], self.padded[i - 1, 1:] + DELETE)
            at = max(self.low - i + self.inserts_from, 0)
            self.padded[i] = self.turned[i]
            self.padded[i, at:] = np.minimum.accumulate(self.turned[i, at:] - dear[at:]) + dear[at:]
            if i < n and faults[i] not in "bd":
                begin = max(self.low - i, 0)
                role = wanted[i - self.low + begin:i - self.low + width]
                cost = np.where(role == ord(roles[i]), 0, np.where(role == ord("s"), NEVER, REROLE))
                self.step[i, begin:begin + len(role)] = cost + TRUNCATED * (faults[i] == "t")

    def ends(self, entry: str, after: dict[str, int], last: bool) -> np.ndarray:
        """The cost of each target length, with what remains ``after`` its last role."""
        n = len(self.roles)
        costs = (self.padded if last else self.turned)[n].copy()
        for c in range(len(costs)):
            length = n - self.low + c
            costs[c] += after[entry if length == 0 else self.target[length - 1]] if length >= 0 else NEVER
        return costs

    def trace(self, ends: np.ndarray, last: bool) -> None:
        """Mark the cells on cheapest paths to the marked ends."""
        n = len(self.roles)
        self.on_turned, self.on_padded = np.zeros((2, *self.turned.shape), bool)
        (self.on_padded if last else self.on_turned)[n] = ends
        for i in range(n, -1, -1):
            if i < n or last:
                marked, cost = self.on_padded[i], self.padded[i]
                for c in range(len(marked) - 1, max(self.low - i + self.inserts_from, 0), -1):
                    if marked[c] and cost[c] == cost[c - 1] + INSERT:
                        marked[c - 1] = True
                self.on_turned[i] = marked & (self.turned[i] == cost)
            if i:
                marked, cost, before = self.on_turned[i], self.turned[i], self.padded[i - 1]
                self.on_padded[i - 1] |= marked & (cost == before + self.step[i - 1])
                self.on_padded[i - 1, 1:] |= marked[:-1] & (cost[:-1] == before[1:] + DELETE)

    def edits(self, i: int, c: int) -> Iterator[tuple[str, int]]:
        """The edits by which a cheapest path goes on from a cell, and their columns."""
        cost = self.padded[i, c]
        if i < len(self.roles):
            if c and self.on_turned[i + 1, c - 1] and self.turned[i + 1, c - 1] == cost + DELETE:
                yield "D", c - 1
            if self.on_turned[i + 1, c] and self.turned[i + 1, c] == cost + self.step[i, c]:
                yield "K" if self.roles[i] == self.target[i - self.low + c] else "R", c
        if (c + 1 < len(self.padded[i]) and self.on_padded[i, c + 1] and self.padded[i, c + 1] == cost + INSERT
                and i - self.low + c >= self.inserts_from):
            yield "I", c + 1


def incumbent(roles: str, faults: str, first: str) -> int:
    """A cost that no cheapest repair exceeds within a block: that of dropping faulty turns
    and giving the others the next role, plus what another last role can save later."""
    cost, due = 2 * INSERT + DELETE, first
    for role, fault in zip(roles, faults):
        if fault != "." or due == "s" != role:
            cost += DELETE
        else:
            cost += REROLE * (role != due)
            due = "a" if due == "u" else "u"
    return cost


@lru_cache(maxsize=12)
def _align(roles: str, faults: str, first: str) -> Alignment:
    return Alignment(roles, faults, first)


def _alignments(roles: str, faults: str, entry: str) -> list[Alignment]:
    return [_align(roles, faults, first) for first in NEXT[entry] if first != "s" or "s" in roles]


def _block_audit(roles: str, faults: str, entry: str, after: dict[str, int], last: bool) -> tuple[str, str]:
    """The least of the cheapest audits of a block, and the last role it leaves."""
    tables = _alignments(roles, faults, entry)
    ends = [table.ends(entry, after, last) for table in tables]
    best = min(costs.min() for costs in ends)
    for table, costs in zip(tables, ends):
        table.trace(costs == best, last)
    cells = [(k, table.low) for k, table in enumerate(tables) if table.on_padded[0, table.low]]
    audit, i, n = [], 0, len(roles)
    while True:
        edits = [(edit, k, c) for k, at in cells for edit, c in tables[k].edits(i, at)] if i < n or last else []
        if not edits:
            break
        least = min(edits)[0]
        cells = list(dict.fromkeys((k, c) for edit, k, c in edits if edit == least))
        audit.append(least)
        i += least != "I"
    k, c = cells[0]
    length = n - tables[k].low + c
    return "".join(audit), entry if length == 0 else tables[k].target[length - 1]


@lru_cache(maxsize=20_000)
def cheapest_audit(roles: str, faults: str, block: int = BLOCK) -> str:
    """The audit of a conversation from the initials of its roles and its faults, one
    character per turn: '.' none, 'b' blank, 'd' duplicate, 't' truncated."""
    blocks = [(roles[i:i + block], faults[i:i + block]) for i in range(0, len(roles), block)]
    remaining = [AT_THE_END]
    for k in range(len(blocks) - 1, 0, -1):
        last = k == len(blocks) - 1
        remaining.append({entry: min(int(table.ends(entry, remaining[-1], last).min()) for table in _alignments(*blocks[k], entry))
                          for entry in NEXT})
    audit, entry = [], START
    for k, turns in enumerate(blocks):
        part, entry = _block_audit(*turns, entry, remaining.pop(), k == len(blocks) - 1)
        audit.append(part)
    return "".join(audit)


@F.arrow_udf(StringType())
def _audit(roles: pa.Array, faults: pa.Array) -> pa.Array:
    return pa.array([cheapest_audit(*turns) for turns in zip(roles.to_pylist(), faults.to_pylist())], pa.string())


def _sorted_turns(turns: DataFrame) -> DataFrame:
    """The turns in order over all tasks, numbered by ``row``; a long conversation may
    span several tasks."""
    order = [F.col("conv_id"), F.col("turn"), F.col("role"), F.col("text")]
    return materialise(turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
                            .repartitionByRange(*order).sortWithinPartitions(*order)
                            .withColumn("row", F.monotonically_increasing_id()), "turns")


def _audits(turns: DataFrame) -> DataFrame:
    """One row per conversation: initials and faults of its turns, where its rows begin in
    each piece, and its audit.  Pieces of up to 4,096 turns are put together first, so what
    comes together for a conversation is a few characters per turn."""
    seen = Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy("row")
    initial = F.substring("role", 1, 1)
    fault = (F.when(~F.col("text").rlike(f"[^{SPACE}]"), "b").when(F.col("seen") > 1, "d")
              .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), "t").otherwise("."))
    coded = turns.withColumn("seen", F.row_number().over(seen)).select(
        "conv_id", "turn", "row", F.when(initial.isin(*ROLES), initial).otherwise("-").alias("role"), fault.alias("fault"))
    joined = lambda rows, field: F.array_join(F.transform(rows, lambda row: row[field]), "")
    pieces = (coded.groupBy("conv_id", F.shiftright("row", 12)).agg(F.array_sort(F.collect_list(F.struct("row", "role", "fault"))).alias("rows"))
                   .select("conv_id", F.struct(F.col("rows")[0]["row"].alias("row"), joined("rows", "role").alias("roles"),
                                               joined("rows", "fault").alias("faults")).alias("piece")))
    whole = (pieces.groupBy("conv_id").agg(F.array_sort(F.collect_list("piece")).alias("pieces"))
                   .select("conv_id", joined("pieces", "roles").alias("roles"), joined("pieces", "faults").alias("faults"),
                           F.transform("pieces", lambda p: p["row"]).alias("begins"),
                           F.transform("pieces", lambda p: F.length(p["roles"])).alias("lengths")))
    spans = coded.groupBy(F.col("conv_id").alias("of")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    return materialise(whole.withColumn("audit", _audit("roles", "faults"))
                            .join(spans, F.col("conv_id").eqNullSafe(F.col("of"))).drop("of"), "audits")


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per letter of the audits, with the row it applies to and any new role."""
    for batch in batches:
        for conversation in batch.to_pylist():
            rows = (row for begin, length in zip(conversation["begins"], conversation["lengths"]) for row in range(begin, begin + length))
            roles, due, out = iter(conversation["roles"]), "u", []
            for step, edit in enumerate(conversation["audit"]):
                row, role = (None, None) if edit == "I" else (next(rows), next(roles))
                new = ROLES[due] if edit in "IR" else None
                if edit != "D" and not (edit == "K" and role == "s"):
                    due = "a" if due == "u" else "u"
                out.append((conversation["conv_id"], step, edit, row, new))
            columns = list(zip(*out)) or [[]] * 5
            types = (batch.schema.field("conv_id").type, pa.int32(), pa.string(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["conv_id", "step", "edit", "row", "new_role"])


def _repaired(turns: DataFrame, audits: DataFrame) -> DataFrame:
    kind = audits.schema["conv_id"].dataType.simpleString()
    edits = (audits.select("conv_id", "roles", "begins", "lengths", "audit")
                   .mapInArrow(_edits, f"conv_id {kind}, step int, edit string, row long, new_role string"))
    kept = (edits.filter(F.col("edit").isin("K", "R")).join(turns.drop("conv_id"), "row")
                 .select("conv_id", "step", "edit", "turn", F.coalesce("new_role", "role").alias("role"), "text"))
    added = edits.filter("edit = 'I'").select("conv_id", "step", "edit", F.lit(None).cast("long").alias("turn"),
                                              F.col("new_role").alias("role"), F.lit("").alias("text"))
    return kept.unionByName(added)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The turns of all conversations after repair: ``(conv_id, step, edit, turn, role,
    text)``, in order of ``step``; inserted turns have no ``turn``."""
    turns = _sorted_turns(turns)
    return _repaired(turns, _audits(turns))


def _hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each conversation's lines, read as a stream."""
    current, running = None, None
    row = lambda: pa.RecordBatch.from_arrays([pa.array([current[0]], kind), pa.array([running.hexdigest()])], names=["of", "repaired_sha256"])
    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for conversation, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
            if current != (conversation,):
                if current:
                    yield row()
                current, running = (conversation,), sha256(line.encode())
            else:
                running.update(b"\n" + line.encode())
    if current:
        yield row()


def audit_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit,
    repaired_sha256)`` per conversation: missing turn numbers, turns by fault, neighbours
    whose roles don't follow each other, and the cheapest repair with a digest of its lines
    ``role:text``."""
    turns = _sorted_turns(turns)
    audits = _audits(turns)
    lines = _repaired(turns, audits).select("conv_id", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    kind = audits.schema["conv_id"].dataType.simpleString()
    digests = (lines.repartition("conv_id").sortWithinPartitions("conv_id", "step")
                    .mapInArrow(_hash_runs, f"of {kind}, repaired_sha256 string"))
    counted = lambda column, letter: F.regexp_count(column, F.lit(letter)).cast("long")
    pairs_in_order = F.regexp_count("roles", F.lit("[sa](?=u)|u(?=a)"))
    # A truncated turn that stays is one fault more than the audit shows.
    stays = F.size(F.filter(F.arrays_zip(F.split(F.regexp_replace("audit", "I", ""), "").alias("edit"), F.split("faults", "").alias("fault")),
                            lambda turn: (turn["edit"] != "D") & (turn["fault"] == "t")))
    return (audits.join(digests, F.col("conv_id").eqNullSafe(F.col("of")), "left")
                  .select("conv_id", F.col("gaps").cast("long").alias("gaps"), counted("faults", "b").alias("blank"), counted("faults", "d").alias("duplicate"),
                          counted("faults", "t").alias("truncated"), (F.length("roles") - 1 - pairs_in_order).cast("long").alias("illegal"),
                          (REROLE * counted("audit", "R") + DELETE * counted("audit", "D") + INSERT * counted("audit", "I")
                           + TRUNCATED * stays).cast("long").alias("cost"),
                          "audit", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
