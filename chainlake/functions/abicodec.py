"""Reading event arguments in standard ABI encoding, of any type.

Numbers become decimal text, addresses and bytes lower-case ``0x`` text, booleans
``true`` or ``false``, texts stay as they are, and arrays and tuples become JSON arrays
of such values.  Types are parsed once per event; a log costs one pass over its data.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

WORD = 32
DYNAMIC = -1


class Malformed(ValueError):
    """The data ends early, or points outside itself."""


@dataclass(frozen=True)
class Kind:
    """One ABI type.  ``parts`` are the fields of a tuple, or the one element type of an
    array of ``length`` elements (``DYNAMIC``: stated in the data); ``words`` is the room
    it takes where it stands, ``moved`` if that holds only the place of the value."""

    name: str
    parts: tuple[Kind, ...] = ()
    length: int = 0
    words: int = 1
    moved: bool = False


def parse_kind(name: str, components: list[dict] | None) -> Kind:
    array = re.fullmatch(r"(.*)\[(\d*)\]", name, re.S)
    if array:
        element = parse_kind(array[1], components)
        length = int(array[2]) if array[2] else DYNAMIC
        moved = length == DYNAMIC or element.moved
        return Kind("array", (element,), length, 1 if moved else length * element.words, moved)
    if name == "tuple":
        fields = tuple(parse_kind(c["type"], c.get("components")) for c in components or [])
        moved = any(field.moved for field in fields)
        return Kind(name, fields, len(fields), 1 if moved else sum(field.words for field in fields), moved)
    return Kind(name, moved=name in ("string", "bytes"))


class Reader:
    def __init__(self, data: bytes) -> None:
        self.data = data
        # Honest data states each word once; data that points to itself again and again
        # would otherwise unfold without end.
        self.reads = 2 * len(data) // WORD + 8

    def number(self, at: int) -> int:
        self.reads -= 1
        if at + WORD > len(self.data) or self.reads < 0:
            raise Malformed
        return int.from_bytes(self.data[at:at + WORD])

    def value(self, kind: Kind, at: int, base: int) -> str | list:
        """The value whose word, or whose place counted from ``base``, stands at ``at``."""
        if kind.moved:
            at = base + self.number(at)
        if kind.name in ("string", "bytes"):
            size = self.number(at)
            if at + WORD + -(-size // WORD) * WORD > len(self.data):
                raise Malformed
            content = self.data[at + WORD:at + WORD + size]
            return "0x" + content.hex() if kind.name == "bytes" else content.decode(errors="replace")
        if kind.name == "tuple":
            return self.values(kind.parts, at)
        if kind.name == "array":
            length = kind.length
            if length == DYNAMIC:
                length, at = self.number(at), at + WORD
            if length > self.reads:
                raise Malformed
            return self.values(kind.parts * length, at)
        return word_text(kind.name, self.number(at))

    def values(self, kinds: tuple[Kind, ...], base: int) -> list:
        out, at = [], base
        for kind in kinds:
            out.append(self.value(kind, at, base))
            at += WORD * kind.words
        return out


def word_text(name: str, number: int) -> str:
    if name == "address":
        return f"0x{number % (1 << 160):040x}"
    if name == "bool":
        return "true" if number else "false"
    if name.startswith("int"):
        return str(number - (number >> 255 << 256))
    if name.startswith("uint"):
        return str(number)
    digits = 2 * int(name[5:]) if re.fullmatch(r"bytes\d+", name) else 64
    return "0x" + f"{number:064x}"[:digits]


@lru_cache(maxsize=4096)
def parse_inputs(inputs: str) -> tuple[tuple[Kind, bool], ...]:
    """Kind and indexed flag of an event's inputs, from their JSON text."""
    return tuple((parse_kind(i["type"], json.loads(i.get("components") or "[]")), i["indexed"]) for i in json.loads(inputs))


def log_arguments(inputs: str, topics: list[str], data: str | None) -> list[str] | None:
    """The text of each argument in ABI order; None if the data doesn't hold them.

    Of an indexed text, bytes, array or tuple the log has only the hash, which is given.
    """
    kinds = parse_inputs(inputs)
    if data is None or not re.fullmatch(r"0x([0-9a-fA-F]{64})*", data):
        return None
    indexed = iter(topics[1:])
    try:
        stated = iter(Reader(bytes.fromhex(data[2:])).values(tuple(kind for kind, is_topic in kinds if not is_topic), 0))
    except Malformed:
        return None
    out = []
    for kind, is_topic in kinds:
        if is_topic:
            topic = next(indexed)
            value = topic.lower() if kind.parts or kind.moved or kind.name == "tuple" else word_text(kind.name, int(topic, 16))
        else:
            value = next(stated)
        out.append(value if isinstance(value, str) else json.dumps(value, ensure_ascii=False, separators=(",", ":")))
    return out


@F.arrow_udf(ArrayType(StringType()))
def decode_arguments(inputs: pa.Array, topics: pa.Array, data: pa.Array) -> pa.Array:
    """:func:`log_arguments` for columns."""
    return pa.array(map(log_arguments, inputs.to_pylist(), topics.to_pylist(), data.to_pylist()), pa.list_(pa.string()))
