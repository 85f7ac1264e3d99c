"""Spark SQL type strings to ``pyspark.sql.types`` objects, without a session.

Covers the subset the declared schemas use: primitive names, ``decimal(p,s)``,
``array<T>``, ``map<K,V>`` and ``struct<name:T,...>``; a top-level
``name type, ...`` list becomes a ``StructType``.
"""

from __future__ import annotations

from pyspark.sql import types as T

_PRIMITIVES = {
    "string": T.StringType(), "bigint": T.LongType(), "long": T.LongType(),
    "int": T.IntegerType(), "integer": T.IntegerType(), "smallint": T.ShortType(),
    "tinyint": T.ByteType(), "double": T.DoubleType(), "float": T.FloatType(),
    "boolean": T.BooleanType(), "date": T.DateType(), "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(), "binary": T.BinaryType(),
}


def _split_top(text: str, sep: str) -> list[str]:
    parts, depth, cur = [], 0, []
    for ch in text:
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == sep and depth == 0:
            parts.append("".join(cur).strip())
            cur = []
        else:
            cur.append(ch)
    if "".join(cur).strip():
        parts.append("".join(cur).strip())
    return parts


def parse_type(text: str) -> T.DataType:
    t = text.strip()
    low = t.lower()
    if low in _PRIMITIVES:
        return _PRIMITIVES[low]
    if low.startswith("decimal"):
        p, s = low[low.index("(") + 1:low.index(")")].split(",")
        return T.DecimalType(int(p), int(s))
    inner = t[t.index("<") + 1:t.rindex(">")]
    if low.startswith("array<"):
        return T.ArrayType(parse_type(inner))
    if low.startswith("map<"):
        k, v = _split_top(inner, ",")
        return T.MapType(parse_type(k), parse_type(v))
    if low.startswith("struct<"):
        fields = []
        for part in _split_top(inner, ","):
            name, typ = part.split(":", 1)
            fields.append(T.StructField(name.strip(), parse_type(typ)))
        return T.StructType(fields)
    raise ValueError(f"unsupported type: {text}")


def parse_schema(text: str) -> T.StructType:
    """``'a bigint, b string'`` -> ``StructType``."""
    fields = []
    for part in _split_top(text, ","):
        name, typ = part.split(None, 1)
        fields.append(T.StructField(name, parse_type(typ)))
    return T.StructType(fields)
