"""Hex quantities and ABI words as Spark column expressions.

JSON-RPC encodes quantities as ``0x``-prefixed hex text.  Values up to 64 bits
become ``long`` through ``conv``; 256-bit words become ``decimal(38,0)`` by
folding two 64-bit halves, and are NULL when they exceed 38 digits (any value
with more than 32 significant hex digits does).  The hex text stays the
lossless value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_64 = "18446744073709551616"


def strip_0x(col: Column) -> Column:
    return F.regexp_replace(col, r"^0[xX]", "")


def hex_to_long(col: Column) -> Column:
    """``0x``-hex quantity to ``long``; NULL for NULL, malformed or > 63 bits."""
    digits = strip_0x(col)
    significant = F.regexp_replace(digits, r"^0+", "")
    ok = digits.rlike(r"^[0-9a-fA-F]+$") & (F.length(significant) <= 16)
    return (F.when(ok & (F.length(significant) == 0), F.lit(0).cast("long"))
             .when(ok, F.conv(significant, 16, 10).try_cast("long")))


def hex_to_int(col: Column) -> Column:
    return hex_to_long(col).try_cast("int")


def hex_to_decimal(col: Column) -> Column:
    """Unsigned hex (up to 256 bits) to ``decimal(38,0)``; NULL beyond 38 digits."""
    digits = F.regexp_replace(strip_0x(col), r"^0+", "")
    valid = strip_0x(col).rlike(r"^[0-9a-fA-F]+$")
    padded = F.lpad(digits, 32, "0")
    hi = F.conv(F.substring(padded, 1, 16), 16, 10).cast("decimal(38,0)")
    lo = F.conv(F.substring(padded, 17, 16), 16, 10).cast("decimal(38,0)")
    folded = F.try_add(F.try_multiply(hi, F.lit(TWO_POW_64).cast("decimal(38,0)")), lo).cast("decimal(38,0)")
    return (F.when(valid & (F.length(digits) == 0), F.lit(0).cast("decimal(38,0)"))
            .when(valid & (F.length(digits) <= 32), folded))


def word(data: Column, index: int | Column) -> Column:
    """The ``index``-th (0-based) 32-byte word of ABI data, as 64 hex digits.

    NULL when the index is NULL or lies beyond the data.
    """
    idx = (F.lit(index) if isinstance(index, int) else index).cast("long")
    inside = (idx >= 0) & (idx < word_count(data))
    return F.when(inside, F.substring(data, (idx * 64 + 3).try_cast("int"), 64))


def word_count(data: Column) -> Column:
    return F.floor((F.length(data) - 2) / 64)


def topic_address(topic: Column) -> Column:
    """An address held in a 32-byte topic: ``0x`` + its last 40 hex digits, lower-cased."""
    return F.when(topic.isNotNull(), F.concat(F.lit("0x"), F.lower(F.substring(topic, -40, 40))))


def hex_to_decimal_text(digits: Column) -> Column:
    """Up to 64 hex digits (no prefix) as exact unsigned decimal text.

    Values below 10^38 go through ``decimal(38,0)``.  Larger ones are held as
    eight 32-bit limbs and divided by 10^9 nine times (long arithmetic inside
    ``aggregate``), collecting nine-digit chunks; no value is too large and
    nothing leaves the JVM.
    """
    base, chunk = 4294967296, 1000000000
    padded = F.lpad(digits, 64, "0")
    limbs = F.transform(F.sequence(F.lit(0), F.lit(7)),
                        lambda j: F.conv(F.substring(padded, j * 8 + 1, 8), 16, 10).cast("long"))
    empty = F.array().cast("array<bigint>")

    def step(acc: Column, limb: Column) -> Column:
        cur = acc["r"] * F.lit(base) + limb
        rem = cur % F.lit(chunk)
        quot = ((cur - rem).cast("decimal(20,0)") / F.lit(chunk)).cast("long")
        return F.struct(F.concat(acc["q"], F.array(quot)).alias("q"), rem.alias("r"))

    def one_pass(state: Column, _: Column) -> Column:
        divided = F.aggregate(state["limbs"], F.struct(empty.alias("q"),
                                                        F.lit(0).cast("long").alias("r")), step)
        return F.struct(divided["q"].alias("limbs"),
                        F.concat(state["digits"], F.array(divided["r"])).alias("digits"))

    result = F.aggregate(F.sequence(F.lit(1), F.lit(9)),
                         F.struct(limbs.alias("limbs"), empty.alias("digits")), one_pass)
    text = F.array_join(F.transform(F.reverse(result["digits"]),
                                    lambda d: F.lpad(d.cast("string"), 9, "0")), "")
    stripped = F.regexp_replace(text, "^0+", "")
    valid = digits.rlike("^[0-9a-fA-F]{1,64}$")
    exact = F.when(stripped == "", F.lit("0")).otherwise(stripped)
    # Values below 10^38 take the decimal(38,0) path; only larger ones need
    # the limb arithmetic (COALESCE evaluates it only when the first is NULL).
    return F.when(valid, F.coalesce(hex_to_decimal(digits).cast("string"), exact))


def decode_hex_columns(df, spec: dict[str, str]):
    """Decode ``0x`` hex columns across a table: ``spec`` maps a column to
    ``long``, ``int``, ``decimal`` (``decimal(38,0)``), ``text`` (exact decimal
    digits) or ``address`` (last 40 hex digits, lower-cased)."""
    decoders = {
        "long": hex_to_long, "int": hex_to_int, "decimal": hex_to_decimal,
        "text": lambda c: hex_to_decimal_text(strip_0x(c)), "address": topic_address,
    }
    return df.withColumns({col: decoders[kind](F.col(col)) for col, kind in spec.items()})
