"""Scaling, pricing and exact money sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def scale_amount(raw: Column, decimals: Column) -> Column:
    """``raw / 10^decimals``; the raw value itself when decimals are unknown."""
    return F.when(decimals.isNotNull(), raw / F.pow(F.lit(10.0), decimals)).otherwise(raw)


def usd_value(amount: Column, price: Column, decimals: Column, rounded: bool = True) -> Column:
    """``amount * price``; NULL when decimals or price are unknown.

    Rounded to cents (halves away from zero) on load; repairs keep it unrounded.
    """
    value = amount * price
    if rounded:
        value = F.round(value, 2)
    return F.when(decimals.isNotNull() & price.isNotNull(), value)


def cap_usd(value: Column, cap: float) -> Column:
    """NULL unless strictly below ``cap``, then rounded to cents."""
    return F.round(F.when(value < F.lit(cap), value), 2)


def cents(value: Column) -> Column:
    """A dollar amount as whole cents in ``decimal(38,0)``, for exact sums."""
    return F.round(value * 100).cast("decimal(38,0)")


# Cents are summed in so many parts of so many bits.  A sum of whole parts fits in 38
# digits for 80 billion rows; together they hold any price of a 256-bit amount.
PART_BITS, PARTS = 90, 4


def sum_usd_exact(value: Column) -> Column:
    """Sum of non-NULL dollar amounts, added exactly as cents; NULL if none.

    Double sums depend on the order rows meet in a shuffle; integer cents do not.
    Cents of any size are summed: a mispriced token with few decimals can be worth
    more than 38 digits.
    """
    unit = F.lit(2.0 ** PART_BITS)
    rest, parts = F.round(value * 100), []
    for _ in range(PARTS - 1):
        part = rest % unit
        parts.append(part)
        rest = (rest - part) / unit
    total = F.lit(0.0)
    for part in [rest, *reversed(parts)]:
        total = total * unit + F.sum(part.cast("decimal(38,0)")).cast("double")
    return total / F.lit(100.0)


def sum_usd_sql(value: str) -> str:
    """:func:`sum_usd_exact` as reference SQL."""
    unit = 2.0 ** PART_BITS
    parts = [f"trunc(round({value} * 100) / {unit ** k!r})" + f" % {unit!r}" * (k < PARTS - 1) for k in range(PARTS)]
    return "(" + " + ".join(f"CAST(sum(CAST({part} AS HUGEINT)) AS DOUBLE) * {unit ** k!r}" for k, part in enumerate(parts)) + ") / 100"
