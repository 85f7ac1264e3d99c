"""How many addresses hold each token, and how concentrated the holdings are, per day.

A balance is kept as an interval of days, from one change to the next, so days without
transfers need no rows per holder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlake.functions.timeparts import utc_date
from chainlake.plans.transfers import token_transfers_from_tables

LARGEST = 10
# Spans of 1, 2, 4 ... 2^15 days: enough for 89 years.
LEVELS = 16
# Amounts are summed as high and low digits, since sums of 38-digit numbers may not fit.
UNIT = "100000000000000000000BD"


def balance_changes(transfers: DataFrame) -> DataFrame:
    """Per token and address, each day on which it moved: its positive balance at the end
    of the day in high and low digits (0 if it holds nothing), the balance before, and the
    day ``until`` which it stays (null: to the end)."""
    moved = transfers.filter(F.col("raw_amount").isNotNull() & F.col("block_timestamp").isNotNull())
    day = utc_date(F.col("block_timestamp")).alias("block_date")
    legs = moved.select("contract_address", day, F.inline(F.array(
        F.struct(F.col("to_address").alias("address"), F.col("raw_amount").alias("delta")),
        F.struct(F.col("from_address").alias("address"), (-F.col("raw_amount")).alias("delta")))))
    daily = (legs.groupBy("contract_address", "address", "block_date")
                 .agg(F.sum(F.expr(f"delta div {UNIT}").cast("decimal(19,0)")).alias("high"),
                      F.sum(F.expr(f"delta % {UNIT}").cast("decimal(20,0)")).alias("low")))
    over_time = Window.partitionBy("contract_address", "address").orderBy("block_date")
    total = daily.withColumns({part: F.sum(part).over(over_time).cast("decimal(38,0)") for part in ("high", "low")})
    carry = F.floor(F.col("low") / F.expr(UNIT)).cast("decimal(38,0)")
    whole = (total.withColumn("carry", carry).withColumn("high", (F.col("high") + F.col("carry")).cast("decimal(38,0)"))
                  .withColumn("low", (F.col("low") - F.col("carry") * F.expr(UNIT)).cast("decimal(38,0)")).drop("carry"))
    held = (F.col("high") > 0) | ((F.col("high") == 0) & (F.col("low") > 0))
    positive = whole.withColumn("held", held).withColumns(
        {part: F.when(F.col("held"), F.col(part)).otherwise(F.lit(0).cast("decimal(38,0)")) for part in ("high", "low")})
    before = {f"{part}_before": F.lag(part, 1).over(over_time) for part in ("held", "high", "low")}
    return positive.withColumns(before | {"until": F.lead("block_date").over(over_time)})


def _amount(high: Column, low: Column) -> Column:
    return high.cast("double") * 1e20 + low.cast("double")


def spans(first: Column, end: Column) -> Column:
    """The days ``first`` to ``end`` (excluded) as the fewest spans ``(level, span)`` that
    cover days ``span * 2^level`` to ``(span + 1) * 2^level - 1``."""
    def at(level: Column) -> Column:
        size = F.pow(F.lit(2), level)
        left, right = F.ceil(first / size), F.floor(end / size)
        span = lambda where, here: F.when(here, F.struct(level.alias("level"), where.cast("long").alias("span")))
        return F.array(span(left, (left < right) & (left % 2 == 1)), span(right - 1, (left < right) & (right % 2 == 1)))

    return F.array_compact(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(LEVELS - 1)), at)))


def largest_holdings(changes: DataFrame, days: DataFrame, last_day: Column) -> DataFrame:
    """``(contract_address, block_date, largest)``: the sum of the largest balances on each of ``days``.

    Each interval of a balance becomes a few spans of days, of which each keeps its largest
    balances only; a day then looks at the spans around it.
    """
    number = lambda date: F.datediff(date, F.lit("1970-01-01").cast("date"))
    top = lambda df, keys: (df.withColumn("__place", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("balance"), "address")))
                              .filter(F.col("__place") <= LARGEST).drop("__place"))
    intervals = (changes.filter("held").withColumn("end", F.coalesce("until", F.date_add(last_day, 1)))
                        .select("contract_address", "address", _amount(F.col("high"), F.col("low")).alias("balance"),
                                F.inline(spans(number(F.col("block_date")), number(F.col("end"))))))
    kept = top(intervals, ["contract_address", "level", "span"])
    around = days.select("contract_address", "block_date", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level")) \
                 .withColumn("span", F.floor(number(F.col("block_date")) / F.pow(F.lit(2), F.col("level"))))
    held = around.join(kept, ["contract_address", "level", "span"])
    return top(held, ["contract_address", "block_date"]).groupBy("contract_address", "block_date").agg(F.sum("balance").alias("largest"))


def token_holders_daily(transfers: DataFrame) -> DataFrame:
    """Holders, new and lost holders and the ten largest holdings' share per token and day,
    from the token's first transfer to the last day of all."""
    changes = balance_changes(transfers)
    was_held = F.coalesce("held_before", F.lit(False))
    grown = lambda part: F.sum(F.col(part) - F.coalesce(F.col(f"{part}_before"), F.lit(0).cast("decimal(38,0)")))
    moved = changes.groupBy("contract_address", "block_date").agg(
        F.count(F.when(F.col("held") & ~was_held, 1)).alias("new_holders"), F.count(F.when(~F.col("held") & was_held, 1)).alias("lost_holders"),
        grown("high").alias("high"), grown("low").alias("low"))
    last_day = moved.agg(F.max("block_date")).scalar()
    calendar = moved.groupBy("contract_address").agg(F.min("block_date").alias("first")) \
                    .select("contract_address", F.explode(F.sequence("first", last_day)).alias("block_date"))
    so_far = Window.partitionBy("contract_address").orderBy("block_date")
    days = (calendar.join(moved, ["contract_address", "block_date"], "left")
                    .join(largest_holdings(changes, moved, last_day), ["contract_address", "block_date"], "left")
                    # On a day with transfers but no holders the largest holdings are none, not those of before.
                    .withColumn("largest", F.when(F.col("high").isNotNull(), F.coalesce("largest", F.lit(0.0))))
                    .fillna(0, ["new_holders", "lost_holders"])
                    .withColumn("holders", F.sum(F.col("new_holders") - F.col("lost_holders")).over(so_far))
                    .withColumn("total", _amount(F.sum("high").over(so_far), F.sum("low").over(so_far)))
                    .withColumn("largest", F.last("largest", ignorenulls=True).over(so_far)))
    share = F.when(F.col("holders") > 0, F.least(F.lit(1.0), F.col("largest") / F.col("total")))
    return days.select("block_date", "contract_address", "holders", "new_holders", "lost_holders", share.alias("top10_share"))


def run_token_holders_daily(spark: SparkSession, root: str) -> DataFrame:
    return token_holders_daily(token_transfers_from_tables(spark, root))
