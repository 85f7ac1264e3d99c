"""Reports on the raw bridge feeds themselves: redeliveries, lateness, validity."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlake import schemas
from chainlake.functions.timeparts import utc_date, whole_seconds_between
from chainlake.operators import quality as Q
from chainlake.plans.bridge import read_feeds
from chainlake.session import new_work_dir, prepare_session

LOOKBACK_SECONDS = 4 * 3600
DAY_SECONDS = 86400


def raw_feed_rows(feeds: dict[str, DataFrame]) -> DataFrame:
    """Both feeds untouched, in one shape: chain id as text, amount as a number."""
    shaped = [df.select(*[F.col(c).cast("string").alias(c) if c == "destination_chain_id"
                          else F.col(c).cast("double").alias(c) if c == "amount_unadj"
                          else F.col(c) for c in schemas.FEED_COLUMNS])
              for df in feeds.values()]
    return reduce(DataFrame.unionByName, shaped)


def feed_redeliveries(rows: DataFrame) -> DataFrame:
    """Events delivered more than once, with how often, when and what changed."""
    whole_row = F.struct(*[F.col(c) for c in schemas.FEED_COLUMNS])
    agg = (rows.groupBy("platform", "_log_id")
               .agg(F.count(F.lit(1)).alias("deliveries"),
                    F.min("inserted_timestamp").alias("first_arrival"),
                    F.max("inserted_timestamp").alias("last_arrival"),
                    F.countDistinct(whole_row).alias("distinct_versions"),
                    F.countDistinct("amount_unadj").alias("__amounts"),
                    F.countDistinct(F.struct("destination_chain")).alias("__destinations"),
                    F.countDistinct("block_number").alias("__blocks")))
    return (agg.filter("deliveries > 1")
               .select("platform", "_log_id", "deliveries", "first_arrival", "last_arrival",
                       "distinct_versions", (F.col("__amounts") > 1).alias("amount_changed"),
                       (F.col("__destinations") > 1).alias("destination_changed"),
                       (F.col("__blocks") > 1).alias("block_changed")))


def feed_arrival_delay(rows: DataFrame) -> DataFrame:
    """Per feed platform and block date: how late rows arrive, in seconds.

    The lower median comes from an exact histogram of whole-second delays
    (bounded by the spread of delays, not by the row count) and a running
    count over it, so no group is ever collected into one task.
    """
    delays = (rows.filter(F.col("block_timestamp").isNotNull()
                          & F.col("inserted_timestamp").isNotNull())
                  .select("platform", utc_date(F.col("block_timestamp")).alias("block_date"),
                          whole_seconds_between(F.col("block_timestamp"),
                                                F.col("inserted_timestamp")).alias("delay")))
    summary = (delays.groupBy("platform", "block_date")
                     .agg(F.count(F.lit(1)).alias("rows"),
                          F.count(F.when(F.col("delay") > LOOKBACK_SECONDS, 1)).alias("late_over_lookback"),
                          F.count(F.when(F.col("delay") > DAY_SECONDS, 1)).alias("late_over_day"),
                          F.count(F.when(F.col("delay") < 0, 1)).alias("negative"),
                          F.max("delay").alias("max_delay_s")))
    hist = delays.groupBy("platform", "block_date", "delay").agg(F.count(F.lit(1)).alias("n"))
    running = Window.partitionBy("platform", "block_date").orderBy("delay") \
                    .rowsBetween(Window.unboundedPreceding, 0)
    median = (hist.withColumn("__cum", F.sum("n").over(running))
                  .join(summary.select("platform", "block_date", "rows"),
                        ["platform", "block_date"])
                  .filter(F.col("__cum") * 2 >= F.col("rows"))
                  .groupBy("platform", "block_date")
                  .agg(F.min("delay").alias("median_delay_s")))
    return summary.join(median, ["platform", "block_date"], "left").select(
        "platform", "block_date", "rows", "late_over_lookback", "late_over_day", "negative",
        "max_delay_s", "median_delay_s")


FEED_NOT_NULL = ("block_number", "block_timestamp", "tx_hash", "_log_id", "inserted_timestamp",
                 "origin_from_address", "bridge_address", "sender", "receiver",
                 "destination_chain_receiver", "token_address", "amount_unadj")
FEED_HEX = ("origin_from_address", "origin_to_address", "tx_hash", "bridge_address", "sender",
            "receiver", "token_address")


def feed_row_checks() -> list[Q.RowCheck]:
    checks = [Q.check_not_null(c) for c in FEED_NOT_NULL]
    checks.append(Q.check_not_null_where("origin_to_address", F.col("platform") != "stargate"))
    checks += [Q.RowCheck("not_null_where", c, F.col(c).isNull())
               for c in ("event_index", "event_name")]
    checks += [Q.check_regex(c) for c in FEED_HEX]
    checks.append(Q.RowCheck("negative_amount", "amount_unadj",
                             F.coalesce(F.col("amount_unadj") < 0, F.lit(False))))
    return checks


def validate_feed(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(failures, clean_rows)``: one failure row per broken rule, and the rows
    with no failure, which go on to be loaded."""
    checks = feed_row_checks()
    failures = (Q.row_failures(rows, checks, id_col="_log_id",
                               extra=["platform", "inserted_timestamp"])
                  .select("platform", F.col("_id").alias("_log_id"), "inserted_timestamp",
                          F.col("check").alias("rule"), "column_name"))
    any_failure = reduce(lambda a, b: a | b, [c.fails for c in checks])
    clean = rows.filter(~F.coalesce(any_failure, F.lit(False)))
    return failures, clean


def run_feed_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return feed_redeliveries(raw_feed_rows(read_feeds(spark, root)))


def run_feed_arrival_delay(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return feed_arrival_delay(raw_feed_rows(read_feeds(spark, root)))


def run_bridge_feed_validation(spark: SparkSession, root: str,
                               out_dir: str | None = None) -> DataFrame:
    """Validate both feeds; quarantine failures and keep the clean rows per feed."""
    prepare_session(spark)
    out_dir = out_dir or new_work_dir(spark, "feed_validation")
    all_failures = []
    for name, feed in read_feeds(spark, root).items():
        failures, clean = validate_feed(feed)
        failures.write.mode("overwrite").parquet(f"{out_dir}/quarantine/{name}")
        clean.write.mode("overwrite").parquet(f"{out_dir}/clean/{name}")
        all_failures.append(spark.read.parquet(f"{out_dir}/quarantine/{name}"))
    return reduce(DataFrame.unionByName, all_failures)


_RAW_UNION = """
SELECT platform, _log_id, inserted_timestamp, block_number, block_timestamp, origin_from_address,
       origin_to_address, origin_function_signature, tx_hash, event_index, bridge_address,
       event_name, version, sender, receiver, destination_chain_receiver,
       CAST(destination_chain_id AS VARCHAR) AS destination_chain_id, destination_chain,
       token_address, CAST(amount_unadj AS DOUBLE) AS amount_unadj
FROM {t}"""
RAW_FEED_ROWS_SQL = (_RAW_UNION.format(t="feed_layerzero") + "\nUNION ALL"
                     + _RAW_UNION.format(t="feed_stargate"))

FEED_REDELIVERIES_SQL = f"""
WITH r AS ({RAW_FEED_ROWS_SQL})
SELECT platform, _log_id, count(*) AS deliveries, min(inserted_timestamp) AS first_arrival,
       max(inserted_timestamp) AS last_arrival,
       count(DISTINCT row(block_number, block_timestamp, origin_from_address, origin_to_address,
             origin_function_signature, tx_hash, event_index, bridge_address, event_name,
             platform, version, sender, receiver, destination_chain_receiver,
             destination_chain_id, destination_chain, token_address, amount_unadj, _log_id,
             inserted_timestamp)) AS distinct_versions,
       count(DISTINCT amount_unadj) > 1 AS amount_changed,
       count(DISTINCT row(destination_chain)) > 1 AS destination_changed,
       count(DISTINCT block_number) > 1 AS block_changed
FROM r GROUP BY platform, _log_id HAVING count(*) > 1"""

FEED_ARRIVAL_DELAY_SQL = f"""
WITH r AS ({RAW_FEED_ROWS_SQL}),
d AS (SELECT platform, CAST(block_timestamp AS DATE) AS block_date,
             CAST(trunc((epoch_us(inserted_timestamp) - epoch_us(block_timestamp)) / 1000000)
                  AS BIGINT) AS delay
      FROM r WHERE block_timestamp IS NOT NULL AND inserted_timestamp IS NOT NULL)
SELECT platform, block_date, count(*) AS rows,
       count(*) FILTER (WHERE delay > 14400) AS late_over_lookback,
       count(*) FILTER (WHERE delay > 86400) AS late_over_day,
       count(*) FILTER (WHERE delay < 0) AS negative,
       max(delay) AS max_delay_s, quantile_disc(delay, 0.5) AS median_delay_s
FROM d GROUP BY ALL"""


def _validation_sql(table: str) -> str:
    checks = [f"('not_null', '{c}', {c} IS NULL)" for c in FEED_NOT_NULL]
    checks.append("('not_null_where', 'origin_to_address', origin_to_address IS NULL"
                  " AND COALESCE(platform <> 'stargate', false))")
    checks += [f"('not_null_where', '{c}', {c} IS NULL)" for c in ("event_index", "event_name")]
    checks += [f"('hex', '{c}', {c} IS NOT NULL AND NOT regexp_matches({c}, '0[xX][0-9a-fA-F]+'))"
               for c in FEED_HEX]
    checks.append("('negative_amount', 'amount_unadj', COALESCE(amount_unadj < 0, false))")
    values = ",\n  ".join(checks)
    return f"""
SELECT platform, _log_id, inserted_timestamp, c.rule, c.col AS column_name
FROM {table}, LATERAL (VALUES
  {values}
) AS c(rule, col, failed)
WHERE c.failed"""


BRIDGE_FEED_VALIDATION_SQL = (_validation_sql("feed_layerzero") + "\nUNION ALL"
                              + _validation_sql("feed_stargate"))
