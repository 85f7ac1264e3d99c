"""Loads and merges write a changed date of the stored table once, and empty those left without rows."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from chainlake.plans import bridge, incremental, merges
from chainlake.session import work_root
from chainlake.sources.store import write_clustered
from chainlake.streaming import bridge as streams
from tests.support import canonical, spark_rows


@pytest.mark.parametrize("module, store", [
    (incremental, incremental.apply_batch),
    (merges, merges.upsert_stored),
    (merges, merges.range_merge_stored),
])
def test_only_the_batch_is_staged(spark, data_root, monkeypatch, module, store):
    silver = bridge.silver_from_tables(spark, os.path.join(data_root, "sf0.001")).localCheckpoint()
    path = f"{work_root(spark)}/stored-{uuid.uuid4().hex[:8]}"
    write_clustered(silver, path)
    first = silver.agg(F.min(F.to_date("block_timestamp"))).first()[0]
    on_first = F.to_date("block_timestamp") == F.lit(first)
    # All events of the first day move to the next one; the first day is left without rows.
    moved = silver.filter(on_first).withColumn("block_timestamp", F.col("block_timestamp") + F.expr("INTERVAL 1 DAY"))
    staged, stage = [], module.stage_batch
    monkeypatch.setattr(module, "stage_batch", lambda s, df, to: (staged.append(to), stage(s, df, to))[1])
    store(spark, path, moved)
    assert len(staged) == 1
    assert not os.path.exists(f"{path.removeprefix('file:')}/block_date={first}")
    assert canonical(spark_rows(bridge.read_silver(spark, path))) == canonical(spark_rows(silver.filter(~on_first).union(moved)))


@pytest.mark.parametrize("module, store", [(incremental, incremental.apply_batch), (merges, merges.upsert_stored)])
def test_stored_rows_are_looked_up_by_the_keys_they_have(spark, data_root, monkeypatch, module, store):
    silver = bridge.silver_from_tables(spark, os.path.join(data_root, "sf0.001")).localCheckpoint()
    path = f"{work_root(spark)}/stored-{uuid.uuid4().hex[:8]}"
    write_clustered(silver, path)
    block = silver.agg(F.min("block_number")).first()[0]
    old = silver.filter(F.col("block_number") == block)
    new = old.withColumn("_id", F.concat("_id", F.lit("-new"))).withColumn("block_number", F.lit(-1).cast("long"))
    looked_up, hint = [], module.broadcast_if_small
    monkeypatch.setattr(module, "broadcast_if_small", lambda keys, n: (looked_up.append(keys.count()), hint(keys, n))[1])
    store(spark, path, old.union(new))
    assert looked_up == [old.select(*(bridge.GROUP_KEY if module is incremental else ["_id"])).distinct().count()]
    assert canonical(spark_rows(bridge.read_silver(spark, path))) == canonical(spark_rows(silver.union(new)))


def test_streamed_events_are_looked_up_by_the_ids_stored_before(spark, data_root, monkeypatch):
    silver = bridge.silver_from_tables(spark, os.path.join(data_root, "sf0.001")).localCheckpoint()
    path = f"{work_root(spark)}/stored-{uuid.uuid4().hex[:8]}"
    write_clustered(silver, path)
    date = silver.agg(F.min(F.to_date("block_timestamp"))).first()[0]
    old = silver.filter(F.to_date("block_timestamp") == F.lit(date))
    rows = old.withColumn("amount", F.lit(1.0)).union(old.withColumn("_id", F.concat("_id", F.lit("-new"))))
    looked_up, hint = [], streams.broadcast_if_small
    monkeypatch.setattr(streams, "broadcast_if_small", lambda keys, n: (looked_up.append(keys.count()), hint(keys, n))[1])
    streams.replace_events(spark, path, rows, rows, [date])
    assert looked_up == [old.select("_id").distinct().count()]
    kept = silver.filter(F.to_date("block_timestamp") != F.lit(date))
    assert canonical(spark_rows(bridge.read_silver(spark, path))) == canonical(spark_rows(kept.union(rows)))
