"""Substring searches by index give the rows of a full scan from fewer files."""

import os
from datetime import date

from chainlake.plans import bridge, search
from chainlake.session import new_work_dir
from tests.support import canonical, spark_rows


def test_the_index_names_fewer_files_and_loses_no_row(spark, data_root):
    path = new_work_dir(spark, "search")
    silver = bridge.run_bridge_activity_full_load(spark, os.path.join(data_root, "sf0.001"), path)
    index = f"{path}_index"
    search.build_substring_index(spark, path, index)
    everything = spark.read.parquet(path)
    rare = silver.groupBy("token_address").count().orderBy("count", "token_address").first()["token_address"]
    cases = [("token_address", rare[5:20]), ("token_address", rare[-6:]), ("destination_chain", "bitr"), ("destination_chain", "e"),
             ("destination_chain", ""), ("token_symbol", "no such symbol"), ("receiver", "0x")]
    for column, text in cases:
        found = search.indexed_substring_search(spark, path, index, column, text)
        assert canonical(spark_rows(found)) == canonical(spark_rows(search.substring_search(everything, column, text))), (column, text)
    files = len(everything.inputFiles())
    assert 0 < len(search.files_to_search(spark, path, index, "token_address", rare)) < files
    assert search.files_to_search(spark, path, index, "token_symbol", "no such symbol") == []
    days = search.indexed_substring_search(spark, path, index, "destination_chain", "bitr", date(2026, 3, 5), date(2026, 3, 9))
    assert {str(r["block_date"]) for r in days.select("block_date").distinct().collect()} <= {f"2026-03-0{d}" for d in range(5, 10)}


def test_files_written_after_the_index_are_searched(spark, data_root):
    path = new_work_dir(spark, "search")
    silver = bridge.run_bridge_activity_full_load(spark, os.path.join(data_root, "sf0.001"), path)
    search.build_substring_index(spark, path, f"{path}_index")
    silver.limit(1).selectExpr("* except (token_symbol)", "'BRANDNEW' token_symbol", "to_date(block_timestamp) block_date") \
          .write.mode("append").partitionBy("block_date").parquet(path)
    assert search.indexed_substring_search(spark, path, f"{path}_index", "token_symbol", "RANDNE").count() == 1
