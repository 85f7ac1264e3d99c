"""The latest label per address, on hand-built feed rows."""

from datetime import datetime

from chainlake.plans.addresses import dim_labels, run_dim_labels


def test_latest_label_on_the_home_chain(spark):
    first, second = datetime(2026, 3, 1), datetime(2026, 3, 2)
    rows = [("Kestrel", "0xAB", "cex", "old name", "curated", first), ("kestrel", "0xab", "cex", "new name", "community", second),
            ("arbitrum", "0xab", "dex", "elsewhere", "curated", second), ("kestrel", "0xcd", "dex", "a", "curated", first),
            ("kestrel", "0xcd", "dex", "b", "community", first), ("kestrel", None, "dex", "b", "curated", first)]
    feed = spark.createDataFrame(rows, "chain string, address string, label_type string, label string, source string,"
                                       " _inserted_timestamp timestamp")
    assert {r["address"]: r["label"] for r in dim_labels(feed, "kestrel").collect()} == {"0xab": "new name", "0xcd": "b"}


def test_labels_from_the_feed_table(spark, data_root):
    labels = run_dim_labels(spark, f"{data_root}/sf0.001")
    assert 0 < labels.count() == labels.select("address").distinct().count()
