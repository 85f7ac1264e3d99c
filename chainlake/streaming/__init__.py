"""Structured Streaming jobs that keep curated tables current from landed feeds.

Every job reads its feed as an append-only file stream, runs each micro-batch
through ``foreachBatch`` and stops once everything available is processed
(``trigger(availableNow=True)``).  A batch first lands its raw rows in a
bronze table partitioned by batch id (overwriting that partition, so a
replayed batch lands the same rows), then rebuilds the keys it touched from
all landed rows and replaces them in the output table.  Both steps are
idempotent, so a restart from the checkpoint never loses or duplicates rows.
"""
