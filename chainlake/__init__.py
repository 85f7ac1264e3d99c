"""chainlake: curated EVM chain and cross-chain bridge datasets built as Spark jobs.

The package turns landed chain feeds and bridge protocol feeds into curated
tables (silver), public views (gold) and reports.  Every job is a function from
DataFrames to a DataFrame, so Catalyst sees one plan per job; only
``chainlake.sources`` and ``chainlake.streaming`` touch storage.
"""

__version__ = "0.1.0"
