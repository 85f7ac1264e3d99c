"""Relational building blocks: deduplication, merges, checks, graphs and sketches."""
