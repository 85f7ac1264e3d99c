"""Readers and writers: declared-schema scans, stored tables, seeds and views."""
