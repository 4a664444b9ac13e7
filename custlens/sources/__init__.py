"""Readers and writers: declared-schema tables, CSV shards, workbooks, upsert tables."""
