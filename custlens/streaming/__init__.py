"""Structured Streaming versions of the incremental jobs.

Every job reads a folder of Parquet files as a stream with a declared schema,
keeps its state in the state store under a checkpoint folder, and writes
through ``foreachBatch`` into upsert tables whose per-batch versions make a
replayed batch idempotent.  Stopping a job and starting it again with the
same checkpoint folder resumes from the saved progress without loss or
double counting.
"""
