"""Structured Streaming jobs over the reading message log.

Every job is a transformation of a streaming DataFrame plus a sink with its own checkpoint, so
a stopped or failed run resumes where its checkpoint says, without loss or duplicates.  File
and table sinks are exactly-once through Spark's sink commit log; ``foreachBatch`` sinks are
written so that re-running a batch gives the same table (merges by key, overwrites by batch).
"""
