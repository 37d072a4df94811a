"""Structured Streaming jobs over arriving export files.

Every job reads new files from a folder with Spark's file source (each file
is read once; the source's log in the checkpoint records which), keeps its
running state in the checkpoint (state store or batch-keyed tables), and
writes with ``foreachBatch`` in a way that is idempotent per batch: a batch
replayed after a failure rewrites exactly what it wrote before.  Together
this gives exactly-once results across stops and restarts.
"""
