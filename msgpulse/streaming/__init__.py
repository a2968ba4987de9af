"""Structured Streaming jobs: continuous loading and incrementally maintained results.

Exports arrive as headed CSV files in a landing folder.  Each job is a file
stream processed in micro-batches with ``foreachBatch``; every batch writes
its output into partitions named by the batch id (or rewrites whole derived
partitions), so a batch that Spark re-runs after a failure replaces its own
earlier output instead of adding to it.  Progress and operator state live in
the stream's checkpoint folder, so a stopped job resumes where it stopped.
"""
