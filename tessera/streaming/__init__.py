"""Structured Streaming versions of the incremental jobs.

Each job reads a file source, keeps its state in Spark's checkpointed state
store (one row per key), and merges every micro-batch into a stored table with
an idempotent merge inside ``foreachBatch``, so a replayed batch after a
restart changes nothing.  Runs use ``availableNow`` triggers: they process
what has arrived and stop; rerunning with the same checkpoint picks up new
files only.
"""
