"""Structured Streaming loads.

Each job reads a source as a stream and applies every micro-batch to a
table with ``foreachBatch``.  ``foreachBatch`` is at-least-once: after a
failure the last micro-batch can run again.  Every job here is safe to
replay: keyed merges are idempotent (max/min folds), and additive ones
store the last applied micro-batch id inside the published table, so that
the table and its progress marker change together.
"""
