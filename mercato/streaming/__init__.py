"""Structured Streaming jobs that keep clean tables and reports current as
raw rows arrive.

Stateful jobs keep one state row per key in Spark's state store, which is
checkpointed with the stream. Each micro-batch's updated state rows are
written to a changelog folder named by the batch id; a batch replayed after a
failure rewrites its own folder, so no row is lost or counted twice. The
current table is the latest changelog row per key.
"""
