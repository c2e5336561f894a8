"""Structured Streaming versions of the harvest, fetch and catalogue jobs.

Each stream writes through ``foreachBatch`` into folder tables keyed by the
micro-batch id, so a batch replayed after a failure overwrites its own output
instead of adding to it; readers reduce the tables by key.
"""
