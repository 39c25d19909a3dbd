"""Structured Streaming jobs over arriving logs, requests and subscription changes.

Every job writes through ``foreachBatch`` into a table whose key makes the
write idempotent: a micro-batch replayed after a failure, or a restart from
the checkpoint, finds its rows already present and adds nothing.
"""
