"""Structured Streaming jobs over the change feed and the raw export.

Sinks are written from ``foreachBatch`` into folders named after the
micro-batch id and overwritten on replay.  A restarted query replays an
uncommitted batch with the same input (offsets are logged before a batch
runs) and the same state (the state store is versioned per batch), so every
batch lands exactly once.
"""
