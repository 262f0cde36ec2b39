"""Structured Streaming jobs that update tables incrementally and resume from checkpoints.

Files arrive months late and pickups can be dated years ahead, so no watermark is safe and none is
used. State is bounded in two other ways. Aggregations are keyed by time windows within the period,
so the key count does not grow with trip volume. Operations that need the full trip history, such
as deduplication, query the stored table instead of using a state store.
"""
