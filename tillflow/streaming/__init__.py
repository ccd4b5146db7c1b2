"""Structured Streaming jobs over purchase topics.

Every stream hands its micro-batches to ordinary batch code (``foreachBatch``).
A batch writes folders of its own, which a replay overwrites, and skips records
that earlier batches have written, by their exact positions. Balances and
aggregates are kept as one partial result per batch and merged when read.
"""
