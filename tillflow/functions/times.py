"""Instants and 64-bit keys."""

from pyspark.sql import Column, functions as F


def epoch_millis(ts: Column) -> Column:
    """Milliseconds since 1970-01-01T00:00:00Z, rounded toward -infinity."""
    return F.unix_millis(ts)


def long_key_hex(key: Column) -> Column:
    """16 upper-case hex digits of a signed 64-bit big-endian integer."""
    return F.lpad(F.hex(key), 16, "0")


def long_key_bytes(key: Column) -> Column:
    """The 8 big-endian bytes of a 64-bit key, as a topic's long serializer writes them."""
    return F.unhex(long_key_hex(key))
