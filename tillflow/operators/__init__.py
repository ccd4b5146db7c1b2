"""Row-wise and grouped operators over typed purchase tables.

Operators are plain ``DataFrame -> DataFrame`` functions. Stateless ones
work unchanged on streaming DataFrames. They do not de-duplicate: callers
place ``once_per_record`` where it is cheapest, usually after filtering.
"""
