"""tillflow: a Spark-native engine for a coffee-shop chain's purchase stream.

The library decodes purchases landed from a message topic, masks card
numbers, scores loyalty points, keeps running balances per customer,
selects big spenders, routes sales to regions and raises watch-list
alerts, on batch tables and on Structured Streaming sources alike.
Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's own column expressions, so Catalyst plans and optimises the work.
"""

from tillflow.config import Rules, DEFAULT_RULES

__all__ = ["Rules", "DEFAULT_RULES"]
