"""Stateless purchase operators: masking, re-keying, filters and routing."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tillflow.config import DEFAULT_RULES, Rules
from tillflow.functions import (epoch_millis, fold_case, is_watchlisted, mask_card,
                                region_of)
from tillflow.schemas import PURCHASE_COLUMNS

_NO_KEY = [c for c in PURCHASE_COLUMNS if c != "key"]


def mask_cards(purchases: DataFrame) -> DataFrame:
    """Hide card numbers, keeping only the fourth dash-separated group."""
    return purchases.withColumn("creditCardNumber", mask_card(F.col("creditCardNumber")))


def rekey_by_customer(purchases: DataFrame) -> DataFrame:
    """Key each purchase by the customer id inside its value."""
    return purchases.select(F.col("customerId").alias("key"), *_NO_KEY)


def big_spenders(purchases: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Purchases whose unit price is strictly above the threshold.

    NaN compares greater than any number in Spark, so it is excluded
    explicitly; null prices fail the comparison.
    """
    price = F.col("price")
    return purchases.filter((price > F.lit(rules.big_spender_price)) & ~F.isnan(price))


def rekey_by_time(purchases: DataFrame) -> DataFrame:
    """Key each purchase by the epoch milliseconds of its nested key's date.

    Rows without a nested key or nested date cannot be keyed and are dropped.
    """
    d = F.col("purchaseKey.transactionDate")
    kept = purchases.filter(F.col("purchaseKey").isNotNull() & d.isNotNull())
    return kept.select(epoch_millis(d).alias("key"), *_NO_KEY)


def with_region(purchases: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Adds ``region``: 'north', 'south' or null for stores of neither."""
    return purchases.withColumn("region", region_of(F.col("store"), rules))


def route_regions(purchases: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """First-match split into the north and south regions; others dropped."""
    routed = with_region(purchases, rules).filter(F.col("region").isNotNull())
    return routed.select("region", *PURCHASE_COLUMNS)


def region_north(purchases: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Purchases of north-region stores."""
    return purchases.filter(fold_case(F.col("store")).isin(*rules.north))


def region_south(purchases: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Purchases of south-region stores that the north branch did not take."""
    up = fold_case(F.col("store"))
    return purchases.filter(up.isin(*rules.south) & ~up.isin(*rules.north))


def watchlist_purchases(purchases: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Purchases whose record key names a watch-listed customer, any case."""
    return purchases.filter(is_watchlisted(F.col("key.customerId"), rules))


def security_alerts(watched: DataFrame) -> DataFrame:
    """A warning line per watch-listed purchase, facts taken from the value."""
    msg = F.concat(
        F.lit("SECURITY WARNING: watch-listed purchase on "),
        F.coalesce(F.date_format("transactionDate", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"), F.lit("unknown date")),
        F.lit(" for customer "), F.coalesce(F.col("customerId"), F.lit("unknown")),
        F.lit(", item "), F.coalesce(F.col("item"), F.lit("unknown")))
    return watched.select("src_partition", "src_offset", "transactionDate", "customerId",
                          "item", msg.alias("message"))


def item_names(purchases: DataFrame) -> DataFrame:
    """The record key and the item name as a plain string."""
    return purchases.select("src_partition", "src_offset", "key", "item")


def item_names_upper(purchases: DataFrame) -> DataFrame:
    """The record key and the upper-cased item name."""
    return purchases.select("src_partition", "src_offset", "key",
                            fold_case(F.col("item")).alias("item"))


def watchlist_big_spenders(purchases: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Purchases both under a watch-listed key and above the price threshold."""
    both = big_spenders(watchlist_purchases(purchases, rules), rules)
    return both.select("src_partition", "src_offset",
                       F.col("key.customerId").alias("key_customer"),
                       "customerId", "item", "price", "transactionDate")
