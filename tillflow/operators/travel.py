"""Copied cards: used in two cities within a short time, and where they were
probably copied."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tillflow.config import DEFAULT_RULES, Rules, written
from tillflow.functions import fold_case, mask_card, region_of
from tillflow.operators.reports import utc_day

HOUR_MS = 3_600_000

_ORDER = ["transactionDate", "src_partition", "src_offset"]


def _city_purchases(purchases: DataFrame, rules: Rules) -> DataFrame:
    """Purchases in stores of a region with a full card number, and their day."""
    card = F.col("creditCardNumber")
    return purchases.where(region_of(F.col("store"), rules).isNotNull() & (card != "") & ~card.contains("x")).select(
        "src_partition", "src_offset", "customerId", "creditCardNumber", fold_case(F.col("store")).alias("store"),
        "transactionDate", utc_day(F.col("transactionDate")).alias("day"))


def _travelled(rows: DataFrame, limit_ms: int) -> DataFrame:
    """City purchases whose card was last used (``p``) in another store less
    than ``limit_ms`` before, with the time between (``gap_ms``)."""
    place = F.struct(*_ORDER, "store")
    in_day = Window.partitionBy("creditCardNumber", "day").orderBy(*_ORDER)
    local = rows.withColumn("before", F.lag(place).over(in_day))
    last = rows.groupBy("creditCardNumber", "day").agg(F.max(place).alias("last"))
    carried = last.select("creditCardNumber", "day", F.lag("last").over(Window.partitionBy("creditCardNumber").orderBy("day")).alias("carried"))
    found = local.join(carried, ["creditCardNumber", "day"]).withColumn("p", F.coalesce("before", "carried"))
    gap = F.unix_millis("transactionDate") - F.unix_millis("p.transactionDate")
    return found.where((F.col("p.store") != F.col("store")) & (gap < limit_ms)).withColumn("gap_ms", gap)


def card_travel_alerts(purchases: DataFrame, limit_ms: int = HOUR_MS, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Purchases whose card was last used in another store less than
    ``limit_ms`` before, by the time of purchase.

    Only stores of a region count, each as a city of its own; masked and empty
    cards are ignored. A card's purchases are ordered within each day, and the
    last one of an earlier day is carried over, so a card that is used very
    often is split by days.
    """
    return _travelled(_city_purchases(purchases, rules), limit_ms).select(
        "src_partition", "src_offset", "customerId", mask_card(F.col("creditCardNumber")).alias("creditCardNumber"), "store", "transactionDate",
        F.col("p.src_partition").alias("previous_partition"), F.col("p.src_offset").alias("previous_offset"),
        F.col("p.store").alias("previous_store"), "gap_ms")


def card_breach_points(purchases: DataFrame, limit_ms: int = HOUR_MS, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """(store, day, copied_cards, cards, lift) for stores and days on which
    cards were used that later raised their first travel alert.

    Lift compares the share of such cards with the share of copied cards among
    all cards: a till where cards are skimmed stands far above 1. Digests stand
    for cards in all that is written.
    """
    hidden = _city_purchases(purchases, rules).withColumn("creditCardNumber", F.sha2("creditCardNumber", 256))
    rows = written(hidden, "card-uses")
    place = F.struct(*_ORDER)
    copied = written(_travelled(rows, limit_ms).groupBy("creditCardNumber").agg(F.min(place).alias("first_alert")), "copied-cards")
    uses = rows.groupBy("store", "day", "creditCardNumber").agg(F.min(place).alias("first_use")).join(copied, "creditCardNumber", "left")
    before_alert = F.count_if(F.col("first_use") < F.col("first_alert"))
    days = uses.groupBy("store", "day").agg(before_alert.alias("copied_cards"), F.count(F.lit(1)).alias("cards"))
    all_cards = rows.agg(F.count_distinct("creditCardNumber")).first()[0]
    # Without copied cards there are no rows to divide for.
    usual = copied.count() / max(all_cards, 1)
    return days.where(F.col("copied_cards") > 0).withColumn("lift", F.col("copied_cards") / F.col("cards") / F.lit(usual))
