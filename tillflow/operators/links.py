"""Customers linked by shared card numbers.

The link graph is bipartite: customers on one side, card numbers on the
other, an edge wherever a card was used by a customer. Connected
components come from min-label propagation with pointer jumping: every
round, each card takes the smallest label of its customers, each customer
the smallest label of its cards and then the label of that label, until no
label changes. Shortest chains to the watch list
come from a breadth-first search over the same edges. Both are joins and
group-bys per round; each round's result is checkpointed to the shared
work folder, which cuts the lineage and survives lost executors. A card
or customer used a great many times is a skewed join key, which adaptive
skew-join handling splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tillflow.config import DEFAULT_RULES, Rules, work_dir
from tillflow.functions import is_watchlisted


def card_edges(purchases: DataFrame) -> DataFrame:
    """Distinct (customerId, card) pairs; masked or empty cards are ignored.

    ``card`` is a SHA-256 digest: equal cards stay equal, and the tables that
    the searches write hold no card numbers.
    """
    card = F.col("creditCardNumber")
    kept = purchases.filter(F.col("customerId").isNotNull() & card.isNotNull() & (card != "")
                            & ~card.contains("x"))
    return kept.select("customerId", F.sha2(card, 256).alias("card")).distinct()


def _checkpointed(df: DataFrame) -> DataFrame:
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def shared_card_groups(edges: DataFrame) -> DataFrame:
    """Per customer: the group's smallest customerId (UTF-8 byte order) and size."""
    edges = _checkpointed(edges)
    labels = _checkpointed(edges.select("customerId").distinct()
                           .withColumn("label", F.col("customerId")))
    while True:
        card_label = edges.join(labels, "customerId").groupBy("card").agg(F.min("label").alias("label"))
        hop = (edges.join(card_label, "card").groupBy("customerId")
               .agg(F.min("label").alias("label")))
        # Pointer jumping: a customer also takes its label's own label, so
        # labels travel doubling distances and long chains of shared cards
        # need a logarithmic number of rounds.
        jumped = hop.join(labels.select(F.col("customerId").alias("label"),
                                        F.col("label").alias("_via")), "label", "left")
        new = jumped.select("customerId", F.least("label", F.coalesce("_via", "label")).alias("label"))
        new = _checkpointed(new)
        changed = new.join(labels.withColumnRenamed("label", "_old"), "customerId") \
                     .filter(F.col("label") != F.col("_old")).limit(1).count()
        labels = new
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select("customerId", F.col("label").alias("group_id"), "group_size")


def watchlist_card_links(edges: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Customers reachable from a watch-listed customer, with the fewest links."""
    edges = _checkpointed(edges)
    customers = edges.select("customerId").distinct()
    frontier = _checkpointed(customers.filter(is_watchlisted(F.col("customerId"), rules))
                             .withColumn("hops", F.lit(0)))
    reached, hop = frontier, 0
    while not frontier.isEmpty():
        hop += 1
        cards = edges.join(frontier, "customerId").select("card").distinct()
        # Each hop writes its new customers only; earlier hops stay as they are.
        frontier = _checkpointed(edges.join(cards, "card").select("customerId").distinct()
                                 .join(reached, "customerId", "left_anti").withColumn("hops", F.lit(hop)))
        reached = reached.unionByName(frontier)
    return reached.select("customerId", F.col("hops").cast("int"))
