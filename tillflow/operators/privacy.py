"""Card tokens and customer erasure."""

from __future__ import annotations

import hmac

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F


def card_token(card: Column, secret: bytes) -> Column:
    """HMAC-SHA-256 of a card number as hex digits: equal cards have equal
    tokens under one secret, and without it no card can be tried out.

    The secret stays out of query plans, which Spark writes to its logs.
    """
    if not secret:
        raise ValueError("card tokens need a secret")

    @F.arrow_udf("string")
    def token(cards: pa.Array) -> pa.Array:
        return pa.array([None if c is None else hmac.digest(secret, c.encode(), "sha256").hex() for c in cards.to_pylist()], pa.string())
    return token(card)


def erase_customers(purchases: DataFrame, ids: list[str]) -> DataFrame:
    """Purchases without the customer ids in ``ids``, compared as written.

    Every customer field that holds one becomes null, and so does the card
    where the purchase itself names the customer; a listed id in the record
    key alone leaves the card, which is another customer's.
    """
    def named(field: str) -> Column:
        return F.coalesce(F.col(field).isin(ids), F.lit(False))

    def cleared(struct: str) -> Column:
        return F.when(named(f"{struct}.customerId"), F.col(struct).withField("customerId", F.lit(None).cast("string"))) \
            .otherwise(F.col(struct))
    own = named("customerId") | named("purchaseKey.customerId")
    return purchases.withColumns({
        "customerId": F.when(~named("customerId"), F.col("customerId")),
        "creditCardNumber": F.when(~own, F.col("creditCardNumber")),
        "purchaseKey": cleared("purchaseKey"), "key": cleared("key")})
