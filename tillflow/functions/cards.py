"""Card-number masking.

A card is split on '-'. Trailing empty parts are dropped (a trailing dash
adds no group) while leading and inner empty parts count. With fewer than
four parts the whole card becomes 'xxxx'; otherwise it becomes
'xxxx-xxxx-xxxx-' followed by the fourth part, whatever its length.
"""

from pyspark.sql import Column, functions as F

MASK_PREFIX = "xxxx-xxxx-xxxx-"
MASK_SHORT = "xxxx"


def _stripped(card: Column) -> Column:
    return F.regexp_replace(card, r"-+\z", "")


def card_parts(card: Column) -> Column:
    """Number of dash-separated groups, trailing empty groups not counted."""
    s = _stripped(card)
    return (F.when(card.isNull(), F.lit(None).cast("int"))
            .when(s == "", F.lit(0))
            .otherwise(F.size(F.split(s, "-", -1))))


def mask_card(card: Column) -> Column:
    """Hide every group but the fourth; idempotent, null stays null."""
    s = _stripped(card)
    parts = F.split(s, "-", -1)
    return (F.when(card.isNull(), F.lit(None).cast("string"))
            .when((s == "") | (F.size(parts) < 4), F.lit(MASK_SHORT))
            .otherwise(F.concat(F.lit(MASK_PREFIX), F.get(parts, 3))))
