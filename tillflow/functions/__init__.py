"""Column expressions: the scalar rules of the dataflow, all JVM-side."""

from tillflow.functions.cards import card_parts, mask_card
from tillflow.functions.money import spend_cents, reward_points_of
from tillflow.functions.stores import fold_case, region_of, is_watchlisted
from tillflow.functions.times import epoch_millis, long_key_hex, long_key_bytes

__all__ = [
    "card_parts", "mask_card", "spend_cents", "reward_points_of", "fold_case",
    "region_of", "is_watchlisted", "epoch_millis", "long_key_hex",
    "long_key_bytes",
]
