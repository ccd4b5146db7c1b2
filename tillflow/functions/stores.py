"""Store routing and watch-list matching.

Codes are compared after a character-by-character Unicode upper-casing
without trimming, so 'syd' and the long-s spelling 'ſyd' both match 'SYD'
while ' SYD' does not.
"""

from pyspark.sql import Column, functions as F

from tillflow.config import DEFAULT_RULES, Rules


def fold_case(text: Column) -> Column:
    """Unicode upper case of a string, spaces kept."""
    return F.upper(text)


def region_of(store: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """'north' or 'south' by the first matching region, else null."""
    up = fold_case(store)
    return (F.when(up.isin(*rules.north), F.lit("north"))
            .when(up.isin(*rules.south), F.lit("south"))
            .otherwise(F.lit(None).cast("string")))


def is_watchlisted(customer: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """True when the id upper-cases to a watch-listed name; null-safe."""
    return F.coalesce(fold_case(customer).isin(*rules.watchlist_upper), F.lit(False))
