"""Batch jobs over a folder of input tables.

Every job takes a Spark session and the folder holding the input tables
(``purchase_log``, ``purchase_archive``, ``buy_requests``,
``points_changelog`` as Parquet) and returns a DataFrame. Copies of a
re-landed batch (rows repeated at the same partition and offset) count
once; each job removes them after its filters and projections, where the
shuffle that needs is smallest.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillflow.config import DEFAULT_BLOCK_SPAN, DEFAULT_RULES, Rules, new_run_dir
from tillflow.operators import purchases as P
from tillflow.operators import quality as Q
from tillflow.operators import reports as R
from tillflow.operators import rewards as W
from tillflow.operators import sketches as S
from tillflow.operators.baskets import items_bought_together as _baskets
from tillflow.operators.churn import churn_risk
from tillflow.operators.export import customer_data_export as _export, write_exports
from tillflow.operators.facts import load_facts, purchase_facts as _facts
from tillflow.operators.forecast import store_demand_forecast as _forecast
from tillflow.operators.links import card_edges, shared_card_groups as _groups
from tillflow.operators.links import watchlist_card_links as _links
from tillflow.operators.privacy import erase_customers
from tillflow.operators.recommendations import item_recommendations as _recommendations
from tillflow.operators.refunds import unbacked_refunds as _unbacked
from tillflow.operators.segments import customer_spend_segments as _segments
from tillflow.operators.travel import card_breach_points as _breaches, card_travel_alerts as _travel
from tillflow.plans.fanout import fanout_summary, run_fanout
from tillflow.schemas import REWARD_COLUMNS
from tillflow.sources import purchase_json as J
from tillflow.sources.archive import duplicate_requests as _duplicate_requests
from tillflow.sources.archive import ingest_purchases as _ingest
from tillflow.sources.archive import read_archive
from tillflow.sources.generator import generate_purchases as _generate
from tillflow.sources.changelog import opening_balances, restore_points_balances as _restore
from tillflow.sources.topic_files import append_records, read_back_in_order
from tillflow.sources.topic_schema import topic_schema_report as _topic_schema
from tillflow.sources.topics import once_per_record, read_topic, topic_scan as _topic_scan


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def _log(spark, base):
    return read_topic(spark, f"{base.rstrip('/')}/purchase_log.parquet")


def _archive(spark, base):
    return read_archive(spark, f"{base.rstrip('/')}/purchase_archive.parquet")


def _archive_once(spark, base):
    return once_per_record(_archive(spark, base))


def _scored(spark, base, keep=(), rules=DEFAULT_RULES):
    """Scored archive rows, one per position."""
    return once_per_record(W.reward_points(_archive(spark, base), rules, keep))


def _with_digests(spark, base):
    """The topic's valid records with digests of their key and value bytes."""
    digests = {"_k": F.sha2("key", 256), "_v": F.sha2("value", 256)}
    return J.classify(_log(spark, base), digests).rows.filter(F.col("reason").isNull())


def _decoded(spark, base):
    return J.decode_purchases(_log(spark, base), on_error="quarantine")


# ---- topics and codecs ------------------------------------------------------

def topic_scan(spark: SparkSession, base: str) -> DataFrame:
    """Every record of the purchases topic with its key and value as text."""
    return _topic_scan(_log(spark, base))


def decode_purchases(spark: SparkSession, base: str) -> DataFrame:
    """Typed purchases of the topic's valid records (invalid ones diverted)."""
    return _decoded(spark, base)


def purchase_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """The topic's invalid records with the first rule each breaks, written
    to a quarantine folder of their own (no payload) and read back."""
    folder = f"{new_run_dir(spark, 'quarantine')}/quarantine"
    J.quarantine(_log(spark, base)).write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def bad_record_counts(spark: SparkSession, base: str) -> DataFrame:
    """Invalid records per rejection reason."""
    return Q.reason_counts(J.quarantine(_log(spark, base)))


def topic_schema_report(spark: SparkSession, base: str) -> DataFrame:
    """Fields and JSON types that the purchases topic really holds, and since when."""
    return _topic_schema(_log(spark, base))


def raw_archive(spark: SparkSession, base: str) -> DataFrame:
    """Every valid purchase exactly as decoded, card numbers clear, written to
    a storage folder that only its owner can open, and read back."""
    folder = f"{new_run_dir(spark, 'storage')}/storage"
    _decoded(spark, base).write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def ingest_purchases(spark: SparkSession, base: str) -> DataFrame:
    """Keyed purchase rows from shop requests, stamped with the request time."""
    return _ingest(_table(spark, base, "buy_requests"))


def shop_producer(spark: SparkSession, base: str, partitions: int = 1) -> DataFrame:
    """Shop requests published to a purchases topic folder as UTF-8 JSON key
    and value records (partition by key hash, offset by request id), read back."""
    rows = _ingest(_table(spark, base, "buy_requests"))
    key = J.purchase_key_json(rows).cast("binary")
    records = rows.select(
        key.alias("key"), J.purchase_value_json(rows).cast("binary").alias("value"),
        F.lit("purchases").alias("topic"),
        F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int").alias("partition"),
        F.col("request_id").alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(None).cast("array<struct<key:string,value:binary>>").alias("headers"))
    folder = f"{new_run_dir(spark, 'purchases')}/purchases"
    append_records(records, folder)
    back = spark.read.parquet(folder)
    return back.select(F.col("offset").alias("request_id"), F.col("key").cast("string").alias("key_json"),
                       F.col("value").cast("string").alias("value_json"))


def encode_purchases(spark: SparkSession, base: str) -> DataFrame:
    """Archived purchases as JSON key and value records."""
    return J.encode_purchases(_archive_once(spark, base))


def encode_rewards(spark: SparkSession, base: str) -> DataFrame:
    """Running rewards as rewards-topic records."""
    return J.encode_rewards(running_rewards(spark, base))


def encode_big_spenders(spark: SparkSession, base: str) -> DataFrame:
    """Big-spender purchases as bigspenders-topic records."""
    return J.encode_big_spenders(rekey_by_time(spark, base))


def generate_purchases(spark: SparkSession, base: str, seed: int = 7) -> DataFrame:
    """As many synthetic purchases as the archive has rows, with customers,
    items, cards and stores drawn from the archive's own values."""
    return _generate(spark, _archive(spark, base), seed=seed)


def duplicate_requests(spark: SparkSession, base: str) -> DataFrame:
    """Shop requests received more than once."""
    return _duplicate_requests(_table(spark, base, "buy_requests"))


def restore_points_balances(spark: SparkSession, base: str) -> DataFrame:
    """The points store rebuilt from its change log."""
    return _restore(_table(spark, base, "points_changelog"))


def rewards_restore_resume(spark: SparkSession, base: str,
                           block_span: int = DEFAULT_BLOCK_SPAN) -> DataFrame:
    """Running rewards over the topic, continuing from balances restored from
    the points store's change log, written as rewards-topic records (customer
    id key, JSON value) and read back."""
    opening = opening_balances(_restore(_table(spark, base, "points_changelog")))
    scored = W.reward_points(P.mask_cards(_decoded(spark, base)))
    rewards = W.running_rewards(scored, block_span, opening=opening, dedupe=False)
    topic = rewards.select("*", J.reward_key(rewards).alias("key"),
                           J.reward_value_json(rewards).cast("binary").alias("value"))
    folder = f"{new_run_dir(spark, 'rewards')}/rewards"
    topic.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder).select(*REWARD_COLUMNS)


def topic_roundtrip(spark: SparkSession, base: str, date_format: str = "iso") -> DataFrame:
    """Decoded purchases written to a topic folder as JSON records (dates as
    ISO strings or epoch millis), read back in offset order and decoded."""
    run = new_run_dir(spark, "roundtrip")
    append_records(J.to_topic_records(_decoded(spark, base), "storage", date_format), f"{run}/topic")
    back = read_back_in_order(spark, f"{run}/topic")
    return J.decode_purchases(back, on_error="fail")


# ---- purchase operators over the archive ------------------------------------

def mask_cards(spark: SparkSession, base: str) -> DataFrame:
    """Archived purchases with card numbers masked to the fourth dash group."""
    return P.mask_cards(_archive_once(spark, base))


def reward_points(spark: SparkSession, base: str) -> DataFrame:
    """Spend in cents and points earned by each scorable archived purchase."""
    return _scored(spark, base).select("src_partition", "src_offset", "customerId", "spend", "points")


def rekey_by_customer(spark: SparkSession, base: str) -> DataFrame:
    """Archived purchases keyed by the customer id of the purchase value."""
    return P.rekey_by_customer(_archive_once(spark, base))


def big_spenders(spark: SparkSession, base: str) -> DataFrame:
    """Masked archived purchases with a unit price strictly above the threshold."""
    return once_per_record(P.mask_cards(P.big_spenders(_archive(spark, base))))


def rekey_by_time(spark: SparkSession, base: str) -> DataFrame:
    """Big spenders keyed by the epoch milliseconds of their nested key's date."""
    return once_per_record(P.rekey_by_time(P.mask_cards(P.big_spenders(_archive(spark, base)))))


def route_regions(spark: SparkSession, base: str) -> DataFrame:
    """Masked archived purchases routed to the north or south region, others dropped."""
    return once_per_record(P.route_regions(P.mask_cards(_archive(spark, base))))


def region_north(spark: SparkSession, base: str) -> DataFrame:
    """Masked archived purchases of north-region stores."""
    return once_per_record(P.region_north(P.mask_cards(_archive(spark, base))))


def region_south(spark: SparkSession, base: str) -> DataFrame:
    """Masked archived purchases of south-region stores."""
    return once_per_record(P.region_south(P.mask_cards(_archive(spark, base))))


def watchlist_purchases(spark: SparkSession, base: str) -> DataFrame:
    """Masked archived purchases whose record key names a watch-listed customer."""
    return once_per_record(P.mask_cards(P.watchlist_purchases(_archive(spark, base))))


def security_alerts(spark: SparkSession, base: str) -> DataFrame:
    """A warning line per watch-listed archived purchase, facts from the value."""
    return once_per_record(P.security_alerts(P.watchlist_purchases(_archive(spark, base))))


def item_names(spark: SparkSession, base: str) -> DataFrame:
    """The record key and item name of each archived purchase."""
    return once_per_record(P.item_names(_archive(spark, base)))


def item_names_upper(spark: SparkSession, base: str) -> DataFrame:
    """The record key and upper-cased item name of each archived purchase."""
    return once_per_record(P.item_names_upper(_archive(spark, base)))


def watchlist_big_spenders(spark: SparkSession, base: str) -> DataFrame:
    """Archived purchases both under a watch-listed key and above the threshold."""
    return once_per_record(P.watchlist_big_spenders(_archive(spark, base)))


def simple_rewards(spark: SparkSession, base: str) -> DataFrame:
    """A stateless reward per archived purchase (total = its own points)."""
    return once_per_record(W.simple_rewards(_archive(spark, base)))


def running_rewards(spark: SparkSession, base: str, block_span: int = DEFAULT_BLOCK_SPAN) -> DataFrame:
    """One reward per archived purchase with the running balance."""
    return W.running_rewards(W.reward_points(_archive(spark, base)), block_span, dedupe=True)


def reward_balances(spark: SparkSession, base: str) -> DataFrame:
    """Each customer's points balance over the archive."""
    return W.reward_balances(_scored(spark, base))


# ---- reports ----------------------------------------------------------------

def region_points_totals(spark: SparkSession, base: str) -> DataFrame:
    """Purchases, spend and points per region, unrouted stores as 'none'."""
    return R.region_points_totals(_scored(spark, base, keep=("store",)))


def store_sales_summary(spark: SparkSession, base: str) -> DataFrame:
    """Purchases, units, spend and points per case-folded store code."""
    return R.store_sales_summary(_scored(spark, base, keep=("store", "quantity")))


def customer_reward_statement(spark: SparkSession, base: str) -> DataFrame:
    """Per customer: purchases, spend, balance, first and last purchase."""
    return R.customer_reward_statement(_scored(spark, base, keep=("transactionDate",)))


def daily_store_points(spark: SparkSession, base: str) -> DataFrame:
    """Purchases, spend and points per UTC day and case-folded store."""
    return R.daily_store_points(_scored(spark, base, keep=("store", "transactionDate")))


def bigspender_share_by_store(spark: SparkSession, base: str) -> DataFrame:
    """Share of purchases above the threshold per case-folded store."""
    rows = once_per_record(_archive(spark, base).select("src_partition", "src_offset", "store", "price"))
    return R.bigspender_share_by_store(rows)


def top_items_by_spend(spark: SparkSession, base: str) -> DataFrame:
    """The ten items with the highest total spend, boundary ties kept."""
    return R.top_items_by_spend(_scored(spark, base, keep=("item",)))


def top_customers_by_points(spark: SparkSession, base: str) -> DataFrame:
    """The hundred customers with the largest balances, boundary ties kept."""
    return R.top_customers_by_points(reward_balances(spark, base))


def purchase_gaps(spark: SparkSession, base: str, block_span: int = DEFAULT_BLOCK_SPAN) -> DataFrame:
    """Milliseconds since each customer's previous purchase in arrival order."""
    return R.purchase_gaps(_archive(spark, base), block_span)


# ---- data quality -----------------------------------------------------------

def key_copy_mismatches(spark: SparkSession, base: str) -> DataFrame:
    """Archived purchases whose key, nested key and value disagree."""
    return once_per_record(Q.key_copy_mismatches(_archive(spark, base)))


def duplicate_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Identical key and value bytes delivered at several offsets."""
    return Q.duplicate_deliveries(_log(spark, base))


def deduplicated_purchases(spark: SparkSession, base: str) -> DataFrame:
    """Valid topic purchases with redelivered copies removed (first kept)."""
    return Q.first_deliveries(_with_digests(spark, base))


def points_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Customers whose balance counts redelivered purchases, with the correction."""
    return Q.points_corrections(W.reward_points(_with_digests(spark, base), keep=("_k", "_v")))


def purchase_facts(spark: SparkSession, base: str, secret: bytes | None = None) -> DataFrame:
    """The topic loaded into an analysts' table by day, cards replaced by tokens.

    ``secret`` makes the tokens; loads that shall join need the same one. By
    default this load gets a new secret, which is then forgotten."""
    table = f"{new_run_dir(spark, 'facts')}/purchases"
    facts = _facts(_with_digests(spark, base), secret or secrets.token_bytes(32))
    load_facts(facts, table)
    return spark.read.schema(facts.schema).parquet(table).select(facts.drop("record").columns)


def card_travel_alerts(spark: SparkSession, base: str, limit_ms: int = Q.HOUR_MS) -> DataFrame:
    """Topic purchases whose card was used in another city within the limit."""
    return _travel(deduplicated_purchases(spark, base), limit_ms)


def card_breach_points(spark: SparkSession, base: str, limit_ms: int = Q.HOUR_MS) -> DataFrame:
    """Stores and days where cards were used that were found copied later."""
    return _breaches(deduplicated_purchases(spark, base), limit_ms)


def unbacked_refunds(spark: SparkSession, base: str) -> DataFrame:
    """Topic refunds of more units than their card has paid for, archive included."""
    return _unbacked(_archive(spark, base), deduplicated_purchases(spark, base))


def late_arrivals(spark: SparkSession, base: str, allowed_ms: int = Q.HOUR_MS) -> DataFrame:
    """Valid purchases that reached the broker more than the allowed delay late."""
    valid = J.classify(_log(spark, base)).valid
    return once_per_record(Q.late_arrivals(valid, allowed_ms))


def customer_case_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Customer ids differing only in case, each with its own balance."""
    rows = once_per_record(_archive(spark, base).select("src_partition", "src_offset", "customerId"))
    return Q.customer_case_collisions(rows)


def unrouted_stores(spark: SparkSession, base: str) -> DataFrame:
    """Archived purchases per exact store code that no region takes."""
    rows = once_per_record(_archive(spark, base).select("src_partition", "src_offset", "store"))
    return Q.unrouted_stores(rows)


def invalid_card_formats(spark: SparkSession, base: str) -> DataFrame:
    """Archived purchases whose card masks to a bare 'xxxx'."""
    return once_per_record(Q.invalid_card_formats(_archive(spark, base)))


def bigspender_key_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Bigspenders topic keys carried by several records."""
    return Q.key_collisions(rekey_by_time(spark, base))


# ---- sketches -----------------------------------------------------------------

def approx_customers_per_store(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct customers per case-folded store (HyperLogLog)."""
    return S.approx_customers_per_store(_archive(spark, base))


def approx_cards_per_customer(spark: SparkSession, base: str) -> DataFrame:
    """Distinct cards used by each customer."""
    return S.approx_cards_per_customer(_archive(spark, base))


def approx_spend_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate spend p50, p90 and p99 per region."""
    return S.approx_spend_quantiles(_scored(spark, base, keep=("store",)))


def approx_top_items(spark: SparkSession, base: str) -> DataFrame:
    """Frequent items with estimated counts, from mergeable summaries."""
    return S.approx_top_items(_archive(spark, base))


# ---- whole dataflow -------------------------------------------------------------

def purchase_fanout(spark: SparkSession, base: str, rules: Rules = DEFAULT_RULES,
                    block_span: int = DEFAULT_BLOCK_SPAN) -> DataFrame:
    """Run the dataflow once, write its outputs and list what each received."""
    out = new_run_dir(spark, "fanout")
    return fanout_summary(run_fanout(spark, _log(spark, base), out, rules, "quarantine", block_span))



# ---- customer links, segments and demand ----------------------------------------

def shared_card_groups(spark: SparkSession, base: str) -> DataFrame:
    """Customers grouped by chains of shared card numbers."""
    return _groups(card_edges(_archive(spark, base)))


def watchlist_card_links(spark: SparkSession, base: str) -> DataFrame:
    """Customers linked to the watch list by shared cards, with the chain length."""
    return _links(card_edges(_archive(spark, base)))


def customer_spend_segments(spark: SparkSession, base: str) -> DataFrame:
    """Loyalty members clustered into spending segments."""
    return _segments(_scored(spark, base, keep=("price",)))


def store_demand_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Hourly purchases and spend forecast per store for the week after the
    topic's latest broker time, from archived and topic purchases, each
    counted once however often it was delivered."""
    archive = _scored(spark, base, keep=("store", "transactionDate"))
    topic = W.reward_points(deduplicated_purchases(spark, base), keep=("store", "transactionDate"))
    cols = ["store", "transactionDate", "spend"]
    # An epoch count, as the session's time zone plays no part.
    latest = _log(spark, base).agg(F.unix_millis(F.max("timestamp"))).first()[0] or 0
    as_of = dt.datetime.fromtimestamp(latest / 1000, dt.timezone.utc)
    return _forecast(archive.select(*cols).unionByName(topic.select(*cols)), as_of)


def items_bought_together(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of archived items that share a basket, and how much more often than by chance."""
    return _baskets(_archive(spark, base))


def customer_churn_risk(spark: SparkSession, base: str) -> DataFrame:
    """Every archived customer's risk of not coming back within a month; the
    trained model stays in the run folder."""
    return churn_risk(_archive_once(spark, base), new_run_dir(spark, "churn"))


def customer_erasure(spark: SparkSession, base: str, ids: tuple[str, ...] = ("joe",)) -> DataFrame:
    """The purchase archive without the customers ``ids``, written to a folder
    that only its owner can open, and read back."""
    folder = f"{new_run_dir(spark, 'erased')}/purchase_archive"
    # Erased first: nothing that is shuffled or written holds an erased value.
    once_per_record(erase_customers(_archive(spark, base), list(ids))).write.parquet(folder)
    return spark.read.parquet(folder)


def customer_data_export(spark: SparkSession, base: str, ids: tuple[str, ...] = ("joe",)) -> DataFrame:
    """All that the tables hold about the customers ``ids``, written to a folder
    for each customer that only its owner can open, and read back."""
    asked = spark.createDataFrame([(i,) for i in ids], "customerId string")
    records = _export(asked, _archive(spark, base), _log(spark, base), _table(spark, base, "buy_requests"), _table(spark, base, "points_changelog"))
    folder = f"{new_run_dir(spark, 'exports')}/customers"
    write_exports(records, folder)
    return spark.read.schema(records.schema).json(folder).select(records.columns)


def item_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """Five items for every archived customer that they haven't bought yet; the
    model and its validation stay in the run folder."""
    return _recommendations(_archive_once(spark, base), new_run_dir(spark, "recommendations"))
