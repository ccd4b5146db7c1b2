"""The purchase topic codec: JSON keys and values to typed rows and back.

Decoding applies a fixed schema, never an inferred one. Each field is
first read as a VARIANT so that its JSON type can be checked exactly (a
quoted number is a string, not a number), then cast to its column type.
A record is valid when key and value are JSON objects, every required
field is present and non-null with the right JSON type, and the price is
finite. Invalid records either fail the job (the default) or are diverted
to a quarantine table that keeps their position and reason but not their
payload.

Rejection reasons, first match wins: null_key, null_value, malformed_key,
malformed_value, missing_field, bad_type, non_finite_price.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from tillflow.schemas import PURCHASE_COLUMNS
from tillflow.sources.topics import once_per_record

REASONS = ("null_key", "null_value", "malformed_key", "malformed_value",
           "missing_field", "bad_type", "non_finite_price")

# Stands behind the text in an array, to see where its first JSON value ends.
_END = "~end~"

# An ISO-8601 instant with an explicit zone: 'Z' or '+hh:mm' / '-hh:mm'.
_ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"
# Epoch milliseconds accepted for a date: years 0001 to 9999.
_MIN_MILLIS = -62135596800000
_MAX_MILLIS = 253402300799999

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSxxx",
    "timeZone": "UTC",
}


def _parse(text: Column) -> Column:
    """The text as the first element of an array that ends with a marker."""
    return F.from_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')), "array<variant>", {"allowSingleQuotes": "false"})


def _object(text: Column, parsed: Column) -> Column:
    """The variant of a text that is one JSON object; null for anything else,
    such as two objects, or an object with text behind it."""
    alone = (F.size(parsed) == 2) & (F.try_variant_get(F.get(parsed, F.lit(1)), "$", "string") == _END)
    return F.when(alone & text.rlike(r"\A[ \t\r\n]*\{"), F.get(parsed, F.lit(0)))


_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_NUMBER_KINDS = _INTEGER_KINDS + ("FLOAT", "DOUBLE")


def _kind(v: Column) -> Column:
    """The JSON type of a variant: STRING, BIGINT, DOUBLE, DECIMAL(p,s),
    OBJECT<...>, ARRAY<...>, BOOLEAN, VOID for JSON null, SQL null if absent."""
    return F.schema_of_variant(v)


def _absent(kind: Column) -> Column:
    return kind.isNull() | (kind == "VOID")


def _sub(v: Column, field: str) -> Column:
    return F.try_variant_get(v, f"$.{field}", "variant")


def _string(v: Column, kind: Column) -> Column:
    return F.when(kind == "STRING", F.try_variant_get(v, "$", "string"))


def _instant(v: Column, kind: Column) -> Column:
    """A date field as a millisecond instant, or null when it is neither an
    ISO-8601 string with a zone nor an integer of epoch milliseconds."""
    s = F.try_variant_get(v, "$", "string")
    from_text = F.try_to_timestamp(F.when(s.rlike(_ISO_INSTANT), s))
    ms = F.try_variant_get(v, "$", "bigint")
    from_millis = F.timestamp_millis(F.when(ms.between(_MIN_MILLIS, _MAX_MILLIS), ms))
    parsed = (F.when(kind == "STRING", from_text)
              .when(kind.isin(*_INTEGER_KINDS), from_millis))
    return F.date_trunc("millisecond", parsed)


@dataclass(frozen=True)
class Classified:
    """One row per topic row: position, broker time, reason (null if valid)
    and the typed purchase columns (null for invalid records)."""

    rows: DataFrame

    @property
    def valid(self) -> DataFrame:
        return self.rows.filter(F.col("reason").isNull()).select(*PURCHASE_COLUMNS, "timestamp")

    @property
    def rejected(self) -> DataFrame:
        return self.rows.filter(F.col("reason").isNotNull()).select(
            "src_partition", "src_offset", "timestamp", "reason")


# Variant columns of one record after parsing: key fields, value fields and
# the nested purchase key's fields.
_PARTS = {
    "kc": ("k", "customerId"), "kd": ("k", "transactionDate"),
    "c": ("v", "customerId"), "i": ("v", "item"), "q": ("v", "quantity"), "pr": ("v", "price"),
    "card": ("v", "creditCardNumber"), "st": ("v", "store"), "d": ("v", "transactionDate"),
    "pk": ("v", "purchaseKey"),
}
_REQUIRED_PARTS = ("kc", "kd", "c", "q", "pr", "card", "st", "d", "pk")


def json_objects(records: DataFrame, keep: dict[str, Column] | None = None) -> DataFrame:
    """Each record's key and value as variants ``k`` and ``v``, null unless they
    are one JSON object, with its position, broker time and the columns ``keep``."""
    keep = keep or {}
    # A field given twice is no error; the last one counts.
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    pos = ["src_partition", "src_offset", "timestamp", *keep]
    parsed = records.select(
        F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"), "timestamp",
        *[c.alias(name) for name, c in keep.items()],
        F.col("key").isNull().alias("null_key"), F.col("value").isNull().alias("null_value"),
        *[F.col(c).cast("string").alias(f"{c}_text") for c in ("key", "value")],
        *[_parse(F.col(c).cast("string")).alias(f"{c}_array") for c in ("key", "value")])
    return parsed.select(
        *pos, "null_key", "null_value",
        _object(F.col("key_text"), F.col("key_array")).alias("k"),
        _object(F.col("value_text"), F.col("value_array")).alias("v"))


def classify(records: DataFrame, keep: dict[str, Column] | None = None) -> Classified:
    """Parse and validate every record of a purchase topic (no de-duplication).

    ``keep`` names further columns of the raw records to carry along.

    The work runs in small projections (parse, JSON types, typed values,
    reason) so that each stays inside whole-stage code generation and
    every variant is inspected once.
    """
    pos = ["src_partition", "src_offset", "timestamp", *(keep or {})]
    objects = json_objects(records, keep)
    flat = objects.select(
        *pos, "null_key", "null_value", F.col("k").isNull().alias("bad_k"), F.col("v").isNull().alias("bad_v"),
        *[_sub(F.col(of), field).alias(name) for name, (of, field) in _PARTS.items()])
    nested = flat.select("*", _sub(F.col("pk"), "customerId").alias("pkc"),
                         _sub(F.col("pk"), "transactionDate").alias("pkd"))
    parts = list(_PARTS) + ["pkc", "pkd"]
    kinds = nested.select("*", *[_kind(F.col(n)).alias(f"{n}_t") for n in parts])

    def t(n: str) -> Column:
        return F.col(f"{n}_t")

    typed = kinds.select(
        *pos, "null_key", "null_value", "bad_k", "bad_v",
        *[_absent(t(n)).alias(f"{n}_absent") for n in _REQUIRED_PARTS + ("pkc", "pkd")],
        t("pk").startswith("OBJECT").alias("pk_object"),
        F.when(_absent(t("i")), F.lit(True)).otherwise(t("i") == "STRING").alias("i_ok"),
        _string(F.col("kc"), t("kc")).alias("kc_s"),
        _string(F.col("pkc"), t("pkc")).alias("pkc_s"),
        _string(F.col("c"), t("c")).alias("customerId"),
        _string(F.col("i"), t("i")).alias("item"),
        _string(F.col("card"), t("card")).alias("creditCardNumber"),
        _string(F.col("st"), t("st")).alias("store"),
        F.when(t("q").isin(*_INTEGER_KINDS), F.try_variant_get(F.col("q"), "$", "int")).alias("quantity"),
        F.when(t("pr").isin(*_NUMBER_KINDS) | t("pr").startswith("DECIMAL"),
               F.try_variant_get(F.col("pr"), "$", "double")).alias("price"),
        _instant(F.col("kd"), t("kd")).alias("kd_ts"),
        _instant(F.col("d"), t("d")).alias("transactionDate"),
        _instant(F.col("pkd"), t("pkd")).alias("pkd_ts"))

    a = {n: F.col(f"{n}_absent") for n in _REQUIRED_PARTS + ("pkc", "pkd")}
    missing = F.lit(False)
    for n in _REQUIRED_PARTS:
        missing = missing | a[n]
    missing = missing | (F.col("pk_object") & (a["pkc"] | a["pkd"]))
    types_ok = F.lit(True)
    for c in ("kc_s", "kd_ts", "customerId", "creditCardNumber", "store", "quantity", "price",
              "transactionDate", "pkc_s", "pkd_ts"):
        types_ok = types_ok & F.col(c).isNotNull()
    types_ok = types_ok & F.col("pk_object") & F.col("i_ok")
    price = F.col("price")
    finite = ~F.isnan(price) & (F.abs(price) != F.lit(float("inf")))

    reason = (F.when(F.col("null_key"), "null_key")
              .when(F.col("null_value"), "null_value")
              .when(F.col("bad_k"), "malformed_key")
              .when(F.col("bad_v"), "malformed_value")
              .when(missing, "missing_field")
              .when(~types_ok, "bad_type")
              .when(~finite, "non_finite_price"))
    # Filters on `reason` would otherwise be pushed below these projections
    # with every alias inlined, re-parsing the JSON once per reference in an
    # interpreted filter. A (nondeterministic) partition-id test that is
    # always true keeps them above: the parse runs once per record.
    judged = typed.withColumn("reason", F.when(F.spark_partition_id() >= 0, reason))
    ok = F.col("reason").isNull()

    def if_valid(c: Column) -> Column:
        return F.when(ok, c)

    out = judged.select(
        *pos, "reason",
        *[if_valid(F.col(c)).alias(c) for c in ("customerId", "item", "quantity", "price",
                                            "creditCardNumber", "store", "transactionDate")],
        if_valid(F.struct(F.col("pkc_s").alias("customerId"),
                      F.col("pkd_ts").alias("transactionDate"))).alias("purchaseKey"),
        if_valid(F.struct(F.col("kc_s").alias("customerId"),
                      F.col("kd_ts").alias("transactionDate"))).alias("key"))
    return Classified(out)


def fail_on_invalid(classified: DataFrame) -> DataFrame:
    """Rows of a classified topic, raising an error on the first invalid one."""
    check = F.when(F.col("reason").isNull(), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("invalid purchase record at partition "),
                               F.col("src_partition").cast("string"), F.lit(" offset "),
                               F.col("src_offset").cast("string"), F.lit(": "),
                               F.col("reason"))))
    return classified.filter(check)


def decode_purchases(records: DataFrame, on_error: str = "fail") -> DataFrame:
    """Typed purchases, one per valid record, keeping partition and offset.

    ``on_error="fail"`` stops the job at the first invalid record;
    ``on_error="quarantine"`` drops them here, and ``quarantine(records)``
    lists them. Copies of a re-landed batch count once.
    """
    c = classify(records)
    if on_error == "fail":
        rows = fail_on_invalid(c.rows).select(*PURCHASE_COLUMNS)
    elif on_error == "quarantine":
        rows = c.valid.select(*PURCHASE_COLUMNS)
    else:
        raise ValueError(f"on_error must be 'fail' or 'quarantine', not {on_error!r}")
    return once_per_record(rows)


def quarantine(records: DataFrame) -> DataFrame:
    """Invalid records: position, broker time and the first rule broken."""
    return once_per_record(classify(records).rejected)


def purchase_value_json(df: DataFrame, date_format: str = "iso") -> Column:
    """The JSON purchase value of typed rows; nulls written as JSON null.

    ``date_format`` is ``"iso"`` (ISO-8601 with milliseconds and an explicit
    UTC offset) or ``"millis"`` (epoch milliseconds as JSON integers).
    """
    def date(c: Column) -> Column:
        return F.unix_millis(c) if date_format == "millis" else c

    pk = F.when(F.col("purchaseKey").isNotNull(), F.struct(
        F.col("purchaseKey.customerId").alias("customerId"),
        date(F.col("purchaseKey.transactionDate")).alias("transactionDate")))
    return F.to_json(F.struct(
        "customerId", "item", "quantity", "price", "creditCardNumber", "store",
        date(F.col("transactionDate")).alias("transactionDate"),
        pk.alias("purchaseKey")), _JSON_OPTIONS)


def purchase_key_json(df: DataFrame, date_format: str = "iso", key: str = "key") -> Column:
    """The JSON purchase key {customerId, transactionDate}, null for a null key."""
    d = F.col(f"{key}.transactionDate")
    if date_format == "millis":
        d = F.unix_millis(d)
    return F.when(F.col(key).isNotNull(), F.to_json(
        F.struct(F.col(f"{key}.customerId").alias("customerId"), d.alias("transactionDate")),
        _JSON_OPTIONS))


def encode_purchases(purchases: DataFrame, date_format: str = "iso") -> DataFrame:
    """Topic records of typed purchases: JSON key and JSON value as text.

    Rows with a NaN price are skipped: JSON has no NaN.
    """
    kept = purchases.filter(F.col("price").isNull() | ~F.isnan("price"))
    return kept.select(
        "src_partition", "src_offset",
        purchase_key_json(kept, date_format).alias("key_json"),
        purchase_value_json(kept, date_format).alias("value_json"))


def reward_key(rewards: DataFrame) -> Column:
    """The rewards-topic key: the customer id as plain UTF-8 bytes."""
    return F.encode("customerId", "UTF-8")


def reward_value_json(rewards: DataFrame) -> Column:
    """The rewards-topic value: the JSON reward, a null gap written as null."""
    return F.to_json(F.struct("customerId", "points", "spend", "totalPoints",
                              "timeSinceLastPurchase"), _JSON_OPTIONS)


def encode_rewards(rewards: DataFrame) -> DataFrame:
    """Records of the rewards topic: the customer id's UTF-8 bytes as the
    key (shown as hex) and the JSON reward value."""
    return rewards.select(
        "src_partition", "src_offset",
        F.hex(reward_key(rewards)).alias("key_hex"),
        reward_value_json(rewards).alias("value_json"))


def encode_big_spenders(rekeyed: DataFrame, date_format: str = "iso") -> DataFrame:
    """Records of the bigspenders topic: 8-byte big-endian epoch-millis key
    (shown as 16 hex digits) and the JSON purchase value."""
    return rekeyed.select(
        "src_partition", "src_offset",
        F.lpad(F.hex("key"), 16, "0").alias("key_hex"),
        purchase_value_json(rekeyed, date_format).alias("value_json"))


def to_topic_records(purchases: DataFrame, topic: str, date_format: str = "iso") -> DataFrame:
    """Typed purchases as topic envelope rows (UTF-8 JSON key and value bytes),
    keeping each row's partition and offset."""
    enc = encode_purchases(purchases, date_format)
    return enc.select(
        F.col("key_json").cast("binary").alias("key"),
        F.col("value_json").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.col("src_partition").alias("partition"),
        F.col("src_offset").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(None).cast("array<struct<key:string,value:binary>>").alias("headers"))
