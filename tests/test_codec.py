"""Decoding, quarantine reasons and encoding of purchase-topic records."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tillflow.schemas import PURCHASE_COLUMNS
from tillflow.sources import purchase_json as J

KEY = '{"customerId":"joe","transactionDate":"2024-01-01T00:00:00.123Z"}'


def value(**over):
    v = {"customerId": "joe", "item": "flat white", "quantity": 2, "price": 5.25,
         "creditCardNumber": "4111-1111-1111-1111", "store": "SYD",
         "transactionDate": "2024-01-01T00:00:00.123+00:00",
         "purchaseKey": {"customerId": "joe", "transactionDate": 1704067200123}}
    for k, x in over.items():
        if x is ...:
            v.pop(k)
        else:
            v[k] = x
    return json.dumps(v)


# Made-up records for the test, one per rule, in (key, value, expected reason) form.
CASES = [
    (KEY, value(), None),
    (KEY, value(item=None), None),
    (KEY, value(item=...), None),
    (KEY, value(extra={"x": [1, 2]}), None),
    (KEY, value(price=5), None),
    (KEY, value()[:-1] + ',"extra":1,"extra":{"a":2}}', None),
    (KEY.replace('"', "'"), value(), "malformed_key"),
    (KEY, value().replace('"', "'"), "malformed_value"),
    (KEY, value(item="o'clock"), None),
    (None, value(), "null_key"),
    (KEY, None, "null_value"),
    ('{"customerId":"joe"', value(), "malformed_key"),
    ("[1,2]", value(), "malformed_key"),
    (KEY, value()[:40], "malformed_value"),
    (KEY, "", "malformed_value"),
    (KEY, value() + " trailing", "malformed_value"),
    (KEY + " x", value(), "malformed_key"),
    *[(f"{KEY}{end}", f"{value()}{end}", None) for end in ("\n", "\r\n", "\t", " ")],
    *[(KEY, wrong(value()), "malformed_value") for wrong in (
        lambda v: v + v, lambda v: f"{v},{v}", lambda v: v + " junk}", lambda v: v + "] }", lambda v: f"[{v}]")],
    *[(wrong(KEY), value(), "malformed_key") for wrong in (
        lambda k: k + k, lambda k: f"{k},{k}", lambda k: k + " junk}", lambda k: k + "] }")],
    (KEY, value(creditCardNumber=...), "missing_field"),
    (KEY, value(store=None), "missing_field"),
    (KEY, value(purchaseKey=...), "missing_field"),
    (KEY, value(purchaseKey={"customerId": "joe"}), "missing_field"),
    ('{"customerId":"joe"}', value(), "missing_field"),
    (KEY, value(quantity="3"), "bad_type"),
    (KEY, value(quantity=3.5), "bad_type"),
    (KEY, value(quantity=12345678901), "bad_type"),
    (KEY, value(customerId=7), "bad_type"),
    (KEY, value(item=7), "bad_type"),
    (KEY, value(transactionDate="2024-01-01T00:00:00.123"), "bad_type"),
    (KEY, value(transactionDate="yesterday"), "bad_type"),
    (KEY, value(purchaseKey="joe"), "bad_type"),
    (KEY, value(price="5.25"), "bad_type"),
    (KEY, value().replace('"price": 5.25', '"price": NaN'), "non_finite_price"),
    (KEY, value().replace('"price": 5.25', '"price": -Infinity'), "non_finite_price"),
    (KEY, value(store=None, quantity="1"), "missing_field"),
]


def records(spark, cases):
    rows = [(None if k is None else bytearray(k.encode()), None if v is None else bytearray(v.encode()),
             "purchases", 0, i, dt.datetime(2024, 1, 1), []) for i, (k, v, _) in enumerate(cases)]
    schema = ("key binary, value binary, topic string, partition int, offset bigint, "
              "timestamp timestamp, headers array<struct<key:string,value:binary>>")
    return spark.createDataFrame(rows, schema)


def test_reasons(spark):
    got = J.classify(records(spark, CASES)).rows.orderBy("src_offset").select("reason").collect()
    assert [r.reason for r in got] == [c[2] for c in CASES]


def test_valid_rows_are_typed(spark):
    out = J.decode_purchases(records(spark, CASES[:1]), on_error="quarantine").collect()[0]
    assert out.customerId == "joe" and out.quantity == 2 and out.price == 5.25
    want = dt.datetime(2024, 1, 1, 0, 0, 0, 123000)
    assert out.transactionDate == want and out.key.transactionDate == want
    assert out.purchaseKey.transactionDate == want


def test_fail_mode_raises(spark):
    import pytest
    with pytest.raises(Exception, match="invalid purchase record"):
        J.decode_purchases(records(spark, CASES), on_error="fail").collect()


def test_quarantine_keeps_no_payload(spark):
    q = J.quarantine(records(spark, CASES))
    assert q.columns == ["src_partition", "src_offset", "timestamp", "reason"]
    assert q.count() == sum(1 for c in CASES if c[2])


def test_repeated_rows_count_once(spark):
    df = records(spark, CASES)
    doubled = df.unionByName(df)
    assert J.decode_purchases(doubled, "quarantine").count() == sum(1 for c in CASES if c[2] is None)


def test_encode_then_decode_round_trips(spark):
    valid = J.decode_purchases(records(spark, CASES), on_error="quarantine")
    for fmt in ("iso", "millis"):
        back = J.decode_purchases(J.to_topic_records(valid, "storage", fmt), on_error="fail")
        assert sorted(back.select(*PURCHASE_COLUMNS).collect()) == sorted(valid.collect())


def test_encoded_json_keeps_nulls_and_offsets(spark):
    valid = J.decode_purchases(records(spark, CASES[1:2]), on_error="quarantine")
    enc = J.encode_purchases(valid).collect()[0]
    v = json.loads(enc.value_json)
    assert v["item"] is None and v["transactionDate"] == "2024-01-01T00:00:00.123+00:00"
    assert json.loads(enc.key_json) == {"customerId": "joe", "transactionDate": "2024-01-01T00:00:00.123+00:00"}


def test_big_spender_key_hex(spark):
    df = spark.createDataFrame([(1704067200123,)], "key long").select(
        F.lit(0).alias("src_partition"), F.lit(0).cast("long").alias("src_offset"), "key",
        *[F.lit(None).cast("string").alias(c) for c in ("customerId", "item", "creditCardNumber", "store")],
        F.lit(1).alias("quantity"), F.lit(6.0).alias("price"),
        F.lit(None).cast("timestamp").alias("transactionDate"),
        F.lit(None).cast("struct<customerId:string,transactionDate:timestamp>").alias("purchaseKey"))
    assert J.encode_big_spenders(df).collect()[0].key_hex == "0000018CC251F47B"
