"""Schemas of the records that flow through the purchase dataflow.

Field names keep the camelCase spelling of the topic payloads because they
are the wire contract with producers and consumers.
"""

from pyspark.sql import types as T

PURCHASE_KEY = T.StructType([
    T.StructField("customerId", T.StringType()),
    T.StructField("transactionDate", T.TimestampType()),
])

# A typed purchase as it travels between operators: the value fields, the
# record key as a struct and the topic position it was read from.
PURCHASE_COLUMNS = [
    "src_partition", "src_offset", "customerId", "item", "quantity", "price",
    "creditCardNumber", "store", "transactionDate", "purchaseKey", "key",
]

PURCHASE = T.StructType([
    T.StructField("src_partition", T.IntegerType()),
    T.StructField("src_offset", T.LongType()),
    T.StructField("customerId", T.StringType()),
    T.StructField("item", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("creditCardNumber", T.StringType()),
    T.StructField("store", T.StringType()),
    T.StructField("transactionDate", T.TimestampType()),
    T.StructField("purchaseKey", PURCHASE_KEY),
    T.StructField("key", PURCHASE_KEY),
])

# The envelope of a topic record, as the Kafka source exposes it.
TOPIC_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("headers", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("value", T.BinaryType()),
    ]))),
])

REWARD_COLUMNS = [
    "src_partition", "src_offset", "customerId", "points", "spend",
    "totalPoints", "timeSinceLastPurchase",
]

BUY_REQUEST = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("customerId", T.StringType()),
    T.StructField("creditCardNumber", T.StringType()),
    T.StructField("item", T.StringType()),
    T.StructField("store", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("requested_at", T.TimestampType()),
])
