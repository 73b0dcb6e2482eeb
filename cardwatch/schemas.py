"""Declared schemas of messages, events and stored tables.

Schemas are never inferred: message bodies are parsed against these
structs, and stored tables are read with them so a drifting file fails loudly
instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# A message as the bus delivers it.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# Body of a transaction message. Every field is read as text except amount;
# text keeps case, spaces and Unicode exactly as sent.
TRANSACTION_BODY = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("card_id", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("merchant_category", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("country", T.StringType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)

# Keys a transaction message must carry before it can be scored.
SCORING_REQUIRED_KEYS = ("event_id", "card_id", "amount", "country", "device_id", "transaction_type")
SCORING_NON_NULL_KEYS = ("event_id", "card_id", "amount")

RISK_EVENT_BODY = T.StructType(
    [
        T.StructField("risk_event_id", T.StringType()),
        T.StructField("transaction_event_id", T.StringType()),
        T.StructField("card_id", T.StringType()),
        T.StructField("risk_score", T.DoubleType()),
        T.StructField("risk_label", T.StringType()),
        T.StructField("reasons", T.ArrayType(T.StringType())),
        T.StructField("evaluated_at", T.StringType()),
    ]
)

ALERT_BODY = T.StructType(
    [
        T.StructField("alert_id", T.StringType()),
        T.StructField("risk_event_id", T.StringType()),
        T.StructField("transaction_event_id", T.StringType()),
        T.StructField("card_id", T.StringType()),
        T.StructField("risk_score", T.DoubleType()),
        T.StructField("severity", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("reasons", T.ArrayType(T.StringType())),
        T.StructField("created_at", T.StringType()),
    ]
)

TXN_STORE = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("card_id", T.StringType()),
        T.StructField("transaction_timestamp", T.TimestampType()),
        T.StructField("amount", T.DecimalType(12, 2)),
        T.StructField("country", T.StringType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("raw_event", T.StringType()),
    ]
)

RISK_STORE = T.StructType(
    [
        T.StructField("risk_event_id", T.StringType()),
        T.StructField("transaction_event_id", T.StringType()),
        T.StructField("card_id", T.StringType()),
        T.StructField("risk_score", T.DecimalType(4, 2)),
        T.StructField("risk_label", T.StringType()),
        T.StructField("evaluated_at", T.TimestampType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("raw_event", T.StringType()),
    ]
)

ALERT_STORE = T.StructType(
    [
        T.StructField("alert_id", T.StringType()),
        T.StructField("risk_event_id", T.StringType()),
        T.StructField("transaction_event_id", T.StringType()),
        T.StructField("card_id", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("inserted_at", T.TimestampType()),
        T.StructField("raw_event", T.StringType()),
    ]
)

FORM_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("card_id", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("merchant_category", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("country", T.StringType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]
)

CARDS = T.StructType(
    [
        T.StructField("card_id", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("opened_at", T.TimestampType()),
    ]
)

DEVICES = T.StructType(
    [
        T.StructField("device_id", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("registered_at", T.TimestampType()),
    ]
)

ALERT_POLICY = T.StructType(
    [
        T.StructField("risk_label", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("action", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "txn_topic": ENVELOPE,
    "txn_store": TXN_STORE,
    "risk_store": RISK_STORE,
    "alert_store": ALERT_STORE,
    "form_requests": FORM_REQUESTS,
    "cards": CARDS,
    "devices": DEVICES,
    "alert_policy": ALERT_POLICY,
}

# Primary key of each stored table.
STORE_KEYS = {"txn_store": "event_id", "risk_store": "risk_event_id", "alert_store": "alert_id"}
