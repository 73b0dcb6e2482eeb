"""Decoding bus messages into typed events.

Every message yields exactly one row: bad messages are never dropped or
allowed to fail the job. Instead they carry a `reject_reason`, and callers
split valid rows from the quarantine with one filter. Decoding is a narrow,
per-row projection, so it fuses into the scan stage with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.functions.text import iso_timestamp, json_keys, utf8_text
from cardwatch.operators.fence import computed_once
from cardwatch.schemas import (
    ALERT_BODY,
    RISK_EVENT_BODY,
    SCORING_NON_NULL_KEYS,
    SCORING_REQUIRED_KEYS,
    TRANSACTION_BODY,
)

UNDECODABLE = "undecodable"
MISSING_KEY = "missing_key"
NULL_REQUIRED = "null_required"
BAD_AMOUNT = "bad_amount"

DECODED_COLUMNS = (
    "partition",
    "offset",
    "event_id",
    "timestamp",
    "card_id",
    "transaction_type",
    "merchant_category",
    "amount",
    "country",
    "device_id",
    "source",
    "raw_event",
    "reject_reason",
)


def _has_key(keys: Column, name: str) -> Column:
    return F.array_contains(keys, F.lit(name))


def _is_finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


_SEAL = "_seal"
_PARSE_OPTIONS = {"allowSingleQuotes": "false"}


def _sealed(text: Column, fields: T.StructType) -> Column:
    """The text parsed as a list with a seal behind it: see `_is_sole_object`."""
    sealed = F.concat(F.lit("["), text, F.lit(f',{{"{_SEAL}":"'), F.md5(text), F.lit('"}]'))
    return F.from_json(sealed, T.ArrayType(T.StructType([*fields.fields, T.StructField(_SEAL, T.StringType())])), _PARSE_OPTIONS)


def _is_sole_object(parsed: Column, text: Column) -> Column:
    """True if the sealed text is exactly one JSON object.

    The parser ignores what follows a JSON value, so the text is parsed as the
    first element of a list whose second one holds a digest of the text. Text
    that ends the object or the list early cannot name its own digest.
    """
    whole = (F.size(parsed) == 2) & F.get(parsed, F.lit(0)).isNotNull() & (F.get(parsed, F.lit(1))[_SEAL] == F.md5(text))
    return F.coalesce(whole, F.lit(False))


def only_object(text: Column, names: Sequence[str]) -> Column:
    """The named fields, as text, of a text that is exactly one JSON object; else null."""
    parsed = _sealed(text, T.StructType([T.StructField(name, T.StringType()) for name in names]))
    return F.when(_is_sole_object(parsed, text), F.get(parsed, F.lit(0)))


def parse_transaction_body(staged: DataFrame, raw: str = "raw_event") -> DataFrame:
    """Add `_body` (parsed fields), `_keys` and `_undecodable` to rows holding JSON text.

    One JSON parse per row. The key list, which needs a second parse, is only
    computed for the rare rows where a required field came back null: otherwise every required key is known to
    be present with a non-null value.
    """
    parsed = staged.withColumn("_parsed", _sealed(F.col(raw), TRANSACTION_BODY))
    body = F.get(F.col("_parsed"), F.lit(0))
    undecodable = ~_is_sole_object(F.col("_parsed"), F.col(raw))
    suspicious = F.lit(False)
    for k in SCORING_REQUIRED_KEYS:
        suspicious = suspicious | body[k].isNull()
    keys = F.when(suspicious & ~undecodable, json_keys(F.col(raw)))
    return parsed.withColumns({"_body": body, "_keys": keys, "_undecodable": undecodable}).drop("_parsed")


def decode_transactions(
    messages: DataFrame,
    broker_time: str | None = None,
    keep: tuple[str, ...] = ("partition", "offset"),
) -> DataFrame:
    """Typed transaction rows, one per message, with a reject reason.

    `messages` has the envelope columns (value, partition, offset, timestamp).
    Fields come from the top-level JSON object by exact key; a missing key and
    a JSON null both give null. `amount` is set only for a finite JSON number.
    The first applicable reason among undecodable, missing_key,
    null_required and bad_amount is given; valid rows have none.
    When `broker_time` is given, the envelope timestamp is kept under it.
    `keep` names input columns carried through in front (arrival order).
    """
    raw = utf8_text(F.col("value"))
    staged = messages.select(
        *keep,
        *([F.col("timestamp").alias(broker_time)] if broker_time else []),
        raw.alias("raw_event"),
    )
    staged = parse_transaction_body(staged)
    keys = F.col("_keys")
    body = F.col("_body")
    amount_any = body["amount"]
    missing = F.lit(False)
    for k in SCORING_REQUIRED_KEYS:
        missing = missing | F.coalesce(~_has_key(keys, k), F.lit(False))
    null_required = None
    for k in SCORING_NON_NULL_KEYS:
        if k == "amount":
            # A JSON null amount: no number parsed and no text behind the key.
            cond = amount_any.isNull() & F.get_json_object("raw_event", "$.amount").isNull()
        else:
            cond = body[k].isNull()
        null_required = cond if null_required is None else (null_required | cond)
    undecodable = F.col("_undecodable")
    reason = (
        F.when(undecodable, F.lit(UNDECODABLE))
        .when(missing, F.lit(MISSING_KEY))
        .when(null_required, F.lit(NULL_REQUIRED))
        .when(~_is_finite(amount_any), F.lit(BAD_AMOUNT))
    )

    def field(name: str) -> Column:
        return F.when(~undecodable, body[name])

    return staged.select(
        *keep,
        field("event_id").alias("event_id"),
        F.when(~undecodable, iso_timestamp(body["timestamp"])).alias("timestamp"),
        field("card_id").alias("card_id"),
        field("transaction_type").alias("transaction_type"),
        field("merchant_category").alias("merchant_category"),
        F.when(~undecodable & _is_finite(amount_any), amount_any).alias("amount"),
        field("country").alias("country"),
        field("device_id").alias("device_id"),
        field("source").alias("source"),
        "raw_event",
        reason.alias("reject_reason"),
        *([broker_time] if broker_time else []),
    )


def valid_transactions(decoded: DataFrame) -> DataFrame:
    """Rows of `decode_transactions` that can be scored."""
    return computed_once(decoded).where(F.col("reject_reason").isNull())


def quarantined(decoded: DataFrame) -> DataFrame:
    """Rows of `decode_transactions` that scoring must set aside, with their reason."""
    return computed_once(decoded).where(F.col("reject_reason").isNotNull())


def valid_events(decoded: DataFrame) -> DataFrame:
    """Decoded risk events or alerts without a reject reason."""
    return computed_once(decoded).where(F.col("reject_reason").isNull())


def decode_risk_events(messages: DataFrame) -> DataFrame:
    """Risk event rows from risk-topic messages; undecodable ones flagged.

    Keeps partition and offset for ordering; `reject_reason` is
    `undecodable` when the body is not a JSON object or lacks the ids.
    """
    raw = utf8_text(F.col("value"))
    staged = messages.select("partition", "offset", raw.alias("raw_event"))
    staged = staged.select(
        "*",
        json_keys(F.col("raw_event")).alias("_keys"),
        F.from_json("raw_event", RISK_EVENT_BODY).alias("_b"),
    )
    b = F.col("_b")
    bad = (
        F.col("raw_event").isNull()
        | F.col("_keys").isNull()
        | b["risk_event_id"].isNull()
        | b["transaction_event_id"].isNull()
    )
    return staged.select(
        "partition",
        "offset",
        b["risk_event_id"].alias("risk_event_id"),
        b["transaction_event_id"].alias("transaction_event_id"),
        b["card_id"].alias("card_id"),
        b["risk_score"].alias("risk_score"),
        b["risk_label"].alias("risk_label"),
        F.coalesce(b["reasons"], F.array().cast("array<string>")).alias("reasons"),
        iso_timestamp(b["evaluated_at"]).alias("evaluated_at"),
        "raw_event",
        F.when(bad, F.lit(UNDECODABLE)).alias("reject_reason"),
    )


def decode_alerts(messages: DataFrame) -> DataFrame:
    """Alert rows from alert-topic messages; undecodable ones flagged."""
    raw = utf8_text(F.col("value"))
    staged = messages.select("partition", "offset", raw.alias("raw_event"))
    staged = staged.select(
        "*",
        json_keys(F.col("raw_event")).alias("_keys"),
        F.from_json("raw_event", ALERT_BODY).alias("_b"),
    )
    b = F.col("_b")
    bad = F.col("raw_event").isNull() | F.col("_keys").isNull() | b["alert_id"].isNull()
    return staged.select(
        "partition",
        "offset",
        b["alert_id"].alias("alert_id"),
        b["risk_event_id"].alias("risk_event_id"),
        b["transaction_event_id"].alias("transaction_event_id"),
        b["card_id"].alias("card_id"),
        b["risk_score"].alias("risk_score"),
        b["severity"].alias("severity"),
        b["action"].alias("action"),
        F.coalesce(b["reasons"], F.array().cast("array<string>")).alias("reasons"),
        iso_timestamp(b["created_at"]).alias("created_at"),
        "raw_event",
        F.when(bad, F.lit(UNDECODABLE)).alias("reject_reason"),
    )
