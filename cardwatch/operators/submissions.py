"""Form submissions: validation against the form's limits, and verdicts.

A submission table plays the role of the form: each request is checked
against the value domains, valid requests become transactions keyed by a
derived event id, are scored after the topic with the same card device
memory, and get the verdict the submitter would see.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.config import (
    DEFAULT_POLICY,
    DEFAULT_RULES,
    FORM_COUNTRIES,
    MERCHANTS_BY_TYPE,
    MIN_FORM_AMOUNT,
    AlertPolicy,
    VERDICT_BY_SEVERITY,
    RuleSet,
)
from cardwatch.functions.ids import derived_uuid
from cardwatch.operators.alerts import policy_lookup
from cardwatch.operators.encode import encode_transactions
from cardwatch.operators.loading import first_per_key
from cardwatch.operators.scoring import apply_rules, home_devices

VALIDATION_COLUMNS = ("request_id", "submitted_at", "card_id", "amount", "violations")


def merchant_allowed(transaction_type: Column, merchant: Column) -> Column:
    """True when the merchant fits the type; null when the type is unknown."""
    out = None
    for ttype, merchants in MERCHANTS_BY_TYPE:
        ok = F.coalesce(merchant.isin(list(merchants)), F.lit(False))
        out = F.when(transaction_type == F.lit(ttype), ok) if out is None else out.when(transaction_type == F.lit(ttype), ok)
    return out


def validate_submissions(requests: DataFrame, cards: DataFrame, devices: DataFrame) -> DataFrame:
    """Every request (repeats kept) with the ordered list of form limits it breaks.

    Card and device registries are joined as flags (left joins on unique
    keys); the planner broadcasts them when their size allows.
    """
    known_cards = cards.select("card_id").where(F.col("card_id").isNotNull()).distinct().withColumn("_card_ok", F.lit(True))
    known_devices = (
        devices.select("device_id").where(F.col("device_id").isNotNull()).distinct().withColumn("_device_ok", F.lit(True))
    )
    joined = requests.join(known_cards, on="card_id", how="left").join(known_devices, on="device_id", how="left")
    types = [t for t, _ in MERCHANTS_BY_TYPE]
    ttype = F.col("transaction_type")
    type_known = F.coalesce(ttype.isin(types), F.lit(False))
    amount = F.col("amount")
    bad_amount = amount.isNull() | F.isnan(amount) | (amount < F.lit(MIN_FORM_AMOUNT))
    checks = [
        ("unknown_card", F.col("_card_ok").isNull()),
        ("unknown_type", ~type_known),
        ("merchant_mismatch", type_known & ~F.coalesce(merchant_allowed(ttype, F.col("merchant_category")), F.lit(False))),
        ("bad_amount", bad_amount),
        ("unknown_country", ~F.coalesce(F.col("country").isin(list(FORM_COUNTRIES)), F.lit(False))),
        ("unknown_device", F.col("_device_ok").isNull()),
    ]
    violations = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(True)), F.lit(n)) for n, c in checks]))
    return joined.select("*", violations.alias("violations")).drop("_card_ok", "_device_ok")


def submission_event_id(request_id: Column) -> Column:
    """Transaction id of a submission, derived from the caller's request key."""
    return derived_uuid("request", request_id)


def unique_requests(requests: DataFrame) -> DataFrame:
    """One row per request id: the earliest submission, then the smallest amount."""
    return first_per_key(requests, "request_id", order=("submitted_at", "amount"))


def prepare_submissions(valid_requests: DataFrame) -> DataFrame:
    """Valid requests stamped as transactions: derived id, submission time, source ui."""
    return valid_requests.select(
        "request_id",
        submission_event_id(F.col("request_id")).alias("event_id"),
        F.col("submitted_at").alias("timestamp"),
        "card_id",
        "transaction_type",
        "merchant_category",
        "amount",
        "country",
        "device_id",
        F.lit("ui").alias("source"),
    )


def submission_messages(valid_requests: DataFrame) -> DataFrame:
    """Valid requests as transaction messages keyed by card id, ready to publish."""
    return encode_transactions(prepare_submissions(valid_requests), keep=("request_id",))


def submission_verdicts(
    checked: DataFrame,
    topic_valid: DataFrame,
    rules: RuleSet = DEFAULT_RULES,
    policy: AlertPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Verdict per request id: invalid, or the alert outcome of scoring it after the topic.

    `checked` holds the unique requests with their violations. A card keeps the
    device of its first valid message in the topic; a card that the topic lacks
    takes that of its first valid submission (by time, then request id). Both
    are aggregated to one row per card before they are joined.
    """
    valid = checked.where(F.size("violations") == 0)
    seen = home_devices(topic_valid).select("card_id", F.col("home_device_id").alias("_seen"), F.lit(True).alias("_known"))
    own = home_devices(valid, order=("submitted_at", "request_id")).select("card_id", F.col("home_device_id").alias("_own"))
    homes = own.join(seen, on="card_id", how="left").select(
        "card_id", F.when(F.col("_known"), F.col("_seen")).otherwise(F.col("_own")).alias("home_device_id")
    )
    txns = prepare_submissions(valid).join(homes, on="card_id", how="left")
    scored = apply_rules(txns, rules, keep=("request_id",))
    policy_cols = policy_lookup(F.col("risk_label"), policy)
    severity = policy_cols["severity"]
    outcome = None
    for sev, verdict in VERDICT_BY_SEVERITY:
        outcome = F.when(severity == F.lit(sev), F.lit(verdict)) if outcome is None else outcome.when(
            severity == F.lit(sev), F.lit(verdict)
        )
    scored_out = scored.select(
        "request_id",
        outcome.alias("outcome"),
        severity.alias("severity"),
        policy_cols["action"].alias("action"),
        "risk_score",
        "reasons",
    )
    base = checked.select("request_id", submission_event_id(F.col("request_id")).alias("event_id"),
                          (F.size("violations") > 0).alias("_invalid"))
    joined = base.join(scored_out, on="request_id", how="left")
    return joined.select(
        "request_id",
        "event_id",
        F.when(F.col("_invalid"), F.lit("invalid")).otherwise(F.col("outcome")).alias("outcome"),
        "severity",
        "action",
        "risk_score",
        "reasons",
    )
