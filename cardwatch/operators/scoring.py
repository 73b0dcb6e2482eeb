"""Risk scoring with four weighted rules.

Three rules look at one transaction; NEW_DEVICE compares the device with the
card's home device, the device of its first valid message in arrival order.
In batch the home device comes from an aggregation,
`min(struct(order..., device_id))` per card, which combines map-side, so a
card holding a third of all messages still costs one small partial row per
task. The home table is joined back on `card_id` with a salted join: cards
holding at least 0.1% of the messages are spread over many tasks. No window
over a card's rows is needed, so no task ever has to sort one hot card's rows
alone. The per-card table is written once (checkpointed), so the topic is
decoded once for it and once for the rows it is joined to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.config import (
    ATM_ANOMALY,
    DEFAULT_RULES,
    FOREIGN_COUNTRY,
    HIGH,
    HIGH_AMOUNT,
    LOW,
    MEDIUM,
    NEW_DEVICE,
    RuleSet,
)
from cardwatch.functions.ids import derived_uuid
from cardwatch.operators.skew import salted_join
from cardwatch.session import materialize

ARRIVAL_ORDER = ("partition", "offset")

SCORED_COLUMNS = (
    "partition",
    "offset",
    "risk_event_id",
    "transaction_event_id",
    "card_id",
    "risk_score",
    "risk_label",
    "reasons",
    "evaluated_at",
)


# Single-row signals -------------------------------------------------------


def signal_high_amount(amount: Column, rules: RuleSet = DEFAULT_RULES) -> Column:
    return F.coalesce(amount >= F.lit(rules.high_amount_threshold), F.lit(False))


def signal_foreign_country(country: Column, rules: RuleSet = DEFAULT_RULES) -> Column:
    """Foreign unless exactly the home country; null and other cases are foreign."""
    return ~country.eqNullSafe(F.lit(rules.home_country))


def signal_new_device(device_id: Column, home_device_id: Column) -> Column:
    """Device differs from the home device; null equals null."""
    return ~device_id.eqNullSafe(home_device_id)


def signal_atm_anomaly(transaction_type: Column, amount: Column, rules: RuleSet = DEFAULT_RULES) -> Column:
    return transaction_type.eqNullSafe(F.lit(rules.atm_type)) & F.coalesce(
        amount >= F.lit(rules.atm_amount_threshold), F.lit(False)
    )


def risk_points(high: Column, foreign: Column, new: Column, atm: Column, rules: RuleSet = DEFAULT_RULES) -> Column:
    """Capped integer points: the sum of the fired weights, at most the cap."""
    total = (
        F.when(high, rules.high_amount_points).otherwise(0)
        + F.when(foreign, rules.foreign_country_points).otherwise(0)
        + F.when(new, rules.new_device_points).otherwise(0)
        + F.when(atm, rules.atm_points).otherwise(0)
    )
    return F.least(total, F.lit(rules.score_cap_points))


def risk_score(points: Column) -> Column:
    """Points as a score in [0, 1]."""
    return points.cast("double") / F.lit(100.0)


def risk_label(points: Column, rules: RuleSet = DEFAULT_RULES) -> Column:
    return (
        F.when(points >= rules.high_label_points, F.lit(HIGH))
        .when(points >= rules.medium_label_points, F.lit(MEDIUM))
        .otherwise(F.lit(LOW))
    )


def risk_reasons(high: Column, foreign: Column, new: Column, atm: Column) -> Column:
    """Names of the fired signals in rule order; an empty array when none."""
    return F.array_compact(
        F.array(
            F.when(high, F.lit(HIGH_AMOUNT)),
            F.when(foreign, F.lit(FOREIGN_COUNTRY)),
            F.when(new, F.lit(NEW_DEVICE)),
            F.when(atm, F.lit(ATM_ANOMALY)),
        )
    )


def risk_event_id(event_id: Column, rules: RuleSet = DEFAULT_RULES) -> Column:
    """Risk event id derived from the transaction id (and the rule version, if any)."""
    if rules.version is None:
        return derived_uuid("risk", event_id)
    return derived_uuid("risk", F.lit(rules.version), event_id)


def apply_rules(
    rows: DataFrame,
    rules: RuleSet = DEFAULT_RULES,
    home_col: str = "home_device_id",
    clock: Column | None = None,
    keep: Sequence[str] = ("partition", "offset"),
) -> DataFrame:
    """Score rows that already carry their card's home device in `home_col`.

    Returns `keep` columns followed by the risk event columns. Pure column
    expressions, so it stays inside whole-stage code generation.
    """
    high = signal_high_amount(F.col("amount"), rules)
    foreign = signal_foreign_country(F.col("country"), rules)
    new = signal_new_device(F.col("device_id"), F.col(home_col))
    atm = signal_atm_anomaly(F.col("transaction_type"), F.col("amount"), rules)
    flagged = rows.select(
        *keep,
        *[c for c in ("event_id", "card_id") if c not in keep],
        high.alias("_high"),
        foreign.alias("_foreign"),
        new.alias("_new"),
        atm.alias("_atm"),
        (clock if clock is not None else F.current_timestamp()).alias("_clock"),
    )
    sig = [F.col("_high"), F.col("_foreign"), F.col("_new"), F.col("_atm")]
    points = risk_points(*sig, rules=rules)
    return flagged.select(
        *keep,
        risk_event_id(F.col("event_id"), rules).alias("risk_event_id"),
        F.col("event_id").alias("transaction_event_id"),
        *([] if "card_id" in keep else ["card_id"]),
        risk_score(points).alias("risk_score"),
        risk_label(points, rules).alias("risk_label"),
        risk_reasons(*sig).alias("reasons"),
        F.col("_clock").alias("evaluated_at"),
    )


# Home devices ---------------------------------------------------------------


def home_devices(valid: DataFrame, order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """First device per card in arrival order, with where it was seen.

    Returns `card_id, home_device_id, first_<order...>, message_count`. A null
    first device is kept as the home device. In the message order (partition,
    offset) a hash-aggregated pre-step collapses a card's rows to a handful
    before the struct minimum, so no task sorts raw rows. Other orders lead with
    near-unique values, where such a step would keep every row; they go straight
    to the minimum. Both combine map-side, so skewed cards do not concentrate
    rows in one task.
    """
    rows = valid.withColumn("_rows", F.lit(1).cast("bigint"))
    if tuple(order) == ARRIVAL_ORDER:
        rows = valid.groupBy("card_id", "device_id", "partition").agg(
            F.min("offset").alias("offset"), F.count(F.lit(1)).alias("_rows")
        )
    first = F.min(F.struct(*[F.col(c) for c in order], F.col("device_id").alias("device_id")))
    agg = rows.groupBy("card_id").agg(first.alias("_first"), F.sum("_rows").alias("message_count"))
    return agg.select(
        "card_id",
        F.col("_first.device_id").alias("home_device_id"),
        *[F.col(f"_first.{c}").alias(f"first_{c}") for c in order],
        "message_count",
    )


def attach_home_devices(
    valid: DataFrame,
    order: Sequence[str] = ARRIVAL_ORDER,
    seen: DataFrame | None = None,
) -> DataFrame:
    """Add `home_device_id` to every valid row.

    Home devices are taken over `seen`, by default the rows themselves. Give it
    when the cards also used devices in rows that need no scoring; it must
    hold the rows of `valid` too.
    """
    homes = materialize(home_devices(valid if seen is None else seen, order).select("card_id", "home_device_id", "message_count"))
    joined = salted_join(valid, homes, "card_id", row_id=order, count_col="message_count", how="inner")
    return joined.drop("message_count")


def score_transactions(
    valid: DataFrame,
    rules: RuleSet = DEFAULT_RULES,
    order: Sequence[str] = ARRIVAL_ORDER,
    clock: Column | None = None,
    history: DataFrame | None = None,
) -> DataFrame:
    """One risk event per valid transaction row.

    `valid` is the output of `valid_transactions`; `order` names the arrival
    order columns. `history` holds earlier valid rows, so that scoring resumed
    after a stop sees the device memory they built. Returns `SCORED_COLUMNS`.
    """
    seen = valid if history is None else history.select(valid.columns).unionByName(valid)
    with_home = attach_home_devices(valid, order, seen)
    return apply_rules(with_home, rules, clock=clock, keep=tuple(order))
