"""Feed and risk analytics over the transaction topic.

Every report is one scan of the topic, the scoring plan where scores are
needed (one shuffle on card_id), and one aggregation with partial combine.
Daily and per-reason breakdowns are computed as conditional counts in a
single aggregate and unpivoted afterwards, so zero rows need no join against
a calendar or a label list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.config import (
    DEFAULT_RULES,
    HIGH,
    LOW,
    MEDIUM,
    SIGNAL_ORDER,
    RuleSet,
)
from cardwatch.functions.timeutil import seconds_between, utc_date
from cardwatch.operators.components import connected_components
from cardwatch.operators.decode import decode_transactions, valid_transactions
from cardwatch.operators.loading import first_per_key
from cardwatch.operators.scoring import (
    apply_rules,
    attach_home_devices,
    risk_label,
    risk_points,
    signal_atm_anomaly,
    signal_foreign_country,
    signal_new_device,
)
from cardwatch.operators.skew import skew_safe_join
from cardwatch.plans.reports import ranked
from cardwatch.plans.scoring import SCORED_MESSAGES_CTE
from cardwatch.session import written
from cardwatch.sources.tables import read_table, read_topic

BROKER_TIME = "broker_time"


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def valid_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Valid topic messages, decoded, with the broker time kept."""
    messages = read_topic(spark, folder)
    return valid_transactions(decode_transactions(messages, broker_time=BROKER_TIME))


def _scored(spark: SparkSession, folder: str, extra: Sequence[str], rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    rows = attach_home_devices(valid_messages(spark, folder))
    keep = ("partition", "offset", *[c for c in extra if c not in ("partition", "offset")])
    return apply_rules(rows, rules, keep=keep)


def _unpivot(df: DataFrame, ids: Sequence[str], pairs: Sequence[tuple[str, str]], name: str, value: str) -> DataFrame:
    """Turn columns into rows: one row per (ids, name) with the column's value."""
    stacked = F.inline(
        F.array(*[F.struct(F.lit(label).alias(name), F.col(col).alias(value)) for label, col in pairs])
    )
    return df.select(*ids, stacked)


def rule_hit_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per broker day and signal: scored rows, rows firing it, and the share."""
    scored = _scored(spark, folder, (BROKER_TIME,))
    per_day = scored.groupBy(utc_date(F.col(BROKER_TIME)).alias("day")).agg(
        F.count(F.lit(1)).alias("scored_rows"),
        *[_count_if(F.array_contains("reasons", s)).alias(f"_{s}") for s in SIGNAL_ORDER],
    )
    long = _unpivot(per_day, ["day", "scored_rows"], [(s, f"_{s}") for s in SIGNAL_ORDER], "reason", "fired_rows")
    return long.select(
        "day",
        "reason",
        "scored_rows",
        "fired_rows",
        (F.col("fired_rows") / F.col("scored_rows")).alias("fired_share"),
    )


def daily_label_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per broker day and label: scored rows and their share of the day."""
    scored = _scored(spark, folder, (BROKER_TIME,))
    labels = (LOW, MEDIUM, HIGH)
    per_day = scored.groupBy(utc_date(F.col(BROKER_TIME)).alias("day")).agg(
        F.count(F.lit(1)).alias("_total"),
        *[_count_if(F.col("risk_label") == F.lit(lab)).alias(f"_{lab}") for lab in labels],
    )
    long = _unpivot(per_day, ["day", "_total"], [(lab, f"_{lab}") for lab in labels], "risk_label", "rows")
    return long.select("day", "risk_label", "rows", (F.col("rows") / F.col("_total")).alias("share"))


def top_risky_cards(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k cards with the most HIGH rows, ranked, ties by card id."""
    scored = _scored(spark, folder, ())
    per_card = scored.groupBy("card_id").agg(
        _count_if(F.col("risk_label") == F.lit(HIGH)).alias("high_rows"), F.count(F.lit(1)).alias("scored_rows")
    ).where(F.col("high_rows") > 0)
    top = ranked(per_card, [F.col("high_rows").desc(), F.col("card_id").asc()], k)
    return top.select(F.col("rank").cast("int").alias("rank"), "card_id", "high_rows", "scored_rows")


def late_arrivals(spark: SparkSession, folder: str, threshold_seconds: float = 300.0) -> DataFrame:
    """Valid messages whose broker time is more than the threshold after their event time."""
    rows = valid_messages(spark, folder).where(F.col("timestamp").isNotNull())
    lateness = seconds_between(F.col("timestamp"), F.col(BROKER_TIME))
    return rows.select(
        "partition",
        "offset",
        "event_id",
        "card_id",
        F.col("timestamp").alias("event_time"),
        F.col(BROKER_TIME).alias("broker_time"),
        lateness.alias("lateness_seconds"),
    ).where(F.col("lateness_seconds") > F.lit(float(threshold_seconds)))


def shared_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Devices used by two or more cards, with message counts and first/last broker times."""
    rows = valid_messages(spark, folder).where(F.col("device_id").isNotNull())
    return rows.groupBy("device_id").agg(
        F.count_distinct("card_id").alias("cards"),
        F.count(F.lit(1)).alias("messages"),
        F.min(BROKER_TIME).alias("first_seen"),
        F.max(BROKER_TIME).alias("last_seen"),
    ).where(F.col("cards") >= 2)


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per broker day and reject reason: quarantined messages, cards, share of the day."""
    decoded = decode_transactions(read_topic(spark, folder), broker_time=BROKER_TIME)
    per_day_reason = decoded.groupBy(utc_date(F.col(BROKER_TIME)).alias("day"), "reject_reason").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("card_id").alias("cards")
    )
    # Day totals come from the aggregated rows (a handful per day), so the
    # topic is scanned once.
    day_total = F.sum("messages").over(Window.partitionBy("day"))
    with_total = per_day_reason.withColumn("_day_total", day_total)
    return with_total.where(F.col("reject_reason").isNotNull()).select(
        "day", "reject_reason", "messages", "cards", (F.col("messages") / F.col("_day_total")).alias("share")
    )


def conflicting_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Event ids carried by two or more valid messages, and whether their content differs.

    Bodies are compared by their SHA-256, so none of them is shuffled.
    """
    rows = valid_messages(spark, folder)
    return rows.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct(F.unhex(F.sha2("raw_event", 256))).alias("distinct_bodies"),
        F.min(F.struct("partition", "offset")).alias("_first"),
        F.min("amount").alias("_lo"),
        F.max("amount").alias("_hi"),
    ).where(F.col("messages") >= 2).select(
        "event_id",
        "messages",
        "distinct_bodies",
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
        (F.col("_lo") != F.col("_hi")).alias("amounts_differ"),
    )


def unknown_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Card ids in valid messages that the card registry does not know."""
    rows = valid_messages(spark, folder)
    per_card = rows.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("message_count"), F.min(F.struct("partition", "offset")).alias("_first")
    )
    registry = read_table(spark, folder, "cards").select("card_id")
    return per_card.join(registry, on="card_id", how="left_anti").select(
        "card_id",
        "message_count",
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
    )


def card_activity_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per card and UTC event day: distinct transactions, amount, devices, foreign count.

    Redeliveries are collapsed first: only the first message per event id
    counts.
    """
    rows = valid_messages(spark, folder).where(F.col("timestamp").isNotNull()).select(
        "partition", "offset", "event_id", "card_id", "timestamp", "amount", "device_id", "country"
    )
    firsts = first_per_key(rows, "event_id")
    return firsts.groupBy("card_id", utc_date(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount").alias("total_amount"),
        F.count_distinct("device_id").alias("distinct_devices"),
        _count_if(~F.col("country").eqNullSafe(F.lit("US"))).alias("foreign_count"),
    )


def country_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Per country value as sent: scored rows, amount, HIGH rows and share."""
    scored = _scored(spark, folder, ("country", "amount"))
    return scored.groupBy("country").agg(
        F.count(F.lit(1)).alias("scored_rows"),
        F.sum("amount").alias("total_amount"),
        _count_if(F.col("risk_label") == F.lit(HIGH)).alias("high_rows"),
    ).withColumn("high_share", F.col("high_rows") / F.col("scored_rows"))


def merchant_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Per transaction type and merchant category: volume, mean score, HIGH rows."""
    scored = _scored(spark, folder, ("transaction_type", "merchant_category"))
    return scored.groupBy("transaction_type", "merchant_category").agg(
        F.count(F.lit(1)).alias("scored_rows"),
        F.avg("risk_score").alias("avg_score"),
        _count_if(F.col("risk_label") == F.lit(HIGH)).alias("high_rows"),
    )


def threshold_what_if(
    spark: SparkSession,
    folder: str,
    thresholds: Sequence[float] = (500.0, 800.0, 1000.0, 1500.0),
    rules: RuleSet = DEFAULT_RULES,
) -> DataFrame:
    """Label counts of the topic under other high-amount thresholds.

    Home devices are computed once; each row is then scored under every
    candidate in the same pass, so the candidates cost no extra shuffle.
    """
    rows = attach_home_devices(valid_messages(spark, folder))
    cand = F.explode(F.array(*[F.lit(float(t)) for t in thresholds])).alias("threshold")
    expanded = rows.select("amount", "country", "device_id", "home_device_id", "transaction_type", cand)
    high = F.coalesce(F.col("amount") >= F.col("threshold"), F.lit(False))
    points = risk_points(
        high,
        signal_foreign_country(F.col("country"), rules),
        signal_new_device(F.col("device_id"), F.col("home_device_id")),
        signal_atm_anomaly(F.col("transaction_type"), F.col("amount"), rules),
        rules=rules,
    )
    labelled = expanded.select("threshold", risk_label(points, rules).alias("risk_label"))
    counts = labelled.groupBy("threshold", "risk_label").agg(F.count(F.lit(1)).alias("rows"))
    # Every candidate and label gets a row, zero when nothing scored so.
    grid = spark.createDataFrame(
        [(float(t), lab) for t in thresholds for lab in (LOW, MEDIUM, HIGH)], "threshold double, risk_label string"
    )
    return grid.join(counts, on=["threshold", "risk_label"], how="left").select(
        "threshold", "risk_label", F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows")
    )


def device_rings(spark: SparkSession, folder: str, min_events: int = 2) -> DataFrame:
    """Cards linked through shared devices, directly or by way of other cards.

    A card and a device are linked when at least `min_events` distinct event ids
    occur with both. Rings are the connected components of these links that hold
    two or more cards; a ring is named for its smallest card id.
    """
    used = valid_messages(spark, folder).where(F.col("device_id").isNotNull()).groupBy("card_id", "device_id").agg(
        F.count_distinct("event_id").alias("_events")
    )
    # The prefixes keep a card and a device of the same name apart, and cards first.
    links = written(
        used.where(F.col("_events") >= min_events).select(
            "card_id", F.concat(F.lit("c"), "card_id").alias("_card"), F.concat(F.lit("d"), "device_id").alias("_device")
        ),
        "card-devices",
    )
    groups = connected_components(links, "_card", "_device")
    sizes = groups.groupBy("component").agg(
        F.count(F.when(F.col("id").startswith("c"), 1)).alias("ring_cards"),
        F.count(F.when(F.col("id").startswith("d"), 1)).alias("ring_devices"),
    ).where("ring_cards > 1")
    cards = links.groupBy("card_id", F.col("_card").alias("id")).agg(F.count(F.lit(1)).alias("card_devices"))
    return skew_safe_join(cards.join(groups, "id"), sizes, "component", row_id=("card_id",)).select(
        "card_id", F.expr("substring(component, 2)").alias("ring_id"), "ring_cards", "ring_devices", "card_devices"
    )


def approx_devices_per_card(spark: SparkSession, folder: str, log_size: int = 12) -> DataFrame:
    """Per card, an estimate of its distinct non-null devices by a sketch that starts small.

    The sketch skips empty texts, so each id gets a letter in front.
    """
    device = F.concat(F.lit("d"), "device_id")
    return valid_messages(spark, folder).groupBy("card_id").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(device, log_size)), F.lit(0)).alias("approx_devices")
    )


def approx_amount_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Per transaction type: exact row count and approximate 50/90/99th amount percentiles."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return valid_messages(spark, folder).groupBy("transaction_type").agg(
        F.count(F.lit(1)).alias("rows"), q.alias("_q")
    ).select(
        "transaction_type",
        "rows",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_daily_active_cards(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Per broker day, a HyperLogLog++ estimate of the distinct cards transacting."""
    return valid_messages(spark, folder).groupBy(utc_date(F.col(BROKER_TIME)).alias("day")).agg(
        F.approx_count_distinct("card_id", rsd).alias("approx_cards")
    )



def unknown_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Device ids in valid messages that the device registry does not know.

    Exact comparison, so a re-cased or padded id is unknown. Null devices are
    not counted. Per device: messages, distinct cards, first position.
    """
    rows = valid_messages(spark, folder).where(F.col("device_id").isNotNull())
    per_device = rows.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("message_count"),
        F.count_distinct("card_id").alias("cards"),
        F.min(F.struct("partition", "offset")).alias("_first"),
    )
    registry = read_table(spark, folder, "devices").select("device_id")
    return per_device.join(registry, on="device_id", how="left_anti").select(
        "device_id",
        "message_count",
        "cards",
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
    )

# Equivalent SQL (DuckDB dialect, tables as views under their file names, UTC
# session), used by the tests to check the DataFrame plans above.

RULE_HIT_RATES_SQL = SCORED_MESSAGES_CTE + """
SELECT CAST(broker_time AS DATE) AS day, r.reason, count(*) AS scored_rows,
       count(*) FILTER (WHERE list_contains(reasons, r.reason)) AS fired_rows,
       count(*) FILTER (WHERE list_contains(reasons, r.reason)) / count(*) AS fired_share
FROM scored CROSS JOIN (VALUES ('HIGH_AMOUNT'), ('FOREIGN_COUNTRY'), ('NEW_DEVICE'), ('ATM_ANOMALY')) r(reason)
GROUP BY 1, 2
"""

DAILY_LABEL_MIX_SQL = SCORED_MESSAGES_CTE + """
, days AS (SELECT CAST(broker_time AS DATE) AS day, risk_label FROM scored)
SELECT d.day, l.risk_label, count(x.risk_label) AS rows,
       count(x.risk_label) / (SELECT count(*) FROM days WHERE days.day = d.day) AS share
FROM (SELECT DISTINCT day FROM days) d
CROSS JOIN (VALUES ('LOW'), ('MEDIUM'), ('HIGH')) l(risk_label)
LEFT JOIN days x ON x.day = d.day AND x.risk_label = l.risk_label
GROUP BY 1, 2
"""

TOP_RISKY_CARDS_SQL = SCORED_MESSAGES_CTE + """
, per_card AS (
  SELECT card_id, count(*) FILTER (WHERE risk_label = 'HIGH') AS high_rows, count(*) AS scored_rows
  FROM scored GROUP BY card_id HAVING count(*) FILTER (WHERE risk_label = 'HIGH') > 0
)
SELECT CAST(row_number() OVER (ORDER BY high_rows DESC, card_id) AS INTEGER) AS rank, card_id, high_rows, scored_rows
FROM per_card ORDER BY rank LIMIT 10
"""

LATE_ARRIVALS_SQL = SCORED_MESSAGES_CTE + """
, timed AS (
  SELECT "partition", "offset", event_id, card_id, broker_time,
         CASE WHEN regexp_matches(ts_text, '^\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?(Z|[+-]\\d{2}(:?\\d{2})?)?$')
              THEN try_cast(ts_text AS TIMESTAMPTZ) END AS event_time
  FROM valid
)
SELECT "partition", "offset", event_id, card_id, event_time, broker_time,
       (epoch_us(broker_time) - epoch_us(event_time)) / 1e6 AS lateness_seconds
FROM timed
WHERE event_time IS NOT NULL AND (epoch_us(broker_time) - epoch_us(event_time)) / 1e6 > 300
"""

SHARED_DEVICES_SQL = SCORED_MESSAGES_CTE + """
SELECT device_id, count(DISTINCT card_id) AS cards, count(*) AS messages,
       min(broker_time) AS first_seen, max(broker_time) AS last_seen
FROM valid WHERE device_id IS NOT NULL
GROUP BY device_id HAVING count(DISTINCT card_id) >= 2
"""

QUARANTINE_SUMMARY_SQL = SCORED_MESSAGES_CTE + """
, days AS (SELECT CAST(broker_time AS DATE) AS day, reject_reason, card_id FROM decoded)
SELECT day, reject_reason, count(*) AS messages, count(DISTINCT card_id) AS cards,
       count(*) / (SELECT count(*) FROM days d2 WHERE d2.day = days.day) AS share
FROM days WHERE reject_reason IS NOT NULL
GROUP BY day, reject_reason
"""

CONFLICTING_REDELIVERIES_SQL = SCORED_MESSAGES_CTE + """
SELECT event_id, count(*) AS messages, count(DISTINCT raw_event) AS distinct_bodies,
       arg_min("partition", ("partition", "offset")) AS first_partition,
       arg_min("offset", ("partition", "offset")) AS first_offset,
       min(amount) <> max(amount) AS amounts_differ
FROM valid GROUP BY event_id HAVING count(*) >= 2
"""

UNKNOWN_CARDS_SQL = SCORED_MESSAGES_CTE + """
SELECT card_id, count(*) AS message_count,
       arg_min("partition", ("partition", "offset")) AS first_partition,
       arg_min("offset", ("partition", "offset")) AS first_offset
FROM valid WHERE card_id NOT IN (SELECT card_id FROM cards)
GROUP BY card_id
"""

CARD_ACTIVITY_DAILY_SQL = SCORED_MESSAGES_CTE + """
, timed AS (
  SELECT *, CASE WHEN regexp_matches(ts_text,
                 '^\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?(Z|[+-]\\d{2}(:?\\d{2})?)?$')
                 THEN try_cast(ts_text AS TIMESTAMPTZ) END AS event_time
  FROM valid
), firsts AS (
  SELECT * FROM timed WHERE event_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY "partition", "offset") = 1
)
SELECT card_id, CAST(event_time AS DATE) AS day, count(*) AS txn_count, sum(amount) AS total_amount,
       count(DISTINCT device_id) AS distinct_devices,
       count(*) FILTER (WHERE country IS DISTINCT FROM 'US') AS foreign_count
FROM firsts GROUP BY 1, 2
"""

COUNTRY_EXPOSURE_SQL = SCORED_MESSAGES_CTE + """
SELECT country, count(*) AS scored_rows, sum(amount) AS total_amount,
       count(*) FILTER (WHERE risk_label = 'HIGH') AS high_rows,
       count(*) FILTER (WHERE risk_label = 'HIGH') / count(*) AS high_share
FROM scored GROUP BY country
"""

MERCHANT_RISK_SQL = SCORED_MESSAGES_CTE + """
SELECT transaction_type, merchant_category, count(*) AS scored_rows, avg(risk_score) AS avg_score,
       count(*) FILTER (WHERE risk_label = 'HIGH') AS high_rows
FROM scored GROUP BY 1, 2
"""

THRESHOLD_WHAT_IF_SQL = SCORED_MESSAGES_CTE + """
, candidates AS (SELECT * FROM (VALUES (500.0), (800.0), (1000.0), (1500.0)) c(threshold)),
relabelled AS (
  SELECT c.threshold,
         least(40 * coalesce(s.amount >= c.threshold, false)::INT + 30 * s.s_foreign::INT
               + 20 * s.s_new::INT + 30 * s.s_atm::INT, 100) AS pts
  FROM points s CROSS JOIN candidates c
)
SELECT CAST(c.threshold AS DOUBLE) AS threshold, l.risk_label,
       (SELECT count(*) FROM relabelled r WHERE r.threshold = c.threshold
          AND (CASE WHEN r.pts >= 70 THEN 'HIGH' WHEN r.pts >= 30 THEN 'MEDIUM' ELSE 'LOW' END) = l.risk_label) AS rows
FROM candidates c CROSS JOIN (VALUES ('LOW'), ('MEDIUM'), ('HIGH')) l(risk_label)
"""

UNKNOWN_DEVICES_SQL = SCORED_MESSAGES_CTE + """
SELECT device_id, count(*) AS message_count, count(DISTINCT card_id) AS cards,
       arg_min("partition", ("partition", "offset")) AS first_partition,
       arg_min("offset", ("partition", "offset")) AS first_offset
FROM valid WHERE device_id IS NOT NULL AND device_id NOT IN (SELECT device_id FROM devices)
GROUP BY device_id
"""
