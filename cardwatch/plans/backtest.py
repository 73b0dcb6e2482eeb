"""Fraud planting jobs over the topic and the rule back-test.

The back-test plants the four patterns into the valid transactions, scores
the planted table in the original arrival order, and reports per pattern how
the planted rows were labelled. Counting is one aggregate of conditional
counts, unpivoted to one row per pattern.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.config import DEFAULT_PATTERNS, DEFAULT_RULES, HIGH, LOW, MEDIUM, FraudPatterns, RuleSet
from cardwatch.operators import injection
from cardwatch.operators.decode import decode_transactions, valid_transactions
from cardwatch.operators.scoring import apply_rules, attach_home_devices
from cardwatch.plans.scoring import SCORED_MESSAGES_CTE
from cardwatch.sources.tables import read_table, read_topic

TXN_FIELDS = (
    "partition",
    "offset",
    "event_id",
    "card_id",
    "transaction_type",
    "merchant_category",
    "amount",
    "country",
    "device_id",
)
PATTERN_FLAGS = (("high_value", "high_value"), ("foreign", "foreign"), ("new_device", "new_device"), ("atm_anomaly", "atm_anomaly"))


def _transactions(spark: SparkSession, folder: str) -> DataFrame:
    messages = read_topic(spark, folder)
    return valid_transactions(decode_transactions(messages)).select(*TXN_FIELDS)


def inject_high_value(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    """Valid topic transactions with high-value purchases planted at 10%."""
    return injection.inject_high_value(_transactions(spark, folder), seed)


def inject_foreign(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    """Valid topic transactions with foreign countries planted at 8%."""
    return injection.inject_foreign(_transactions(spark, folder), seed)


def inject_new_device(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    """Valid topic transactions with non-home devices planted at 6%."""
    return injection.inject_new_device(_transactions(spark, folder), seed, read_table(spark, folder, "devices"))


def inject_atm_anomaly(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    """Valid topic transactions with large ATM withdrawals planted at 4%."""
    return injection.inject_atm_anomaly(_transactions(spark, folder), seed)


def inject_fraud_patterns(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    """Valid topic transactions with all four patterns planted, flags per pattern."""
    return injection.inject_fraud_patterns(_transactions(spark, folder), seed, read_table(spark, folder, "devices"))


def backtest(planted: DataFrame, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """Label counts of planted rows per pattern, plus rows where none fired."""
    flags = [flag for _, flag in PATTERN_FLAGS]
    with_home = attach_home_devices(planted.select(*TXN_FIELDS, *flags))
    labelled = apply_rules(with_home, rules, keep=("partition", "offset", *flags))
    none = ~(F.col("high_value") | F.col("foreign") | F.col("new_device") | F.col("atm_anomaly"))
    conds = [(name, F.col(flag)) for name, flag in PATTERN_FLAGS] + [("none", none)]
    aggs = []
    for name, cond in conds:
        aggs.append(F.count(F.when(cond, 1)).alias(f"{name}__planted"))
        for lab in (HIGH, MEDIUM, LOW):
            aggs.append(F.count(F.when(cond & (F.col("risk_label") == lab), 1)).alias(f"{name}__{lab}"))
    wide = labelled.agg(*aggs)
    stacked = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("pattern"),
                    F.col(f"{name}__planted").alias("planted_rows"),
                    F.col(f"{name}__{HIGH}").alias("high_rows"),
                    F.col(f"{name}__{MEDIUM}").alias("medium_rows"),
                    F.col(f"{name}__{LOW}").alias("low_rows"),
                )
                for name, _ in conds
            ]
        )
    )
    long = wide.select(stacked)
    share = F.when(
        F.col("planted_rows") > 0, (F.col("high_rows") + F.col("medium_rows")) / F.col("planted_rows")
    )
    return long.select("pattern", "planted_rows", "high_rows", "medium_rows", "low_rows", share.alias("detected_share"))


def backtest_rules(
    spark: SparkSession,
    folder: str,
    seed: int = 7,
    rules: RuleSet = DEFAULT_RULES,
    patterns: FraudPatterns = DEFAULT_PATTERNS,
) -> DataFrame:
    """Plant the four patterns into the topic, score, and report detection per pattern."""
    planted = injection.inject_fraud_patterns(
        _transactions(spark, folder), seed, read_table(spark, folder, "devices"), patterns
    )
    return backtest(planted, rules)


# Equivalent SQL (DuckDB dialect, tables as views under their file names),
# used by the tests to check the DataFrame plans above. Draws use seed 7, as
# the jobs do by default.


def _draw_sql(name: str) -> str:
    return (
        "(CAST(('0x' || substr(md5(concat_ws(':', '7', '" + name + "', \"partition\", \"offset\")), 1, 8)) AS BIGINT)"
        " / 4294967296.0)"
    )


def _cents_sql(name: str, lo: int, hi: int) -> str:
    return f"(CAST(floor({_draw_sql(name)} * {hi - lo + 1}) + {lo} AS DOUBLE) / 100.0)"


def _pick_sql(name: str, values) -> str:
    items = ", ".join(f"'{v}'" for v in values)
    return f"([{items}])[CAST(floor({_draw_sql(name)} * {len(values)}) AS INTEGER) + 1]"


_FOREIGN = ("GB", "NG", "RU", "CN", "BR", "IN", "MX", "JP", "DE", "AE")

_TXN = """
SELECT "partition", "offset", event_id, card_id, transaction_type, merchant_category, amount, country, device_id
FROM valid
"""

INJECT_HIGH_VALUE_SQL = SCORED_MESSAGES_CTE + f"""
, base AS ({_TXN}), flagged AS (SELECT *, {_draw_sql('high_value')} < 0.1 AS fired FROM base)
SELECT "partition", "offset", event_id, card_id,
  CASE WHEN fired THEN {_pick_sql('high_value_type', ('online_purchase', 'high_value_retail'))}
       ELSE transaction_type END AS transaction_type,
  CASE WHEN fired THEN {_pick_sql('high_value_merchant', ('electronics', 'e-commerce', 'luxury_goods'))}
       ELSE merchant_category END AS merchant_category,
  CASE WHEN fired THEN {_cents_sql('high_value_amount', 80000, 250000)} ELSE amount END AS amount,
  country, device_id, fired
FROM flagged
"""

INJECT_FOREIGN_SQL = SCORED_MESSAGES_CTE + f"""
, base AS ({_TXN}), flagged AS (SELECT *, {_draw_sql('foreign')} < 0.08 AS fired FROM base)
SELECT "partition", "offset", event_id, card_id, transaction_type, merchant_category, amount,
  CASE WHEN fired THEN {_pick_sql('foreign_country', _FOREIGN)} ELSE country END AS country,
  device_id, fired
FROM flagged
"""

INJECT_ATM_ANOMALY_SQL = SCORED_MESSAGES_CTE + f"""
, base AS ({_TXN}), flagged AS (
  SELECT *, {_draw_sql('atm_anomaly')} < 0.04 AS fired, {_draw_sql('atm_abroad')} < 0.5 AS abroad FROM base
)
SELECT "partition", "offset", event_id, card_id,
  CASE WHEN fired THEN 'atm_withdrawal' ELSE transaction_type END AS transaction_type,
  CASE WHEN fired THEN 'atm' ELSE merchant_category END AS merchant_category,
  CASE WHEN fired THEN {_cents_sql('atm_amount', 50000, 200000)} ELSE amount END AS amount,
  CASE WHEN fired AND abroad THEN {_pick_sql('atm_country', _FOREIGN)} ELSE country END AS country,
  device_id, fired
FROM flagged
"""

INJECT_NEW_DEVICE_SQL = SCORED_MESSAGES_CTE + f"""
, base AS ({_TXN}),
bucketed AS (
  SELECT device_id, CAST(CAST(('0x' || substr(md5(device_id), 1, 8)) AS BIGINT) % 64 AS INTEGER) AS bucket
  FROM (SELECT DISTINCT device_id FROM devices WHERE device_id IS NOT NULL)
),
pool AS (
  SELECT b.device_id, CAST(o.bucket_offset + row_number() OVER (PARTITION BY b.bucket ORDER BY b.device_id) AS INTEGER)
         AS device_index
  FROM bucketed b JOIN (SELECT bucket, coalesce(sum(n) OVER (ORDER BY bucket
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS bucket_offset
                        FROM (SELECT bucket, count(*) AS n FROM bucketed GROUP BY bucket)) o USING (bucket)
),
pool_size AS (SELECT count(*) AS n FROM pool),
homes AS (
  SELECT DISTINCT card_id, first_value(device_id) OVER (PARTITION BY card_id ORDER BY "partition", "offset"
         ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS home_device_id
  FROM base
),
home_index AS (SELECT h.card_id, p.device_index AS home_index FROM homes h LEFT JOIN pool p
               ON p.device_id = h.home_device_id),
picked AS (
  SELECT b.*, hi.home_index,
    (SELECT n FROM pool_size) - CASE WHEN hi.home_index IS NOT NULL THEN 1 ELSE 0 END AS choices,
    {_draw_sql('new_device')} < 0.06 AS draw_fired,
    {_draw_sql('new_device_pick')} AS pick_draw
  FROM base b LEFT JOIN home_index hi USING (card_id)
), indexed AS (
  SELECT *, draw_fired AND choices > 0 AS fired,
    CAST(floor(pick_draw * choices) + 1 AS INTEGER) AS raw_index
  FROM picked
)
SELECT i."partition", i."offset", i.event_id, i.card_id, i.transaction_type, i.merchant_category, i.amount,
  i.country,
  CASE WHEN i.fired THEN p.device_id ELSE i.device_id END AS device_id, i.fired
FROM indexed i LEFT JOIN pool p ON p.device_index =
  CASE WHEN i.home_index IS NOT NULL AND i.raw_index >= i.home_index THEN i.raw_index + 1 ELSE i.raw_index END
"""

_POOL_CTE = """
bucketed AS (
  SELECT device_id, CAST(CAST(('0x' || substr(md5(device_id), 1, 8)) AS BIGINT) % 64 AS INTEGER) AS bucket
  FROM (SELECT DISTINCT device_id FROM devices WHERE device_id IS NOT NULL)
),
pool AS (
  SELECT b.device_id, CAST(o.bucket_offset + row_number() OVER (PARTITION BY b.bucket ORDER BY b.device_id) AS INTEGER)
         AS device_index
  FROM bucketed b JOIN (SELECT bucket, coalesce(sum(n) OVER (ORDER BY bucket
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS bucket_offset
                        FROM (SELECT bucket, count(*) AS n FROM bucketed GROUP BY bucket)) o USING (bucket)
),
pool_size AS (SELECT count(*) AS n FROM pool)
"""

PLANTED_CTE = SCORED_MESSAGES_CTE + f"""
, base AS ({_TXN}),
{_POOL_CTE},
s1 AS (
  SELECT "partition", "offset", event_id, card_id,
    CASE WHEN hv THEN {_pick_sql('high_value_type', ('online_purchase', 'high_value_retail'))}
         ELSE transaction_type END AS transaction_type,
    CASE WHEN hv THEN {_pick_sql('high_value_merchant', ('electronics', 'e-commerce', 'luxury_goods'))}
         ELSE merchant_category END AS merchant_category,
    CASE WHEN hv THEN {_cents_sql('high_value_amount', 80000, 250000)} ELSE amount END AS amount,
    country, device_id, hv AS high_value
  FROM (SELECT *, {_draw_sql('high_value')} < 0.1 AS hv FROM base)
),
s2 AS (
  SELECT * EXCLUDE (country, fg),
    CASE WHEN fg THEN {_pick_sql('foreign_country', _FOREIGN)} ELSE country END AS country, fg AS "foreign"
  FROM (SELECT *, {_draw_sql('foreign')} < 0.08 AS fg FROM s1)
),
homes AS (
  SELECT DISTINCT card_id, first_value(device_id) OVER (PARTITION BY card_id ORDER BY "partition", "offset"
         ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS home_device_id
  FROM base
),
home_index AS (SELECT h.card_id, p.device_index AS home_index FROM homes h LEFT JOIN pool p
               ON p.device_id = h.home_device_id),
s3_pick AS (
  SELECT s2.*, hi.home_index,
    (SELECT n FROM pool_size) - CASE WHEN hi.home_index IS NOT NULL THEN 1 ELSE 0 END AS choices,
    {_draw_sql('new_device')} < 0.06 AS nd_draw, {_draw_sql('new_device_pick')} AS pick_draw
  FROM s2 LEFT JOIN home_index hi USING (card_id)
),
s3 AS (
  SELECT x.* EXCLUDE (device_id, home_index, choices, nd_draw, pick_draw, raw_index),
    CASE WHEN x.nd_draw AND x.choices > 0 THEN p.device_id ELSE x.device_id END AS device_id,
    x.nd_draw AND x.choices > 0 AS new_device
  FROM (SELECT *, CAST(floor(pick_draw * choices) + 1 AS INTEGER) AS raw_index FROM s3_pick) x
  LEFT JOIN pool p ON p.device_index =
    CASE WHEN x.home_index IS NOT NULL AND x.raw_index >= x.home_index THEN x.raw_index + 1 ELSE x.raw_index END
),
planted AS (
  SELECT "partition", "offset", event_id, card_id,
    CASE WHEN atm THEN 'atm_withdrawal' ELSE transaction_type END AS transaction_type,
    CASE WHEN atm THEN 'atm' ELSE merchant_category END AS merchant_category,
    CASE WHEN atm THEN {_cents_sql('atm_amount', 50000, 200000)} ELSE amount END AS amount,
    CASE WHEN atm AND abroad THEN {_pick_sql('atm_country', _FOREIGN)} ELSE country END AS country,
    device_id, high_value, "foreign", new_device, atm AS atm_anomaly
  FROM (SELECT *, {_draw_sql('atm_anomaly')} < 0.04 AS atm, {_draw_sql('atm_abroad')} < 0.5 AS abroad FROM s3)
)
"""

INJECT_FRAUD_PATTERNS_SQL = PLANTED_CTE + """
SELECT "partition", "offset", event_id, card_id, transaction_type, merchant_category, amount, country, device_id,
       high_value, "foreign", new_device, atm_anomaly
FROM planted
"""

BACKTEST_RULES_SQL = PLANTED_CTE + """
, relabelled AS (
  SELECT *, least(40 * coalesce(amount >= 800, false)::INT + 30 * (country IS DISTINCT FROM 'US')::INT
                  + 20 * (device_id IS DISTINCT FROM first_value(device_id) OVER (
                            PARTITION BY card_id ORDER BY "partition", "offset"
                            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))::INT
                  + 30 * ((transaction_type IS NOT DISTINCT FROM 'atm_withdrawal')
                          AND coalesce(amount >= 500, false))::INT, 100) AS pts
  FROM planted
), labelled AS (
  SELECT *, CASE WHEN pts >= 70 THEN 'HIGH' WHEN pts >= 30 THEN 'MEDIUM' ELSE 'LOW' END AS risk_label
  FROM relabelled
), flags AS (
  SELECT 'high_value' AS pattern, risk_label FROM labelled WHERE high_value
  UNION ALL SELECT 'foreign', risk_label FROM labelled WHERE "foreign"
  UNION ALL SELECT 'new_device', risk_label FROM labelled WHERE new_device
  UNION ALL SELECT 'atm_anomaly', risk_label FROM labelled WHERE atm_anomaly
  UNION ALL SELECT 'none', risk_label FROM labelled
    WHERE NOT (high_value OR "foreign" OR new_device OR atm_anomaly)
), patterns(pattern) AS (VALUES ('high_value'), ('foreign'), ('new_device'), ('atm_anomaly'), ('none'))
SELECT p.pattern, count(f.risk_label) AS planted_rows,
       count(f.risk_label) FILTER (WHERE f.risk_label = 'HIGH') AS high_rows,
       count(f.risk_label) FILTER (WHERE f.risk_label = 'MEDIUM') AS medium_rows,
       count(f.risk_label) FILTER (WHERE f.risk_label = 'LOW') AS low_rows,
       CASE WHEN count(f.risk_label) > 0
            THEN (count(f.risk_label) FILTER (WHERE f.risk_label IN ('HIGH', 'MEDIUM')))::DOUBLE / count(f.risk_label)
       END AS detected_share
FROM patterns p LEFT JOIN flags f USING (pattern)
GROUP BY p.pattern
"""
