"""Submission-form jobs: validation report and verdicts for form requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.config import DEFAULT_POLICY, DEFAULT_RULES, TRANSACTIONS_TOPIC, AlertPolicy, RuleSet
from cardwatch.operators import submissions
from cardwatch.operators.decode import decode_transactions, valid_transactions
from cardwatch.plans.scoring import SCORED_MESSAGES_CTE
from cardwatch.session import materialize, scratch_path
from cardwatch.sources.tables import read_table, read_topic


def validate_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Every form request with the form limits it breaks (empty when valid)."""
    checked = submissions.validate_submissions(
        read_table(spark, folder, "form_requests"),
        read_table(spark, folder, "cards"),
        read_table(spark, folder, "devices"),
    )
    return checked.select(*submissions.VALIDATION_COLUMNS)


def _checked_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The request that stands for each request id, with the form limits it breaks."""
    return submissions.validate_submissions(
        submissions.unique_requests(read_table(spark, folder, "form_requests")),
        read_table(spark, folder, "cards"),
        read_table(spark, folder, "devices"),
    )


def _published(checked: DataFrame, sink: str) -> DataFrame:
    """Write valid requests to the topic and a report of the others; returns the messages.

    JSON has no infinite numbers, so a request with such an amount is reported.
    """
    spark = checked.sparkSession
    infinite = F.abs("amount") == float("inf")
    reported = checked.withColumn(
        "violations", F.when(infinite, F.array_append("violations", F.lit("infinite_amount"))).otherwise(F.col("violations"))
    )
    reported.where(F.size("violations") > 0).select(*submissions.VALIDATION_COLUMNS).write.parquet(f"{sink}/invalid_requests")
    messages = submissions.submission_messages(reported.where(F.size("violations") == 0))
    messages.write.parquet(f"{sink}/{TRANSACTIONS_TOPIC}")
    return spark.read.parquet(f"{sink}/{TRANSACTIONS_TOPIC}")


def publish_submissions(spark: SparkSession, folder: str, sink: str | None = None) -> DataFrame:
    """Publish each valid form request as one transaction message; returns the messages.

    `sink` (by default a fresh folder below the checkpoint folder) gets the
    topic folder and the report `invalid_requests`. Event ids derive from the
    request ids, so loading a second publication stores nothing more.
    """
    return _published(_checked_requests(spark, folder), sink or scratch_path(spark, "publish-submissions"))


def submission_verdicts(
    spark: SparkSession,
    folder: str,
    rules: RuleSet = DEFAULT_RULES,
    policy: AlertPolicy = DEFAULT_POLICY,
    sink: str | None = None,
) -> DataFrame:
    """Each request's verdict after validation, scoring after the topic, and alerting.

    Valid requests are published and the others reported, as by `publish_submissions`.
    """
    checked = materialize(_checked_requests(spark, folder))
    _published(checked, sink or scratch_path(spark, "submission-verdicts"))
    topic_valid = valid_transactions(decode_transactions(read_topic(spark, folder)))
    return submissions.submission_verdicts(checked, topic_valid, rules, policy)


# Equivalent SQL (DuckDB dialect, tables as views under their file names),
# used by the tests to check the DataFrame plans above.

_PAIRS = """pairs(transaction_type, merchant_category) AS (VALUES
  ('pos_purchase', 'grocery'), ('pos_purchase', 'fuel'), ('pos_purchase', 'pharmacy'),
  ('pos_purchase', 'restaurant'), ('pos_purchase', 'clothing'),
  ('online_purchase', 'e-commerce'), ('online_purchase', 'digital_goods'), ('online_purchase', 'online_marketplace'),
  ('subscription', 'streaming'), ('subscription', 'saas'), ('subscription', 'news'), ('subscription', 'fitness'),
  ('high_value_retail', 'electronics'), ('high_value_retail', 'jewelry'), ('high_value_retail', 'luxury_goods'),
  ('high_value_retail', 'appliances'),
  ('atm_withdrawal', 'atm'),
  ('international_purchase', 'travel'), ('international_purchase', 'duty_free'),
  ('international_purchase', 'foreign_retail'), ('international_purchase', 'hotel')
)"""


def _violations_sql(alias: str) -> str:
    r = alias
    return f"""list_filter([
    CASE WHEN {r}.card_id IS NULL OR {r}.card_id NOT IN (SELECT card_id FROM cards) THEN 'unknown_card' END,
    CASE WHEN {r}.transaction_type IS NULL OR {r}.transaction_type NOT IN (SELECT transaction_type FROM pairs)
         THEN 'unknown_type' END,
    CASE WHEN {r}.transaction_type IN (SELECT transaction_type FROM pairs)
          AND NOT EXISTS (SELECT 1 FROM pairs p WHERE p.transaction_type = {r}.transaction_type
                          AND p.merchant_category = {r}.merchant_category) THEN 'merchant_mismatch' END,
    CASE WHEN {r}.amount IS NULL OR isnan({r}.amount) OR {r}.amount < 0.01 THEN 'bad_amount' END,
    CASE WHEN {r}.country IS NULL OR {r}.country NOT IN ('US', 'GB', 'NG', 'RU', 'CN', 'BR', 'IN', 'MX', 'JP', 'DE', 'AE')
         THEN 'unknown_country' END,
    CASE WHEN {r}.device_id IS NULL OR {r}.device_id NOT IN (SELECT device_id FROM devices) THEN 'unknown_device' END
  ], lambda x: x IS NOT NULL)"""


VALIDATE_SUBMISSIONS_SQL = f"""
WITH {_PAIRS}
SELECT r.request_id, r.submitted_at, r.card_id, r.amount, {_violations_sql('r')} AS violations
FROM form_requests r
"""

SUBMISSION_VERDICTS_SQL = SCORED_MESSAGES_CTE + f"""
, {_PAIRS},
uniq AS (
  SELECT * FROM form_requests
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY submitted_at, amount NULLS FIRST) = 1
),
checked AS (SELECT u.*, {_violations_sql('u')} AS violations FROM uniq u),
valid_req AS (SELECT * FROM checked WHERE len(violations) = 0),
history AS (
  SELECT card_id, device_id, 0 AS kind, "partition" AS p, "offset" AS o,
         CAST(NULL AS TIMESTAMPTZ) AS sat, CAST(NULL AS VARCHAR) AS rid FROM valid
  UNION ALL
  SELECT card_id, device_id, 1, NULL, NULL, submitted_at, request_id FROM valid_req
),
homes AS (
  SELECT DISTINCT card_id, first_value(device_id) OVER (PARTITION BY card_id ORDER BY kind, p, o, sat, rid
         ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS home_device_id
  FROM history
),
req_points AS (
  SELECT v.request_id,
    coalesce(v.amount >= 800, false) AS s_high, v.country IS DISTINCT FROM 'US' AS s_foreign,
    v.device_id IS DISTINCT FROM h.home_device_id AS s_new,
    (v.transaction_type IS NOT DISTINCT FROM 'atm_withdrawal') AND coalesce(v.amount >= 500, false) AS s_atm
  FROM valid_req v JOIN homes h USING (card_id)
),
req_scored AS (
  SELECT request_id, least(40 * s_high::INT + 30 * s_foreign::INT + 20 * s_new::INT + 30 * s_atm::INT, 100) AS pts,
    list_filter([CASE WHEN s_high THEN 'HIGH_AMOUNT' END, CASE WHEN s_foreign THEN 'FOREIGN_COUNTRY' END,
                 CASE WHEN s_new THEN 'NEW_DEVICE' END, CASE WHEN s_atm THEN 'ATM_ANOMALY' END],
                lambda x: x IS NOT NULL) AS reasons
  FROM req_points
)
SELECT c.request_id,
  concat_ws('-', substr(md5('request:' || c.request_id), 1, 8), substr(md5('request:' || c.request_id), 9, 4),
            substr(md5('request:' || c.request_id), 13, 4), substr(md5('request:' || c.request_id), 17, 4),
            substr(md5('request:' || c.request_id), 21, 12)) AS event_id,
  CASE WHEN len(c.violations) > 0 THEN 'invalid'
       WHEN s.pts >= 70 THEN 'blocked' WHEN s.pts >= 30 THEN 'flagged' ELSE 'accepted' END AS outcome,
  CASE WHEN len(c.violations) = 0 THEN
    CASE WHEN s.pts >= 70 THEN 'CRITICAL' WHEN s.pts >= 30 THEN 'WARNING' ELSE 'INFO' END END AS severity,
  CASE WHEN len(c.violations) = 0 THEN
    CASE WHEN s.pts >= 70 THEN 'BLOCK_CARD' WHEN s.pts >= 30 THEN 'REVIEW_TRANSACTION' ELSE 'LOG_ONLY' END END AS action,
  CAST(s.pts AS DOUBLE) / 100.0 AS risk_score,
  s.reasons
FROM checked c LEFT JOIN req_scored s USING (request_id)
"""
