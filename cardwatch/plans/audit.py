"""Investigations over the stored tables: per-card summaries, blocks,
lineage gaps, latency, submission verdicts and re-scoring.

Aggregations run before joins wherever the result allows it: per-card and
per-transaction tables are built with map-side-combined aggregates, so a hot
card contributes one partial row per task, and only those small tables are
joined.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.config import (
    DEFAULT_RULES,
    RISK_LABELS,
    TIMED_OUT,
    VERDICT_BY_SEVERITY,
    VERDICT_TIMEOUT_SECONDS,
    RuleSet,
)
from cardwatch.functions.draws import hash_draw
from cardwatch.functions.timeutil import plus_seconds, seconds_between, utc_date, utc_hour
from cardwatch.operators.alerts import apply_alert_policy as policy_rows
from cardwatch.operators.decode import decode_transactions, valid_transactions
from cardwatch.operators.loading import RISK_STORE_COLUMNS, insert_if_absent, risk_store_rows
from cardwatch.operators.scoring import apply_rules, attach_home_devices, risk_event_id
from cardwatch.operators.skew import skew_safe_join
from cardwatch.plans.scoring import scored_cte
from cardwatch.sources.tables import read_table, scratch_stores

BLOCK_CARD = "BLOCK_CARD"


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def apply_alert_policy(spark: SparkSession, folder: str) -> DataFrame:
    """Severity and action for every stored risk row from the policy table."""
    return policy_rows(read_table(spark, folder, "risk_store"), read_table(spark, folder, "alert_policy"))


def card_risk_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per card: stored transactions and amount, alerts by severity, latest alert times."""
    txn = read_table(spark, folder, "txn_store")
    alerts = read_table(spark, folder, "alert_store")
    t = txn.groupBy("card_id").agg(F.count(F.lit(1)).alias("txn_rows"), F.sum("amount").alias("total_amount"))
    sev = F.col("severity")
    a = alerts.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("alert_rows"),
        _count_if(sev == "INFO").alias("info_rows"),
        _count_if(sev == "WARNING").alias("warning_rows"),
        _count_if(sev == "CRITICAL").alias("critical_rows"),
        F.max("created_at").alias("last_alert_at"),
        F.max(F.when(sev == "CRITICAL", F.col("created_at"))).alias("last_critical_at"),
    )
    joined = t.join(a, on="card_id", how="full_outer")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "card_id",
        F.coalesce("txn_rows", zero).alias("txn_rows"),
        F.coalesce("total_amount", F.lit(0).cast("decimal(22,2)")).alias("total_amount"),
        F.coalesce("alert_rows", zero).alias("alert_rows"),
        F.coalesce("info_rows", zero).alias("info_rows"),
        F.coalesce("warning_rows", zero).alias("warning_rows"),
        F.coalesce("critical_rows", zero).alias("critical_rows"),
        "last_alert_at",
        "last_critical_at",
    )


def first_blocks(alerts: DataFrame) -> DataFrame:
    """Per card told to block: first block time, that alert, its transaction, block count."""
    blocks = alerts.where(F.col("action") == F.lit(BLOCK_CARD))
    agg = blocks.groupBy("card_id").agg(
        F.min(F.struct("created_at", "alert_id", "transaction_event_id")).alias("_f"),
        F.count(F.lit(1)).alias("block_alerts"),
    )
    return agg.select(
        "card_id",
        F.col("_f.created_at").alias("first_block_at"),
        F.col("_f.alert_id").alias("first_alert_id"),
        F.col("_f.transaction_event_id").alias("first_transaction_event_id"),
        "block_alerts",
    )


def cards_to_block(spark: SparkSession, folder: str) -> DataFrame:
    """Every card an alert told to block, when first, and whether it is registered."""
    blocks = first_blocks(read_table(spark, folder, "alert_store"))
    registry = read_table(spark, folder, "cards").select("card_id").distinct().withColumn("registered", F.lit(True))
    return blocks.join(registry, on="card_id", how="left").select(
        "card_id",
        "first_block_at",
        "first_alert_id",
        "first_transaction_event_id",
        "block_alerts",
        F.coalesce("registered", F.lit(False)).alias("registered"),
    )


def lineage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Broken links between stored transactions, risk rows and alerts."""
    txn = read_table(spark, folder, "txn_store").select("event_id", "card_id")
    risk = read_table(spark, folder, "risk_store").select("risk_event_id", "transaction_event_id", "card_id", "risk_label")
    alerts = read_table(spark, folder, "alert_store").select("alert_id", "risk_event_id", "card_id")

    def finding(df: DataFrame, kind: str, row_id: str) -> DataFrame:
        return df.select(F.lit(kind).alias("kind"), F.col(row_id).alias("row_id"), "card_id")

    risk_txn_ids = risk.select(F.col("transaction_event_id").alias("event_id"))
    txn_ids = txn.select(F.col("event_id").alias("transaction_event_id"))
    risk_ids = risk.select("risk_event_id")
    alert_risk_ids = alerts.select("risk_event_id")
    unscored = txn.join(risk_txn_ids, on="event_id", how="left_anti")
    orphan_risk = risk.join(txn_ids, on="transaction_event_id", how="left_anti")
    missing_alert = risk.where(F.col("risk_label").isin(list(RISK_LABELS))).join(
        alert_risk_ids, on="risk_event_id", how="left_anti"
    )
    orphan_alert = alerts.join(risk_ids, on="risk_event_id", how="left_anti")
    risk_cards = risk.select("risk_event_id", F.col("card_id").alias("_risk_card"))
    mismatch = alerts.join(risk_cards, on="risk_event_id", how="inner").where(
        ~F.col("card_id").eqNullSafe(F.col("_risk_card"))
    )
    return (
        finding(unscored, "unscored_transaction", "event_id")
        .unionByName(finding(orphan_risk, "orphan_risk", "risk_event_id"))
        .unionByName(finding(missing_alert, "missing_alert", "risk_event_id"))
        .unionByName(finding(orphan_alert, "orphan_alert", "alert_id"))
        .unionByName(finding(mismatch, "card_mismatch", "alert_id"))
    )


def multi_scored_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Stored transactions with two or more risk rows, and their audit-trail inflation."""
    txn = read_table(spark, folder, "txn_store").select("event_id", "card_id")
    risk = read_table(spark, folder, "risk_store")
    alerts = read_table(spark, folder, "alert_store")
    label = F.col("risk_label")
    per_txn = risk.groupBy(F.col("transaction_event_id").alias("event_id")).agg(
        F.count(F.lit(1)).alias("risk_rows"),
        F.count(label).alias("_labelled"),
        F.min(label).alias("_lo"),
        F.max(label).alias("_hi"),
    ).where(F.col("risk_rows") >= 2)
    alert_counts = alerts.groupBy(F.col("transaction_event_id").alias("event_id")).agg(
        F.count(F.lit(1)).alias("alert_rows")
    )
    differ = (F.col("_lo") != F.col("_hi")) | ((F.col("_labelled") > 0) & (F.col("_labelled") < F.col("risk_rows")))
    joined = txn.join(per_txn, on="event_id", how="inner").join(alert_counts, on="event_id", how="left")
    alert_rows = F.coalesce("alert_rows", F.lit(0).cast("bigint"))
    return joined.select(
        "event_id",
        "card_id",
        "risk_rows",
        alert_rows.alias("alert_rows"),
        (F.col("risk_rows") * alert_rows).alias("audit_rows"),
        F.coalesce(differ, F.lit(False)).alias("labels_differ"),
    )


def alert_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per severity: how long alerts took after their transaction."""
    txn = read_table(spark, folder, "txn_store").select("event_id", "transaction_timestamp")
    alerts = read_table(spark, folder, "alert_store").select(
        F.col("transaction_event_id").alias("event_id"), "severity", "created_at"
    )
    pairs = alerts.join(txn, on="event_id", how="inner")
    lat = seconds_between(F.col("transaction_timestamp"), F.col("created_at"))
    pairs = pairs.select("severity", lat.alias("latency"))
    latency = F.col("latency")
    return pairs.groupBy("severity").agg(
        F.count(F.lit(1)).alias("alerts"),
        _count_if((latency >= 0) & (latency < VERDICT_TIMEOUT_SECONDS)).alias("within_30s"),
        F.min(latency).alias("min_seconds"),
        F.max(latency).alias("max_seconds"),
        F.avg(latency).alias("avg_seconds"),
    )


def transactions_after_block(spark: SparkSession, folder: str) -> DataFrame:
    """Stored transactions on a card made after it was first told to block."""
    blocks = first_blocks(read_table(spark, folder, "alert_store")).select("card_id", "first_block_at")
    txn = read_table(spark, folder, "txn_store").select("event_id", "card_id", "transaction_timestamp", "amount")
    joined = skew_safe_join(txn, blocks, "card_id", row_id=("event_id",)).where(
        F.col("transaction_timestamp") > F.col("first_block_at")
    )
    return joined.select(
        "event_id",
        "card_id",
        "transaction_timestamp",
        "amount",
        "first_block_at",
        seconds_between(F.col("first_block_at"), F.col("transaction_timestamp")).alias("seconds_after_block"),
    )


def hourly_alert_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Stored alerts per UTC hour and severity, with the distinct cards involved."""
    alerts = read_table(spark, folder, "alert_store")
    return alerts.groupBy(utc_hour(F.col("created_at")).alias("hour"), "severity").agg(
        F.count(F.lit(1)).alias("alerts"), F.count_distinct("card_id").alias("cards")
    )


def review_sample(spark: SparkSession, folder: str, rate: float = 0.05, seed: int = 0) -> DataFrame:
    """A reproducible sample of REVIEW_TRANSACTION alerts, each kept with probability `rate`."""
    alerts = read_table(spark, folder, "alert_store")
    keep = hash_draw(seed, "review_sample", F.col("alert_id")) < F.lit(rate)
    return alerts.where((F.col("action") == F.lit("REVIEW_TRANSACTION")) & keep).select(
        "alert_id", "risk_event_id", "transaction_event_id", "card_id", "severity", "action", "created_at"
    )


# Submissions --------------------------------------------------------------


def stored_submissions(txn: DataFrame) -> DataFrame:
    """Stored transactions whose JSON body says they came from the form."""
    source = F.from_json("raw_event", "source string")["source"]
    return txn.where(source == F.lit("ui"))


def correlated_alerts(
    txn: DataFrame, alerts: DataFrame, timeout_seconds: int = VERDICT_TIMEOUT_SECONDS, with_body: bool = False
) -> DataFrame:
    """Each form submission with its first alert inside the verdict window, or none.

    The window is transaction_timestamp <= created_at < transaction_timestamp
    + timeout. The equi-join on the transaction id carries the time condition;
    the first match per submission is a min over a struct, which reuses the
    join's partitioning on the id. Alert bodies are carried only `with_body`.
    """
    subs = stored_submissions(txn).select("event_id", "card_id", "transaction_timestamp")
    a = alerts.select(
        F.col("transaction_event_id").alias("_tid"),
        "alert_id",
        "severity",
        "action",
        "created_at",
        F.col("card_id").alias("_alert_card"),
        (F.col("raw_event") if with_body else F.lit(None).cast("string")).alias("_alert_body"),
    )
    cond = (
        (F.col("event_id") == F.col("_tid"))
        & (F.col("created_at") >= F.col("transaction_timestamp"))
        & (F.col("created_at") < plus_seconds(F.col("transaction_timestamp"), timeout_seconds))
    )
    joined = subs.join(a, on=cond, how="left")
    match = F.struct("created_at", "alert_id", "severity", "action", "_alert_card", "_alert_body")
    firsts = joined.groupBy("event_id", "card_id", "transaction_timestamp").agg(
        F.min(F.when(F.col("alert_id").isNotNull(), match)).alias("_m")
    )
    return firsts.select(
        "event_id",
        "card_id",
        "transaction_timestamp",
        F.col("_m").isNotNull().alias("matched"),
        F.col("_m.alert_id").alias("alert_id"),
        F.col("_m.severity").alias("severity"),
        F.col("_m.action").alias("action"),
        F.col("_m.created_at").alias("created_at"),
        F.col("_m._alert_card").alias("alert_card_id"),
        F.col("_m._alert_body").alias("alert_body"),
    )


CORRELATE_COLUMNS = ("event_id", "card_id", "transaction_timestamp", "matched", "alert_id", "severity", "action", "created_at")


def correlate_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Every form-submitted stored transaction matched to its first alert within 30 s."""
    txn = read_table(spark, folder, "txn_store")
    alerts = read_table(spark, folder, "alert_store")
    return correlated_alerts(txn, alerts).select(*CORRELATE_COLUMNS)


def verdict_of(severity: Column, matched: Column) -> Column:
    out = F.when(~matched, F.lit(TIMED_OUT))
    for sev, verdict in VERDICT_BY_SEVERITY:
        out = out.when(severity == F.lit(sev), F.lit(verdict))
    return out


def stored_submission_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict each form submitter would see, from the stored tables."""
    txn = read_table(spark, folder, "txn_store")
    alerts = read_table(spark, folder, "alert_store")
    c = correlated_alerts(txn, alerts, with_body=True)
    body = F.from_json("alert_body", "risk_score double, reasons array<string>")
    reasons = F.when(F.col("matched"), F.coalesce(body["reasons"], F.array().cast("array<string>")))
    return c.select(
        "event_id",
        verdict_of(F.col("severity"), F.col("matched")).alias("outcome"),
        "action",
        F.col("alert_card_id").alias("card_id"),
        body["risk_score"].alias("risk_score"),
        reasons.alias("reasons"),
    )


# Re-scoring stored transactions -------------------------------------------

STORE_ORDER = ("_created_null", "_created_at", "_id_null", "_store_event_id")


def rescored_store(
    txn: DataFrame, rules: RuleSet = DEFAULT_RULES, clock: Column | None = None, without: DataFrame | None = None
) -> DataFrame:
    """Stored transactions re-read from their JSON bodies and scored.

    Arrival order is created_at then event_id, nulls last; home devices come
    from that order over the store alone. Bodies that would be rejected as
    messages are skipped, and so are the `_store_event_id`s of `without`, whose
    devices still count.
    """
    as_messages = txn.select(
        F.col("created_at").isNull().alias("_created_null"),
        F.col("created_at").alias("_created_at"),
        F.col("event_id").isNull().alias("_id_null"),
        F.col("event_id").alias("_store_event_id"),
        F.encode(F.col("raw_event"), "UTF-8").alias("value"),
    )
    decoded = valid_transactions(decode_transactions(as_messages, keep=STORE_ORDER))
    rows = decoded if without is None else decoded.join(without, "_store_event_id", "left_anti").select(*decoded.columns)
    with_home = attach_home_devices(rows, order=STORE_ORDER, seen=decoded)
    return apply_rules(with_home, rules, clock=clock, keep=("_store_event_id", "card_id", "amount"))


def score_drift(spark: SparkSession, folder: str, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """Stored risk rows compared with a re-scoring of their transactions under `rules`."""
    txn = read_table(spark, folder, "txn_store")
    risk = read_table(spark, folder, "risk_store")
    rescored = rescored_store(txn, rules).select(
        F.col("_store_event_id").alias("transaction_event_id"),
        F.col("risk_score").alias("rescored_score"),
        F.col("risk_label").alias("rescored_label"),
        F.col("reasons").alias("rescored_reasons"),
    )
    joined = risk.select(
        "risk_event_id",
        "transaction_event_id",
        F.col("risk_score").alias("stored_score"),
        F.col("risk_label").alias("stored_label"),
    ).join(rescored, on="transaction_event_id", how="inner")
    agrees = (F.col("stored_score") == F.col("rescored_score")) & (F.col("stored_label") == F.col("rescored_label"))
    return joined.select(
        "risk_event_id",
        "transaction_event_id",
        "stored_score",
        "stored_label",
        "rescored_score",
        "rescored_label",
        "rescored_reasons",
        F.coalesce(agrees, F.lit(False)).alias("agrees"),
    )


def rescore_backfill(
    spark: SparkSession,
    folder: str,
    version: str = "v2",
    rules: RuleSet = DEFAULT_RULES,
    additions: str | None = None,
) -> DataFrame:
    """Add the risk rows of a re-scoring under rule `version` beside the old ones; returns them.

    Ids are derived from the version and the stored transaction id, so a
    rerun with the same version adds nothing and a new version adds a full
    new set. The rows go to `additions`, by default a fresh folder.
    """
    stores = scratch_stores(spark, folder, additions, "rescore-backfill")
    versioned = replace(rules, version=version)
    txn = read_table(spark, folder, "txn_store")
    risk = stores.read(spark, "risk_store")
    scored = rescored_store(txn, versioned).select(
        risk_event_id(F.col("_store_event_id"), versioned).alias("risk_event_id"),
        F.col("_store_event_id").alias("transaction_event_id"),
        "card_id",
        "risk_score",
        "risk_label",
        "reasons",
        "evaluated_at",
    )
    rows = risk_store_rows(scored)
    added = insert_if_absent(rows, risk.select("risk_event_id"), "risk_event_id").select(*RISK_STORE_COLUMNS)
    return stores.append(added, "risk_store")


def store_load_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of the event and stored table: delay from the event's own time to its insert.

    Transactions use transaction_timestamp -> created_at, risk rows
    evaluated_at -> created_at, alerts created_at -> inserted_at. Rows without
    an insert time are left out. The quantiles are sketches (rank error
    1/10000), so a day of any size stays in bounded memory; counts and the
    maximum are exact.
    """
    parts = [
        ("transactions", read_table(spark, folder, "txn_store"), "transaction_timestamp", "created_at"),
        ("risk_scores", read_table(spark, folder, "risk_store"), "evaluated_at", "created_at"),
        ("alerts", read_table(spark, folder, "alert_store"), "created_at", "inserted_at"),
    ]
    out = None
    for name, df, event_col, insert_col in parts:
        lag = seconds_between(F.col(event_col), F.col(insert_col))
        rows = df.where(F.col(insert_col).isNotNull() & F.col(event_col).isNotNull()).select(
            F.lit(name).alias("table_name"), utc_date(F.col(event_col)).alias("day"), lag.alias("lag")
        )
        out = rows if out is None else out.unionByName(rows)
    q = F.percentile_approx("lag", [0.5, 0.99], 10000)
    return out.groupBy("table_name", "day").agg(
        F.count(F.lit(1)).alias("rows"), q.alias("_q"), F.max("lag").alias("max_seconds")
    ).select(
        "table_name",
        "day",
        "rows",
        F.col("_q")[0].alias("p50_seconds"),
        F.col("_q")[1].alias("p99_seconds"),
        "max_seconds",
    )


def card_product_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Stored alerts by card product and severity, with the cards involved.

    Alerts of cards missing from the registry fall under a null product.
    Alerts are aggregated per card first, so the registry join sees one row
    per card.
    """
    alerts = read_table(spark, folder, "alert_store")
    per_card = alerts.groupBy("card_id", "severity").agg(F.count(F.lit(1)).alias("_alerts"))
    registry = read_table(spark, folder, "cards").select("card_id", "product")
    joined = per_card.join(registry, on="card_id", how="left")
    return joined.groupBy("product", "severity").agg(
        F.sum("_alerts").alias("alerts"), F.count_distinct("card_id").alias("cards")
    )


# Equivalent SQL (DuckDB dialect, tables as views under their file names),
# used by the tests to check the DataFrame plans above.

APPLY_ALERT_POLICY_SQL = """
SELECT r.risk_event_id, r.risk_label, p.severity, p.action
FROM risk_store r LEFT JOIN alert_policy p ON p.risk_label = r.risk_label
"""

CARD_RISK_SUMMARY_SQL = """
WITH t AS (
  SELECT card_id, count(*) AS n, sum(amount) AS s FROM txn_store GROUP BY card_id
), a AS (
  SELECT card_id, count(*) AS n,
         count(*) FILTER (WHERE severity = 'INFO') AS i,
         count(*) FILTER (WHERE severity = 'WARNING') AS w,
         count(*) FILTER (WHERE severity = 'CRITICAL') AS c,
         max(created_at) AS la,
         max(created_at) FILTER (WHERE severity = 'CRITICAL') AS lc
  FROM alert_store GROUP BY card_id
)
SELECT coalesce(t.card_id, a.card_id) AS card_id, coalesce(t.n, 0) AS txn_rows,
       coalesce(t.s, 0)::DECIMAL(22,2) AS total_amount, coalesce(a.n, 0) AS alert_rows,
       coalesce(a.i, 0) AS info_rows, coalesce(a.w, 0) AS warning_rows, coalesce(a.c, 0) AS critical_rows,
       a.la AS last_alert_at, a.lc AS last_critical_at
FROM t FULL OUTER JOIN a ON t.card_id = a.card_id
"""

CARDS_TO_BLOCK_SQL = """
WITH b AS (SELECT * FROM alert_store WHERE action = 'BLOCK_CARD'),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY created_at, alert_id) AS rn,
         count(*) OVER (PARTITION BY card_id) AS block_alerts
  FROM b
)
SELECT card_id, created_at AS first_block_at, alert_id AS first_alert_id,
       transaction_event_id AS first_transaction_event_id, block_alerts,
       card_id IN (SELECT card_id FROM cards) AS registered
FROM ranked WHERE rn = 1
"""

LINEAGE_GAPS_SQL = """
SELECT 'unscored_transaction' AS kind, t.event_id AS row_id, t.card_id FROM txn_store t
WHERE NOT EXISTS (SELECT 1 FROM risk_store r WHERE r.transaction_event_id = t.event_id)
UNION ALL
SELECT 'orphan_risk', r.risk_event_id, r.card_id FROM risk_store r
WHERE NOT EXISTS (SELECT 1 FROM txn_store t WHERE t.event_id = r.transaction_event_id)
UNION ALL
SELECT 'missing_alert', r.risk_event_id, r.card_id FROM risk_store r
WHERE r.risk_label IN ('LOW', 'MEDIUM', 'HIGH')
  AND NOT EXISTS (SELECT 1 FROM alert_store a WHERE a.risk_event_id = r.risk_event_id)
UNION ALL
SELECT 'orphan_alert', a.alert_id, a.card_id FROM alert_store a
WHERE NOT EXISTS (SELECT 1 FROM risk_store r WHERE r.risk_event_id = a.risk_event_id)
UNION ALL
SELECT 'card_mismatch', a.alert_id, a.card_id FROM alert_store a
JOIN risk_store r ON r.risk_event_id = a.risk_event_id
WHERE a.card_id IS DISTINCT FROM r.card_id
"""

MULTI_SCORED_TRANSACTIONS_SQL = """
WITH r AS (
  SELECT transaction_event_id AS event_id, count(*) AS risk_rows,
         count(DISTINCT coalesce(risk_label, '<null>')) > 1 AS labels_differ
  FROM risk_store GROUP BY transaction_event_id HAVING count(*) >= 2
), a AS (
  SELECT transaction_event_id AS event_id, count(*) AS alert_rows FROM alert_store GROUP BY transaction_event_id
)
SELECT t.event_id, t.card_id, r.risk_rows, coalesce(a.alert_rows, 0) AS alert_rows,
       r.risk_rows * coalesce(a.alert_rows, 0) AS audit_rows, r.labels_differ
FROM txn_store t JOIN r ON r.event_id = t.event_id LEFT JOIN a ON a.event_id = t.event_id
"""

ALERT_LATENCY_SQL = """
WITH p AS (
  SELECT a.severity, (epoch_us(a.created_at) - epoch_us(t.transaction_timestamp)) / 1e6 AS latency
  FROM alert_store a JOIN txn_store t ON t.event_id = a.transaction_event_id
)
SELECT severity, count(*) AS alerts, count(*) FILTER (WHERE latency >= 0 AND latency < 30) AS within_30s,
       min(latency) AS min_seconds, max(latency) AS max_seconds, avg(latency) AS avg_seconds
FROM p GROUP BY severity
"""

TRANSACTIONS_AFTER_BLOCK_SQL = """
WITH b AS (SELECT card_id, min(created_at) AS first_block_at FROM alert_store
           WHERE action = 'BLOCK_CARD' GROUP BY card_id)
SELECT t.event_id, t.card_id, t.transaction_timestamp, t.amount, b.first_block_at,
       (epoch_us(t.transaction_timestamp) - epoch_us(b.first_block_at)) / 1e6 AS seconds_after_block
FROM txn_store t JOIN b ON b.card_id = t.card_id
WHERE t.transaction_timestamp > b.first_block_at
"""

HOURLY_ALERT_VOLUME_SQL = """
SELECT make_timestamp((epoch_us(created_at) // 3600000000) * 3600000000) AS hour, severity,
       count(*) AS alerts, count(DISTINCT card_id) AS cards
FROM alert_store GROUP BY 1, 2
"""

CORRELATE_ALERTS_SQL = """
WITH s AS (
  SELECT event_id, card_id, transaction_timestamp FROM txn_store
  WHERE json_extract_string(raw_event, '$.source') = 'ui'
), m AS (
  SELECT s.event_id, a.alert_id, a.severity, a.action, a.created_at,
         row_number() OVER (PARTITION BY s.event_id ORDER BY a.created_at, a.alert_id) AS rn
  FROM s JOIN alert_store a ON a.transaction_event_id = s.event_id
   AND a.created_at >= s.transaction_timestamp
   AND a.created_at < s.transaction_timestamp + INTERVAL 30 SECOND
)
SELECT s.event_id, s.card_id, s.transaction_timestamp, m.alert_id IS NOT NULL AS matched,
       m.alert_id, m.severity, m.action, m.created_at
FROM s LEFT JOIN m ON m.event_id = s.event_id AND m.rn = 1
"""

REVIEW_SAMPLE_SQL = """
SELECT alert_id, risk_event_id, transaction_event_id, card_id, severity, action, created_at
FROM alert_store
WHERE action = 'REVIEW_TRANSACTION'
  AND CAST(('0x' || substr(md5(concat_ws(':', '0', 'review_sample', alert_id)), 1, 8)) AS BIGINT)
      / 4294967296.0 < 0.05
"""

STORE_LOAD_LAG_SQL = """
WITH lags AS (
  SELECT 'transactions' AS table_name, CAST(transaction_timestamp AS DATE) AS day,
         (epoch_us(created_at) - epoch_us(transaction_timestamp)) / 1e6 AS lag
  FROM txn_store WHERE created_at IS NOT NULL AND transaction_timestamp IS NOT NULL
  UNION ALL
  SELECT 'risk_scores', CAST(evaluated_at AS DATE), (epoch_us(created_at) - epoch_us(evaluated_at)) / 1e6
  FROM risk_store WHERE created_at IS NOT NULL AND evaluated_at IS NOT NULL
  UNION ALL
  SELECT 'alerts', CAST(created_at AS DATE), (epoch_us(inserted_at) - epoch_us(created_at)) / 1e6
  FROM alert_store WHERE inserted_at IS NOT NULL AND created_at IS NOT NULL
)
SELECT table_name, day, count(*) AS rows, quantile_cont(lag, 0.5) AS p50_seconds,
       quantile_cont(lag, 0.99) AS p99_seconds, max(lag) AS max_seconds
FROM lags GROUP BY 1, 2
"""

CARD_PRODUCT_RISK_SQL = """
SELECT c.product, a.severity, count(*) AS alerts, count(DISTINCT a.card_id) AS cards
FROM alert_store a LEFT JOIN cards c ON c.card_id = a.card_id
GROUP BY 1, 2
"""

STORED_SUBMISSION_VERDICTS_SQL = """
WITH s AS (
  SELECT event_id, card_id, transaction_timestamp FROM txn_store
  WHERE json_extract_string(raw_event, '$.source') = 'ui'
), m AS (
  SELECT s.event_id, a.severity, a.action, a.card_id, a.raw_event,
         row_number() OVER (PARTITION BY s.event_id ORDER BY a.created_at, a.alert_id) AS rn
  FROM s JOIN alert_store a ON a.transaction_event_id = s.event_id
   AND a.created_at >= s.transaction_timestamp
   AND a.created_at < s.transaction_timestamp + INTERVAL 30 SECOND
)
SELECT s.event_id,
  CASE WHEN m.event_id IS NULL THEN 'timed_out'
       WHEN m.severity = 'INFO' THEN 'accepted' WHEN m.severity = 'WARNING' THEN 'flagged'
       WHEN m.severity = 'CRITICAL' THEN 'blocked' END AS outcome,
  m.action, m.card_id,
  CAST(json_extract(m.raw_event, '$.risk_score') AS DOUBLE) AS risk_score,
  CASE WHEN m.event_id IS NOT NULL
       THEN coalesce(CAST(json_extract(m.raw_event, '$.reasons') AS VARCHAR[]), []) END AS reasons
FROM s LEFT JOIN m ON m.event_id = s.event_id AND m.rn = 1
"""

SCORE_DRIFT_SQL = scored_cte(
    raw_sql="""
  SELECT 0 AS "partition", 0 AS "offset", created_at AS broker_time, raw_event,
         event_id AS store_event_id, created_at AS store_created_at
  FROM txn_store
""",
    order_sql="store_created_at ASC NULLS LAST, store_event_id ASC NULLS LAST",
    extra=", store_event_id",
) + """
SELECT r.risk_event_id, r.transaction_event_id, r.risk_score AS stored_score, r.risk_label AS stored_label,
       s.risk_score AS rescored_score, s.risk_label AS rescored_label, s.reasons AS rescored_reasons,
       coalesce(r.risk_score = s.risk_score AND r.risk_label = s.risk_label, false) AS agrees
FROM risk_store r JOIN scored s ON s.store_event_id = r.transaction_event_id
"""
