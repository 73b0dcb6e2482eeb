"""Checking the stores against their own messages, and closing gaps between them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.config import DEFAULT_POLICY, DEFAULT_RULES, AlertPolicy, RuleSet
from cardwatch.functions.text import iso_timestamp, two_places
from cardwatch.operators.alerts import build_alerts, filter_known_labels
from cardwatch.operators.decode import only_object
from cardwatch.operators.loading import ALERT_STORE_COLUMNS, RISK_STORE_COLUMNS, alert_store_rows, risk_store_rows
from cardwatch.operators.scoring import risk_event_id
from cardwatch.plans.audit import rescored_store
from cardwatch.session import materialize, scratch_path
from cardwatch.sources.tables import read_table, scratch_stores


def repair_lineage(
    spark: SparkSession,
    folder: str,
    rules: RuleSet = DEFAULT_RULES,
    policy: AlertPolicy = DEFAULT_POLICY,
    additions: str | None = None,
) -> DataFrame:
    """Score stored transactions that have no risk row, then add every missing alert.

    Home devices come from all stored transactions. Returns one row per row
    added; these go to `additions`, by default a fresh folder. A second run over
    the same additions adds nothing.
    """
    stores = scratch_stores(spark, folder, additions, "repair-lineage")
    scored_ids = stores.read(spark, "risk_store").select(F.col("transaction_event_id").alias("_store_event_id"))
    scored = rescored_store(stores.read(spark, "txn_store"), rules, without=scored_ids).select(
        risk_event_id(F.col("_store_event_id"), rules).alias("risk_event_id"),
        F.col("_store_event_id").alias("transaction_event_id"),
        "card_id",
        "risk_score",
        "risk_label",
        "reasons",
        "evaluated_at",
    )
    risk_added = stores.append(risk_store_rows(scored).select(*RISK_STORE_COLUMNS), "risk_store")
    alerted = stores.read(spark, "alert_store").select("risk_event_id")
    missing = filter_known_labels(stores.read(spark, "risk_store"), policy).join(alerted, "risk_event_id", "left_anti")
    reasons = F.coalesce(F.from_json("raw_event", "reasons array<string>")["reasons"], F.array().cast("array<string>"))
    # Written once: the alerts to store and the report come from the same rows.
    alerts = materialize(
        build_alerts(missing.withColumn("reasons", reasons), policy, keep=("risk_label",))
    )
    stores.append(alert_store_rows(alerts).select(*ALERT_STORE_COLUMNS), "alert_store")
    nothing = F.lit(None).cast("string")
    columns = ("transaction_event_id", "card_id", "risk_score", "risk_label")
    return risk_added.select(
        F.lit("risk_scores").alias("table_name"), *columns, nothing.alias("severity"), nothing.alias("action")
    ).unionByName(alerts.select(F.lit("alerts").alias("table_name"), *columns, "severity", "action"))


def _text(stored: Column, field: Column) -> Column:
    return ~stored.eqNullSafe(field)


def _identifier(stored: Column, field: Column) -> Column:
    return ~F.lower(stored).eqNullSafe(F.lower(field))


def _number(stored: Column, field: Column) -> Column:
    value = two_places(field)
    return (field.isNotNull() & value.isNull()) | ~F.round(stored, 2).eqNullSafe(value)


def _instant(stored: Column, field: Column) -> Column:
    value = iso_timestamp(field)
    return (field.isNotNull() & value.isNull()) | ~stored.eqNullSafe(value)


#: Stored table, its name in reports, and how each column is compared with the message beside it.
PAYLOAD_COLUMNS = (
    ("txn_store", "transactions", (
        ("event_id", _identifier), ("card_id", _text), ("transaction_timestamp", _instant), ("amount", _number),
        ("country", _text), ("device_id", _text),
    )),
    ("risk_store", "risk_scores", (
        ("risk_event_id", _identifier), ("transaction_event_id", _identifier), ("card_id", _text),
        ("risk_score", _number), ("risk_label", _text), ("evaluated_at", _instant),
    )),
    ("alert_store", "alerts", (
        ("alert_id", _identifier), ("risk_event_id", _identifier), ("transaction_event_id", _identifier),
        ("card_id", _text), ("severity", _text), ("action", _text), ("created_at", _instant),
    )),
)


def store_payload_audit(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    """Per stored column, the rows whose value differs from the message kept beside it.

    A message that is not a JSON object differs in every column, and a field
    that cannot be read differs from any value. `report` (by default a fresh
    folder below the checkpoint folder) gets every differing row and column.
    """
    report = report or scratch_path(spark, "payload-differences")
    totals = []
    for name, table_name, columns in PAYLOAD_COLUMNS:
        fields = {c: "timestamp" if c == "transaction_timestamp" else c for c, _ in columns}
        table = read_table(spark, folder, name)
        body = only_object(F.col("raw_event"), list(fields.values()))
        parsed = table.withColumn("_body", body)
        differing = F.array_compact(F.array(*[
            F.when(F.col("_body").isNull() | differs(F.col(c), F.col("_body")[fields[c]]), F.lit(c)) for c, differs in columns
        ]))
        parsed.select(
            F.lit(table_name).alias("table_name"), F.explode(differing).alias("column_name"), F.col(columns[0][0]).alias("row_id")
        ).write.mode("append").parquet(report)
        names = F.explode(F.array(*[F.lit(c) for c, _ in columns])).alias("column_name")
        totals.append(table.agg(F.count(F.lit(1)).alias("rows_checked")).select(F.lit(table_name).alias("table_name"), names, "rows_checked"))
    found = spark.read.parquet(report).groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("differing_rows"), F.min("row_id").alias("example_id")
    )
    return reduce(DataFrame.unionByName, totals).join(found, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", "rows_checked", F.coalesce("differing_rows", F.lit(0)).alias("differing_rows"), "example_id"
    )
