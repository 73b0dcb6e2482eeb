"""Matching form submissions to their first alert, as a stream.

Stored transactions and stored alerts arrive as two streams in no particular
order relative to each other. Each micro-batch keeps its submissions and alerts
in tables beside the checkpoint, joins new submissions with the alerts so far
and new alerts with the submissions still unmatched, and writes its verdicts to
a log. Nothing expires, so no row is too late: a late submission finds an alert
that was read long before, and an alert that arrives after its submission timed
out replaces that verdict.

An alert counts for some seconds only, so the tables are partitioned by day of
the event and a batch reads the days next to its own rows, however old those
are. Submissions without any verdict yet are carried on in a table of their own.

Every batch writes folders of its own and reads only those of earlier batches,
so a batch that runs again after a failure writes the same rows again.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwatch.config import VERDICT_TIMEOUT_SECONDS
from cardwatch.functions.timeutil import plus_seconds
from cardwatch.plans.audit import stored_submissions
from cardwatch.schemas import ALERT_STORE, TXN_STORE

SUBMISSION = "event_id string, card_id string, transaction_timestamp timestamp"
ALERT = "tid string, alert_id string, severity string, action string, created_at timestamp"
VERDICT = f"{SUBMISSION}, matched boolean, alert_id string, severity string, action string, created_at timestamp"
CLOCK = "submitted timestamp, alerted timestamp"
TABLES = {"submissions": SUBMISSION, "alerts": ALERT, "verdicts": VERDICT, "clock": CLOCK, "open": SUBMISSION}
#: The event time that names the day of a row, for tables that are read by day.
DAY_OF = {"submissions": "transaction_timestamp", "alerts": "created_at", "verdicts": "transaction_timestamp"}
#: The batch number of verdicts given at the end of a bounded input.
END = 2**62


def _table(spark: SparkSession, state: str, name: str, before: int, days: Collection[date] | None = None) -> DataFrame:
    """The rows that batches before number `before` wrote to a table, on some days or on all."""
    by_day = ", day date" if name in DAY_OF else ""
    rows = spark.read.schema(f"{TABLES[name]}, batch bigint{by_day}").parquet(f"{state}/{name}").where(F.col("batch") < before)
    rows = rows if days is None else rows.where(F.col("day").isin(*days) if days else F.lit(False))
    return rows.drop("day")


def _written_by(spark: SparkSession, state: str, name: str, batch: int) -> DataFrame:
    return _table(spark, state, name, batch + 1).where(F.col("batch") == batch).drop("batch")


def _write(rows: DataFrame, state: str, name: str, batch: int) -> None:
    writer = rows.write.mode("overwrite")
    if name in DAY_OF:
        writer = rows.withColumn("day", F.to_date(DAY_OF[name])).write.mode("overwrite").partitionBy("day")
    writer.parquet(f"{state}/{name}/batch={batch}")


def _days(rows: DataFrame, name: str, first: int = 0, last: int = 0) -> set[date]:
    """The days of some rows, each with the days from `first` to `last` around it."""
    own = [row[0] for row in rows.select(F.to_date(DAY_OF[name])).distinct().collect() if row[0] is not None]
    return {day + timedelta(days=shift) for day in own for shift in range(first, last + 1)}


def _verdicts(submissions: DataFrame, alerts: DataFrame, timeout_seconds: int) -> DataFrame:
    """A verdict for each submission that has a qualifying alert: its first one."""
    in_time = (F.col("alerts.created_at") >= F.col("transaction_timestamp")) & (
        F.col("alerts.created_at") < plus_seconds(F.col("transaction_timestamp"), timeout_seconds)
    )
    pairs = submissions.join(alerts.alias("alerts"), (F.col("event_id") == F.col("tid")) & in_time)
    first = F.min(F.struct("alerts.created_at", "alerts.alert_id", "alerts.severity", "alerts.action")).alias("first")
    return pairs.groupBy("event_id", "card_id", "transaction_timestamp").agg(first).select(
        "event_id", "card_id", "transaction_timestamp", F.lit(True).alias("matched"), "first.alert_id", "first.severity",
        "first.action", "first.created_at",
    )


def _timed_out(submissions: DataFrame) -> DataFrame:
    empty = [F.lit(None).cast(kind).alias(name) for name, kind in (
        ("alert_id", "string"), ("severity", "string"), ("action", "string"), ("created_at", "timestamp")
    )]
    return submissions.select("event_id", "card_id", "transaction_timestamp", F.lit(False).alias("matched"), *empty)


def correlate_batch(rows: DataFrame, batch: int, state: str, timeout_seconds: int = VERDICT_TIMEOUT_SECONDS) -> None:
    """Add the submissions and alerts of one micro-batch and write the verdicts that follow."""
    spark = rows.sparkSession
    _write(rows.where("submission IS NOT NULL").select("submission.*").dropDuplicates(["event_id"]), state, "submissions", batch)
    _write(rows.where("alert IS NOT NULL").select("alert.*"), state, "alerts", batch)
    submissions, alerts = (_written_by(spark, state, name, batch) for name in ("submissions", "alerts"))
    reach = timeout_seconds // 86_400 + 1
    # A transaction that is delivered again, with the time it had, is no new submission.
    earlier = _table(spark, state, "submissions", batch, _days(submissions, "submissions"))
    fresh = submissions.join(earlier, "event_id", "left_anti")
    answers = _table(spark, state, "alerts", batch + 1, _days(submissions, "submissions", 0, reach)).drop("batch")
    asked = _days(alerts, "alerts", -reach, 0)
    matched = _table(spark, state, "verdicts", batch, asked).where("matched")
    unmatched = _table(spark, state, "submissions", batch, asked).drop("batch").join(matched, "event_id", "left_anti")
    found = _verdicts(fresh, answers, timeout_seconds).union(_verdicts(unmatched, alerts, timeout_seconds))

    # Event time has passed only what both streams have passed.
    nothing = F.lit(None).cast("timestamp")
    times = (
        submissions.select(F.col("transaction_timestamp").alias("submitted"), nothing.alias("alerted"))
        .union(alerts.select(nothing, "created_at")).union(_written_by(spark, state, "clock", batch - 1))
    )
    _write(times.agg(F.max("submitted").alias("submitted"), F.max("alerted").alias("alerted")), state, "clock", batch)
    now = _written_by(spark, state, "clock", batch).first()
    passed = F.lit(min(now)) if None not in now else nothing
    waiting = _written_by(spark, state, "open", batch - 1).union(fresh)
    due = waiting.where(plus_seconds(F.col("transaction_timestamp"), timeout_seconds) <= passed)
    _write(found.union(_timed_out(due.join(found.select("event_id"), "event_id", "left_anti"))), state, "verdicts", batch)
    given = _written_by(spark, state, "verdicts", batch)
    _write(waiting.join(given, "event_id", "left_anti"), state, "open", batch)


def start_correlate_alerts(
    spark: SparkSession,
    txn_source: str,
    alert_source: str,
    state: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "10 seconds",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Correlate a stream of stored transactions with a stream of stored alerts.

    `state` is a folder on shared storage for the tables of this stream; read
    the verdicts with `current_verdicts`.
    """

    def reader(schema):
        r = spark.readStream.schema(schema)
        return r.option("maxFilesPerTrigger", str(max_files_per_trigger)) if max_files_per_trigger else r

    for name, schema in TABLES.items():
        first = spark.createDataFrame([], f"{schema}, day date" if name in DAY_OF else schema).write.mode("ignore")
        (first.partitionBy("day") if name in DAY_OF else first).parquet(f"{state}/{name}/batch=-1")
    submission = F.struct("event_id", "card_id", "transaction_timestamp")
    alert = F.struct(F.col("transaction_event_id").alias("tid"), "alert_id", "severity", "action", "created_at")
    rows = stored_submissions(reader(TXN_STORE).parquet(txn_source)).select(submission.alias("submission")).unionByName(
        reader(ALERT_STORE).parquet(alert_source).select(alert.alias("alert")), allowMissingColumns=True
    )
    w = rows.writeStream.foreachBatch(lambda df, batch: correlate_batch(df, batch, state)).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)).start()


def close_open_submissions(spark: SparkSession, state: str) -> None:
    """At the end of a bounded input: report the submissions without a verdict as timed out."""
    last = _table(spark, state, "clock", END).agg(F.max("batch")).first()[0]
    if last is not None:
        _write(_timed_out(_written_by(spark, state, "open", last)), state, "verdicts", END)


def current_verdicts(spark: SparkSession, state: str) -> DataFrame:
    """One row per reported submission; a match replaces a timeout."""
    rows = _table(spark, state, "verdicts", END + 1)
    row = F.struct(*[c for c in rows.columns if c != "batch"])
    return rows.groupBy("event_id").agg(F.max(F.struct("matched", row.alias("row"))).alias("last")).select("last.row.*")
