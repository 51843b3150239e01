"""Whole jobs over stored inputs: backfills, ingestion, publishing, alerts.

Each job is one Spark plan from the scans to its sinks. Outputs are
written with overwrite semantics, so a rerun replaces its result instead
of appending duplicates, and published tables are partitioned by event
date so later reads prune by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logward.functions.times import utc_day
from logward.functions.access_log import event_time as event_time_of
from logward.functions.json import json_string_literal, row_json
from logward.operators import alerts
from logward.operators.enrich import threat_features
from logward.operators.geo import geo_lookup
from logward.operators.parse import parse_lines, rejected_lines
from logward.operators.preprocess import keep_first, preprocess, with_normalized_url
from logward.operators.preprocess import fill_missing, with_response_category
from logward.operators.scoring import score
from logward.plans import base
from logward.plans.stages import published
from logward.schemas import PUBLISHED_COLUMNS, REQUEST_KEY
from logward.session import new_work_path, standing_path
from logward.sources.records import parse_records, rejected_records
from logward.sources.tables import read_table, stored


def write_published(df: DataFrame, path: str) -> None:
    """Write published rows partitioned by event date (``event_day``).

    Rows are rebalanced on the day first: without it every task writes one
    file per day it holds (tasks times days files). Adaptive execution
    splits a large day into advisory-sized tasks and merges small ones, so
    each day gets a few right-sized files and a hot day still spreads out.
    """
    (df.withColumn("event_day", utc_day("event_time"))
     .hint("rebalance", "event_day")
     .write.mode("overwrite").partitionBy("event_day").parquet(path))


def read_published(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


def run_score_log_backfill(spark: SparkSession, tables_dir: str, out_path: str,
                           quarantine_path: str) -> None:
    """Score every stored message; write published rows and rejects."""
    from logward.operators.parse import rejected_messages
    write_published(published(spark, tables_dir), out_path)
    (rejected_messages(base.raw_messages(spark, tables_dir))
     .select("partition", "offset", "reason")
     .write.mode("overwrite").parquet(quarantine_path))


BACKFILL_COLUMNS = ["partition", "offset", "batch_id", *PUBLISHED_COLUMNS, "event_time"]


def score_log_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published request rows of every stored message, as written to the
    day-partitioned output table (read back). A rerun replaces the table."""
    out = standing_path(spark, "published", tables_dir)
    run_score_log_backfill(spark, tables_dir, out, standing_path(spark, "quarantine", tables_dir))
    return read_published(spark, out, BACKFILL_COLUMNS)


# Archive lines may start with a byte-order mark and end with a carriage return.
BOM = "\ufeff"


def archive_lines(lines: DataFrame) -> DataFrame:
    """Archive rows with the byte-order mark and trailing CR removed."""
    text = F.col("line")
    no_bom = F.when(F.startswith(text, F.lit(BOM)), F.substr(text, F.lit(2))).otherwise(text)
    clean = F.regexp_replace(no_bom, "\r\\z", "")
    return lines.select("file_name", "line_no", clean.alias("line"))


ARCHIVE_COLUMNS = ["file_name", "line_no", *PUBLISHED_COLUMNS, "event_time"]


def scored_rows(requests: DataFrame, spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned requests with threat flags, place, label, score and event time."""
    enriched = geo_lookup(threat_features(requests), base.ranges(spark, tables_dir))
    return (score(enriched, base.score_table(spark, tables_dir))
            .withColumn("event_time", event_time_of(F.col("timestamp"))))


def archive_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct requests of the rotated log files, cleaned."""
    lines = archive_lines(read_table(spark, tables_dir, "log_archive"))
    return preprocess(parse_lines(lines, "line"), order=("file_name", "line_no"))


def archive_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scored_rows(archive_requests(spark, tables_dir), spark, tables_dir).select(*ARCHIVE_COLUMNS)


def backfill_log_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rotated log files to published rows; unparsable lines quarantined."""
    out = new_work_path(spark, "archive-published")
    write_published(archive_rows(spark, tables_dir), out)
    lines = archive_lines(read_table(spark, tables_dir, "log_archive"))
    (rejected_lines(lines, "line").dropDuplicates(["file_name", "line_no"])
     .write.mode("overwrite").parquet(new_work_path(spark, "archive-quarantine")))
    return read_published(spark, out, ARCHIVE_COLUMNS)


RECORD_COLUMNS = ["record_id", "received_at", *PUBLISHED_COLUMNS, "event_time"]


def record_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Structured records: schema, de-duplication, defaults, status category."""
    records = parse_records(read_table(spark, tables_dir, "request_records"))
    cleaned = keep_first(with_normalized_url(records), REQUEST_KEY,
                         ["received_at", "record_id"])
    return with_response_category(fill_missing(cleaned))


def record_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scored_rows(record_requests(spark, tables_dir), spark, tables_dir).select(*RECORD_COLUMNS)


def ingest_request_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON request records to published rows; non-objects quarantined."""
    out = new_work_path(spark, "records-published")
    write_published(record_rows(spark, tables_dir), out)
    (rejected_records(read_table(spark, tables_dir, "request_records"))
     .write.mode("overwrite").parquet(new_work_path(spark, "records-quarantine")))
    return read_published(spark, out, RECORD_COLUMNS)


def processed_messages(rows: DataFrame) -> DataFrame:
    """Published rows as keyless topic messages: JSON of the 13 fields."""
    return rows.select(F.lit(None).cast("binary").alias("key"),
                       row_json(PUBLISHED_COLUMNS).alias("value"))


def run_topic_publisher(spark: SparkSession, published_path: str, checkpoint: str,
                        target: dict[str, str], sink: str = "kafka") -> None:
    """Send the published rows that no earlier run with this checkpoint has sent.

    The published table is read as a stream, so a run after a failure goes
    on behind the last finished batch. ``target`` holds the sink's options:
    brokers and topic for Kafka, or a path for a file format.
    """
    rows = (spark.readStream.schema(spark.read.parquet(published_path).schema)
            .parquet(published_path))
    (processed_messages(rows).writeStream.format(sink).options(**target)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True)
     .start().awaitTermination())


def publish_processed_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every scored request as a message; the topic is a folder here."""
    out, topic = new_work_path(spark, "published"), new_work_path(spark, "processed-topic")
    write_published(published(spark, tables_dir), out)
    run_topic_publisher(spark, out, f"{topic}-checkpoint", {"path": topic}, "parquet")
    return spark.read.parquet(topic)


def raw_topic_messages(lines: DataFrame) -> DataFrame:
    """Archive lines in the producer's wire format: a JSON string literal."""
    distinct = lines.dropDuplicates(["file_name", "line_no"])
    return distinct.select("file_name", "line_no",
                           F.encode(json_string_literal(F.col("line")), "UTF-8").alias("value"))


def send_raw_lines(lines: DataFrame, target: dict[str, str], sink: str = "kafka") -> None:
    """Send archive lines to the raw topic, keyless, in file and line order.

    Each task sends a range of consecutive lines in their order.
    """
    ordered = raw_topic_messages(lines).orderBy("file_name", "line_no")
    columns = ["value"] if sink == "kafka" else ordered.columns
    ordered.select(*columns).write.format(sink).options(**target).save()


def replay_raw_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the archived lines as messages; the topic is a folder here."""
    topic = new_work_path(spark, "raw-topic")
    send_raw_lines(read_table(spark, tables_dir, "log_archive"), {"path": topic}, "parquet")
    return spark.read.parquet(topic)


def batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.batch_counts(published(spark, tables_dir))


def alert_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.alert_gate(published(spark, tables_dir))


def deliver_batch_alerts(spark: SparkSession, tables_dir: str,
                         transport: alerts.Transport | None = None,
                         deliveries_path: str | None = None) -> DataFrame:
    """One alert payload per alerting batch (whole batch, ordered rows).

    The payloads are written to an outbox first. With a ``transport``, such
    as ``alerts.http_transport(url)``, each is then posted once, and the
    outcomes, failures included, are written to ``deliveries_path``.
    """
    outbox = stored(alerts.alert_payloads(published(spark, tables_dir)), "alert-outbox")
    if transport is not None:
        (alerts.deliver_payloads(outbox, transport)
         .write.parquet(deliveries_path or new_work_path(spark, "alert-deliveries")))
    return outbox.select("batch_id", "row_count", "anomaly_count", "payload")
