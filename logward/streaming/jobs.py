"""Structured Streaming jobs over the raw-log topic.

The same operators as the table jobs run on a streaming DataFrame of topic
messages (``partition, offset, msg_time, batch_id, value``): from Kafka in
production (``sources.kafka.read_topic``) or from any other streaming
source with that layout.

- ``published_stream``: parse, normalise, de-duplicate across
  micro-batches (state in the checkpoint, no watermark, as the job
  always accepted late repeats), enrich and score.
- ``run_publisher``: one checkpointed query that fans each micro-batch
  out to its sinks (published table, alert outbox and delivery,
  processed topic, and the rejects that ``with_rejects`` adds); every sink write is keyed by the micro-batch id, so
  a batch replayed after a failure replaces its own output.
- ``run_monitor``: a stateless query that quarantines unparsable
  messages and records per-batch message counts.
- ``stream_dedup`` / ``bounded_dedup``: the de-duplication alone,
  unbounded or bounded by an event-time watermark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logward.functions.access_log import event_time
from logward.functions.access_log import matches_line, unwrap_envelope
from logward.operators.enrich import threat_features
from logward.operators.geo import geo_lookup
from logward.operators.parse import parse_messages, rejected_messages
from logward.operators.preprocess import (fill_missing, with_normalized_url,
                                          with_response_category)
from logward.operators.scoring import score
from logward.schemas import PUBLISHED_COLUMNS, REQUEST_KEY
from logward.sources.messages import decode_messages

BatchSink = Callable[[DataFrame, int], None]

PUBLISHED_STREAM_COLUMNS = ["partition", "offset", "batch_id", *PUBLISHED_COLUMNS,
                            "event_time"]


def parsed_stream(messages: DataFrame) -> DataFrame:
    """Parsed messages with normalised URL and event time."""
    return (with_normalized_url(parse_messages(messages))
            .withColumn("event_time", event_time(F.col("timestamp"))))


def earliest_copies(requests: DataFrame) -> DataFrame:
    """Of the copies of a request that one trigger reads, only the first by batch and position.

    De-duplication against the state keeps any row of a trigger. This makes
    its choice the same however the messages are spread over tasks, and
    leaves one row per request to compare with the state.
    """
    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if held:
            table = pa.Table.from_batches(held).sort_by(
                [(name, "ascending") for name in ("batch_id", "partition", "offset")])
            numbered = table.select(REQUEST_KEY).append_column("place", pa.array(range(len(table))))
            places = numbered.group_by(REQUEST_KEY).aggregate([("place", "min")])["place_min"]
            yield from table.take(places).to_batches()
    return requests.repartition(*REQUEST_KEY).mapInArrow(first, requests.schema)


def new_requests(messages: DataFrame) -> DataFrame:
    """Each parsed request once, from the first micro-batch that holds it.

    No watermark: every request ever seen stays in the state store, so a
    repeat is suppressed however late it arrives. Whole rows are shuffled
    twice, so what can be told from the others is added afterwards.
    """
    requests = with_normalized_url(parse_messages(messages)).drop("msg_time")
    return (earliest_copies(requests).dropDuplicates(REQUEST_KEY)
            .withColumn("event_time", event_time(F.col("timestamp"))))


def stream_dedup(messages: DataFrame) -> DataFrame:
    """The keys of ``new_requests`` with their position."""
    return new_requests(messages).select(*REQUEST_KEY, "partition", "offset", "batch_id")


def bounded_dedup(messages: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """De-duplication with state bounded by an event-time watermark.

    Requests are distinct on the request key plus ``event_time``; state
    older than the watermark is dropped, and so are rows arriving later
    than it. Rows without an event time cannot be placed against the
    watermark; ``bounded_dedup_rejects`` returns them.
    """
    timed = parsed_stream(messages).where(F.col("event_time").isNotNull())
    # Spark drops rows at the watermark itself; a millisecond more keeps them.
    return (timed.withWatermark("event_time", f"{delay} 1 millisecond")
            .dropDuplicates([*REQUEST_KEY, "event_time"])
            .select(*REQUEST_KEY, "event_time", "partition", "offset"))


def bounded_dedup_rejects(messages: DataFrame) -> DataFrame:
    return parsed_stream(messages).where(F.col("event_time").isNull())


def published_stream(messages: DataFrame, ranges: DataFrame,
                     score_table: DataFrame) -> DataFrame:
    """The scoring job as a stream: one published row per distinct request.

    ``ranges`` (from ``geo_ranges``) and ``score_table`` are static
    tables joined to every micro-batch.
    """
    prepared = with_response_category(fill_missing(new_requests(messages)))
    enriched = geo_lookup(threat_features(prepared), ranges)
    return score(enriched, score_table).select(*PUBLISHED_STREAM_COLUMNS)


def with_rejects(published: DataFrame, messages: DataFrame) -> DataFrame:
    """``published`` and, with a ``reason``, the messages that do not parse.

    Both then go through one query: one checkpoint decides what was read.
    """
    rejects = rejected_messages(messages).select("partition", "offset", "batch_id", "reason")
    return published.withColumn("reason", F.lit(None).cast("string")).unionByName(rejects, allowMissingColumns=True)


def _numbered(batch: DataFrame, epoch_id: int) -> DataFrame:
    """Messages from a live topic carry no batch number: use the epoch."""
    return batch.withColumn("batch_id", F.coalesce("batch_id", F.lit(epoch_id).cast("bigint")))


def run_publisher(published: DataFrame, checkpoint: str, sinks: Sequence[BatchSink],
                  trigger: dict | None = None, name: str | None = None,
                  rejects: BatchSink | None = None) -> StreamingQuery:
    """Start one checkpointed query that hands every micro-batch to ``sinks``.

    The batch is persisted once so that the sinks share one computation.
    With ``rejects``, the stream comes from ``with_rejects``: its rows with a
    reason go to that sink alone.
    """
    def fan_out(batch: DataFrame, epoch_id: int) -> None:
        batch = _numbered(batch, epoch_id).persist()
        rows = batch.where("reason IS NULL").drop("reason") if rejects else batch
        try:
            for sink in sinks:
                sink(rows, epoch_id)
            if rejects:
                rejects(batch.where("reason IS NOT NULL").select("partition", "offset", "batch_id", "reason"), epoch_id)
        finally:
            batch.unpersist()
    writer = (published.writeStream.foreachBatch(fan_out)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def monitor_rows(messages: DataFrame) -> DataFrame:
    """Per message: position, batch, whether it parses, and the reject reason."""
    decoded = decode_messages(messages)
    text = unwrap_envelope(F.col("log_entry"))
    parses = F.col("valid") & matches_line(text)
    return decoded.select(
        "partition", "offset", "batch_id", parses.alias("parsed"),
        F.when(F.col("log_entry").isNull(), F.lit("null_value"))
         .when(~F.col("valid"), F.lit("invalid_utf8"))
         .otherwise(F.lit("no_match")).alias("reason"))


def run_monitor(messages: DataFrame, checkpoint: str, quarantine_path: str,
                counts_path: str, trigger: dict | None = None) -> StreamingQuery:
    """Quarantine unparsable messages and record per-batch counts.

    Stateless: each micro-batch is written under its own id, so a replayed
    batch overwrites its earlier attempt.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch = _numbered(batch, epoch_id).persist()
        try:
            (batch.where(~F.col("parsed"))
             .select("partition", "offset", "batch_id", "reason")
             .write.mode("overwrite").parquet(f"{quarantine_path}/epoch={epoch_id}"))
            (batch.groupBy("batch_id")
             .agg(F.count(F.lit(1)).alias("messages"),
                  F.count_if("parsed").alias("parsed"))
             .write.mode("overwrite").parquet(f"{counts_path}/epoch={epoch_id}"))
        finally:
            batch.unpersist()
    writer = (monitor_rows(messages).writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def run_append(stream: DataFrame, path: str, checkpoint: str,
               trigger: dict | None = None) -> StreamingQuery:
    """Append a stream to a Parquet folder (exactly once via the file sink log)."""
    writer = (stream.writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_stage_tap(stream: DataFrame, checkpoint: str, num_rows: int = 20,
                    trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Print the first ``num_rows`` new rows of a stage on each trigger.

    A debugging view of any stage (raw messages, parsed requests, enriched
    rows); the console sink prints on the driver, so only a bounded number
    of rows per micro-batch is shown while the stage itself runs in full.
    """
    writer = (stream.writeStream.format("console").outputMode("append")
              .option("truncate", "false").option("numRows", str(num_rows))
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
