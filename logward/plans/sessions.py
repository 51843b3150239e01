"""Per-client ordered analytics: request numbering, gaps and sessions.

A plain window partitioned by client puts all of a client's rows into one
task, and one scanner address can send a third of all traffic. Instead,
each client's timeline is split into time slices (an hour by default).
Row windows run per (client, slice), so a hot client spreads over many
tasks; what crosses a slice boundary (rows before it, the last time seen
before it, the last session start before it) comes from a small table of
per-slice summaries with one row per client and slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logward.plans import base
from logward.schemas import FLAG_COLUMNS
from logward.sources.tables import stored

ORDER = ["event_time", "partition", "offset"]


def _slice(time_col: Column, slice_unit: str) -> Column:
    return F.date_trunc(slice_unit, time_col)


def ordered_within_client(df: DataFrame, client: str = "client_ip",
                          slice_unit: str = "hour") -> DataFrame:
    """Add ``seq`` (1-based position in the client's time order, ties by
    partition and offset) and ``prev_time`` (the previous row's time)."""
    sliced = df.withColumn("_slice", _slice(F.col("event_time"), slice_unit))
    per_slice = (sliced.groupBy(client, "_slice")
                 .agg(F.count(F.lit(1)).alias("_n"), F.max("event_time").alias("_last")))
    w_slices = Window.partitionBy(client).orderBy("_slice")
    carry = per_slice.select(
        client, "_slice",
        F.coalesce(F.sum("_n").over(w_slices.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"),
        F.lag("_last").over(w_slices).alias("_carry_time"))
    w_rows = Window.partitionBy(client, "_slice").orderBy(*ORDER)
    return (sliced.join(carry, [client, "_slice"])
            .withColumn("seq", F.col("_before") + F.row_number().over(w_rows))
            .withColumn("prev_time", F.coalesce(F.lag("event_time").over(w_rows),
                                                F.col("_carry_time")))
            .drop("_before", "_carry_time"))


def client_request_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's requests numbered in time order, with the gap in
    whole seconds since the previous one (null for the first)."""
    df = base.with_event_time(base.requests(spark, tables_dir)).where(
        F.col("event_time").isNotNull())
    ordered = ordered_within_client(stored(
        df.select("client_ip", "timestamp", "http_method", "url", *ORDER), "timed-requests"))
    seconds = F.floor((F.unix_micros("event_time") - F.unix_micros("prev_time")) / 1_000_000)
    return ordered.select("client_ip", "timestamp", "http_method", "url", "event_time",
                          F.col("seq").cast("bigint").alias("seq"),
                          F.when(F.col("prev_time").isNotNull(), seconds)
                           .cast("bigint").alias("gap_seconds"))


def sessionize(df: DataFrame, gap_minutes: int = 30, client: str = "client_ip",
               slice_unit: str = "hour") -> DataFrame:
    """Add ``session_start``: the time of the first request of the row's
    session. A session ends when the next request comes more than
    ``gap_minutes`` after the previous one."""
    ordered = ordered_within_client(df, client, slice_unit)
    gap = F.unix_micros("event_time") - F.unix_micros("prev_time")
    starts = ordered.withColumn(
        "_start", F.when(F.col("prev_time").isNull() | (gap > gap_minutes * 60_000_000),
                         F.col("event_time")))
    per_slice = starts.groupBy(client, "_slice").agg(F.max("_start").alias("_last_start"))
    w_slices = Window.partitionBy(client).orderBy("_slice")
    carry = per_slice.select(
        client, "_slice",
        F.max("_last_start").over(w_slices.rowsBetween(Window.unboundedPreceding, -1))
         .alias("_carry_start"))
    w_rows = (Window.partitionBy(client, "_slice").orderBy(*ORDER)
              .rowsBetween(Window.unboundedPreceding, 0))
    return (starts.join(carry, [client, "_slice"])
            .withColumn("session_start", F.coalesce(F.max("_start").over(w_rows),
                                                    F.col("_carry_start")))
            .drop("_start", "_carry_start", "_slice"))


def client_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """One row per client session: bounds, requests, URLs, flags, anomalies."""
    df = base.with_event_time(base.scored_unplaced(spark, tables_dir)).where(
        F.col("event_time").isNotNull())
    flagged = F.greatest(*[F.col(c) for c in FLAG_COLUMNS]) == 1
    with_sessions = sessionize(stored(
        df.select("client_ip", "url", "anomaly_label", *FLAG_COLUMNS, *ORDER), "scored-requests"), gap_minutes)
    return (with_sessions.groupBy("client_ip", "session_start")
            .agg(F.max("event_time").alias("session_end"),
                 F.count(F.lit(1)).alias("requests"),
                 F.count_distinct("url").alias("urls"),
                 F.count_if(F.coalesce(flagged, F.lit(False))).alias("flagged"),
                 F.count_if(F.coalesce(F.col("anomaly_label") == 1, F.lit(False)))
                  .alias("anomalies"))
            .select("client_ip", "session_start", "session_end", "requests", "urls",
                    "flagged", "anomalies"))


def _request_gaps_sql() -> str:
    from logward.plans.stages import TIMED_REQUESTS_CTE
    return TIMED_REQUESTS_CTE + """
SELECT client_ip, "timestamp", http_method, url, event_time,
       row_number() OVER w AS seq,
       CAST(floor((epoch_us(event_time) - epoch_us(lag(event_time) OVER w)) / 1000000)
            AS BIGINT) AS gap_seconds
FROM timed WHERE event_time IS NOT NULL
WINDOW w AS (PARTITION BY client_ip ORDER BY event_time, "partition", "offset")"""


# Reference SQL (DuckDB): each client's requests in time order with the gap
# in whole seconds since the previous one.
CLIENT_REQUEST_GAPS_SQL = _request_gaps_sql()
