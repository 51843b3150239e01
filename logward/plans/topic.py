"""Health of the captured topic: lost offsets, producer retries, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logward.functions.times import utc_hour
from logward.functions.access_log import event_time as event_time_of
from logward.operators.parse import parse_messages
from logward.plans import base

# Offsets are examined in blocks of this many, so one busy partition is
# spread over many tasks; block boundaries are bridged by a small summary.
OFFSET_BLOCK = 1 << 20


def offset_gaps(messages: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Maximal runs of absent offsets strictly inside each partition's range."""
    present = (messages.select("partition", "offset").distinct()
               .withColumn("_block", F.floor(F.col("offset") / block)))
    w_in = Window.partitionBy("partition", "_block").orderBy("offset")
    inner = (present.withColumn("_next", F.lead("offset").over(w_in))
             .where(F.col("_next") > F.col("offset") + 1)
             .select("partition", (F.col("offset") + 1).alias("first_missing"),
                     (F.col("_next") - 1).alias("last_missing")))
    blocks = present.groupBy("partition", "_block").agg(
        F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
    w_blocks = Window.partitionBy("partition").orderBy("_block")
    across = (blocks.withColumn("_next_lo", F.lead("_lo").over(w_blocks))
              .where(F.col("_next_lo") > F.col("_hi") + 1)
              .select("partition", (F.col("_hi") + 1).alias("first_missing"),
                      (F.col("_next_lo") - 1).alias("last_missing")))
    return (inner.unionByName(across)
            .withColumn("missing_count", F.col("last_missing") - F.col("first_missing") + 1))


def offset_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offset_gaps(base.raw_messages(spark, tables_dir))


def redeliveries(messages: DataFrame) -> DataFrame:
    """Values stored at two or more positions, keyed by a SHA-256 of the bytes.

    Grouping on the digest keeps the shuffle to 32-byte keys however long
    the messages are; identical rows at one position count once.
    """
    positions = (messages.where(F.col("value").isNotNull())
                 .select(F.sha2(F.col("value"), 256).alias("_digest"),
                         "partition", "offset", "msg_time")
                 .dropDuplicates(["_digest", "partition", "offset"]))
    return (positions.groupBy("_digest")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min(F.struct("msg_time", "partition", "offset")).alias("_first"),
                 F.min("msg_time").alias("first_time"),
                 F.max("msg_time").alias("last_time"))
            .where(F.col("copies") >= 2)
            .select(F.col("_first.partition").alias("partition"),
                    F.col("_first.offset").alias("offset"),
                    "copies", "first_time", "last_time"))


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return redeliveries(base.raw_messages(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of broker time: parsed messages, missing times and lateness."""
    parsed = (parse_messages(base.raw_messages(spark, tables_dir))
              .dropDuplicates(["partition", "offset"])
              .withColumn("event_time", event_time_of(F.col("timestamp"))))
    lag = F.unix_micros("msg_time") - F.unix_micros("event_time")
    lag_s = F.floor(lag / 1_000_000)
    return (parsed.groupBy(utc_hour("msg_time").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("event_time").isNull()).alias("no_time"),
                 F.count_if(lag > 60_000_000).alias("late_1m"),
                 F.count_if(lag > 3_600_000_000).alias("late_1h"),
                 F.count_if(lag > 86_400_000_000).alias("late_1d"),
                 F.max(lag_s).cast("bigint").alias("max_lag_seconds")))


# Reference SQL (DuckDB) for the topic health reports.
OFFSET_GAP_REPORT_SQL = """
SELECT "partition", "offset" + 1 AS first_missing, nxt - 1 AS last_missing,
       nxt - "offset" - 1 AS missing_count
FROM (SELECT "partition", "offset",
             lead("offset") OVER (PARTITION BY "partition" ORDER BY "offset") AS nxt
      FROM (SELECT DISTINCT "partition", "offset" FROM raw_messages))
WHERE nxt > "offset" + 1"""

REDELIVERY_REPORT_SQL = """
SELECT first.p AS "partition", first.o AS "offset", copies, first_time, last_time FROM (
  SELECT value, count(*) AS copies,
         arg_min({'p': "partition", 'o': "offset"}, (msg_time, "partition", "offset")) AS first,
         min(msg_time) AS first_time, max(msg_time) AS last_time
  FROM (SELECT DISTINCT value, "partition", "offset", msg_time FROM raw_messages
        WHERE value IS NOT NULL)
  GROUP BY value HAVING count(*) >= 2)"""


def _late_arrival_sql() -> str:
    from logward.plans.stages import PARSED_REQUESTS_CTE
    return PARSED_REQUESTS_CTE + """, timed_messages AS (
  SELECT msg_time,
         CASE WHEN substr("timestamp", 4, 3) IN ('Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun',
                                                 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec')
               AND regexp_matches("timestamp",
                     '^[0-9]{2}/.../[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$')
              THEN try_strptime("timestamp", '%d/%b/%Y:%H:%M:%S %z') AT TIME ZONE 'UTC'
         END AS event_time
  FROM (SELECT DISTINCT "partition", "offset", msg_time, "timestamp" FROM parsed)
), lagged AS (
  SELECT msg_time, event_time, epoch_us(msg_time) - epoch_us(event_time) AS lag
  FROM timed_messages
)
SELECT date_trunc('hour', msg_time) AS hour_start, count(*) AS messages,
       count(*) FILTER (WHERE event_time IS NULL) AS no_time,
       count(*) FILTER (WHERE lag > 60000000) AS late_1m,
       count(*) FILTER (WHERE lag > 3600000000) AS late_1h,
       count(*) FILTER (WHERE lag > 86400000000) AS late_1d,
       CAST(max(floor(lag / 1000000)) AS BIGINT) AS max_lag_seconds
FROM lagged GROUP BY 1"""


# Messages, missing request times and lateness per UTC hour of broker time.
LATE_ARRIVAL_REPORT_SQL = _late_arrival_sql()
