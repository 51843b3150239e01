"""A standing table of per-client daily statistics, upserted day by day.

The table is Parquet partitioned by ``day``. When new rows arrive, the days
they touch are computed anew from all published rows and exactly those day
partitions are replaced. So a late row updates its client and no other
client of that day is lost, other days are untouched, and merging the same
rows again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logward.functions.times import utc_day
from logward.operators.enrich import threat_features
from logward.plans import base
from logward.schemas import FLAG_COLUMNS
from logward.session import new_work_path


def client_daily_stats(rows: DataFrame) -> DataFrame:
    """Per (client, UTC day): requests, flagged, anomalies, first and last seen.

    Rows that come with their threat flags keep them; else the URL gives them.
    """
    needed = ["client_ip", "anomaly_label", "event_time"]
    flagged = (rows.select(*needed, *FLAG_COLUMNS) if set(FLAG_COLUMNS) <= set(rows.columns)
               else threat_features(rows.select(*needed, "url")))
    any_flag = F.greatest(*[F.col(c) for c in FLAG_COLUMNS]) == 1
    return (flagged.where(F.col("event_time").isNotNull())
            .groupBy("client_ip", utc_day("event_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(F.coalesce(any_flag, F.lit(False))).alias("flagged"),
                 F.count_if(F.coalesce(F.col("anomaly_label") == 1, F.lit(False)))
                  .alias("anomalies"),
                 F.min("event_time").alias("first_seen"),
                 F.max("event_time").alias("last_seen")))


def merge_days(arrived: DataFrame, published: DataFrame, table_path: str) -> None:
    """Bring the days of the ``arrived`` rows up to date from all ``published`` rows."""
    days = arrived.select(utc_day("event_time").alias("day")).where("day IS NOT NULL").distinct()
    # There are few days: the published rows stay where they are read.
    whole = published.withColumn("day", utc_day("event_time")).join(F.broadcast(days), "day", "left_semi")
    # Rebalanced on the day so each day partition gets a few right-sized
    # files rather than one per task.
    (client_daily_stats(whole)
     .hint("rebalance", "day")
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("day")
     .parquet(table_path))


def read_stats(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(
        "client_ip", "day", "requests", "flagged", "anomalies", "first_seen", "last_seen")


def merge_client_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the standing table from the backfill, as if the later half of the topic came in late."""
    scored = new_work_path(spark, "scored")
    (base.with_event_time(base.scored(spark, tables_dir))
     .select("batch_id", "client_ip", *FLAG_COLUMNS, "anomaly_label", "event_time").write.parquet(scored))
    rows = spark.read.parquet(scored)
    path = new_work_path(spark, "client-daily-stats")
    middle = rows.agg(F.max("batch_id")).first()[0] or 0
    early = rows.where(F.col("batch_id") <= middle // 2)
    merge_days(early, early, path)
    merge_days(rows.where(F.col("batch_id") > middle // 2), rows, path)
    return read_stats(spark, path)
