"""Approximate reports that stay cheap over the whole topic.

Distinct counts use mergeable HLL sketches (sparse for small groups, so a
per-client sketch costs little for the many clients with few requests);
percentiles use Spark's bounded-memory quantile summaries; heavy URLs are
counted on 64-bit hashes so the shuffle carries 8-byte keys instead of
URLs that can be several kilobytes long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logward.functions.times import utc_hour
from logward.plans import base

# log2 of the HLL register count: relative standard error about 0.8%.
HLL_LG_K = 14


def _distinct_estimate(col: str) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), HLL_LG_K))


def approx_distinct_clients_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = base.with_event_time(base.requests(spark, tables_dir)).where(
        F.col("event_time").isNotNull())
    return (df.groupBy(utc_hour("event_time").alias("hour_start"))
            .agg(_distinct_estimate("client_ip").alias("clients_estimate"),
                 F.count(F.lit(1)).alias("requests")))


def approx_distinct_urls_per_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (base.requests(spark, tables_dir).groupBy("client_ip")
            .agg(_distinct_estimate("url").alias("urls_estimate"),
                 F.count(F.lit(1)).alias("requests")))


def approx_response_size_percentiles(spark: SparkSession, tables_dir: str,
                                     accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile size per category (rank error
    about 1/``accuracy`` of the group size)."""
    df = base.requests(spark, tables_dir).where(F.col("response_size").isNotNull())
    q = F.percentile_approx("response_size", [0.5, 0.9, 0.99], accuracy)
    return (df.groupBy("response_category")
            .agg(F.count(F.lit(1)).alias("requests"), q.alias("_q"))
            .select("response_category", "requests",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_top_urls(spark: SparkSession, tables_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` most requested URLs with their counts.

    Counting runs on a 64-bit hash of the URL; the winners' text is then
    fetched with a semi-join against the ``top`` hashes (a broadcast of
    ``top`` rows). Two URLs sharing a hash would be counted together,
    which at 64 bits is far inside the allowed error.
    """
    df = base.requests(spark, tables_dir).select(
        "url", F.xxhash64("url").alias("_h"))
    counts = df.groupBy("_h").agg(F.count(F.lit(1)).alias("hits"))
    winners = counts.orderBy(F.desc("hits"), F.asc("_h")).limit(top)
    names = (df.join(F.broadcast(winners.select("_h")), "_h", "left_semi")
             .groupBy("_h").agg(F.min("url").alias("url")))
    return names.join(F.broadcast(winners), "_h").select("url", "hits")
