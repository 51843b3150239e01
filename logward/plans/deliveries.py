"""Audit of alert delivery, and the letters that must be posted again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logward.operators import alerts
from logward.plans.stages import published
from logward.session import standing_path
from logward.sources.tables import read_table, stored


def delivery_outcomes(counts: DataFrame, posts: DataFrame) -> DataFrame:
    """What became of each batch that is due an alert or has a post.

    ``counts`` are batch counts with ``alerting``, ``posts`` the attempts
    with the endpoint's answer. Only an answer from 200 to 299 accepts an
    alert. A batch without an anomaly is ``not_due`` whatever was posted;
    one that is due is ``delivered`` or, also when never posted, a
    ``dead_letter``.
    """
    accepted = F.coalesce(F.col("status_code").between(200, 299), F.lit(False))
    posted = posts.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(accepted).alias("accepted"),
        F.min(F.when(accepted, F.col("posted_at"))).alias("delivered_at"))
    outcome = (F.when(F.col("alerting").isNull(), "not_due").when(F.col("accepted") > 0, "delivered")
               .otherwise("dead_letter"))
    return (counts.where("alerting").select("batch_id", "alerting").join(posted, "batch_id", "full")
            .select("batch_id", outcome.alias("outcome"), F.coalesce("posts", F.lit(0)).alias("posts"),
                    F.coalesce("accepted", F.lit(0)).alias("accepted"), "delivered_at"))


def alert_delivery_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outcome of every batch's alert, with the payload of those to be posted again.

    Dead letters are written to a table that ``repost`` reads; a rerun
    replaces it. Payloads are built for them alone.
    """
    rows = stored(published(spark, tables_dir), "published-rows")
    outcomes = stored(delivery_outcomes(alerts.batch_counts(rows), read_table(spark, tables_dir, "alert_posts")),
                      "delivery-outcomes")
    dead = outcomes.where("outcome = 'dead_letter'")
    letters = standing_path(spark, "dead-letters", tables_dir)
    alerts.alert_payloads(rows.join(dead, "batch_id", "left_semi")).write.mode("overwrite").parquet(letters)
    payloads = spark.read.parquet(letters).select("batch_id", "payload")
    return outcomes.join(payloads, "batch_id", "left").select(
        "batch_id", "outcome", "posts", "accepted", "delivered_at", "payload")


def repost(spark: SparkSession, letters_path: str, transport: alerts.Transport) -> DataFrame:
    """Post the dead letters again; one row per letter with the endpoint's answer."""
    return alerts.deliver_payloads(spark.read.parquet(letters_path), transport)
