"""Analyst verdicts: the current verdict per message, and how the shipped
classifier and the daily anomaly rate compare with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logward.functions.times import utc_day
from logward.functions.access_log import event_time as event_time_of
from logward.operators.enrich import threat_features
from logward.operators.parse import parse_messages
from logward.operators.preprocess import with_normalized_url
from logward.operators.scoring import class_probabilities, label_and_score
from logward.plans import base
from logward.schemas import FLAG_COLUMNS
from logward.sources.tables import read_table, stored


def current_verdicts(labels: DataFrame) -> DataFrame:
    """One verdict per message: the latest ``labelled_at``, ties by the
    larger ``label_id``; ``changed`` when any verdict disagrees with it."""
    latest = F.max(F.struct("labelled_at", "label_id", "label", "analyst"))
    return (labels.groupBy("partition", "offset")
            .agg(latest.alias("_cur"), F.count(F.lit(1)).alias("verdicts"),
                 F.min("label").alias("_lo"), F.max("label").alias("_hi"))
            .select("partition", "offset", F.col("_cur.label").alias("label"),
                    F.col("_cur.labelled_at").alias("labelled_at"),
                    F.col("_cur.analyst").alias("analyst"), "verdicts",
                    (F.col("_lo") != F.col("_hi")).alias("changed")))


def latest_analyst_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_verdicts(read_table(spark, tables_dir, "analyst_labels"))


def judged_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct parsed messages with a current verdict, flagged on their
    normalised URL (no request de-duplication).

    Only the judged messages are parsed: the verdicts, few beside the
    topic, are written first, so that Spark can broadcast them to the scan.
    """
    position = ["partition", "offset"]
    verdicts = stored(latest_analyst_labels(spark, tables_dir).select(
        *position, F.col("label").alias("verdict")), "verdicts")
    judged = base.raw_messages(spark, tables_dir).join(verdicts, position, "left_semi")
    parsed = parse_messages(judged.dropDuplicates(position))
    return threat_features(with_normalized_url(parsed.join(verdicts, position)))


def evaluate_score_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts and accuracy, precision, recall of the score table."""
    judged = judged_messages(spark, tables_dir)
    scored = label_and_score(class_probabilities(judged, base.score_table(spark, tables_dir)))
    pred, truth = F.col("anomaly_label"), F.col("verdict")
    counts = scored.where(pred.isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((pred == 1) & (truth == 1)).alias("tp"),
        F.count_if((pred == 1) & (truth != 1)).alias("fp"),
        F.count_if((pred != 1) & (truth != 1)).alias("tn"),
        F.count_if((pred != 1) & (truth == 1)).alias("fn"))

    def ratio(num, den):
        return F.when(den != 0, num / den)
    return counts.select(
        "n", "tp", "fp", "tn", "fn",
        ratio(F.col("tp") + F.col("tn"), F.col("n")).alias("accuracy"),
        ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"))


def daily_anomaly_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily requests, anomalies and rate, with analysts' current verdicts."""
    from logward.plans.stages import published
    rows = published(spark, tables_dir).where(F.col("event_time").isNotNull())
    verdicts = latest_analyst_labels(spark, tables_dir).select(
        "partition", "offset", F.col("label").alias("verdict"))
    joined = rows.join(verdicts, ["partition", "offset"], "left")
    return (joined.groupBy(utc_day("event_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(F.coalesce(F.col("anomaly_label") == 1, F.lit(False)))
                  .alias("anomalies"),
                 F.count_if(F.col("verdict").isNotNull()).alias("judged"),
                 F.count_if(F.coalesce(F.col("verdict") == 1, F.lit(False))).alias("confirmed"))
            .withColumn("anomaly_rate", F.col("anomalies") / F.col("requests"))
            .select("day", "requests", "anomalies", "anomaly_rate", "judged", "confirmed"))


#: Verdicts that the classifier should have for each method and flag combination.
WANTED_VERDICTS = 30


def analyst_review_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unjudged requests to label next, so that every input the classifier can
    tell apart gets ``WANTED_VERDICTS`` verdicts.

    Each combination of method and threat flags asks for as many distinct
    method and URL pairs as it lacks verdicts: the most requested first,
    ties by URL. The first message of a pair is the one to judge. Pairs
    with a verdict on any message are left out.
    """
    alike = ["http_method", *FLAG_COLUMNS]
    judged = stored(judged_messages(spark, tables_dir).groupBy(*alike, "url").agg(F.count(F.lit(1)).alias("n")),
                    "judged-urls")
    held = judged.groupBy(*alike).agg(F.sum("n").alias("held"))
    first = F.min(F.struct("msg_time", "partition", "offset"))
    pairs = (base.requests(spark, tables_dir).groupBy("http_method", "url")
             .agg(F.count(F.lit(1)).alias("requests"), F.countDistinct("client_ip").alias("clients"),
                  first.alias("first"))
             .join(judged.select("http_method", "url"), ["http_method", "url"], "left_anti"))
    # Spark keeps the best rows of each task before the shuffle, as the bound is a constant.
    best = Window.partitionBy(*alike).orderBy(F.desc("requests"), "url")
    return (threat_features(pairs).withColumn("place", F.row_number().over(best))
            .where(F.col("place") <= WANTED_VERDICTS).join(held, alike, "left")
            .where(F.col("place") <= WANTED_VERDICTS - F.coalesce("held", F.lit(0)))
            .select(*alike, "place", "url", "requests", "clients", "first.partition", "first.offset"))


def with_event_time(df: DataFrame) -> DataFrame:
    return df.withColumn("event_time", event_time_of(F.col("timestamp")))


# Reference SQL (DuckDB) for ``latest_analyst_labels``.
LATEST_ANALYST_LABELS_SQL = """
SELECT "partition", "offset", cur.label AS label, cur.labelled_at AS labelled_at,
       cur.analyst AS analyst, verdicts, changed FROM (
  SELECT "partition", "offset",
         arg_max({'label': label, 'labelled_at': labelled_at, 'analyst': analyst},
                 (labelled_at, label_id)) AS cur,
         count(*) AS verdicts, min(label) <> max(label) AS changed
  FROM analyst_labels GROUP BY "partition", "offset")"""
