"""Shared derivations over a folder of stored tables.

Every job starts from the same chain: raw messages are parsed, cleaned,
flagged, geolocated and scored. These helpers build that chain lazily, so
each report is one Spark plan from the Parquet scans to its result and
Catalyst prunes whatever columns the report does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logward.functions.access_log import event_time as event_time_of
from logward.operators.enrich import threat_features
from logward.operators.geo import geo_lookup, geo_ranges
from logward.operators.parse import parse_messages
from logward.operators.preprocess import preprocess
from logward.operators.scoring import score
from logward.sources.tables import read_table


def raw_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_messages")


def ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo_ranges(read_table(spark, tables_dir, "geo_networks"))


def score_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "score_table")


def parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed messages with their position columns."""
    return parse_messages(raw_messages(spark, tables_dir))


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct requests after the cleaning stage."""
    return preprocess(parsed(spark, tables_dir))


def flagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct requests with the four threat flags."""
    return threat_features(requests(spark, tables_dir))


def enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct requests with flags and geo label."""
    return geo_lookup(flagged(spark, tables_dir), ranges(spark, tables_dir))


def scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct requests with flags, geo label, label and score."""
    return score(enriched(spark, tables_dir), score_table(spark, tables_dir))


def scored_unplaced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``scored`` but without the geo label, for reports that do not show it."""
    return score(flagged(spark, tables_dir), score_table(spark, tables_dir))


def with_event_time(df: DataFrame) -> DataFrame:
    return df.withColumn("event_time", event_time_of(F.col("timestamp")))
