"""The raw-log topic on Kafka, and writing messages back to a topic.

Needs the Spark Kafka connector on the classpath
(``org.apache.spark:spark-sql-kafka-0-10``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def topic_reader_options(brokers: str, topic: str, starting_offsets: str = "earliest",
                         max_offsets_per_trigger: int | None = None) -> dict:
    """Options to subscribe from a given starting offset; lost offsets
    (retention, compaction) are skipped instead of failing the query."""
    opts = {"kafka.bootstrap.servers": brokers, "subscribe": topic,
            "startingOffsets": starting_offsets, "failOnDataLoss": "false"}
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def read_topic(spark: SparkSession, brokers: str, topic: str,
               starting_offsets: str = "earliest",
               max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The topic as a stream in the message layout the jobs expect.

    ``batch_id`` is the micro-batch that reads the message; Kafka does not
    carry it, so it is left null here and set per batch by the sinks.
    """
    raw = (spark.readStream.format("kafka")
           .options(**topic_reader_options(brokers, topic, starting_offsets,
                                           max_offsets_per_trigger)).load())
    return raw.select("partition", "offset", F.col("timestamp").alias("msg_time"),
                      F.lit(None).cast("bigint").alias("batch_id"), "value")


def write_topic(messages: DataFrame, brokers: str, topic: str) -> None:
    """Write (key, value) rows to a topic in one batch job."""
    (messages.write.format("kafka").option("kafka.bootstrap.servers", brokers)
     .option("topic", topic).save())
