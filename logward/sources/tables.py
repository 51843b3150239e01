"""Reading the stored tables the jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logward.session import new_work_path


def read_table(spark: SparkSession, tables_dir: str, name: str,
               spread: int | None = None) -> DataFrame:
    """Read table ``name``, stored as ``<name>.parquet`` under ``tables_dir``.

    The folder may be in any store that Spark reads. ``spread`` deals the
    rows over that many partitions, for a small file that one task would
    otherwise read and process alone; by default no shuffle is added.
    """
    table = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return table.repartition(spread) if spread else table


def stored(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a new folder in the shared work folder and read it back.

    Later steps then read fixed rows, whatever executors are lost, and the
    planner knows their size: it broadcasts a table under Spark's byte
    threshold and shuffles a larger one.
    """
    path = new_work_path(df.sparkSession, name)
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
