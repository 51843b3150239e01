"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept
and the folder of tables. All but the last return documents with the
columns they came with. ``run`` writes every stage's result to the shared
work folder and reads it back, so a lost executor never repeats more than
one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logward.llm import exact, mixing, near, packing, quality
from logward.sources.tables import read_table, stored


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    A document with a null text counts as empty; an empty table stays empty.
    """
    # Python workers hold whole batches of texts, and keep that memory for the stages to come.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    model = quality.train(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(model.score(F.col("text")) >= 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text, that with the smallest id. Null texts equal empty ones."""
    return exact.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Texts without words are alike to nothing and stay, and so do documents
    with a null id.
    """
    kept = near.near_duplicates(docs).where("id <=> component_id OR id IS NULL").select(F.col("id").alias("doc_id"))
    kept = kept.distinct().withColumnRenamed("doc_id", "kept_id")
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    return mixing.mixed_documents(docs, lambda n: n % 3 + 1)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut and join the documents to training sequences. A null text is only an end token."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
