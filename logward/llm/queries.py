"""The corpus operators applied to whole tables.

Each function takes the session and the folder of tables and returns one
row per document, page or piece, with digests that let a reader check the
operator's work without the texts.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logward.llm import (alignment, exact, fingerprints, lines, mixing, near, neighbours, packing, quality, rules,
                         search, sharding, warc)
from logward.sources.tables import read_table

SHARDS = 8


def documents_in_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents uniformly into eight shards whose row counts differ by one at most."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    text = F.coalesce("row.text", F.lit("")).cast("binary")
    return sharding.shuffle_into_shards(docs, SHARDS).select(
        "row.doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; a third of the ids is held out from training, to measure accuracy."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = quality.train(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix the sources with weights 1, 2, 3 in turn; per document the words that the mix takes."""
    counts = mixing.word_counts(read_table(spark, tables_dir, "documents"))
    return (mixing.mix_sources(counts, lambda n: n % 3 + 1)
            .groupBy(F.col("id").alias("doc_id"), "size", "source_size", "target")
            .agg(F.sum("taken").alias("taken")))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences; one row per piece."""
    return (packing.pack_documents(read_table(spark, tables_dir, "documents"))
            .withColumnRenamed("id", "doc_id"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose five-word shingles are at least 80 % alike."""
    return (near.near_duplicates(read_table(spark, tables_dir, "documents"))
            .withColumnRenamed("id", "doc_id"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents with equal texts; the smallest id of each group stays."""
    return (exact.copy_groups(read_table(spark, tables_dir, "documents"))
            .withColumnsRenamed({"id": "doc_id", "digest": "text_sha256"}))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and a version with its last quarter overwritten by the next one.

    ``near_edited`` and ``near_next`` follow from the returned fingerprints alone.
    """
    docs = read_table(spark, tables_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
              "edited_fingerprint string, near_edited double, near_next double")

    def describe(ids: list[int], texts: list[str]) -> pa.RecordBatch:
        quarters = [len(t) // 4 for t in texts[:-1]]
        edited = [t[:len(t) - q] + following[:q]
                  for t, q, following in zip(texts[:-1], quarters, texts[1:], strict=True)]
        own, new = (fingerprints.fingerprints(fingerprints.passages(t)) for t in (texts, edited))
        return pa.RecordBatch.from_arrays([pa.array(column) for column in (
            ids, [len(t) for t in texts[:-1]],
            [hashlib.sha256(t.encode("utf-8", "replace")).hexdigest() for t in edited],
            own[:-1], new, fingerprints.likeness(own[:-1], new), fingerprints.likeness(own[:-1], own[1:]),
        )], [field.split()[0] for field in schema.split(", ")])

    return neighbours.map_neighbours(docs, describe, schema)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives and read them back; one row per record."""
    return warc.read_archives(warc.write_archives(read_table(spark, tables_dir, "pages"))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove from every document the lines that an earlier line of the corpus matches."""
    return (lines.drop_repeated_lines(read_table(spark, tables_dir, "documents"))
            .withColumnRenamed("id", "doc_id"))


def aligned_tokenizers(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align two tokenizers on every document, and count how firmly the corpus links their tokens.

    The tokenizer files lie in ``tokenizer_dir``, by default the folder named by ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    first, second = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    aligned = alignment.align_texts(read_table(spark, tables_dir, "documents"), first, second)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return alignment.link_strength(aligned.withColumn("groups", digest), alignment.piece_count(second)).select(
        F.col("id").alias("doc_id"), F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), "n_groups",
        "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank all documents for each benchmark item, to find test questions in the corpus."""
    return (search.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
            .withColumnRenamed("id", "doc_id"))


def rule_filtered_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by fixed limits on length and repetition, then by the learned rules.

    ``rule`` is the learned rule that rejects the document, if any.
    """
    docs = read_table(spark, tables_dir, "documents")
    limits = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"
    learned = rules.train(docs, read_table(spark, tables_dir, "labels"), judged=f"NOT ({limits})")
    failed, rule = F.expr(limits), learned.rule_number()
    return rules.count_texts(docs).select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & rule.isNull()).alias("kept"), rule.alias("rule"))
