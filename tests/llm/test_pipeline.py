"""Each stage of the corpus pipeline on odd rows made up for the test."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, source string, id string"
TEXT = " ".join(f"word{k}" for k in range(60))


@pytest.fixture(scope="module")
def docs(spark):
    near = TEXT.replace("word59", "other")
    rows = [(1, TEXT), (2, TEXT), (3, near), (4, None), (5, ""), (6, "short"), (None, "without an id"), (6, "short")]
    return spark.createDataFrame([(*r, "a", "x") for r in rows], SCHEMA)


def _ids(df):
    return sorted((r["doc_id"] for r in df.collect()), key=str)


def test_copies_and_near_copies_go(spark, docs):
    single = pipeline.drop_copies(spark, docs, "")
    assert _ids(single) == [1, 3, 4, 6, None] and single.columns == docs.columns
    apart = pipeline.drop_near_copies(spark, docs, "")
    assert _ids(apart) == [1, 4, 5, 6, 6, None] and apart.columns == docs.columns


def test_every_stage_takes_an_empty_table(spark, docs, data_root):
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), f"{data_root}/sf0.001").count() == 0


def test_quality_and_mixing_keep_whole_rows(spark, data_root):
    folder = f"{data_root}/sf0.001"
    stored = spark.read.parquet(f"{folder}/documents.parquet")
    good = pipeline.keep_good(spark, stored, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    assert good.join(labels.where("quality = 0"), "doc_id").count() == 0
    assert good.join(labels.where("quality = 1"), "doc_id").count() == labels.where("quality = 1").count()
    mixed = pipeline.mix(spark, stored, folder)
    assert mixed.columns == stored.columns and mixed.select(F.struct("*")).distinct().exceptAll(
        stored.select(F.struct("*"))).count() == 0
