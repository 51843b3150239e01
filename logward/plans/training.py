"""Fit the classifier on analyst verdicts, export it, and score with it."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logward.operators import model as ml
from logward.plans import base
from logward.plans.labels import judged_messages
from logward.schemas import REQUEST_KEY
from logward.session import new_work_path


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed, distinct messages with a current verdict, as features + label."""
    return judged_messages(spark, tables_dir).withColumnRenamed("verdict", "label")


def train(spark: SparkSession, tables_dir: str, model_path: str | None = None):
    """Fit and save the classifier; return (model, saved path)."""
    fitted = ml.fit_classifier(training_rows(spark, tables_dir))
    path = model_path or new_work_path(spark, "anomaly-model")
    ml.save_model(fitted, path)
    return fitted, path


def train_anomaly_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted classifier exported as a 128-row probability table.

    The model is saved under the shared work folder so that scoring jobs
    can load it; the table is the exchange format of the scoring stage.
    """
    _, path = train(spark, tables_dir)
    return ml.export_score_table(spark, ml.load_model(path))


def score_with_trained_model(spark: SparkSession, tables_dir: str,
                             model_path: str | None = None) -> DataFrame:
    """Score enriched requests with a saved model (trained here if no path).

    A path may be in any store that Spark reads; a missing model raises.
    """
    if model_path is None:
        _, model_path = train(spark, tables_dir)
    fitted = ml.load_model(model_path)
    return ml.score_with_model(base.enriched(spark, tables_dir), fitted).select(
        *REQUEST_KEY, "anomaly_label", "anomaly_score")


def log_loss(df: DataFrame, probability_col: str = "probability") -> DataFrame:
    """Mean log loss of a probability pair against ``label``, and of the base rate."""
    p1 = F.col(probability_col)[1]
    y = F.col("label")
    eps = F.lit(1e-15)
    loss = -(y * F.log(F.greatest(p1, eps)) + (1 - y) * F.log(F.greatest(1 - p1, eps)))
    return df.agg(F.avg(loss).alias("model_log_loss"), F.avg(y).alias("base_rate"))
