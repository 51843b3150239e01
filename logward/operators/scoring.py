"""Scoring stage: the classifier as an exported probability table.

The classifier sees only the HTTP method (eight values) and four 0/1
flags, so it is exactly a table of at most 128 probability pairs. Scoring
is a left join of the requests to that table, broadcast after its row
count is checked, followed by an arg-max within each row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logward.schemas import FLAG_COLUMNS, MODEL_METHODS
from logward.sources.tables import stored

SCORE_KEY = ["http_method"] + FLAG_COLUMNS


def method_index(method: Column) -> Column:
    """Position of the method in the model's code-point-ordered method list.

    DELETE is 0 and UNKNOWN 7; any other value (empty included) gets 8.
    """
    expr = None
    for i, name in enumerate(MODEL_METHODS):
        expr = (F.when(method == name, F.lit(i)) if expr is None
                else expr.when(method == name, F.lit(i)))
    return expr.otherwise(F.lit(len(MODEL_METHODS)))


def feature_vector(method: Column) -> Column:
    """Unscaled features: method index, then the four flags, as doubles."""
    return F.array(method_index(method).cast("double"),
                   *[F.col(c).cast("double") for c in FLAG_COLUMNS])


def encode_method(df: DataFrame) -> DataFrame:
    return df.withColumn("method_index", method_index(F.col("http_method")))


def assemble_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", feature_vector(F.col("http_method")))


def _score_side(score_table: DataFrame) -> DataFrame:
    table = (score_table.dropDuplicates(SCORE_KEY)
             .select(*[F.col(c).alias(f"__st_{c}") for c in SCORE_KEY],
                     F.col("probability").alias("__st_probability")))
    return stored(table, "score-table")


def class_probabilities(df: DataFrame, score_table: DataFrame) -> DataFrame:
    """Add ``probability``: the table's class probabilities for the row's
    method and flags (exact match), null when the table has no such row."""
    table = _score_side(score_table)
    cond = None
    for c in SCORE_KEY:
        term = F.col(c) == F.col(f"__st_{c}")
        cond = term if cond is None else cond & term
    joined = df.join(table, cond, "left")
    return joined.select(*[F.col(c) for c in df.columns],
                         F.col("__st_probability").alias("probability"))


def label_of(probability: Column) -> Column:
    """0-based position of the largest probability, the lowest on a tie."""
    return (F.array_position(probability, F.array_max(probability)) - 1).cast("int")


def score_of(probability: Column) -> Column:
    """The largest probability, as a float: confidence in the label."""
    return F.array_max(probability).cast("float")


def label_and_score(df: DataFrame, probability_col: str = "probability") -> DataFrame:
    p = F.col(probability_col)
    return df.withColumns({"anomaly_label": label_of(p), "anomaly_score": score_of(p)})


def score(df: DataFrame, score_table: DataFrame) -> DataFrame:
    """The scoring stage: append ``anomaly_label`` and ``anomaly_score``."""
    return (class_probabilities(df, score_table)
            .transform(label_and_score)
            .drop("probability"))
