"""Training the request classifier and exporting it as a score table.

The classifier reads the HTTP method (one-hot) and the four threat flags.
It is a Spark ML pipeline, fitted on the executors, saved with the
standard ML writer so any scoring job can load it, and exported as the
128-row probability table (every method and flag combination) that the
scoring stage joins against.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logward.operators.scoring import label_of, score_of
from logward.schemas import FLAG_COLUMNS, MODEL_METHODS


def classifier_pipeline() -> Pipeline:
    """Method index, one-hot, flags, then an unregularised logistic model.

    With an intercept and no penalty the fit can always fall back to the
    base rate, so its training log loss is never worse than that constant.
    """
    indexer = StringIndexer(inputCol="http_method", outputCol="_method_idx",
                            stringOrderType="alphabetAsc", handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["_method_idx"], outputCols=["_method_vec"],
                           dropLast=False, handleInvalid="keep")
    assembler = VectorAssembler(inputCols=["_method_vec", *FLAG_COLUMNS],
                                outputCol="_features")
    model = LogisticRegression(featuresCol="_features", labelCol="label",
                               probabilityCol="_probability", predictionCol="_prediction",
                               rawPredictionCol="_raw", weightCol="weight", regParam=0.0, maxIter=200,
                               tol=1e-10, standardization=False)
    return Pipeline(stages=[indexer, onehot, assembler, model])


def fit_classifier(training: DataFrame) -> PipelineModel:
    """Fit on rows with ``http_method``, the four flags and ``label``.

    Rows alike in all of these are one row with their number as its weight:
    the same objective, over a few hundred rows however many are judged.
    """
    alike = training.groupBy(
        "http_method", *[F.col(c).cast("double").alias(c) for c in FLAG_COLUMNS],
        F.col("label").cast("double").alias("label"))
    return classifier_pipeline().fit(alike.agg(F.count(F.lit(1)).cast("double").alias("weight")))


def feature_grid(spark: SparkSession) -> DataFrame:
    """Every method and flag combination: 8 x 16 = 128 rows."""
    methods = F.array(*[F.lit(m) for m in MODEL_METHODS])
    n = len(MODEL_METHODS) * 16
    grid = spark.range(n).select(
        F.get(methods, (F.col("id") / 16).cast("int")).alias("http_method"),
        *[((F.col("id").bitwiseAND(1 << (3 - i))) > 0).cast("int").alias(c)
          for i, c in enumerate(FLAG_COLUMNS)])
    return grid


def model_probabilities(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``probability``: [P(class 0), P(class 1)] from a fitted model."""
    out = model.transform(df)
    return out.select(*df.columns, vector_to_array(F.col("_probability")).alias("probability"))


def export_score_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """The fitted model as the 128-row probability table."""
    return model_probabilities(model, feature_grid(spark))


def score_with_model(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Append ``anomaly_label`` and ``anomaly_score`` from a fitted model."""
    probs = model_probabilities(model, df)
    p = F.col("probability")
    return probs.withColumns({"anomaly_label": label_of(p),
                              "anomaly_score": score_of(p)}).drop("probability")


def save_model(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
