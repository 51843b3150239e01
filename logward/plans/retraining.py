"""When to retrain the request classifier, and whether the new one is better."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logward.functions.times import utc_day
from logward.operators import model as ml
from logward.operators.enrich import threat_features
from logward.operators.scoring import SCORE_KEY, class_probabilities
from logward.plans import base
from logward.plans.training import training_rows
from logward.session import standing_path
from logward.sources.tables import stored

ARRIVAL = ["msg_time", "partition", "offset"]


def arrived_first(rows: DataFrame, n: int) -> Column:
    """Condition that holds for the first ``n`` rows by ``ARRIVAL``, exactly.

    The boundary is narrowed from hours to seconds by counting, so only the
    rows of one second are ever put in order.
    """
    if n <= 0:
        return F.lit(False)
    micros = F.unix_micros("msg_time")
    for width in (3_600_000_000, 1_000_000):
        unit = F.floor(micros / width)
        for bucket in rows.groupBy(unit.alias("unit")).count().orderBy("unit").collect():
            if n <= bucket["count"]:
                break
            n -= bucket["count"]
        rows = rows.where(unit == bucket["unit"])
    place = F.struct(micros.alias("micros"), "partition", "offset")
    last = rows.select(place.alias("place")).orderBy("place").take(n)[-1]["place"]
    return place <= F.struct(*[F.lit(value).cast(field.dataType).alias(field.name) for value, field in
                               zip(last, rows.select(place.alias("p")).schema["p"].dataType, strict=True)])


def better_model(test: DataFrame, current: DataFrame, candidate: DataFrame) -> bool:
    """Whether ``candidate`` has the smaller mean squared error on the ``test`` rows.

    Both are probability tables. Only rows that ``current`` can score count;
    without any, or at a tie, the current one stays.
    """
    both = class_probabilities(test, current).withColumnRenamed("probability", "current").where("current IS NOT NULL")
    both = class_probabilities(both, candidate)
    errors = both.agg(*[F.avg((F.col(c)[1] - F.col("label")) ** 2).alias(c) for c in ("current", "probability")]).first()
    return errors["current"] is not None and errors["probability"] < errors["current"]


def retrain_and_promote(spark: SparkSession, tables_dir: str, percent: int = 80) -> DataFrame:
    """Train on the older verdicts, and promote the new classifier if it does better on the newer ones.

    The first ``percent`` of the judged messages by arrival train it. One row
    per input the classifier can tell apart, with both probabilities and
    which of them is in force. The candidate is saved, and the score table
    in force written for scoring jobs; reruns replace both.
    """
    rows = stored(training_rows(spark, tables_dir).select(*ARRIVAL, *SCORE_KEY, "label"), "judged-messages")
    n = rows.count() * percent // 100
    older = arrived_first(rows, n)
    current = base.score_table(spark, tables_dir).dropDuplicates(SCORE_KEY).select(*SCORE_KEY, "probability")
    grid = ml.feature_grid(spark)
    candidate = grid.withColumn("probability", F.lit(None).cast("array<double>"))
    promoted = False
    if n:
        model = ml.save_model(ml.fit_classifier(rows.where(older)), standing_path(spark, "candidate-model", tables_dir))
        candidate = stored(ml.export_score_table(spark, ml.load_model(model)), "candidate-table")
        promoted = better_model(rows.where(~older), current, candidate)
    (candidate if promoted else current).write.mode("overwrite").parquet(
        standing_path(spark, "score-table-in-force", tables_dir))
    return (candidate.withColumnRenamed("probability", "candidate")
            .join(current.withColumnRenamed("probability", "current"), SCORE_KEY, "left")
            .select(*SCORE_KEY, "current", "candidate", F.lit("candidate" if promoted else "current").alias("in_force")))


def mix_distance(days: DataFrame, training: DataFrame, day: str, kinds: list[str]) -> DataFrame:
    """How far each day's mix of ``kinds`` is from that of the training rows.

    ``drift`` is half the sum of absolute differences between the shares: 0
    for equal mixes, 1 for disjoint ones, null without training rows.
    ``unseen`` counts the day's rows of a kind that no training row has.
    Both mixes are counted first, so only their counts are joined.
    """
    learned = stored(training.groupBy(*kinds).agg(F.count(F.lit(1)).alias("learned")), "training-mix")
    trained = learned.agg(F.sum("learned")).first()[0]
    counts = days.groupBy(day, *kinds).agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy(F.col(day).alias("_day")).agg(F.sum("n").alias("requests"))
    joined = counts.join(totals, counts[day] == totals["_day"]).join(learned, kinds, "left")
    known = F.coalesce("learned", F.lit(0)) / (trained or 1)
    # Kinds that the day lacks differ by their whole training share, which is 1 less the shares met here.
    apart = F.sum(F.abs(F.col("n") / F.col("requests") - known) - known) + 1
    return joined.groupBy(day).agg(
        F.first("requests").alias("requests"),
        (F.greatest(apart / 2, F.lit(0.0)) if trained else F.lit(None).cast("double")).alias("drift"),
        F.sum(F.when(F.col("learned").isNull(), F.col("n")).otherwise(0)).alias("unseen"))


def feature_drift_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day how far the traffic has moved from the requests the classifier learned from."""
    requests = base.with_event_time(base.flagged(spark, tables_dir)).where("event_time IS NOT NULL")
    return mix_distance(requests.withColumn("day", utc_day("event_time")), training_rows(spark, tables_dir),
                        "day", SCORE_KEY)
