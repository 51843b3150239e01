"""Promotion of a retrained classifier, drift of the traffic, and delivery outcomes."""

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logward.operators import model as ml
from logward.operators.scoring import SCORE_KEY
from logward.plans import base, deliveries, jobs, retraining, training
from logward.schemas import FLAG_COLUMNS, SCORE_TABLE
from logward.session import standing_path


def test_time_cut_is_exact(spark):
    start = dt.datetime(2026, 1, 1)
    rows = [(start + dt.timedelta(seconds=k // 7 * 1500, microseconds=k % 2), k % 3, k) for k in range(60)]
    frame = spark.createDataFrame(rows, "msg_time timestamp, partition int, offset long").repartition(4)
    for n in (0, 1, 13, 14, 59, 60):
        found = frame.where(retraining.arrived_first(frame, n)).collect()
        assert sorted(map(tuple, found)) == sorted(rows)[:n]


@pytest.mark.parametrize("shift, promoted", [(0.4, False), (-0.4, True), (0.0, False)])
def test_the_model_with_the_smaller_error_wins(spark, shift, promoted):
    flags = dict.fromkeys(FLAG_COLUMNS, 0)
    test = spark.createDataFrame([{"http_method": "GET", **flags, "label": 0}, {"http_method": "PUT", **flags, "label": 1}])

    def table(p, methods):
        return spark.createDataFrame([(m, 0, 0, 0, 0, [1 - p, p]) for m in methods], SCORE_TABLE)
    # The test row that the current table cannot score (PUT) does not count.
    assert retraining.better_model(test, table(0.5, ["GET"]), table(0.5 + shift, ["GET", "PUT"])) is promoted
    assert retraining.better_model(test, table(0.5, ["HEAD"]), table(0.1, ["GET"])) is False


def test_retrained_table_and_the_one_in_force(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = retraining.retrain_and_promote(spark, folder).collect()
    assert len({tuple(r[c] for c in SCORE_KEY) for r in rows}) == len(rows) == 128
    in_force = {r.in_force for r in rows}
    assert len(in_force) == 1 and in_force < {"current", "candidate"}
    assert all(abs(sum(r.candidate) - 1) < 1e-9 and min(r.candidate) >= 0 for r in rows)
    shipped = {tuple(r[c] for c in SCORE_KEY): r.probability for r in base.score_table(spark, folder).collect()}
    assert all(r.current == shipped.get(tuple(r[c] for c in SCORE_KEY)) for r in rows)
    written = spark.read.parquet(standing_path(spark, "score-table-in-force", folder)).collect()
    assert {tuple(r[c] for c in SCORE_KEY): r.probability for r in written} == \
        {tuple(r[c] for c in SCORE_KEY): r[in_force.copy().pop()] for r in rows}
    judged = training.training_rows(spark, folder)
    older = judged.where(retraining.arrived_first(judged, judged.count() * 8 // 10))
    scored = ml.model_probabilities(ml.load_model(standing_path(spark, "candidate-model", folder)), older)
    loss = training.log_loss(scored).first()
    rate = older.agg(F.avg("label")).first()[0]
    constant = training.log_loss(older.withColumn("probability", F.array(F.lit(1 - rate), F.lit(rate)))).first()
    assert loss.model_log_loss <= constant.model_log_loss + 0.001


def test_mix_distance(spark):
    days = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (2, "c"), (3, "a"), (3, "a"), (3, "a"), (3, "c")],
                                 "day int, kind string")
    learned = spark.createDataFrame([("a",), ("b",), ("a",), ("b",)], "kind string")
    rows = {r.day: tuple(r)[1:] for r in retraining.mix_distance(days, learned, "day", ["kind"]).collect()}
    assert rows == {1: (2, 0.0, 0), 2: (2, 1.0, 2), 3: (4, 0.5, 1)}
    untaught = retraining.mix_distance(days, learned.limit(0), "day", ["kind"]).collect()
    assert {(r.day, r.requests, r.drift, r.unseen) for r in untaught} == {(1, 2, None, 2), (2, 2, None, 2), (3, 4, None, 4)}


def test_drift_of_stored_traffic(spark, data_root):
    folder = f"{data_root}/odd"
    kinds = lambda df: df.select(*SCORE_KEY)
    learned = Counter(map(tuple, kinds(training.training_rows(spark, folder)).collect()))
    requests = base.with_event_time(base.flagged(spark, folder)).where("event_time IS NOT NULL")
    by_day = {}
    for day, *kind in requests.select(F.to_date("event_time"), *SCORE_KEY).collect():
        by_day.setdefault(day, Counter())[tuple(kind)] += 1
    rows = retraining.feature_drift_daily(spark, folder).collect()
    assert {r.day: (r.requests, r.unseen) for r in rows} == \
        {day: (c.total(), sum(n for k, n in c.items() if k not in learned)) for day, c in by_day.items()}
    for r in rows:
        mix = by_day[r.day]
        apart = sum(abs(mix[k] / mix.total() - learned[k] / learned.total()) for k in {*mix, *learned})
        assert abs(r.drift - apart / 2) < 1e-9


def test_delivery_outcomes_and_dead_letters(spark, data_root):
    folder = f"{data_root}/odd"
    posts = {}
    for p in spark.read.parquet(f"{folder}/alert_posts.parquet").collect():
        posts.setdefault(p.batch_id, []).append(p)
    due = {r.batch_id: json.loads(r.payload) for r in jobs.deliver_batch_alerts(spark, folder).collect()}
    rows = {r.batch_id: r for r in deliveries.alert_delivery_outcomes(spark, folder).collect()}
    assert rows.keys() == due.keys() | posts.keys()
    assert {b for b, r in rows.items() if r.outcome != "not_due"} == due.keys()
    for batch, row in rows.items():
        taken = [p.posted_at for p in posts.get(batch, []) if p.status_code is not None and 200 <= p.status_code < 300]
        assert (row.posts, row.accepted, row.delivered_at) == (len(posts.get(batch, [])), len(taken), min(taken, default=None))
        assert (row.outcome == "dead_letter") == (batch in due and not taken)
        assert (json.loads(row.payload) if row.payload else None) == (due[batch] if row.outcome == "dead_letter" else None)
    letters = standing_path(spark, "dead-letters", folder)
    again = deliveries.repost(spark, letters, lambda body, headers: 200).collect()
    assert {r.batch_id for r in again if r.delivered} == {b for b, r in rows.items() if r.outcome == "dead_letter"} != set()
