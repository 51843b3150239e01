"""Reports and jobs compared with straightforward Python over the same rows."""

import collections
import json
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logward.plans import (approx, base, campaigns, labels, reports, sessions,
                           stages, topic, training)
from logward.schemas import FLAG_COLUMNS


def test_gaps_and_sessions_match_plain_windows(spark, tables_dir):
    reqs = base.with_event_time(base.requests(spark, tables_dir)).where(
        F.col("event_time").isNotNull()).select(
        "client_ip", "timestamp", "http_method", "url", "event_time", "partition", "offset").collect()
    by_client = collections.defaultdict(list)
    for r in reqs:
        by_client[r.client_ip].append(r)
    expected = {}
    sess_expected = collections.Counter()
    for client, rows in by_client.items():
        rows.sort(key=lambda r: (r.event_time, r.partition, r.offset))
        prev = None
        start = None
        for i, r in enumerate(rows, 1):
            gap = None if prev is None else math.floor((r.event_time - prev).total_seconds())
            expected[(r.client_ip, r.timestamp, r.http_method, r.url)] = (i, gap)
            if prev is None or (r.event_time - prev).total_seconds() > 1800:
                start = r.event_time
            sess_expected[(client, start)] += 1
            prev = r.event_time
    got = {(r.client_ip, r.timestamp, r.http_method, r.url): (r.seq, r.gap_seconds)
           for r in sessions.client_request_gaps(spark, tables_dir).collect()}
    assert got == expected
    got_sessions = {(r.client_ip, r.session_start): r.requests
                    for r in sessions.client_sessions(spark, tables_dir).collect()}
    assert got_sessions == dict(sess_expected)


def test_offset_gaps_and_redelivery(spark, tables_dir):
    raw = pq.read_table(f"{tables_dir}/raw_messages.parquet").to_pylist()
    offsets = collections.defaultdict(set)
    for r in raw:
        offsets[r["partition"]].add(r["offset"])
    expected = set()
    for p, offs in offsets.items():
        s = sorted(offs)
        for a, b in zip(s, s[1:]):
            if b > a + 1:
                expected.add((p, a + 1, b - 1, b - a - 1))
    got = {(r.partition, r.first_missing, r.last_missing, r.missing_count)
           for r in topic.offset_gaps(base.raw_messages(spark, tables_dir), block=64).collect()}
    assert got == expected
    positions = collections.defaultdict(dict)
    for r in raw:
        if r["value"] is not None:
            positions[r["value"]][(r["partition"], r["offset"])] = r["msg_time"]
    exp_red = {}
    for value, pos in positions.items():
        if len(pos) >= 2:
            first = min(pos, key=lambda k: (pos[k], k[0], k[1]))
            exp_red[first] = len(pos)
    got_red = {(r.partition, r.offset): r.copies
               for r in topic.redelivery_report(spark, tables_dir).collect()}
    assert got_red == exp_red


def test_campaigns_match_union_find(spark, tables_dir):
    rows = base.flagged(spark, tables_dir).where(
        F.greatest(*[F.col(c) for c in FLAG_COLUMNS]) == 1).select("client_ip", "url").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    owner = {}
    for r in rows:
        find(r.client_ip)
        if r.url in owner:
            a, b = find(owner[r.url]), find(r.client_ip)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            owner[r.url] = r.client_ip
    groups = collections.defaultdict(set)
    for c in list(parent):
        groups[find(c)].add(c)
    expected = {c: (min(g), len(g)) for g in groups.values() for c in g}
    got = {r.client_ip: (r.group_id, r.group_size)
           for r in campaigns.attack_campaign_groups(spark, tables_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("order", ["rising", "falling", "shuffled"])
def test_connected_clients_long_chain(spark, order):
    # A made-up chain of 400 clients, each sharing one URL with the next:
    # the component's diameter is 800 edges, far more than the round limit,
    # so this passes only because labels jump along the chain.
    import random
    names = [f"c{i:04d}" for i in range(400)]
    if order == "falling":
        names.reverse()
    elif order == "shuffled":
        random.Random(7).shuffle(names)
    edges = [(names[i], f"/u{i}") for i in range(400)] + \
            [(names[i + 1], f"/u{i}") for i in range(399)] + [("lone", "/alone")]
    df = spark.createDataFrame(edges, "client_ip string, url string")
    got = {r.client_ip: r.group_id
           for r in campaigns.connected_clients(df, max_rounds=20).collect()}
    assert got == {**{n: "c0000" for n in names}, "lone": "lone"}


def test_latest_labels_and_evaluation(spark, tables_dir):
    labs = pq.read_table(f"{tables_dir}/analyst_labels.parquet").to_pylist()
    cur = {}
    for r in labs:
        k = (r["partition"], r["offset"])
        if k not in cur or (r["labelled_at"], r["label_id"]) > (cur[k]["labelled_at"], cur[k]["label_id"]):
            cur[k] = r
    got = {(r.partition, r.offset): r.label
           for r in labels.latest_analyst_labels(spark, tables_dir).collect()}
    assert got == {k: v["label"] for k, v in cur.items()}
    ev = labels.evaluate_score_table(spark, tables_dir).first()
    assert ev.n == ev.tp + ev.fp + ev.tn + ev.fn


def test_model_export_and_scoring(spark, tables_dir):
    fitted, path = training.train(spark, tables_dir)
    from logward.operators import model as ml
    table = ml.export_score_table(spark, fitted)
    rows = table.collect()
    assert len(rows) == 128
    assert all(abs(sum(r.probability) - 1) < 1e-9 for r in rows)
    train_rows = training.training_rows(spark, tables_dir)
    scored = (train_rows.join(table, ["http_method", *FLAG_COLUMNS])
              .select(F.col("label").cast("double").alias("label"), "probability"))
    loss = training.log_loss(scored).first()
    p = loss.base_rate
    base_loss = -(p * math.log(p) + (1 - p) * math.log(1 - p)) if 0 < p < 1 else 0.0
    assert loss.model_log_loss <= base_loss + 1e-9
    # Scoring with the saved model equals scoring through the exported table.
    direct = training.score_with_trained_model(spark, tables_dir, path)
    from logward.operators.scoring import score
    via_table = score(base.enriched(spark, tables_dir), table).select(
        "client_ip", "timestamp", "http_method", "url", "anomaly_label", "anomaly_score")
    assert direct.exceptAll(via_table).count() == 0
    assert direct.where(F.col("anomaly_score") < 0.5).count() == 0


def test_approximate_reports_within_bounds(spark, tables_dir):
    reqs = base.with_event_time(base.requests(spark, tables_dir))
    exact = {r.client_ip: r.n for r in reqs.groupBy("client_ip").agg(
        F.count_distinct("url").alias("n")).collect()}
    for r in approx.approx_distinct_urls_per_client(spark, tables_dir).collect():
        n = exact[r.client_ip]
        assert abs(r.urls_estimate - n) <= (1 if n < 100 else 0.05 * n)
    counts = collections.Counter(r.url for r in reqs.select("url").collect())
    total = sum(counts.values())
    got = {r.url: r.hits for r in approx.approx_top_urls(spark, tables_dir).collect()}
    for url, hits in got.items():
        assert abs(hits - counts[url]) <= 0.001 * total


def test_payload_and_json_rows(spark, tables_dir):
    pub = stages.published(spark, tables_dir)
    n_rows = pub.count()
    js = stages.row_to_json(spark, tables_dir)
    assert js.count() == n_rows
    sample = js.limit(50).collect()
    for r in sample:
        obj = json.loads(r.json)
        assert "has_sql_keyword" not in obj and "client_ip" in obj
    counts = {r.batch_id: (r.row_count, r.anomaly_count)
              for r in reports_batch_counts(spark, tables_dir)}
    from logward.plans import jobs
    for r in jobs.deliver_batch_alerts(spark, tables_dir).collect():
        body = json.loads(r.payload)
        assert len(body["anomalous_logs"]) == r.row_count == counts[r.batch_id][0]
        assert r.anomaly_count > 0


def reports_batch_counts(spark, tables_dir):
    from logward.plans import jobs
    return jobs.batch_counts(spark, tables_dir).collect()


def test_report_totals_agree(spark, tables_dir):
    n = base.requests(spark, tables_dir).count()
    mc = reports.method_category_threat_counts(spark, tables_dir).agg(F.sum("requests")).first()[0]
    cube = reports.flag_combination_cube(spark, tables_dir).where("grouping_mask = 15").first()
    roll = reports.geo_rollup_counts(spark, tables_dir).where("level = 0").first()
    assert mc == cube.requests == roll.requests == n
