"""Every column of the client, threat and model reports, counted again in Python from the scored requests."""

import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from logward.plans import approx, base, jobs, labels, reports, stages
from logward.schemas import FLAG_COLUMNS, MODEL_METHODS, REQUEST_KEY
from logward.sources import kafka


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def rows(spark, folder):
    return base.with_event_time(base.scored(spark, folder)).collect()


def _groups(rows, key):
    groups = defaultdict(list)
    for r in rows:
        groups[key(r)].append(r)
    return groups


def _flagged(rows):
    return sum(any(r[c] for c in FLAG_COLUMNS) for r in rows)


def _anomalies(rows):
    return sum(r.anomaly_label == 1 for r in rows)


def _table(df):
    return Counter(map(tuple, df.collect()))


def test_client_reports(spark, folder, rows):
    clients = _groups(rows, lambda r: r.client_ip)
    times = {c: [r.event_time for r in own if r.event_time] for c, own in clients.items()}
    assert _table(reports.client_threat_profile(spark, folder)) == Counter(
        (c, len(own), len({r.url for r in own}), len({r.http_method for r in own}),
         *(sum(r[f] for r in own) for f in FLAG_COLUMNS), _anomalies(own), min(times[c], default=None),
         max(times[c], default=None), own[0].geo_location) for c, own in clients.items())
    ranked = sorted((-_flagged(own), c) for c, own in clients.items() if _flagged(own))[:20]
    assert _table(reports.top_flagged_clients(spark, folder)) == Counter(
        (n, c, -flagged, len(clients[c]), _anomalies(clients[c])) for n, (flagged, c) in enumerate(ranked, 1))
    nowhere = {r.client_ip: r.requests for r in reports.unmatched_geo_addresses(spark, folder).collect()}
    assert nowhere == {c: len(own) for c, own in clients.items() if own[0].geo_location == "Unknown"}


def test_country_agent_and_score_reports(spark, folder, rows):
    countries = _groups(rows, lambda r: r.geo_location.split(", ", 1)[1] if ", " in r.geo_location else "Unknown")
    assert _table(reports.country_threat_summary(spark, folder)) == Counter(
        (c, len(own), len({r.client_ip for r in own}), _flagged(own), _anomalies(own), _anomalies(own) / len(own))
        for c, own in countries.items())
    assert _table(reports.user_agent_counts(spark, folder)) == Counter(
        (agent, len(own), len({r.client_ip for r in own}), _flagged(own))
        for agent, own in _groups(rows, lambda r: r.user_agent).items())
    assert _table(reports.score_distribution(spark, folder)) == Counter(
        (*pair, len(own), len(own) / len(rows))
        for pair, own in _groups(rows, lambda r: (r.anomaly_label, r.anomaly_score)).items())


def test_daily_anomaly_rate(spark, folder, rows):
    verdict = {(r.partition, r.offset): r.label for r in labels.latest_analyst_labels(spark, folder).collect()}
    expected = Counter()
    for day, own in _groups([r for r in rows if r.event_time], lambda r: r.event_time.date()).items():
        judged = [verdict[r.partition, r.offset] for r in own if (r.partition, r.offset) in verdict]
        expected[day, len(own), _anomalies(own), _anomalies(own) / len(own), len(judged), judged.count(1)] += 1
    assert _table(labels.daily_anomaly_rate(spark, folder)) == expected


def test_model_stages(spark, folder, rows):
    assert _table(stages.feature_projection(spark, folder)) == Counter(
        (r.partition, r.offset, r.http_method, r.response_code, r.response_size, *(r[c] for c in FLAG_COLUMNS)) for r in rows)
    vectors = {tuple(r[c] for c in REQUEST_KEY): list(r.features) for r in stages.assemble_features(spark, folder).collect()}
    assert vectors == {tuple(r[c] for c in REQUEST_KEY):
                       [float(MODEL_METHODS.index(r.http_method)), *(float(r[c]) for c in FLAG_COLUMNS)] for r in rows}
    assert _table(stages.anomaly_filter(spark, folder).select("partition", "offset")) == Counter(
        (r.partition, r.offset) for r in rows if r.anomaly_label == 1)
    alerting = {r.batch_id for r in rows if r.anomaly_label == 1}
    assert _table(jobs.alert_gate(spark, folder).select("partition", "offset")) == Counter(
        (r.partition, r.offset) for r in rows if r.batch_id in alerting)


def test_estimates_are_close(spark, folder, rows):
    hours = _groups([r for r in rows if r.event_time], lambda r: r.event_time.replace(minute=0, second=0, microsecond=0))
    for r in approx.approx_distinct_clients_hourly(spark, folder).collect():
        clients = len({x.client_ip for x in hours[r.hour_start]})
        assert r.requests == len(hours[r.hour_start]) and abs(r.clients_estimate - clients) <= max(1, 0.1 * clients)
    for r in approx.approx_response_size_percentiles(spark, folder).collect():
        own = [x for x in rows if x.response_category == r.response_category]
        sizes = sorted(x.response_size for x in own if x.response_size is not None)
        assert r.requests == len(own)
        assert sizes[int(0.47 * len(sizes))] <= r.p50 <= sizes[int(0.53 * len(sizes))]
        assert statistics.median(sizes) <= r.p90 <= r.p99 <= sizes[-1]


def test_total_size_beyond_bigint_is_null(spark, tmp_path):
    # Two made-up lines of a hostile client that claims huge responses.
    line = '10.0.0.1 - - [05/Mar/2026:01:02:0{} +0000] "GET / HTTP/1.1" 200 9000000000000000000 "-" "-"'
    frame = spark.createDataFrame([(0, n, line.format(n).encode()) for n in range(2)],
                                  "partition int, offset long, value binary")
    frame.select("partition", "offset", F.now().alias("msg_time"), F.lit(0).cast("long").alias("batch_id"),
                 "value").write.parquet(str(tmp_path / "raw_messages.parquet"))
    row = reports.response_size_by_method(spark, str(tmp_path)).first()
    assert (row.requests, row.sized, row.total_bytes, row.max_bytes) == (2, 2, None, 9 * 10**18)


def test_topic_options():
    assert kafka.topic_reader_options("a:1,b:2", "raw", max_offsets_per_trigger=500) == {
        "kafka.bootstrap.servers": "a:1,b:2", "subscribe": "raw", "startingOffsets": "earliest",
        "failOnDataLoss": "false", "maxOffsetsPerTrigger": "500"}
    assert "maxOffsetsPerTrigger" not in kafka.topic_reader_options("a:1", "raw", "latest")
