"""Streaming stages on a file stream of messages the test writes itself."""

import datetime as dt
import json
import random
from collections import defaultdict

from logward.operators.enrich import threat_features
from logward.operators.geo import geo_lookup, geo_ranges
from logward.operators.scoring import score
from logward.schemas import MESSAGE, REQUEST_KEY
from logward.sources.tables import read_table
from logward.streaming import incidents, jobs


def _message(partition, offset, line):
    # Made-up access-log lines, sent as JSON strings like the producer does.
    return (partition, offset, dt.datetime(2024, 5, 1, 12, 0, offset), 0,
            json.dumps(line).encode())


LINE = ('10.0.0.{n} - - [01/May/2024:12:00:0{s} +0000] "GET /Item?id={n} HTTP/1.1" '
        '200 512 "-" "probe/1.0"')


def _write_batches(spark, folder):
    first = [_message(0, i, LINE.format(n=i % 3, s=i % 3)) for i in range(6)]
    second = [_message(1, 10 + i, LINE.format(n=i, s=i)) for i in range(5)] + \
             [_message(1, 20, "not a log line")]
    for k, rows in enumerate([first, second]):
        spark.createDataFrame(rows, MESSAGE).coalesce(1).write.parquet(f"{folder}/batch={k}")
    return first + second


def _stream(spark, folder):
    return (spark.readStream.schema(MESSAGE).option("maxFilesPerTrigger", 1)
            .parquet(f"{folder}/batch=*"))


def test_stream_dedup_keeps_first_of_each_request(spark, tmp_path):
    _write_batches(spark, tmp_path / "in")
    query = (jobs.stream_dedup(_stream(spark, str(tmp_path / "in")))
             .writeStream.format("memory").queryName("dedup_probe")
             .option("checkpointLocation", str(tmp_path / "ck"))
             .outputMode("append").start())
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    rows = spark.table("dedup_probe").collect()
    keys = [tuple(r[k] for k in REQUEST_KEY) for r in rows]
    # Three distinct requests in the first file, two new ones in the second.
    assert len(keys) == len(set(keys)) == 5
    assert sorted(r.client_ip for r in rows) == ["10.0.0.0", "10.0.0.1", "10.0.0.2",
                                                 "10.0.0.3", "10.0.0.4"]
    assert all(r.partition == 0 for r in rows if r.client_ip in ("10.0.0.0", "10.0.0.1",
                                                                 "10.0.0.2"))


def test_stage_tap_runs_over_every_message(spark, tmp_path):
    rows = _write_batches(spark, tmp_path / "in")
    query = jobs.start_stage_tap(_stream(spark, str(tmp_path / "in")),
                                 str(tmp_path / "ck"), num_rows=3)
    try:
        query.processAllAvailable()
        progress = query.recentProgress
    finally:
        query.stop()
    assert sum(p["numInputRows"] for p in progress) == len(rows)


def test_errors_after_attacks_match_brute_force(spark, data_root, tmp_path):
    # Made-up requests of two clients within three minutes; many repeat, share a second or stand a minute apart.
    rng = random.Random(8)
    start = dt.datetime(2024, 5, 1, 12, 0)
    urls = ["/a?q=1 union select 2", "/b?q=<script>alert(1)</script>", "/c?f=;cat /etc/passwd", "/plain", "/page"]

    def message(n, seconds, client, url, code, late=0):
        at = start + dt.timedelta(seconds=seconds)
        line = f'{client} - - [{at:%d/%b/%Y:%H:%M:%S} +0000] "GET {url.replace(" ", "%20")} HTTP/1.1" {code} 5 "-" "-"'
        return (0, n, at + dt.timedelta(hours=late), 0, json.dumps(line).encode())
    rows = [message(n, rng.choice([0, 3, 60, 61, 63, 120, 180]), f"10.0.0.{rng.randrange(2)}", rng.choice(urls),
                    rng.choice([200, 500, 503]), late=3 * (n % 10 == 0)) for n in range(60)]
    closing = message(99, 86_400, "10.0.0.9", "/plain", 200)
    for k, part in enumerate([rows[:30], rows[30:], [closing]]):
        spark.createDataFrame(part, MESSAGE).coalesce(1).write.parquet(f"{tmp_path}/in/batch={k}")
    scores = read_table(spark, f"{data_root}/sf0.001", "score_table")
    found = incidents.errors_after_attacks(_stream(spark, str(tmp_path / "in")), scores)
    jobs.run_append(found, str(tmp_path / "out"), str(tmp_path / "ck"), {"availableNow": True}).awaitTermination()

    timely = jobs.parsed_stream(spark.createDataFrame(rows, MESSAGE)).where("msg_time < '2024-05-01 14:00:00'")
    requests = defaultdict(set)
    for r in score(threat_features(timely), scores).collect():
        requests[r.client_ip, r.timestamp, r.http_method, r.url, r.event_time].update(
            {"attack"} if r.anomaly_label == 1 else set(), {"error"} if r.response_code >= 500 else set())
    want = set()
    for error in (key for key, kinds in requests.items() if "error" in kinds):
        attacks = [a for a, kinds in requests.items() if "attack" in kinds and a != error and a[0] == error[0]
                   and 0 <= (error[4] - a[4]).total_seconds() <= 60]
        if attacks:
            last = max(a[4] for a in attacks)
            want.add((*error, len(attacks), last, min(a[3] for a in attacks if a[4] == last)))
    got = [tuple(r) for r in spark.read.parquet(str(tmp_path / "out")).collect()]
    assert len(got) == len(want) > 10 and set(got) == want
    assert any("attack" in requests[row[:5]] for row in want)


def test_incident_jobs_share_one_parsed_stream(spark, data_root, tmp_path, capsys):
    # Made-up requests: an attack, a server error five seconds later, and a request a day later that ends both.
    requests = [(1, "01/May/2024:12:00:00", "/b?q=<script>alert(1)</script>", 200), (1, "01/May/2024:12:00:05", "/plain", 500),
                (2, "02/May/2024:12:00:05", "/plain", 200), (1, "01/May/2023:12:00:00", "/late", 200)]
    rows = [(0, n, dt.datetime(2024, 5, day, 12), 0,
             json.dumps(f'10.0.0.1 - - [{at} +0000] "GET {url} HTTP/1.1" {code} 5 "-" "-"').encode())
            for n, (day, at, url, code) in enumerate(requests)]
    spark.createDataFrame(rows, MESSAGE).coalesce(1).write.parquet(f"{tmp_path}/in/batch=0")
    scores = read_table(spark, f"{data_root}/sf0.001", "score_table")

    def run(stream, name):
        jobs.run_append(stream, f"{tmp_path}/{name}", f"{tmp_path}/{name}-ck", {"availableNow": True}).awaitTermination()
        return spark.read.parquet(f"{tmp_path}/{name}")
    schema = run(incidents.flagged_messages(_stream(spark, str(tmp_path / "in"))), "flagged").schema
    flagged = spark.readStream.schema(schema).parquet(f"{tmp_path}/flagged")
    found = incidents.errors_after_attacks(flagged, scores)
    assert [(r.url, r.attacks) for r in run(found, "found").collect()] == [("/plain", 1)]
    assert [r.url for r in run(incidents.late_messages(flagged), "late").collect()] == ["/late"]
    capsys.readouterr()
    found.explain("extended")
    assert "regexp_replace(" not in capsys.readouterr().out


def test_requests_stay_in_place_for_the_geo_tables(spark, data_root, capsys):
    ranges = geo_ranges(read_table(spark, f"{data_root}/sf0.001", "geo_networks"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")  # as if the tables were larger than it
    try:
        capsys.readouterr()
        geo_lookup(spark.createDataFrame([("10.1.2.3",)], "client_ip string"), ranges).explain()
        plan = capsys.readouterr().out
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "hashpartitioning" not in plan


def test_timely_and_late_messages_take_each_line_apart_once(spark, capsys):
    messages = spark.createDataFrame([_message(0, 1, LINE.format(n=1, s=1))], MESSAGE)
    for parsed in (incidents.late_messages(messages), incidents._timely_requests(messages)):
        capsys.readouterr()
        parsed.explain("extended")
        optimized = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
        assert optimized.count("split(regexp_replace(") == 1
