"""Jobs that write tables: what they read back equals what they computed."""

import collections
import json

from pyspark.sql import functions as F

from logward.plans import jobs, merge, stages


def _rows(df, columns):
    return collections.Counter(tuple(r) for r in df.select(*columns).collect())


def test_backfill_round_trip(spark, tables_dir):
    written = jobs.score_log_backfill(spark, tables_dir)
    expected = stages.published(spark, tables_dir)
    assert _rows(written, jobs.BACKFILL_COLUMNS) == _rows(expected, jobs.BACKFILL_COLUMNS)
    # One folder per event day (plus one for rows without a time).
    days = {f.split("event_day=")[1].split("/")[0] for f in written.inputFiles()}
    want = {str(r.d) if r.d is not None else "__HIVE_DEFAULT_PARTITION__"
            for r in expected.select(F.to_date("event_time").alias("d")).distinct().collect()}
    assert days == want


def test_repeated_merges_equal_one_aggregation(spark, tables_dir):
    merged = merge.merge_client_daily_stats(spark, tables_dir)
    rows = stages.published(spark, tables_dir).where(F.col("event_time").isNotNull())
    direct = merge.client_daily_stats(rows)
    columns = ["client_ip", "day", "requests", "flagged", "anomalies", "first_seen",
               "last_seen"]
    got = _rows(merged, columns)
    assert got == _rows(direct, columns)
    assert max(got.values()) == 1


def test_daily_statistics_take_the_flags_that_rows_bring(spark):
    # Made-up scored rows without a URL.
    rows = spark.sql("""SELECT '10.0.0.1' AS client_ip, 0 AS anomaly_label, timestamp'2024-05-01 12:00:00' AS event_time,
        flag AS has_sql_keyword, 0 AS has_xss_keyword, 0 AS has_cmd_keyword, 0 AS has_encoded_char
        FROM VALUES (0), (1), (1) AS v(flag)""")
    stats = merge.client_daily_stats(rows).first()
    assert (stats.requests, stats.flagged, stats.anomalies) == (3, 2, 0)


def test_alerts_are_posted_once_per_batch_and_failures_recorded(spark, data_root, tmp_path):
    posts = tmp_path / "posts"
    posts.mkdir()

    def record(body, headers):
        key = headers["Idempotency-Key"]
        with open(posts / key, "a", encoding="utf-8") as seen:
            seen.write(body + "\n")
        return 500 if int(key) % 2 else 200
    sent = jobs.deliver_batch_alerts(spark, f"{data_root}/sf0.001", record, str(tmp_path / "outcomes")).collect()
    outcomes = {r.batch_id: r for r in spark.read.parquet(str(tmp_path / "outcomes")).collect()}
    assert sent and {str(r.batch_id) for r in sent} == {p.name for p in posts.iterdir()}
    assert all(outcomes[r.batch_id].delivered == (r.batch_id % 2 == 0) for r in sent)
    for row in sent:
        bodies = (posts / str(row.batch_id)).read_text(encoding="utf-8").splitlines()
        assert len(bodies) == (3 if row.batch_id % 2 else 1)
        assert len(json.loads(bodies[0])["anomalous_logs"]) == row.row_count


def test_topic_publisher_goes_on_where_it_stopped(spark, data_root, tmp_path):
    rows = stages.published(spark, f"{data_root}/sf0.001")
    table, topic, checkpoint = (str(tmp_path / name) for name in ("table", "topic", "checkpoint"))
    want = _rows(jobs.processed_messages(rows), ["value"])
    jobs.write_published(rows, table)
    for _ in range(2):
        jobs.run_topic_publisher(spark, table, checkpoint, {"path": topic}, "parquet")
        assert _rows(spark.read.parquet(topic), ["value"]) == want


def test_raw_lines_go_out_in_file_and_line_order(spark, data_root, tmp_path):
    lines = spark.read.parquet(f"{data_root}/odd/log_archive.parquet")
    jobs.send_raw_lines(lines, {"path": str(tmp_path / "topic")}, "parquet")
    files = sorted((tmp_path / "topic").glob("*.parquet"))
    sent = [(r.file_name, r.line_no, json.loads(r.value.decode()))
            for f in files for r in spark.read.parquet(str(f)).collect()]
    assert sent == sorted({(r.file_name, r.line_no, r.line) for r in lines.collect()})
