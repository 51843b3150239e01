"""Queries compared with their reference SQL run in DuckDB over the same tables."""

import datetime as dt
import decimal
import os

import duckdb
import pytest

from logward.plans import labels, reports, sessions, stages, topic

TABLES = ["raw_messages", "log_archive", "request_records", "analyst_labels",
          "geo_networks", "score_table"]

CASES = {
    "parse_access_log": (stages.parse_access_log, stages.PARSE_ACCESS_LOG_SQL),
    "dedup_requests": (stages.dedup_requests, stages.DEDUP_REQUESTS_SQL),
    "response_category": (stages.response_category, stages.RESPONSE_CATEGORY_SQL),
    "event_time": (stages.event_time, stages.EVENT_TIME_SQL),
    "unwrap_envelope": (stages.unwrap_envelope, stages.UNWRAP_ENVELOPE_SQL),
    "rejected_lines": (stages.rejected_lines, stages.REJECTED_LINES_SQL),
    "response_size_by_method": (reports.response_size_by_method,
                                reports.RESPONSE_SIZE_BY_METHOD_SQL),
    "scanner_clients": (reports.scanner_clients, reports.SCANNER_CLIENTS_SQL),
    "referrer_host_counts": (reports.referrer_host_counts, reports.REFERRER_HOST_COUNTS_SQL),
    "hourly_traffic_by_category": (reports.hourly_traffic_by_category,
                                   reports.HOURLY_TRAFFIC_BY_CATEGORY_SQL),
    "new_clients_per_day": (reports.new_clients_per_day, reports.NEW_CLIENTS_PER_DAY_SQL),
    "server_error_windows": (reports.server_error_windows, reports.SERVER_ERROR_WINDOWS_SQL),
    "offset_gap_report": (topic.offset_gap_report, topic.OFFSET_GAP_REPORT_SQL),
    "redelivery_report": (topic.redelivery_report, topic.REDELIVERY_REPORT_SQL),
    "late_arrival_report": (topic.late_arrival_report, topic.LATE_ARRIVAL_REPORT_SQL),
    "client_request_gaps": (sessions.client_request_gaps, sessions.CLIENT_REQUEST_GAPS_SQL),
    "latest_analyst_labels": (labels.latest_analyst_labels, labels.LATEST_ANALYST_LABELS_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def run_duckdb(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, tables_dir, name):
    query, sql = CASES[name]
    got = sorted((tuple(_norm(v) for v in r) for r in query(spark, tables_dir).collect()),
                 key=repr)
    want = sorted((tuple(_norm(v) for v in r) for r in run_duckdb(tables_dir, sql)), key=repr)
    assert len(got) == len(want)
    assert got == want
