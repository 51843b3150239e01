"""Edge cases of parsing, cleaning, flags, geo labels, scoring and alerts,
on small rows built here."""

import json

import pytest
from pyspark.sql import functions as F
from logward.functions.access_log import event_time, unwrap_envelope
from logward.operators import geo, parse, preprocess, scoring
from logward.operators.enrich import threat_features
from logward.sources.tables import stored

BASE = '192.0.2.1 - - [05/Mar/2024:01:02:03 +0000] "GET /a HTTP/1.1" 200 10 "-" "ua"'


def _messages(spark, texts):
    rows = [(0, i, None, 0, None if t is None else (t if isinstance(t, bytes) else t.encode()))
            for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "partition int, offset bigint, msg_time timestamp, batch_id bigint, value binary")


def _parse_one(spark, text):
    rows = parse.parse_messages(_messages(spark, [text])).collect()
    return rows[0].asDict() if rows else None


@pytest.mark.parametrize("text,field,expected", [
    (BASE, "referrer", "UNKNOWN"),
    (BASE, "extra_info", "NONE"),
    (json.dumps(BASE), "url", "/a"),
    (BASE.replace('"GET /a', '" /a'), "http_method", "UNKNOWN"),
    (BASE.replace("/a HTTP", " HTTP"), "url", "UNKNOWN"),
    (BASE.replace("/a HTTP", "/a b HTTP"), "url", "/a b"),
    (BASE.replace("HTTP/1.1", "HTTP/2.0"), "url", "/a"),
    (BASE.replace("31/", "31/").replace("05/Mar", "31/Xyz"), "timestamp", "31/Xyz/2024:01:02:03 +0000"),
    (BASE.replace(" 10 ", " - "), "response_size", 0),
    (BASE.replace(" 10 ", " 3000000000 "), "response_size", 3000000000),
    (BASE.replace(" 10 ", " 99999999999999999999 "), "response_size", None),
    (BASE.replace('"ua"', '""'), "user_agent", "UNKNOWN"),
    (BASE.replace('"ua"', '"-"'), "user_agent", "-"),
    (BASE + " rt=5", "extra_info", "rt=5"),
    (BASE + "rt=5", "extra_info", "NONE"),
    (BASE + "\trt=5", "extra_info", "rt=5"),
])
def test_parse_fields(spark, text, field, expected):
    row = _parse_one(spark, text)
    assert row is not None
    assert row[field] == expected


def test_json_unicode_escape_stays_in_url(spark):
    # JSON-wrapped line whose target holds a \u escape: only \" is undone.
    wrapped = json.dumps(BASE.replace("/a", "/café"))
    assert _parse_one(spark, wrapped)["url"] == "/caf\\u00e9"


@pytest.mark.parametrize("text", [
    BASE.replace('"GET /a', '"/a'),            # verb and its space removed
    BASE.replace("GET", "TRACE"),
    BASE.replace("GET", "get"),
    BASE.replace("/a HTTP", '/a\\"b HTTP'),
    BASE.replace("HTTP/1.1", "HTTP/2"),
    BASE.replace("- -", "- bob"),
    " " + BASE,
    BASE.replace(' "-" "ua"', ""),
    "",
    None,
    b"\xff\xfe broken",
])
def test_rejected(spark, text):
    msgs = _messages(spark, [text])
    assert parse.parse_messages(msgs).count() == 0
    assert parse.rejected_messages(msgs).count() == 1


def test_reject_reasons(spark):
    msgs = _messages(spark, [None, b"\xc3\x28", "junk", BASE])
    got = {r.offset: r.reason for r in parse.rejected_messages(msgs).collect()}
    assert got == {0: "null_value", 1: "invalid_utf8", 2: "no_match"}


def test_unwrap(spark):
    df = spark.createDataFrame([('"',), ('"a\\"b"',), ('a\\\\"b',), ('"x',)], "t string")
    got = [r[0] for r in df.select(unwrap_envelope(F.col("t"))).collect()]
    assert got == ["", 'a"b', 'a\\\\"b'.replace('\\"', '"'), '"x']


def test_event_time(spark):
    df = spark.createDataFrame([("05/Mar/2026:01:02:03 +0530",), ("31/Feb/2026:01:02:03 +0000",),
                                ("05/MAR/2026:01:02:03 +0000",), ("05/Xyz/2026:01:02:03 +0000",)],
                               "t string")
    got = [r[0] for r in df.select(event_time(F.col("t"))).collect()]
    import datetime as dt
    assert got[0] == dt.datetime(2026, 3, 4, 19, 32, 3)
    assert got[1:] == [None, None, None]


def _requests(spark, rows):
    return spark.createDataFrame(rows, "client_ip string, timestamp string, http_method string, "
                                       "url string, response_code int, msg_time timestamp, "
                                       "partition int, offset bigint")


def test_dedup_rules(spark):
    import datetime as dt
    t = dt.datetime(2024, 1, 1)
    rows = [("c", "t1", "GET", "/A", 200, t, 0, 2), ("c", "t1", "GET", "/a", 503, t, 0, 1),
            ("c", "t1 +0100", "GET", "/a", 200, t, 0, 3), (None, "t1", "GET", "/a", 200, t, 0, 4),
            (None, "t1", "GET", "/a", 404, t, 0, 5)]
    out = preprocess.preprocess(_requests(spark, rows)).collect()
    assert len(out) == 3
    kept = [r for r in out if r.timestamp == "t1" and r.client_ip == "c"][0]
    assert kept.offset == 1 and kept.response_code == 503 and kept.url == "/a"
    filled = [r for r in out if r.client_ip == "0.0.0.0"][0]
    assert filled.offset == 4


@pytest.mark.parametrize("code,cat", [(199, "Other"), (200, "Success"), (300, "Other"),
                                      (399, "Other"), (404, "Client Error"),
                                      (599, "Server Error"), (600, "Other"), (None, "Success")])
def test_response_category(spark, code, cat):
    df = spark.createDataFrame([(code,)], "c int")
    assert df.select(preprocess.response_category(F.col("c"))).first()[0] == cat


@pytest.mark.parametrize("url,flags", [
    (None, (0, 0, 0, 0)), ("", (0, 0, 0, 0)),
    ("/a%3c", (0, 0, 0, 1)), ("/<script src=x>", (0, 0, 0, 0)),
    ("/%ff%64rop", (1, 0, 0, 0)), ("/item?id=7%27+or+1=1", (1, 0, 0, 1)),
    ("/q?t=%53elect+%2527", (0, 0, 0, 0)), ("/sale?off=100%+%64rop", (1, 0, 0, 0)),
    ("/x?a=<img src=1>%3bdrop", (1, 1, 1, 1)), ("/downloads/sh_toolkit.zip", (0, 0, 0, 0)),
    ("/wiki/sh", (0, 0, 1, 0)), ("/product/details", (0, 0, 1, 0)),
    ("/ok?x=for", (0, 0, 0, 0)), ("/ok?x=ör", (0, 0, 0, 0)),
])
def test_flags(spark, url, flags):
    df = spark.createDataFrame([(url,)], "url string")
    row = threat_features(df).first()
    assert (row.has_sql_keyword, row.has_xss_keyword, row.has_cmd_keyword,
            row.has_encoded_char) == flags


def test_geo_labels(spark):
    nets = spark.createDataFrame([("10.1.0.0/16", "NATION_1", "AMERICA"),
                                  ("10.0.0.0/16", None, None),
                                  ("2001:db8::/122", "Hexville", "Docland"),
                                  ("10.9.0.1/16", "Bad", "Bad")],
                                 "network string, city string, country string")
    ranges = geo.geo_ranges(nets)
    assert ranges.count() == 3
    clients = ["10.1.0.0", "10.1.255.255", '"10.1.0.1"', "10.0.0.1", "10.25.0.0", "10.1.0.256",
               "host-1.example", None, "2001:db8::3f", "2001:db8::40", "::ffff:10.1.2.3",
               "010.1.0.1", "2001:db8::3f%eth0"]
    df = spark.createDataFrame([(c,) for c in clients], "client_ip string")
    got = [r.geo_location for r in geo.geo_lookup(df, ranges).collect()]
    got = dict(zip([r.client_ip for r in geo.geo_lookup(df, ranges).collect()], got))
    assert got["10.1.0.0"] == got["10.1.255.255"] == got['"10.1.0.1"'] == "NATION_1, AMERICA"
    assert got["10.0.0.1"] == "Unknown, Unknown"
    for c in ["10.25.0.0", "10.1.0.256", "host-1.example", "2001:db8::40", "010.1.0.1",
              "2001:db8::3f%eth0"]:
        assert got[c] == "Unknown", c
    assert got["2001:db8::3f"] == "Hexville, Docland"
    assert got["::ffff:10.1.2.3"] == "NATION_1, AMERICA"


def test_geo_tables_hold_each_digit_once(spark, monkeypatch):
    nets = spark.createDataFrame([("10.1.0.0/16", "Hexville", "Docland"), ("2001:db8::/122", None, None)],
                                 "network string, city string, country string")
    kept = []
    monkeypatch.setattr(geo, "stored", lambda df, *a, **k: kept.append(df) or stored(df, *a, **k))
    assert geo.geo_lookup(spark.createDataFrame([("10.1.2.3",)], "client_ip string"),
                          geo.geo_ranges(nets)).first().geo_location == "Hexville, Docland"
    # A bucket, and the digits after it of the first and the last address.
    assert {tuple(map(str, r)) for r in kept[0].drop("tier").collect()} == {
        ("0" * 20 + "ffff0a01", "0000", "ffff", "Hexville, Docland"),
        ("20010db8" + "0" * 22, "00", "3f", "Unknown, Unknown")}


def test_label_and_score(spark):
    df = spark.createDataFrame([([0.875, 0.125],), ([0.5, 0.5],), ([0.25, 0.75],), (None,)],
                               "probability array<double>")
    got = [(r.anomaly_label, r.anomaly_score) for r in scoring.label_and_score(df).collect()]
    assert got == [(0, 0.875), (0, 0.5), (1, 0.75), (None, None)]


def test_method_index(spark):
    df = spark.createDataFrame([("DELETE",), ("UNKNOWN",), ("",), ("get",)], "http_method string")
    assert [r[0] for r in df.select(scoring.method_index(F.col("http_method"))).collect()] == [0, 7, 8, 8]


def _published(spark, batches):
    cols = ["partition", "offset", "batch_id", "anomaly_label"]
    rows = []
    for b, labels in batches.items():
        for i, lab in enumerate(labels):
            rows.append((0, b * 10 + i, b, lab))
    df = spark.createDataFrame(rows, "partition int, offset bigint, batch_id bigint, anomaly_label int")
    from logward.schemas import PUBLISHED_COLUMNS
    for c in PUBLISHED_COLUMNS:
        if c not in cols:
            df = df.withColumn(c, F.lit("x") if c != "anomaly_score" else F.lit(0.5).cast("float"))
    return df.withColumn("response_code", F.lit(200)).withColumn("response_size", F.lit(1).cast("bigint"))


def test_geo_wide_networks(spark):
    # Made-up networks of every width, including blocks wider than any
    # bucket and IPv6 blocks that cover the IPv4-mapped space. Networks in
    # one set do not overlap.
    from brute import geo_label, network_range
    sets = [
        [("0.0.0.0/1", "Low", "Half"), ("192.0.0.0/9", "Wide", "Nine"),
         ("192.168.0.0/16", "Mid", "Sixteen"), ("192.169.4.0/22", "Narrow", "TwentyTwo"),
         ("192.169.9.7/32", "Single", "Host"), ("2001::/16", "Big", "Six"),
         ("2002:ab00::/24", "Med", "Six"), ("2003::1/128", "Lone", "Six"),
         ("fe80::/10", None, "Link")],
        [("::/64", "Zero", "Six"), ("2001::/16", "Big", "Six")],
        [("::ffff:0:0/96", "All", "Mapped")],
        [("::/0", "Rest", "World")],
    ]
    clients = ["1.2.3.4", "127.255.255.255", "128.0.0.0", "192.1.2.3", "192.168.77.1",
               "192.169.7.255", "192.169.8.0", "192.169.9.7", "192.169.9.8", "2001:ffff::1",
               "2002:abff:1::", "2002:ac00::", "2003::1", "2003::2", "fe80::1",
               "febf:ffff::", "::1", "200.1.1.1", "ffff::"]
    df = spark.createDataFrame([(c,) for c in clients], "client_ip string")
    for rows in sets:
        nets = spark.createDataFrame(rows, "network string, city string, country string")
        parsed = sorted(network_range(n)[1:] + (c, k) for n, c, k in rows)
        got = {r.client_ip: r.geo_location
               for r in geo.geo_lookup(df, geo.geo_ranges(nets)).collect()}
        assert len(got) == len(clients)
        for c in clients:
            assert got[c] == geo_label(c, parsed), (rows, c)


def test_cluster_conf_sizes_partitions():
    from logward.session import cluster_conf
    conf = cluster_conf(100 * (1 << 40))
    assert conf["spark.sql.shuffle.partitions"] == str(4 * 100 * 1024)
    assert cluster_conf(1 << 30)["spark.sql.shuffle.partitions"] == "4"
    assert cluster_conf(0)["spark.sql.shuffle.partitions"] == "1"
    assert int(cluster_conf(10 << 40, partition_bytes=1 << 30)["spark.sql.shuffle.partitions"]) \
        == 10 * 1024


def test_url_lower_casing_is_per_character(spark):
    from logward.functions.urls import normalize_url
    urls = [" /\u0391\u03a3 ", "/\u0130tem", "\t/A "]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    assert [r[0] for r in df.select(normalize_url(F.col("url"))).collect()] == [
        "/\u03b1\u03c3", "/item", "\t/a"]


def test_archive_lines_lose_one_final_carriage_return(spark):
    from logward.plans.jobs import archive_lines
    df = spark.createDataFrame([("f", 1, "a\r\r"), ("f", 2, "b\r\u0085"), ("f", 3, "\ufeffc\r")],
                               "file_name string, line_no bigint, line string")
    assert [r.line for r in archive_lines(df).orderBy("line_no").collect()] == ["a\r", "b\r\u0085", "c"]


def test_days_and_hours_are_utc_in_any_session_time_zone(spark):
    from logward.functions.times import utc_day, utc_hour
    df = spark.sql("SELECT timestamp'2026-03-02 23:30:00Z' AS t UNION ALL SELECT timestamp'1969-12-31 23:30:00Z'")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        rows = df.select(utc_day("t").cast("string"), F.unix_seconds(utc_hour("t")) % 3600).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [tuple(r) for r in rows] == [("2026-03-02", 0), ("1969-12-31", 0)]


def test_a_late_row_leaves_other_clients_of_its_day(spark, tmp_path):
    from logward.plans.merge import merge_days, read_stats
    rows = spark.sql("""SELECT c AS client_ip, '/' AS url, 0 AS anomaly_label,
        timestamp'2026-03-02 10:00:00Z' AS event_time FROM VALUES ('10.0.0.1'), ('10.0.0.2') AS v(c)""")
    early, late = rows.where("client_ip = '10.0.0.1'"), rows.where("client_ip = '10.0.0.2'")
    merge_days(early, early, str(tmp_path / "stats"))
    for _ in range(2):
        merge_days(late, rows, str(tmp_path / "stats"))
    found = read_stats(spark, str(tmp_path / "stats")).orderBy("client_ip").collect()
    assert [(r.client_ip, r.requests) for r in found] == [("10.0.0.1", 1), ("10.0.0.2", 1)]
