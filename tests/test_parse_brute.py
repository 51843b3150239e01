"""Parsing, cleaning and flags compared row by row with the Python oracles."""

import brute
import pyarrow.parquet as pq

from logward.plans import stages


def _raw(tables_dir):
    return pq.read_table(f"{tables_dir}/raw_messages.parquet").to_pylist()


def test_decode_and_parse_match_oracle(spark, tables_dir):
    expected, rejected = {}, {}
    for r in _raw(tables_dir):
        pos = (r["partition"], r["offset"])
        text, ok = brute.decode(r["value"])
        if r["value"] is None:
            rejected[pos] = "null_value"
            continue
        if not ok:
            rejected[pos] = "invalid_utf8"
            continue
        fields = brute.parse(brute.unwrap(text))
        if fields is None:
            rejected[pos] = "no_match"
        else:
            expected[pos] = fields
    got = {(r["partition"], r["offset"]): r.asDict()
           for r in stages.parse_access_log(spark, tables_dir).collect()}
    assert set(got) == set(expected)
    for pos, fields in expected.items():
        row = got[pos]
        for k, v in fields.items():
            assert row[k] == v, (pos, k, row[k], v)
    rej = {(r["partition"], r["offset"]): r["reason"]
           for r in stages.rejected_lines(spark, tables_dir).collect()}
    assert rej == rejected


def test_flags_and_decoding_match_oracle(spark, tables_dir):
    rows = stages.threat_features(spark, tables_dir).collect()
    assert rows
    for r in rows:
        assert (r.has_sql_keyword, r.has_xss_keyword, r.has_cmd_keyword,
                r.has_encoded_char) == brute.flags(r.url), r.url
    for r in stages.decode_url(spark, tables_dir).collect():
        assert brute.collapse_fffd(r.decoded_url) == brute.collapse_fffd(
            brute.decode_url(r.url)), r.url


def test_event_time_matches_oracle(spark, tables_dir):
    for r in stages.event_time(spark, tables_dir).collect():
        assert r.event_time == brute.event_time(r.timestamp), r.timestamp


def test_geo_matches_oracle(spark, tables_dir):
    nets = pq.read_table(f"{tables_dir}/geo_networks.parquet").to_pylist()
    ranges = []
    expected_ranges = {}
    for n in nets:
        rng = brute.network_range(n["network"])
        if rng is None:
            continue
        fam, first, last = rng
        expected_ranges[n["network"]] = (fam, "%032x" % first, "%032x" % last)
        ranges.append((first, last, n["city"], n["country"]))
    got_ranges = {r.network: (r.family, r.first_address, r.last_address)
                  for r in stages.geo_ranges(spark, tables_dir).collect()}
    assert got_ranges == expected_ranges
    for r in stages.geo_lookup(spark, tables_dir).collect():
        assert r.geo_location == brute.geo_label(r.client_ip, ranges), r.client_ip


def test_records_match_oracle(spark, tables_dir):
    recs = pq.read_table(f"{tables_dir}/request_records.parquet").to_pylist()
    expected = {}
    for r in recs:
        f = brute.record_fields(r["payload"])
        if f is not None:
            expected[r["record_id"]] = f
    got = {r.record_id: r.asDict() for r in stages.json_to_columns(spark, tables_dir).collect()}
    assert set(got) == set(expected)
    for k, fields in expected.items():
        for name, v in fields.items():
            assert got[k][name] == v, (k, name, got[k][name], v)
