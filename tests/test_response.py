"""Incident response, the review queue and the export, against plain Python."""

import collections
import datetime as dt
import hashlib
import hmac
import ipaddress
import re

from pyspark.sql import functions as F

import brute
from logward.plans import exports, labels, reports, response, stages
from logward.schemas import FLAG_COLUMNS, REQUEST_KEY

LENIENT = re.compile(
    r'\s*(\S+) \S+ \S+ \[(\d{2}/\w{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] "([A-Za-z]*) ([^"]*?) HTTP/\d(?:\.\d)?" '
    r'(\d{3}) (\d+|-)(?: "([^"]*)" "([^"]*)"(?:\s(.+))?)?')


def _verdicts(spark, folder):
    """The current verdict on each message: (time, id, label)."""
    current = {}
    for v in spark.read.parquet(f"{folder}/analyst_labels.parquet").collect():
        key = (v.partition, v.offset)
        current[key] = max(current.get(key, (dt.datetime.min, 0, 0)), (v.labelled_at, v.label_id, v.label))
    return current


def test_rejected_requests_are_recovered_once(spark, tables_dir):
    times = {(r.partition, r.offset): r.msg_time
             for r in spark.read.parquet(f"{tables_dir}/raw_messages.parquet").collect()}
    known = {tuple(r) for r in stages.preprocess(spark, tables_dir).select(*REQUEST_KEY).collect()}
    first, unread = {}, set()
    for r in stages.rejected_lines(spark, tables_dir).collect():
        place = (r.partition, r.offset)
        found = LENIENT.match(r.log_entry) if r.reason == "no_match" else None
        if found is None:
            unread.add(place)
            continue
        ip, time, method, url, code, size, referrer, agent, extra = found.groups()
        size = 0 if size == "-" else int(size)
        row = (ip, time, method.upper() or "UNKNOWN", brute.normalize(url or "UNKNOWN"), int(code),
               size if size <= brute.INT64_MAX else None, "UNKNOWN" if referrer in (None, "", "-") else referrer,
               agent or "UNKNOWN", extra or "NONE")
        if row[:4] not in known:
            first[row[:4]] = min(first.get(row[:4], ((dt.datetime.max,),)), ((times[place], *place), row))
    for _ in range(2):  # a rerun replaces the output
        rows = response.recover_rejected_requests(spark, tables_dir).collect()
        assert sorted((r.partition, r.offset, *r[2:11]) for r in rows if r.response_size is not None) == sorted(
            (*order[1:], *row) for order, row in first.values() if row[5] is not None)
    assert len(rows) == len(first) > 0
    methods = {r.http_method for r in spark.read.parquet(f"{tables_dir}/score_table.parquet").collect()}
    for r in rows:
        assert r.event_time == brute.event_time(r.timestamp) and r.response_category == brute.category(r.response_code)
        assert (r.anomaly_label is None) == (r.http_method not in methods)
    quarantine = spark.read.parquet(response.standing_path(spark, "unreadable", tables_dir)).collect()
    assert {(r.partition, r.offset) for r in quarantine} == unread and len(quarantine) == len(unread)


def _breakthroughs(rows):
    pairs = collections.defaultdict(list)
    for r in rows:
        pairs[r.client_ip, r.url.split("?")[0]].append(r)
    for (client, path), found in pairs.items():
        refused = [r.event_time for r in found if r.response_category in ("Client Error", "Server Error")]
        later = [(r.event_time, r.partition, r.offset, r.url) for r in found
                 if refused and r.response_category == "Success" and r.event_time > min(refused)]
        if later:
            time, partition, offset, url = min(later)
            yield client, path, min(refused), sum(t < time for t in refused), time, url, partition, offset


def test_attack_breakthroughs(spark, tables_dir):
    rows = [r for r in stages.published(spark, tables_dir).collect() if r.anomaly_label == 1 and r.event_time]
    assert sorted(response.attack_breakthroughs(spark, tables_dir).collect()) == sorted(_breakthroughs(rows))


def test_breakthroughs_of_made_up_requests(spark):
    at = lambda minute: dt.datetime(2026, 1, 1, 10, minute)
    names = {"s": "Success", "c": "Client Error", "e": "Server Error", "o": "Other"}
    # Client, minute and outcome of made-up requests, all to one path.
    made = [("a", 0, "s"), ("a", 1, "c"), ("a", 1, "s"), ("a", 2, "e"), ("a", 3, "s"), ("a", 3, "s"), ("a", 4, "c"),
            ("b", 1, "c"), ("b", 0, "s"), ("c", 1, "o"), ("c", 2, "s"), ("d", 1, "e"), ("d", 2, "s")]
    rows = spark.createDataFrame(
        [(client, f"/x?{k}", at(minute), 0, k, names[kind]) for k, (client, minute, kind) in enumerate(made)],
        "client_ip string, url string, event_time timestamp, partition int, offset long, response_category string")
    found = sorted(tuple(r) for r in response.breakthroughs(rows).collect())
    assert found == sorted(_breakthroughs(rows.collect())) and [r[3] for r in found] == [2, 1]
    assert response.breakthroughs(rows.limit(0)).isEmpty()


def _address(client):
    try:
        return ipaddress.ip_address(client.strip('"')) if "%" not in client else None
    except ValueError:
        return None


def _blocks(attackers, others):
    """The largest network around each attacker that holds none of the others."""
    taken = {ipaddress.ip_network((a, n), strict=False) for a in others
             for n in range(24 if a.version == 4 else 64, a.max_prefixlen + 1)}
    found = collections.defaultdict(list)
    for a in attackers:
        networks = (ipaddress.ip_network((a, n), strict=False)
                    for n in range(24 if a.version == 4 else 64, a.max_prefixlen + 1))
        found[str(next(n for n in networks if n not in taken))].append(a)
    return found


def test_firewall_blocklist(spark, tables_dir):
    verdicts = _verdicts(spark, tables_dir)
    confirmed, clients = collections.defaultdict(list), set()
    for r in set(stages.parse_access_log(spark, tables_dir).select("partition", "offset", "client_ip").collect()):
        address = _address(r.client_ip)
        if address is not None:
            clients.add(address)
            time, _, label = verdicts.get((r.partition, r.offset), (None, None, 0))
            if label == 1:
                confirmed[address].append(time)
    expected = {(network, len(inside), sum(len(confirmed[a]) for a in inside), max(max(confirmed[a]) for a in inside))
                for network, inside in _blocks(confirmed, clients - confirmed.keys()).items()}
    rows = response.firewall_blocklist(spark, tables_dir).collect()
    assert {tuple(r) for r in rows} == expected and len(rows) == len(expected) > 0


def test_covering_blocks_of_crowded_networks(spark):
    attackers = ["10.0.0.7", "10.0.0.8", "10.0.1.9", "2001:db8::", "2001:db8::9", "2001:db8:0:1:0:5::", "::1",
                 "2001:db8:0:2::ff00:0:1"]
    others = ["10.0.0.6", "10.0.0.12", "10.0.2.1", "2001:db8::8", "2001:db8::1:0:0", "2001:db8:0:2::1", "::2"]
    frames = [response.with_address_hex(spark.createDataFrame([(a,) for a in side], "ip string"), "ip", "address")
              for side in (attackers, others)]
    blocks = response.covering_blocks(*frames).withColumn("text", response.address_text(F.col("first_address")))
    found = collections.defaultdict(list)
    for r in blocks.collect():
        found[f"{r.text}/{r.bits - 96 if '.' in r.text else r.bits}"].append(ipaddress.ip_address(r.ip))
    expected = _blocks(*[[ipaddress.ip_address(a) for a in side] for side in (attackers, others)])
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in expected.items()}


def test_address_text(spark):
    texts = ["10.0.0.255", "::", "::1", "1::", "2001:db8::1:0:0:1", "2001:db8:0:1:1:1:1:1", "1:0:0:2::3", "0:1::",
             "a:b:c:d:e:f:10:100", "10:0:0:10:0:0:0:10"]
    rows = response.with_address_hex(spark.createDataFrame([(t,) for t in texts], "ip string"), "ip", "address")
    for r in rows.select("ip", response.address_text(F.col("address")).alias("text")).collect():
        assert r.text == str(ipaddress.ip_address(r.ip))


def test_review_queue(spark, tables_dir):
    judged, held = set(), collections.Counter()
    verdicts = _verdicts(spark, tables_dir)
    for r in set(stages.parse_access_log(spark, tables_dir).select("partition", "offset", "http_method", "url").collect()):
        if (r.partition, r.offset) in verdicts:
            url = brute.normalize(r.url)
            judged.add((r.http_method, url))
            held[r.http_method, *brute.flags(url)] += 1
    pairs = collections.defaultdict(list)
    times = {(r.partition, r.offset): r.msg_time
             for r in spark.read.parquet(f"{tables_dir}/raw_messages.parquet").collect()}
    for r in stages.preprocess(spark, tables_dir).collect():
        pairs[r.http_method, r.url].append(((times[r.partition, r.offset], r.partition, r.offset), r.client_ip))
    alike = collections.defaultdict(list)
    for (method, url), rows in pairs.items():
        if (method, url) not in judged:
            alike[method, *brute.flags(url)].append((-len(rows), url.encode(), rows))
    expected = [(*key, place, url.decode(), -n, len({client for _, client in rows}), *min(rows)[0][1:])
                for key, found in alike.items()
                for place, (n, url, rows) in enumerate(sorted(found)[:max(0, 30 - held[key])], 1)]
    rows = [tuple(r) for r in labels.analyst_review_queue(spark, tables_dir).collect()]
    assert sorted(rows) == sorted(expected) and rows


def test_export_names_no_client(spark, tables_dir):
    rows = stages.published(spark, tables_dir)
    expected = collections.Counter()
    for r in rows.withColumn("country", reports.country_of(F.col("geo_location"))).collect():
        expected[r.client_ip, r.event_time, r.http_method, r.url.split("?")[0], r.response_code, r.response_size,
                 r.response_category, *brute.flags(r.url), r.country, r.anomaly_label, r.anomaly_score] += 1
    first, second = (exports.export_pseudonymised_history(spark, tables_dir).collect() for _ in range(2))
    assert collections.Counter(first) == collections.Counter(second)
    tokens = spark.read.parquet(exports.standing_path(spark, "client-tokens", tables_dir)).collect()
    client = {r.client: r.client_ip for r in tokens}
    assert len(client) == len(tokens) == len(set(client.values()))
    assert collections.Counter((client[r.client], *r[1:]) for r in first) == expected
    assert exports.EXPORT_COLUMNS[7:11] == FLAG_COLUMNS


def test_tokens_follow_the_standard(spark, tmp_path):
    key = exports.secret_key(spark, str(tmp_path / "key"))
    assert exports.secret_key(spark, str(tmp_path / "key")).collect() == key.collect()
    secret = bytes(b ^ 0x36 for b in key.first().inner)
    rows = spark.createDataFrame([("10.0.0.1",), ("é",), ("",)], "ip string")
    tokens = rows.select("ip", exports.pseudonym(F.col("ip"), key).alias("token"))
    assert all(r.token == hmac.new(secret, r.ip.encode(), hashlib.sha256).hexdigest() for r in tokens.collect())
    assert secret.hex() not in tokens._jdf.queryExecution().toString().lower()
