"""Corpus operators against brute force, on rows made up for these tests."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logward.llm import exact, fingerprints, lines, mixing, near, packing, quality, queries, secrets, sharding, warc
from logward.sources import tables

SCHEMA = ("doc_id long, text string, source string, shard string, slot string, digest string, "
          "id string, row string, hub string")


def _texts():
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    base = [word() for _ in range(60)]
    texts = [None, "", " \t\n", "one", "one two  three", "One two three", "one\ttwo three", "a" * 70_000,
             " ".join(word() for _ in range(5_000)), "Ünïcode Σ ẞ \u0085 　 x"]
    for _ in range(12):  # near copies of one text, each with one changed word
        copy = list(base)
        copy[rng.randrange(60)] = word()
        texts.append(" ".join(copy))
    texts += [" ".join(base)] * 3 + [" ".join(base[:50] + [word() for _ in range(40)]) for _ in range(5)]
    texts += ["one two three four five six seven eight nine", "one two three four 5 six seven eight nine"]
    return texts + ["\n".join(" ".join(word() for _ in range(9)) for _ in range(4)) for _ in range(8)]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts and sources, one row repeated, and columns named like the operators' own."""
    rows = [(k, text, [None, "a", "b"][k % 3], *"uvwxyz") for k, text in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def _shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def _alike(a, b):
    return 100 * len(a & b) >= 80 * len(a | b) > 0


def test_shards_are_exact_and_gapless(docs, none):
    rows = sharding.shuffle_into_shards(docs, 4, rows_per_block=3).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert Counter(r["row"] for r in rows) == Counter(docs.collect())
    assert sharding.shuffle_into_shards(none, 4).count() == 0


def test_communication_matrix_is_hypergeometric():
    rng = np.random.default_rng(1)
    drawn = np.array([sharding.communication_matrix([30, 0, 70], [50, 50], rng) for _ in range(4_000)])
    assert (drawn.sum(axis=2) == [30, 0, 70]).all() and (drawn.sum(axis=1) == 50).all()
    expected = np.random.default_rng(2).hypergeometric(50, 50, 30, 4_000)
    assert abs(drawn[:, 0, 0].mean() - 15) < 0.2 and abs(drawn[:, 0, 0].std() - expected.std()) < 0.15


@pytest.mark.parametrize("share", [1 / 1_000, 1 / 10])
def test_exact_copies(docs, none, share):
    groups = defaultdict(list)
    for r in docs.collect():
        groups[_normal(r.text)].append(r.doc_id)
    want = {(i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for i in ids}
    assert {tuple(r) for r in exact.copy_groups(docs, share=share).collect()} == want
    kept = exact.drop_copies(docs, share=share)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(map(min, groups.values()))
    assert kept.columns == docs.columns
    assert exact.copy_groups(none).count() == exact.drop_copies(none).count() == 0


@pytest.mark.parametrize("block_sets", [near.BLOCK_SETS, 3])
def test_near_duplicates_match_all_pairs(docs, none, monkeypatch, block_sets):
    monkeypatch.setattr(near, "BLOCK_SETS", block_sets)  # small blocks: groups of several are searched again
    sets = {r.doc_id: _shingles(r.text) for r in docs.collect()}
    component = {i: i for i in sets}
    for _ in sets:  # until labels no longer change
        new = {i: min([component[i], *(component[j] for j in sets if _alike(sets[i], sets[j]))]) for i in sets}
        if new == component:
            break
        component = new
    found = near.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    assert {(r["id"], r["n_shingles"], r["component_id"]) for r in found} == {
        (i, len(s), component[i]) for i, s in sets.items()}
    assert near.near_duplicates(none).count() == 0


def test_near_duplicates_store_shingles_once(spark, monkeypatch):
    # Made-up texts: twenty versions of one text, the first of them in two rows.
    words = [f"w{k}" for k in range(60)]
    rows = [(k, " ".join([*words, f"end{k}"])) for k in [0, *range(20)]]
    kept = {}

    def stored(df, name, **options):
        kept[name] = tables.stored(df, name, **options)
        return kept[name]
    monkeypatch.setattr(near, "stored", stored)
    found = near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["component_id"] for r in found} == {0} and len(found) == 21
    assert "asked" not in {c for df in kept.values() for c in df.columns}
    # Every set once, and again only the one that has a copy.
    assert sum(df.count() for df in kept.values() if "shingles" in df.columns) == 21 + 1


def test_repeated_lines_match_brute_force(docs, none):
    seen, want = [], {}
    for i, text in sorted({(r.doc_id, r.text) for r in docs.collect()}, key=lambda r: r[0]):
        stays = []
        for line in (text or "").split("\n"):
            words = set(line.encode().lower().split())
            if not any(_alike(words, s) for s in seen):
                stays.append(line)
            seen.append(words)
        want[i] = None if text is None else "\n".join(stays)
    assert {r["id"]: r["text"] for r in lines.drop_repeated_lines(docs).collect()} == want
    assert lines.drop_repeated_lines(none).count() == 0
    texts = docs.selectExpr("doc_id AS id", "text")
    found = [{tuple(r) for r in lines.repeated_lines(texts, short_list).collect()} for short_list in (1, lines.SHORT_LIST)]
    assert found[0] == found[1] != set()  # short and long lists are settled in different ways


def test_texts_are_not_shuffled_to_compare_lines(docs, monkeypatch, capsys):
    kept = {}

    def stored(df, name):
        if name == "line-sets":
            capsys.readouterr()
            df.explain()
            kept[name] = capsys.readouterr().out
        return tables.stored(df, name)
    monkeypatch.setattr(lines, "stored", stored)
    lines.repeated_lines(docs.selectExpr("doc_id AS id", "text"))
    below = kept["line-sets"].split("MapInArrow")[1].split("Scan")[0]
    assert "Exchange" not in below and "Join" not in below


def test_long_lines_are_told_apart_before_pairs_are_stored(spark, monkeypatch):
    # Made-up lines of 120 words each, of which any two share about a fifth.
    rng = random.Random(5)
    text = "\n".join(" ".join(f"w{n}" for n in rng.sample(range(600), 120)) for _ in range(80))
    kept = {}

    def stored(df, name):
        kept[name] = tables.stored(df, name)
        return kept[name]
    monkeypatch.setattr(lines, "stored", stored)
    monkeypatch.setattr(lines, "CROWDED", 1)  # so short lists are settled where they are read
    assert lines.repeated_lines(spark.createDataFrame([(1, text)], "id long, text string")).count() == 0
    assert kept["line-lists"].count() == 0


def test_mix_meets_targets(docs, none):
    mixed = mixing.mix_sources(mixing.word_counts(docs), lambda n: n + 1).collect()
    taken, size = Counter(), {}
    for r in mixed:
        taken[r["row"]] += r["taken"]
        size[r["row"]] = r["size"]
    assert len(size) == docs.count() and all(taken[k] <= 3 * size[k] for k in size)
    by_source, target = Counter(), {r["source"]: r["target"] for r in mixed}
    for r in mixed:
        by_source[r["source"]] += r["taken"]
    assert all(0 <= by_source[s] - target[s] < 1 for s in target)
    assert mixing.mixed_documents(docs, lambda n: 1).columns == docs.columns
    assert mixing.mix_sources(mixing.word_counts(none), lambda n: 1).count() == 0
    assert mixing.capped_targets([10, 100, 0], [5, 1, 1]) == [30.0, 80.0, 0.0]


def test_small_sources_stay_in_the_mix(spark):
    rows = [(k, "word " * 100, f"source {k}") for k in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert sorted(mixing.mixed_documents(docs, lambda n: 1).collect()) == rows


def test_packing_uses_every_token_once(docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = {r.doc_id: r.text for r in docs.collect()}
    pieces = packing.pack_documents(docs.dropDuplicates(), path).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["id"]].append(p)
        by_sequence[p["sequence_id"]].append(p)
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END], "<u4")
        at = 0
        for p in sorted(by_doc[i], key=lambda p: p["start"]):
            assert p["start"] == at and p["doc_tokens"] == len(ids)
            at += p["length"]
            assert p["ids_crc32"] == zlib.crc32(ids[p["start"]:at].tobytes())
        assert at == len(ids)
    for sequence in by_sequence.values():
        at = 0
        for p in sorted(sequence, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at == sequence[0]["sequence_tokens"] <= 4096 and at & (at - 1) == 0
    assert packing.pack_documents(none, path).count() == 0


def test_fingerprints_recover_differences():
    found = fingerprints.passages([t or "" for t in _texts()])
    prints = fingerprints.fingerprints(found)
    for a, b, (only_a, only_b) in zip(found, found[1:], fingerprints.differences(prints[:-1], prints[1:]), strict=False):
        assert set(only_a) == set(a) - set(b) and set(only_b) == set(b) - set(a)
    assert fingerprints.likeness(prints[:2], prints[:2]) == [1.0, 1.0]


def test_passages_respect_paragraphs():
    one, two, joined = fingerprints.passages(["a b c", "x y\n\na b c\nz", "x y a b c z"])
    assert set(one) < set(two) and len(two) >= 3
    assert not set(one) & set(joined)


def test_edited_documents_and_their_fingerprints(spark, docs, none, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.document_fingerprints(spark, str(tmp_path)).collect()
    texts = [(r.doc_id, r.text or "") for r in docs.sort("doc_id").collect()]  # one id stands twice
    want = []
    for k, (i, text) in enumerate(texts):
        following = texts[(k + 1) % len(texts)][1]
        edited = text[:len(text) - len(text) // 4] + following[:len(text) // 4]
        want.append((i, len(text), hashlib.sha256(edited.encode()).hexdigest()))
    assert sorted((r.doc_id, r.n_chars, r.edited_sha256) for r in rows) == sorted(want)
    # The likeness follows from the returned columns alone.
    rows.sort(key=lambda r: (r.doc_id, -r.near_next))  # the first of two equal rows is followed by the second
    own, new = [r.fingerprint for r in rows], [r.edited_fingerprint for r in rows]
    assert fingerprints.likeness(own, new) == [r.near_edited for r in rows]
    assert fingerprints.likeness(own, own[1:] + own[:1]) == [r.near_next for r in rows]
    none.write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert queries.document_fingerprints(spark, str(tmp_path / "none")).count() == 0


def test_archives_round_trip(spark):
    html = ["<p>x</p>", None, "", "<p>x</p>", "é\r\n\r\n" * 9_000]
    pages = spark.createDataFrame([(k, [None, "http://e.example/a b\r\n"][k % 2], h) for k, h in enumerate(html)],
                                  "page_id long, url string, html string")
    index = warc.write_archives(pages)
    read = {r["page_id"]: r for r in warc.read_archives(index).collect()}
    for k, h in enumerate(html):
        latest = max(j for j, other in enumerate(html) if (other or "") == (h or ""))
        assert read[k]["payload_bytes"] == len((h or "").encode())
        assert read[k]["refers_to"] == (None if latest == k else latest)
        assert latest != k or read[k]["payload"] == (h or "").encode()
    for place in index.collect():
        record = warc.read_record(place["archive"], place["frame_start"], place["offset"], place["length"])
        assert record == read[place["page_id"]].asDict()
    assert warc.read_archives(warc.write_archives(pages.limit(0))).count() == 0


def test_archives_are_read_by_several_tasks(spark):
    pages = spark.range(40, numPartitions=8).selectExpr("id AS page_id", "'u' AS url", "string(id) AS html")
    index = warc.write_archives(pages)
    assert index.select("archive").distinct().count() == 8
    assert warc.read_archives(index).select(F.spark_partition_id()).distinct().count() > 4


def test_s3_addresses_are_understood():
    assert warc._address("s3a://bucket/a.warc.zst") == "s3://bucket/a.warc.zst"
    assert warc._address("/folder/a.warc.zst") == "/folder/a.warc.zst"


def test_quality_on_held_out_texts(spark, docs, none):
    rng = random.Random(3)
    good = [" ".join(rng.choices(["river", "stone", "walk", "light", "paper", "house"], k=40)) for _ in range(80)]
    texts, labels = good + [t.replace(" ", "### ") for t in good], [1] * 80 + [0] * 80
    model = quality.fit(texts[::2], labels[::2])
    assert ((model.scores(texts[1::2]) >= 0.5) == np.array(labels[1::2], bool)).all()
    scores = [r[0] for r in docs.select(model.score(docs["text"])).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    assert quality.fit([], []).scores([None, "x"]).tolist() == [0.5, 0.5]


def test_secret_scan_learns_from_findings(spark, none):
    # Made-up credentials and order numbers; none of them is real.
    rng = random.Random(4)
    key = lambda: "".join(rng.choices("abcdefXYZ0123456789", k=24)) + "7"
    number = lambda: "".join(rng.choices("0123456789", k=18))
    known = [(k, "a/b", 0, key() if k % 2 else number(), "token" if k % 2 else "order", None, k % 2) for k in range(80)]
    model = secrets.train(spark.createDataFrame(known, secrets.FINDING + ", secret int"), ["order"], trees=10)
    texts = [(1, f"the token {key()} here", None), (2, f"your order {number()} left", "x"), (3, None, None)]
    found = secrets.candidates(spark.createDataFrame(texts, "doc_id long, text string, source string"))
    assert {r["id"]: r["secret"] for r in secrets.judge(found, model, ["order"]).collect()} == {1: True, 2: False}
    assert secrets.candidates(none).count() == 0


@pytest.mark.parametrize("text, candidate", [
    # Made-up credentials; none of them is real.
    ("api-key=Abc123Def456Ghi789", "Abc123Def456Ghi789"),
    ("run --token=Abc123Def456Ghi789 now", "Abc123Def456Ghi789"),
    ("spring.datasource.password=tiger", "tiger"),
    ("x-trace:Abc123Def456Ghi789", "Abc123Def456Ghi789"),
    ("seen QwErTyUiOpAsDfGhJk there", "QwErTyUiOpAsDfGhJk"),
    ('{"Password": "blue horse!"}', "blue horse!"),
    ("my password is h0rse!", "h0rse!"),
    ("h0rse! is the password", "h0rse!"),
    ("?pass=h0rse&page=2", "h0rse"),
    ("token password h0rse", "h0rse"),
    ("key: QWJjMTIzRGVmNDU2R2g3OA==", "QWJjMTIzRGVmNDU2R2g3OA=="),
])
def test_secret_candidates(text, candidate):
    found = {word: start for start, word, _, _ in secrets._possible(text)}
    assert found[candidate] == text.index(candidate)
