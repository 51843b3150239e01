"""Text statistics against plain counting; learned rules on texts made up for the test."""

import random
import re

import numpy as np

from logward.llm import queries, rules


def _counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    seen, twice = set(), set()
    for window in windows:
        (twice if window in seen else seen).add(window)
    inside = {k + n for k, window in enumerate(windows) if window in twice for n in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(inside))


def test_counts_equal_plain_counting():
    rng = random.Random(4)
    texts = [None, "", " \n\v", "Wörter  und mehr Wörter\x1c", "a b c d e f g h", "a b c d e f g h " * 2,
             "x " * 9, "<b>1 & 2</b>\n<b>1 & 2</b>\n\n \n<b>1 & 2</b>\r\n"]
    texts += ["\n".join(" ".join(rng.choices("abc", k=rng.randrange(12))) for _ in range(9)) for _ in range(60)]
    for text in texts:
        assert rules.text_counts(text)[:5] == _counts(text)


def test_rules_find_the_thresholds_behind_the_labels():
    rng = np.random.default_rng(5)
    table = {name: rng.random(6_000) for name in ("words", "capitals per letter", "repeated lines")}
    bad = ((table["words"] < 0.2) & (table["repeated lines"] >= 0.5)) | (table["capitals per letter"] >= 0.9)
    learned = rules.learn({name: v[:3_000] for name, v in table.items()}, bad[:3_000])
    rejected = np.logical_or.reduce([rules._all(rule, table) for rule in learned.rules])[3_000:]
    assert (rejected == bad[3_000:]).mean() > 0.97
    assert rules.learn(table, np.zeros(6_000, bool)).rules == []


def test_column_follows_the_rules_in_order(spark):
    learned = rules.DecisionList([[rules.Condition("symbols per word", True, 0.5), rules.Condition("words", False, 5)],
                                  [rules.Condition("words", False, 9)]])
    docs = spark.createDataFrame([(1, "a# b#"), (2, "a b"), (3, "a# " * 20), (3, "a# " * 20), (4, None), (5, "")],
                                 "doc_id long, text string")
    got = rules.count_texts(docs).select("id", learned.rule_number().alias("rule")).collect()
    assert sorted(map(tuple, got), key=str) == [(1, 1), (2, 2), (3, None), (3, None), (4, 2), (5, 2)]
    assert str(learned).splitlines()[1] == "reject if words < 9"
    assert rules.count_texts(docs.limit(0)).where(rules.DecisionList().rule_number().isNull()).count() == 0


def test_query_on_stored_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    quality = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = queries.rule_filtered_documents(spark, folder).collect()
    assert {r["doc_id"]: tuple(r)[1:6] for r in rows} == {doc: _counts(text) for doc, text in texts.items()}
    for r in rows:
        assert r["base_failed"] == (r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"])
        assert r["kept"] == (not r["base_failed"] and r["rule"] is None)
    judged = [(r["kept"], quality[r["doc_id"]]) for r in rows if r["doc_id"] in quality and not r["base_failed"]]
    assert sum(kept == good for kept, good in judged) > 0.98 * len(judged)
