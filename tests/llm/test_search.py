"""Ranked search against scores computed for every item and document."""

import math
import random
import re
from collections import Counter

from logward.llm import queries, search


def _terms(text):
    folded = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)


def _ranking(docs, items, most):
    """``docs`` and ``items`` are lists of (id, text)."""
    counted = [(doc, Counter(_terms(text))) for doc, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    held = Counter(term for _, counts in counted for term in counts)
    out = set()
    for item, text in items:
        scores = []
        for doc, counts in counted:
            score = 0
            for term in _terms(text):
                if counts[term]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[term] + 1)))
                    length = 100 - 25 + 25 * counts.total() * n_docs // n_terms
                    score += weight * (1_000_000_000 * counts[term] // (1000 * counts[term] + 12 * length))
            if score > 0:
                scores.append((-score, doc is None, doc or 0, doc))
        out |= {(item, rank, row[3], -row[0]) for rank, row in enumerate(sorted(scores)[:most], 1)}
    return out


def test_search_equals_brute_force(spark):
    rng = random.Random(8)
    words = ["Apple", "apple", "ÄPFEL", "äpfel", "x1", "don't", "foo_bar", *"abcdefghij"]
    docs = [(k, " ".join(rng.choices(words, k=rng.randrange(1, 30)))) for k in range(150)]
    docs += [(200, None), (201, ""), (202, " -- "), (None, "apple pie"), (203, "apple pie"), (204, "a " * 40_000)]
    docs += docs[:3]
    items = [(1, "Apple APPLE b"), (2, None), (3, "?!"), (4, "äpfel ÄPFEL x1 x1 x1"), (5, "unseen"), (6, "pie")]
    frame = spark.createDataFrame([(*d, "p", "q") for d in docs],
                                  "doc_id long, text string, item string, score string").repartition(5)
    asked = spark.createDataFrame([(*i, "r") for i in [*items, items[0]]], "item_id long, text string, id string")
    for block_bytes in (search.BLOCK_BYTES, 20):
        found = search.search(frame, asked, 7, block_bytes=block_bytes).collect()
        assert {tuple(r) for r in found} == _ranking(docs, items, 7)
        assert len(found) == len({(r["item_id"], r["rank"]) for r in found})
    assert search.search(frame.limit(0), asked).count() == search.search(frame, asked.limit(0)).count() == 0


def test_query_on_stored_documents(spark, data_root):
    folder = f"{data_root}/odd"
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{folder}/{table}.parquet").select(key, "text").collect()]
                   for table, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    found = queries.documents_like_benchmark(spark, folder)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in found.collect()} == _ranking(docs, items, 20)
