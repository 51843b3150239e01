"""Ranked lexical search turned around: the items wait, the documents pass by.

An inverted index over the terms of the items (the queries) is small and
goes to every task. Each document's term counts stream through it once; per
item a heap of bounded size keeps the best documents so far, and the heaps
of all tasks are merged. Nothing is stored per document, however many there
are.

Items whose texts are too large together are searched in blocks, each with
an index of its own.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of item texts that are indexed together. Bounds what is sent to the tasks.
BLOCK_BYTES = 16 << 20
#: Letters and digits of ASCII, and everything beyond ASCII.
TERM = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Heaps of so many tasks are merged at once.
MERGED = 256


def term_counts(text: str | None) -> Counter[bytes]:
    """How often each term occurs in the whole text, A-Z taken as a-z."""
    return Counter(TERM.findall((text or "").encode("utf-8", "replace").lower()))


class ItemIndex:
    """For each term the items that hold it, and how often."""

    def __init__(self, texts: Sequence[str | None]):
        counts = [term_counts(text) for text in texts]
        self.size = len(texts)
        self.numbers = {term: n for n, term in enumerate(sorted(set().union(*counts)))}
        postings = sorted((self.numbers[term], item, times)
                          for item, held in enumerate(counts) for term, times in held.items())
        term, self.items, self.times = np.array(postings, np.int64).reshape(-1, 3).T.copy()
        self.starts = np.searchsorted(term, np.arange(len(self.numbers) + 1))

    def scores(self, terms: np.ndarray, worth: np.ndarray) -> np.ndarray:
        """Per item the sum of ``worth`` over its terms, repeats included."""
        sizes = self.starts[terms + 1] - self.starts[terms]
        places = np.arange(sizes.sum()) + np.repeat(self.starts[terms] - np.cumsum(sizes) + sizes, sizes)
        total = np.zeros(self.size, np.int64)
        np.add.at(total, self.items[places], np.repeat(worth, sizes) * self.times[places])
        return total


def corpus_statistics(docs: DataFrame, index: ItemIndex) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and per indexed term the documents that hold it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, with_terms, terms = Counter(), 0, 0
        for batch in batches:
            for text in batch.column("text"):
                counts = term_counts(text.as_py())
                with_terms += bool(counts)
                terms += counts.total()
                held.update(index.numbers[t] for t in counts.keys() & index.numbers.keys())
        held.update({-1: with_terms, -2: terms})
        yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.int64()), pa.array(held.values(), pa.int64())],
                                         ["term", "n"])
    sums = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = {row["term"]: row["n"] for row in sums.collect()}
    return found.get(-1, 0), found.get(-2, 0), np.array([found.get(n, 0) for n in range(len(index.numbers))], np.int64)


def _best(heaps: DataFrame, most: int, *group: str) -> DataFrame:
    order = Window.partitionBy("item", *group).orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return heaps.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _search_block(docs: DataFrame, texts: Sequence[str | None], most: int) -> DataFrame:
    """``item`` (place in ``texts``), ``id``, ``score`` and ``rank`` of each item's best documents."""
    index = ItemIndex(texts)
    with_terms, all_terms, holding = corpus_statistics(docs, index)
    weights = np.array([math.floor(1000 * math.log((2 * with_terms + 2) / (2 * df + 1)))
                        for df in holding.tolist()], np.int64)

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: list[list[tuple[int, float]]] = [[] for _ in texts]
        lowest = np.ones(len(texts), np.int64)  # the least score that may enter an item's heap
        for batch in batches:
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
                counts = term_counts(text.as_py())
                known = sorted(counts.keys() & index.numbers.keys())
                if not known:
                    continue
                terms = np.array([index.numbers[t] for t in known], np.int64)
                times = np.array([counts[t] for t in known], np.int64)
                length = 75 + 25 * counts.total() * with_terms // all_terms
                scores = index.scores(terms, weights[terms] * (10**9 * times // (1000 * times + 12 * length)))
                # Of equal scores the smaller id is better, and a null id is the worst.
                place = -math.inf if doc is None else -doc
                for item in np.flatnonzero(scores >= lowest).tolist():
                    heap = heaps[item]
                    if len(heap) < most:
                        heapq.heappush(heap, (int(scores[item]), place))
                    else:
                        heapq.heappushpop(heap, (int(scores[item]), place))
                    if len(heap) == most:
                        lowest[item] = max(1, heap[0][0])
        rows = [(item, None if place == -math.inf else -place, score)
                for item, heap in enumerate(heaps) for score, place in heap]
        yield pa.RecordBatch.from_arrays(
            [pa.array([row[k] for row in rows], pa.int64()) for k in range(3)], ["item", "id", "score"])

    heaps = docs.mapInArrow(stream, "item long, id long, score long")
    some = heaps.withColumn("tasks", F.floor(F.spark_partition_id() / MERGED))
    return _best(_best(some, most, "tasks"), most).drop("tasks")


def search(docs: DataFrame, items: DataFrame, most: int = 20, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``most`` best documents of each item: ``item_id, rank, id, score``.

    A term counts more the fewer documents hold it, and less with each
    repeat and in longer documents (BM25 in whole numbers). Only documents
    with a score above 0 are ranked; of equal scores the smaller id comes
    first. Texts without terms, null ones included, find nothing and are
    never found. A repeated document is ranked as often as it occurs; items
    that share an id are one item with the terms of all their distinct
    texts. Ids of documents are whole numbers.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    items = (items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")).distinct()
             .groupBy("item_id").agg(F.concat_ws("\n", F.sort_array(F.collect_list("text"))).alias("text")))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil((size + 1) / block_bytes)
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        names = docs.sparkSession.createDataFrame(
            [(n, row["item_id"]) for n, row in enumerate(rows)], f"item long, item_id {dict(items.dtypes)['item_id']}")
        found.append(_search_block(docs, [row["text"] for row in rows], most).join(F.broadcast(names), "item"))
    return reduce(DataFrame.unionByName, found).select("item_id", "rank", "id", "score")
