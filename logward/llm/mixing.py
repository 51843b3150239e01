"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots, each of the same number of words. Slot i is
the point i x golden ratio (mod 1) of a low-discrepancy sequence; the
cumulative target weights map it to a source. So after any number of slots,
each source has had its share to within a few slots, without random drift.

The documents of a source, in shuffled order, form one endless stream of
words. The source's r-th slot takes the r-th block of that stream, until the
target is reached. A source with a target above its size is therefore
repeated evenly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logward.llm.frames import BLANKS, with_running_start
from logward.sources.tables import stored

#: Words of one slot, slots placed by one row of work, and passes over a source at most.
BLOCK_WORDS = 256
CHUNK_SLOTS = 1 << 16
MOST_PASSES = 3

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)  # 2^64 / golden ratio, odd


def word_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """``(id, source, size)``: the words (runs of non-blanks) of each text; null has none."""
    words = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(f"[^{BLANKS}]+"))
    return docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                       words.cast("long").alias("size"))


def capped_targets(sizes: list[int], weights: list[int], most: int = MOST_PASSES) -> list[float]:
    """Share the total size by weight; no target exceeds ``most`` times its source's size.

    What a capped source leaves is shared out again among the others.
    """
    targets = [0.0] * len(sizes)
    left, free = float(sum(sizes)), set(range(len(sizes)))
    while free:
        unit = left / sum(weights[k] for k in free)
        over = {k for k in free if unit * weights[k] > most * sizes[k]}
        for k in over or free:
            targets[k] = float(most * sizes[k]) if over else unit * weights[k]
        if not over:
            break
        left -= sum(targets[k] for k in over)
        free -= over
    return targets


def _slots(ends: np.ndarray, slots: int, counting: bool
           ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sources of the slots of each chunk: their number per source, or each with its rank."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                slot = np.arange(row["chunk"] * CHUNK_SLOTS, min(slots, (row["chunk"] + 1) * CHUNK_SLOTS))
                number = np.searchsorted(ends, (slot.astype(np.uint64) + np.uint64(1)) * _GOLDEN, "right")
                counts = np.bincount(number, minlength=len(ends) + 1)
                if counting:
                    held = np.flatnonzero(counts)
                    columns = {"chunk": np.full(len(held), row["chunk"]), "number": held,
                               "slots": counts[held]}
                else:
                    order = np.argsort(number, kind="stable")
                    rank = np.arange(len(slot)) - np.repeat(np.cumsum(counts) - counts, counts)
                    before = np.zeros(len(counts), np.int64)
                    for had in row["had"]:
                        before[had["number"]] = had["before"]
                    columns = {"number": number[order], "block": rank + before[number[order]],
                               "slot": slot[order]}
                yield pa.RecordBatch.from_pydict({k: pa.array(v, pa.int64()) for k, v in columns.items()})
    return place


def schedule(docs: DataFrame, targets: list[float]) -> DataFrame:
    """``(number, block, slot)``: the source and the block of its stream that each slot takes.

    Blocks that a source needs for its target beyond its slots (one or two,
    as a rule) follow in slots of their own at the end.
    """
    spark = docs.sparkSession
    total = sum(targets)
    slots = int(np.ceil(total / BLOCK_WORDS))
    shares = np.cumsum(targets)[:-1] / (total or 1)
    ends = np.array([min(int(share * 2.0 ** 64), (1 << 64) - 1) for share in shares], np.uint64)
    chunks = spark.range(-(-slots // CHUNK_SLOTS)).withColumnRenamed("id", "chunk")
    counts = chunks.mapInArrow(_slots(ends, slots, True), "chunk long, number long, slots long")
    earlier = Window.partitionBy("number").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    had = (counts.withColumn("before", F.coalesce(F.sum("slots").over(earlier), F.lit(0)))
           .groupBy("chunk").agg(F.collect_list(F.struct("number", "before")).alias("had")))
    placed = {r["number"]: r["slots"] for r in counts.groupBy("number").agg(F.sum("slots").alias("slots")).collect()}
    missing = [(number, block) for number, target in enumerate(targets)
               for block in range(placed.get(number, 0), -(-int(np.ceil(target)) // BLOCK_WORDS))]
    columns = "number long, block long, slot long"
    return had.mapInArrow(_slots(ends, slots, False), columns).union(
        spark.createDataFrame([(*block, slots + k) for k, block in enumerate(missing)], columns))


def mix_sources(counts: DataFrame, weigh: Callable[[int], int], seed: int = 0) -> DataFrame:
    """Mix ``counts(id, source, size)``; one row per piece of a document in a slot.

    ``weigh`` gives the weight of the n-th source (from 0, by code point,
    null last). Targets share the total size by weight, at most
    ``MOST_PASSES`` times each source. Returns ``row, id, source, size,
    source_size, target, slot, taken, opens``: ``taken`` words of the
    document stand in that slot, its first word among them if ``opens``.
    ``row`` numbers the rows of ``counts``, so repeated ids stay apart. A document outside the mix has one row with a null
    slot and 0 taken. The shuffle depends on ids and ``seed`` alone, so
    reruns agree. The driver holds one row per source.
    """
    counts = stored(counts.withColumn("row", F.monotonically_increasing_id()), "word-counts")
    sources = sorted(counts.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect(),
                     key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    targets = capped_targets([r["size"] for r in sources], [weigh(k) for k in range(len(sources))])
    table = counts.sparkSession.createDataFrame(
        [(k, r["source"], r["size"], t) for k, (r, t) in enumerate(zip(sources, targets, strict=True))],
        "number long, source string, source_size long, target double")
    keyed = (counts.join(F.broadcast(table), counts["source"].eqNullSafe(table["source"]))
             .drop(table["source"]).withColumn("order", F.xxhash64(F.lit(seed), "id", "size")))
    placed = with_running_start(keyed, "number", "order", "size", max([1, *(r["rows"] for r in sources)]))

    # Each pass over the stream puts the document at another place, as far as the target goes.
    passes = F.explode(F.sequence(F.lit(0), F.lit(MOST_PASSES - 1)))
    begin = F.col("pass") * F.col("source_size") + F.col("start")
    end = F.least(begin + F.col("size"), F.ceil("target"))
    pieces = (placed.withColumn("pass", passes).withColumns({"begin": begin, "end": end})
              .where("end > begin")
              .withColumn("block", F.explode(F.sequence(F.floor(F.col("begin") / BLOCK_WORDS),
                                                        F.floor((F.col("end") - 1) / BLOCK_WORDS)))))
    taken = (F.least("end", (F.col("block") + 1) * BLOCK_WORDS)
             - F.greatest("begin", F.col("block") * BLOCK_WORDS))
    mixed = (pieces.withColumn("taken", taken).join(schedule(counts, targets), ["number", "block"])
             .select("row", "slot", "taken", F.col("begin").between(
                 F.col("block") * BLOCK_WORDS, (F.col("block") + 1) * BLOCK_WORDS - 1).alias("opens")))
    return (keyed.select("row", "id", "source", "size", "source_size", "target").join(mixed, "row", "left")
            .withColumn("taken", F.coalesce("taken", F.lit(0)).cast("long")))


def mixed_documents(docs: DataFrame, weigh: Callable[[int], int], id_col: str = "doc_id",
                    text_col: str = "text", source_col: str = "source", seed: int = 0) -> DataFrame:
    """The whole documents of the mix, with their columns as they were.

    A document appears once for each slot that takes its first word, so
    documents of a source with a low target may be left out and others
    repeat. Documents without words are not part of a mix. Rows with the
    same id share its appearances evenly.
    """
    mixed = mix_sources(word_counts(docs, id_col, text_col, source_col), weigh, seed)
    share = F.count_if("opens") / F.count_distinct("row")
    times = mixed.groupBy("id").agg(F.ceil(share).cast("int").alias("times")).where("times > 0")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"))
    return (rows.join(times, "id").select("row", F.explode(F.array_repeat(F.lit(0), F.col("times"))))
            .select("row.*"))
