"""Exact de-duplication that stays even when one text fills a third of the table.

Texts are compared by the SHA-256 of their white-space-normalised form. A
Misra-Gries sketch per task finds every digest that may be frequent; exact
counts verify them, and the winners (the smallest id of each frequent
digest) are broadcast, so copies of a frequent text are settled in the
task that reads them. Only the remaining digests, none of them frequent,
are shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logward.llm.frames import BLANKS
from logward.sources.tables import stored

#: A digest is frequent when it holds at least this share of all rows. At
#: most 2 / FREQUENT_SHARE candidates can pass, which bounds the broadcast.
FREQUENT_SHARE = 1 / 1_000


def text_digest(text: Column) -> Column:
    """SHA-256 (lower-case hex) of the text with every run of white space as one blank.

    Null counts as the empty text. Single blanks are left alone, so the
    pattern only touches what changes.
    """
    runs = f"[{BLANKS[1:]}][{BLANKS}]*| [{BLANKS}]+"
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), runs, " ").cast("binary"), 256)


def misra_gries(counters: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per task: at most ``counters`` values with lower bounds of their counts.

    A value's bound is short of its count by at most rows / (counters + 1).
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in batches:
            for pair in batch.column(0).value_counts():
                held[pair["values"].as_py()] += pair["counts"].as_py()
            if len(held) > counters:
                cut = sorted(held.values(), reverse=True)[counters]
                held = Counter({value: n - cut for value, n in held.items() if n > cut})
        yield pa.RecordBatch.from_arrays(
            [pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())],
            ["digest", "low"])
    return sketch


def frequent_winners(digests: DataFrame, share: float = FREQUENT_SHARE) -> DataFrame:
    """``digests(id, digest)`` to ``(digest, keep_id, group_size)`` of the frequent digests.

    Every digest with at least ``share`` of the rows is found; counts and
    winners are exact.
    """
    total = digests.count()
    sketches = digests.select("digest").mapInArrow(misra_gries(int(2 / share)), "digest string, low long")
    candidates = (sketches.groupBy("digest").agg(F.sum("low").alias("low"))
                  .where(F.col("low") >= total * share / 2).select("digest"))
    winners = (digests.join(F.broadcast(candidates), "digest").groupBy("digest")
               .agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
               .where(F.col("group_size") >= total * share))
    return stored(winners, "frequent-digests")


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                share: float = FREQUENT_SHARE) -> DataFrame:
    """One row per document: ``id, keep_id, group_size, kept, digest``.

    Of equal texts the row with the smallest id stays (``kept``). Rows that
    repeat an id and its text are counted and marked alike. Null texts
    equal empty ones; a null id loses to any other.
    """
    digests = stored(docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest")),
                     "text-digests")
    winners = F.broadcast(frequent_winners(digests, share))
    same = Window.partitionBy("digest")
    rest = (digests.join(winners, "digest", "left_anti")
            .withColumns({"keep_id": F.min("id").over(same), "group_size": F.count("*").over(same)}))
    return (digests.join(winners, "digest").unionByName(rest)
            .select("id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "digest"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                share: float = FREQUENT_SHARE) -> DataFrame:
    """``docs`` without copies: one whole row per text, that with the smallest id.

    Copies of frequent texts are dropped before the shuffle. Columns come
    back as they were. Of rows that repeat an id and its text, one stays.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"),
                       text_digest(F.col(text_col)).alias("digest"))
    winners = frequent_winners(stored(rows.select("id", "digest"), "text-digests"), share)
    first = Window.partitionBy("digest").orderBy(F.col("id").asc_nulls_last())
    return (rows.join(F.broadcast(winners), "digest", "left")
            .where(F.col("group_size").isNull() | F.col("id").eqNullSafe(F.col("keep_id")))
            .withColumn("nth", F.row_number().over(first)).where("nth = 1").select("row.*"))
