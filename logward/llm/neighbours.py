"""Each document with the one that follows it by id, without sorting texts globally."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logward.sources.tables import stored


#: Ids in one run of neighbours, as a power of two.
SPAN_BITS = 10
#: Texts described together.
RUN = 128


def map_neighbours(docs: DataFrame, describe: Callable[[list[int], list[str]], pa.RecordBatch],
                   schema: str) -> DataFrame:
    """Apply ``describe`` to runs of ``docs(id, text)`` in ascending id order.

    ``describe(ids, texts)`` gets one text more than ids: the text that
    follows the last id. After the last document comes the first. Texts are
    shuffled once, by spans of ids; only the first document of each span is
    copied to the span before it. Null texts are empty. A null id counts as
    the smallest one (-2^63, which is also passed on). Rows that repeat an id
    follow one another by text.
    """
    docs = docs.select(F.coalesce(F.col("id").cast("long"), F.lit(-1 << 63)).alias("id"),
                       F.coalesce("text", F.lit("")).alias("text"))
    span = F.shiftright("id", SPAN_BITS)
    spans = docs.groupBy(span.alias("span")).agg(F.min("id").alias("id"))
    order = Window.orderBy("span")  # one narrow row per span
    before = F.coalesce(F.lag("span").over(order), F.max("span").over(Window.partitionBy(F.lit(0))))
    firsts = stored(spans.select("id", before.alias("span")), "first-ids")
    copied = (docs.join(firsts, "id").groupBy("span", "id").agg(F.min("text").alias("text"))
              .select("span", F.lit(True).alias("next"), "id", "text"))
    rows = (docs.select(span.alias("span"), F.lit(False).alias("next"), "id", "text").union(copied)
            .repartition("span").sortWithinPartitions("span", "next", "id", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        texts: list[str] = []
        for batch in batches:
            for _, is_next, name, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                texts.append(text)
                if not is_next:
                    ids.append(name)
                if is_next or len(ids) > RUN:
                    known = ids if is_next else ids[:-1]
                    if known:
                        yield describe(known, texts)
                    ids, texts = ([], []) if is_next else (ids[-1:], texts[-1:])
    return rows.mapInArrow(run, schema)
