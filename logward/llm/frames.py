"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logward.sources.tables import stored

#: White space between words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = r" \t-\r"


def with_running_start(df: DataFrame, group: str, key: str, size: Column | str,
                       rows: int, rows_per_block: int = 5_000, start: str = "start") -> DataFrame:
    """Add ``start``: the sum of ``size`` over the group's earlier rows by ``key``.

    ``key`` is a uniformly random long, so its leading bits cut every group
    into blocks of about ``rows_per_block`` rows. Sums run inside blocks and
    over block totals, never over a whole group in one task. ``rows`` is
    the number of rows in the largest group. ``df`` is read twice and must
    hold fixed rows; ``group`` must not be null.
    """
    bits = max(0, math.ceil(math.log2(max(1, rows / rows_per_block))))
    block = F.shiftrightunsigned(key, 64 - bits) if bits else F.lit(0).cast("long")
    size = F.col(size) if isinstance(size, str) else size
    earlier = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (df.groupBy(group, block.alias("_block")).agg(F.sum(size).alias("_total"))
              .withColumn("_before", F.coalesce(F.sum("_total").over(earlier), F.lit(0)))
              .drop("_total"))
    blocks = stored(blocks, "block-starts")
    inside = (Window.partitionBy(group, "_block").orderBy(key)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (df.withColumn("_block", block).join(blocks, [group, "_block"])
            .withColumn(start, F.col("_before") + F.coalesce(F.sum(size).over(inside), F.lit(0)))
            .drop("_block", "_before"))


#: Bits of an id map, 8 MB in all.
MAP_BITS = 1 << 26


def id_map(ids: DataFrame, place: Column | None = None) -> np.ndarray:
    """A bit map of hashed ids (column ``id``) for ``in_map``, of fixed size however many there are.

    Every id of the table is in the map. The fuller it is, the more other
    ids are by chance. ``place`` is by default ``map_place()``.
    """
    cells = (ids.select((map_place() if place is None else place).alias("place"))
             .select(F.floor(F.col("place") / 64).alias("cell"), F.expr("shiftleft(1L, int(place % 64))").alias("bit"))
             .groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow())
    held = np.zeros(MAP_BITS // 64, np.int64)
    held[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return held.view(np.uint8)


def map_place() -> Column:
    """Where the row's ``id`` stands in an id map."""
    return F.pmod(F.xxhash64("id"), F.lit(MAP_BITS))


def in_map(held: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (held[places >> 3] >> (places & 7).astype(np.uint8)) & 1 == 1
