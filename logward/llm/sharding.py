"""Uniform shuffle of rows into shards of exact sizes.

Where a row goes is settled before any row moves. The rows of each input
partition are counted, and a communication matrix is drawn: how many rows
partition p sends to shard s. Drawn from the multivariate hypergeometric
distribution, the matrix is the one that a uniform permutation of all rows
would produce, with row sums equal to the partition sizes and column sums
equal to the shard sizes. Each partition permutes its rows locally and
deals them out by its line of the matrix; after the exchange each shard is
permuted again. The result is a uniform shuffle in one exchange, and shard
sizes differ by at most one row.

Rows stay in Spark's built-in functions throughout. The driver draws the
matrix from the partition counts alone (partitions x shards numbers).
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logward.llm.frames import with_running_start
from logward.sources.tables import stored


def hypergeometric(rng: np.random.Generator, marked: int, others: int, draws: int) -> int:
    """Marked items among ``draws`` taken from ``marked + others`` without replacement.

    By inversion over twelve standard deviations around the mean; weights
    follow from the ratio of neighbouring probabilities, so the population
    may have any size.
    """
    low, high = max(0, draws - others), min(draws, marked)
    if low == high:
        return low
    total = marked + others
    mean = draws * (marked / total)
    spread = 12 * np.sqrt(mean * (others / total) * ((total - draws) / max(1, total - 1))) + 3
    low, high = max(low, int(mean - spread)), min(high, int(mean + spread) + 1)
    k = np.arange(low, high, dtype=float)
    steps = np.log((marked - k) * (draws - k)) - np.log((k + 1) * (others - draws + k + 1))
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    chances = np.cumsum(np.exp(logs - logs.max()))
    return low + int(np.searchsorted(chances, rng.random() * chances[-1], side="right"))


def communication_matrix(sent: list[int], received: list[int],
                         rng: np.random.Generator) -> list[list[int]]:
    """How many rows each partition (``sent`` rows) gives each shard (``received`` rows)."""
    room, matrix = list(received), []
    for rows in sent:
        line, pool = [], sum(room)
        for shard, free in enumerate(room):
            taken = hypergeometric(rng, free, pool - free, rows)
            line.append(taken)
            pool -= free
            rows -= taken
            room[shard] -= taken
        matrix.append(line)
    return matrix


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0,
                        rows_per_block: int = 5_000) -> DataFrame:
    """Deal all rows of ``df`` into ``shards`` shards, uniformly at random.

    Returns ``row`` (the input row as a struct, so columns of any name are
    carried unchanged), ``shard`` (from 0) and ``slot`` (the row's place in
    its shard, without gaps from 0). Shard sizes differ by at most one row.
    Repeated rows are dealt out one by one, nulls are ordinary values, and
    an empty table gives an empty result.
    """
    spark = df.sparkSession
    place = F.monotonically_increasing_id()  # partition number, then place in the partition
    dealt = stored(
        df.select(F.struct("*").alias("row"), F.rand(seed).alias("r")).sortWithinPartitions("r")
        .select("row", F.shiftright(place, 33).alias("part"),
                place.bitwiseAND((1 << 33) - 1).alias("place")), "dealt-rows")
    sent = {r["part"]: r["rows"] for r in
            dealt.groupBy("part").agg(F.count("*").alias("rows")).collect()}
    total = sum(sent.values())
    received = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = communication_matrix(list(sent.values()), received, np.random.default_rng(seed))
    lines = [{"part": p, "ends": np.cumsum(m).tolist()} for p, m in zip(sent, matrix, strict=True)]
    ends = spark.sql("SELECT inline(from_json(:lines, 'array<struct<part: bigint, ends: array<bigint>>>'))",
                     args={"lines": json.dumps(lines)})
    sharded = dealt.join(ends, "part").select(
        "row", F.size(F.filter("ends", lambda end: end <= F.col("place"))).alias("shard"),
        F.xxhash64(F.lit(seed), "part", "place").alias("order"))
    placed = with_running_start(sharded, "shard", "order", F.lit(1), max(received), rows_per_block,
                                start="slot")
    return placed.select("row", "shard", F.col("slot").cast("long").alias("slot"))
