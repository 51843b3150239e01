"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least 80 %. The join finds, for each set, the sets that
share enough shingles with it (the T-occurrence problem) and runs in three
steps, each linear in the table:

1. *Screen.* Of a set of n shingles at most a fifth can be missing from a
   partner. So among the n/5 + t shingles with the smallest hashes, its
   head, at least t are also in the partner's head. Sets without t such
   shared shingles have no partner and drop out; most texts do.
2. *Group.* For each remaining set the screen is repeated with a larger t,
   and the inverted lists of its shared head shingles are ordered by length. Partners share t lists, so they share
   one even without the t - 1 longest. Every list left names its hub, the
   set best covered by shared shingles, and linked sets meet in at least
   one hub's group. Near copies of one text meet in the group of that text.
3. *Search.* Inside a group the DivideSkip method finds the links: it merges
   the short inverted lists, and binary-probes the long ones only for the
   candidates that the short ones yield. The hub is searched first. Members
   linked to the hub are connected already, so only the others search the
   rest of the group. Groups are cut into blocks of bounded size. Most
   groups are a single block, which one task settles; only members of
   larger groups are sent out again, to search the other blocks.

Equal sets are one set throughout: copies never multiply. Shingles are
compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logward.llm.frames import id_map, in_map, map_place
from logward.llm.shingles import shingle_sets
from logward.operators.components import connected_components
from logward.sources.tables import stored

WIDTH = 5
PERCENT = 80
#: Divisors of the head's size (t = n / divisor): a small head screens all
#: texts, a larger one sifts what is left more finely.
SCREEN, GROUP = 20, 5
#: Sets in one block of a group; a search holds two blocks in memory.
BLOCK_SETS = 500


def _texts(column: pa.Array) -> list[bytes]:
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def least_overlap(n: np.ndarray | int) -> np.ndarray | int:
    """Shingles that a set of ``n`` shares with any partner, at least."""
    return -(-PERCENT * n // 100)


def head(shingles: np.ndarray, part: int) -> np.ndarray:
    """The smallest hashes of a set: any partner's head holds at least n / ``part`` of them."""
    n = len(shingles)
    return shingles[:n - least_overlap(n) + n // part + 1]


def head_overlap(n: Column, part: int) -> Column:
    """Head shingles that a set of ``n`` shares with its smallest possible partner, at least."""
    return (F.floor(F.ceil(n * PERCENT / 100) / part) + 1).cast("int")


def _list_array(parts: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    values = np.concatenate([*parts, np.empty(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))


def _digest(shingles: np.ndarray) -> int:
    return int(np.array(xxhash.xxh3_64_intdigest(shingles.tobytes()), np.uint64).view(np.int64))


def _heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per set its digest, and the head shingles to look up elsewhere.

    A shingle goes out for two of a batch's sets at most. That is enough to
    show that others share it; further sets of the batch count it as shared
    at once (``known``). So a shingle in a third of all texts still sends
    two rows a batch. A set with nothing left to look up asks for its digest.
    """
    for batch in batches:
        sets = list(shingle_sets(_texts(batch.column(1)), WIDTH))
        digests = np.array([_digest(s) for s in sets], np.int64)
        _, first = np.unique(digests, return_index=True)
        heads = [np.empty(0, np.uint64)] * len(sets)
        for k in first:
            heads[k] = head(sets[k], SCREEN)
        owner = np.repeat(np.arange(len(sets)), [len(h) for h in heads])
        every = np.concatenate([*heads, np.empty(0, np.uint64)])
        order = np.argsort(every, kind="stable")
        every, owner = every[order], owner[order]
        new = np.diff(every, prepend=~every[:1]) != 0
        nth = np.arange(len(every)) - np.flatnonzero(new)[np.cumsum(new) - 1]
        known = np.bincount(owner[nth >= 2], minlength=len(sets))
        every, owner = every[nth < 2], owner[nth < 2]
        order = np.argsort(owner, kind="stable")
        asked = np.split(every[order], np.cumsum(np.bincount(owner, minlength=len(sets)))[:-1])
        asked = [digests[k:k + 1].view(np.uint64) if known[k] and not len(a) else a for k, a in enumerate(asked)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(digests), pa.array(known, pa.int64()), _list_array(asked)], ["digest", "known", "asked"])


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document its set's size and digest."""
    for batch in batches:
        sets = list(shingle_sets(_texts(batch.column(1)), WIDTH))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
             pa.array([_digest(s) for s in sets], pa.int64())], ["id", "n", "digest"])


def _whole_sets(screened: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The sets of the texts whose ids are in the map ``screened``."""
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(in_map(screened, batch.column("place").to_numpy())))
            sets = list(shingle_sets(_texts(batch.column("text")), WIDTH))
            yield pa.RecordBatch.from_arrays(
                [pa.array([_digest(s) for s in sets], pa.int64()), _list_array([head(s, GROUP) for s in sets]),
                 pa.array([s.tobytes() for s in sets], pa.binary())],
                ["digest", "head", "shingles"])
    return whole


def occurrence_links(index: list[np.ndarray], queries: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Pairs (query, index) of linked sets, by T-occurrence search with DivideSkip.

    Of the inverted lists of a query that must share T shingles, the T - 1
    longest are set aside. A partner is then in one of the others at
    least; those are merged, and the candidates are looked up in the long
    lists by binary search.
    """
    if not index:
        return
    sizes = np.array([len(s) for s in index])
    shingles = np.concatenate([*index, np.empty(0, np.uint64)])
    owner = np.repeat(np.arange(len(index)), sizes)
    order = np.argsort(shingles, kind="stable")
    owner = owner[order]
    names, begin = np.unique(shingles[order], return_index=True)
    ends = np.append(begin[1:], len(owner))
    place = np.repeat(np.arange(len(names)), ends - begin) * len(index) + owner  # ascending
    for q, query in enumerate(queries):
        found = np.searchsorted(names, query)
        found = found[(found < len(names)) & (names[np.minimum(found, len(names) - 1)] == query)]
        need = int(least_overlap(len(query)))
        if not need or len(found) < need:
            continue
        found = found[np.argsort(ends[found] - begin[found], kind="stable")]
        short, long = found[:len(found) - need + 1], found[len(found) - need + 1:]
        merged = np.bincount(np.concatenate([owner[begin[k]:ends[k]] for k in short]),
                             minlength=len(index))
        near = np.flatnonzero((merged > 0) & (PERCENT * np.maximum(sizes, len(query))
                                              <= 100 * np.minimum(sizes, len(query))))
        if not len(near):
            continue
        probes = long[:, None] * len(index) + near
        at = np.minimum(np.searchsorted(place, probes), len(place) - 1)
        overlap = merged[near] + (place[at] == probes).sum(axis=0)
        for k in near[100 * overlap >= PERCENT * (len(query) + sizes[near] - overlap)]:
            yield q, int(k)


def _search(group: pa.Table) -> pa.Table:
    """Links between a group's queries and its block of sets, and inside the block.

    Inside the block only those sets search that no query is linked to. When
    the queries are not the hub, they have been through that already.
    """
    asks = np.array(group.column("asks").to_pylist(), bool)
    digests = group.column("digest").to_numpy()
    hub = group.column("hub")[0].as_py()
    sets = [np.frombuffer(s, np.uint64) for s in group.column("shingles").to_pylist()]
    block, held = [s for s, a in zip(sets, asks, strict=True) if not a], digests[~asks]
    links = [(digests[asks][q], held[k]) for q, k in occurrence_links(
        block, [s for s, a in zip(sets, asks, strict=True) if a])]
    if hub in digests[asks]:
        alone = np.flatnonzero(~np.isin(held, [b for _, b in links]))
        links += [(held[alone[q]], held[k]) for q, k in occurrence_links(block, [block[k] for k in alone])]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"hub": pa.array(np.full(len(a), hub), pa.int64()),
                     "a": a, "b": b}).filter(pa.array(a != b))


def _each(count: str) -> Column:
    """One row for every number from 0 to ``count`` - 1."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))


def _links(members: DataFrame, queries: DataFrame, sets: DataFrame) -> DataFrame:
    """Search ``queries(hub, digest)`` in the groups ``members(hub, digest)``, block by block."""
    per_hub = members.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("blocks"))
    asked = queries.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("rounds"))
    grid = stored(per_hub.join(asked, "hub"), "near-grid")
    held = members.join(grid, "hub").select(
        "hub", "digest", F.pmod("digest", "blocks").alias("block"), _each("rounds").alias("round"),
        F.lit(False).alias("asks"))
    asking = queries.join(grid, "hub").select(
        "hub", "digest", _each("blocks").alias("block"), F.pmod("digest", "rounds").alias("round"),
        F.lit(True).alias("asks"))
    return (stored(held.union(asking), "near-blocks").join(sets.select("digest", "shingles"), "digest")
            .groupBy("hub", "block", "round").applyInArrow(_search, "hub long, a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id that links reach from the document,
    itself included. Texts that are null or without words have no shingles
    and are linked with nothing. Repeated rows belong to one component.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sizes = stored(texts.mapInArrow(_sizes, "id long, n long, digest long"), "set-sizes")

    # Screen: sets with enough head shingles that another set shares. Texts are
    # hashed again for it, as the heads of all sets would fill the disk.
    lists = Window.partitionBy("shingle")
    shared = (texts.mapInArrow(_heads, "digest long, known long, asked array<long>")
              .select("digest", "known", F.posexplode("asked").alias("place", "shingle"))
              .withColumn("known", F.when(F.col("place") == 0, F.col("known")).otherwise(0))  # one row of a set is enough
              .withColumns({"low": F.min("digest").over(lists), "high": F.max("digest").over(lists)})
              .where("low < high OR known > 0")
              .groupBy("digest", "shingle").agg(F.max("known").alias("known"), F.max(F.expr("low < high")).alias("common"))
              .groupBy("digest").agg((F.count_if("common") + F.max("known")).alias("shared")))
    classes = sizes.where("n > 0").groupBy("digest").agg(F.min("id").alias("id"), F.first("n").alias("n"))
    screened = stored(classes.join(shared, "digest")
                      .where(F.col("shared") >= head_overlap(F.col("n"), SCREEN))
                      .select("id"), "screened-sets")
    # Texts are never shuffled. A text that the map lets pass by chance has no partner, or is a copy.
    found = stored(texts.select(map_place().alias("place"), "text")
                   .mapInArrow(_whole_sets(id_map(screened)), "digest long, head array<long>, shingles binary")
                   .where(F.length("shingles") > 0), "found-sets")
    copied = stored(found.groupBy("digest").agg(F.count("*").alias("rows")).where("rows > 1").select("digest"),
                    "copied-sets")
    sets = found
    if not copied.isEmpty():
        # Only sets with copies are stored again.
        single = stored(found.join(copied, "digest", "left_semi").dropDuplicates(["digest"]), "single-sets")
        sets = found.join(copied, "digest", "left_anti").unionByName(single)

    # Group: lists of the head shingles, without the longest of each set.
    heads_left = sets.select("digest", F.explode("head").alias("shingle"))
    lengths = stored(heads_left.groupBy("shingle").agg(F.count("*").alias("length")).where("length > 1"),
                     "list-lengths")
    asked = head_overlap(F.length("shingles") / 8, GROUP)
    by_set = (heads_left.join(lengths, "shingle").groupBy("digest")
              .agg(F.sort_array(F.collect_list(F.struct("length", "shingle"))).alias("lists"))
              .join(sets.select("digest", asked.alias("asked"), F.size("head").alias("heads")), "digest")
              .where(F.size("lists") >= F.col("asked")))
    short = stored(by_set.select(
        "digest", (F.size("lists") / F.col("heads")).alias("cover"),
        F.explode(F.slice("lists", F.lit(1), F.size("lists") - F.col("asked") + 1)).alias("list"))
        .select("digest", "cover", "list.shingle"), "short-lists")
    hubs = short.groupBy("shingle").agg(F.max(F.struct("cover", "digest")).alias("hub"))
    groups = stored(short.join(hubs, "shingle").select(F.col("hub.digest").alias("hub"), "digest")
                    .distinct(), "near-groups")

    # Search: each block from its hub; then, in groups of several blocks, the
    # members that the hub is not linked to search all of them.
    others = groups.where("hub != digest")
    to_hub = stored(_links(others, others.select("hub", F.col("hub").alias("digest")).distinct(), sets),
                    "hub-links")
    large = others.groupBy("hub").agg(F.count("*").alias("members")).where(F.col("members") > BLOCK_SETS)
    of_large = stored(others.join(large.select("hub"), "hub"), "large-groups")
    alone = of_large.join(to_hub.where("a = hub").select("hub", F.col("b").alias("digest")),
                          ["hub", "digest"], "left_anti")
    links = to_hub.unionByName(_links(of_large, alone, sets)).select("a", "b")
    joined = (connected_components(links).withColumnRenamed("node", "digest")
              .join(classes.select("digest", "id"), "digest"))
    smallest = joined.groupBy("component").agg(F.min("id").alias("component_id"))
    reached = joined.join(smallest, "component").select("digest", "component_id")
    names = stored(classes.select("digest", "id").join(reached, "digest", "left")
                   .select("digest", F.coalesce("component_id", "id").alias("component_id")), "near-classes")
    return (sizes.join(names, "digest", "left")
            .select("id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")))
