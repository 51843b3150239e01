"""Removal of lines that repeat an earlier line of the corpus, exactly or nearly.

An exact set-similarity join: a line is the set of its words, ordered by
rarity. Two lines with a Jaccard similarity of 80 % share one of the rarest
fifth (the prefix filter). Their sizes, the places
of a shared word and a 128-bit sketch of each set bound the overlap still
possible (length, positional and bitmap filters). What passes is verified on the whole sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logward.llm.frames import MAP_BITS, id_map, in_map, map_place
from logward.llm.shingles import text_groups, word_hashes
from logward.sources.tables import stored

PERCENT = 80
#: Words are counted in this many cells (a power of two), so the table of counts never grows.
RARITY_BITS = 18
#: Lists of up to this many lines are settled where they are read; longer ones are joined by Spark.
SHORT_LIST = 500
#: A cell with more than this part of all words (one in so many) is crowded.
CROWDED = 1000

#: Parts of the longer sketch that pairs must pass before their whole sets are compared.
WIDE = ["wide0", "wide1", "wide2", "wide3"]
#: The same sketch folded to half its length. It stands in every list, so long lines are told apart before a pair is written.
SKETCH = {"sketch0": ("wide0", "wide2"), "sketch1": ("wide1", "wide3")}
LIST_FIELDS = ["word", "digest", "n", "place", *SKETCH]
PAIRS_AND_LISTS = pa.schema([(c, pa.int32() if c in ("word", "place") else pa.int64()) for c in ["a", "b", *LIST_FIELDS]])


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Sequence[bytes]]]:
    """The first column and the texts in the second, a group of texts at a time."""
    for batch in batches:
        done = 0
        for texts in text_groups([t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]):
            yield batch.column(0).slice(done, len(texts)), texts
            done += len(texts)


def _line_sets(batches: Iterator[pa.RecordBatch],
               rarity: np.ndarray | None = None) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """For a group of texts at a time, the lines that have a word.

    Gives their document ids and line numbers, where the set of each line
    starts, and the sets one after the other: distinct word hashes, sorted,
    by the rank of their cells in ``rarity`` first if that is given.
    """
    for ids, texts in _groups(batches):
        lines = [t.split(b"\n") for t in texts]
        words, bounds = word_hashes([line for found in lines for line in found])
        # Small numbers are sorted faster.
        line = np.repeat(np.arange(len(bounds) - 1, dtype=np.min_scalar_type(len(bounds))), np.diff(bounds))
        rest = np.uint64(64 - RARITY_BITS)
        order = np.argsort(words if rarity is None else rarity[_cell(words)] << rest | words & (np.uint64(1) << rest) - np.uint64(1))
        order = order[np.argsort(line[order], kind="stable")]
        words = words[order]
        new = np.ones(len(words), bool)
        new[1:] = (words[1:] != words[:-1]) | (line[1:] != line[:-1])
        held, start = np.unique(line[new], return_index=True)
        row = np.repeat(np.arange(len(texts)), [len(found) for found in lines])
        number = np.concatenate([np.arange(len(found)) for found in lines])
        if len(held):
            yield ids.take(pa.array(row[held])), number[held], start, words[new]


def _digests(start: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.add.reduceat(words, start).view(np.int64)


def _lists(sizes: np.ndarray, words: np.ndarray) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(words))


def _cell(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - RARITY_BITS)).astype(int)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << RARITY_BITS, np.int64)
    for _, texts in _groups(batches):
        counts += np.bincount(_cell(word_hashes(texts)[0]), minlength=len(counts))
    held = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"cell": held, "n": counts[held]})


def _prefixes(counts: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per line its size, digest, longer sketch and rarest words (the last for the first of equal lines that are read together)."""
    rarity = np.empty(len(counts), np.uint64)
    rarity[np.argsort(counts, kind="stable")] = np.arange(len(counts))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, number, start, words in _line_sets(batches, rarity):
            size = np.diff(start, append=len(words))
            digests = _digests(start, words)
            bit, part = np.uint64(1) << (words & np.uint64(63)), words >> np.uint64(6) & np.uint64(3)
            wide = [np.bitwise_xor.reduceat(np.where(part == k, bit, np.uint64(0)), start) for k in range(len(WIDE))]
            length = np.zeros(len(size), int)
            first = np.unique(digests, return_index=True)[1]
            length[first] = size[first] + PERCENT * size[first] // -100 + 1
            place = np.arange(len(words)) - np.repeat(start, size)
            # Half a hash names a list. Words that share it only add pairs to verify.
            short = (words >> np.uint64(32)).astype(np.uint32).view(np.int32)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(number, pa.int64()), pa.array(size, pa.int64()), pa.array(digests),
                 _lists(length, short[place < np.repeat(length, size)]),
                 *[pa.array(w.view(np.int64)) for w in wide]],
                ["id", "line", "n", "digest", "prefix", *WIDE])
    return prefixes


def _whole(homes: np.ndarray, wanted: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Whole sets of the lines whose digest is in ``wanted``, from the texts whose place is in ``homes``."""
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (b.filter(pa.array(in_map(homes, b.column(0).to_numpy()))) for b in batches)
        for _, _, start, words in _line_sets(held):
            digests, size = _digests(start, words), np.diff(start, append=len(words))
            asked = in_map(wanted, digests & (MAP_BITS - 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(digests[asked]), _lists(size[asked], words[np.repeat(asked, size)].view(np.int64))], ["digest", "words"])
    return whole


def _possible(a: str, b: str) -> Column:
    """Whether line ``a`` stands before line ``b`` and may match it, as far as the filters tell."""
    of = lambda name: (F.col(f"{a}.{name}"), F.col(f"{b}.{name}"))
    (n, m), (i, j), (first, later) = of("n"), of("place"), of("first")
    differ = sum(F.bit_count(s.bitwiseXOR(t)) for s, t in map(of, SKETCH))
    # At 80 %, the overlap is at least 80/180 of both sizes together, and 20/180 of them differ at most.
    return ((first < later) & (100 * F.least(n, m) >= PERCENT * F.greatest(n, m))
            & ((100 + PERCENT) * F.least(n - i, m - j) >= PERCENT * (n + m))
            & ((100 + PERCENT) * differ <= (100 - PERCENT) * (n + m)))


def _pairs(entries: pa.Table) -> pa.Table:
    """Pairs ``a``, ``b`` of lines that the filters let pass, in lists sorted by word.

    The first word that a matching pair has in common passes; later ones need not.
    """
    by_size = np.lexsort([entries.column(c).to_numpy() for c in ("n", "word")])
    word, digest, n, place, *sketches = (entries.column(c).to_numpy()[by_size] for c in LIST_FIELDS)
    sketches = [s.view(np.uint64) for s in sketches]
    found, left, step = [], np.arange(len(word)), 0
    while len(left):
        step += 1
        left = left[left + step < len(word)]
        other = left + step
        # Sizes ascend, so a line is through once it meets one that is too long.
        near = (word[left] == word[other]) & (100 * n[left] >= PERCENT * n[other])
        left, other = left[near], other[near]
        both = n[left] + n[other]
        differ = sum(np.bitwise_count(s[left] ^ s[other]).astype(np.int64) for s in sketches)
        passed = (((100 + PERCENT) * np.minimum(n[left] - place[left], n[other] - place[other]) >= PERCENT * both)
                  & ((100 + PERCENT) * differ <= (100 - PERCENT) * both))
        found.append(np.sort([digest[left[passed]], digest[other[passed]]], axis=0))
    a, b = np.concatenate([*found, np.empty((2, 0), np.int64)], axis=1)
    return pa.table({"a": a, "b": b})


def _pairs_or_lists(crowded: np.ndarray, short_list: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """From entries sorted by word, the possible pairs of each short list.

    The entries of lists longer than ``short_list``, or of words in
    ``crowded`` cells, are given back as they are. No more than a short
    list and a batch are held at a time.
    """
    def rows(table: pa.Table) -> Iterator[pa.RecordBatch]:
        kept = {f.name: f.type for f in PAIRS_AND_LISTS}
        columns = [table.column(c) if c in table.column_names else pa.nulls(table.num_rows, t) for c, t in kept.items()]
        yield from pa.table(columns, PAIRS_AND_LISTS).to_batches()

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, long_word = None, None
        for batch in chain(batches, [None]):
            if batch is not None:
                batch = pa.Table.from_batches([batch])
                held = batch if held is None else pa.concat_tables([held, batch])
            if not held:
                continue
            word = held.column("word").to_numpy()
            start = np.flatnonzero(np.diff(word, prepend=~word[:1]) != 0)
            size = np.diff(start, append=len(word))
            long = (size > short_list) | (word[start] == long_word) | crowded[word[start].view(np.uint32) >> np.uint32(32 - RARITY_BITS)]
            # The last list may go on in the next batch, unless it is known to be long already.
            ended = len(word) if batch is None or long[-1] else start[-1]
            long_word = word[-1] if long[-1] else None
            in_long = np.repeat(long, size)[:ended]
            done, held = held.slice(0, ended), held.slice(ended)
            yield from rows(done.filter(pa.array(in_long)))
            yield from rows(_pairs(done.filter(pa.array(~in_long))))
    return settle


def _matching(pairs: DataFrame, firsts: DataFrame, docs: DataFrame) -> DataFrame:
    """Digests of the lines that match an earlier one, among ``pairs(a, b)`` of digests in any order."""
    known = lambda name: firsts.select(F.col("digest").alias(name), F.struct("n", *WIDE).alias(f"of_{name}"))
    differ = sum(F.bit_count(F.col(f"of_a.{w}").bitwiseXOR(F.col(f"of_b.{w}"))) for w in WIDE)
    pairs = stored(pairs.distinct().join(known("a"), "a").join(known("b"), "b")
                   .where((100 + PERCENT) * differ <= (100 - PERCENT) * (F.col("of_a.n") + F.col("of_b.n")))
                   .select("a", "b"), "line-pairs")
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("digest")).distinct()
                    .join(firsts.select("digest", "first"), "digest"),
                    "paired-lines")
    # Texts are not shuffled. What the maps let pass by chance finds no partner in the join.
    whole = _whole(id_map(wanted.select("first.id")), id_map(wanted, F.pmod("digest", F.lit(MAP_BITS))))
    sets = stored(docs.select(map_place().alias("place"), "text").mapInArrow(whole, "digest long, words array<long>")
                  .join(wanted, "digest").dropDuplicates(["digest"]), "line-sets")
    side = lambda name: sets.select(F.col("digest").alias(name), F.struct("first", "words").alias(f"of_{name}"))
    overlap = F.size(F.array_intersect("of_a.words", "of_b.words"))
    return stored(pairs.join(side("a"), "a").join(side("b"), "b")
                  .where((100 * overlap >= PERCENT * (F.size("of_a.words") + F.size("of_b.words") - overlap))
                         & (F.col("of_a.first") != F.col("of_b.first")))
                  .select(F.when(F.col("of_a.first") > F.col("of_b.first"), F.col("a")).otherwise(F.col("b"))
                          .alias("digest")).distinct(), "matching-lines")


def _matching_in_long_lists(lists: DataFrame, firsts: DataFrame, docs: DataFrame) -> DataFrame:
    """As ``_matching``, for the lines in long lists.

    A line that matches the earliest line of a list is settled; only the
    others look at whole lists. So a large group of near copies never forms
    all its pairs.
    """
    lists = stored(lists.join(firsts.select("digest", "first"), "digest").select("word", F.struct("first", *LIST_FIELDS[1:]).alias("b")), "long-lists")
    digests = lambda pairs: pairs.where(_possible("a", "b")).select(
        F.col("a.digest").alias("a"), F.col("b.digest").alias("b"))
    earliest = lists.groupBy("word").agg(F.min("b").alias("a"))
    settled = _matching(digests(lists.join(earliest, "word")), firsts, docs)
    others = lists.join(settled, F.col("b.digest") == settled["digest"], "left_anti")
    return settled.union(_matching(digests(lists.withColumnRenamed("b", "a").join(others, "word")), firsts, docs))


def repeated_lines(docs: DataFrame, short_list: int = SHORT_LIST) -> DataFrame:
    """``(id, line)`` of each line of ``docs(id, text)`` that matches an earlier one.

    Lines are numbered from 0 and ordered by document id, then number.
    A line without words matches none. A line of a repeated id may be given
    more than once.
    """
    counts = np.zeros(1 << RARITY_BITS, np.int64)
    cells = docs.mapInArrow(_count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    lines = stored(docs.mapInArrow(
        _prefixes(counts), "id long, line long, n long, digest long, prefix array<int>, "
        + ", ".join(f"{w} long" for w in WIDE)), "lines")
    # From here on equal lines are one row, however often they occur.
    firsts = stored(lines.groupBy("digest").agg(
        F.min(F.struct("id", "line")).alias("first"), *[F.max(name).alias(name) for name in ("n", "prefix", *WIDE)]), "first-lines")
    sketches = [F.col(a).bitwiseXOR(F.col(b)).alias(name) for name, (a, b) in SKETCH.items()]

    # Each line stands in the lists of its rarest words. A crowded word's list is spread over tasks.
    crowded = counts > counts.sum() // CROWDED
    cell = F.shiftrightunsigned("word", 32 - RARITY_BITS)
    spread = F.when(cell.isin(np.flatnonzero(crowded).tolist()), F.pmod("digest", F.lit(CROWDED))).otherwise(0)
    found = stored(firsts.select("digest", "n", *sketches, F.posexplode("prefix").alias("place", "word"))
                   .select(*LIST_FIELDS).repartition("word", spread).sortWithinPartitions("word")
                   .mapInArrow(_pairs_or_lists(crowded, short_list),
                               "a long, b long, word int, digest long, n long, place int, "
                               + ", ".join(f"{name} long" for name in SKETCH)), "line-lists")
    repeats = _matching(found.where("word IS NULL").select("a", "b"), firsts, docs)
    long = found.where("word IS NOT NULL").select(*LIST_FIELDS)
    if not long.isEmpty():
        repeats = repeats.union(_matching_in_long_lists(long, firsts, docs))
    earliest = firsts.join(repeats.distinct().withColumn("repeats", F.lit(True)), "digest", "left").select(
        "digest", F.when(F.col("repeats").isNull(), F.col("first")).alias("first"))
    return lines.join(earliest, "digest").where(F.col("first").isNull() | (F.struct("id", "line") > F.col("first"))).select("id", "line")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text, removed)``: each text without its repeated lines, and how many those were.

    Null texts stay null. Rows that repeat an id lose the same lines.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    gone = repeated_lines(texts).groupBy("id").agg(F.collect_set("line").alias("gone"))
    stays = F.filter(F.split("text", "\n"), lambda line, k: ~F.array_contains("gone", k.cast("long")))
    return (texts.join(gone, "id", "left")
            .select("id", F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(stays, "\n")).alias("text"),
                    F.coalesce(F.size("gone"), F.lit(0)).alias("removed")))
