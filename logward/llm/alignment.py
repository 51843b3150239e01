"""Alignment of two tokenizers on the same texts, and how firmly their tokens are linked.

Both tokenizers cut a text into byte ranges. Where a token of each ends at
the same byte, the text can be cut without harm to either. These cuts are
found by divide and conquer: from the middle of an interval, bisection leaps
between the two lists of ends until they meet, and both halves follow. An
interval without such a meeting is a group: the fewest tokens of one side
that stand for whole tokens of the other.

The last tokens of a group end together and are linked. How often two ids
are linked in the whole corpus tells which ids of the tokenizers correspond.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logward.llm.packing import BYTE_LETTERS
from logward.sources.tables import stored

#: How byte-level tokenizers of this kind split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text that are encoded and aligned together.
GROUP_BYTES = 1 << 17
#: A pair of ids is frequent when it holds at least this share of all links.
#: At most 1 / FREQUENT_SHARE pairs can be, which bounds their broadcast.
FREQUENT_SHARE = 1 / 200_000

SCHEMA = "id long, n_first long, n_second long, n_groups long, groups string, pairs array<long>, times array<long>"


class Tokens:
    """A tokenizer as the ids of texts with a blank put before them, and the bytes of every id."""

    def __init__(self, encode: Callable[[Sequence[str]], list[np.ndarray]], token_bytes: list[bytes]):
        self.encode = encode
        self.token_bytes = token_bytes
        self.sizes = np.array([len(b) for b in token_bytes])
        texts = [str(n) for n in range(len(token_bytes))]
        #: Ids in decimal, followed by a comma or by the sign that ends their side of a group.
        self.written = {end: np.array([t + "," for t in texts] + [t + end for t in texts], object) for end in "|;"}

    def spells(self, ids: np.ndarray, data: bytes) -> bool:
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())) == data


def byte_level_tokens(path: str) -> Tokens:
    """A byte-level tokenizer from its JSON file; the strings of its special tokens are plain text."""
    with open(path, encoding="utf-8") as file:
        stated = json.load(file)
    letter_bytes = {letter: byte for byte, letter in BYTE_LETTERS.items()}
    special = {token["content"] for token in stated["added_tokens"]}
    names = stated["model"]["vocab"]
    ranks = {bytes(letter_bytes.get(c, c) for c in map(ord, name)): number
             for name, number in names.items() if name not in special}
    merges = [m.split(" ") if isinstance(m, str) else m for m in stated["model"]["merges"]]
    if [names[a + b] for a, b in merges] != list(range(256, 256 + len(merges))):
        raise ValueError(f"the ids of {path} do not follow the order of its merges")
    encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    by_number = {number: token for token, number in ranks.items()}
    return Tokens(lambda texts: [np.array(encoding.encode_ordinary(" " + t), np.int64) for t in texts],
                  [by_number.get(n, b"") for n in range(1 + max(names.values()))])


def piece_tokens(path: str) -> Tokens:
    """A SentencePiece model that itself puts a blank before each text."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    return Tokens(lambda texts: [np.array(ids, np.int64) for ids in model.encode(list(texts), num_threads=1)],
                  [bytes([int(piece[3:-1], 16)]) if model.is_byte(n) else piece.replace("▁", " ").encode()
                   for n, piece in enumerate(pieces)])


def piece_count(path: str) -> int:
    """The size of a SentencePiece model's vocabulary."""
    return sentencepiece.SentencePieceProcessor(model_file=path).get_piece_size()


@lru_cache(maxsize=1)
def _both(first_path: str, second_path: str) -> tuple[Tokens, Tokens]:
    """The tokenizers of this Python worker, kept from task to task."""
    return byte_level_tokens(first_path), piece_tokens(second_path)


def _meeting(a: np.ndarray, b: np.ndarray, places: np.ndarray, up: bool) -> np.ndarray:
    """From each place of ``a``, the next one up (or down) whose value ``b`` has too."""
    places, searching = places.copy(), np.arange(len(places))
    side, back = ("left", 0) if up else ("right", 1)
    while len(searching):
        value = a[places[searching]]
        near = b[np.searchsorted(b, value, side) - back]
        searching, near = searching[near != value], near[near != value]
        places[searching] = np.searchsorted(a, near, side) - back
    return places


def shared_cuts(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Places in ``a`` of the values that ``b`` has too.

    Both are strictly ascending and share their first and last values. All
    open intervals are halved together.
    """
    shared = np.zeros(len(a), bool)
    low, high = np.array([0]), np.array([len(a) - 1])
    shared[0] = shared[-1] = True
    while len(low):
        middle = (low + high) // 2
        above = _meeting(a, b, middle, True)
        below, apart = above.copy(), above != middle
        below[apart] = _meeting(a, b, middle[apart], False)
        shared[below] = shared[above] = True
        low, high = np.concatenate([low, above]), np.concatenate([below, high])
        wide = high - low > 1
        low, high = low[wide], high[wide]
    return np.flatnonzero(shared)


def _aligned(texts: Sequence[str], first: Tokens, second: Tokens) -> tuple[list, ...]:
    """The columns of ``SCHEMA`` after the id, for texts that are neither null nor empty."""
    ids = [tokens.encode(texts) for tokens in (first, second)]
    # A byte-level tokenizer spells every text; pieces may normalise it.
    kept = [k for k, text in enumerate(texts) if second.spells(ids[1][k], b" " + text.encode("utf-8", "replace"))]
    out: tuple[list, ...] = tuple([empty] * len(texts) for empty in (0, 0, 0, "", [], []))
    if not kept:
        return out
    a, b = (np.concatenate([side[k] for k in kept]) for side in ids)
    a_ends, b_ends = (np.concatenate([[0], np.cumsum(tokens.sizes[x])])
                      for tokens, x in ((first, a), (second, b)))
    a_cuts = shared_cuts(a_ends, b_ends)
    b_cuts = np.searchsorted(b_ends, a_ends[a_cuts])
    pairs = a[a_cuts[1:] - 1] * len(second.token_bytes) + b[b_cuts[1:] - 1]

    # Both sides in the order of writing: a group's first side, then its second.
    a_sizes, b_sizes = np.diff(a_cuts), np.diff(b_cuts)
    written = np.empty(len(a) + len(b), object)
    for tokens, x, cuts, sizes, before, end in ((first, a, a_cuts, a_sizes, b_cuts[:-1], "|"),
                                                (second, b, b_cuts, b_sizes, a_cuts[1:], ";")):
        last = np.zeros(len(x), np.int64)
        last[cuts[1:] - 1] = len(tokens.token_bytes)
        written[np.arange(len(x)) + np.repeat(before, sizes)] = tokens.written[end][x + last]

    a_stop, b_stop = (np.cumsum([len(side[k]) for k in kept]) for side in ids)
    stops = np.searchsorted(a_cuts, a_stop)
    start = token = 0
    for k, stop, tokens_end in zip(kept, stops.tolist(), (a_stop + b_stop).tolist(), strict=True):
        linked, times = np.unique(pairs[start:stop], return_counts=True)
        row = (len(ids[0][k]), len(ids[1][k]), stop - start,
               "".join(written[token:tokens_end].tolist())[:-1], linked, times)
        for column, value in zip(out, row, strict=True):
            column[k] = value
        start, token = stop, tokens_end
    return out


def _batches(names: list[int], texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Rows in groups of about ``GROUP_BYTES`` characters; a longer text stands alone."""
    first, size = 0, 0
    for k, text in enumerate(texts):
        if size and size + len(text or "") > GROUP_BYTES:
            yield names[first:k], texts[first:k]
            first, size = k, 0
        size += len(text or "")
    yield names[first:], texts[first:]


def align_texts(docs: DataFrame, first_path: str, second_path: str, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """One row per document (columns: ``SCHEMA``), each text with a blank put before it.

    ``first_path`` is a byte-level tokenizer's JSON file and ``second_path``
    a SentencePiece model, both where each executor can open them.
    ``groups`` lists the groups as ``a1,a2|b1;a3|b2,b3`` with the ids of both
    sides. ``pairs`` are the linked ids, as first id times the size of the
    second vocabulary plus second id, and ``times`` how often the text links
    them. A text that is null or empty, or that the pieces do not spell
    byte by byte, has no tokens. Repeated rows are aligned each on their own.
    """
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    types = [pa.int64()] * 4 + [pa.string()] + [pa.list_(pa.int64())] * 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = _both(first_path, second_path)
        for batch in batches:
            for ids, texts in _batches(*(column.to_pylist() for column in batch.columns)):
                full = [k for k, text in enumerate(texts) if text]
                columns = [[0] * len(ids), [0] * len(ids), [0] * len(ids), [""] * len(ids),
                           [[]] * len(ids), [[]] * len(ids)]
                for column, values in zip(columns, _aligned([texts[k] for k in full], first, second), strict=True):
                    for k, value in zip(full, values, strict=True):
                        column[k] = value
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip([ids, *columns], types, strict=True)], names)

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(run, SCHEMA)


def pair_counts(links: DataFrame, second_size: int) -> DataFrame:
    """``links(pair, times)`` to ``(pair, count, best)``, over all texts.

    ``best`` tells whether no other first id is linked more often with the
    pair's second id.
    """
    counts = stored(links.groupBy("pair").agg(F.sum("times").alias("count")), "pair-counts")
    second = (F.col("pair") % second_size).alias("second")
    most = counts.groupBy(second).agg(F.max("count").alias("most"))
    return stored(counts.withColumn("second", second).join(most, "second")
                  .select("pair", "count", (F.col("count") == F.col("most")).alias("best")), "pair-ranks")


def link_strength(aligned: DataFrame, second_size: int, share: float = FREQUENT_SHARE) -> DataFrame:
    """``aligned`` (stored rows of ``align_texts``) with ``n_links, n_best, count_sum`` for ``pairs, times``.

    ``n_best`` counts the links whose pair is the corpus-wide most frequent
    one of its second id, and ``count_sum`` adds the corpus-wide counts of
    all links. Frequent pairs are looked up where the rows are read; only
    links of rare pairs are shuffled.
    """
    rows = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-texts")
    links = rows.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    ranks = pair_counts(links, second_size)
    total = ranks.agg(F.sum("count")).first()[0] or 0
    often = F.col("count") >= total * share
    looked_up = links.join(F.broadcast(ranks.where(often)), "pair", "left")
    sums = [F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"),
            F.sum(F.col("times") * F.col("count")).alias("count_sum")]
    rare = (looked_up.where("count IS NULL").select("row", "pair", "times")
            .join(ranks.where(~often), "pair").groupBy("row").agg(*sums))
    found = looked_up.where("count IS NOT NULL").groupBy("row").agg(*sums).unionByName(rare)
    names = ["n_links", "n_best", "count_sum"]
    both = found.groupBy("row").agg(*[F.sum(name).alias(name) for name in names])
    return (rows.join(both, "row", "left").fillna(0, names).drop("row", "pairs", "times"))
