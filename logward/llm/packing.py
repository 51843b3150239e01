"""Packing of tokenised documents into training sequences of several lengths.

Context sizes form tiers (4096, 2048, 1024, ... tokens). A document is routed
to the smallest tier that holds it; one longer than the largest tier fills
windows of that tier first. Each tier is packed from its own documents,
longest first, and the gap behind a document is filled from shorter tiers:
by the largest document that fits, and at the end by a piece of one. Every
sequence is therefore exactly as long as its tier and needs no padding.
What is left of a block in the end is cut by powers of two.

A task packs the documents that it reads, block by block, so texts are never
shuffled and memory is bounded by one block. The sequences of a block are
dealt to step groups of equal token counts.
"""

from __future__ import annotations

import heapq
import json
import os
import zlib
from bisect import bisect_right, insort
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Token id that ends each document.
END = 2
TIERS = (4096, 2048, 1024, 512)
#: Tokens gathered before a block is packed, and tokens of one step group.
BLOCK_TOKENS = 1 << 21
STEP_TOKENS = 1 << 16
#: Words whose ids a task remembers; beyond it, the memory starts anew.
KNOWN_WORDS = 1_000_000

#: Words of visible ASCII and precomposed Latin letters. Normalising only lower-cases them.
PLAIN = regex.compile("[!-~\u00a1-\u012f\u0131-\u024f]*").fullmatch
#: Byte-level tokenizers write bytes as letters: visible ones as themselves, the others from U+0100 on.
_HIDDEN = [b for b in range(256) if not (0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE)]
BYTE_LETTERS = {b: 0x100 + n for n, b in enumerate(_HIDDEN)}

SCHEMA = ("id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
          "offset long, sequence_tokens long, step_group long")


class WordTokenizer:
    """Ids of whole texts from a tokenizer that lower-cases and drops white space.

    Such a tokenizer treats each word alone, so a word is encoded once and
    its ids (little-endian unsigned 32-bit) are remembered. Plain Latin words
    are split here by the tokenizer's own pattern; others go through its
    normaliser and splitter.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        splitter = json.loads(self.tokenizer.to_str())["pre_tokenizer"]["pretokenizers"][0]
        self.split = regex.compile(splitter["pattern"]["Regex"]).findall
        self.pieces: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {"": b""}

    def _encoded(self, word: str) -> bytes:
        """Split one word, then look up or encode its pieces."""
        if PLAIN(word):
            pieces = [piece.encode().decode("latin-1").translate(BYTE_LETTERS)
                      for piece in self.split(word.lower())]
        else:
            normal = self.tokenizer.normalizer.normalize_str(word)
            pieces = [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]
        for piece in pieces:
            if piece not in self.pieces:
                self.pieces[piece] = np.array(
                    [t.id for t in self.tokenizer.model.tokenize(piece)], "<u4").tobytes()
        return b"".join(map(self.pieces.__getitem__, pieces))

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self.words) > KNOWN_WORDS:
            self.words = {"": b""}
        if len(self.pieces) > KNOWN_WORDS:
            self.pieces = {}
        words = text.replace("\n", " ").split(" ")
        for word in set(words).difference(self.words):
            self.words[word] = self._encoded(word)
        return b"".join(map(self.words.__getitem__, words))


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python worker, kept from task to task."""
    return WordTokenizer(path)


def pack(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces ``(document, start, length)`` that use every token once.

    Every sequence is as long as a tier, but for the last few, whose
    lengths are smaller powers of two.
    """
    done: list[list[tuple[int, int, int]]] = []
    waiting: list[tuple[int, int, int]] = []  # (tokens left, document, start), ascending
    for doc, length in enumerate(lengths):
        whole = length // tiers[0] * tiers[0]
        done += [[(doc, start, tiers[0])] for start in range(0, whole, tiers[0])]
        if length > whole:
            waiting.append((length - whole, doc, whole))
    waiting.sort()
    left = sum(piece[0] for piece in waiting)
    while waiting:
        longest = waiting[-1][0]
        fits = [t for t in tiers if longest <= t <= left]
        room = min(fits) if fits else 1 << (left.bit_length() - 1)
        left -= room
        sequence = []
        while room:
            at = max(0, bisect_right(waiting, (room, len(lengths), 0)) - 1)
            size, doc, start = waiting.pop(at)
            taken = min(size, room)
            sequence.append((doc, start, taken))
            if size > taken:
                insort(waiting, (size - taken, doc, start + taken))
            room -= taken
        done.append(sequence)
    return done


def step_groups(sizes: list[int], step_tokens: int = STEP_TOKENS) -> list[int]:
    """Deal sequences to groups of about equal tokens: longest first, to the emptiest group."""
    groups = [(0, g) for g in range(max(1, round(sum(sizes) / step_tokens)))]
    chosen = [0] * len(sizes)
    for k in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        tokens, group = groups[0]
        chosen[k] = group
        heapq.heapreplace(groups, (tokens + sizes[k], group))
    return chosen


def _packer(tokenizer_path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        end = np.array([END], "<u4").tobytes()
        number = TaskContext.get().partitionId() << 33  # of the task's next sequence and step group
        steps = number
        names = [field.split()[0] for field in SCHEMA.split(", ")]

        def packed(docs: list[tuple[int, bytes]]) -> pa.RecordBatch:
            nonlocal number, steps
            sequences = pack([len(ids) // 4 for _, ids in docs])
            sizes = [sum(length for _, _, length in s) for s in sequences]
            groups = step_groups(sizes)
            rows = []
            for sequence, size, group in zip(sequences, sizes, groups, strict=True):
                offset = 0
                for doc, start, length in sequence:
                    name, ids = docs[doc]
                    rows.append((name, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]),
                                 len(ids) // 4, number, offset, size, steps + group))
                    offset += length
                number += 1
            steps += max(groups) + 1
            return pa.RecordBatch.from_arrays(
                [pa.array(column, pa.int64()) for column in zip(*rows, strict=True)], names)

        docs, tokens = [], 0
        for batch in batches:
            for name, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids = tokenizer.encode(text or "") + end
                docs.append((name, ids))
                tokens += len(ids) // 4
                if tokens >= BLOCK_TOKENS:
                    yield packed(docs)
                    docs, tokens = [], 0
        if docs:
            yield packed(docs)
    return pack_task


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Pack every text into sequences; one row per piece (columns: ``SCHEMA``).

    ``tokenizer_path`` is a tokenizer file that each executor can open; by
    default ``word_bpe_49k.json`` in the folder named by ``TOKENIZER_DIR``.
    A null text is empty and still has its end token. Repeated rows are
    packed each on their own. ``offset`` is the piece's place in its
    sequence, ``sequence_tokens`` the sequence's length and ``step_group``
    the training step it is dealt to.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(_packer(path), SCHEMA))
