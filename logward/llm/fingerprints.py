"""Document fingerprints that tell which passages differ between two versions.

Every paragraph (a line of the text) starts a passage; long ones are cut
further at words chosen by their hash, so an edit changes only the passages
around it. The passage digests are summed into the cells of an invertible
Bloom lookup table. Subtracting two tables cancels what the versions share;
peeling cells that hold a single digest recovers the digests that differ.

A fingerprint is the smallest table that gives back all its own digests, so
any two fingerprints can be compared without the texts. Large tables fold
down to the size of small ones. If too many digests differ for that size,
both whole tables are peeled instead.
"""

from __future__ import annotations

import base64
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from logward.llm.shingles import mixed, text_groups, word_hashes

#: Cells of the smallest table in each of its three parts. Larger tables have 2, 4, 8, ... times as many.
CELLS, PARTS = 4, 3
#: Average words of a passage in a long paragraph.
PASSAGE_WORDS = 16


def passages(texts: Sequence[str]) -> list[np.ndarray]:
    """Per text the sorted distinct digests of its passages; a text without words has none."""
    found = []
    for group in text_groups([t.encode("utf-8", "replace") for t in texts]):
        paragraphs = [text.split(b"\n") for text in group]
        words, bounds = word_hashes([p for held in paragraphs for p in held])
        last = words % np.uint64(PASSAGE_WORDS) == 0
        last[bounds[1:][np.diff(bounds) > 0] - 1] = True
        first = np.flatnonzero(np.concatenate([[True], last[:-1]])) if len(words) else np.empty(0, int)
        place = np.arange(len(words)) - np.repeat(first, np.diff(np.append(first, len(words))))
        digests = mixed(np.add.reduceat(mixed(words + place.astype(np.uint64)), first)) if len(first) else words
        edges = np.searchsorted(first, bounds[np.cumsum([0, *map(len, paragraphs)])])
        found += [np.unique(digests[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return found


@dataclass(frozen=True)
class Tables:
    """One table per text (a row each): per cell the count, the sum and the check sum of its digests."""

    counts: np.ndarray
    digests: np.ndarray
    checks: np.ndarray

    @classmethod
    def of(cls, sets: Sequence[np.ndarray], cells: int) -> Tables:
        empty = np.zeros((len(sets), PARTS * cells), np.uint64)
        tables = cls(empty.astype(np.int64), empty, empty.copy())
        tables.add(np.repeat(np.arange(len(sets)), [len(s) for s in sets]),
                   np.concatenate([np.empty(0, np.uint64), *sets]), 1)
        return tables

    @classmethod
    def read(cls, fingerprints: Sequence[str], cells: int) -> Tables:
        """Tables of ``cells`` cells a part from fingerprints of that size or larger ones, which are folded."""
        columns = []
        for text in fingerprints:
            data = base64.b64decode(text)
            n = len(data) // 20
            columns.append([part.reshape(PARTS, -1, cells).sum(axis=1, dtype=part.dtype).ravel() for part in (
                np.frombuffer(data, "<i4", n).astype(np.int64), np.frombuffer(data, "<u8", n, 4 * n),
                np.frombuffer(data, "<u8", n, 12 * n))])
        return cls(*(np.stack(column) for column in zip(*columns, strict=True)))

    def texts(self) -> list[str]:
        """Each table as base64 text: counts, digests and checks in little-endian order."""
        return [base64.b64encode(c.astype("<i4").tobytes() + d.astype("<u8").tobytes()
                                 + k.astype("<u8").tobytes()).decode()
                for c, d, k in zip(self.counts, self.digests, self.checks, strict=True)]

    def add(self, row: np.ndarray, digests: np.ndarray, times: np.ndarray | int) -> None:
        """Add digests to the tables of their rows, ``times`` times each (or take away, if negative)."""
        cells = self.counts.shape[1] // PARTS
        factor = np.broadcast_to(np.asarray(times, np.int64), row.shape)
        for part in range(PARTS):
            at = (row, (mixed(digests + np.uint64(part + 1)) % np.uint64(cells)).astype(np.int64) + part * cells)
            np.add.at(self.counts, at, factor)
            np.add.at(self.digests, at, digests * factor.view(np.uint64))
            np.add.at(self.checks, at, mixed(~digests) * factor.view(np.uint64))

    def minus(self, other: Tables) -> Tables:
        return Tables(self.counts - other.counts, self.digests - other.digests, self.checks - other.checks)

    def peel(self) -> list[tuple[np.ndarray, np.ndarray] | None]:
        """Take out every digest that stands alone in a cell, until none does.

        Returns per table the digests that were added and those that were
        taken away, or None where some cells could not be resolved.
        """
        found = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64))]
        # A wrong digest that passes the check by chance could go round for ever; a table never needs this many turns.
        for _ in range(self.counts.shape[1] + 1):
            row, cell = np.nonzero(np.abs(self.counts) == 1)
            sign = self.counts[row, cell]
            digests = self.digests[row, cell] * sign.view(np.uint64)
            alone = mixed(~digests) == self.checks[row, cell] * sign.view(np.uint64)
            row, digests, sign = row[alone], digests[alone], sign[alone]
            if not len(row):
                break
            order = np.lexsort((digests, row))
            row, digests, sign = row[order], digests[order], sign[order]
            new = np.concatenate([[True], (row[1:] != row[:-1]) | (digests[1:] != digests[:-1])])
            found.append((row[new], digests[new], sign[new]))
            self.add(row[new], digests[new], -sign[new])
        row, digests, sign = (np.concatenate(column) for column in zip(*found, strict=True))
        order = np.argsort(row, kind="stable")
        digests, sign = digests[order], sign[order]
        ends = np.searchsorted(row[order], np.arange(len(self.counts) + 1))
        solved = ~(self.counts.any(axis=1) | self.digests.any(axis=1) | self.checks.any(axis=1))
        return [(digests[a:b][sign[a:b] > 0], digests[a:b][sign[a:b] < 0]) if whole else None
                for a, b, whole in zip(ends[:-1], ends[1:], solved, strict=True)]


def fingerprints(sets: Sequence[np.ndarray]) -> list[str]:
    """Per set of digests the smallest table that gives all of them back; larger ones are tried on failure."""
    found = [""] * len(sets)
    cells = np.array([CELLS << max(0, int(np.ceil(np.log2(max(1, len(s)) * 1.25 / (PARTS * CELLS))))) for s in sets], int)
    left = np.arange(len(sets))
    while len(left):
        size = cells[left].min()
        tried = left[cells[left] == size]
        tables = Tables.of([sets[k] for k in tried], size)
        texts = tables.texts()
        for k, text, peeled in zip(tried, texts, tables.peel(), strict=True):
            found[k] = text if peeled else ""
        cells[tried] *= 2
        left = np.array([k for k in left if not found[k]], int)
    return found


def _cells(fingerprint: str) -> int:
    return len(fingerprint) * 3 // 4 // (20 * PARTS)


def _peeled(fingerprints: Sequence[str]) -> list[np.ndarray]:
    """All digests of each fingerprint."""
    found = [np.empty(0, np.uint64)] * len(fingerprints)
    cells = np.array([_cells(f) for f in fingerprints], int)
    for size in np.unique(cells):
        same = np.flatnonzero(cells == size)
        for k, (held, _) in zip(same, Tables.read([fingerprints[k] for k in same], size).peel(), strict=True):
            found[k] = held
    return found


def differences(first: Sequence[str], second: Sequence[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per pair of fingerprints: the passage digests that only the first and only the second has."""
    found: list = [None] * len(first)
    cells = np.array([min(_cells(a), _cells(b)) for a, b in zip(first, second, strict=True)], int)
    for size in np.unique(cells):
        same = np.flatnonzero(cells == size)
        tables = Tables.read([first[k] for k in same], size).minus(Tables.read([second[k] for k in same], size))
        for k, peeled in zip(same, tables.peel(), strict=True):
            found[k] = peeled
    left = [k for k, peeled in enumerate(found) if peeled is None]
    for k, a, b in zip(left, _peeled([first[k] for k in left]), _peeled([second[k] for k in left]), strict=True):
        found[k] = np.setdiff1d(a, b), np.setdiff1d(b, a)
    return found


def likeness(first: Sequence[str], second: Sequence[str]) -> list[float]:
    """Per pair of fingerprints the share of all distinct passages that both have; 1 for two texts without words."""
    result = []
    for own, (only_first, only_second) in zip(first, differences(first, second), strict=True):
        data = base64.b64decode(own)
        held = int(np.frombuffer(data, "<i4", len(data) // 20).sum()) // PARTS  # each digest is in one cell a part
        total = held + len(only_second)
        result.append((held - len(only_first)) / total if total else 1.0)
    return result
