"""Word and shingle hashes of whole texts, computed with numpy.

Words are runs of anything but ASCII white space, with A-Z taken as a-z.
A word's 64-bit hash comes from a running polynomial over the bytes of many
texts at once, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))
_BYTES = np.random.default_rng(20).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES[ord("A"):ord("Z") + 1] = _BYTES[ord("a"):ord("z") + 1]
_BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    for _ in range(2):
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _power(way: str, base: np.uint64, n: int) -> np.ndarray:
    if len(_powers[way]) < n:
        _powers[way] = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n + n // 4, base)]))
    return _powers[way][:n]


def text_groups(texts: Sequence[bytes] | Sequence[str], limit: int = 1 << 16) -> Iterator[Sequence]:
    """Consecutive texts of about ``limit`` bytes (or characters) together; a longer text stands alone."""
    first, size = 0, 0
    for k, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield texts[first:k]
            first, size = k, 0
        size += len(text)
    if first < len(texts):
        yield texts[first:]


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, in order, and where each text's words start and end among them."""
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    edges = np.flatnonzero(np.diff(~_BLANK[data], prepend=False, append=False))
    start, end = edges[::2], edges[1::2]
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTES[data] * _power("up", _ODD, len(data)))])
    hashes = mixed((sums[end] - sums[start]) * _power("down", _INVERSE, len(data) + 1)[start])
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.concatenate([[0], np.searchsorted(start, text_ends)])


def shingle_sets(texts: Sequence[bytes], width: int = 5) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its ``width``-word shingles.

    A text with fewer words has its whole word sequence as its one shingle;
    one without words has none.
    """
    for group in text_groups(texts):
        words, bounds = word_hashes(group)
        rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for k in range(width):
            rolled = rolled * _ODD + words[k:k + len(rolled)]
        rolled = mixed(rolled)
        for first, last in zip(bounds[:-1], bounds[1:], strict=True):
            if last - first >= width:
                yield np.unique(rolled[first:last - width + 1])
            else:
                whole = np.full(min(1, last - first), last - first, np.uint64)
                for k in range(first, last):
                    whole = whole * _ODD + words[k:k + 1]
                yield mixed(whole)
