"""Many texts as one array of code points, with words and span hashes.

The text operators run inside Arrow batches. They read a batch as one array
of code points, so that splitting into words and hashing any span of
characters are array operations instead of loops over characters. A batch is
worked through in slices of bounded size; a single text is never cut.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x += np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _word_table(digits: bool) -> np.ndarray:
    """For each code point, whether it belongs to a word: letters with their
    marks, and decimal digits if ``digits``."""
    kinds = ("L", "M", "N") if digits else ("L", "M")
    return np.array([unicodedata.category(c)[0] in kinds for c in map(chr, range(sys.maxunicode + 1))])


@lru_cache(maxsize=1)
def _letter_values() -> np.ndarray:
    return mix(np.arange(sys.maxunicode + 1, dtype=np.uint64))


_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the hash base and of its inverse modulo 2^64."""
    if len(_powers["up"]) < n:
        size = 1 << (n - 1).bit_length()
        for name, base in (("up", int(_BASE)), ("down", pow(int(_BASE), -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def slices(texts: list[str], max_chars: int = 400_000) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` with about ``max_chars`` characters each; a longer
    text gets a range of its own."""
    begin = size = 0
    for i, text in enumerate(texts):
        if i > begin and size + len(text) > max_chars:
            yield begin, i
            begin, size = i, 0
        size += len(text)
    if begin < len(texts):
        yield begin, len(texts)


class Words:
    """The words of some texts, lower-cased, as array positions.

    ``start`` and ``end`` delimit each word in ``chars``, ``text`` is the index
    of the text it stands in. Characters outside words count as one separator.
    """

    def __init__(self, texts: list[str], digits: bool = False):
        lowered = [t.lower() for t in texts]
        joined = "\n" + "\n".join(lowered) + "\n"
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        inside = _word_table(digits)[points]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.start, self.end = edges[0::2], edges[1::2]
        self.chars = np.where(inside, points, 0)
        self.inside = inside
        bounds = np.cumsum([1] + [len(t) + 1 for t in lowered])
        self.text = np.searchsorted(bounds, self.start, "right") - 1
        up, _ = _power(len(points))
        values = _letter_values()[self.chars] * up[:len(points)]
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])

    def __len__(self) -> int:
        return len(self.start)

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hashes of the spans [start, end): equal for equal characters."""
        _, down = _power(len(self._sums))
        return mix((self._sums[end] - self._sums[start]) * down[start])


def span_sums(points: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function of (start, end) that hashes spans of ``points``, an array of
    bytes or code points: equal for equal contents."""
    up, down = _power(len(points) + 1)
    sums = np.zeros(len(points) + 1, np.uint64)
    np.cumsum(_letter_values()[points] * up[:len(points)], out=sums[1:])
    return lambda start, end: mix((sums[end] - sums[start]) * down[start])


def rolling_hash(values: np.ndarray, width: int) -> np.ndarray:
    """Hashes of each run of ``width`` successive 64-bit values, in order."""
    if len(values) < width:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(values) - width + 1, np.uint64)
    for i in range(width):
        total = total * _BASE + values[i:len(values) - width + 1 + i]
    return mix(total)
