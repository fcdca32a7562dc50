"""Sets of word shingles as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np

#: Bytes of text hashed at a time, unless a single word is longer.
STRETCH = 1 << 18
#: An odd number, so that its powers have inverses among 64-bit integers.
BASE = 0x9E3779B97F4A7C15


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(n - 1, base, np.uint64)])


_LETTERS = mixed(np.frombuffer(bytes(range(256)).lower(), np.uint8) + np.uint64(1))
_BLANK = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
_INVERSE = pow(BASE, -1, 1 << 64)
_UP, _DOWN = _powers(BASE, STRETCH), _powers(_INVERSE, STRETCH)


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word of ``text``, A-Z lower-cased: a polynomial of its bytes, cut out of a running sum."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    edges = np.flatnonzero(np.diff(_BLANK[raw], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    out, first = np.zeros(len(starts), np.uint64), 0
    while first < len(starts):
        at = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, at + STRETCH, "right")))
        n = int(ends[last - 1] - at)
        up, down = (_UP, _DOWN) if n <= STRETCH else (_powers(BASE, n), _powers(_INVERSE, n))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_LETTERS[raw[at:at + n]] * up[:n], out=sums[1:])
        begin = starts[first:last] - at
        out[first:last] = (sums[ends[first:last] - at] - sums[begin]) * down[begin]
        first = last
    return mixed(out)


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """The distinct shingles of ``width`` words of the whole text, A-Z lower-cased, in ascending order.

    Words are what stands between characters of ``[\\x20\\x09-\\x0D]``.  Fewer than ``width`` words make one
    shingle; no words, an empty set.
    """
    codes = word_hashes(text or "")
    if not len(codes):
        return codes
    taken = min(len(codes), width)
    n = len(codes) - taken + 1
    out = np.full(n, taken, np.uint64)
    for place in range(taken):
        out = out * np.uint64(BASE) + codes[place:place + n]
    out = np.sort(mixed(out))
    return out[np.r_[True, out[1:] != out[:-1]]]


def is_similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the intersection has at least ``percent`` of the union; never for empty sets."""
    if not len(a) or not len(b) or 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def parity(shingles: np.ndarray, words: int) -> np.ndarray:
    """``words`` 64-bit numbers with a bit for each part of the hash range: whether an odd number of shingles fall there.

    They differ in no more bits than the sets differ in shingles.
    """
    bits = np.bincount((mixed(shingles) >> np.uint64(32)).astype(np.int64) % (64 * words), minlength=64 * words) % 2
    return np.packbits(bits.astype(np.uint8)).view(np.uint64)
