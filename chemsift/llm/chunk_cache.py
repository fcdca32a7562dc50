"""Encodes texts chunk by chunk, so that a tokenizer sees every distinct word once rather than every time.

This is exact wherever no token reaches over the end of a chunk.  Ids are kept and returned as
little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np

#: Characters of text whose chunks are looked up together.
STRETCH = 1_000_000
#: Longer chunks are encoded anew each time, as they rarely come again and would fill the memory.
LONGEST_KEPT = 64


def packed(ids: Iterable[int]) -> bytes:
    return np.asarray(ids, dtype="<u4").tobytes()


class ChunkCache:
    def __init__(self, split: Callable[[str], list[str]], encode: Callable[[list[str]], list[bytes]],
                 most: int = 1_000_000):
        """``encode`` gives the ids of each of some distinct chunks; at most about ``most`` chunks are kept."""
        self.split, self.encode, self.most = split, encode, most
        self.known: dict[str, bytes] = {}

    def ids(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text, in order."""
        stretch, size = [], 0
        for text in texts:
            stretch.append(text)
            size += len(text)
            if size >= STRETCH:
                yield from self._together(stretch)
                stretch, size = [], 0
        yield from self._together(stretch)

    def _together(self, texts: list[str]) -> Iterator[bytes]:
        if len(self.known) > self.most:
            self.known = {}
        known = self.known.get
        parts = [self.split(text) for text in texts]
        found = [list(map(known, chunks)) for chunks in parts]
        lacking = [k for k, ids in enumerate(found) if None in ids]
        new = list({chunk for k in lacking for chunk, ids in zip(parts[k], found[k]) if ids is None})
        self.known.update(zip(new, self.encode(new)))
        for k in lacking:
            found[k] = map(self.known.__getitem__, parts[k])
        yield from map(b"".join, found)
        for chunk in new:
            if len(chunk) > LONGEST_KEPT:
                del self.known[chunk]
