"""Tokenizes documents and cuts them into pieces no longer than a training sequence."""

from __future__ import annotations

import string
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chemsift.llm.chunk_cache import ChunkCache, packed


class WordTokenizer:
    """A tokenizer whose tokens never reach over a space, applied to each distinct word once."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.ignores_case = self._ids("A Z") == self._ids("a z")
        #: Whether small ASCII letters reach the model as they are, so that it can be asked directly.
        letters = string.ascii_lowercase
        self.plain_words = [t.id for t in self.tokenizer.model.tokenize(letters)] == self._ids(letters)
        #: Marks that make a token of their own after a letter.
        self.marks = {m: packed(self._ids(m)) for m in ",." if self._ids("a" + m) == self._ids("a " + m)}
        self.cache = ChunkCache(self._split, self._words)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _split(self, text: str) -> list[str]:
        if self.ignores_case and text.isascii():
            lowered = text.lower()
            if not any(token in lowered for token in self.special):
                text = lowered
        return text.replace("\n", " ").split(" ")

    def _words(self, words: list[str]) -> list[bytes]:
        marked = {w: w[:-1] for w in words if w[-1:] in self.marks and w[-2:-1].lower()[-1:].isalpha()}  # a lower-cased İ ends in a combining dot
        known = self.cache.known
        bare = {w for w in (marked.get(w, w) for w in words) if w not in known}
        plain = [w for w in bare if self.plain_words and w.isascii() and w.isalpha() and w.islower()]
        rest = list(bare.difference(plain))
        model = self.tokenizer.model
        coded = {w: packed([token.id for token in model.tokenize(w)]) for w in plain} | dict(zip(rest, self._together(rest)))
        return [coded.get(w) or known.get(w, b"") if w not in marked
                else (coded.get(marked[w]) or known.get(marked[w], b"")) + self.marks[w[-1]] for w in words]

    def _together(self, words: list[str]) -> list[bytes]:
        """Encodes the words as one text and deals out the ids by where they start."""
        coded = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        ids = np.asarray(coded.ids, dtype="<u4")
        starts = np.fromiter((start for start, _ in coded.offsets), dtype=np.int64, count=len(ids))
        word_starts = np.cumsum([0] + [len(word) + 1 for word in words])
        cuts = np.searchsorted(starts, word_starts).tolist()
        raw = ids.tobytes()
        return [raw[4 * a:4 * b] for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=2)
def word_tokenizer(tokenizer_file: str) -> WordTokenizer:
    return WordTokenizer(tokenizer_file)


def token_pieces(df: DataFrame, tokenizer_file: str, capacity: int = 2048, text: str = "text", end_id: int = 0) -> DataFrame:
    """One row per piece of each document, with all columns but ``text``.

    A document's ids are those of the whole text, followed by ``end_id``; a null text counts as empty, so it
    has that one id.  Only documents of more than ``capacity`` ids are cut; their last piece may be shorter.
    Added columns: ``piece`` (from 0), ``start`` (ids of the document before it), ``length`` and ``ids``
    (binary, little-endian unsigned 32-bit).  Input columns with these names are replaced.
    """

    @F.pandas_udf("binary")
    def ids_of(texts: pd.Series) -> pd.Series:
        end = packed([end_id])
        return pd.Series([ids + end for ids in word_tokenizer(tokenizer_file).cache.ids(t or "" for t in texts)])

    made = {"piece", "start", "length", "ids"}
    kept = [F.col(f"`{c}`") for c in df.columns if c != text and c.lower() not in made]
    ids = df.select(*kept, ids_of(F.col(text)).alias("ids"))
    n_ids = F.octet_length("ids") / 4
    names = [c for c in ids.columns if c != "ids"]
    pieces = ids.select("*", F.explode(F.sequence(F.lit(0), F.ceil(n_ids / capacity).cast("int") - 1)).alias("piece"))
    first = F.col("piece").cast("long") * capacity
    part = F.expr(f"substring(ids, piece * {4 * capacity} + 1, {4 * capacity})")
    return pieces.select(*[F.col(f"`{c}`") for c in names], "piece", first.alias("start"),
                         (F.octet_length(part) / 4).cast("long").alias("length"), part.alias("ids"))
