"""Language identification by prediction by partial matching.

For each language a tree of byte contexts of up to three bytes holds how often each next byte followed.  A
byte unseen in a context costs an escape, after which the next shorter context predicts it.  With the counts frozen,
the exact code length of a text in each language is a sum over its bytes, and the language with the shortest code
wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes coded at a time, which bounds the memory for long texts.
STRETCH = 1 << 16
#: Contexts hold at most this many bytes.
ORDER = 3
#: Code lengths that the table has room for, for each language at least.
LEAST_CELLS = 60_000


@dataclass
class ContextTrees:
    """Frozen code lengths in bits: ``cost[node, symbol, language]``.

    ``symbols`` gives each byte its symbol; bytes that training never saw share symbol 0.  ``node`` gives three
    symbols the node of their longest known ending.
    """

    languages: list[str]
    symbols: np.ndarray
    node: np.ndarray
    cost: np.ndarray

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits that each language's tree needs for ``text``."""
        raw = self.symbols[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]
        n = len(self.languages)
        padded = np.concatenate([np.zeros(ORDER, raw.dtype), raw]).astype(np.int64)
        total, width = np.zeros(n), self.cost.shape[1]
        for at in range(0, len(raw), STRETCH):
            part = padded[at:at + STRETCH + ORDER]
            nodes = self.node[(part[:-3] * width + part[1:-2]) * width + part[2:-1]]
            total += self.cost[nodes, part[3:]].sum(axis=0, dtype=np.float64)
        return total


def build_trees(counts: pd.DataFrame, most_cells: int = 8_000_000) -> ContextTrees:
    """Trees from ``counts`` (lang, gram, n), where ``gram`` is four bytes, the oldest in the highest place.

    Contexts are taken by frequency until the table has ``most_cells`` code lengths, or ``LEAST_CELLS`` for each language if these are more.
    """
    languages = sorted(counts["lang"].unique())
    grams = counts["gram"].to_numpy(np.int64)
    columns = [grams >> shift & 255 for shift in (24, 16, 8, 0)]
    seen = np.unique(columns[3])
    symbols = np.zeros(256, np.uint8 if len(seen) < 256 else np.int16)
    symbols[seen] = np.arange(1, len(seen) + 1)
    width, n = len(seen) + 1, len(languages)
    a, b, c, symbol = (symbols[column].astype(np.int64) for column in columns)
    table = pd.DataFrame({"symbol": symbol, "language": np.searchsorted(languages, counts["lang"].to_numpy()), "n": counts["n"]})

    keys = (np.zeros_like(c), c, b * width + c, (a * width + b) * width + c)
    starts = np.cumsum([0, 1, width, width ** 2])  # so that every context has a number of its own
    every = (pd.concat([table.assign(context=key + start) for key, start in zip(keys, starts)])
             .groupby(["context", "symbol", "language"], as_index=False)["n"].sum())
    most = max(1, max(most_cells, LEAST_CELLS * n) // (width * max(1, n)))
    sizes = every.groupby("context")["n"].sum()
    chosen = np.sort(np.unique(np.append(sizes.nlargest(most).index.to_numpy(), 0)))

    node = np.zeros(width ** ORDER, np.int32)
    cost = np.full((len(chosen), width, n), 8.0, np.float32)
    context, symbol, language, seen_n = (every[column].to_numpy() for column in ("context", "symbol", "language", "n"))
    firsts, lasts = np.searchsorted(context, chosen), np.searchsorted(context, chosen, "right")
    for number, (numbered, first, last) in enumerate(zip(chosen.tolist(), firsts.tolist(), lasts.tolist())):
        order = int(np.searchsorted(starts, numbered, "right")) - 1
        ending = numbered - int(starts[order])
        seen_here = np.zeros((width, n))
        seen_here[symbol[first:last], language[first:last]] = seen_n[first:last]
        total, different = seen_here.sum(axis=0), (seen_here > 0).sum(axis=0)
        with np.errstate(divide="ignore", invalid="ignore"):
            escape = np.where(total > 0, np.log2((total + different) / different), 0)
            own = np.log2((total + different) / seen_here)
        # Contexts come by order, so `node` still gives the shorter ending of this one.
        shorter = cost[node[ending]] if order else cost[number]
        cost[number] = np.where(seen_here > 0, own, shorter + escape)
        node[ending::width ** order] = number
    return ContextTrees(list(languages), symbols, node, cost)


def count_grams(df: DataFrame, text: str, lang: str) -> DataFrame:
    """(lang, gram, n): how often four bytes follow each other, zero bytes standing before each text."""

    def count(frames):
        for frame in frames:
            for language, texts in frame.groupby("lang")["text"]:
                raw = np.frombuffer("".join("\0" * ORDER + t for t in texts).encode("utf-8", "replace"), np.uint8).astype(np.uint32)
                grams, n = np.unique(raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:], return_counts=True)
                real = grams & 255 > 0
                yield pd.DataFrame({"lang": language, "gram": grams[real].astype(np.int64), "n": n[real]})

    pairs = df.select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    return pairs.mapInPandas(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def fit_languages(df: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id",
                  documents_per_language: int = 2000) -> ContextTrees:
    """Learns the trees from rows that have text, language and id.

    Of a language with more than ``documents_per_language`` documents, about that many are taken by a hash of their ids.
    Every language is learned.  Without any such row, none is.
    """
    labelled = df.where(F.col(text).isNotNull() & F.col(lang).isNotNull() & F.col(doc_id).isNotNull())
    sizes = labelled.groupBy(F.col(lang).alias("lang")).count().collect()
    if not sizes:
        return ContextTrees([], np.zeros(256, np.uint8), np.zeros(1, np.int32), np.zeros((1, 1, 0), np.float32))
    shares = F.create_map(*[F.lit(x) for row in sizes for x in (row["lang"], min(1.0, documents_per_language / row["count"]))])
    taken = F.pmod(F.xxhash64(F.lit("languages"), doc_id), F.lit(1_000_000)) < shares[F.col(lang)] * 1_000_000
    return build_trees(count_grams(labelled.where(taken), text, lang).toPandas())


def has_letter(text: Column) -> Column:
    """True for texts with a letter; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify_language(df: DataFrame, trees: ContextTrees, text: str = "text") -> DataFrame:
    """Adds ``lang_pred`` and ``score`` to every row, from the whole text alone.

    ``score`` is the probability of the predicted language if all were equally likely before.  A null text or
    one without a letter gets ``und`` and 0, and so does every text if no language was learned.  Input columns with these names are
    replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        known, out = shared.value, []
        for t in texts:
            bits = known.code_lengths(t)
            best = int(bits.argmin())
            out.append((known.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())))
        return pd.DataFrame(out, columns=["lang", "score"])

    if not trees.languages:
        return df.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)})
    lettered = has_letter(F.col(text))
    found = predict(F.when(lettered, F.col(text)).otherwise(""))
    return df.withColumns({"lang_pred": F.when(lettered, found["lang"]).otherwise("und"),
                           "score": F.when(lettered, found["score"]).otherwise(0.0)})
