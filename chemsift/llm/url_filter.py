"""URL filter: host rules first, then a vocabulary of strict and soft terms.

An Aho-Corasick automaton finds all terms in one pass over a URL.  A hit counts only between
boundaries, that is, where no letter or digit touches it, so ``essex`` does not hit ``sex``.  One strict
term rejects a URL, and so do several distinct soft terms, which alone are harmless.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chemsift.llm.columns import url_host, url_path

#: Terms that reject a URL on their own.
STRICT_TERMS = (
    "casino", "casinos", "cheap-pills", "escort", "escorts", "free-bets", "gambling", "hentai", "online-pharmacy",
    "payday-loan", "payday-loans", "porn", "porno", "slot-machine", "spam-farm", "sportsbook", "torrent", "torrents",
    "viagra", "warez", "xxx",
)
#: Terms that reject a URL only together.
SOFT_TERMS = (
    "ad", "ads", "adult", "bet", "bets", "bonus", "cheap", "click", "coupon", "crack", "dating", "deal", "free", "hot",
    "jackpot", "keygen", "loan", "loans", "pills", "poker", "promo", "sex", "spam", "track", "tracker", "win", "winner",
)


@dataclass(frozen=True)
class HostRule:
    """Decides the URLs of a host and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


HOST_RULES = (
    HostRule("net", "/", "block"),
    HostRule("example.net", "/en/", "allow"),
    HostRule("example.com", "/de/", "block"),
    HostRule("org", "/fr/", "allow"),
)


@lru_cache(maxsize=4)
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term in soft:
        found.add_word(term.lower(), (term.lower(), False))
    for term in strict:
        found.add_word(term.lower(), (term.lower(), True))
    found.make_automaton()
    return found


def count_terms(url: str | None, strict: tuple[str, ...], soft: tuple[str, ...]) -> tuple[int, int]:
    """Distinct strict and distinct soft terms that stand between boundaries in ``url``."""
    if not url:
        return 0, 0
    url = url.lower()
    hits: set[tuple[str, bool]] = set()
    for end, (term, is_strict) in _automaton(strict, soft).iter(url):
        start = end - len(term) + 1
        if not (url[start - 1:start].isalnum() or url[end + 1:end + 2].isalnum()):
            hits.add((term, is_strict))
    n_strict = sum(is_strict for _, is_strict in hits)
    return n_strict, len(hits) - n_strict


def judge_urls(df: DataFrame, url: str = "url", rules: Iterable[HostRule] = HOST_RULES,
               strict: Iterable[str] = STRICT_TERMS, soft: Iterable[str] = SOFT_TERMS, soft_needed: int = 2) -> DataFrame:
    """Adds ``host``, ``path``, ``rule``, ``verdict``, ``n_strict`` and ``n_soft`` to every row.

    The longest fitting rule decides; where none fits, ``verdict`` is ``block`` for a URL with a strict
    term or at least ``soft_needed`` distinct soft terms, else ``allow``.  A null URL or one without
    ``://`` has an empty host and path, so no rule fits it; a null or empty URL is allowed.  Repeated rows
    are judged alike, and columns of the input that have the name of a result are replaced.
    """
    strict, soft = tuple(strict), tuple(soft)

    @F.pandas_udf("n_strict int, n_soft int")
    def terms(urls: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([count_terms(u, strict, soft) for u in urls], columns=["n_strict", "n_soft"])

    by_length = sorted(rules, key=lambda r: (-len(r.name), -len(r.host)))
    source, host, path = F.col(url), url_host(F.col(url)), url_path(F.col(url))
    if by_length:
        fitting = F.coalesce(*[F.when(r.fits(host, path), F.struct(F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict")))
                               for r in by_length])
    else:
        fitting = F.lit(None).cast("struct<name:string,verdict:string>")
    hits = terms(source)
    by_terms = F.when((hits["n_strict"] > 0) | (hits["n_soft"] >= soft_needed), "block").otherwise("allow")
    return df.withColumns({"host": host, "path": path, "rule": fitting["name"],
                           "verdict": F.coalesce(fitting["verdict"], by_terms),
                           "n_strict": hits["n_strict"], "n_soft": hits["n_soft"]})
