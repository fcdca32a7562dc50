"""Finds secrets such as passwords, access keys and tokens, by an inverted index of trigrams.

Each rule's pattern is turned into a Boolean trigram query: the trigrams that any match must contain.  Posting lists of these
trigrams are intersected, and only the documents that remain are searched with the pattern.  A pattern without
mandatory trigrams is searched in every document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import product
from re import _constants as codes
from re import _parser as patterns

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chemsift.llm.columns import ascii_lower, bound, unused

#: Ways to write one alternative out beyond which its text counts as open.
MOST_SPELLINGS = 16


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: The patterns of passwords and keys in assignments, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    SecretRule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
#: Tokens with a published prefix.
MORE_RULES = (
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("slack", r"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
)
RULES = BASE_RULES + MORE_RULES


def _spellings(parsed) -> list[list[str | None]]:
    """The ways to write a pattern, each as a list of fixed characters and None for what may vary."""
    ways: list[list[str | None]] = [[]]
    for code, value in parsed:
        if code is codes.LITERAL:
            more = [[chr(value).lower()]]
        elif code is codes.SUBPATTERN:
            more = _spellings(value[3])
        elif code is codes.BRANCH:
            more = [way for branch in value[1] for way in _spellings(branch)]
        elif code is codes.IN and len(value) <= 8 and all(c is codes.LITERAL for c, _ in value):
            more = [[chr(v).lower()] for _, v in value]
        elif code is codes.MAX_REPEAT and value[:2] == (0, 1):
            more = [[], *_spellings(value[2])]
        else:
            more = [[None]]
        if len(ways) * len(more) > MOST_SPELLINGS:
            more = [[None]]
        ways = [a + b for a, b in product(ways, more)]
    return ways


def trigram_query(pattern: str) -> frozenset[frozenset[str]] | None:
    """Sets of lower-case trigrams, one of which every match contains whole; None if a match may lack any."""
    query = set()
    for way in _spellings(patterns.parse(pattern)):
        grams = {"".join(way[i:i + 3]) for i in range(len(way) - 2) if None not in way[i:i + 3]}
        if not grams:
            return None
        query.add(frozenset(grams))
    return frozenset(q for q in query if not any(other < q for other in query))


def candidate_documents(df: DataFrame, rules: Sequence[SecretRule], text: str, doc_id: str) -> DataFrame:
    """(id, kinds): the rules whose trigram query a document fulfils, from posting lists of the rules' trigrams."""
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    grams = sorted({gram for query in queries.values() for way in query for gram in way})
    found = bound(ascii_lower(F.col(text)), lambda small: F.filter(F.array(*map(F.lit, grams)), lambda gram: F.contains(small, gram)))
    postings = df.select(F.col(doc_id).alias("id"), F.explode(found).alias("gram"))
    held = postings.groupBy("id").agg(*[F.max(F.col("gram") == gram).alias(gram) for gram in grams])

    def fulfilled(query: Iterable[frozenset[str]]) -> Column:
        ways = [F.array(*[F.col(f"`{gram}`") for gram in sorted(way)]) for way in sorted(query, key=sorted)]
        return F.exists(F.array(*ways), lambda way: F.forall(way, lambda x: x))

    kinds = F.array_compact(F.array(*[F.when(fulfilled(query), kind) for kind, query in queries.items()]))
    return held.select("id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _parts(text: Column, rule: SecretRule) -> tuple[Column, Column, Column]:
    """What stands between the matches, the matches, and whether each is long enough."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    sizes = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else matches
    return F.split(text, rule.pattern, -1), matches, F.transform(sizes, lambda x: F.char_length(x) >= rule.least)


def _no_spans() -> Column:
    return F.array().cast("array<struct<start:int,end:int,kind:string>>")


def find_spans(text: Column, rule: SecretRule) -> Column:
    """Array of (start, end, kind) of the leftmost matches that don't overlap, in code points, end exclusive."""
    gaps, matches, valid = _parts(text, rule)
    steps = F.arrays_zip(F.slice(gaps, 1, F.size(matches)).alias("gap"), matches.alias("match"), valid.alias("valid"))
    kind = F.lit(rule.kind).alias("kind")

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.char_length(x["gap"])
        end = start + F.char_length(x["match"])
        one = F.array(F.struct(start.alias("start"), end.alias("end"), kind))
        return F.struct(end.alias("at"), F.when(x["valid"], F.concat(state["spans"], one)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(steps, F.struct(F.lit(0).alias("at"), _no_spans().alias("spans")), step, lambda state: state["spans"])


def mask(text: Column, rule: SecretRule, by: str) -> Column:
    """``text`` with every valid match of the rule replaced."""
    gaps, matches, valid = _parts(text, rule)
    shown = F.transform(F.arrays_zip(matches.alias("match"), valid.alias("valid")),
                        lambda x: F.when(x["valid"], F.lit(by)).otherwise(x["match"]))
    return F.array_join(F.flatten(F.zip_with(gaps, shown, lambda gap, match: F.array(gap, F.coalesce(match, F.lit(""))))), "")


def _masking(rule: SecretRule, searched: Column, by: str) -> Callable[[Column], Column]:
    return lambda text: F.when(searched & text.rlike(rule.pattern), mask(text, rule, by)).otherwise(text)


def _with_kinds(df: DataFrame, rules: Sequence[SecretRule], text: str, doc_id: str):
    """``df`` with a helper column, its name, and the condition that a row has to be searched with a rule."""
    id_, kinds = unused(df, "_id"), unused(df, "_kinds")
    found = candidate_documents(df, rules, text, doc_id).toDF(id_, kinds)
    joined = df.join(found, F.col(f"`{doc_id}`").eqNullSafe(F.col(id_)), "left").drop(id_)
    indexed = {rule.kind for rule in rules if trigram_query(rule.pattern)}

    def searched(rule: SecretRule) -> Column:
        return F.coalesce(F.array_contains(kinds, rule.kind), F.lit(False)) if rule.kind in indexed else F.lit(True)

    return joined, kinds, searched


def scan_secrets(df: DataFrame, rules: Sequence[SecretRule] = RULES, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Adds ``secrets``: all spans (start, end, kind), ordered by start and then by the order of ``rules``.

    Each rule finds its leftmost matches that don't overlap; matches of different rules may overlap.  A null or
    empty text has no secrets.  Rows that share an id, or have none, are each searched whole.  An input
    column named ``secrets`` is replaced.
    """
    joined, kinds, searched = _with_kinds(df, rules, text, doc_id)
    content = F.col(text)
    spans = F.concat(*[F.when(searched(rule) & content.rlike(rule.pattern), find_spans(content, rule)).otherwise(_no_spans())
                       for rule in rules])
    place = F.array(*[F.lit(rule.kind) for rule in rules])
    keyed = F.transform(spans, lambda x: F.struct(x["start"], F.array_position(place, x["kind"]).alias("rule"), x["end"], x["kind"]))
    ordered = F.transform(F.array_sort(keyed), lambda x: F.struct(x["start"], x["end"], x["kind"]))
    return joined.withColumn("secrets", ordered).drop(kinds)


def mask_secrets(df: DataFrame, rules: Sequence[SecretRule] = RULES, text: str = "text", doc_id: str = "doc_id",
                 by: str = "[secret]") -> DataFrame:
    """Replaces every secret in ``text``, rule after rule; texts without secrets, null ones too, stay as they are."""
    joined, kinds, searched = _with_kinds(df, rules, text, doc_id)
    content = F.col(text)
    for rule in rules:
        content = bound(content, _masking(rule, searched(rule), by))
    return joined.withColumn(text, content).drop(kinds)
