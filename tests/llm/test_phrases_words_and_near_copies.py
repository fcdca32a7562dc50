"""Phrases, spelling variants and near duplicates against brute force; all texts are made up for the tests."""

import random
import re
import string
from collections import Counter

import numpy as np
import pytest

from chemsift.llm.minhash_forest import near_duplicates
from chemsift.llm.phrase_mining import mine_phrases
from chemsift.llm.shingles import parity, shingle_set
from chemsift.llm.spelling_variants import spelling_variants

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SCHEMA = "doc_id bigint, text string, lang string, n bigint, word string, id string"


def documents(spark, texts):
    """The texts as documents, with columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, *(t if isinstance(t, tuple) else (t, "en")), 1, "x", "y") for k, t in enumerate(texts)], SCHEMA)


def phrases_by_hand(texts, least, covered=50):
    counts, total = {}, Counter()
    for text, lang in texts:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counts.setdefault(lang, Counter()).update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        common = {g: a for g, a in f.items() if len(g) > 1 and a >= least}
        ranked = []
        for g, a in common.items():
            if any(len(h) > len(g) and g in (h[:2], h[1:]) and 100 * b >= covered * a for h, b in common.items()):
                continue
            score, k = min((1000000 * a * a // (f[g[:k]] * f[g[k:]]), k) for k in range(1, len(g)))
            ranked.append((-score, -a, " ".join(g).encode(), f[g[:k]], f[g[k:]]))
        found += [(lang, rank, g.decode(), -a, left, right, total[lang], -score) for rank, (score, a, g, left, right) in enumerate(sorted(ranked), 1)]
    return sorted(found)


def test_phrases_equal_counts_of_all_word_sequences(spark, tmp_path):
    random.seed(7)
    words = ["The", "new", "york", "times", "é", "a b", "of"]
    texts = [("".join(random.choice(words) + random.choice([" ", " ", " ", "\t", ". ", "\n", " , "]) for _ in range(random.randint(0, 60))), lang)
             for lang in ("en", "de", None) for _ in range(30)]
    texts += [("New York Times " * 40, "en"), (None, "en"), ("", None), (" .,", "fr"), ("one", "fr")]
    found = [tuple(r) for r in mine_phrases(documents(spark, texts), str(tmp_path / "a"), least=5).collect()]
    assert sorted(found) == phrases_by_hand(texts, 5) and len(found) > 30
    assert mine_phrases(documents(spark, []), str(tmp_path / "b")).count() == 0


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_variants_equal_all_pairs_of_words(spark, tmp_path):
    random.seed(8)
    counts = {"".join(random.choice("abÀ") for _ in range(random.randint(5, 8))): random.choice([1, 4, 5, 6, 30, 160, 900]) for _ in range(300)}
    texts = [f"{word.upper() if k % 2 and word.isascii() else word}, " * n for k, (word, n) in enumerate(counts.items())] + [None, "", "12 34"]
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(v, key=lambda x: (-words[x], x)) for w, v in near.items() if v}
    form = {w: v for w, v in best.items() if words[v] >= 5 * words[w]}

    def root(word):
        return root(form[word]) if word in form else word

    want = [(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()]
    found = [tuple(r) for r in spelling_variants(documents(spark, texts), str(tmp_path / "a")).collect()]
    assert sorted(found, key=lambda r: r[0]) == sorted(want, key=lambda r: r[0])
    assert any(root(w) != form[w] for w in form)  # some words lead to their root in several steps
    assert spelling_variants(documents(spark, []), str(tmp_path / "b")).count() == 0


def test_near_duplicates_equal_all_pairs(spark, tmp_path):
    random.seed(9)
    words = [f"w{k}" for k in range(400)]
    texts = []
    for _ in range(40):
        text = random.choices(words, k=random.randint(20, 200))
        for _ in range(random.choice([1, 1, 4])):
            texts.append(" ".join(text))
            text = [random.choice(words) if random.random() < 0.05 else word for word in text]
    texts += [None, "", " \n", "one", "ONE", "one two", "Two one", texts[0].upper(), "é É", "É é"]
    sets = [set(shingle_set(t, 2).tolist()) for t in texts]
    root = list(range(len(texts)))

    def top(k):
        return k if root[k] == k else top(root[k])

    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    want = [(k, len(sets[k]), top(k), top(k) == k) for k in range(len(texts))]
    found = near_duplicates(documents(spark, texts), str(tmp_path / "a"))
    assert sorted(tuple(r) for r in found.collect()) == want and any(not r[3] for r in want)
    assert near_duplicates(documents(spark, []), str(tmp_path / "b")).count() == 0


def test_repeated_and_missing_ids_of_near_duplicates(spark, tmp_path):
    rows = [(5, "a b c"), (5, "x y"), (3, "x y"), (None, "a b c"), (7, "a b c")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), str(tmp_path / "a")).collect()
    assert sorted(((r.id, r.n_shingles, r.component_id, r.kept) for r in found), key=str) == sorted(
        [(5, 2, 3, False), (5, 1, 3, False), (3, 1, 3, True), (None, 2, None, True), (7, 2, 3, False)], key=str)


@pytest.mark.parametrize("size", [1, 70, 3000])
def test_parity_never_differs_more_than_the_sets(size):
    numbers = np.random.default_rng(size).integers(0, 1 << 63, size + 20, dtype=np.uint64)
    assert np.bitwise_count(parity(numbers[:size], 4) ^ parity(numbers[10:], 4)).sum() <= len(np.setxor1d(numbers[:size], numbers[10:]))
