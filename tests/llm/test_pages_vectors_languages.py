"""URL verdicts, page texts, vector search and language identification on small tables."""
import math
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from chemsift.llm.html_text import best_path, blocks, extract_text, main_text
from chemsift.llm.language_id import fit_languages, identify_language
from chemsift.llm.pivot_search import PivotIndex, nearest_vectors
from chemsift.llm.url_filter import count_terms, judge_urls


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("http://A.Example.NET/en/1?x=/de/", "a.example.net", "/en/1", "example.net/en/", "allow"),
    ("http://example.net/fr/", "example.net", "/fr/", "net/", "block"),
    ("https://notexample.com/de/x", "notexample.com", "/de/x", None, "allow"),
    ("https://www.example.com/de/x#y", "www.example.com", "/de/x", "example.com/de/", "block"),
    ("https://casino.example.org/fr/x", "casino.example.org", "/fr/x", "org/fr/", "allow"),
    ("https://casino.example.org/en/x", "casino.example.org", "/en/x", None, "block"),
    ("http://essex.example.com/winchester", "essex.example.com", "/winchester", None, "allow"),
    ("http://x.com/free-loans", "x.com", "/free-loans", None, "block"),
    ("http://x.com/free/free", "x.com", "/free/free", None, "allow"),
    ("http://x.net", "x.net", "", None, "allow"),
    ("no scheme", "", "", None, "allow"), ("", "", "", None, "allow"), (None, "", "", None, "allow"),
])
def test_url_verdicts(spark, url, host, path, rule, verdict):
    row = judge_urls(spark.createDataFrame([(url, "old")], "url string, host string")).head()
    assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, verdict)


def test_terms_count_once_between_boundaries():
    assert count_terms("free free bonus bonuses xporn porn.", ("porn",), ("free", "bonus")) == (1, 2)


# Pages made up for the test.
PAGE = """<!DOCTYPE html><html><head><title>t</title><style>p{}</style></head><body><header>Logo</header>
<div id="top-menu"><a href="/">home</a></div><div class="post-%d body"><h1>Title &amp;&nbsp;more</h1><p>First
 <b>bold</b><br>line<p>Second &lt;tag&gt;<script>var x = "</p>";</script><ul><li>one<li>two</ul><div class="comments">reader</div>
<aside>related</aside></div><div class="sidebar">side</div><form>mail <input name=a></form><footer>&copy; all</footer></body></html>"""
TEXT = "Title & more\nFirst bold line\nSecond <tag>\none\ntwo"


def test_page_texts(spark):
    pages = [(1, "http://a.org/1", PAGE % 1), (2, "http://a.org/2", PAGE % 22), (3, "http://b.org/", None), (4, None, ""), (5, "http://c.org", "plain"),
             (6, "http://a.org/6", "<article><p>other layout</p></article>"), (7, "http://d.org", "<p>" + "word " * 50_000)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {1: TEXT, 2: TEXT, 3: "", 4: "", 5: "plain", 6: "other layout", 7: ("word " * 50_000).strip()}


def test_host_agrees_on_a_container(spark):
    odd = '<body><div class="story"><p>short</p></div><div class="extra"><p>' + "long aside " * 20 + "</p></div></body>"
    usual = '<body><div class="story"><p>' + "the story " * 20 + '</p></div><div class="extra"><p>more</p></div></body>'
    pages = spark.createDataFrame([(i, "http://h.org/", odd if i == 0 else usual) for i in range(4)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_text(pages).collect()}[0] == "short"


# Made up for the test.
@pytest.mark.parametrize("names", ['class="content has-sidebar"', 'id="no-sidebar"', 'class="post category-social"', 'role="search"'])
def test_wrappers_stay_whatever_their_names(names):
    page = blocks(f'<body><div {names}><h1>Title</h1><p>The whole story.</p><div class="sidebar">side</div></div><div class="ad">buy</div></body>')
    assert main_text(page, None) == "Title\nThe whole story."


def test_a_long_advertisement_does_not_replace_a_short_article():
    page = blocks('<body><div class="ad">' + "buy this " * 9 + "</div><article><h1>Title</h1><p>Short.</p></article></body>")
    assert main_text(page, None) == "Title\nShort."


# Made up for the test.
@pytest.mark.parametrize("html", [
    "<article><h1>Title</h1><p>The lead.</p><div class='body'>{}</div></article>",
    "<article><h1><a href='/1'>Title</a></h1><div class='intro'>The lead.</div><div class='body'>{}</div></article>",
    "<div class='post'><h1>Title</h1><p>The lead.</p><div class='body'>{}</div></div><div><a href='/'>more</a></div>",
    "<section class='a'><h1>Title</h1></section><section class='b'>The lead.</section><section class='c'>{}</section>",
])
def test_all_parts_of_an_article_stay(html):
    story = ("The story. " * 20).strip()
    page = blocks(f"<body><nav>menu</nav>{html.format(story)}<footer>all</footer></body>")
    assert main_text(page, (best_path(page) or [None])[0]) == f"Title\nThe lead.\n{story}"


def test_a_page_of_links_has_no_best_container():
    assert best_path(blocks("<body><div><a href='/'>home</a></div></body>")) is None


# With 20, the footrule ranking cuts most of each list.
@pytest.mark.parametrize("least_reranked", [500, 20])
def test_nearest_vectors_reach_the_true_ones(spark, least_reranked):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(3000, 32)).astype(np.float32)
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(3000, None), (3001, [0.0] * 32), (3002, [math.nan] * 32), (3003, [None] + [1.0] * 31), (3004, [1.0]), (3005, [math.inf] * 32), (None, [1.0] * 32)]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0,
                            index=PivotIndex(least_reranked=least_reranked)).toPandas()
    exact = vectors.astype(np.float64)
    reached = []
    for query, own in found.groupby("query_id"):
        own = own.sort_values("rank")
        scores = exact @ exact[query]
        assert own["rank"].tolist() == list(range(1, 21)) and query not in own["vec_id"].tolist()
        assert np.allclose(own["score"], scores[own["vec_id"]])
        order = list(zip(-own["score"], own["vec_id"]))
        assert order == sorted(order)
        best = [i for i in np.lexsort((np.arange(len(scores)), -scores.round(9))) if i != query][:20]
        reached.append(len({*best} & {*own["vec_id"]}) / 20)
    assert found["query_id"].nunique() == 150 and np.mean(reached) >= 0.9


def test_few_vectors_return_all(spark):
    rows = spark.createDataFrame([(i, [float(i + 1), 1.0]) for i in range(5)], "vec_id long, embedding array<double>")
    assert nearest_vectors(rows, F.col("vec_id") == 0).count() == 4
    assert nearest_vectors(rows.limit(0), F.col("vec_id") == 0).count() == 0


def test_languages_of_held_out_documents(spark, sf_dir):
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.col("doc_id") % 4 == 2
    found = identify_language(documents, fit_languages(documents.where(~held_out))).where(held_out)
    row = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")).alias("right"), F.min("score").alias("least"),
                    F.max("score").alias("most")).head()
    assert row.right > 0.98 and 0 <= row.least and row.most <= 1


def test_language_of_odd_texts(spark):
    # Made up for the test.
    learned = [(1, "the cat and the dog", "en"), (2, "der hund und die katze", "de"), (3, None, "de"), (4, "the end", None), (None, "x", "fr")]
    rows = spark.createDataFrame(learned, "doc_id long, text string, lang string")
    trees = fit_languages(rows)
    assert trees.languages == ["de", "en"]
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",), ("the",), ("und die",), ("漢字",), ("the cat " * 50_000,)], "text string")
    assert [r.lang_pred for r in identify_language(odd, trees).collect()][:5] == ["und", "und", "und", "en", "de"]
    assert {r.lang_pred for r in identify_language(odd, fit_languages(rows.limit(0))).collect()} == {"und"}


# Pages made up for the test.
def test_a_form_around_the_page_stays_and_others_go():
    page = blocks('<body><form id="whole"><div><p>' + "the story " * 9 + "</p></div><form><p>your mail</p></form></form></body>")
    assert [b.text for b in page][0] == ("the story " * 9).strip()
    assert [b.text for b in blocks("<body><p>" + "the story " * 9 + "</p><form><p>your mail</p></form></body>")] == [("the story " * 9).strip()]


def test_a_paragraph_marked_as_an_advert_goes_alone():
    page = "<article><p>" + "one " * 9 + '<p class="ad">buy<p>two</p><p class="ad">buy</p>three<div class="ad"><p>buy</p></div></article>'
    assert main_text(blocks(page), None) == ("one " * 9).strip() + "\ntwo\nthree"


def test_unclosed_tags_are_text_and_take_linear_time():
    start = time.monotonic()
    page = blocks("<p>a</p>" + "a <b " * 200_000 + "<!-- hidden")
    assert [b.text for b in page] == ["a", ("a <b " * 200_000).strip()]
    assert time.monotonic() - start < 20


def test_three_hundred_languages_are_all_learned(spark):
    rng = random.Random(3)
    words = {f"l{k:03}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(6)] for k in range(300)}
    texts = [(n, lang, " ".join(rng.choices(own, k=60))) for n, (lang, own) in enumerate(sorted(words.items()) * 4)]
    df = spark.createDataFrame(texts, "doc_id long, lang string, text string")
    found = identify_language(df.where("doc_id >= 900"), fit_languages(df.where("doc_id < 900"))).select("lang", "lang_pred").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 290
