"""Languages, page text, address verdicts and vector search: held-out accuracy or brute force."""

import itertools
import math
import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from relaylens.llm.language_spans import SWITCH, LanguageScores, learn_languages, predict_languages, script_of
from relaylens.llm.page_text import extract_pages, learn_labeller, page_blocks
from relaylens.llm.pivot_search import scaled_vectors, top_inner_products
from relaylens.llm.url_filter import Rule, _with_scores, judge_urls


def test_languages_of_held_out_texts_and_mixed_text(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text", "lang")
    held = F.col("doc_id") % 5 == 0
    scores = learn_languages(docs.where(~held))
    got = predict_languages(docs.where(held & F.col("lang").isNotNull()), scores).toPandas()
    assert (got.lang == got.lang_pred).mean() > 0.98 and got.lang_score.between(0, 1).all()
    by_lang = {r.lang: r.text for r in docs.where("length(text) > 400 and lang is not null").collect()}
    parts = [" ".join(t.split()[:40]) for _, t in sorted(by_lang.items())]
    assert [x for *_, x in scores.spans(" ".join(parts))] == sorted(by_lang)
    assert scores.predict(None) == scores.predict("12 + 3") == ("und", 0.0)


def test_scripts_narrow_the_languages(spark):
    rows = [(1, "слово дело мир", "ru"), (2, "word deed world", "en"), (3, None, "en"), (4, "text", None)]
    scores = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert scores.predict("мор") [0] == "ru" and scores.predict("zzz")[0] == "en"
    assert [script_of(w) for w in ("1a", "Я", "字", "...")] == ["latin", "cyrillic", "han", None]


def test_a_very_long_text_does_not_outweigh_the_rest(spark):
    # made-up labels: most of the long English text is German
    rows = [(1, "the word and the deed " * 20 + "das wort und die tat " * 20_000, "en"), (2, "das wort und die tat " * 20, "de")]
    scores = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), chars_per_text=440)
    assert scores.predict("das wort und die tat")[0] == "de" and scores.predict("the word and the deed")[0] == "en"


def test_no_labelling_of_a_short_text_scores_better_than_its_spans():
    rng = np.random.default_rng(8)
    words = list("abcdef")
    ways = np.array(list(itertools.product(range(3), repeat=len(words))))
    changes = (np.diff(ways) != 0).sum(axis=1)
    for _ in range(500):
        table = rng.normal(0, 6, (2, 3)).repeat(3, axis=0) + rng.normal(0, 2, (6, 3))
        scores = LanguageScores(["x", "y", "z"], table, {}, dict(zip(words, range(6))), table)
        spans = scores.spans(" ".join(words))
        got = sum(table[a:b, "xyz".index(language)].sum() for a, b, language in spans) - SWITCH * (len(spans) - 1)
        assert abs(got - (table[np.arange(6), ways].sum(axis=1) - SWITCH * changes).max()) < 1e-6


def test_main_text_in_known_and_made_up_layouts(spark, sf01):
    pages = spark.read.parquet(f"{sf01}/pages.parquet")
    labeller = learn_labeller(pages)
    # made-up pages: one in another layout, one without an end, one empty, one null
    other = """<html><body><div class="menu"><ul><li><a href="/">Home</a><li><a href="/x">News</a></ul></div>
      <div class="content"><h2>A &amp; B</h2><p>First  line<br>goes on &eacute;.<p>Second <i>one</i>.</div>
      <div class="comments"><div class="comment"><p>I like it</p></div></div><footer>imprint</footer></body></html>"""
    odd = spark.createDataFrame([(1, "u", other), (2, "u", "<article><p>cut off"), (3, None, ""), (4, "u", None)], "page_id long, url string, html string")
    got = {r.page_id: r for r in extract_pages(odd, labeller).collect()}
    assert got[1].text == "A & B\n\nFirst line goes on é.\n\nSecond one."
    assert (got[3].text, got[4].text, got[4].n_chars) == ("", "", 0)
    whole = extract_pages(pages, labeller).toPandas()
    assert len(whole) == pages.count() and (whole.n_chars == whole.text.str.len()).all()
    assert not whole.text.str.contains("©|</|track\\(").any() and (whole.n_chars > 0).mean() > 0.98


# Made-up pages: the main text stands between the bars.
LAYOUTS = {
    "lists, quotes and code": "<nav><ul><li><a href=/>Home</a></ul></nav><article>|<h2>Title</h2><p>One part of the text.</p><ul><li>first item</li><li>second item</li></ul>"
                              "<pre>x = 1</pre><blockquote>So it goes</blockquote><p>The end of it.|</article><footer>imprint</footer>",
    "part of a name": "<nav><ul><li><a href=/>Home</a></ul></nav><div class='post-content'>|<h1>A heading</h1><p>The first one has several words in it.</p><p>Another follows.</p>"
                      "<p>Third and last.</p>|</div><div class=site-footer>imprint</div>",
    "names that tell nothing": "<nav><ul><li><a href=/>Home</a><li><a href=/n>News</a></ul></nav><div class=zq7>|<h1>A heading</h1><p>The first one has several words in it.</p>"
                               "<p>Another follows, unlike it.</p><p>Third and last.</p>|</div><footer>imprint</footer>",
    "quote in a bare value": "<article>|<p title=it's>Kept text.</p><p>It's more of the text.</p>|</article>",
    "names of the layout": "<div class='page with-sidebar'><main>|<h1>Head</h1><p>Some text is here for you.</p>|</main><aside>something else</aside></div>",
}


@pytest.mark.parametrize("unnamed", [False, True])
def test_main_text_under_unfamiliar_names(spark, sf01, unnamed):
    pages = spark.read.parquet(f"{sf01}/pages.parquet")
    if unnamed:  # no page to learn from names its main text
        pages = pages.withColumn("html", F.regexp_replace("html", "(</?)article", "$1div"))
    labeller = learn_labeller(pages)
    for name, page in LAYOUTS.items():
        main = page.split("|")[1]
        want = [b.text for b in page_blocks(main)]
        assert labeller.main_text([page_blocks(f"<html><body class='has-sidebar'>{page.replace('|', '')}</body></html>")]) == ["\n\n".join(want)], name
    whole = extract_pages(pages, labeller).join(pages.select("page_id", "html"), "page_id").toPandas()
    if unnamed:
        assert (whole.n_chars > 0).mean() > 0.98
    else:
        want = whole.html.map(lambda page: "\n\n".join(b.text for b in page_blocks(page[page.index("<article>") : page.index("</article>")])))
        assert (whole.text == want).all()


@pytest.mark.parametrize("piece", ["<div>x", "<div ", "</b><i x='", "<!x", "<p>x</i></q></div>", '<a b="c', "<script ", "</script ", "<b a= "])
def test_broken_pages_are_read_in_linear_time(piece):
    def seconds(times):
        start = time.process_time()
        page_blocks(piece * times)
        return time.process_time() - start

    seconds(100)
    assert seconds(64_000) < 40 * max(seconds(8_000), 0.005)  # 64 times as long if it were quadratic


def test_rules_decide_and_models_judge_the_rest(spark):
    rng = random.Random(2)
    urls = [f"https://{rng.choice(['good', 'fine'])}{rng.randrange(99)}.com/a/{i}" for i in range(200)]
    urls += [f"http://pills{rng.randrange(99)}.net/es/{i}" for i in range(200)]
    fixed = ["http://WWW.Example.COM/en/x?q#f", "https://a.example.com/en/", "http://notexample.com/en/", "http://x.com", None, "no address",
             "http://good5.org/a/7", "http://pills3.org/es/9", "x://h#/p"]
    rows = spark.createDataFrame(list(enumerate(fixed + urls)), "page_id long, url string")
    rules = [Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"), Rule("block", "net", "/es/")]
    got = {r.page_id: r for r in judge_urls(rows, rules).collect()}
    assert len(got) == len(fixed) + len(urls)
    assert [(got[i].host, got[i].path, got[i].rule, got[i].verdict) for i in range(3)] == [
        ("www.example.com", "/en/x", "www.example.com/en/", "allow"), ("a.example.com", "/en/", "example.com/en/", "block"), ("notexample.com", "/en/", "com/", "allow")]
    assert [(got[i].host, got[i].path, got[i].rule) for i in (3, 4, 5, 8)] == [("x.com", "", None), ("", "", None), ("", "", None), ("h", "", None)]
    assert (got[6].verdict, got[7].verdict) == ("allow", "block")


def test_address_scores_match_counting_every_sequence(spark):
    rng = random.Random(7)
    name = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz0123456789-é") for _ in range(12))
    hosts = [f"{name()}.{top}/{name()}" for top in ("com", "net", "org") for _ in range(700)]
    rows = spark.createDataFrame([(i, "http://" + h) for i, h in enumerate(hosts)], "page_id long, url string").repartition(3)
    got = {r.page_id: r for r in judge_urls(rows, [Rule("allow", "com", "/"), Rule("block", "net", "/")]).collect()}

    places = lambda text: [(b"\0" * 5 + text.encode() + b"\n")[i : i + 6] for i in range(len(text.encode()) + 1)]
    grams, contexts = {"com": Counter(), "net": Counter()}, {"com": Counter(), "net": Counter()}
    for model in grams:
        for h in hosts:
            if f".{model}/" in h:
                for p in places(h):
                    grams[model].update(p[5 - n :] for n in range(6))
                    contexts[model].update((n, p[5 - n : 5]) for n in range(6))

    def log_chance(model, p):
        chance = 1 / 256
        for n in range(6):
            chance = (grams[model][p[5 - n :]] + 2 * chance) / (contexts[model][n, p[5 - n : 5]] + 2)
        return math.log(chance)

    assert len(got) == len(hosts)
    for i, h in enumerate(hosts):
        if ".org/" in h:
            want = sum(log_chance("com", p) - log_chance("net", p) for p in places(h)) / len(places(h))
            assert abs(got[i].score - want) < 1e-6


def test_addresses_without_examples_are_allowed(spark):
    rows = spark.createDataFrame([(1, "http://a.org/x"), (1, "http://a.org/x"), (None, None)], "page_id long, url string")
    for rules in ([], [Rule("allow", "com", "/")], [Rule("block", "org", "/y")]):
        assert [r.verdict for r in judge_urls(rows, rules).collect()] == ["allow"] * 3
    assert judge_urls(rows.limit(0), []).count() == 0


def test_nearest_vectors_match_all_products(spark):
    rng = np.random.default_rng(4)
    v = rng.integers(-40, 40, (600, 12)).astype(float) / 32
    v[100:140] = v[0]  # ties
    rows = [(i, [float(x) for x in row]) for i, row in enumerate(v)] + [(9000, None), (9010, [1.0] * 11 + [None]), (9020, [float("nan")] * 12)]
    table = scaled_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), 32)
    got = top_inner_products(table, F.col("vec_id") % 20 == 0).toPandas()
    ints = np.floor(v * 32).astype(int)
    for q in range(0, 600, 20):
        score = ints @ ints[q]
        best = [i for i in np.lexsort((np.arange(600), -score)) if i != q][:10]
        mine = got[got.query_id == q].sort_values("rank")
        assert mine.vec_id.tolist() == best and mine.score.tolist() == score[best].tolist()
    assert got.query_id.nunique() == 30
    assert top_inner_products(table.limit(0), F.lit(True)).count() == 0


def test_scoring_addresses_sends_no_table_through_the_driver(spark):
    rows = spark.createDataFrame([(1, True, "a.org/x"), (2, None, "b.org/y")], "row long, allowed boolean, text string")
    gains = spark.createDataFrame([(10, 5)], "seq long, gain long")
    assert "Broadcast" not in _with_scores(rows, gains)._jdf.queryExecution().executedPlan().toString()
