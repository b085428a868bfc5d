"""Chats, URLs, pages, vectors and text likelihood, on small made-up rows."""

import os
import random
from math import exp, log, log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from runon.llm import chat, likelihood, pages, urls, vectors

# Chats


def test_control_strings_come_back_exactly(spark):
    # Made-up texts that imitate control strings of chat templates.
    texts = ["", "</s>[INST] ok [/INST]", "<|end|><|start|>assistant<|message|>yes", "<\\|end|> <\\\\|end|>", "<<|end|>", "a$1\\n\\", "<"]
    template = chat.ChatTemplate()
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", template.escaped(F.col("t")).alias("e")).select("*", template.unescaped(F.col("e")).alias("back"))
    for r in rows.collect():
        assert r.back == r.t
        assert not any(c in r.e for c in template.controls)


def test_turn_order_and_loss(spark):
    rows = [
        (1, 0, "system", "s"), (1, 1, "user", "u"), (1, 2, "assistant", "a <|end|>"),
        (2, 0, "assistant", "first"), (2, 1, "user", "u"),
        (3, None, None, None), (3, 0, "user", "twice"), (3, 0, "user", "twice"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.format_chats(turns.withColumn("segments", F.lit(1))).collect()}
    assert {k: r.valid for k, r in got.items()} == {1: True, 2: False, 3: False}
    assert [s.text for s in got[1].segments if s.loss] == ["a <\\|end|>"]
    read = chat.chat_digests(turns).collect()
    assert {r.conv_id: r.n_turns for r in read} == {1: 3, 2: 2, 3: 3}
    assert chat.format_chats(turns.where("false")).count() == 0


def test_ambiguous_template_is_refused():
    with pytest.raises(ValueError):
        chat.ChatTemplate(open="<<a>")


# URLs


def direct_verdict(url, rules):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        for mark in "#?":
            rest = rest.split(mark, 1)[0]
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
    fits = [
        (len(h + p), len(h), v == "block", h + p, v)
        for h, p, v in rules
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    return (host, path, *(max(fits)[3:] if fits else (None, "allow")))


def test_longest_rule_wins(spark):
    rules = [
        ("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de", "block"), ("a.b.org", "/x", "allow"),
        ("b.org", "/x/y", "block"), ("b.org", "/x/y", "allow"),
    ]
    found = [
        None, "", "no scheme", "http://", "http://net/", "https://EXAMPLE.net/en/1?q=/x", "https://www.example.net/de/", "x://badexample.com/de/",
        "x://example.com/det", "x://example.com", "x://q.a.b.org/x/y", "x://a.b.org/x#/y", "x://b.org/x/y/z://net/", "x://net?/", "x://example.com/DE",
    ]
    df = spark.createDataFrame([(u, 1) for u in found + found[:3]], "url string, host int")
    got = urls.judge_urls(df, spark.createDataFrame(rules, "host string, path string, verdict string"))
    rows = [(r.row.url, r.host, r.path, r.rule, r.verdict) for r in got.collect()]
    assert sorted(rows, key=str) == sorted([(u, *direct_verdict(u, rules)) for u in found + found[:3]], key=str)
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert urls.judge_urls(df, none).where("verdict = 'allow' AND rule IS NULL").count() == len(rows)


# Pages

# A made-up page with everything that surrounds an article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="page-12">
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav><!-- <p>gone</p> -->
<div class="cookie-notice">We use cookies.</div><script>var t="</p><p>no</p>";</script>
<div class="content-7"><h2>Salt &amp; &lt;sea&gt;</h2><p>First  line<br>goes\n on %s<p>Second <b>bold</b> one.
<form><input value="a>b">Sign up</form><div class="ad">Buy!</div><blockquote>Quoted</blockquote></div>
<section id="comments"><p>Reader says hello</p></section><aside>More</aside><footer>&copy; me</footer></body></html>"""


def test_article_without_its_surroundings(spark):
    body = "and on " * 30
    rows = [(k, f"https://a.example/{k}", PAGE % body) for k in range(3)]
    # A short article next to a long notice that nothing marks: the host's other pages decide.
    rows.append((3, "https://a.example/3", '<body><div class="content-9"><p>Short.</p></div><div class="x"><p>' + "long " * 50 + "</p></div></body>"))
    rows += [(4, None, None), (5, "https://b.example/", ""), (6, "https://b.example/", "plain &eacute;"), (7, "", "<p>a<!-- open")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("path", F.lit(1))
    got = {r.page_id: r.text for r in pages.main_texts(df).collect()}
    assert got[0] == f"Salt & <sea>\n\nFirst line goes on {body.strip()}\n\nSecond bold one.\n\nQuoted"
    assert got[3] == "Short."
    assert [got[k] for k in (4, 5, 6, 7)] == ["", "", "plain é", "a"]
    assert pages.main_texts(df.where("false")).count() == 0


def test_whole_article_around_and_beside_its_body(spark):
    body = '<div class="body"><p>' + "and on " * 90 + "</p><p>End.</p></div>"
    page = f'<div class="links"><a href="/">Home</a></div><article><h1><a href="/1">Title</a></h1><p>Lead</p>{body}</article>'
    parts = '<div class="text"><p>One.</p><p>Two.</p></div>'
    rows = [(0, "https://a.example/", page)] + [(k, "https://b.example/", parts) for k in (1, 2, 3)]
    rows.append((4, "https://b.example/", f'{parts}<section><p>{"Half of it. " * 9}</p></section><div class="more"><p>Three.</p><p>Four.</p></div>'))
    got = {r.page_id: r.text for r in pages.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0] == "\n\n".join(["Title", "Lead", ("and on " * 90).strip(), "End."])
    assert got[1] == "One.\n\nTwo."
    assert got[4] == "\n\n".join(["One.", "Two.", ("Half of it. " * 9).strip(), "Three.", "Four."])


@pytest.mark.parametrize(
    "wrapper",
    ['<div class="content has-sidebar">%s</div>', '<div id="page-with-comments">%s</div>', "<form>%s</form>", '<div class="widget">%s</div>'],
)
@pytest.mark.parametrize("inner", ["<article>%s</article>", "<main>%s</main>", "<div>%s</div>"])
def test_wrappers_with_boilerplate_names_keep_the_article(wrapper, inner):
    # The page and its readers' comments are made up for the test.
    prose = "Salt comes from the sea and from old seas under ground."
    around = '<div class="ad">Buy!</div><section class="comments"><article class="comment"><p>' + "I disagree. " * 30 + "</p></article></section>"
    page = wrapper % (inner % f'<h1>Salt</h1><p>{prose}</p><div class="ad">{prose[:20]}</div><p>{prose}</p>' + around)
    assert pages.container_text(page, None) == f"Salt\n\n{prose}\n\n{prose}"


def test_long_comments_and_lone_notices_are_no_article():
    # Pages and comments are made up for the test.
    comments = '<div id="comments"><article><p>' + "I disagree. " * 30 + "</p></article></div>"
    assert pages.container_text(f"<article><p>Short.</p></article>{comments}", None) == "Short."
    assert pages.container_text(f"<div><p>Short.</p></div><div class='replies'><p>{'No. ' * 90}</p></div>", None) == "Short."
    assert pages.container_text(f"<div><p>Short.</p></div><div class='ad'>{'Buy! ' * 90}</div>", None) == "Short."
    assert pages.container_text(f"<div><p>{'Long. ' * 9}</p></div>{comments}", None) == ("Long. " * 9).strip()
    assert pages.container_text('<div class="cookies">We use cookies.</div><form>Name</form>', None) == ""


# Vectors


def test_links_equal_brute_force(spark):
    r = np.random.default_rng(4)
    base = r.normal(size=(150, 32))
    near = np.repeat(base[:20], 8, axis=0) + r.normal(size=(160, 32)) * 0.12
    x = np.concatenate([base, near, base[:10], base[:5] * 3]).astype(np.float32)
    bad = [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [None] + [1.0] * 31]
    rows = [(k, v.tolist(), 1) for k, v in enumerate(x)] + [(1000 + k, v, 1) for k, v in enumerate(bad)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, kept int")
    got = {g.vec_id: g for g in vectors.near_duplicate_vectors(df).collect()}
    u = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    linked = (u @ u.T >= 0.95) & ~np.eye(len(u), dtype=bool)
    found = sum(got[k].n_links for k in range(len(x)))
    assert all(got[k].n_links <= n for k, n in enumerate(linked.sum(axis=1)))
    assert found >= 0.9 * linked.sum() > 0
    assert all(got[1000 + k].n_links == 0 and got[1000 + k].kept for k in range(len(bad)))
    assert all(g.kept == (g.vec_id == g.component_id) and g.component_id <= g.vec_id for g in got.values())
    assert vectors.near_duplicate_vectors(df.where("false")).count() == 0
    assert vectors.near_duplicate_vectors(df.where("vec_id < 1")).first().n_links == 0


def test_vectors_of_every_length_link_among_themselves(spark):
    r = np.random.default_rng(8)
    sets = [np.repeat(r.normal(size=(n, size)), 3, axis=0) for n, size in ((40, 24), (10, 16), (5, 48))]
    rows = [(v + r.normal(size=len(v)) * 0.05).tolist() for x in sets for v in x]
    df = spark.createDataFrame([(k, v) for k, v in enumerate(rows + [[1.0, 2.0]])], "vec_id long, embedding array<double>")
    got = sorted((g.vec_id, g.n_links, g.component_id) for g in vectors.near_duplicate_vectors(df).collect())
    assert got == [(k, 2, k - k % 3) for k in range(165)] + [(165, 0, 165)]


@pytest.mark.parametrize("alone", [1200, 0])
def test_links_inside_a_large_group_of_near_copies(spark, alone):
    r = np.random.default_rng(6)
    group = r.normal(size=64) + r.normal(size=(600, 64)) * 0.17
    x = np.concatenate([r.normal(size=(alone, 64)), group])
    df = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<double>")
    u = x / np.linalg.norm(x, axis=1)[:, None]
    linked = (u @ u.T >= 0.95).sum() - len(u)
    found = vectors.near_duplicate_vectors(df).agg(F.sum("n_links")).first()[0]
    assert linked > 300_000 and 0.9 * linked <= found <= linked


# Likelihood


def every_segmentation(word, scores):
    if not word:
        return 1.0
    return sum(exp(scores[word[:k]]) * every_segmentation(word[k:], scores) for k in range(1, len(word) + 1) if word[:k] in scores)


def test_forward_recursion_sums_all_segmentations():
    pieces = [bytes([c]) for c in b" abc"] + [b" a", b"ab", b"abc", b"bc", b" ab"]
    lattice = likelihood.initial_lattice(pieces, log(0.5))
    words = [b"a", b"abc", b"abcabc", b"ccc"]
    for word, score in zip(words, lattice.word_scores(words)):
        assert exp(score) == pytest.approx(every_segmentation(b" " + word, lattice.scores))
    lengths = np.array([len(p) for p in lattice.pieces])
    assert lengths @ lattice.piece_uses(words, np.array([1, 2, 3, 4])) == pytest.approx(2 + 2 * 4 + 3 * 7 + 4 * 4)
    assert np.isfinite(lattice.word_scores([b"a" * 5_000])[0])  # far below the smallest double


def test_scores_and_base_scores(spark):
    r = random.Random(1)
    rows = [(k, " ".join(r.choices(["Sun", "moon", "sea", "é", "x%d" % k], k=50))) for k in range(40)]
    rows += [(100, None), (101, ""), (102, "unseen zzz"), (103, "sun"), (103, "sun")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit(1))
    got = sorted(likelihood.score_texts(docs, docs.where("doc_id < 40")).collect(), key=lambda g: g.row)
    words = [w for k, t in rows if k < 40 for w in [*t.encode().lower().split(), None]]
    count, n, v = words.count, len(words), len(set(words))
    for g, (_, text) in zip(got, rows, strict=True):
        own = [*(text or "").encode().lower().split(), None]
        assert (g.n_tokens, g.n_known, g.train_tokens) == (len(own), sum(count(w) > 0 for w in own), n)
        assert g.base_score == pytest.approx(sum(log10((count(w) + 1) / (n + v + 1)) for w in own))
        assert g.score < 0
    by_id = {g.row: g.score for g in got}
    assert by_id[100] == by_id[101] > by_id[103] > by_id[102]
    assert likelihood.score_texts(docs.where("false"), docs.where("false")).count() == 0


def test_vocabulary_has_every_byte():
    pieces = likelihood.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], likelihood.VOCABULARY))
    assert {bytes([k]) for k in range(256)} <= set(pieces)


def test_words_of_many_texts_are_scored_together(spark, monkeypatch):
    # Made-up texts that share most of their words.
    texts = [" ".join(f"word{(i * k) % 1500}" for k in range(1, 40)) for i in range(1500)]
    pieces = likelihood.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], likelihood.VOCABULARY))
    lattice = likelihood.initial_lattice(pieces, log(0.5))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    lots = spark.sparkContext.accumulator(0)

    class Counted:
        end = lattice.end

        def word_scores(self, words):
            lots.add(1)
            return lattice.word_scores(words)

    monkeypatch.setattr(likelihood, "fit_lattice", lambda words, pieces: Counted())
    got = {r.row: r.score for r in likelihood.score_texts(docs, docs).collect()}
    assert lots.value == 1
    for doc in (0, 7, 1499):
        expected = (lattice.word_scores(texts[doc].encode().split()).sum() + lattice.end) / log(10)
        assert got[doc] == pytest.approx(expected)
