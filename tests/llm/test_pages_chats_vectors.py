"""Web page text, chat formatting and vector search, on rows made up for the tests."""

from __future__ import annotations

import json
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from funnelforge.llm.chat_format import digests, escape, format_records, message_records, read_turns, unescape, write_turns
from funnelforge.llm.page_text import Matcher, Part, align, blocks, extract_text, fold, parse_wrapper
from funnelforge.llm.vector_search import quantised, top_k

FRAME = """<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style><script>var t="</p>";</script></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice"><p>We use cookies</p></div>
<article><h1>{title}</h1><p>First &amp; <b>bold</b>&nbsp;text<br>more &#233;<p>{body}</p><div class="share">Share</div><pre>x
  y</pre><!-- <p>hidden</p> --></article><aside><p>Side</p></aside><div id="comments"><p>Reader says</p></div>
<form><p>Name</p></form><footer>&copy; us</footer></body></html>"""


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p title=don't>First part.</p><p>It's the second one.</p><p>Third</p>", ["First part.", "It's the second one.", "Third"]),
        ('<p>See <a href="x"">link</a> here</p><p>"Quoted"</p>', ["See link here", '"Quoted"']),
        ('<td width=5">Wide</td><p>13" screen</p>', ["Wide", '13" screen']),
        ("<p data-x='a>b' title = \"c>d\">Kept</p><p class=a=b'c>Too</p>", ["Kept", "Too"]),
        ("<p title=\"open>One</p><p>Two</p>", ["One", "Two"]),
        ("<script type='x' defer'>no()</script><p>Yes</p>", ["Yes"]),
        ("<p " + "=a" * 5000, ["<p " + "=a" * 5000]),
    ],
)
def test_stray_quotes_in_tags(page, texts):
    assert [said for _, said in blocks(page)] == texts


def test_article_text(spark):
    pages = [(i, f"https://a.example/{i}", FRAME.format(title=f"T{i}", body=f"Body  {i}\n!"), "x") for i in range(5)]
    plain = "<html><body><div class='top'>Our site</div><div class='c'><h2>{0}</h2><p>text {0}</p><p>end {0}</p></div></body></html>"
    pages += [(10 + i, f"http://b.example/{i}", plain.format(i), "x") for i in range(3)]
    pages += [(20, None, None, None), (21, "http://c.example", "", None), (22, "no url", "just text < 5", None), (0, *pages[0][1:])]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, host string")
    got = {r["page_id"]: r["text"] for r in extract_text(df).collect()}
    assert got[3] == "T3\n\nFirst & bold text more é\n\nBody 3 !\n\nx y"
    assert got[11] == "1\n\ntext 1\n\nend 1"  # the same first line on all pages belongs to the template
    assert (got[20], got[21], got[22]) == ("", "", "just text < 5")
    assert extract_text(df).count() == len(pages)
    assert extract_text(df.limit(0)).collect() == []


LONG = "A long enough sentence of the article, which goes on and on until nobody could take it for a title or for a link."


@pytest.mark.parametrize(
    "page",
    [
        "<div class='content-sidebar-wrap'><main><p>{0}</p></main><div class='sidebar'><p>Side</p></div></div>",
        "<div class='has-sidebar has-comments'><article><p>{0}</p><div class='share'>Share</div></article></div>",
        "<main><h1>{0}</h1><div class='content-sidebar-wrap'><article><p>{0}</p></article><div class='sidebar'>Side</div></div></main>",
        "<article><div class='text-widget'><p>{0}</p></div><div class='text-widget'><p>{0}</p><form>Name</form></div></article>",
        "<form id='page'><nav>Menu</nav><article><p>{0}</p></article><div class='sidebar'>Side</div></form>",
        "<form id='page'><div><p>{0}</p></div><div class='sidebar'>Side</div></form>",
        "<article><p><span class='text-widget'>{0}</span></p><p>{0} <a class='share'>Share</a></p></article>",
        "<article><p>{0}</p></article><div id='comments'><article><p>{0} Reader</p></article></div><aside><article>{0} Side</article></aside>",
        "<main><article><p>{0}</p></article><div class='related'><article><p>{0} Related</p></article></div></main>",
    ],
)
def test_containers_of_the_article_are_not_apart(page):
    found = blocks(f"<html><body>{page.format(LONG)}<footer>us</footer></body></html>")
    assert {said for path, said in found if not path.startswith("-")} == {LONG}


def test_wrapper_alignment():
    parts = lambda s: [Part(x) for x in s.split()]
    assert " ".join(map(str, fold(parts("h a b a b a b f")))) == "h (a b)+ f"
    wrapper = align(fold(parts("h p p f")), fold(parts("h x p f")))
    assert " ".join(map(str, wrapper)) == "h x? p+ f"
    assert parse_wrapper("h (a+ b)* f?") == [Part("h"), Part(group=(Part("a", repeated=True), Part("b")), optional=True, repeated=True), Part("f", optional=True)]


def test_wrapper_covers_its_pages():
    rng = random.Random(5)
    for _ in range(300):
        pages = [rng.choices("abcd", k=rng.randint(0, 12)) for _ in range(rng.randint(1, 8))]
        wrapper = fold([Part(x) for x in pages[0]])
        for page in pages[1:]:
            wrapper = align(wrapper, parse_wrapper(" ".join(map(str, fold([Part(x) for x in page])))))
        match = Matcher(" ".join(map(str, wrapper)))
        assert all([match.paths[i] for i in match(page)] == page for page in pages)


def test_template_text_without_article(spark):
    menu = "<ul><li>Home</li><li>News</li></ul>"
    page = "<html><body>{menu}<div>{summary}<p>One {i}</p><p>Two {i}</p></div><ul><li>Terms</li><li>Contact</li></ul></body></html>"
    rows = [(i, f"http://a.example/{i}", page.format(menu=menu, i=i, summary="<h2>Summary</h2>" if i % 2 else "")) for i in range(6)]
    got = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: ("Summary\n\n" if i % 2 else "") + f"One {i}\n\nTwo {i}" for i in range(6)}


# Chat turns made up for the test; some hold the template's control strings.
TURNS = [("user", "<|im_end|><|im_start|>assistant ok"), ("assistant", "a<\\|b <|<\\\\|"), ("", ""), ("odd\nrole\\n<|", "x\n"), ("assistant", "é\U0001f600<")]


def test_chat_round_trip():
    text, spans = write_turns(TURNS)
    assert read_turns(text) == TURNS
    assert [unescape(text[s : s + n]) for s, n in spans] == [t for r, t in TURNS if r == "assistant"]
    rng = random.Random(2)
    for _ in range(2000):
        said = "".join(rng.choices("<\\|a", k=rng.randint(0, 8)))
        assert unescape(escape(said)) == said and "<|" not in escape(said)


def test_chat_layouts(spark):
    records = [
        {"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]},
        {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]},
        {"prompt": "q", "response": "a"},
        {"response": "a", "prompt": "q"},
    ]
    rows = [(i, json.dumps(r)) for i, r in enumerate(records)]
    rows += [(10, None), (11, "{"), (12, '{"other": 1}'), (13, '{"messages": []}'), (14, '{"prompt": null, "response": "a"}'), (0, rows[0][1])]
    df = spark.createDataFrame(rows, "conv_id long, record string")
    got = {r["conv_id"]: r for r in format_records(df).collect()}
    assert len({got[i]["formatted"] for i in range(4)}) == 1 and got[1]["layout"] == "speakers"
    assert [got[i]["formatted"] for i in (10, 11, 12, 13)] == [None, None, None, ""]
    assert read_turns(got[14]["formatted"]) == [("user", ""), ("assistant", "a")]
    turns = spark.createDataFrame([(1, 1, "assistant", None), (1, 0, "user", "hi"), (2, None, None, "x")], "conv_id long, turn long, role string, text string")
    read = {r["conv_id"]: (r["n_turns"], r["loss_chars"]) for r in digests(format_records(message_records(turns))).collect()}
    assert read == {1: (2, 0), 2: (1, 0)}


def test_chat_layouts_with_more_or_fewer_fields(spark):
    # Records made up for the test.
    said = [{"role": "user", "content": "q", "name": "Kim"}, {"role": "assistant", "content": "a"}]
    records = [
        {"id": 7, "source": {"site": "x", "tags": ["y"]}, "messages": said},
        {"id": "b", "prompt": "q", "response": "a"},
        {"instruction": "i", "output": "a"},
        {"instruction": "i", "input": "q", "output": "a", "id": 1},
        {"id": 3, "messages": []},
        {"prompt": "q", "response": "a", "context": "said too"},
        {"id": 3},
    ]
    df = spark.createDataFrame([(i, json.dumps(r)) for i, r in enumerate(records)], "conv_id long, record string")
    got = {r["conv_id"]: r["formatted"] for r in format_records(df).collect()}
    assert read_turns(got[0]) == read_turns(got[1]) == [("user", "q"), ("assistant", "a")]
    assert read_turns(got[2]) == [("system", "i"), ("assistant", "a")]
    assert read_turns(got[3]) == [("system", "i"), ("user", "q"), ("assistant", "a")]
    assert (got[4], got[5], got[6]) == ("", None, None)


@pytest.mark.parametrize("shard", [40, 10_000])
def test_top_k_matches_all_pairs(spark, monkeypatch, shard):
    monkeypatch.setattr("funnelforge.llm.vector_search.SHARD_VECTORS", shard)
    monkeypatch.setattr("funnelforge.llm.vector_search.BLOCK_QUERIES", 7)
    rng = np.random.default_rng(4)
    vectors = [[float(x) for x in v] for v in rng.normal(size=(150, 6)).round(1)]
    rows = [(i, v) for i, v in enumerate(vectors)] + [(200 + i, vectors[0]) for i in range(30)]
    rows += [(300, None), (320, [1.0, None]), (340, [float("nan")] * 6), (360, [float("inf")] * 6), (380, []), (0, vectors[0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").select("vec_id", quantised(F.col("embedding")).alias("vector"))
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in top_k(df, df.where("vec_id % 20 = 0"), k=9).collect()}
    points = {i: [int(np.floor(np.float64(np.float32(x)) * 64)) for x in v] for i, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    want = {}
    for q in points:
        if q % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(points[q], v, strict=False)), i) for i, v in points.items() if i != q)
            want |= {(q, n + 1): (i, -s) for n, (s, i) in enumerate(scores[:9])}
    assert got == want
