"""Alignment against a plain dynamic programme, texts of made-up pages."""

from __future__ import annotations

import random
import time

from clickflow.llm.alignment import in_common
from clickflow.llm.pages import ARTICLE, OPEN, main_text, page_lines

SCHEMA = "page_id long, url string, html string, host string, dealt int, text string"


def longest_common(a, b) -> int:
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
        row = new
    return row[-1]


def test_common_lines_are_a_longest_common_subsequence():
    rng = random.Random(1)
    for _ in range(500):
        a, b = ([rng.choice("abcdefgh"[: rng.randrange(1, 9)]) for _ in range(rng.randrange(20))] for _ in range(2))
        found = in_common(a, b)
        kept = [x for x, f in zip(a, found) if f]
        assert len(kept) == longest_common(a, b) == longest_common(kept, b)


def test_long_pages_are_aligned_quickly():
    lines = [f"line {i % 15_000}" for i in range(20_000)]
    start = time.monotonic()
    assert in_common(lines, lines).all()
    assert in_common(lines, ["first", *lines[:10_000], "middle", *lines[10_001:], "last"]).sum() == 19_999
    assert time.monotonic() - start < 1


def test_headings_and_formulas_stay_in_an_article():
    """A made-up article whose ids and classes hold words that also name frames."""
    kept = ["<h2 id='related-work'>Related work</h2>", "<section id='social-effects'><p>Effects</p></section>", "<div class='share-price'>12 EUR</div>"]
    kept += ["<p id='menu-of-the-day'>Soup</p>", "<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds</p>"]
    dropped = ["<div class='comments'>First!</div>", "<ul class='user-comments-list'><li>Second!</li></ul>", "<div class='ad-slot'>Buy</div>", "<div class='share_buttons'>Share</div>"]
    found = page_lines(f"<article>{''.join(k + d for k, d in zip(kept, [*dropped, '']))}</article>")
    assert [line for line, part in found if part == ARTICLE] == ["Related work", "Effects", "12 EUR", "Soup", "So x=2 holds"]


def test_lines_of_odd_markup():
    text = lambda html: [line for line, _ in page_lines(html)]
    assert text(None) == text("") == []
    assert text("a<p>b <b>c</b><br>d<p>e &amp; f&nbsp;&#233; &lt;g&gt;") == ["a", "b c d", "e & f é <g>"]
    assert text("<script>if (a < b) '</p>'</script>x<style>p{}</style><!-- no <p> --> y") == ["x y"]
    assert text("<p>open <i>tag<p>next</div></p> end") == ["open tag", "next", "end"]
    assert text("<") == ["<"] and text("</") in ([], ["</"]) and text("a &am") == ["a &am"]
    assert len(text("<div>" * 3000 + "deep")) == 1


def test_names_of_elements_around_an_article_do_not_drop_it():
    """Made-up pages whose layout is named after a sidebar."""
    article = "<article><p>Story</p><div class='share'>Share</div></article>"
    kept = lambda html: [line for line, part in page_lines(html) if part == ARTICLE]
    assert kept(f"<body class='single has-sidebar'>{article}</body>") == ["Story"]
    assert kept(f"<body><div class='content with-sidebar'><div id='social'>{article}</div><div class='sidebar'>Ad</div></div></body>") == ["Story"]
    assert kept("<body><div class='with-sidebar'><main class='no-comments'><p>Story</p></main></div></body>") == ["Story"]
    assert kept(f"<body>{article}<div class='comments'><article class='comment'>First!</article></div></body>") == ["Story"]
    assert [part for _, part in page_lines("<body class='has-sidebar'><p>Story</p></body>")] == [OPEN]


def page(body: str) -> str:
    """A made-up page without any markup that tells an article from the frame."""
    frame = "<div>Home</div><div>Products</div><div>Contact us</div>"
    return f"<html><body>{frame}<div>{body}</div><div>We use small files</div><div>Company 2000</div></body></html>"


def test_shared_frame_is_deleted(spark):
    rng = random.Random(2)
    story = lambda: "".join(f"<p>Story {rng.random()}</p>" for _ in range(5))
    stories = [story() for _ in range(300)]
    rows = [(i, f"http://big.example/{i % 7}/{i}", page(s)) for i, s in enumerate(stories)]
    rows += [(900, "http://big.example/1/copy", page(stories[1])), (901, "http://other.example/", page(stories[2]))]
    marked = "<nav>Menu</nav><article><h1>Title</h1><p>Same <b>text</b></p><aside>Ad</aside><div class='user-comments'><p>First!</p></div></article><footer>End</footer>"
    rows += [(910 + i, f"http://copies.example/{i}", marked) for i in range(3)]
    rows += [(920, None, "<p>No address</p>"), (921, "http://big.example/x", None), (None, "not an address", ""), (921, "http://big.example/x", None)]
    got = main_text(spark.createDataFrame([(*r, "clash", 1, "clash") for r in rows], SCHEMA), group=32).collect()
    assert len(got) == len(rows) and all(r.n_chars == len(r.text) for r in got)
    texts = {r.page_id: r.text for r in got}
    plain = lambda s: s.replace("<p>", "").replace("</p>", "\n").strip()
    assert all(texts[i] == plain(s) for i, s in enumerate(stories))
    assert texts[900] == plain(stories[1])
    assert texts[901].startswith("Home\n") and plain(stories[2]) in texts[901]
    assert texts[910] == texts[911] == texts[912] == "Title\nSame text"
    assert (texts[920], texts[921], texts[None]) == ("No address", "", "")


def test_a_large_menu_does_not_make_pages_copies(spark):
    menu = "".join(f"<div>Topic {i}</div>" for i in range(100))
    story = lambda i: "".join(f"<p>Story {i} {k}</p>" for k in range(8))
    rows = [(i, f"http://menu.example/{i}", f"<body>{menu}{story(i)}</body>") for i in range(10)]
    rows += [(10 + i, f"http://menu.example/3-copy-{i}", rows[3][2]) for i in range(3)]
    got = main_text(spark.createDataFrame([(*r, "clash", 1, "clash") for r in rows], SCHEMA)).collect()
    assert len(got) == 13
    for r in got:
        assert r.text.split("\n") == [f"Story {r.page_id if r.page_id < 10 else 3} {k}" for k in range(8)]


def test_nearest_pages_are_compared_on_a_large_host(spark):
    """Each section of a made-up host has a menu that no other section has."""
    rows = [(10 * s + i, f"http://large.example/{s:03}/{i}", f"<body><div>Menu of {s}</div><p>Story {s} {i}</p></body>") for s in range(61) for i in range(4)]
    got = main_text(spark.createDataFrame([(*r, "clash", 1, "clash") for r in rows], SCHEMA), group=32).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Story {i // 10} {i % 10}" for i, *_ in rows}
    assert len(got) == len(rows)


def test_pages_with_an_article_element_are_compared_too(spark):
    """Made-up pages with an article element that is empty or has their story."""
    story = lambda i: f"<p>Story {i}</p><p>More of {i}</p>"
    rows = [(i, f"http://empty.example/{i}", page(f"<article></article>{story(i)}")) for i in range(6)]
    rows += [(10 + i, f"http://empty.example/a/{i}", page(f"<article><p>Our report</p>{story(i)}</article>")) for i in range(6)]
    got = main_text(spark.createDataFrame([(*r, "clash", 1, "clash") for r in rows], SCHEMA)).collect()
    own = {i: f"Story {i % 10}\nMore of {i % 10}" for i, *_ in rows}
    assert {r.page_id: r.text for r in got} == {i: own[i] if i < 10 else f"Our report\n{own[i]}" for i in own}


def test_empty_table(spark):
    assert main_text(spark.createDataFrame([], SCHEMA)).collect() == []
