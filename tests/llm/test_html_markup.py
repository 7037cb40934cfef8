"""Markup that must not hide article text; all pages are made up."""

from __future__ import annotations

import random
import time

import pytest

from spendlake.llm import html_text


@pytest.mark.parametrize(("html", "blocks"), [
    ('<div title="The hidden gem"><article><p>a</p></article></div>', ["a"]),
    ('<article><p title="a hidden door">b</p><p data-note="role=menu">c</p></article>', ["b", "c"]),
    ("<p title=don't>Hello it's me</p>", ["Hello it's me"]),
    ('<p title="1 > 0">more</p><p title=\'"\'>quotes</p>', ["more", "quotes"]),
    ('<article><h2 id="search-algorithms">S</h2><h2 id="related-work" class="notice-board">R</h2></article>', ["S", "R"]),
    ('<article><p>a</p><div class="big related">b</div><p hidden>c</p><p style="display: none">d</p></article>', ["a"]),
    ('<p aria-hidden=true>a</p><p aria-hidden="false">b</p><div role=navigation>c</div>', ["b"]),
    ("<p>a</p><a href='x", ["a"]),
])
def test_attributes_hide_only_what_they_name(html, blocks):
    assert html_text.page_blocks(html)[0] == blocks


@pytest.mark.parametrize("part", ["<a ", "<script ", '<a b="', "<a b='\"", "<div>", "<!", "<!--", "="])
def test_long_broken_pages_take_seconds(part):
    start = time.monotonic()
    html_text.page_blocks(part * ((1 << 20) // len(part)))
    assert time.monotonic() - start < 20


def test_runs_are_counted_over_the_whole_host(spark):
    rng = random.Random(6)
    menu = " ".join(f"menu{i}" for i in range(12))
    pages = []
    for i in range(60):
        own = " ".join(rng.choice("abcdefgh") + str(rng.randrange(99)) for _ in range(rng.randrange(30)))
        notice = " ".join(f"n{i % 7}x{j}" for j in range(9)) if i < 14 else ""  # on two pages each
        pages.append((i, f"http://h{i % 2}.example/{i}", f"<div>{menu}</div><p>{own}</p><p>{notice}</p>"))
    pages += [(100 + i, *pages[1][1:]) for i in range(3)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    of: dict[tuple, set[int]] = {}
    words = {key: [b.split() for b in html_text.page_blocks(html)[0]] for key, _, html in pages}
    flat = {key: [w for b in blocks for w in b] for key, blocks in words.items()}
    for key, url, _ in pages[:60]:
        for i in range(len(flat[key]) - html_text.RUN + 1):
            of.setdefault((url[:9], *flat[key][i:i + html_text.RUN]), set()).add(key)
    expected = {}
    for key, url, _ in pages:
        gone = {j for i in range(len(flat[key]) - html_text.RUN + 1)
                if len(of[url[:9], *flat[key][i:i + html_text.RUN]]) >= html_text.MIN_PAGES
                for j in range(i, i + html_text.RUN)}
        left, at = [], 0
        for block in words[key]:
            left.append(" ".join(w for j, w in enumerate(block, at) if j not in gone))
            at += len(block)
        expected[key] = "\n\n".join(filter(None, left))
    assert not any("menu3" in text for text in expected.values()) and any("n3x4" in t for t in expected.values())
    for size in (html_text.GROUP_BYTES, 700):
        found = html_text.main_text(frame, group_bytes=size).collect()
        assert {r["page_id"]: r["text"] for r in found} == expected


def test_articles_lose_notices_that_the_host_repeats(spark):
    notice = "Sign up for our free weekly letter and never miss a story again"
    shared = "this passage is quoted word for word in every one of these articles"
    title = "a headline of nine words that the sidebar repeats"
    motto = "all the news of the town since the year of the flood"  # few articles quote it

    def page(i: int, story: str, heading: str = "") -> str:
        more = f"<p>{shared}</p><p>{notice}</p>" if i % 2 else f"<p>{notice}</p><p>{shared}, says {i}</p>"
        more += f"<p>{motto}</p>" if i < 4 else ""
        return (f"<div>{title} today</div><article><h1>{heading or f'Story {i}'}</h1><p>{story}</p>{more}</article>"
                f"<footer><p>{notice} of ours</p><p>{motto}</p></footer>")

    def text(i: int, story: str, heading: str = "") -> str:
        last = [motto] if i < 4 else []
        return "\n\n".join([heading or f"Story {i}", story, shared if i % 2 else f"{shared}, says {i}", *last])

    stories = [(i, " ".join(f"w{i}x{j}" for j in range(30))) for i in range(8)]
    versions = [(i, stories[0][1], title) for i in range(10, 15)]  # of one article
    pages = [(s[0], "http://d.example/", page(*s)) for s in stories + versions]
    pages += [(20, "http://e.example/", page(*stories[1]))]  # another host, with a single page
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    expected = {s[0]: text(*s) for s in stories + versions}
    expected[20] = f"Story 1\n\n{stories[1][1]}\n\n{shared}\n\n{notice}\n\n{motto}"
    for size in (html_text.GROUP_BYTES, 900):
        found = html_text.main_text(frame, group_bytes=size).collect()
        assert {r["page_id"]: r["text"] for r in found} == expected


def test_no_pages_and_other_columns(spark):
    schema = "page_id long, url string, html string, text string, blocks int"
    assert html_text.main_text(spark.createDataFrame([], schema)).collect() == []
    found = html_text.main_text(spark.createDataFrame([(1, None, "<article>x</article>", "old", 2)], schema))
    assert [tuple(r) for r in found.collect()] == [(1, None, "x")]
