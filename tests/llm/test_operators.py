"""Corpus operators against brute force, round trips and odd rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from spendlake.llm import (
    bpe,
    decontaminate,
    html_text,
    line_templates,
    pii,
    quality,
    simhash,
    substrings,
    token_store,
    toxicity,
)
from spendlake.llm.components import connected_components
from spendlake.llm.eliasfano import EliasFano

DOCS = "doc_id long, text string, lang string, source string, n_chars long, _block int, score string"


def some_docs(n: int = 60) -> list[tuple]:
    """Random words with copies, shared passages, repeated rows, nulls, and a long text."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["É", "naïve", "x,", "don't", " "]

    def text(k: int) -> str:
        return "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\n", "  "]) for _ in range(k))

    passage, copied = text(40), text(80)
    texts = [text(rng.randint(0, 90)) for _ in range(n)]
    texts[3:9] = [f"{text(9)}{passage}{text(9)}" for _ in range(6)]
    texts[20:24] = [copied] * 4
    texts += [None, "", " \n", text(30_000)]
    rows = [(i, t, "en", None, len(t or ""), 1, None) for i, t in enumerate(texts)]
    return [*rows, rows[5], (None, passage, None, "s", 1, 1, "x")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(some_docs(), DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def rows_of(frame) -> list[tuple]:
    return sorted((tuple(r) for r in frame.collect()), key=str)


def test_repeated_passages_match_brute_force(docs):
    last = 2**63 - 1
    words = [(last if r[0] is None else r[0], re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in some_docs()]
    first: dict[tuple, int] = {}
    for doc, w in words:
        for i in range(len(w) - 12):
            first[key] = min(first.get(key := tuple(w[i:i + 13]), last), doc)
    expected = []
    for (doc, w), row in zip(words, some_docs()):
        gone = {k for i in range(len(w) - 12) if first[tuple(w[i:i + 13])] < doc for k in range(i, i + 13)}
        expected.append((row[0], len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    assert rows_of(substrings.without_repeats(docs)) == sorted(expected, key=str)


def test_bpe_round_trip_and_ids(docs):
    ranks = bpe.rank_file()
    encoder = bpe.encoder(bpe.read_ranks(ranks))
    found = rows_of(bpe.decode(bpe.encode(docs, ranks), ranks))
    assert found == sorted(
        ((r[0], len(ids := encoder.encode_ordinary(r[1] or "")), bytearray(np.array(ids, "<u4").tobytes()),
          bytearray((r[1] or "").encode())) for r in some_docs()), key=str)


def test_token_store_returns_what_was_written(spark, docs, scratch):
    path = f"{scratch}/tokens"
    token_store.write_tokens(docs, path, token_store.tokenizer_file())
    found = sorted(token_store.read_tokens(spark, path).collect(), key=lambda r: r["start"])
    keys = [r["doc_id"] for r in found]
    assert keys == sorted(keys, key=lambda k: (k is not None, k))
    assert all(a["start"] + a["n_tokens"] == b["start"] for a, b in zip(found, found[1:]))
    encoder = bpe.encoder(bpe.read_ranks(bpe.rank_file()))
    expected = Counter((r[0], tuple([*encoder.encode_ordinary(r[1] or ""), 2])) for r in some_docs())
    assert Counter((r["doc_id"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in found) == expected


@pytest.mark.parametrize("n", [0, 1, 2, 9, 3000])
def test_elias_fano_selects_every_value(n):
    for high in (1, 7, 10**5, 2**62):
        values = np.sort(np.random.default_rng(n).integers(-high, high, n))
        packed = EliasFano.from_bytes(EliasFano.of(values).to_bytes())
        assert (packed.values() == values).all()
        assert [packed.select(i) for i in range(0, n, 97)] == values[::97].tolist()


def test_simhash_groups_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2**63, 40, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (400, 2)).astype(np.uint64), axis=1)
    bits = np.unique(np.append(base[rng.integers(0, 40, 400)] ^ flips, base)).view(np.int64)
    root = {int(b): int(b) for b in bits}

    def find(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    for a in bits:
        for b in bits[np.bitwise_count((bits ^ a).view(np.uint64)) <= 3]:
            low, high = sorted((find(int(a)), find(int(b))))
            root[high] = low
    frame = spark.createDataFrame([(int(b),) for b in bits], "bits long")
    for large in (simhash.LARGE, 2):  # with 2, every posting is split
        simhash.LARGE, before = large, simhash.LARGE
        found = dict(rows_of(connected_components(simhash.near_links(frame))))
        simhash.LARGE = before
        assert {b: found.get(b, b) for b in root} == {b: find(b) for b in root}


def test_near_duplicates_of_odd_rows(docs, no_docs):
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(some_docs())
    groups = {r["doc_id"]: r["component_id"] for r in found}
    assert [groups[i] for i in (20, 21, 22, 23)] == [groups[20]] * 4
    assert groups[60] == groups[61] == groups[62]  # no words: the fingerprint zero
    assert simhash.near_duplicates(no_docs).count() == 0


def test_item_passages_match_brute_force(spark, docs):
    source = next(t for _, t, *_ in some_docs()[3:])
    words = decontaminate.words_of(source)
    texts = [" ".join(w.decode() for w in words[10:40]), "W1 w2", "", None, "w3 w3 w3"]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    windows: dict[tuple, set] = {}
    for i, t in enumerate(texts):
        w = decontaminate.words_of(t)
        for k in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[k:k + 13]), set()).add(str(i))
    expected = []
    for doc, text, *_ in some_docs():
        w, hit, named = decontaminate.words_of(text), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if (key := tuple(w[k:k + size])) in windows:
                    hit |= set(range(k, k + size))
                    named |= windows[key]
        expected.append((doc, len(w), len(hit), sorted(named), bool(hit) and 20 * len(hit) >= len(w)))
    found = decontaminate.contamination(docs, items).select("doc_id", "n_words", "n_hit", "items", "contaminated")
    assert rows_of(found) == sorted(expected, key=str)


def test_quality_counts_match_brute_force(docs, no_docs):
    expected = []
    for doc, text, *_ in some_docs():
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = Counter(tuple(w[i:i + 3]) for i in range(len(w) - 2))
        again = {k for i in range(len(w) - 2) if runs[tuple(w[i:i + 3])] > 1 for k in range(i, i + 3)}
        expected.append((doc, len(w), sum(map(len, w)), len(again)))
    found = quality.judged(docs)
    assert rows_of(found.select("doc_id", "n_words", "word_chars", "n_repeat_words")) == sorted(expected, key=str)
    assert found.where("base_failed and kept").count() == 0
    assert quality.judged(no_docs).count() == 0


def test_quality_limits_follow_the_group(spark):
    plain = " ".join(f"word{i}" for i in range(80))
    marked = " ".join(f"word{i}#" for i in range(80))
    rows = [(i, plain, "en", "a") for i in range(9)] + [(9, marked, "en", "a")]
    rows += [(10 + i, marked, None, "b") for i in range(9)]
    found = quality.judged(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r["doc_id"] for r in found.where("not kept").collect()} == {9}


def test_quality_limits_differ_between_groups_of_clean_text(spark):
    """Songs repeat a few words, reports none; neither has symbols, so few are too many."""
    def text(i: int, again: int, mark: str = "") -> str:
        return " ".join([f"w{i}x{k}{mark if k < 30 else ''}" for k in range(100)] + [f"w{i}x{k}" for k in range(40, 40 + again)])

    rows = [(i, text(i, i % 10), "en", "songs") for i in range(40)]
    rows += [(100 + i, text(i, 0), "en", "reports") for i in range(40)]
    rows += [(200, text(200, 20), "en", "songs"), (201, text(201, 20), "en", "reports"),
             (202, text(202, 0, "#"), "en", "reports")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = {r["source"]: r for r in quality.limits(quality.share_sketches(quality.text_counts(frame))).collect()}
    assert found["songs"]["max_repeat_share"] > found["reports"]["max_repeat_share"] + 0.1
    assert {r["doc_id"] for r in quality.judged(frame).where("not kept").collect()} == {201, 202}


def test_personal_data(spark):
    cases = [
        ("mail a.b@x.org, c@y.de_z@q.com", {"email": [(5, 14), (16, 22), (22, 30)]}),
        ("é 10.0.0.255 300.1.1.1", {"ip": [(2, 12)]}),
        ("card 4111 1111 1111 1111 or 4111111111111112", {"card": [(5, 24)]}),
        ("call +1 (456) 555-2186.", {"phone": [(5, 22)]}),
        ("pay DE89 3704 0044 0532 0130 00 now", {"iban": [(4, 31)]}),
        ("pay DE88 3704 0044 0532 0130 00 now", {}),
        ("my amex card 378282246310005", {"short_card": [(13, 28)]}),
        ("number 378282246310005", {}),
        ("\x01+12345678\x01", {"phone": [(1, 10)]}),
        ("1" * 50_000 + "@" + "a" * 50_000, {}),
        (None, {}),
    ]
    found = pii.personal_data(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "i int, text string"))
    for row in found.collect():
        spans = {r.kind: [tuple(s) for s in row[r.kind]] for r in pii.BASE_RULES + pii.FURTHER_RULES if row[r.kind]}
        assert spans == cases[row["i"]][1], cases[row["i"]][0]


def test_recurring_lines_go_with_their_details(spark, no_docs):
    rows = [(i, f"unique{i} text{i}a about{i}b things{i}c\nPage served by host{i} at 10:{i}\nowner of it is user{'abcdefghijkl'[i]}x")
            for i in range(12)]
    rows += [(20, None), (21, ""), (22, "Page served by host77 at 9:1")]
    found = {r["doc_id"]: r for r in line_templates.without_recurring_lines(
        spark.createDataFrame(rows, "doc_id long, text string"),
        settings=line_templates.Settings(most=0.8)).collect()}
    assert all(found[i]["text"].startswith(f"unique{i}") and found[i]["n_dropped"] == 2 for i in range(12))
    assert (found[20]["text"], found[21]["text"]) == (None, "")
    assert found[22]["n_dropped"] == 0  # nothing else would be left
    assert line_templates.without_recurring_lines(no_docs).count() == 0


def test_long_lines_recur_from_two_documents_on(spark):
    def line(name: str, n: int) -> str:
        return " ".join(f"{name}{'abcdefghijklmnopqrstuvwxyz'[i % 26]}{'xyz'[i // 26]}" for i in range(n))

    passage, short = line("p", 51), line("s", 6)
    rows = [(i, f"{line(f'{c}q', 60)}\n{passage}\n{short}\n{line(f'{c}r', 60)}") for i, c in enumerate("abc")]
    found = line_templates.without_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sum(passage in r["text"] for r in found) == 1
    assert all(short in r["text"] for r in found)
    assert sorted(r["n_dropped"] for r in found) == [0, 1, 1]


def test_only_copies_keep_recurring_lines(spark):
    notice = "please read all of the terms before you use this"
    rows = [(i, f"own{c} text{c}\n{notice}") for i, c in enumerate("abcdefghij")]
    copy = "\n".join(f"{a} line {a}{b} of the copied text" for a in "klmn" for b in "op")
    rows += [(20, f"{copy}\n{notice}"), (21, f"{copy}\n{notice}\nlast"), (22, f"{copy}\n{notice}")]
    found = {r["doc_id"]: r["text"] for r in line_templates.without_recurring_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: t if i >= 20 else t.split("\n")[0] for i, t in rows}


def test_main_text(spark):
    menu = "<div>home news sport weather travel money shop contact us now</div>"
    pages = [(0, "http://a.example/1", "<nav>x</nav><article><h1>T &amp; U</h1><p>one<br>two</article><footer>f</footer>"),
             (1, None, None), (2, "http://a.example/2", "")]
    pages += [(i, "http://b.example/", f"<body>{menu}<p>story{i} a{i} b{i}</p><div class='comments'>no</div></body>")
              for i in range(3, 8)]
    found = {r["page_id"]: r["text"] for r in html_text.main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {0: "T & U\n\none two", 1: "", 2: ""} | {i: f"story{i} a{i} b{i}" for i in range(3, 8)}


def test_wrappers_of_the_article_stay():
    def blocks(html: str) -> tuple[list[str], bool]:
        return html_text.page_blocks(html)

    story = "<article><p>story</p></article>"
    assert blocks(f'<div class="layout has-sidebar">{story}<div class="sidebar">no</div></div>') == (["story"], True)
    assert blocks(f'{story}<div class="comments"><article>no</article></div>') == (["story"], True)


def test_role_main_marks_the_article():
    page = "<div>menu</div><div role=main><div>a</div><p>b</p></div><div>end</div>"
    assert html_text.page_blocks(page) == (["a", "b"], True)


def test_article_tags_in_comments_do_not_mark_a_page(spark):
    menu = "<div>home news sport weather travel money shop contact us now</div>"
    pages = [(i, "http://c.example/", f"<!-- <article> -->{menu}<p>story{i} a{i}</p>") for i in range(5)]
    found = html_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {i: f"story{i} a{i}" for i in range(5)}


def test_toxicity_on_held_out_texts(spark, docs):
    rng = random.Random(1)

    def row(i: int) -> tuple:
        words = [f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.choice('lmnprst')}" for _ in range(40)]
        if i % 3 == 0:
            words[rng.randrange(40)] = "zzgrumpf"  # stands for an insult
        return i, " ".join(words), int(i % 3 == 0)

    frame = spark.createDataFrame([row(i) for i in range(600)], "doc_id long, text string, toxic int")
    model = toxicity.train(frame.where("doc_id < 400"), frame)
    found = toxicity.scored(frame.where("doc_id >= 400"), model).collect()
    assert np.mean([(r["score"] >= 0.5) == (r["toxic"] == 1) for r in found]) > 0.97
    odd = toxicity.scored(docs, model)
    assert odd.columns == docs.columns and odd.where("score between 0 and 1").count() == len(some_docs())


def test_toxicity_without_labels(spark, no_docs):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.train(no_docs, labels).scores(["x", None]).tolist() == [0.5, 0.5]


def test_columns_named_like_results_or_helpers(spark):
    frame = spark.createDataFrame([(1, "mail a@b.org now", "en", "web", "old", 7)],
                                  "doc_id long, text string, lang string, source string, kept string, _email_matches int")
    judged = quality.judged(frame)
    assert judged.columns.count("kept") == 1 and judged.first()["kept"] is False
    found = pii.personal_data(frame).first()
    assert found["_email_matches"] == 7 and [tuple(s) for s in found["email"]] == [(5, 12)]
