"""Finds passages of benchmark items in training documents.

The items' words go into a generalised suffix automaton.  Each document's words
run through it once; at every word the state tells the longest run of words
ending there that some item has, and from 13 words on also which items.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 13
#: Words of items that one automaton holds; more items take further passes.
AUTOMATON_WORDS = 400_000
#: Share of a document's words from which on it counts as contaminated.
COVERAGE = 0.05

_WORD_BYTES = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(128)) + bytes(range(128, 256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return (text or "").encode().lower().translate(_WORD_BYTES).split()


class ItemAutomaton:
    """Suffix automaton over the words of several items."""

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.step: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: list[set[str]] = [set()]
        whole: list[set[str]] = [set()]
        for item, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
                while len(ends) < len(self.step):
                    ends.append(set())
                    whole.append(set())
                ends[last].add(item)
            if 0 < len(words) < window:
                whole[last].add(item)
        order = sorted(range(1, len(self.step)), key=self.length.__getitem__)
        for state in reversed(order):
            if self.link[state] > 0:
                ends[self.link[state]] |= ends[state]
        #: Items with the window that ends at a state, for states of exactly that length.
        self.items = [frozenset(e) if n >= window else None for e, n in zip(ends, self.length)]
        #: Short items (length, items) that end wherever the state does, longest first.
        self.short: list[tuple[tuple[int, frozenset], ...]] = [()] * len(self.step)
        for state in order:
            above = self.short[self.link[state]]
            own = ((self.length[state], frozenset(whole[state])),) if whole[state] else ()
            self.short[state] = own + above

    def _extend(self, last: int, word: bytes) -> int:
        step, link, length = self.step, self.link, self.length
        if word in step[last]:
            after = step[last][word]
            return after if length[after] == length[last] + 1 else self._split(last, word, after)
        new = len(step)
        step.append({})
        link.append(0)
        length.append(length[last] + 1)
        while last >= 0 and word not in step[last]:
            step[last][word] = new
            last = link[last]
        if last >= 0:
            after = step[last][word]
            link[new] = after if length[after] == length[last] + 1 else self._split(last, word, after)
        return new

    def _split(self, last: int, word: bytes, after: int) -> int:
        step, link, length = self.step, self.link, self.length
        copy = len(step)
        step.append(dict(step[after]))
        link.append(link[after])
        length.append(length[last] + 1)
        link[after] = copy
        while last >= 0 and step[last].get(word) == after:
            step[last][word] = copy
            last = link[last]
        return copy

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int, frozenset]]:
        """(start, end, items) of every window or short item that ends at a word."""
        step, link, length, window, short = self.step, self.link, self.length, self.window, self.short
        state = matched = 0
        for end, word in enumerate(words, 1):
            after = step[state].get(word)
            while after is None and state:
                state = link[state]
                matched = length[state]
                after = step[state].get(word)
            if after is None:
                continue
            state, matched = after, matched + 1
            if matched >= window:
                at = state
                while length[link[at]] >= window:
                    at = link[at]
                yield end - window, end, self.items[at]
            for size, items in short[state]:
                if size <= matched:
                    yield end - size, end, items


def _groups(items: Iterable[tuple[str | None, list[bytes]]]) -> Iterator[list]:
    group, size = [], 0
    for item, words in items:
        group.append((item, words))
        size += len(words)
        if size >= AUTOMATON_WORDS:
            yield group
            group, size = [], 0
    yield group


def item_passages(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                  item_key: str = "item_id", item_text: str = "text",
                  window: int = WINDOW) -> DataFrame:
    """`docs` with n_words, spans (array of start, end in words) and items (sorted texts).

    A span covers words inside an occurrence of `window` consecutive item words,
    or of a whole shorter item.  Items come to the tasks as automata of a fixed
    size, one pass over the documents for each.  Null and empty texts have no
    words; an item with a null key marks its words but isn't listed.  Columns
    of `docs` with the names of new ones are replaced.
    """
    read = ((r[0], words_of(r[1])) for r in
            items.select(F.col(item_key).cast("string"), item_text).toLocalIterator())
    found = (docs.withColumn("n_words", F.lit(0).cast("long"))
             .withColumn("spans", F.array().cast("array<struct<start:int,end:int>>"))
             .withColumn("items", F.array().cast("array<string>")))
    for group in _groups(read):
        found = _scanned(found, ItemAutomaton(group, window), text)
    return found


def _scanned(docs: DataFrame, automaton: ItemAutomaton, text: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(automaton)
    schema = docs.schema

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, spans, items = [], [], []
            for value, s, i in zip(*(batch.column(c) for c in (text, "spans", "items")), strict=True):
                words = words_of(value.as_py())
                covered = [(x["start"], x["end"]) for x in s.as_py()]
                named = set(i.as_py())
                for start, end, of in shared.value.matches(words):
                    covered.append((start, end))
                    named |= of
                counts.append(len(words))
                spans.append([{"start": a, "end": b} for a, b in _merged(covered)])
                items.append(sorted(named - {None}))
            new = {"n_words": counts, "spans": spans, "items": items}
            yield pa.RecordBatch.from_arrays(
                [pa.array(new[f.name], f.type) if f.name in new else column
                 for f, column in zip(batch.schema, batch.columns, strict=True)],
                schema=batch.schema)

    return docs.mapInArrow(scan, schema)


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def contamination(docs: DataFrame, items: DataFrame, coverage: float = COVERAGE, **names) -> DataFrame:
    """`item_passages` with n_hit (words in spans) and contaminated (share over the limit)."""
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return (item_passages(docs, items, **names).withColumn("n_hit", hit)
            .withColumn("contaminated", F.expr(f"n_hit > 0 and n_hit >= {coverage!r}BD * n_words")))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words and items in every document, and whether it is contaminated."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")
    items = spark.read.parquet(os.path.join(data_dir, "benchmark.parquet"))
    return contamination(docs, items).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), "contaminated")
