"""Removes passages that repeat an earlier document, word for word.

Seed and extend: every window of 13 words holds a winnowed anchor, the five-word
run with the smallest hash among its nine.  Anchors that only one document has
end the search there.  The others are extended to both sides into all windows
they anchor, and each window is matched with the first document that has it.
Overlapping windows together are the maximal repeats.
"""

from __future__ import annotations

import os
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm.blocks import Blocks
from spendlake.llm.hashing import Words

WINDOW = 13
ANCHOR = 5
_LAST = np.iinfo(np.int64).max


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    window: int = WINDOW) -> DataFrame:
    """(key, n_words, n_removed, text): what is left of each document's words.

    A word goes if one of the windows covering it also starts in a document with
    a smaller key.  Kept words are joined by one space.  Null and empty texts
    have no words; rows with a null key come after all others, and rows that
    share a key don't repeat each other.  Other columns are ignored.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    blocks = Blocks(docs, "text")

    def anchors(table: pa.Table, _) -> pa.Table:
        words = Words.of(table["text"])
        _, anchor, _, doc = _windows(words, _owners(table), window)
        key, first, last = _extremes(anchor, doc)
        return pa.table({"key": key, "doc": np.zeros(len(key), np.int64), "many": first < last})

    def windows(table: pa.Table, replies: list[pa.Table]) -> pa.Table:
        words = Words.of(table["text"])
        whole, anchor, _, doc = _windows(words, _owners(table), window)
        some = np.isin(anchor, _joined(replies, "key"))
        key, first, _ = _extremes(whole[some], doc[some])
        return pa.table({"key": key, "doc": first, "many": np.zeros(len(key), bool)})

    def remaining(table: pa.Table, replies: list[pa.Table]) -> pa.Table:
        words = Words.of(table["text"])
        whole, _, at, doc = _windows(words, _owners(table), window)
        here, first, _ = _extremes(whole, doc)
        for reply in replies:
            where = np.searchsorted(here, reply["key"].to_numpy())
            first[where] = np.minimum(first[where], reply["doc"].to_numpy())
        starts = at[first[np.searchsorted(here, whole)] < doc]
        change = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + window, -1)
        keep = np.cumsum(change[:-1]) == 0
        left = []
        for text, a, b in zip(table["text"], words.first, words.first[1:]):
            own = (text.as_py() or "").encode().split()
            left.append(b" ".join(compress(own, keep[a:b].tolist())))
        n = np.diff(words.first)
        kept = np.add.reduceat(np.append(keep, False).astype(np.int64), words.first[:-1]) * (n > 0)
        return pa.table({"doc_id": table["doc_id"], "n_words": n, "n_removed": n - kept,
                         "text": pa.array(left, pa.binary()).cast(pa.string())})

    again = blocks.ask(anchors, _first_of_each, lambda t: _shared(t).select(["key"]))
    first = blocks.ask(windows, _first_of_each, lambda t: _shared(t).select(["key", "doc"]), again)
    return (blocks.apply(first, remaining, "doc_id long, n_words long, n_removed long, text string")
            .withColumnRenamed("doc_id", key))


def _owners(table: pa.Table) -> np.ndarray:
    return table["doc_id"].fill_null(_LAST).to_numpy()


def _windows(words: Words, owners: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Of each window: its hash, its anchor, its first word and its document."""
    whole, inside = words.runs(window)
    short, _ = words.runs(min(ANCHOR, window))
    anchor = short[:len(whole)].copy()
    for i in range(1, len(short) - len(whole) + 1 if len(whole) else 0):
        np.minimum(anchor, short[i:i + len(whole)], out=anchor)
    at = np.flatnonzero(inside)
    return whole[at], anchor[at], at, owners[words.text[at]]


def _extremes(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, and the first and last document of each."""
    if not len(keys):
        return keys, docs, docs
    order = np.argsort(keys, kind="stable")
    keys, docs = keys[order], docs[order]
    at = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[at], np.minimum.reduceat(docs, at), np.maximum.reduceat(docs, at)


def _first_of_each(table: pa.Table) -> pa.Table:
    """The first document of each key, and whether several blocks or documents have it."""
    keys, docs, many = (table[c].to_numpy() for c in ("key", "doc", "many"))
    if not len(keys):
        return table
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    at = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return pa.table({"key": keys[at], "doc": np.minimum.reduceat(docs[order], at),
                     "many": np.logical_or.reduceat(many[order], at) | (np.diff(at, append=len(keys)) > 1)})


def _shared(table: pa.Table) -> pa.Table:
    return table.filter(table["many"])


def _joined(tables: list[pa.Table], column: str) -> np.ndarray:
    return np.concatenate([t[column].to_numpy() for t in tables]) if tables else np.zeros(0, np.uint64)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that repeat an earlier one, with a digest of the rest."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    return without_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
