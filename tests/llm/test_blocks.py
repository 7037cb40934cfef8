"""Questions of blocks reach every bucket, in several hops where there are many.

All texts are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spendlake.llm import blocks, bpe, line_templates, substrings
from spendlake.llm.blocks import Blocks, Route

SCHEMA = "doc_id long, text string"


def texts(n: int) -> list[tuple[int, str]]:
    """Lines that few or many share, passages that two share, and a word in every text."""
    rng = random.Random(n)
    passage = [" ".join(f"p{i}w{rng.randrange(999)}" for _ in range(25)) for i in range(n // 3)]
    return [(i, "\n".join(["the same line is in all of the texts", f"number {i} of the texts has a line",
                           passage[i % len(passage)],
                           *(" ".join(f"u{rng.randrange(10**6)}" for _ in range(8)) for _ in range(5))]))
            for i in range(n)]


@pytest.fixture
def corpus(spark, scratch):
    path = f"{scratch}/block_texts"
    spark.createDataFrame(texts(120), SCHEMA).repartition(3, "doc_id").write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("buckets", [1, 8, 512, 513, 4000, 10**7])
def test_routes_have_a_bucket_for_every_block_and_few_nodes_to_write_to(buckets):
    route = Route.to(buckets, 512)
    assert route.fan <= 512 and buckets <= route.fan ** route.hops <= 1.2 * buckets + 1


def test_several_hops_give_what_one_gives(corpus, monkeypatch):
    def results() -> list:
        ranks = bpe.rank_file()
        return [sorted(map(tuple, frame.collect())) for frame in (
            bpe.encode(corpus, ranks), substrings.without_repeats(corpus),
            line_templates.without_recurring_lines(corpus))]

    once = results()
    assert any(r[2] for r in once[1]) and any(r[3] for r in once[2])
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(blocks, "FAN", 5)
    assert Blocks(corpus, "text").route.hops == 3
    assert results() == once


def test_messages_and_frequent_keys_stay_within_bounds(corpus):
    """However many blocks there are, each writes to `fan` others, which hear of a key `fan` times."""
    def words(table: pa.Table, _) -> pa.Table:
        return pa.table({"key": sorted({w for t in table["text"].to_pylist() for w in t.split()})})

    for size in (8000, 4000, 2000, 1000):
        cut = Blocks(corpus, "text", size, 6)
        n, sent = cut.frame.count(), cut.questions(words)
        assert n >= 30_000 // size and sent.count() <= 6 * n
        heard = sent.groupBy("_node").agg(F.count("*").alias("n")).agg(F.max("n")).first()[0]
        assert heard <= 6 + 6 * np.ceil(n / cut.route.fan ** cut.route.hops) * 3


def test_tables_without_rows_or_words(spark):
    ranks = bpe.rank_file()
    none, blank = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, None)], SCHEMA)
    assert bpe.encode(none, ranks).count() == substrings.without_repeats(none).count() == 0
    assert [tuple(r) for r in bpe.encode(blank, ranks).collect()] == [(1, 0, bytearray())]
    assert [tuple(r) for r in substrings.without_repeats(blank).collect()] == [(1, 0, 0, "")]
