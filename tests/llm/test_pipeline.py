"""Stages of the corpus pipeline on small tables with odd rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline as pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, n_lines long, items string, row string"


def words(seed: int, n: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


PASSAGE = words(1000, 30)
ROWS = [
    (1, words(1)), (2, words(2)), (3, words(1)), (3, words(3)), (4, words(4)), (4, words(4)),
    (5, None), (6, ""), (None, words(2)), (None, words(7)), (8, f"{words(8)} {PASSAGE}"), (9, words(9, 20_000)),
    *[(20 + i, f"{words(20 + i)}\nPage {i} of the printed edition") for i in range(12)],
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("corpus"))
    labelled = [(100 + i, f"{words(100 + i, 12)}{' vile scum' if i % 2 else ''}", i % 2) for i in range(80)]
    rows = [(i, t, "en", None, len(t or ""), 7, "own", "r") for i, t in ROWS]
    rows += [(i, t, "en", "web", len(t), 7, "own", "r") for i, t, _ in labelled]
    write = {
        "documents": spark.createDataFrame(rows, DOCS),
        "labels": spark.createDataFrame([(i, y) for i, _, y in labelled] + [(None, 1), (1, None)],
                                        "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame([("b1", PASSAGE), ("b2", None), (None, "")],
                                           "item_id string, text string"),
    }
    for name, frame in write.items():
        frame.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.fixture(scope="module")
def docs(spark, tables):
    return spark.read.parquet(os.path.join(tables, "documents.parquet")).where("doc_id < 100 or doc_id is null")


def ids(frame) -> list[int | None]:
    return sorted((r["doc_id"] for r in frame.select("doc_id").collect()), key=lambda i: (i is None, i))


def test_filtering_stages_keep_the_columns_as_they_are(spark, docs, tables):
    for name, stage in pipeline.STAGES[:-1]:
        out = stage(spark, docs, tables)
        assert out.columns == docs.columns, name
        assert {(r["n_lines"], r["items"], r["row"]) for r in out.collect()} == {(7, "own", "r")}, name
        assert stage(spark, docs.limit(0), tables).count() == 0, name


def test_toxic_documents_go(spark, tables):
    every = spark.read.parquet(os.path.join(tables, "documents.parquet")).where("doc_id >= 100")
    assert ids(pipeline.drop_toxic(spark, every, tables)) == list(range(100, 180, 2))


def test_recurring_lines_go(spark, docs, tables):
    left = {r["doc_id"]: r for r in pipeline.drop_recurring_lines(spark, docs, tables).collect()}
    assert len(left[20]["text"].split("\n")) == 1
    assert left[20]["n_chars"] == len(left[20]["text"])
    assert left[5]["text"] is None


def test_one_row_of_each_group_stays(spark, docs, tables):
    """Another text under the doc_id of a copy stays; so does a text without a doc_id."""
    left = pipeline.drop_near_duplicates(spark, docs.where("doc_id < 20 or doc_id is null"), tables)
    assert ids(left) == [1, 2, 3, 4, 5, 8, 9, None]
    assert {r["text"] for r in left.where("doc_id = 3 or doc_id is null").collect()} == {words(3), words(7)}


def test_contaminated_documents_go(spark, docs, tables):
    assert ids(pipeline.drop_contaminated(spark, docs, tables)) == [i for i in ids(docs) if i != 8]


def test_whole_run_returns_tokens(spark, tables):
    found = {r["doc_id"]: r["n_tokens"] for r in pipeline.run(spark, tables).collect()}
    assert {1, 2, 3, 4, 9} <= found.keys()
    assert 8 not in found and 101 not in found
    assert all(n > 0 for i, n in found.items() if i != 5)
