"""Vector codes against plain k-means over all distances; all vectors are made up."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from spendlake.llm import vector_codes

VECTORS = "vec_id long, embedding array<float>, label int, near string, code int"


def some_vectors() -> list[tuple]:
    rng = np.random.default_rng(1)
    spots = rng.normal(size=(9, 8)) / 3
    rows = [(i, (spots[i % 9] + rng.normal(size=8) / 9).astype(np.float32).tolist(), i % 3 or None, "n", 1)
            for i in range(300)]
    rows[4] = (4, rows[3][1], 1, None, None)
    return [*rows, rows[7], rows[7], (None, rows[8][1], 2, "", 0), (900, None, 1, "", 0), (901, [], 1, "", 0),
            (902, [math.nan] * 8, 1, "", 0), (903, [None] * 8, 1, "", 0), (904, [1e30] * 8, 1, "", 0),
            (905, [-math.inf] * 8, 1, "", 0)]


def plain(rows: list[tuple], parts: int, entries: int, rounds: int) -> tuple[list[tuple], np.ndarray]:
    rows = sorted((r for r in rows if r[1] and all(x is not None and abs(x) < 1e4 for x in r[1])),
                  key=lambda r: (r[0] is None, r[0] or 0))
    x = np.floor(np.array([r[1] for r in rows]) * 1024).astype(np.int64).reshape(len(rows), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        away = ((x[:, :, None] - books[None]) ** 2).sum(axis=3)
        code = away.argmin(axis=2)
        for p in range(parts) if not last else ():
            for k in set(code[:, p].tolist()):
                own = x[code[:, p] == k, p]
                books[p, k] = own.sum(axis=0) // len(own)
    return [(r[0], bytes(c), int(e)) for r, c, e in zip(rows, code.tolist(), away.min(axis=2).sum(axis=1))], books


def test_codes_match_plain_k_means(spark, scratch):
    rows = some_vectors()
    vectors = spark.createDataFrame(rows, VECTORS)
    for parts, entries in ((4, 256), (2, 20), (1, 3)):
        found, books = vector_codes.compressed(vectors, f"{scratch}/{parts}", parts=parts, entries=entries)
        assert found.columns == ["vec_id", "label", "near", "code", "error"]
        expected, entries_expected = plain(rows, parts, entries, 4)
        assert (books.entries == entries_expected).all()
        assert sorted(((r.vec_id, bytes(r.code), r.error) for r in found.collect()), key=str) == sorted(expected, key=str)


def test_nearest_takes_the_first_of_equal_entries():
    entries = np.array([[9, 9], [1, 0], [0, 1], [1, 0]])
    pivots = entries[:1]
    parts = np.array([[0, 0], [1, 0], [9, 8]])
    entry, error = vector_codes.nearest(parts, vector_codes._distances(parts, pivots).astype(np.float32), entries,
                                        vector_codes._distances(entries, pivots).astype(np.float32))
    assert entry.tolist() == [1, 1, 0] and error.tolist() == [1, 0, 1]


def test_no_vectors(spark, scratch):
    for rows in ([], some_vectors()[-3:]):
        found, books = vector_codes.compressed(spark.createDataFrame(rows, VECTORS), f"{scratch}/{len(rows)}")
        assert found.collect() == [] and books.entries.size == 0


def test_report_adds_errors_by_label(spark, data_root):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/odd/embeddings.parquet").collect()]
    found = vector_codes.vector_codes(spark, f"{data_root}/odd")
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    expected, books = plain(rows, 4, 256, 4)
    label, of = {r[0]: r[2] for r in rows}, {}
    for key, _, error in expected:
        of[label[key]] = of.get(label[key], 0) + error
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    assert sorted(map(tuple, found.collect())) == sorted(
        (key, code.hex(), error, of[label[key]], digest) for key, code, error in expected)
