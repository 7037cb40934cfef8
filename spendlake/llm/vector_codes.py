"""Compresses vectors to one byte for each of their parts.

Every part of a vector is replaced by the number of the nearest entry of a
codebook, which a few rounds of k-means fit to all vectors.  The search works
with fixed pivots (LAESA): distances from parts to pivots are computed once and
stored with the parts.  By the triangle inequality they bound, with the distances
from pivots to the entries of the round, the distance of a part to each entry.
Entries are tried in the order of their bounds, and those whose bound exceeds the
best distance found are never evaluated.  Distances are exact integers.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm.blocks import free_name
from spendlake.sources.zones import run_folder

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
PIVOTS = 8
#: Components must be smaller than this after scaling, so that distances fit in 64 bits.
_LIMIT = 1 << 24
#: Entries that are tried by their bounds before all others are compared with the best of them.
_FIRST = 4
_AT_ONCE = 2048
#: Covers the rounding of stored distances to 32 bits.
_SLACK = np.float32(1e-6)


def integer_parts(vectors: DataFrame, vector: str = "embedding", parts: int = PARTS,
                  scale: int = SCALE) -> DataFrame:
    """`vectors` with floor(scale * x) of every component in place of the column `vector`.

    Rows go whose vector is null or empty or holds null, non-finite or, at over
    2**24 after scaling, too large components.
    """
    scaled = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale))
    sound = (F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(
        F.abs(x.cast("double") * scale) < _LIMIT, F.lit(False)))
    return vectors.where(sound).withColumn(vector, scaled.cast("array<int>"))


def first_codebooks(kept: DataFrame, key: str, vector: str, parts: int = PARTS,
                    entries: int = ENTRIES) -> np.ndarray:
    """The parts of the vectors with the smallest keys: an array (part, entry, component)."""
    first = kept.select(vector).orderBy(F.col(key).asc_nulls_last(), vector).limit(entries).collect()
    rows = np.array([row[0] for row in first], np.int64)
    if rows.size and rows.shape[1] % parts:
        raise ValueError(f"vectors of {rows.shape[1]} components have no {parts} equal parts")
    return rows.reshape(len(rows), parts, -1).transpose(1, 0, 2) if rows.size else np.zeros((parts, 0, 0), np.int64)


def _pivots(codebooks: np.ndarray, n: int) -> np.ndarray:
    """For each part, entries that lie far from each other."""
    chosen = []
    for entries in codebooks:
        at, away = [0], np.full(len(entries), np.inf)
        while len(at) < min(n, len(entries)):
            away = np.minimum(away, _distances(entries, entries[at[-1]][None])[:, 0])
            at.append(int(np.argmax(away)))
        chosen.append(entries[at])
    return np.array(chosen)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances from all rows of `a` to the few of `b`."""
    out = np.empty((len(a), len(b)))
    for i, row in enumerate(b):
        out[:, i] = ((a - row) ** 2).sum(axis=1)
    return np.sqrt(out)


def nearest(parts: np.ndarray, near: np.ndarray, entries: np.ndarray,
            from_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part the nearest entry, the first of equally near ones, and its squared distance.

    `near` holds the distances from the parts to the pivots, `from_pivots` those
    from the entries (rows) to the pivots.
    """
    entry, error = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    for a in range(0, len(parts), _AT_ONCE):
        x, d = parts[a:a + _AT_ONCE], near[a:a + _AT_ONCE]
        bound = np.zeros((len(x), len(entries)), np.float32)
        for p in range(d.shape[1]):
            np.maximum(bound, np.abs(d[:, p, None] - from_pivots[None, :, p]), out=bound)
        bound -= (d.max(axis=1, keepdims=True) + from_pivots.max()) * _SLACK
        np.maximum(bound, 0, out=bound)
        best = np.full(len(x), np.iinfo(np.int64).max)
        first = min(_FIRST, len(entries))
        for k in np.argpartition(bound, first - 1, axis=1)[:, :first].T:
            best = np.minimum(best, ((x - entries[k]) ** 2).sum(axis=1))
        row, k = np.nonzero(bound <= np.sqrt(best.astype(np.float64))[:, None] * (1 + 1e-6))
        found = ((x[row] - entries[k]) ** 2).sum(axis=1)
        least = np.minimum.reduceat(found, np.searchsorted(row, np.arange(len(x))))
        hit = np.flatnonzero(found == least[row])
        _, one = np.unique(row[hit], return_index=True)  # the lowest entry of each row comes first
        entry[a:a + len(x)], error[a:a + len(x)] = k[hit[one]], least
    return entry, error


def _stacked(column: pa.Array, parts: int, kind: type) -> np.ndarray:
    """A column of equally long lists as an array (row, part, component)."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), parts, -1)


class Codebooks:
    """The entries for every part, and the search for the nearest ones."""

    def __init__(self, entries: np.ndarray, pivots: np.ndarray):
        self.entries, self.pivots = entries, pivots
        self.from_pivots = [_distances(e, p).astype(np.float32) for e, p in zip(entries, pivots)]

    def codes(self, batch: pa.RecordBatch, vector: str, near: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(components, entry, squared distance) of all parts of a batch's vectors."""
        n = len(self.entries)
        x, d = _stacked(batch.column(vector), n, np.int64), _stacked(batch.column(near), n, np.float32)
        found = [nearest(x[:, p], d[:, p], self.entries[p], self.from_pivots[p]) for p in range(n)]
        return x, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)

    def moved(self, stored: DataFrame, vector: str, near: str) -> Codebooks:
        """Every entry becomes the mean, rounded down, of the parts nearest to it; unused ones stay."""
        n, k, size = self.entries.shape
        sums = [f"s{i}" for i in range(size)]

        def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, count = np.zeros((n * k, size), np.int64), np.zeros(n * k, np.int64)
            for batch in batches:
                x, entry, _ = self.codes(batch, vector, near)
                for p in range(n):
                    order = np.argsort(entry[:, p], kind="stable")
                    used, at = np.unique(entry[order, p], return_index=True)
                    if len(used):
                        total[p * k + used] += np.add.reduceat(x[order, p], at)
                        count[p * k + used] += np.diff(np.append(at, len(order)))
            used = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays(
                [pa.array(used), pa.array(count[used]), *map(pa.array, total[used].T)], names=["entry", "n", *sums])

        together = stored.select(vector, near).mapInArrow(
            added, ", ".join(f"{c} long" for c in ["entry", "n", *sums])).groupBy("entry").agg(
            *[F.sum(c).alias(c) for c in ["n", *sums]]).collect()  # a row for each entry
        entries = self.entries.reshape(n * k, size).copy()
        for row in together:
            entries[row["entry"]] = np.array(row[2:], np.int64) // row["n"]
        return Codebooks(entries.reshape(n, k, size), self.pivots)

    def digest(self) -> str:
        """SHA-256 of all components in decimal, by part, entry and place."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def compressed(vectors: DataFrame, folder: str, key: str = "vec_id", vector: str = "embedding",
               parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
               pivots: int = PIVOTS) -> tuple[DataFrame, np.ndarray]:
    """`vectors` with `code` (binary, a byte for each part) and `error` for the vector; and the codebooks.

    The codebooks start with the vectors of the smallest keys (rows that share a key in
    the order of their components, null keys last).  With fewer vectors than entries
    they are shorter.  `error` is the squared distance between a vector, scaled to
    integers, and what its code stands for.  Rows without a sound vector go (see
    `integer_parts`), and so do those of another length than the first.  Columns called
    code and error are replaced.  Scaled vectors are written to the new folder `folder`.
    """
    if not 0 < entries <= 256:
        raise ValueError("a byte tells at most 256 entries apart")
    spark, near = vectors.sparkSession, free_name(vectors, "near")
    kept = integer_parts(vectors.drop("code", "error"), vector, parts)
    first = first_codebooks(kept, key, vector, parts, entries)
    size = first.shape[0] * first.shape[2]
    kept = kept.where(F.size(vector) == size)
    fixed = _pivots(first, pivots) if size else first

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _stacked(batch.column(vector), parts, np.int64)
            away = np.stack([_distances(x[:, p], fixed[p]) for p in range(parts)], axis=1).astype(np.float32)
            ends = np.arange(len(x) + 1, dtype=np.int32) * (away.shape[1] * away.shape[2])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(away.ravel()))],
                names=[*batch.schema.names, near])

    kept.mapInArrow(measured, kept.select("*", F.array(F.lit(0.0).cast("float")).alias(near)).schema) \
        .write.parquet(folder)
    stored = spark.read.parquet(folder)
    books = Codebooks(first, fixed)
    for _ in range(rounds if size else 0):
        books = books.moved(stored, vector, near)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, entry, error = books.codes(batch, vector, near)
            codes = [row.tobytes() for row in entry.astype(np.uint8)]
            rest = [(name, c) for name, c in zip(batch.schema.names, batch.columns) if name not in (vector, near)]
            yield pa.RecordBatch.from_arrays(
                [*[c for _, c in rest], pa.array(codes, pa.binary()), pa.array(error.sum(axis=1))],
                names=[*[name for name, _ in rest], "code", "error"])

    schema = stored.drop(vector, near).select("*", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")).schema
    return stored.mapInArrow(coded, schema), books


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every vector, with the error of its label and a digest of the codebooks."""
    vectors = spark.read.parquet(os.path.join(data_dir, "embeddings.parquet")).select("vec_id", "embedding", "label")
    codes, books = compressed(vectors, run_folder(spark, "vectors"))
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(books.digest()).alias("codebooks_sha256"))
