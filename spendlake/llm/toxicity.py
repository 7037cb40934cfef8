"""Toxicity scores from a linear classifier over character n-grams.

Features are the hashed n-grams a text has.  Each is scaled by its naive Bayes
log-count ratio, the logarithm of how much more often toxic texts have it than
others, and a logistic regression learns the weights of the scaled features.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SIZES = (4, 5, 6)
BUCKETS = 1 << 20
#: Most labelled texts of a class to learn from, taken in the order of their keys' hashes.
SAMPLE = 8000
#: N-grams that the classifier weighs: those whose counts differ most between the classes.
FEATURES = 4096

_AT_ONCE = 1 << 18
_PLAIN = np.array([c if c > 127 or chr(c).isalnum() else 32 for c in range(0x110000)], np.uint32)


def small(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of which Python can hold all texts."""
    for batch in batches:
        for i in range(0, batch.num_rows, rows):
            yield batch.slice(i, rows)


def ngrams(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text's index, hashed n-gram) of every n-gram, in parts of limited size.

    Letter case is ignored, and ASCII characters other than letters and digits
    count as spaces.  A space is added at both ends.
    """
    group: list[str] = []
    first = size = 0
    for i, text in enumerate(texts):
        group.append(f" {text or ''} ".lower())
        size += len(group[-1])
        if size >= _AT_ONCE or i + 1 == len(texts):
            codes = _PLAIN[np.frombuffer("".join(group).encode("utf-32-le", "surrogatepass"), "<u4")]
            owner = np.repeat(np.arange(first, i + 1), [len(t) for t in group])
            for n in SIZES:
                count = max(0, len(codes) - n + 1)
                h = np.full(count, n, np.uint32)
                for k in range(n):
                    h = (h ^ codes[k:k + count]) * np.uint32(0x01000193)
                    h ^= h >> np.uint32(15)
                inside = owner[:count] == owner[n - 1:n - 1 + count]
                yield owner[:count][inside], (h % np.uint32(BUCKETS))[inside]
            group, first, size = [], i + 1, 0


@dataclass
class ToxicityModel:
    features: np.ndarray  # hashed n-grams
    weights: np.ndarray   # of each, the log-count ratio included
    intercept: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Between 0 and 1 for each text; null is scored as the empty text."""
        owner, slot = present(texts, slots(self.features))
        logit = self.intercept + np.bincount(owner, self.weights[slot], len(texts))
        return 1 / (1 + np.exp(-np.clip(logit, -500, 500)))


def slots(features: np.ndarray) -> np.ndarray:
    """For each hashed n-gram its place in `features`, or -1."""
    table = np.full(BUCKETS, -1, np.int32)
    table[features] = np.arange(len(features))
    return table


def present(texts: list[str | None], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text's index, slot) of every feature that a text has, once each."""
    found = [np.zeros(0, np.int64)]
    for owner, gram in ngrams(texts):
        slot = table[gram]
        known = slot >= 0
        found.append(np.unique(owner[known] * BUCKETS + slot[known]))
    pairs = np.unique(np.concatenate(found))
    return pairs // BUCKETS, pairs % BUCKETS


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
          label: str = "toxic", sample: int = SAMPLE, features: int = FEATURES) -> ToxicityModel:
    """A model of `label` (0 or 1) in `labels` from the texts in `docs`.

    At most `sample` labelled keys of each class are used, weighted by the class's
    share of all.  Rows with another label or without a text row are ignored.
    Without rows of both classes every text gets the share of label 1 (0.5 if
    there are no rows at all).
    """
    labels = labels.select(F.col(key).alias("doc_id"), F.col(label).cast("int").alias("label"))
    labels = labels.where("label in (0, 1) and doc_id is not null")
    total = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    order = F.xxhash64("doc_id")
    chosen = [labels.where(F.col("label") == c).orderBy(order, "doc_id").limit(sample) for c in (0, 1)]
    # The sample bounds what is broadcast, so the texts stay where they are.
    rows = (docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
            .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id"))
    n = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(n) < 2:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0),
                             float(np.log((n.get(1, 0) + 1) / (n.get(0, 0) + 1))))

    grams = _gram_counts(rows)
    share = [F.col("n0") / n[0], F.col("n1") / n[1]]
    spread = F.abs(share[1] - share[0]) / F.sqrt(
        (share[0] + F.lit(1 / n[0])) / n[0] + (share[1] + F.lit(1 / n[1])) / n[1])
    best = grams.orderBy(spread.desc(), "gram").limit(features).collect()
    grams = np.array([r["gram"] for r in best], np.int64)
    ratio = np.log((np.array([r["n1"] for r in best]) + 1) / (n[1] + 2)) - np.log(
        (np.array([r["n0"] for r in best]) + 1) / (n[0] + 2))

    label_of, owner, slot = _sparse_rows(rows, slots(grams))
    weight = np.where(label_of == 1, total[1] / n[1], total[0] / n[0])
    weights, intercept = _logistic(label_of, weight / weight.sum(), owner, slot, ratio)
    return ToxicityModel(grams, weights * ratio, intercept)


def _gram_counts(rows: DataFrame) -> DataFrame:
    """(gram, n0, n1): texts of each label that have the n-gram."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in small(batches):
            labels = batch.column("label").to_numpy(zero_copy_only=False)
            for owner, gram in ngrams(batch.column("text").to_pylist()):
                pairs = np.unique(owner * BUCKETS + gram)
                toxic = labels[pairs // BUCKETS] == 1
                for c, own in ((0, ~toxic), (1, toxic)):
                    counts[c] += np.bincount(pairs[own] % BUCKETS, minlength=BUCKETS)
        used = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, counts[:, used])],
                                         names=["gram", "n0", "n1"])

    return (rows.select("text", "label").mapInArrow(count, "gram long, n0 long, n1 long")
            .groupBy("gram").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")))


def _sparse_rows(rows: DataFrame, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Labels of the sampled rows, and (row, slot) of the features they have."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            owner, slot = present(batch.column("text").to_pylist(), table)
            first = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array([slot[a:b].astype("<u4").tobytes()
                                                  for a, b in zip(first, first[1:])], pa.binary())],
                names=["label", "slots"])

    found = rows.select("text", "label").mapInArrow(scan, "label int, slots binary").toArrow()
    slots_of = [np.frombuffer(x.as_py(), "<u4") for x in found["slots"]]
    owner = np.repeat(np.arange(len(slots_of)), [len(x) for x in slots_of])
    return found["label"].to_numpy(), owner, np.concatenate(slots_of).astype(np.int64)


def _logistic(label: np.ndarray, weight: np.ndarray, owner: np.ndarray, slot: np.ndarray,
              scale: np.ndarray, penalty: float = 1e-4, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression, by accelerated gradient steps."""
    value = scale[slot]
    w = v = np.zeros(len(scale) + 1)
    w[-1] = v[-1] = np.log((weight @ label) / (weight @ (1 - label)))
    norm = np.bincount(owner, value**2, len(label)) + 1
    rate = 4 / (weight @ norm + penalty)
    for step in range(steps):
        z = np.bincount(owner, value * v[slot], len(label)) + v[-1]
        error = weight * (1 / (1 + np.exp(-np.clip(z, -500, 500))) - label)
        slope = np.append(np.bincount(slot, value * error[owner], len(scale)) + penalty * v[:-1], error.sum())
        new = v - rate * slope
        v = new + step / (step + 3) * (new - w)
        w = new
    return w[:-1], float(w[-1])


def scored(docs: DataFrame, model: ToxicityModel, text: str = "text", to: str = "score") -> DataFrame:
    """`docs` with the toxicity of each whole text; a column named like `to` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    out = docs.withColumn(to, F.lit(0.0))
    schema = out.schema

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            scores = pa.array(shared.value.scores(batch.column(text).to_pylist()), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [scores if name == to else column
                 for name, column in zip(batch.schema.names, batch.columns, strict=True)],
                names=batch.schema.names)

    return out.mapInArrow(scan, schema)


def held_out(key: str = "doc_id") -> Column:
    """True for the fifth of the rows, by key, that no model is trained on."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def model_of_labels(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Trained on the labelled documents that are not held out."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet")).select("doc_id", "toxic")
    return train(docs, labels.where(~held_out()))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")
    return scored(docs, model_of_labels(spark, data_dir)).select(
        "doc_id", held_out().alias("held_out"), "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
