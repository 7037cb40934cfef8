"""Turns a table of documents into training tokens.

Toxic documents go, then recurring lines, near-duplicates and documents with
benchmark passages; the rest is tokenised.  Each stage is written as Parquet
before the next one reads it, so a lost executor never costs more than a stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm import bpe, decontaminate, line_templates, simhash, toxicity
from spendlake.llm.blocks import free_name
from spendlake.sources.zones import run_folder


def _beside(docs: DataFrame, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What `operator` makes of `docs`, whose columns it can't take for its own.

    All but the text get names that no operator gives, and their old ones after it.
    """
    names = [c if c == "text" else f"_{c}" for c in docs.columns]
    return operator(docs.toDF(*names)).select(*names).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labels in `sf_dir` scores below 0.5."""
    score = free_name(docs, "score")
    scored = toxicity.scored(docs, toxicity.model_of_labels(spark, sf_dir), to=score)
    return scored.where(F.col(score) < 0.5).select(*docs.columns)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines whose template recurs; n_chars follows the text."""
    return (_beside(docs, line_templates.without_recurring_lines)
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near-duplicates.

    Rows without a doc_id come after all others.  Among rows that share one, a hash
    of the text decides, and one of those with the same text stays.
    """
    row = free_name(docs, "row")
    keyed = docs.withColumn(row, F.struct(
        F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("doc_id"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("text")))
    others = simhash.near_duplicates(keyed, row).where(F.col(row) != F.col("component_id")).select(row)
    return keyed.join(others, row, "left_anti").dropDuplicates([row]).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of whose words less than a twentieth lie in passages of `benchmark`."""
    items = spark.read.parquet(os.path.join(sf_dir, "benchmark.parquet"))
    return _beside(docs, lambda d: decontaminate.contamination(d, items).where("not contaminated"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, with digests of the ids and of the text they decode to."""
    return bpe.encode(docs, bpe.rank_file(), decoded=True).select(
        "doc_id", "n_tokens", "ids", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_recurring_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of what all stages leave of the table documents."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
