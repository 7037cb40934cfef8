"""Near-duplicate documents by the distance of their SimHash fingerprints.

Fingerprints that differ in at most three bits share at least five of their
eight bytes.  An inverted index over single bytes would post each value's 256th
of the corpus, so postings take four byte positions together: fourteen position
sets suffice for every pair to meet in one.  Within a posting the shared bytes
of a pair are counted, pairs below five go, and the rest are verified bit by bit.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm.components import connected_components
from spendlake.sources.zones import ensure_checkpoint_dir

SHINGLE = 3
DISTANCE = 3
SEED = 42
#: Fingerprints in a posting from which on it is split by half bytes.
LARGE = 4096


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """64 bits, each set if more than half of the text's shingle hashes set it.

    Shingles are runs of words with A-Z in lower case; a text with fewer words
    is one shingle, and one without words has no bit set.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle, len(words))
    at = list(accumulate((len(w) + 1 for w in words), initial=0))
    hashes = [xxhash.xxh64_intdigest(joined[a:b - 1], SEED) for a, b in zip(at, at[size:])]
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[i:i + (1 << 16)], ">u8").view(np.uint8).reshape(-1, 8)
        counts += np.add.reduce(np.unpackbits(part, axis=1), axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, bits): the fingerprint of every row as a signed 64-bit integer."""
    docs = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))],
                                             names=["doc_id", "bits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(scan, f"doc_id {kind}, bits long")


def position_sets(parts: int) -> list[int]:
    """Masks of 64 bits that each leave out four of `parts` equal parts.

    Any three parts lie in exactly one of the sets left out (those whose numbers
    give 0 under exclusive or), so values that differ in up to three parts agree
    under one of the masks.
    """
    width = 64 // parts
    out = []
    for left in combinations(range(parts), 4):
        if not left[0] ^ left[1] ^ left[2] ^ left[3]:
            mask = 2**64 - 1
            for part in left:
                mask ^= (2**width - 1) << (part * width)
            out.append(mask - 2**64 if mask >> 63 else mask)
    return out


def _posted(prints: DataFrame, parts: int) -> DataFrame:
    """(place, value, bits): each fingerprint under every position set."""
    def entry(i: int, mask: int) -> Column:
        return F.struct(F.lit(i).alias("place"), F.col("bits").bitwiseAND(F.lit(mask)).alias("value"))

    entries = F.array(*[entry(i, m) for i, m in enumerate(position_sets(parts))])
    return prints.select("bits", F.explode(entries).alias("p")).select("p.place", "p.value", "bits")


def near_links(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) that connect all distinct `bits` at most `distance` (0 to 3) bits apart.

    Links within a posting form trees: as many as fingerprints, not as pairs.
    Postings of over LARGE fingerprints are split by half bytes, under which no
    posting can hold more than 65,536 distinct ones.
    """
    if not 0 <= distance <= 3:
        raise ValueError("the postings find distances from 0 to 3")
    posted = _posted(prints, 8)
    sizes = posted.groupBy("place", "value").agg(F.count("*").alias("n")).where("n > 1")
    shared = posted.join(sizes, ["place", "value"])
    crowded = shared.where(F.col("n") > LARGE).select("bits").distinct()

    def trees(table: pa.Table) -> pa.Table:
        rest = table["bits"].to_numpy().view(np.uint64)
        ends: list[tuple[np.ndarray, np.ndarray]] = []
        queue: list[np.uint64] = []
        while len(rest):
            if not queue:
                queue, rest = [rest[0]], rest[1:]
            bits = queue.pop()
            apart = rest ^ bits
            alike = np.count_nonzero(apart.view(np.uint8).reshape(-1, 8) == 0, axis=1)
            near = (alike >= 8 - distance) & (np.bitwise_count(apart) <= distance)
            if near.any():
                found, rest = rest[near], rest[~near]
                ends.append((np.full(len(found), bits), found))
                queue.extend(found)
        a, b = (np.concatenate(x) if x else np.zeros(0, np.uint64) for x in (zip(*ends) if ends else ((), ())))
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    within = shared.where(F.col("n") <= LARGE).groupBy("place", "value").applyInArrow(trees, "a long, b long")
    split = _posted(crowded, 16).groupBy("place", "value").applyInArrow(trees, "a long, b long")
    return within.unionByName(split)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """(key, bits, component_id) for every row of `docs`.

    component_id is the smallest key that can be reached over fingerprints at
    most `distance` bits apart, the row's own included; it is null if all those
    keys are.  Null and empty texts have the fingerprint 0, which links like any
    other.  Repeated keys stay separate rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, key, text, shingle).checkpoint()
    first = prints.groupBy("bits").agg(F.min("doc_id").alias("first"))
    roots = connected_components(near_links(first.select("bits"), distance))
    grouped = first.join(roots, F.col("bits") == F.col("node"), "left").select(
        "bits", "first", F.coalesce("root", "bits").alias("root"))
    least = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    of = grouped.join(least, "root").select("bits", "component_id")
    return prints.join(of, "bits").select(F.col("doc_id").alias(key), "bits", "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near-duplicates it is in."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
