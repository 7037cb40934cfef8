"""Byte-level BPE ids of texts, and texts from ids.

The split pattern cuts texts into words that tokenise on their own.  Each distinct
word of the corpus is encoded once, and its ids are joined back to the blocks of
texts that have it, where the words' places give the order of the ids.  Decoding
joins ids with the bytes of their tokens.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm.blocks import Blocks

#: The split pattern that belongs to the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_WORDS = regex.compile(PATTERN)


def rank_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def token_ids(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in ranks.splitlines() if line)}


@lru_cache(maxsize=2)
def encoder(ranks: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=token_ids(ranks),
                             special_tokens={})


_UNEVEN = re.compile(r"\s |^ | \s| $")
_BETWEEN = re.compile(r"(?<=\S) (?=\S)")


def pieces(text: str) -> list[str]:
    """Parts of a text between single spaces that have other characters on both sides.

    No token crosses such a space, so parts can be encoded on their own, all but
    the first with the space before them.
    """
    return _BETWEEN.split(text) if _UNEVEN.search(text) else text.split(" ")


@lru_cache(maxsize=2)
def _token_bytes(ranks: bytes) -> dict[int, bytes]:
    return {i: token for token, i in token_ids(ranks).items()}


def _bytes_of(ids: bytes | None, token: dict[int, bytes]) -> bytes | None:
    """The bytes of all ids, joined from the table of tokens."""
    return None if ids is None else b"".join(map(token.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode(docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text",
           decoded: bool = False) -> DataFrame:
    """(key, n_tokens, ids): one row per row of `docs`; with `decoded` also the ids' bytes.

    `ids` holds little-endian unsigned 32-bit integers.  Null and empty texts
    have none.  Keys may be null or repeat.  Other columns are ignored.
    """
    docs = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    blocks = Blocks(docs, "text")
    route = blocks.route

    def words(table: pa.Table, _) -> pa.Table:
        distinct: set[str] = set()
        for value in table["text"]:
            distinct.update(_WORDS.findall(value.as_py() or ""))
        return pa.table({"key": pa.array(sorted(distinct), pa.string())})

    def merged(table: pa.Table) -> pa.Table:
        return pa.table({"key": pa.array(sorted(table["key"].unique().to_pylist()), pa.string())})

    def encoded(table: pa.Table) -> pa.Table:
        encode_word = encoder(ranks.value).encode_ordinary
        ids = [array("I", encode_word(word)).tobytes() for word in table["key"].to_pylist()]
        return table.append_column("ids", pa.array(ids, pa.binary()))

    def reassembled(table: pa.Table, replies: list[pa.Table]) -> pa.Table:
        place: defaultdict[str, int] = defaultdict()
        place.default_factory = place.__len__
        texts = [array("I", map(place.__getitem__, _WORDS.findall(value.as_py() or "")))
                 for value in table["text"]]
        asked, known = sorted(place), [b""] * len(place)
        answers = (ids for reply in replies for ids in reply["ids"].to_pylist())
        for i, ids in zip(route.order(pa.chunked_array([asked], pa.string())).tolist(), answers, strict=True):
            known[place[asked[i]]] = ids
        ids = [b"".join(map(known.__getitem__, text)) for text in texts]
        out = {"doc_id": table["doc_id"], "n_tokens": [len(x) // 4 for x in ids],
               "ids": pa.array(ids, pa.binary())}
        if decoded:
            token = _token_bytes(ranks.value)
            out["decoded"] = pa.array([_bytes_of(x, token) for x in ids], pa.binary())
        return pa.table(out)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (blocks.apply(blocks.ask(words, merged, encoded, complete=True), reassembled,
                         f"doc_id {kind}, n_tokens long, ids binary{', decoded binary' if decoded else ''}")
            .withColumnRenamed("doc_id", key))


def decode(encoded: DataFrame, ranks_path: str, ids: str = "ids", to: str = "decoded") -> DataFrame:
    """`encoded` with the bytes of its ids in the column `to`; null ids give null.

    The table of token bytes is as large as the vocabulary, so each task has it.
    """
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    schema = encoded.select("*", F.lit(b"").alias(to)).schema

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = _token_bytes(ranks.value)
        for batch in batches:
            texts = [_bytes_of(x.as_py(), token) for x in batch.column(ids)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             names=[*batch.schema.names, to])

    return encoded.mapInArrow(joined, schema)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    return token_digests(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))


def token_digests(docs: DataFrame) -> DataFrame:
    return encode(docs, rank_file(), decoded=True).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
