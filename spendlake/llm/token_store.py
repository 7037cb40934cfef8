"""Token ids of a corpus as one long array in files, with compact document boundaries.

Documents lie in ascending order of their keys.  A row of the store's Parquet
files is a segment: the concatenated ids of up to a few thousand documents in
two bytes each (four for vocabularies over 65,536), and the boundaries between
the documents and the documents' keys as Elias-Fano lists.  Any document's ids
are found from its place in a segment without a table of 64-bit offsets.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spendlake.llm.bpe import pieces
from spendlake.llm.eliasfano import EliasFano
from spendlake.sources.zones import run_folder

END = 2
#: Ids from which on a segment is closed; a longer document is a segment of its own.
SEGMENT_IDS = 1 << 20
#: Encoded pieces that a Python worker remembers.
REMEMBERED = 600_000

#: How the vocabulary writes a space.
_SPACE = "\u0120"
SEGMENT = ("shard int, segment int, before long, n_ids long, id_bytes int, null_keys int, "
           "keys binary, bounds binary, ids binary")


class PieceEncoder:
    """Ids of whole texts, of which each piece is encoded once while remembered.

    The pieces of `bpe.pieces` tokenise on their own, with the space before them.
    Those of the last texts are remembered in two generations, so that frequent
    ones stay.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        self.dtype = np.dtype("<u4" if self.tokenizer.get_vocab_size() > 1 << 16 else "<u2")
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.uneven: dict[str, bytes] = {}
        self.opening: dict[str, bytes] = {}
        self.marks = dict(zip(",.", self._ids([",", "."]), strict=True))
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)  # ids of tokens that begin with a space
        self.opens[[i for token, i in vocabulary.items() if token[0] == _SPACE]] = True

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.dtype).tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, text: str | None) -> bytes:
        first, *rest = (text or "").split(" ")
        ids = list(map(self.known.get, rest))
        if None in ids or first[-1:].isspace():
            new = {p for p, i in zip(rest, ids) if i is None}
            if first[-1:].isspace() or any(not p or p[0].isspace() or p[-1].isspace() for p in new):
                return self._encode_uneven(text)
            seen = {p: self.older[p] for p in new if p in self.older}
            self.known.update(seen)
            self._learn(new - seen.keys(), self.known)
            ids = list(map(self.known.__getitem__, rest))
            if len(self.known) > REMEMBERED:
                self.known, self.older = {}, self.known
        return b"".join([self._first(first), *ids])

    def _first(self, piece: str) -> bytes:
        if piece not in self.opening:
            if len(self.opening) > REMEMBERED // 4:
                self.opening.clear()
            self.opening[piece] = self._ids([piece])[0]
        return self.opening[piece]

    def _encode_uneven(self, text: str) -> bytes:
        """For texts with other white space next to a space."""
        first, *rest = pieces(text)
        self._learn({p for p in rest if p not in self.uneven}, self.uneven)
        ids = [self._first(first), *map(self.uneven.__getitem__, rest)]
        if len(self.uneven) > REMEMBERED // 2:
            self.uneven.clear()
        return b"".join(ids)

    def _learn(self, new: set[str], known: dict[str, bytes]) -> None:
        """A comma or full stop after a letter or digit is a token of its own."""
        marks = self.marks
        marked = {p for p in new if p[-1:] in marks and p[-2:-1].isalnum()}
        plain = [p for p in (new - marked) | {p[:-1] for p in marked} if p not in known]
        spaced = [p for p in plain if " " in p]
        known.update(zip(spaced, self._ids([f" {p}" for p in spaced]), strict=True))
        if single := [p for p in plain if " " not in p]:
            # One call for all: each piece has one space, at its start.
            ids = np.array(self.tokenizer.encode_batch_fast(
                [f" {' '.join(single)}"], add_special_tokens=False)[0].ids, self.dtype)
            data, size = ids.tobytes(), self.dtype.itemsize
            at = [*(np.flatnonzero(self.opens[ids]) * size).tolist(), len(data)]
            known.update(zip(single, [data[a:b] for a, b in zip(at, at[1:])], strict=True))
        known.update((p, known[p[:-1]] + marks[p[-1]]) for p in marked)


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> PieceEncoder:
    """One for all tasks of a Python worker."""
    return PieceEncoder(tokenizer)


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, key: str = "doc_id",
                 text: str = "text", end: int = END) -> None:
    """Write the ids of every text, each followed by the id `end`, to a new folder `path`.

    Null and empty texts have only the end id.  Rows with a null key come first;
    rows that share a key stay next to each other.  Other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer.value)
        last = np.array([end], encoder.dtype).tobytes()
        shard, segment, before = TaskContext.get().partitionId(), 0, 0
        keys: list[int | None] = []
        ids: list[bytes] = []
        size = 0

        def closed() -> pa.RecordBatch:
            lengths = np.array([len(x) for x in ids], np.int64) // encoder.dtype.itemsize
            named = np.array([k for k in keys if k is not None], np.int64)
            row = (shard, segment, before, size, encoder.dtype.itemsize, len(keys) - len(named),
                   EliasFano.of(named).to_bytes(),
                   EliasFano.of(np.append(0, np.cumsum(lengths))).to_bytes(), b"".join(ids))
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32(),
                     pa.binary(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], k) for v, k in zip(row, kinds, strict=True)],
                names=[c.split()[0] for c in SEGMENT.split(", ")])

        for batch in batches:
            for k, value in zip(batch.column("key").to_pylist(), batch.column("text"), strict=True):
                keys.append(k)
                ids.append(encoder.encode(value.as_py()) + last)
                size += len(ids[-1]) // encoder.dtype.itemsize
                if size >= SEGMENT_IDS:
                    yield closed()
                    segment, before, size = segment + 1, before + size, 0
                    keys, ids = [], []
        if keys:
            yield closed()

    ordered = (docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
               .repartitionByRange("key").sortWithinPartitions("key"))
    (ordered.mapInArrow(segments, SEGMENT).write
     .option("parquet.block.size", 32 << 20).parquet(path))


def read_tokens(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """(key, start, n_tokens, ids): documents of a store; `start` counts the ids before them.

    `ids` holds little-endian unsigned 32-bit integers.
    """
    stored = spark.read.schema(SEGMENT).parquet(path)
    # One row for each file that was written, whatever the number of documents.
    shards = stored.groupBy("shard").agg(F.sum("n_ids").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(
            Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("first"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                r = {name: batch.column(name)[row] for name in batch.schema.names}
                ids = np.frombuffer(r["ids"].as_buffer(), f"<u{r['id_bytes'].as_py()}")
                at = EliasFano.from_bytes(r["bounds"].as_py()).values()
                keys = EliasFano.from_bytes(r["keys"].as_py()).values().tolist()
                first = r["first"].as_py() + r["before"].as_py()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([None] * r["null_keys"].as_py() + keys, pa.int64()),
                     pa.array(first + at[:-1]), pa.array(np.diff(at)),
                     pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(at, at[1:])], pa.binary())],
                    names=["key", "start", "n_tokens", "ids"])

    return (stored.join(F.broadcast(shards), "shard")
            .mapInArrow(documents, "key long, start long, n_tokens long, ids binary")
            .withColumnRenamed("key", key))


def tokenizer_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's ids lie in a token store of all documents, with their checksum."""
    path = run_folder(spark, "tokens")
    write_tokens(spark.read.parquet(os.path.join(data_dir, "documents.parquet")), path, tokenizer_file())
    return read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
