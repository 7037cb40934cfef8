"""Packs tokenised documents into training windows of equal length.

Online sum-of-squares packing: an array counts the open windows at each fill
level, and every document goes where the sum of the squared counts grows least.
No level collects many windows that way, so later documents find a window they
fill up exactly.  A task packs its own documents as it reads them: nothing is
shuffled, and it holds only the windows that are still open.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

WINDOW = 2048
END = 1
#: Open windows from which on a task fills them up with parts of each other.
MOST_OPEN = 4096
#: Encoded words that a Python worker remembers, twice over.
REMEMBERED = 400_000

PIECE = "doc_id {}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class WordEncoder:
    """Token ids of texts for vocabularies whose tokens never cross white space.

    Words between spaces and line ends are encoded once while they are remembered.
    Those of the last texts are kept in two generations, so frequent ones stay.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.dtype = np.dtype("<u4" if max(vocabulary.values()) >= 1 << 16 else "<u2")
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)  # ids of tokens that end a word
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.marks = dict(zip(",.", self._ids([",", "."]), strict=True))
        self.known: dict[str, bytes] = {"": b""}
        self.older: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.dtype).tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, text: str | None) -> bytes:
        words = (text or "").replace("\n", " ").split(" ")
        ids = list(map(self.known.get, words))
        if None in ids:
            self._learn({w for w, i in zip(words, ids) if i is None})
            ids = list(map(self.known.__getitem__, words))
            if len(self.known) > REMEMBERED:
                self.known, self.older = {"": b""}, self.known
        return b"".join(ids)

    def _learn(self, new: set[str]) -> None:
        seen = {w: self.older[w] for w in new if w in self.older}
        self.known.update(seen)
        new -= seen.keys()
        # A comma or full stop after a letter is a token of its own.
        marked = {w for w in new if w[-1] in self.marks and w[:-1].isalpha()}
        plain = {w for w in new if w.isalpha()}
        others = new - marked - plain
        plain.update(w[:-1] for w in marked if w[:-1] not in self.known)
        together = list(plain)
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(together)], add_special_tokens=False)[0].ids,
                       self.dtype)
        ends = np.flatnonzero(self.ends[ids]) + 1
        if len(ends) == len(together):
            data, at = ids.tobytes(), [0, *(ends * self.dtype.itemsize).tolist()]
            self.known.update(zip(together, [data[a:b] for a, b in zip(at, at[1:])], strict=True))
            self.known.update((w, self.known[w[:-1]] + self.marks[w[-1]]) for w in marked)
        else:  # normalised, one of the words has a character that is no letter
            others |= plain | marked
        if others:
            listed = list(others)
            self.known.update(zip(listed, self._ids(listed), strict=True))


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> WordEncoder:
    """One for all tasks of a Python worker."""
    return WordEncoder(tokenizer)


class Piece(NamedTuple):
    """A run of a document's ids."""

    doc: object
    start: int
    ids: np.ndarray
    of: int  # ids of the whole document

    def cut(self, n: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:n]), self._replace(start=self.start + n, ids=self.ids[n:])


class Packer:
    """Open windows by fill level, and the level array that says where to put the next piece."""

    def __init__(self, window: int, most_open: int = MOST_OPEN):
        self.window, self.most_open = window, most_open
        self.open: list[list[list[Piece]]] = [[] for _ in range(window)]
        #: Windows at each level.  Opening a window leaves, and filling it reaches, a level that
        #: is not counted; these halves give both their exact change of the sum of squares.
        self.level = np.zeros(window + 1)
        self.level[0], self.level[window] = 0.5, -0.5
        self.n_open = 0

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Places a piece; yields the windows that are full."""
        while len(piece.ids) >= self.window:
            full, piece = piece.cut(self.window)
            yield [full]
        size = len(piece.ids)
        if not size:
            return
        before = self.level[:self.window - size + 1]
        growth = np.where(before > 0, self.level[size:] - before, np.inf)
        at = len(growth) - 1 - int(np.argmin(growth[::-1]))  # the fullest of equally good ones
        held = self.open[at].pop() if at else []
        held.append(piece)
        if at:
            self.level[at] -= 1
            self.n_open -= 1
        if at + size == self.window:
            yield held
            return
        self.open[at + size].append(held)
        self.level[at + size] += 1
        self.n_open += 1
        if self.n_open > self.most_open:
            yield from self._filled()

    def _filled(self) -> Iterator[list[Piece]]:
        """Fills the fullest windows with pieces of the emptiest, cut where needed; one may stay open."""
        rest = [(level, held) for level, windows in enumerate(self.open) for held in windows]
        self.open = [[] for _ in range(self.window)]
        self.level[1:-1] = 0
        first = 0
        while first < len(rest):
            fill, held = rest.pop()
            while fill < self.window and first < len(rest):
                level, donor = rest[first]
                piece = donor.pop()
                if len(piece.ids) > self.window - fill:
                    piece, left = piece.cut(self.window - fill)
                    donor.append(left)
                held.append(piece)
                fill += len(piece.ids)
                rest[first] = level - len(piece.ids), donor
                first += not donor
            if fill == self.window:
                yield held
            else:
                self.open[fill].append(held)
                self.level[fill] = 1
        self.n_open = int(self.level[1:-1].sum())

    def close(self) -> Iterator[list[Piece]]:
        """The windows left at the end: full ones, and shorter ones of 1, 2, 4, ... ids."""
        yield from self._filled()
        for fill, windows in enumerate(self.open):
            for held in windows:
                for size in (1 << bit for bit in reversed(range(fill.bit_length())) if fill >> bit & 1):
                    part = []
                    while size:
                        piece = held.pop()
                        if len(piece.ids) > size:
                            piece, left = piece.cut(size)
                            held.append(left)
                        part.append(piece)
                        size -= len(piece.ids)
                    yield part


def packed_windows(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text",
                   window: int = WINDOW, end: int = END) -> DataFrame:
    """One row for each piece of a document: where it lies in the document and in its window.

    A document is the ids of its text and the id `end`; null and empty texts have
    only that.  Documents longer than a window are cut into full windows and a rest.
    Windows hold `window` ids.  Only the last of a task can be shorter: they hold a
    power of two, so no id of padding is needed.  `ids` has little-endian unsigned
    32-bit integers.  Keys may be null or repeat; other columns are ignored.  Read
    the documents from a table: a task that runs again must see them in the same order.
    """
    docs = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())
    schema = PIECE.format(docs.schema["doc_id"].dataType.simpleString())
    names = [column.split()[0] for column in schema.split(", ")]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = _encoder(tokenizer.value), Packer(window)
        last = np.array([end], encoder.dtype).tobytes()
        sequence = TaskContext.get().partitionId() << 33

        def rows(windows: Iterator[list[Piece]], kind: pa.DataType) -> pa.RecordBatch | None:
            nonlocal sequence
            out = []
            for held in windows:
                offset = 0
                for piece in held:
                    n = len(piece.ids)
                    out.append((piece.doc, piece.start, n, piece.ids.astype("<u4").tobytes(),
                                piece.of, sequence, offset))
                    offset += n
                sequence += 1
            if not out:
                return None
            kinds = [kind, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 3]
            return pa.RecordBatch.from_arrays(
                [pa.array(values, k) for values, k in zip(zip(*out), kinds, strict=True)], names=names)

        def full(batch: pa.RecordBatch) -> Iterator[list[Piece]]:
            for doc, value in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.frombuffer(encoder.encode(value.as_py()) + last, encoder.dtype)
                yield from packer.add(Piece(doc, 0, ids, len(ids)))

        kind = pa.null()
        for batch in batches:
            kind = batch.schema.field("doc_id").type
            if (found := rows(full(batch), kind)) is not None:
                yield found
        if (found := rows(packer.close(), kind)) is not None:
            yield found

    return docs.mapInArrow(packed, schema).withColumnRenamed("doc_id", key)


def tokenizer_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the pieces of every document lie in training windows, with their checksums."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    return packed_windows(docs, tokenizer_file()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
