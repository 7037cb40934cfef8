"""Blocks of rows that ask questions about keys all blocks share.

Some operators need to know about every distinct key of a corpus (a word, a
window of words, a line) what only the whole corpus can tell: its token ids,
its first document, the number of documents that have it.  Sending one row per
occurrence would shuffle the corpus several times over and pile frequent keys
up in one task.  Here rows are kept in blocks of a few megabytes; a block
sends each distinct key once, towards the bucket of that key, and gets one
answer back.

A block writes to at most FAN others.  Where there are more buckets than that,
keys take several hops, each of which settles one digit of the bucket's number,
and equal keys that meet on the way go on as one.  So messages stay worth
their overhead, their number grows with the number of blocks, and a key that
every block has reaches a task FAN times at most.

Functions that run in a block see it as an Arrow table.  Payloads are Arrow tables serialised with zstd.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20
FAN = 512
#: A question names its asker in _block and the node it goes to in _node; its answer has the same two.
MESSAGE = "_node long, _block long, _payload binary"


def free_name(frame: DataFrame, name: str) -> str:
    """`name`, with underscores in front until no column of the frame has it."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def packed(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema,
                           options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def unpacked(payload) -> pa.Table:
    return pa.ipc.open_stream(payload.as_buffer()).read_all()


@dataclass(frozen=True)
class Route:
    """The ways from blocks to the fan ** hops buckets of keys.

    A node after `hop` hops stands for the last `hop` digits (to the base `fan`) of
    its keys' bucket, and for the other digits of the blocks whose keys it merges.
    """

    fan: int
    hops: int

    @classmethod
    def to(cls, buckets: int, most: int) -> Route:
        hops = 1
        while most ** hops < buckets:
            hops += 1
        fan = max(1, int(buckets ** (1 / hops)))
        while fan ** hops < buckets:
            fan += 1
        return cls(fan, hops)

    def _digits(self, keys: pa.ChunkedArray, hop: int) -> np.ndarray:
        if pa.types.is_string(keys.type):
            place = np.fromiter((zlib.crc32(k.encode()) for k in keys.to_pylist()), np.int64, len(keys))
        else:
            place = (keys.to_numpy() >> np.uint64(32)).astype(np.int64)
        return place % self.fan ** self.hops % self.fan ** (hop + 1)

    def order(self, keys: pa.ChunkedArray, hop: int = 0) -> np.ndarray:
        """Indexes of keys in the order in which complete answers about them arrive."""
        return np.argsort(self._digits(keys, hop), kind="stable")

    def deal(self, question: pa.Table, sender: int, hop: int = 0) -> Iterator[tuple[int, int, bytes]]:
        """Messages to the next nodes on the way of the question's keys."""
        if not question.num_rows:
            return
        group = sender // self.fan ** hop % self.fan ** (self.hops - hop - 1)
        digits = self._digits(question["key"], hop)
        order = np.argsort(digits, kind="stable")
        found, first = np.unique(digits[order], return_index=True)
        for digit, part in zip(found.tolist(), np.split(order, first[1:])):
            yield group * self.fan ** (hop + 1) + digit, sender, packed(question.take(pa.array(part)))


class Blocks:
    """The rows of a frame in blocks with about `block_bytes` of the column `text`.

    A block is a run of rows of one input partition, compressed, so its size does
    not depend on the size of the input (a single longer text is a block).  The
    frame should be read from a table: rows that come in another order when a
    lost task runs again would make other blocks.
    """

    def __init__(self, frame: DataFrame, text: str, block_bytes: int | None = None, fan: int | None = None):
        block_bytes = block_bytes or BLOCK_BYTES
        size = frame.agg(F.sum(F.octet_length(text)).alias("n")).first()["n"] or 0
        least = frame.sparkSession.sparkContext.defaultParallelism
        #: Keys are dealt into buckets that are each about as large as a block.
        self.route = Route.to(max(least, -(-size // block_bytes)), fan or FAN)

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            partition, held, room, done = TaskContext.get().partitionId(), [], block_bytes, 0
            for batch in batches:
                table = pa.Table.from_batches([batch])
                ends = np.cumsum(pc.fill_null(pc.binary_length(table[text]), 0).to_numpy())
                start = before = 0
                while start < len(ends):
                    stop = min(int(np.searchsorted(ends, before + room)) + 1, len(ends))
                    held.append(table.slice(start, stop - start))
                    room -= int(ends[stop - 1]) - before
                    start, before = stop, int(ends[stop - 1])
                    if room <= 0:
                        yield _block(partition, done, pa.concat_tables(held))
                        held, room, done = [], block_bytes, done + 1
            if held:
                yield _block(partition, done, pa.concat_tables(held))

        self.frame = frame.mapInArrow(cut, "_block long, _payload binary")

    def ask(self, keys: Callable[[pa.Table, list[pa.Table]], pa.Table],
            merge: Callable[[pa.Table], pa.Table], answer: Callable[[pa.Table], pa.Table],
            known: DataFrame | None = None, complete: bool = False) -> DataFrame:
        """Answers by block.

        `keys` turns a block, with its answers in `known`, into a question: a table
        with 64-bit hashes or strings in the column `key`.
        `merge` makes one question of several that were put together, and `answer`
        turns what all blocks asked into rows about keys.  A block gets the rows
        about its own keys.  If the answer is `complete`, with one row for each key,
        they come without the keys, in the order that `Route.order` gives.
        """
        asked = self.questions(keys, known)
        route, sent = self.route, [asked]

        def onward(hop: int) -> Callable[[pa.Table], pa.Table]:
            return lambda table: _messages(
                route.deal(merge(_together(table)), table["_node"][0].as_py(), hop))

        def last(table: pa.Table) -> pa.Table:
            return _answers(table, answer(merge(_together(table))), complete)

        def back(hop: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
            def passed(table: pa.Table, replies: pa.Table) -> pa.Table:
                if not table.num_rows or not replies.num_rows:
                    return _messages([])
                told = pa.concat_tables(_tables(replies))
                if complete:
                    own = merge(_together(table))["key"]
                    told = told.append_column("key", own.take(pa.array(route.order(own, hop))))
                return _answers(table, told, complete)
            return passed

        for hop in range(1, route.hops):
            sent.append(sent[-1].groupBy("_node").applyInArrow(onward(hop), MESSAGE))
        answers = sent.pop().groupBy("_node").applyInArrow(last, MESSAGE)
        for hop in range(route.hops - 1, 0, -1):
            answers = (sent.pop().groupBy("_node")
                       .cogroup(answers.groupBy("_block")).applyInArrow(back(hop), MESSAGE))
        return answers

    def questions(self, keys: Callable[[pa.Table, list[pa.Table]], pa.Table],
                  known: DataFrame | None = None) -> DataFrame:
        """What blocks send on the first hop."""
        route = self.route

        def dealt(table: pa.Table, replies: pa.Table | None = None) -> pa.Table:
            found = _tables(replies) if replies is not None else []
            return _messages(message for block, rows in zip(table["_block"], table["_payload"])
                             for message in route.deal(keys(unpacked(rows), found), block.as_py()))

        grouped = self.frame.groupBy("_block")
        if known is None:
            return grouped.applyInArrow(lambda table: dealt(table), MESSAGE)
        return grouped.cogroup(known.groupBy("_block")).applyInArrow(
            lambda table, replies: dealt(table, replies), MESSAGE)

    def apply(self, answers: DataFrame, function: Callable[[pa.Table, list[pa.Table]], pa.Table],
              schema) -> DataFrame:
        """`function(block, its answers)` for every block."""
        def both(table: pa.Table, replies: pa.Table) -> pa.Table:
            found = _tables(replies)
            return pa.concat_tables([function(unpacked(rows), found) for rows in table["_payload"]])

        return (self.frame.groupBy("_block")
                .cogroup(answers.groupBy("_block")).applyInArrow(both, schema))


def _block(partition: int, number: int, rows: pa.Table) -> pa.RecordBatch:
    payload = packed(rows)
    name = xxhash.xxh64_intdigest(payload, (partition << 20) + number) >> 1
    return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([payload], pa.binary())],
                                      names=["_block", "_payload"])


def _messages(rows: Iterable[tuple[int, int, bytes]]) -> pa.Table:
    pa.default_memory_pool().release_unused()  # workers live on, and so would the memory of each block
    node, block, payload = zip(*found, strict=True) if (found := list(rows)) else ((), (), ())
    return pa.table({"_node": pa.array(node, pa.int64()), "_block": pa.array(block, pa.int64()),
                     "_payload": pa.array(payload, pa.binary())})


def _tables(messages: pa.Table) -> list[pa.Table]:
    """Payloads in the order of the nodes that sent them."""
    order = np.argsort(messages["_node"].to_numpy(), kind="stable")
    return [unpacked(messages["_payload"][i]) for i in order.tolist()]


def _together(messages: pa.Table) -> pa.Table:
    return pa.concat_tables([unpacked(x) for x in messages["_payload"]])


def _answers(questions: pa.Table, told: pa.Table, complete: bool) -> pa.Table:
    """For each question, the rows of `told` about its keys; complete ones follow the order of these."""
    asked = [unpacked(x)["key"] for x in questions["_payload"]]
    keys = told["key"].combine_chunks()
    keys = (pa.concat_arrays(keys.chunks) if isinstance(keys, pa.ChunkedArray) and keys.num_chunks else keys)
    names = keys.unique()
    row = pc.index_in(keys, names).to_numpy(zero_copy_only=False)
    order = np.argsort(row, kind="stable")
    count = np.bincount(row, minlength=len(names))
    first = np.cumsum(count) - count
    at = pc.fill_null(pc.index_in(pa.chunked_array([c for k in asked for c in k.chunks], keys.type), names),
                      -1).to_numpy()
    told = told.drop_columns("key") if complete else told
    out = []
    for node, block, own in zip(questions["_node"].to_pylist(), questions["_block"].to_pylist(),
                                np.split(at, np.cumsum([len(k) for k in asked])[:-1])):
        own = own if complete else np.unique(own[own >= 0])
        n = count[own]
        if len(own):
            rows = np.repeat(first[own] - np.cumsum(n) + n, n) + np.arange(n.sum())
            out.append((node, block, packed(told.take(pa.array(order[rows])))))
    return _messages(out)
