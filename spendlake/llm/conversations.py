"""Finds the cheapest edits that give damaged conversations their structure back.

A sound conversation is an optional system turn and then pairs of a user's and an
assistant's turns.  All that the edits of a conversation depend on is its signature:
one letter a turn for its role and fault.  Signatures that end alike share the nodes
of one automaton (a DAWG minimised from the end), and each node knows, for every
state of the grammar, what the rest costs and which edits it takes.  Tasks get the
signatures sorted from their ends, so they walk the automaton in order and hold one
path of it, however many conversations there are.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

SPACE = " \t\n\x0b\x0c\r"
DELETE, INSERT, REROLE = 3, 2, 2  # costs; a truncated turn that stays costs 1

#: States of the grammar `(s?(ua)+)?`, and where each role leads from them.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: The role that may follow a state, for turns that are inserted or get another role.
_ROLE = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}

#: Letters of turns that must go, and of turns with a role other than s, u and a.  Truncated turns have capitals.
_GONE, _OTHER = "d", "x"

COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal"]
_REPAIRS = ", ".join(f"{c} long" for c in [*COUNTS, "cost"]) + ", audit string"


class Node(NamedTuple):
    """The rest of a conversation from some turn on, for each state of the grammar."""

    costs: tuple[int, ...]               # over the least of the four, which is in `least`
    ranks: tuple[int, ...]               # order of the best edits of the four states, as text
    edits: tuple[tuple[str, int], ...]   # up to the next node, and the state there
    least: int                           # by how much the least cost exceeds the next node's


_END = Node((0, 4, 2, 0), (0, 2, 1, 0), (("", START), ("II", ASSISTANT), ("I", ASSISTANT), ("", ASSISTANT)), 0)


@lru_cache(maxsize=None)
def _before(turn: str, costs: tuple[int, ...], ranks: tuple[int, ...]) -> Node:
    """The node for a turn followed by a node with these costs and ranks.

    Few combinations occur, as costs of the four states differ by a few edits at most.
    """
    def without_insert(state: int) -> Iterator[tuple[int, str, int, int]]:
        yield DELETE + costs[state], "D", ranks[state], state
        if turn != _GONE:
            cut = turn.isupper()
            kept = _NEXT.get(turn.lower(), {}).get(state)
            if kept is not None:
                yield cut + costs[kept], "K", ranks[kept], kept
            other = _NEXT[_ROLE[state][0]][state]
            yield REROLE + cut + costs[other], "R", ranks[other], other

    best = []
    for state in range(4):
        options, inserted = [], 0
        while inserted < 3:  # more would come back to a state that was passed
            options += [(INSERT * inserted + cost, "I" * inserted + edit, rank, to)
                        for cost, edit, rank, to in without_insert(state)]
            state, inserted = _NEXT[_ROLE[state][0]][state], inserted + 1
        best.append(min(options))
    order = sorted({b[1:3] for b in best})
    least = min(b[0] for b in best)
    return Node(tuple(b[0] - least for b in best), tuple(order.index(b[1:3]) for b in best),
                tuple((b[1], b[3]) for b in best), least)


class Automaton:
    """Best edits of signatures that come sorted from their ends."""

    def __init__(self):
        self.reversed = ""
        self.path = [_END]
        self.cost = [0]
        self.found = 0, ""

    def repair(self, backwards: str) -> tuple[int, str]:
        """Cost and edits of a signature, given from its last turn to its first."""
        if backwards != self.reversed:
            same = len(os.path.commonprefix([backwards, self.reversed]))
            del self.path[same + 1:], self.cost[same + 1:]
            for turn in backwards[same:]:
                after = self.path[-1]
                self.path.append(_before(turn, after.costs, after.ranks))
                self.cost.append(self.cost[-1] + self.path[-1].least)
            edits, state = [], START
            for node in reversed(self.path):
                edit, state = node.edits[state]
                edits.append(edit)
            self.reversed = backwards
            self.found = self.cost[-1] + self.path[-1].costs[START], "".join(edits)
        return self.found


def _mapped(frame: DataFrame, function: Callable[[Iterator[tuple]], Iterator[tuple]], columns: str) -> DataFrame:
    """What `function` makes of a partition's rows, in batches of bounded size; `conv` keeps its type."""
    schema = frame.select("conv", *[F.lit(None).cast(c.split()[1]).alias(c.split()[0]) for c in columns.split(", ")]).schema
    kinds = to_arrow_schema(schema)

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(values, f.type) for values, f in zip(zip(*rows), kinds, strict=True)], schema=kinds)

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in function(row for b in batches for row in zip(*(c.to_pylist() for c in b.columns))):
            held.append(row)
            size += 100 + sum(len(v) for v in row if isinstance(v, str))
            if size > 4 << 20:
                yield batch(held)
                held, size = [], 0
        if held:
            yield batch(held)

    return frame.mapInArrow(mapped, schema)


def _turns(turns: DataFrame, key: str) -> DataFrame:
    """Turns with what orders them: turn, role, the text's start and its hash."""
    text = F.coalesce(F.col("text"), F.lit(" "))
    return turns.select(
        F.col(key).alias("conv"), F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role"), F.lit(" ")).alias("role"), text.alias("text"),
        F.left(text, F.lit(40)).alias("head"), F.unhex(F.md5(text)).alias("hash"))


_ORDER = ["turn", "role", "head", "hash"]


def _signatures(turns: DataFrame, known: DataFrame | None) -> DataFrame:
    """Per conversation its signature, last turn first, and counts of gaps and faults."""
    end = F.rtrim(F.col("text"), F.lit(SPACE))
    narrow = turns.select(
        "conv", *_ORDER, F.when(end == "", "blank").when(
            ~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated").alias("fault"), F.lit(True).alias("real"))
    if known is not None:
        narrow = narrow.unionByName(known.toDF("conv").distinct().withColumn("real", F.lit(False)),
                                    allowMissingColumns=True)
    again = F.row_number().over(Window.partitionBy("conv", "role", "hash").orderBy("turn"))
    ordered = (narrow.repartition("conv").withColumn("again", again > 1)
               .sortWithinPartitions("conv", *_ORDER)
               .select("conv", "turn", F.left("role", F.lit(1)).alias("initial"), "fault", "again", "real"))

    def signed(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv, own in groupby(rows, lambda row: row[0]):
            letters, count = [], dict.fromkeys(COUNTS, 0)
            last = before = None
            for _, turn, initial, fault, again, real in own:
                if not real:
                    continue
                if turn is not None and turn != last:
                    count["gaps"] += turn - last - 1 if last is not None else 0
                    last = turn
                if fault != "blank" and again:
                    fault = "duplicate"
                if fault:
                    count[fault] += 1
                if before is not None and before + initial not in ("su", "ua", "au"):
                    count["illegal"] += 1
                before = initial
                letter = initial if initial in _NEXT else _OTHER
                letters.append(_GONE if fault in ("blank", "duplicate") else letter.upper() if fault else letter)
            yield conv, "".join(reversed(letters)), *count.values()

    return _mapped(ordered, signed, "signature string, " + ", ".join(f"{c} long" for c in COUNTS))


def conversation_repairs(turns: DataFrame, key: str = "conv_id", known: DataFrame | None = None) -> DataFrame:
    """(key, gaps, blank, duplicate, truncated, illegal, cost, audit): the cheapest edits of each conversation.

    `turns` has the columns turn, role and text.  Turns are taken in their order, null
    first; equal ones by role, then by the start and the hash of their text.  The first fault of a turn counts: blank,
    duplicate (same role and text as an earlier turn), or truncated (no full stop,
    exclamation or question mark at the end).  `audit` has a letter for each edit:
    K keeps a turn (free), R makes it a user's or an assistant's (2), D deletes it (3),
    as blank and duplicate turns must be, and I inserts an empty one (2); a truncated
    turn that stays adds 1.  Of equally cheap edits the first in ASCII order are
    taken.  `gaps` counts the numbers missing among the turns and `illegal` the pairs of
    neighbours that the grammar does not have.  Null roles and texts count as one space,
    an empty role is no role of the grammar, and turns with a null key are one conversation.
    Conversations in `known`, a frame of one column, get a row even without turns.
    """
    return _repairs(_turns(turns, key), known).withColumnRenamed("conv", key)


def _repairs(turns: DataFrame, known: DataFrame | None) -> DataFrame:
    # Frequent signatures spread over tasks by their conversations.
    ordered = (_signatures(turns, known)
               .repartitionByRange(F.left("signature", F.lit(64)), F.xxhash64("conv"))
               .sortWithinPartitions("signature"))

    def repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
        automaton = Automaton()
        for conv, signature, *counts in rows:
            yield conv, *counts, *automaton.repair(signature)

    return _mapped(ordered, repaired, _REPAIRS)


def _edited(turns: DataFrame, known: DataFrame | None) -> DataFrame:
    """Each conversation's repairs in one row and then its turns, in order, in one task."""
    repairs = _repairs(turns, known).withColumn("real", F.lit(False))
    return (repairs.unionByName(turns.withColumn("real", F.lit(True)), allowMissingColumns=True)
            .repartition("conv").sortWithinPartitions("conv", "real", *_ORDER)
            .select("conv", "real", *COUNTS, "cost", "audit", "role", "text"))


def _edits(rows: Iterator[tuple]) -> Iterator[tuple[tuple, tuple[str, str, str] | None]]:
    """(repairs, None) for each conversation and then (repairs, (edit, role, text)) for each turn it has now.

    Works through the turns as they come, so a conversation of any length passes.
    """
    repairs, at, state = (), 0, START

    def inserted() -> Iterator[tuple]:
        nonlocal at, state
        while repairs and repairs[-1][at:at + 1] == "I":
            role = _ROLE[state]
            at, state = at + 1, _NEXT[role[0]][state]
            yield repairs, ("I", role, "")

    for conv, real, *told, role, text in rows:
        if not real:
            yield from inserted()
            repairs, at, state = (conv, *told), 0, START
            yield repairs, None
            continue
        yield from inserted()
        edit, at = repairs[-1][at], at + 1
        if edit != "D":
            role = _ROLE[state] if edit == "R" else role
            state = _NEXT[role[0]][state]
            yield repairs, (edit, role, text)
    yield from inserted()


def repaired_turns(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """(key, turn, edit, role, text): all conversations after the edits of `conversation_repairs`.

    Turns are numbered anew from 0.  Conversations that lose all turns have no rows.
    """

    def numbered(rows: Iterator[tuple]) -> Iterator[tuple]:
        place = 0
        for repairs, turn in _edits(rows):
            if turn:
                yield repairs[0], place, *turn
            place = place + 1 if turn else 0

    return _mapped(_edited(_turns(turns, key), None), numbered,
                   "turn long, edit string, role string, text string").withColumnRenamed("conv", key)


def repair_report(turns: DataFrame, key: str = "conv_id", known: DataFrame | None = None) -> DataFrame:
    """`conversation_repairs` with `repaired_sha256` of each repaired conversation.

    The digest is that of its turns as `role:text`, joined by line ends.
    """

    def digested(rows: Iterator[tuple]) -> Iterator[tuple]:
        current, digest, between = (), hashlib.sha256(), ""
        for repairs, turn in _edits(rows):
            if turn:
                digest.update(f"{between}{turn[1]}:{turn[2]}".encode())
                between = "\n"
            else:
                if current:
                    yield *current, digest.hexdigest()
                current, digest, between = repairs, hashlib.sha256(), ""
        if current:
            yield *current, digest.hexdigest()

    return _mapped(_edited(_turns(turns, key), known), digested,
                   f"{_REPAIRS}, repaired_sha256 string").withColumnRenamed("conv", key)
