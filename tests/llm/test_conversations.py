"""Repairs of conversations against a search through all edits; all turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from spendlake.llm import conversations

TURNS = "conv_id string, turn int, role string, text string, conv int, audit string"
LEGAL = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}


def faults(turns: list[tuple]) -> list[str | None]:
    found, seen = [], set()
    for _, role, text in turns:
        end = text.rstrip(conversations.SPACE)
        found.append("blank" if not end else "duplicate" if (role, text) in seen
                     else None if end[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(turns: list[tuple]) -> tuple[int, str, list[tuple]]:
    """Searches edits by cost and then by their letters."""
    fault, queue, done = faults(turns), [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, out = heapq.heappop(queue)
        if at == len(turns) and last in ("", "a"):
            return cost, audit, list(out)
        if (at, last) in done:
            continue
        done.add((at, last))
        steps = [(2, "I", at, role, "") for role in ("user", "assistant")]
        if at < len(turns):
            _, role, text = turns[at]
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, last, out))
            if fault[at] in (None, "truncated"):
                more = fault[at] == "truncated"
                steps += [(more, "K", at + 1, role, text),
                          *((2 + more, "R", at + 1, other, text) for other in ("user", "assistant"))]
        for price, edit, to, role, text in steps:
            if after := LEGAL.get((last, role[:1])):
                heapq.heappush(queue, (cost + price, audit + edit, to, after, (*out, (edit, role, text))))


def some_turns() -> list[tuple]:
    rng = random.Random(2)
    rows = []
    for conv in range(150):
        for turn in range(rng.randrange(1, 9)):
            role = rng.choice(["user", "assistant"] * 4 + ["system", "tool", None, ""])
            text = rng.choice(["Yes.", "No!", "Why? ", "cut", "", " \n", None, f"{turn}.", f"{turn}"])
            rows.append((f"c{conv}", rng.choice([turn, turn, turn + 1, None]), role, text, 1, "x"))
    rows += [(None, i, "user" if i % 2 else "assistant", f"{i}.", 1, None) for i in range(5)]
    return [*rows, rows[3], *[("long", i, "user", f"{i}.", 1, None) for i in range(3000)]]


def grouped(rows: list[tuple]) -> dict[str | None, list[tuple]]:
    of: dict[str | None, list[tuple]] = {}
    for conv, turn, role, text, *_ in rows:
        of.setdefault(conv, []).append((turn, " " if role is None else role, " " if text is None else text))
    return {c: sorted(t, key=lambda r: (r[0] is not None, r[0] or 0, *r[1:])) for c, t in of.items()}


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame(some_turns(), TURNS)


def test_report_matches_a_search_through_all_edits(spark, turns):
    known = spark.createDataFrame([("c0",), ("empty",), ("empty",)], "id string")
    found = {r.conv_id: tuple(r)[1:] for r in conversations.repair_report(turns, known=known).collect()}
    assert found.pop("empty") == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    own = grouped(some_turns())
    long = own.pop("long")
    assert found.pop("long")[5:7] == (2 * len(long) // 2, "KR" * (len(long) // 2))
    assert found.keys() == own.keys()
    for conv, rows in own.items():
        fault, (cost, audit, out) = faults(rows), cheapest(rows)
        numbers = {t for t, *_ in rows if t is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(len(a[1][:1]) + len(b[1][:1]) < 2 or a[1][0] + b[1][0] not in ("su", "ua", "au")
                      for a, b in zip(rows, rows[1:]))
        text = "\n".join(f"{role}:{text}" for _, role, text in out)
        assert found[conv] == (gaps, *map(fault.count, ("blank", "duplicate", "truncated")), illegal, cost, audit,
                               hashlib.sha256(text.encode()).hexdigest()), rows


def test_repaired_turns_are_those_of_the_edits(turns):
    found: dict[str | None, list[tuple]] = {}
    for conv, turn, *rest in sorted(conversations.repaired_turns(turns).collect(), key=lambda r: r.turn):
        assert turn == len(found.setdefault(conv, []))
        found[conv].append(tuple(rest))
    own = grouped(some_turns())
    own.pop("long"), found.pop("long")
    assert found == {c: out for c, rows in own.items() if (out := cheapest(rows)[2])}


def test_a_node_serves_all_signatures_that_end_alike():
    automaton = conversations.Automaton()
    automaton.repair("auau")
    before = automaton.path[:4]
    automaton.repair("auaxx")
    assert all(a is b for a, b in zip(before, automaton.path))


def test_no_turns(spark):
    none = spark.createDataFrame([], TURNS)
    assert conversations.repair_report(none).collect() == conversations.repaired_turns(none).collect() == []
    assert conversations.conversation_repairs(none).columns == [
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
