r"""Finds personal data: patterns propose spans, checksums and context confirm them.

Everything is made of SQL functions.  A match's place comes from the lengths of
the pieces between marks that one pass of `regexp_replace` sets around matches.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm.blocks import free_name

_MARK = "\x01"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(shortest: int, longest: int) -> Callable[[Column], Column]:
    return lambda m: (F.length(_digits(m)).between(shortest, longest)
                      & F.call_function("luhn_check", _digits(m)))


def _mod_97(match: Column) -> Column:
    """The check of account numbers: letters count from 10, the first four characters last."""
    plain = F.regexp_replace(match, " ", "")
    turned = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))

    def add(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code < 58, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.split(turned, ""), F.lit(0), lambda s, c: F.when(c == "", s).otherwise(add(s, c))) == 1


@dataclass(frozen=True)
class Rule:
    """Matches of `pattern` that are `valid` and, with context words nearby, score enough.

    `needs` is a character without which a text can't match.  Repeats are
    possessive and start where no earlier start could match, so that very long
    runs take linear time and no stack.
    """

    kind: str
    pattern: str
    valid: Callable[[Column], Column]
    needs: str
    score: float = 1.0
    context: str = ""


#: A context word within this many characters adds CONTEXT_SCORE; spans need LEAST_SCORE.
NEARBY = 40
CONTEXT_SCORE = 0.4
LEAST_SCORE = 0.6

_PART = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
_LOCAL = r"[A-Za-z0-9._%+-]"

BASE_RULES = (
    Rule("email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda m: F.lit(True), "@"),
    Rule("ip", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}+", lambda m: m.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"), "."),
    # Shorter numbers fail the check of length, so they need not be proposed.
    Rule("card", r"[0-9](?:[\x20-]?[0-9]){15,}+", _luhn(16, 19), ""),
    Rule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(8, 15), "+"),
)
FURTHER_RULES = (
    Rule("iban", r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)\b",
         _mod_97, "", 0.7, "iban|account|konto|compte|cuenta"),
    Rule("short_card", r"(?<![0-9][\x20-]?)[0-9](?:[\x20-]?[0-9]){12,14}+(?![\x20-]?[0-9])", _luhn(13, 15), "", 0.3,
         "card|amex|visa|credit|karte|carte|tarjeta"),
)


def _matches(text: Column, rule: Rule) -> Column:
    """Places (start, end) and text of all matches of a rule's pattern."""
    plain = F.when(F.contains(text, F.lit(_MARK)), F.translate(text, _MARK, "\x02")).otherwise(text)
    pieces = F.split(F.regexp_replace(plain, rule.pattern, f"{_MARK}$0{_MARK}"), _MARK)
    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("hit"),
                     F.array().cast("array<struct<start:int,end:int,match:string>>").alias("found"))

    def add(s: Column, piece: Column) -> Column:
        end = s["at"] + F.length(piece)
        span = F.struct(s["at"].alias("start"), end.alias("end"), piece.alias("match"))
        return F.struct(end.alias("at"), (~s["hit"]).alias("hit"),
                        F.when(s["hit"], F.concat(s["found"], F.array(span))).otherwise(s["found"]).alias("found"))

    found = F.aggregate(pieces, start, add, lambda s: s["found"])
    return F.when(F.contains(text, F.lit(rule.needs)), found) if rule.needs else found


def _confirmed(text: Column, rule: Rule, matches: Column) -> Column:
    def passes(m: Column) -> Column:
        if not rule.context:
            return rule.valid(m["match"])
        near = F.lower(F.substr(text, F.greatest(m["start"] + 1 - NEARBY, F.lit(1)),
                                m["end"] - m["start"] + 2 * NEARBY))
        score = rule.score + F.when(near.rlike(rf"\b(?:{rule.context})\b"), CONTEXT_SCORE).otherwise(0.0)
        return rule.valid(m["match"]) & (score >= LEAST_SCORE)

    return F.coalesce(F.transform(F.filter(matches, passes), lambda m: F.struct(m["start"], m["end"])),
                      F.array().cast("array<struct<start:int,end:int>>"))


def personal_data(docs: DataFrame, text: str = "text",
                  rules: tuple[Rule, ...] = BASE_RULES + FURTHER_RULES) -> DataFrame:
    """`docs` with a column for each rule, named as its kind: an array of (start, end).

    Places count code points from 0; the end is exclusive.  Null and empty texts
    have none.  Matches of one rule don't overlap, those of different rules may.
    Columns with the rules' names are replaced.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    raw = {r.kind: free_name(docs, f"_{r.kind}_matches") for r in rules}
    found = docs.withColumns({raw[r.kind]: _matches(value, r) for r in rules})
    return found.withColumns({r.kind: _confirmed(value, r, F.col(raw[r.kind])) for r in rules}).drop(*raw.values())


def _listed(kinds: list[str]) -> Column:
    """kind:start:end of all spans, comma-separated."""
    def named(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(
            ":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string")))

    return F.array_join(F.concat(*map(named, kinds)), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")
    base, every = [r.kind for r in BASE_RULES], [r.kind for r in BASE_RULES + FURTHER_RULES]
    return personal_data(docs).select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in base],
        F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"), _listed(every).alias("spans"))
