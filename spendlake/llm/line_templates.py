"""Drops lines that recur across documents with changing details.

Lines go down a tree of fixed depth: by their number of tokens, then by their
leading tokens, to a leaf.  In a leaf, tokens that many documents have at the
same place are constant, all others are variable fields, and what is left is
the line's template.  Each level only counts documents per hashed key, so no
leaf is ever gathered in one place.

Short lines recur by chance, so many documents must have them.  Long ones are
copied passages as soon as two documents have them; one document keeps those.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm.blocks import Blocks

_DIGIT = re.compile("[0-9]")
_FIELD = "<*>"
_MOST_WORDS = (1 << 20) - 1


@dataclass(frozen=True)
class Settings:
    min_docs: int = 8         # documents in which a template recurs
    long: int = 20            # tokens from which on two documents are enough
    min_tokens: int = 3       # shorter lines are never templates
    leading: int = 2          # leading tokens on the way to a leaf
    constant: float = 0.6     # least share of a template's tokens that is constant
    others: int = 8           # documents named for each template, to find copies among them
    most: float = 0.5         # documents that share more of their lines and words with another are copies


def _key(*parts: object) -> int:
    return xxhash.xxh64_intdigest("\0".join(map(str, parts)))


def _tokens(line: str) -> list[str]:
    """White-space separated tokens; those with a digit are variable."""
    tokens = line.split()
    return [_FIELD if _DIGIT.search(t) else t for t in tokens] if _DIGIT.search(line) else tokens


def _leaf(tokens: list[str], s: Settings) -> int:
    return _key("leaf", len(tokens), *tokens[:s.leading])


def _template(tokens: list[str], constant: set[int], s: Settings) -> int | None:
    """Key of the line's template: its constants if they suffice, else all its tokens.

    None if the line has too few constants of its own.
    """
    enough = s.constant * len(tokens)
    if len(tokens) - tokens.count(_FIELD) < enough:
        return None
    if (leaf := _leaf(tokens, s)) not in constant:
        return xxhash.xxh64_intdigest("\0".join(tokens))
    kept = [t if t != _FIELD and _key(leaf, i, t) in constant else _FIELD for i, t in enumerate(tokens)]
    if sum(t != _FIELD for t in kept) < enough:
        kept = tokens
    return _key("template", *kept)


def without_recurring_lines(docs: DataFrame, text: str = "text",
                            settings: Settings = Settings()) -> DataFrame:
    """`docs` without the lines whose template at least `min_docs` rows have.

    Of long lines that fewer rows have, the one whose text has the smallest hash
    keeps its own.  Adds n_lines and n_dropped.  A document is a copy if it
    lies in another as a whole, or most lines and words of it and most words of
    the other are common to both; it stays as it is for the removal of
    near-duplicates.  Null texts stay null.  Columns named
    n_lines and n_dropped are replaced; all others are kept.
    """
    docs = docs.withColumn("n_lines", F.lit(0).cast("long")).withColumn("n_dropped", F.lit(0).cast("long"))
    blocks, s = Blocks(docs, text), settings

    def counted(found: Callable[[list[str], set[int]], Iterator[int]]):
        """Sends, for a block, how many documents have each key found in their lines."""
        def keys(table: pa.Table, replies: list[pa.Table]) -> pa.Table:
            known, count = _known(replies), Counter()
            for value in table[text]:
                own: set[int] = set()
                for line in set((value.as_py() or "").split("\n")):
                    if len(tokens := _tokens(line)) >= s.min_tokens:
                        own.update(found(tokens, known))
                count.update(own)
            return pa.table({"key": np.array(list(count), np.uint64), "n": np.array(list(count.values()), np.int64)})
        return keys

    def summed(table: pa.Table) -> pa.Table:
        return table.group_by("key", use_threads=False).aggregate([("n", "sum")]).rename_columns(["key", "n"])

    def frequent(table: pa.Table) -> pa.Table:
        return table.filter(pc.greater_equal(table["n"], s.min_docs)).select(["key"])

    def places(tokens: list[str], known: set[int]) -> Iterator[int]:
        if (leaf := _leaf(tokens, s)) in known:
            yield leaf
            yield from (_key(leaf, i, t) for i, t in enumerate(tokens) if t != _FIELD)

    def templates(table: pa.Table, replies: list[pa.Table]) -> pa.Table:
        """Sends the templates of a block with the number of their documents and the smallest hashes of these."""
        known, found, counts, longs = _known(replies), {}, Counter(), set()
        for value in table[text].to_pylist():
            whole, doc = _document(value)
            own = {whole}  # a whole text counts as well, which tells exact copies
            for line in set((value or "").split("\n")):
                if len(tokens := _tokens(line)) >= s.min_tokens and (key := _template(tokens, known, s)) is not None:
                    own.add(key)
                    if len(tokens) >= s.long:
                        longs.add(key)
            counts.update(own)
            for key in own:
                found.setdefault(key, set()).add(doc)
        rows = [(key, doc, 0 if i else counts[key], key in longs)
                for key, docs in found.items() for i, doc in enumerate(sorted(docs)[:s.others + 1])]
        key, doc, n, long = zip(*rows) if rows else ((), (), (), ())
        return pa.table({"key": pa.array(key, pa.uint64()), "doc": pa.array(doc, pa.uint64()),
                         "n": pa.array(n, pa.int64()), "long": pa.array(long, pa.bool_())})

    def smallest(table: pa.Table) -> pa.Table:
        """The same for several blocks: the first row of each template has its number of documents."""
        key, doc, n, long = (c.to_numpy() for c in table.columns)
        order = np.lexsort((doc, key))
        key, doc, long = key[order], doc[order], long[order]
        first = np.append(True, key[1:] != key[:-1])[:len(key)]
        template = np.cumsum(first) - 1
        total = np.where(first, np.bincount(template, n[order])[template], 0).astype(np.int64)
        new = first | np.append(True, doc[1:] != doc[:-1])[:len(key)]
        place = np.cumsum(new)
        kept = new & (place - place[np.flatnonzero(first)][template] <= s.others)
        return pa.table({"key": key, "doc": doc, "n": total, "long": long}).filter(pa.array(kept))

    def shared(table: pa.Table) -> pa.Table:
        """For templates of several documents: some of these, smallest hash first, and who drops the line."""
        n = table["n"].to_numpy()
        n = n[n > 0][np.cumsum(n > 0) - 1]
        return pa.table({"key": table["key"], "doc": table["doc"], "all": n >= s.min_docs,
                         "others": table["long"]}).filter(pa.array(n > 1))

    def remaining(table: pa.Table, replies: list[pa.Table]) -> pa.Table:
        known = _known([t for t in replies if "doc" not in t.column_names])
        out = {text: [], "n_lines": [], "n_dropped": []}
        common: dict[int, tuple[list[int], bool, bool]] = {}
        for reply in (t for t in replies if "doc" in t.column_names):
            for key, doc, by_all, by_others in zip(*(c.to_pylist() for c in reply.columns)):
                common.setdefault(key, ([], by_all, by_others))[0].append(doc)
        for value in table[text].to_pylist():
            lines, (whole, doc) = (value or "").split("\n"), _document(value)
            tokens = [_tokens(line) for line in lines]
            drop, n_with, words_with = [], Counter(), Counter()
            for t in tokens:
                found = common.get(_template(t, known, s)) if len(t) >= s.min_tokens else None
                if found:
                    docs_with, by_all, by_others = found
                    for other in docs_with:
                        if other != doc:
                            n_with[other] += 1
                            words_with[other] += len(t)
                drop.append(bool(found) and (by_all or (by_others and docs_with[0] != doc)))
            n_lines, n_words = sum(map(bool, tokens)), sum(map(len, tokens))
            if whole in common or any(
                    n > s.most * n_lines and (words_with[other] == n_words or words_with[other]
                                              > s.most * max(n_words, other & _MOST_WORDS))
                    for other, n in n_with.items()):
                drop = [False] * len(lines)
            out[text].append("\n".join(x for x, d in zip(lines, drop) if not d) if any(drop) else value)
            out["n_lines"].append(len(lines) if value else 0)
            out["n_dropped"].append(sum(drop))
        for name, values in out.items():
            at = table.schema.get_field_index(name)
            table = table.set_column(at, name, pa.array(values, table.schema.field(at).type))
        return table

    leaves = blocks.ask(counted(lambda tokens, _: iter((_leaf(tokens, s),))), summed, frequent)
    constants = blocks.ask(counted(places), summed, frequent, leaves)
    recurring = blocks.ask(templates, smallest, shared, constants)
    return blocks.apply(constants.unionByName(recurring), remaining, docs.schema)


def _document(text: str | None) -> tuple[int, int]:
    """Hash of a text, and the same with the number of words in its last bits."""
    whole = xxhash.xxh64_intdigest(text or "")
    return whole, whole & ~_MOST_WORDS | min(len((text or "").split()), _MOST_WORDS)


def _known(replies: list[pa.Table]) -> set[int]:
    return {k for reply in replies for k in reply["key"].to_pylist()}


def document_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped from each document because their template recurs, with a digest of the rest."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")
    return without_recurring_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
