"""Quality rules whose limits adapt to what is usual for a language and source.

Each document gets a few shares, such as symbols per character.  Quantile
sketches of the shares are built for every language and source; they can be
stored and merged, so limits can be kept up to date without old documents.
A document passes if its shares stay within the limits of its own group.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.sources.zones import ensure_checkpoint_dir

GROUP = ("lang", "source")
#: The quantile of each share up to which a group's texts are taken as usual.  Few
#: clean texts repeat anything, so only the upper end tells how much is usual; symbols
#: are rare in prose but fill whole texts of junk, which must not raise the limit.
USUAL = {"symbol_share": 0.75, "dup_line_share": 0.95, "repeat_share": 0.95}
#: A share may lie above its group's median by SPREAD times the distance from there to
#: the usual quantile, and by a floor for groups where both are the same.
SPREAD = 4
FLOOR = {"symbol_share": 0.02, "dup_line_share": 0.1, "repeat_share": 0.1}
MIN_WORDS = 50
MAX_REPEAT = 0.5

_SPACE = r"[ \t-\r]+"


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` without the text, and with n_words, word_chars, n_symbols, n_lines,
    n_dup_lines and n_repeat_words.

    Words are runs of characters other than ASCII white space.  n_lines counts
    lines with a word, n_dup_lines those equal to an earlier line, n_repeat_words
    the words in runs of three that the text has more than once.  Null has no
    words.  Columns with these names are replaced.
    """
    kept = [c for c in docs.columns if c != text and c not in
            ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")]
    value = F.coalesce(F.col(text), F.lit(""))
    parts = docs.select(
        F.struct(*kept).alias("row") if kept else F.lit(None).alias("row"),
        F.filter(F.split(value, _SPACE), lambda w: w != "").alias("words"),
        F.filter(F.split(value, "\n"), lambda x: x.rlike(r"[^ \t-\r]")).alias("lines"),
        F.regexp_count(value, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"))
    hashed = parts.select(
        "row", "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w, i: F.xxhash64(
            w, F.get(F.col("words"), i + 1), F.get(F.col("words"), i + 2))).alias("hashes"))
    hashed = hashed.withColumn("hashes", F.slice("hashes", 1, F.greatest(F.size("hashes") - 2, F.lit(0))))
    ordered = hashed.withColumn("hashes", F.when(
        F.size(F.array_distinct("hashes")) < F.size("hashes"),
        F.sort_array(F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    repeated = ordered.withColumn("hashes", F.sort_array(F.transform(
        F.filter("hashes", lambda x, k: (x["h"] == F.get(F.col("hashes"), k + 1)["h"]).eqNullSafe(True)
                 | ((k > 0) & (x["h"] == F.get(F.col("hashes"), k - 1)["h"])).eqNullSafe(True)),
        lambda x: x["i"])))
    covered = F.aggregate(
        "hashes", F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda s, i: F.struct((i + 3).alias("end"), (s["n"] + i + 3 - F.greatest(s["end"], i)).alias("n")),
        lambda s: s["n"])
    return repeated.select(*([F.col("row")[c].alias(c) for c in kept]),
                           "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines",
                           F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def _shares() -> dict[str, Column]:
    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.expr(part).cast("double"), F.col(whole)), F.lit(0.0))

    return {"symbol_share": share("n_symbols", "word_chars"),
            # one repeated line says nothing, though it is a large share of a short text
            "dup_line_share": share("greatest(n_dup_lines - 1, 0)", "n_lines"),
            "repeat_share": share("n_repeat_words", "n_words")}


def share_sketches(counts: DataFrame, group: tuple[str, ...] = GROUP) -> DataFrame:
    """One row per group with a KLL quantile sketch of each share."""
    return counts.select(*group, *[c.alias(n) for n, c in _shares().items()]).groupBy(*group).agg(
        *[F.kll_sketch_agg_double(n).alias(n) for n in USUAL])


def limits(sketches: DataFrame, group: tuple[str, ...] = GROUP) -> DataFrame:
    """The largest share that passes, for each group of `share_sketches`."""
    def limit(name: str) -> Column:
        median, usual = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.5, USUAL[name]))
        return median + SPREAD * (usual - median) + FLOOR[name]

    return sketches.select(*group, *[limit(n).alias(f"max_{n}") for n in USUAL])


def judged(docs: DataFrame, text: str = "text", group: tuple[str, ...] = GROUP) -> DataFrame:
    """`text_counts` of `docs` with base_failed and kept.

    base_failed holds for under 50 words, and for texts with over half of their
    words in repeated runs.  Other documents are kept if no share exceeds its
    group's limit.  A missing language or source is a group like any other.  Columns
    with the names of the results are replaced.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counts = text_counts(docs, text).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEAT * F.col("n_words")))
    counts = counts.checkpoint()  # numbers only; both the limits and the verdicts need them
    found = limits(share_sketches(counts.where("not base_failed"), group), group)
    found = found.select(*[F.col(c).alias(f"limit_{c}") for c in group], *[f"max_{n}" for n in USUAL])
    same = [counts[c].eqNullSafe(found[f"limit_{c}"]) for c in group]
    passes = F.lit(True)
    for name, value in _shares().items():
        passes = passes & (value <= F.col(f"max_{name}"))
    return counts.join(found, same, "left").select(
        *[counts[c] for c in counts.columns if c.lower() != "kept"], (~F.col("base_failed") & F.coalesce(passes, F.lit(True))).alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document under the adaptive quality rules."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "lang", "source", "text")
    return judged(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                               "n_repeat_words", "base_failed", "kept")
