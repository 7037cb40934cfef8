"""Column expressions used across operators.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen; none calls back into Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from spendlake.functions.schemas import AMOUNT_TYPE, DEFAULT_REGION, SUM_TYPE


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_amount(text: Column | str) -> Column:
    """Cast decimal text, such as ``1.2E-07`` or ``-0.5``, to decimal(28,10).

    Digits past the tenth decimal are rounded; text that is not a number (or
    does not fit) becomes null instead of failing the job.
    """
    return col_or_name(text).try_cast(AMOUNT_TYPE)


def exact_sum(c: Column | str) -> Column:
    """Exact decimal sum (nulls ignored, null when all are null) as decimal(38,10)."""
    return F.sum(col_or_name(c)).cast(SUM_TYPE)


def written_time(text: Column | str) -> Column:
    """ISO date-time text to timestamp_ntz, keeping the written wall-clock time.

    A trailing ``Z`` or offset is ignored and fractions are kept, so the usage
    date is the one written in the export even for lines in local time.
    """
    return col_or_name(text).try_cast("timestamp_ntz")


def instant(text: Column | str) -> Column:
    """ISO date-time text to an instant, applying its offset (``Z`` is UTC)."""
    return col_or_name(text).try_cast("timestamp")


def is_blank(text: Column | str) -> Column:
    """True for empty or white-space-only text (null is not blank)."""
    return col_or_name(text).rlike(r"^\s*$")


def default_region(region: Column | str = "region") -> Column:
    """Replace a missing region by the placeholder so it can be part of a key."""
    return F.coalesce(col_or_name(region), F.lit(DEFAULT_REGION))


def char_length(c: Column | str) -> Column:
    """Length in characters (not bytes)."""
    return F.char_length(col_or_name(c))


def too_long(c: Column | str, limit: int) -> Column:
    """True when a non-null value has more than ``limit`` characters."""
    return F.coalesce(char_length(c) > F.lit(limit), F.lit(False))


def key_hash(*cols: Column | str) -> Column:
    """64-bit hash of a tuple of values, nulls included.

    ``xxhash64`` skips null arguments, so a bitmask of which values are null is
    hashed first; two tuples with the same non-null values in different
    positions therefore hash differently.
    """
    cs = [col_or_name(c) for c in cols]
    mask = F.lit(0)
    for i, c in enumerate(cs):
        mask = mask + F.when(c.isNull(), F.lit(1 << i)).otherwise(F.lit(0))
    return F.xxhash64(mask, *cs)


def month_start(d: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(col_or_name(d), "month")


def lit_date(value: str | dt.date) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def lit_timestamp(value: str | dt.datetime) -> Column:
    """A UTC instant literal (``2024-04-02T02:00:00Z`` style text or datetime)."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        value = value.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f") + "Z"
    return F.lit(value).cast("timestamp")


def export_date_of(path: Column | str) -> Column:
    """Export day named in a billing-export path: the 8 digits after ``folder1/``."""
    digits = F.regexp_extract(col_or_name(path), r"folder1/(\d{8})", 1)
    return F.try_to_date(F.nullif(digits, F.lit("")), "yyyyMMdd")


def export_shard_of(path: Column | str) -> Column:
    """Shard number of a billing-export path: the 12 digits after the day."""
    digits = F.regexp_extract(col_or_name(path), r"folder1/\d{8}(\d{12})", 1)
    return F.nullif(digits, F.lit("")).try_cast("bigint")


def exact_diff(a: Column | str, b: Column | str) -> Column:
    """``a - b`` of two decimal sums without losing a digit of scale.

    Subtracting two decimal(38,10) values gives decimal(38,9) in Spark (the
    precision is capped), so both sides are narrowed to decimal(37,10)
    first; the result is then exactly decimal(38,10).
    """
    narrow = "decimal(37,10)"
    return (col_or_name(a).cast(narrow) - col_or_name(b).cast(narrow)).cast(SUM_TYPE)


def is_json(text: Column | str, known_object: Column) -> Column:
    """True when the text parses as one JSON value (object, array or scalar).

    Rows already known to be a valid object skip the second parse; null
    text is not JSON.
    """
    t = col_or_name(text)
    one = F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1
    return (F.when(known_object, F.lit(True))
            .when(t.isNull(), F.lit(False))
            .otherwise(F.try_parse_json(t).isNotNull() & one.eqNullSafe(True)))


def with_json_object(df, text: str, ddl: str, options: dict, name: str = "doc"):
    """Add column ``name``: the one JSON object that ``text`` is, or null if it isn't.

    ``from_json`` ignores what follows the first value of a text.  It is therefore
    given an array of the text and a null, which has two elements only if the text
    is exactly one value.  A field of another type than expected is null.

    The parse is produced by a one-element ``explode`` (a Generate node).
    Filters on the parsed value cannot be pushed beneath a Generate, whereas
    through a plain projection the optimizer would inline ``from_json`` into
    every predicate and field that references it, parsing each payload
    several times.
    """
    closed = F.concat(F.lit("["), F.col(text), F.lit(",null]"))
    values = F.from_json(closed, ArrayType(StructType.fromDDL(ddl)), options)
    one = F.ltrim(F.col(text)).startswith("{") & (F.size("_values") == 2)
    return (df.select("*", F.explode(F.array(values)).alias("_values"))
            .withColumn(name, F.when(one, F.get("_values", F.lit(0)))).drop("_values"))
