"""GCP billing-export lines: validation, projection, deduplication, rollups.

Lines are the largest input.  Every step before a deduplication or rollup is
narrow; the deduplications rank within small groups (a usage hour, service
and project) so Spark's ``WindowGroupLimit`` trims each group map-side before
the shuffle, and rollups aggregate partially before their shuffle.  Neither
depends on one hot project fitting in a task: a project's lines are spread
over many usage hours, which are the grouping keys.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendlake.functions import expressions as E
from spendlake.functions import schemas as S
from spendlake.functions.json_arrays import element_spans

BLANK = "blank"
INVALID_JSON = "invalid_json"
NULL_SERVICE = "null_service"
SERVICE_TOO_LONG = "service_too_long"
REGION_TOO_LONG = "region_too_long"
PROJECT_TOO_LONG = "project_too_long"

USAGE_KEY = ["usage_start", "service", "project", "sku", "region"]
REFERENCE_KEY = ["usage_start", "service", "project"]
LINE_COLUMNS = [
    "file_path", "line_no", "landed_at", "usage_start", "usage_end",
    "service", "project", "region", "sku", "cost",
]
SOURCE_SYSTEM = "gcloud"
#: Lines that a stored array hands on at once.
LINES_PER_BATCH = 2000


def unique_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_path, line_no): equal rows are landing copies."""
    return lines.dropDuplicates(["file_path", "line_no"])


def lines_from_arrays(payloads: DataFrame, text: str = "raw_data") -> DataFrame:
    """Export lines from payloads stored as one JSON array per file.

    Each array element becomes one line (its text as stored, numbered from 1 in
    array order); a payload holding a single object yields that object as
    its only line.  A payload that is neither is one row with its whole text and
    no number.  The other columns of ``payloads`` are carried along.

    Arrays are parsed piece by piece, so beyond the text itself a task needs
    little memory, however long an array is.
    """
    others = [c for c in payloads.columns if c != text]

    def taken_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                payload = batch.column(text)[row].as_buffer()
                spans = None if payload is None else element_spans(memoryview(payload))
                if spans is None:
                    numbers, lines = [None], [payload and payload.to_pybytes()]
                    yield _numbered(batch.select(others), row, numbers, lines)
                    continue
                for first in range(0, len(spans), LINES_PER_BATCH):
                    some = spans[first:first + LINES_PER_BATCH]
                    lines = [payload[start:end].to_pybytes() for start, end in some]
                    yield _numbered(batch.select(others), row, range(first + 1, first + 1 + len(some)), lines)

    schema = StructType([payloads.schema[c] for c in others]).add("line_no", "long").add("line", "string")
    return payloads.select(*others, text).mapInArrow(taken_apart, schema)


def _numbered(others: pa.RecordBatch, row: int, numbers: Iterable[int | None],
              lines: list[bytes | None]) -> pa.RecordBatch:
    """Lines of one payload beside the payload's other columns."""
    same = pa.array([row] * len(lines), pa.int32())
    return pa.RecordBatch.from_arrays(
        [*[c.take(same) for c in others.columns], pa.array(numbers, pa.int64()), pa.array(lines, pa.string())],
        names=[*others.schema.names, "line_no", "line"])


def classify_lines(lines: DataFrame, ddl: str = S.GCP_LINE_DDL) -> DataFrame:
    """Parse every line once; adds ``doc`` and ``line_state``.

    ``line_state`` is ``blank`` (empty or white space only), ``invalid_json``
    (not exactly one JSON object) or ``valid``.
    """
    state = (
        F.when(F.col("line").isNull() | E.is_blank("line"), F.lit(BLANK))
        .when(F.col("doc").isNull(), F.lit(INVALID_JSON))
        .otherwise(F.lit("valid"))
    )
    parsed = E.with_json_object(lines, "line", ddl, S.JSON_OPTIONS)
    return parsed.withColumn("line_state", state)


def valid_lines(classified: DataFrame) -> DataFrame:
    """Lines that parse as one JSON object, text unchanged, one per (file_path, line_no)."""
    return unique_lines(classified.where(F.col("line_state") == "valid").select(
        "file_path", "line_no", "landed_at", "line"
    ))


def invalid_lines(classified: DataFrame) -> DataFrame:
    """Quarantine of lines that are not one JSON object, with file and line number."""
    return unique_lines(classified.where(F.col("line_state") == INVALID_JSON).select(
        "file_path", "line_no", "landed_at", "line", F.lit(INVALID_JSON).alias("reason")
    ))


def project_usage_all(classified: DataFrame, *more: F.Column) -> DataFrame:
    """Usage fields of every classified line (null for blank and invalid ones), and `more`."""
    d = F.col("doc")
    return classified.select(
        "file_path",
        "line_no",
        "landed_at",
        E.written_time(d["usage_start_time"]).alias("usage_start"),
        E.written_time(d["usage_end_time"]).alias("usage_end"),
        d["service"]["description"].alias("service"),
        d["project"]["id"].alias("project"),
        d["location"]["region"].alias("region"),
        d["sku"]["id"].alias("sku"),
        E.exact_amount(d["cost"]).alias("cost"),
        d["currency"].alias("currency"),
        d["export_time"].alias("export_time"),
        d["usage_end_time"].alias("usage_end_text"),
        "line_state",
        *more,
    )


def project_usage(classified: DataFrame) -> DataFrame:
    """Usage fields of valid lines, times as written (offset ignored)."""
    return project_usage_all(classified).where(F.col("line_state") == "valid") \
        .drop("line_state")


def usage_lines(lines: DataFrame) -> DataFrame:
    """Valid export lines projected to the usage fields, one row per (file_path, line_no).

    Landing copies are removed after parsing and projection, so the shuffle
    moves the narrow usage columns, not the raw JSON text.
    """
    return unique_lines(project_usage(classify_lines(lines)))


def width_problems(limits: dict[str, int] = S.WIDTH_LIMITS) -> list[tuple[str, F.Column]]:
    return [
        (NULL_SERVICE, F.col("service").isNull()),
        (SERVICE_TOO_LONG, E.too_long("service", limits["resource_group"])),
        (REGION_TOO_LONG, E.too_long("region", limits["region"])),
        (PROJECT_TOO_LONG, E.too_long("project", limits["tags"])),
    ]


def with_problems(df: DataFrame, limits: dict[str, int] = S.WIDTH_LIMITS) -> DataFrame:
    """Adds ``problems``: the array of width and null-key rules a row breaks."""
    arr = F.array(*[F.when(cond, F.lit(r)) for r, cond in width_problems(limits)])
    return df.withColumn("problems", F.filter(arr, lambda x: x.isNotNull()))


def passes_widths(limits: dict[str, int] = S.WIDTH_LIMITS) -> F.Column:
    cond = F.lit(True)
    for _, c in width_problems(limits):
        cond = cond & ~c
    return cond


def passes_widths_spend() -> F.Column:
    """Width and null-service rules on rolled-up spend rows (service, project, region)."""
    limits = S.WIDTH_LIMITS
    return (
        F.col("resource_group").isNotNull()
        & ~E.too_long("resource_group", limits["resource_group"])
        & ~E.too_long("region", limits["region"])
        & ~E.too_long("tags", limits["tags"])
    )


def newest_line_first() -> list[F.Column]:
    """Order of the lines of one usage hour, service and project; the first one counts."""
    return [
        F.col("landed_at").desc_nulls_last(),
        F.col("sku").asc_nulls_last(),
        F.col("region").asc_nulls_last(),
        F.col("cost").desc_nulls_last(),
        F.col("usage_end").asc_nulls_last(),
        F.col("file_path").asc_nulls_last(),
        F.col("line_no").asc_nulls_last(),
    ]


def latest_lines_reference(usage: DataFrame) -> DataFrame:
    """One line per usage hour, service and project, from the newest file.

    Ties are broken by smallest sku, region, largest cost, earliest end, file
    and line number (nulls last).  Other SKUs and regions of the same group
    are dropped, as the classic daily billing load does, so cost can be lost.
    """
    w = Window.partitionBy(*REFERENCE_KEY).orderBy(*newest_line_first())
    return usage.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def latest_lines_lossless(usage: DataFrame) -> DataFrame:
    """Every line of each usage key's newest file.

    The key includes SKU and region, so distinct charges of one hour survive,
    while a correction exported in a later file replaces the older lines of
    its key; every line tied on the newest ``landed_at`` is kept.

    Built from skew-safe steps: landing copies are collapsed with a grouped
    aggregate (copies merge map-side), the newest landing per key is a
    partial ``max`` aggregate, and lines are matched to it with an equi-join
    (null-safe on the key), which adaptive execution splits when one key is
    hot.  A window ranking would put all tied lines of a hot key in one task.
    """
    lines = unique_lines(usage)
    newest = lines.groupBy(*USAGE_KEY).agg(F.max("landed_at").alias("_newest")).select(
        *[F.col(k).alias(f"_n_{k}") for k in USAGE_KEY], "_newest"
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_n_{k}")) for k in USAGE_KEY]
    cond.append(F.col("landed_at") == F.col("_newest"))
    return lines.join(newest, cond, "left_semi")


def newest_key_totals(usage: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Per usage key, the totals of its newest file's lines.

    Same content as ``latest_lines_lossless`` rolled up to the key: ``cost``
    (sum), ``usage_end`` (latest) and ``lines`` (count).  Lines are first
    aggregated per (key, landed_at), which merges a hot key map-side; the
    newest landing per key is then picked with ``row_number() == 1`` over
    a handful of rows per key.  The payloads are parsed once, and rollups
    over it never see individual lines.  ``extra`` line columns (such as
    the currency) split the totals further; all their groups of the newest
    landing are kept.
    """
    per_landing = unique_lines(usage).groupBy(*USAGE_KEY, "landed_at", *extra).agg(
        F.sum("cost").alias("cost"),
        F.max("usage_end").alias("usage_end"),
        F.count(F.lit(1)).alias("lines"),
    )
    w = Window.partitionBy(*USAGE_KEY).orderBy(F.col("landed_at").desc())
    return per_landing.withColumn("_rk", F.rank().over(w)).where("_rk = 1").drop("_rk")


def daily_rollup_reference(lines: DataFrame) -> DataFrame:
    """Conform rows at the reference grain: day, end day, service, project, region.

    A 23:00-00:00 usage hour ends on the next day and so forms its own row.
    """
    return (
        lines.groupBy(
            F.to_date("usage_start").alias("start_date"),
            F.to_date("usage_end").alias("end_date"),
            F.col("service").alias("resource_group"),
            F.col("project").alias("tags"),
            "region",
        )
        .agg(F.sum("cost").cast(S.AMOUNT_TYPE).alias("amount"))
        .select(
            "start_date", "end_date", "resource_group", "amount",
            F.lit(SOURCE_SYSTEM).alias("source_system"), "tags", "region",
        )
    )


def daily_rollup_lossless(lines: DataFrame, region: F.Column | None = None) -> DataFrame:
    """One spend row per (usage day, service, region), summing all projects.

    ``lines`` are usage lines or per-key totals (``newest_key_totals``).
    ``end_date`` is the latest usage end day and ``tags`` the smallest project
    id.  ``region`` may be replaced (e.g. by the defaulted region) to group
    by the clean key.  The sum of ``amount`` equals the sum of input cost.
    """
    region_col = F.col("region") if region is None else region
    return (
        lines.groupBy(
            F.to_date("usage_start").alias("start_date"),
            F.col("service").alias("resource_group"),
            region_col.alias("region"),
        )
        .agg(
            F.max(F.to_date("usage_end")).alias("end_date"),
            F.sum("cost").cast(S.AMOUNT_TYPE).alias("amount"),
            F.min("project").alias("tags"),
        )
        .select(
            "start_date", "end_date", "resource_group", "amount",
            F.lit(SOURCE_SYSTEM).alias("source_system"), "tags", "region",
        )
    )


def select_export_files(lines: DataFrame, run_date: str | dt.date) -> DataFrame:
    """Lines of every export shard named for the day before ``run_date``."""
    day = F.date_sub(E.lit_date(run_date), 1)
    return lines.where(E.export_date_of("file_path") == day)


def month_to_date(lines: DataFrame, run_date: str | dt.date,
                  start: str | dt.date | None = None) -> DataFrame:
    """Lines whose usage day lies in [start, run_date); start defaults to the 1st.

    The range is half open, so it is empty when the run date is the 1st.
    """
    run = E.lit_date(run_date)
    first = F.trunc(run, "month") if start is None else E.lit_date(start)
    d = F.to_date("usage_start")
    return lines.where((d >= first) & (d < run))
