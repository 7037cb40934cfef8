"""Flattening of AWS Cost Explorer responses.

A response is one JSON object holding ``ResultsByTime`` (one element per day)
and, per day, ``Groups`` whose positional ``Keys`` are [service, region] and
whose ``Metrics.BlendedCost`` holds the amount as decimal text.

The flow is: unique responses -> parse once with an explicit schema -> explode
days -> explode groups -> cast and validate.  All of it is narrow (no
shuffle) except the removal of landing copies, which shuffles one row per
response on ``response_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.functions import expressions as E
from spendlake.functions import schemas as S

NULL_BODY = "null_body"
INVALID_JSON = "invalid_json"
BAD_AMOUNT = "bad_amount"
NULL_SERVICE = "null_service"
SERVICE_TOO_LONG = "service_too_long"
REGION_TOO_LONG = "region_too_long"
SOURCE_TOO_LONG = "source_too_long"

GROUP_ROW_COLUMNS = [
    "response_id", "source_system", "fetched_at", "start_date", "end_date",
    "resource_group", "region", "amount", "unit", "estimated",
]


def unique_responses(responses: DataFrame) -> DataFrame:
    """One row per response: rows of an account sharing ``response_id`` are copies."""
    return responses.dropDuplicates(["response_id", "account"])


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each body once; adds ``doc`` and ``body_problem``.

    ``body_problem`` is ``null_body`` for a null body, ``invalid_json`` when
    the text is not one JSON object (truncated, an array, a scalar), else null.
    """
    parsed = E.with_json_object(responses, "body", S.AWS_RESPONSE_DDL, S.JSON_OPTIONS)
    problem = (
        F.when(F.col("body").isNull(), F.lit(NULL_BODY))
        .when(F.col("doc").isNull(), F.lit(INVALID_JSON))
    )
    return parsed.withColumn("body_problem", problem)


def invalid_responses(parsed: DataFrame) -> DataFrame:
    """Responses that are quarantined whole: (response_id, account, reason)."""
    return parsed.where(F.col("body_problem").isNotNull()).select(
        "response_id", "account", F.col("body_problem").alias("reason")
    )


def response_days(parsed: DataFrame) -> DataFrame:
    """One row per ``ResultsByTime`` element of each valid response.

    Adds ``start_date``, ``end_date``, ``estimated`` and the day's ``groups``
    array; a response with no days gives no row.
    """
    days = parsed.where(F.col("body_problem").isNull()).select(
        "*", F.posexplode("doc.ResultsByTime").alias("day_no", "day")
    )
    return days.select(
        *[c for c in parsed.columns if c not in ("doc", "body", "body_problem")],
        F.col("day.TimePeriod.Start").try_cast("date").alias("start_date"),
        F.col("day.TimePeriod.End").try_cast("date").alias("end_date"),
        F.col("day.Estimated").try_cast("boolean").alias("estimated"),
        F.col("day.Groups").alias("groups"),
        "day_no",
    )


def group_problems(limits: dict[str, int] = S.WIDTH_LIMITS) -> list[tuple[str, F.Column]]:
    """Per-group validation rules as (reason, condition) pairs."""
    return [
        (BAD_AMOUNT, F.col("amount_text").isNotNull() & F.col("amount").isNull()),
        (NULL_SERVICE, F.col("resource_group").isNull()),
        (SERVICE_TOO_LONG, E.too_long("resource_group", limits["resource_group"])),
        (REGION_TOO_LONG, E.too_long("region", limits["region"])),
        (SOURCE_TOO_LONG, E.too_long("account", limits["source_system"])),
    ]


def checked_groups(days: DataFrame, limits: dict[str, int] = S.WIDTH_LIMITS) -> DataFrame:
    """One row per group of each day, with casts and an array of problems.

    Keys are positional: ``Keys[0]`` is the service and ``Keys[1]`` the
    region (null when the group has a single key).  Days and groups are
    paired by nesting, not crossed; days without groups vanish.
    """
    groups = days.select("*", F.posexplode("groups").alias("group_no", "g")).drop("groups")
    cost = F.col("g.Metrics").getItem("BlendedCost")
    flat = groups.select(
        *[c for c in groups.columns if c != "g"],
        F.get(F.col("g.Keys"), 0).alias("resource_group"),
        F.get(F.col("g.Keys"), 1).alias("region"),
        cost.getField("Amount").alias("amount_text"),
        cost.getField("Unit").alias("unit"),
    ).withColumn("amount", E.exact_amount("amount_text"))
    problems = F.filter(
        F.array(*[F.when(cond, F.lit(reason)) for reason, cond in group_problems(limits)]),
        lambda x: x.isNotNull(),
    )
    return flat.withColumn("problems", problems)


def group_rows(checked: DataFrame, *more: str) -> DataFrame:
    """Valid groups in the spend-row shape of the AWS loads, with the columns `more`."""
    return checked.where(F.size("problems") == 0).select(
        "response_id",
        F.col("account").alias("source_system"),
        "fetched_at",
        "start_date",
        "end_date",
        "resource_group",
        "region",
        "amount",
        "unit",
        "estimated",
        *more,
    )


def rejected_groups(checked: DataFrame) -> DataFrame:
    """Quarantined groups: one row per group and reason."""
    return checked.where(F.size("problems") > 0).select(
        "response_id", "account", "start_date", "resource_group", "region", "amount_text",
        F.explode("problems").alias("reason"),
    )


def flatten(responses: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Run the whole flattening: (valid group rows, rejected groups, invalid responses)."""
    parsed = parse_responses(unique_responses(responses))
    checked = checked_groups(response_days(parsed))
    return group_rows(checked), rejected_groups(checked), invalid_responses(parsed)


def aws_group_rows(responses: DataFrame) -> DataFrame:
    """Valid spend rows of every response: one per day and group."""
    return flatten(responses)[0]


def invalid_payload_report(responses: DataFrame) -> DataFrame:
    """Per response and reason, how many items the load quarantines."""
    parsed = parse_responses(unique_responses(responses))
    whole = invalid_responses(parsed).withColumn("items", F.lit(1).cast("bigint"))
    checked = checked_groups(response_days(parsed))
    per_group = (
        rejected_groups(checked)
        .groupBy("response_id", "reason")
        .agg(F.any_value("account").alias("account"), F.count(F.lit(1)).alias("items"))
    )
    return whole.select("response_id", "reason", "account", "items").unionByName(
        per_group.select("response_id", "reason", "account", "items")
    )
