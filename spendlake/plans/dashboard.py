"""The three dashboard panels and related reports over the clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlake.operators import reports
from spendlake.plans import defaults as D
from spendlake.sources import landed

# Reference SQL of the panels and reports, for DuckDB over tables registered
# as views named after the billing tables.  Sums are exact decimals.
SPEND_BY_REGION_SQL = """
SELECT CAST(SUM(amount) AS DOUBLE) AS value, source_system, region, start_date AS time
FROM spend_current GROUP BY source_system, region, start_date
ORDER BY source_system, region, start_date LIMIT 50
"""

SPEND_BY_SOURCE_SQL = """
SELECT CAST(SUM(amount) AS DOUBLE) AS sum, source_system
FROM spend_current GROUP BY source_system ORDER BY source_system LIMIT 50
"""

SPEND_GRAND_TOTAL_SQL = "SELECT CAST(SUM(amount) AS DOUBLE) AS sum FROM spend_current"

TOP_SERVICES_SQL = """
SELECT resource_group, source_system, amount_sum,
       CAST(ROW_NUMBER() OVER (ORDER BY amount_sum DESC NULLS FIRST,
                               resource_group, source_system) AS INTEGER) AS rank
FROM (SELECT resource_group, source_system, CAST(SUM(amount) AS DECIMAL(38,10)) AS amount_sum
      FROM spend_current WHERE start_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-16'
      GROUP BY resource_group, source_system)
ORDER BY amount_sum DESC NULLS FIRST, resource_group, source_system LIMIT 5
"""

SERVICE_TOTALS_SQL = """
SELECT resource_group, source_system, CAST(SUM(amount) AS DECIMAL(38,10)) AS amount_sum
FROM spend_current WHERE start_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-16'
GROUP BY resource_group, source_system
"""

TOP_SERVICE_ROWS_SQL = f"""
SELECT c.* FROM spend_current c
JOIN ({TOP_SERVICES_SQL}) t USING (resource_group, source_system)
"""

TOP_SERVICE_TREND_SQL = f"""
SELECT CAST(SUM(c.amount) AS DOUBLE) AS value, c.source_system, c.resource_group AS region,
       c.start_date AS time
FROM spend_current c JOIN ({TOP_SERVICES_SQL}) t USING (resource_group, source_system)
GROUP BY c.source_system, c.resource_group, c.start_date
ORDER BY time DESC, source_system, region
"""

SERVICE_DAILY_SQL = """
SELECT source_system, resource_group, start_date, CAST(SUM(amount) AS DOUBLE) AS value
FROM spend_current GROUP BY source_system, resource_group, start_date
"""

DAILY_CHANGE_SQL = """
WITH d AS (SELECT source_system, start_date, CAST(SUM(amount) AS DECIMAL(38,10)) AS total
           FROM spend_current GROUP BY source_system, start_date)
SELECT a.source_system, a.start_date, a.total, b.total AS previous_total,
       CAST(a.total - b.total AS DECIMAL(38,10)) AS change
FROM d a LEFT JOIN d b ON a.source_system = b.source_system
                      AND b.start_date = a.start_date - INTERVAL 1 DAY
"""

RUNNING_MONTH_TO_DATE_SQL = """
WITH d AS (SELECT source_system, start_date,
                  COALESCE(CAST(SUM(amount) AS DECIMAL(38,10)), 0) AS daily
           FROM spend_current GROUP BY source_system, start_date)
SELECT source_system, start_date, daily,
       CAST(SUM(daily) OVER (PARTITION BY source_system, date_trunc('month', start_date)
                             ORDER BY start_date) AS DECIMAL(38,10)) AS mtd
FROM d
"""

SERVICE_RANK_SQL = """
WITH t AS (SELECT source_system, resource_group, CAST(SUM(amount) AS DECIMAL(38,10)) AS total
           FROM spend_current GROUP BY source_system, resource_group)
SELECT source_system, resource_group, total,
       CAST(RANK() OVER (PARTITION BY source_system ORDER BY total DESC NULLS LAST) AS INTEGER)
         AS rank
FROM t
"""

MONTHLY_SHARE_SQL = """
WITH m AS (SELECT source_system, CAST(date_trunc('month', start_date) AS DATE) AS month,
                  resource_group, SUM(amount) AS amount
           FROM spend_current GROUP BY 1, 2, 3)
SELECT source_system, month, resource_group, CAST(amount AS DOUBLE) AS amount,
       CASE WHEN SUM(amount) OVER w IS NULL OR SUM(amount) OVER w = 0 THEN NULL
            ELSE CAST(amount AS DOUBLE) / CAST(SUM(amount) OVER w AS DOUBLE) END AS share
FROM m WINDOW w AS (PARTITION BY source_system, month)
"""


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.spend_current(spark, data_dir)


def spend_by_region(spark: SparkSession, data_dir: str, limit: int = D.PANEL_LIMIT) -> DataFrame:
    """Region panel: daily spend per source and region, first ``limit`` groups."""
    return reports.spend_by_region(_clean(spark, data_dir), limit)


def spend_by_source(spark: SparkSession, data_dir: str, limit: int = D.PANEL_LIMIT) -> DataFrame:
    """Source panel: all-time spend per source system."""
    return reports.spend_by_source(_clean(spark, data_dir), limit)


def grand_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Footer of the source panel: total spend over all sources."""
    return reports.spend_total(_clean(spark, data_dir))


def region_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One daily time series per (source, region) for charting."""
    return reports.split_series(_clean(spark, data_dir))


def service_totals_in_range(spark: SparkSession, data_dir: str, start: str = D.RANGE_FROM,
                            end: str = D.RANGE_TO) -> DataFrame:
    return reports.service_totals(reports.filter_dates(_clean(spark, data_dir), start, end))


def top_services_in_range(spark: SparkSession, data_dir: str, start: str = D.RANGE_FROM,
                          end: str = D.RANGE_TO, k: int = D.TOP_K) -> DataFrame:
    return reports.top_pairs_in_range(_clean(spark, data_dir), start, end, k)


def top_service_rows(spark: SparkSession, data_dir: str, start: str = D.RANGE_FROM,
                     end: str = D.RANGE_TO, k: int = D.TOP_K) -> DataFrame:
    clean = _clean(spark, data_dir)
    return reports.keep_top_services(clean, reports.top_pairs_in_range(clean, start, end, k))


def top_service_trend(spark: SparkSession, data_dir: str, start: str = D.RANGE_FROM,
                      end: str = D.RANGE_TO, k: int = D.TOP_K) -> DataFrame:
    """Resource-group panel: whole daily history of the range's top services."""
    return reports.top_service_trend(_clean(spark, data_dir), start, end, k)


def service_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.service_daily(_clean(spark, data_dir)).select(
        "source_system", reports.F.col("region").alias("resource_group"),
        reports.F.col("time").alias("start_date"), "value",
    )


def daily_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_change(_clean(spark, data_dir))


def running_month_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.running_month_to_date(_clean(spark, data_dir))


def service_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.service_rank(_clean(spark, data_dir))


def monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_service_share(_clean(spark, data_dir))
