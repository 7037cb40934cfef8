"""Jobs compared with their reference SQL over the full sf0.01 and odd tables."""

from __future__ import annotations

import os

import pytest

from spendlake.plans import (
    combined,
    dashboard,
)
from spendlake.plans import sql as refsql
from tests.compare import assert_same

OPEN = ("id",)

DASHBOARD = {
    "dashboard_spend_by_region": (dashboard.spend_by_region, dashboard.SPEND_BY_REGION_SQL),
    "dashboard_spend_by_source": (dashboard.spend_by_source, dashboard.SPEND_BY_SOURCE_SQL),
    "spend_grand_total": (dashboard.grand_total, dashboard.SPEND_GRAND_TOTAL_SQL),
    "top_services_in_range": (dashboard.top_services_in_range, dashboard.TOP_SERVICES_SQL),
    "service_totals_in_range": (dashboard.service_totals_in_range, dashboard.SERVICE_TOTALS_SQL),
    "top_service_rows": (dashboard.top_service_rows, dashboard.TOP_SERVICE_ROWS_SQL),
    "dashboard_top_service_trend": (dashboard.top_service_trend, dashboard.TOP_SERVICE_TREND_SQL),
    "service_daily_totals": (dashboard.service_daily_totals, dashboard.SERVICE_DAILY_SQL),
    "daily_spend_change": (dashboard.daily_change, dashboard.DAILY_CHANGE_SQL),
    "running_month_to_date": (dashboard.running_month_to_date, dashboard.RUNNING_MONTH_TO_DATE_SQL),
    "service_rank_per_source": (dashboard.service_rank, dashboard.SERVICE_RANK_SQL),
    "monthly_spend_by_source_service": (dashboard.monthly_share, dashboard.MONTHLY_SHARE_SQL),
}

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(DASHBOARD))
def test_report_matches_reference_sql(spark, data_root, folder, name):
    fn, sql = DASHBOARD[name]
    d = os.path.join(data_root, folder)
    assert_same(fn(spark, d), d, sql)


@pytest.mark.parametrize("folder", FOLDERS)
def test_full_load_matches_reference_sql(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    out = combined.load_everything(spark, d, "2024-04-02T02:00:00Z")
    assert_same(out, d, refsql.load("incremental_landing_load"), OPEN + ("created_at", "updated_at"))
