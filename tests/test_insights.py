"""Anomalies on a hand-built series; forecasts against a pandas computation."""

from __future__ import annotations

import calendar
import datetime as dt
import os
from decimal import Decimal

from spendlake.functions import schemas as S
from spendlake.plans import insights
from spendlake.sources import landed


def test_spike_is_flagged(spark, scratch):
    u = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(30):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=i)
        amount = Decimal("100") if i == 25 else Decimal(10 + (i % 3))
        rows.append((i, u, u, day, day, "Svc", amount, "acct", None, "r"))
    spark.createDataFrame(rows, S.ddl(S.CLEAN_DDL)).write.parquet(
        landed.table_path(scratch, landed.SPEND_CURRENT))
    spark.createDataFrame([], S.ddl(S.CONFORM_DDL)).write.parquet(
        landed.table_path(scratch, landed.SPEND_VERSIONS))
    out = insights.daily_spend_anomalies(spark, scratch).collect()
    assert {(r.level, r.start_date, r.direction) for r in out} == {
        ("source", dt.date(2024, 1, 26), "spike"), ("service", dt.date(2024, 1, 26), "spike")}


def test_forecast_matches_pandas(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    daily = insights.account_daily_spend(spark, d).toPandas()
    daily["month"] = daily["start_date"].map(lambda x: x.replace(day=1))
    daily["currency"] = daily["currency"].fillna("")
    got = {(r.account, r.currency or "", r.month): r for r in insights.month_end_spend_forecast(spark, d).collect()}
    assert len(got) == daily.groupby(["account", "currency", "month"]).ngroups
    assert len({currency for account, currency, _ in got if account == "gcloud"}) > 1
    for (account, currency, month), g in daily.groupby(["account", "currency", "month"]):
        g = g.sort_values("start_date")
        mtd = float(sum(x for x in g["daily"] if x is not None))
        last = g["start_date"].max()
        dim = calendar.monthrange(month.year, month.month)[1]
        recent = [float(x) for x in g["daily"].tail(insights.RECENT_DAYS) if x is not None]
        r = got[(account, currency, month)]
        assert abs(r.forecast - mtd / last.day * dim) < 1e-6 * max(1.0, abs(mtd))
        want_recent = mtd + (sum(recent) / len(recent) if recent else 0.0) * (dim - last.day)
        assert abs(r.forecast_recent - want_recent) < 1e-6 * max(1.0, abs(want_recent))
