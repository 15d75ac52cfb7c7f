"""Ranking, formatting and the monthly trend with a missing month."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from paystar.functions import whole_dollars
from paystar.operators.ranking import rank_within
from paystar.plans import reports


def test_rank_and_percentile_worked_case(spark):
    df = spark.createDataFrame([("c", Decimal(t), i) for i, t in enumerate(["300", "300", "200", "100"])],
                               "company_name string, total_paid decimal(24,2), i int")
    out = rank_within(df, ["company_name"], "total_paid", "r", "p", tiebreak=["i"])
    assert out.columns == ["company_name", "total_paid", "i", "r", "p"]
    got = sorted((r.i, r.r, round(r.p * 100, 1)) for r in out.collect())
    assert got == [(0, 1, 66.7), (1, 1, 66.7), (2, 3, 33.3), (3, 4, 0.0)]


def test_lone_row_scores_zero(spark):
    df = spark.createDataFrame([("c", Decimal("5"))], "company_name string, v decimal(24,2)")
    r = rank_within(df, ["company_name"], "v", "r", "p").first()
    assert (r.r, r.p) == (1, 0.0)


def test_whole_dollars_rounds_halves_up(spark):
    df = spark.createDataFrame([(Decimal("1234.50"),), (Decimal("1234.49"),), (Decimal("1000000"),), (None,)],
                               "v decimal(24,2)")
    assert [r[0] for r in df.select(whole_dollars(df.v)).collect()] == ["$1,235", "$1,234", "$1,000,000", None]


def _monthly(spark):
    rows = [(2023, m, dt.date(2023, m, 1), Decimal(t)) for m, t in ((1, "100"), (2, "150"), (4, "300"))]
    df = spark.createDataFrame(rows, "year int, month int, month_start date, monthly_total decimal(24,2)")
    return df.withColumns({
        "month_name": F.date_format("month_start", "MMMM"), "month_short": F.date_format("month_start", "MMM"),
        "quarter_name": F.lit("Q1 2023"), "company_name": F.lit("Arthrex"), "is_focal": F.lit(False),
        "active_surgeons": F.lit(1).cast("long")})


def test_trend_counts_rows(spark):
    out = reports.monthly_trend(_monthly(spark), "rows").collect()
    assert [r.rolling_12mo_avg for r in out] == [Decimal("100.000000"), Decimal("125.000000"),
                                                 Decimal("183.333333")]
    assert [r.mom_growth_pct for r in out] == [None, 50.0, 100.0]


def test_trend_calendar_months(spark):
    out = reports.monthly_trend(_monthly(spark), "calendar").collect()
    assert [r.rolling_12mo_avg for r in out] == [Decimal("100.000000"), Decimal("125.000000"),
                                                 Decimal("183.333333")]
    assert [r.mom_growth_pct for r in out] == [None, 50.0, None]
