"""Star schema cases: the duplicating name-and-state join, the full match,
surgeon identity, the calendar and the reconciliation."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from paystar.plans import quality, reports, star
from staging_rows import DUPLICATING_JOIN_ROWS, staging


def _star(spark, match):
    st = staging(spark, DUPLICATING_JOIN_ROWS)
    dims = star.build_dimensions(st)
    return st, dims, star.build_fact(st, dims, match)


def test_name_state_join_repeats_payments(spark):
    st, dims, fact = _star(spark, star.NAME_STATE)
    assert dims.surgeon.count() == 3
    assert fact.count() == 5
    assert fact.agg(F.sum("payment_usd")).first()[0] == Decimal("850.00")
    rec = quality.reconcile_load(st, fact).first()
    assert (rec.staging_rows, rec.fact_rows, rec.unmatched_rows, rec.unmatched_pct, rec.needs_attention,
            rec.excess_fact_rows) == (5, 5, 2, 40.0, True, 2)
    amb = quality.ambiguous_surgeon_matches(st, dims.surgeon, dims.company).collect()
    assert [(r.surgeon_name, r.state, r.surgeon_rows, r.payments, r.excess_fact_rows) for r in amb] == \
        [("Ann Lee", "TX", 2, 2, 2)]
    keys = [r.payment_key for r in fact.orderBy("payment_key").collect()]
    assert keys == [1, 2, 3, 4, 5]


def test_full_match_counts_each_payment_once(spark):
    st, dims, fact = _star(spark, star.FULL)
    assert fact.count() == 3
    assert fact.agg(F.sum("payment_usd")).first()[0] == Decimal("550.00")
    assert quality.reconcile_load(st, fact).first().excess_fact_rows == 0


def _leaderboard(spark, match):
    st = staging(spark, DUPLICATING_JOIN_ROWS)
    dims = star.build_dimensions(st)
    rows = star.star_rows(st, dims, match)
    ranks = reports.surgeon_ranks(reports.surgeon_summary(rows, 2023))
    lb = reports.surgeon_leaderboard(ranks, "Stryker", 25).collect()
    return [(r.surgeon_name, r.city, r.national_rank, r.total_paid_fmt, r.pct_rank, r.relationship_months)
            for r in lb]


def test_leaderboard_name_state(spark):
    got = sorted(_leaderboard(spark, star.NAME_STATE))
    assert got == sorted([("Ann Lee", "Austin", 1, "$300", 50.0, 1), ("Ann Lee", "Dallas", 1, "$300", 50.0, 1),
                          ("Bo Kim", "Fresno", 3, "$250", 0.0, 0)])


def test_leaderboard_full(spark):
    got = _leaderboard(spark, star.FULL)
    assert got == [("Bo Kim", "Fresno", 1, "$250", 100.0, 0), ("Ann Lee", "Dallas", 2, "$200", 50.0, 0),
                   ("Ann Lee", "Austin", 3, "$100", 0.0, 0)]


def test_surgeon_identity_ignores_case_and_trailing_blanks(spark):
    st = staging(spark, [
        dict(record_id=1, name="Ann Lee", city="Austin", state="TX", date="2023-01-31", amount="1"),
        dict(record_id=2, name="ANN LEE ", city="AUSTIN", state="TX", date="2023-01-31", amount="1"),
        dict(record_id=3, name="ann lee", city="Austin ", state="tx", date="2023-01-31", amount="1"),
    ])
    dim = star.build_dim_surgeon(st).collect()
    assert len(dim) == 1
    assert (dim[0].surgeon_key, dim[0].surgeon_name, dim[0].city, dim[0].state) == (1, "ANN LEE ", "AUSTIN", "TX")


def test_calendar(spark):
    cal = star.build_dim_date(spark)
    assert cal.count() == 2922
    weeks = {r.full_date: r.week_of_year for r in cal.filter(F.col("full_date").isin(
        dt.date(2021, 1, 1), dt.date(2022, 1, 2), dt.date(2023, 12, 31))).collect()}
    assert weeks == {dt.date(2021, 1, 1): 1, dt.date(2022, 1, 2): 2, dt.date(2023, 12, 31): 53}
    first = cal.filter(F.col("date_key") == 20230101).first()
    assert (first.quarter_name, first.month_name, first.month_short, first.day_of_week, first.is_weekday) == \
        ("Q1 2023", "January", "Jan", 1, False)


def test_seeds(spark):
    geo = star.build_dim_geography(spark)
    assert geo.count() == 50
    assert geo.filter(F.col("state") == "AL").first().geo_key == 1
    assert geo.filter(F.col("state") == "WY").first().geo_key == 50
    assert geo.select("sales_district").distinct().count() == 8
    assert geo.select("sales_district", "region").distinct().count() == 9
    company = star.build_dim_company(spark).orderBy("company_key").collect()
    assert [(c.company_name, c.is_focal) for c in company][:2] == [("Stryker", True), ("Zimmer Biomet", False)]
    assert len(company) == 7 and all(c.is_competitor for c in company[1:])
