"""Measures and checks on a few made-up payments, with results worked out by hand."""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from paystar.plans import ingest, measures, quality, reports, star
from staging_rows import staging

STAR = ("company_name string, surgeon_key int, payment_year int, payment_month int, state string, sales_district string, "
        "payment_type string, payment_usd decimal(14,2)")
# 2022: 100 + 50 = 150 for Stryker, 50 for Arthrex.  2023: 300 for Stryker.
ROWS = [("Stryker", 1, 2022, 1, "TX", "South", "Travel", D("100.00")), ("Stryker", 2, 2022, 3, "NY", "North", "Research", D("50.00")),
        ("Arthrex", 1, 2022, 1, "TX", "South", "Travel", D("50.00")), ("Stryker", 1, 2023, 1, "TX", "South", "Travel", D("150.00")),
        ("Stryker", 1, 2023, 1, "TX", "South", "Travel", D("75.00")), ("Stryker", 2, 2023, 4, "NY", "North", "Travel", D("75.00"))]


@pytest.fixture(scope="module")
def paid(spark):
    return spark.createDataFrame(ROWS, STAR)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_key_figures(paid):
    assert rows(measures.kpi_summary(paid), "company_name", "payment_year", "total_payments", "payment_records", "unique_surgeons") == [
        ("Arthrex", 2022, D(50), 1, 1), ("Stryker", 2022, D(150), 2, 2), ("Stryker", 2023, D(300), 3, 2)]


def test_territories(paid):
    got = rows(measures.territory_scorecard(paid), "state", "payment_year", "total_usd", "prior_year_usd", "yoy_growth_usd", "yoy_growth_pct")
    assert [r[:5] for r in got] == [("NY", 2022, D(50), None, None), ("NY", 2023, D(75), D(50), D(25)),
                                    ("TX", 2022, D(100), None, None), ("TX", 2023, D(225), D(100), D(125))]
    assert [r[5] and float(r[5]) for r in got] == [None, 50.0, None, 125.0]


def test_running_totals_and_growth_by_month(paid):
    stryker = paid.filter("company_name = 'Stryker'")
    assert rows(measures.ytd_payments(stryker), "payment_year", "payment_month", "monthly_total", "ytd_total") == [
        (2022, 1, D(100), D(100)), (2022, 3, D(50), D(150)), (2023, 1, D(225), D(225)), (2023, 4, D(75), D(300))]
    assert rows(measures.yoy_growth(stryker, [2023]), "payment_month", "total_usd", "prior_year_usd", "yoy_growth_usd") == [
        (1, D(225), D(100), D(125)), (4, D(75), None, None)]


def test_rolling_average_covers_twelve_calendar_months(paid):
    got = rows(measures.rolling_12_month_avg(paid.filter("company_name = 'Stryker'")), "payment_year", "payment_month", "rolling_avg")
    # January 2023 reaches back to February 2022, April 2023 to May 2022.
    assert got == [(2022, 1, D(100)), (2022, 3, D(75)), (2023, 1, D("137.5")), (2023, 4, D(150))]


def test_gold_rows_by_state(paid):
    gold = paid.filter("company_name = 'Stryker'")
    assert rows(measures.payments_by_state(gold), "state", "total_usd", "records") == [("NY", D(125), 2), ("TX", D(325), 3)]
    full = gold.select("*", *[F.lit("").alias(c) for c in ("record_id", "device_name", "surgeon_name", "specialty", "city", "hospital_name", "region")],
                       F.lit(1).alias("payment_key"), F.lit(None).cast("date").alias("full_date"), F.lit(2).alias("payment_quarter"))
    assert {r.year_quarter for r in measures.gold_rows(full).collect()} == {"2022-Q2", "2023-Q2"}


PAYMENTS = [dict(record_id=1, name="Ann Lee", city="Austin", state="TX", date="2022-01-31", amount="100.50"),
            dict(record_id=2, name="Ann Lee", city="Austin", state="TX", date="2023-02-01", amount="200.00"),
            dict(record_id=3, name="Bo Kim", city="Reno", state="NV", date="2023-02-15", amount="1.00", company="Arthrex")]


def test_staging_checks(spark):
    staged = staging(spark, PAYMENTS)
    profile = [tuple(r) for r in quality.verify_staging_profile(staged).orderBy("company_name").collect()]
    assert profile == [("Arthrex", 1, D("1.00"), 2023, 2023), ("Stryker", 2, D("300.50"), 2022, 2023)]
    broken = staged.withColumn("state", F.when(F.col("record_id") != "1", F.col("state")))
    assert sorted(quality.verify_staging_key_nulls(broken).first()) == [0, 0, 0, 1]
    counts = quality.table_row_counts({"payments": staged, "none": staged.limit(0)})
    assert sorted((r[0], r[1]) for r in counts.collect()) == [("none", 0), ("payments", 3)]


def test_ingest_figures(spark):
    staged = staging(spark, PAYMENTS)
    assert {r[0]: r[1] for r in ingest.value_distribution(staged, "state").collect()} == {"TX": 2, "NV": 1}
    assert [(r[0], r[1]) for r in ingest.top_companies(staged, 1).select("company_name", "total_usd").collect()] == [("Stryker", D("300.50"))]
    summary = ingest.ingest_summary(staged).first().asDict()
    # 301.50 dollars are an even 302; three rows, two companies, two surgeons, two states.
    assert 3 in summary.values() and 302 in {int(v) for v in summary.values() if isinstance(v, (int, float, D))}


def test_monthly_totals(spark):
    rows_ = staging(spark, [*PAYMENTS, {**PAYMENTS[1], "record_id": 4, "amount": "50.00"}])
    paid = rows_.withColumns({"surgeon_key": F.length("surgeon_name"), "is_focal": F.col("company_name") == "Stryker",
                              "full_date": F.col("payment_date")})
    got = reports.monthly_totals(paid, star.build_dim_date(spark))
    assert rows(got, "company_name", "year", "month", "monthly_total", "active_surgeons", "payment_records") == [
        ("Arthrex", 2023, 2, D(1), 1, 1), ("Stryker", 2022, 1, D("100.50"), 1, 1), ("Stryker", 2023, 2, D(250), 1, 2)]
