"""Surgeons of a period, runs of paid months and territory totals, on small made-up rows."""

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from paystar import jobs
from paystar.plans import activity, ingest, star
from staging_rows import staging


def test_surgeons_of_every_range_of_months(spark):
    pick = random.Random(5)
    months = [dt.date(2022 + k // 12, k % 12 + 1, 1) for k in range(15)]
    # Keys lie in three bitmaps, at their first and last places too.
    keys = [1, 2, 32768, 32769, 65536, 70000]
    rows = [(pick.choice(["Stryker", "Arthrex"]), pick.choice(months) + dt.timedelta(days=pick.randrange(28)), pick.choice(keys))
            for _ in range(60)]
    paid = spark.createDataFrame(rows + rows[:9], "company_name string, full_date date, surgeon_key int")
    ranges = list(itertools.combinations_with_replacement(months, 2))
    periods = spark.createDataFrame(ranges, "first_month date, last_month date")
    got = {(r.first_month, r.last_month, r.company_name): r.surgeons
           for r in activity.surgeons_for_period(activity.monthly_surgeon_sets(paid), periods).collect()}
    expected = {}
    for first, last in ranges:
        for company in ("Stryker", "Arthrex", activity.MARKET):
            found = {k for c, day, k in rows if first <= day.replace(day=1) <= last and company in (c, activity.MARKET)}
            if found:
                expected[first, last, company] = len(found)
    assert got == expected


def test_reporting_periods(spark):
    got = activity.reporting_periods(spark, (2022, 2023)).collect()
    assert len(got) == len(set(got)) == 24 + 8 + 2 + 24
    assert ("quarter", dt.date(2022, 4, 1), dt.date(2022, 6, 1)) in got
    assert ("12 months", dt.date(2021, 2, 1), dt.date(2022, 1, 1)) in got


def spells(spark, days, pause=0):
    rows = [dict(record_id=k, name=name, city="Austin", state="TX", date=day, amount="10.50") for k, (name, day) in enumerate(days)]
    staged = staging(spark, rows)
    full = star.star_rows(staged, star.build_dimensions(staged), star.FULL)
    return [(r.surgeon_name, r.spell, str(r.first_month)[:7], str(r.last_month)[:7], r.months_paid, r.payments, str(r.total_usd))
            for r in activity.relationship_spells(full, pause).orderBy("surgeon_name", "spell").collect()]


def test_spells_end_with_a_month_without_payment(spark):
    days = [("Ann Lee", "2021-12-31"), ("ANN LEE ", "2022-01-01"), ("Ann Lee", "2022-01-20"), ("Ann Lee", "2022-03-01"), ("Bo Kim", "2022-03-05")]
    assert spells(spark, days) == [
        ("ANN LEE ", 1, "2021-12", "2022-01", 2, 3, "31.50"), ("ANN LEE ", 2, "2022-03", "2022-03", 1, 1, "10.50"),
        ("Bo Kim", 1, "2022-03", "2022-03", 1, 1, "10.50")]
    assert spells(spark, days, pause=1)[0] == ("ANN LEE ", 1, "2021-12", "2022-03", 3, 4, "42.00")


def test_territory_levels_add_up(spark):
    places = [("Austin", "TX", "2022-05-01", "100"), ("Austin", "TX", "2023-05-01", "150"), ("Reno", "NV", "2023-05-01", "50"),
              ("Fresno", "CA", "2023-05-02", "25"), ("Richmond", "VA", "2023-05-02", "10"), ("Newark", "NJ", "2023-05-02", "5")]
    staged = staging(spark, [dict(record_id=k, name="Ann Lee", city=c, state=s, date=d, amount=a) for k, (c, s, d, a) in enumerate(places)])
    rows = star.star_rows(staged, star.build_dimensions(staged))
    got = {(r.level, r.region, r.sales_district, r.state, r.payment_year): (int(r.total_usd), r.payment_records, r.unique_surgeons, r.yoy_growth_pct)
           for r in activity.territory_totals(rows, "Stryker").collect()}
    assert got["company", None, None, None, 2023] == (240, 5, 5, 140.0)
    assert got["region", "West", None, None, 2023] == (75, 2, 2, None)
    # This district has states of two regions.
    assert got["district", None, "Mid-Atlantic", None, 2023] == (15, 2, 2, None)
    assert got["state", "South", "South Central", "TX", 2023] == (150, 1, 1, 50.0)
    for level in ("region", "district", "state"):
        assert sum(v[0] for k, v in got.items() if k[0] == level and k[4] == 2023) == 240


def test_ingest_stores_the_funnel_of_its_exports(spark, data_root):
    folder = f"{data_root}/odd"
    jobs.ingest_payments(spark, folder)
    stored = ingest.read_funnel(spark, jobs.output_root(spark, "ingest_payments"))
    assert sorted(stored.collect(), key=str) == sorted(jobs.ingest_funnel(spark, folder).collect(), key=str)
    assert stored.filter(F.col("rows_read") > F.col("rows_kept")).count() > 1
