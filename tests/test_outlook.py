"""Exact medians, unusual payments and the quota forecast, on small made-up rows and on the samples."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from paystar import jobs
from paystar.operators.medians import medians
from paystar.plans import outlook, star
from staging_rows import staging


def test_medians_equal_sorting_all_values(spark):
    pick = random.Random(1)
    groups = {name: [(pick.choice([pick.random() * 9, 2.5]), pick.randint(1, 4)) for _ in range(n)]
              for name, n in (("one", 1), ("even", 40), ("odd", 41), ("large", 900))}
    groups["below zero"] = [(-1.5, 1), (-1.499, 1)]
    rows = spark.createDataFrame([(g, v, n) for g, values in groups.items() for v, n in values], "g string, v double, n long")
    for width in (0.005, 3.0):
        got = {r.g: r.middle for r in medians(rows, ["g"], "v", "n", "middle", width).collect()}
        assert got == {g: pytest.approx(statistics.median([v for v, n in values for _ in range(n)])) for g, values in groups.items()}


def paid(k, amount, **more):
    return dict(record_id=k, name="Ann Lee", city="Austin", state="TX", date="2023-01-31", amount=amount, **more)


def test_unusual_payments_by_hand(spark):
    amounts = [10, 20, 40, 80, 160]  # logarithms one apart, in steps of ln 2: centre ln 40, spread ln 2
    rows = [paid(k, a) for k, a in enumerate([*amounts, 40 * 2 ** 6, 40 * 2 ** 5, "0.01"])]
    rows += [paid(20 + k, a, type="Travel") for k, a in enumerate([5, 5, 5, 9000])]  # no spread
    got = outlook.unusual_payments(staging(spark, rows)).collect()
    logs = [r["amount"] for r in rows[:8]]
    centre = statistics.median(float(x) for x in logs)
    assert [r.record_id for r in got] == []  # eight values: the large ones widen the spread themselves
    rows += [paid(40 + k, a) for k, a in enumerate([20, 40, 80, 40, 20, 80, 40])]
    got = {r.record_id: r for r in outlook.unusual_payments(staging(spark, rows)).collect()}
    assert set(got) == {"5"} and centre > 0
    assert got["5"].typical_usd == pytest.approx(40) and got["5"].score == pytest.approx(0.6745 * 6)


def test_scores_do_not_depend_on_the_unit(spark, data_root):
    staged = spark.read.parquet(f"{data_root}/sf0.01/staged_payments.parquet")
    tenfold = staged.withColumn("payment_usd", (F.col("payment_usd") * 10).cast("decimal(14,2)"))
    scores = [sorted((r.record_id, round(r.score, 6)) for r in outlook.unusual_payments(s).collect()) for s in (staged, tenfold)]
    assert scores[0] == scores[1] and scores[0]


@pytest.mark.parametrize("sample", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_last_year(spark, data_root, sample):
    rows = jobs.quota_forecast(spark, f"{data_root}/{sample}").collect()
    off = lambda column: sum(abs(float(r[column]) - float(r.actual_usd)) for r in rows)
    assert off("forecast_usd") <= off("prior_year_usd") and all(r.forecast_usd >= 0 for r in rows)
    districts = {r.sales_district for r in rows}
    assert len(rows) == 12 * len(districts) and len({(r.sales_district, r.month_start) for r in rows}) == len(rows)


def test_even_history_is_carried_on(spark):
    rows = [dict(record_id=f"{s}{y}{m}", name=s, city="x", state=s, date=f"{y}-{m:02}-15", amount=a)
            for s, a in (("TX", "100.10"), ("NY", 7)) for y in (2021, 2022) for m in range(1, 13)]
    rows.append(dict(record_id="late", name="TX", city="x", state="TX", date="2023-03-01", amount=999))
    staged = staging(spark, rows)
    dims = star.build_dimensions(staged)
    got = outlook.quota_forecast(star.star_rows(staged, dims, star.FULL), dims.company, dims.geography).collect()
    district = {r.state: r.sales_district for r in dims.geography.collect()}
    for r in got:
        usual = {district["TX"]: 100.10, district["NY"]: 7.0}[r.sales_district]
        assert r.forecast_usd == pytest.approx(usual) and float(r.quota_usd) == pytest.approx(12 * usual * 1.08)
        assert r.expected_attainment_pct == pytest.approx(100 / 1.08)
        assert float(r.actual_usd) == (999 if r.sales_district == district["TX"] and r.month_start.month == 3 else 0)
    assert len(got) == 24
