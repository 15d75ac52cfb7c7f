"""Invariants that hold whatever the data: row balances, shares adding up to
100, results that do not depend on the number of partitions, and a refresh that
resumes after a stop."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from paystar import jobs
from paystar.config import DEFAULT_CONFIG
from paystar.plans import ingest, measures, pages, quality, reports, star
from paystar.plans.refresh import run_refresh
from paystar.sources import sinks


def _folder(data_root, sample="sf0.01"):
    return os.path.join(data_root, sample)


def test_full_match_balances_rows(spark, data_root):
    staged = spark.read.parquet(os.path.join(_folder(data_root), "staged_payments.parquet"))
    dims = star.build_dimensions(staged)
    fact = star.build_fact(staged, dims, star.FULL)
    rec = quality.reconcile_load(staged, fact).first()
    assert rec.fact_rows + rec.unmatched_rows == rec.staging_rows
    assert rec.excess_fact_rows == 0


def test_excess_rows_are_explained_by_ambiguous_names(spark, data_root):
    excess = jobs.reconcile_load(spark, _folder(data_root)).first().excess_fact_rows
    listed = jobs.ambiguous_surgeon_matches(spark, _folder(data_root)).agg(F.sum("excess_fact_rows")).first()[0]
    assert excess == listed


def test_shares_add_up_to_100(spark, data_root):
    staged = spark.read.parquet(os.path.join(_folder(data_root), "staged_payments.parquet"))
    rows = star.star_rows(staged, star.build_dimensions(staged))
    mix = measures.payment_mix(rows).groupBy("company_name", "payment_year").agg(F.sum("pct_of_group").alias("s"))
    assert mix.filter(F.abs(F.col("s") - 100) > 1e-9).count() == 0
    share = measures.market_share(rows).groupBy("payment_year").agg(F.sum("share_pct").alias("s"))
    assert share.filter(F.abs(F.col("s") - 100) > 1e-9).count() == 0
    page = pages.leaderboard(rows)
    total = sum(F.col(c) for c in ("pct_royalty", "pct_consulting", "pct_speaking", "pct_research", "pct_meals",
                                   "pct_travel", "pct_other"))
    assert page.filter(F.abs(total - 100) > 1e-9).count() == 0


def test_results_do_not_depend_on_partitioning(spark, data_root):
    folder = _folder(data_root, "odd")
    names = ("surgeon_leaderboard", "monthly_trend_calendar", "build_fact_payments", "surgeon_rank_by_total")
    before = {n: Counter(tuple(r) for r in getattr(jobs, n)(spark, folder).collect()) for n in names}
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = {n: Counter(tuple(r) for r in getattr(jobs, n)(spark, folder).collect()) for n in names}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert after == before


def test_trend_page_is_the_trend_beside_yearly_attainment(spark, data_root):
    folder = _folder(data_root)
    page = jobs.trend_page(spark, folder)
    trend = jobs.monthly_trend(spark, folder)
    cols = trend.columns
    assert Counter(tuple(r) for r in page.select(*cols).collect()) == Counter(tuple(r) for r in trend.collect())
    kpi = {(r.company_name, r.payment_year): r.total_payments for r in jobs.kpi_summary(spark, folder).collect()}
    for r in page.select("company_name", "year", "year_total", "year_quota_usd").distinct().collect():
        assert r.year_total == kpi[(r.company_name, r.year)]
        prior = kpi.get((r.company_name, r.year - 1))
        assert (r.year_quota_usd is None) == (prior is None)


def test_refresh_resumes_and_matches_direct_reports(spark, data_root, scratch_dir):
    folder = _folder(data_root, "sf0.001")
    frames = ingest.year_frames(spark.read.parquet(os.path.join(folder, "general_payments.parquet")),
                                (2021, 2022, 2023))
    first = {r.step: r for r in run_refresh(spark, frames, scratch_dir).collect()}
    assert all(r.status == "ran" for r in first.values())
    second = {r.step: r for r in run_refresh(spark, frames, scratch_dir).collect()}
    assert all(r.status == "complete" for r in second.values())
    assert {k: v.rows for k, v in second.items()} == {k: v.rows for k, v in first.items()}
    staging = spark.read.parquet(sinks.staging_path(sinks.output_path(scratch_dir, "ingest")))
    rows = star.star_rows(staging, star.build_dimensions(staging))
    direct = reports.surgeon_leaderboard(reports.surgeon_ranks(reports.surgeon_summary(rows, 2023)))
    dims = star.build_dimensions(staging)
    full = star.star_rows(staging, dims, star.FULL)
    monthly = reports.monthly_totals(rows, dims.date)
    expected = {
        "surgeon_leaderboard": direct,
        "surgeon_leaderboard_full_match": reports.surgeon_leaderboard(reports.surgeon_ranks(reports.surgeon_summary(full, 2023))),
        "surgeon_account_changes": reports.account_changes(full, "Stryker", (2021, 2023)),
        "competitor_gap": reports.competitor_gap(monthly, DEFAULT_CONFIG.company_labels(), "Stryker")}
    for name, report in expected.items():
        stored = spark.read.parquet(sinks.output_path(scratch_dir, "reports", name))
        assert Counter(tuple(r) for r in stored.collect()) == Counter(tuple(r) for r in report.collect()), name


def test_measures_from_the_cube_equal_measures_from_rows(spark, data_root):
    staged = spark.read.parquet(os.path.join(_folder(data_root, "odd"), "staged_payments.parquet"))
    rows = star.star_rows(staged, star.build_dimensions(staged))
    cube = measures.payment_cube(rows)
    for make in (lambda d: measures.payment_mix(d), lambda d: measures.territory_scorecard(d, "Stryker", "state"),
                 lambda d: measures.quota_attainment(d), lambda d: measures.ytd_payments(d),
                 lambda d: measures.yoy_growth(d), lambda d: measures.rolling_12_month_avg(d),
                 lambda d: measures.market_share(d), lambda d: measures.district_rank_by_total(d)):
        a, b = make(rows), make(cube)
        assert [(f.name, f.dataType) for f in a.schema] == [(f.name, f.dataType) for f in b.schema]
        assert Counter(tuple(r) for r in a.collect()) == Counter(tuple(r) for r in b.collect())


def test_new_data_under_an_old_name_changes_the_refresh_signature(spark, scratch_dir):
    from paystar.config import DEFAULT_CONFIG
    from paystar.plans.refresh import _signature
    path, seen = f"{scratch_dir}/part.parquet", []
    for rows in (10, 10_000):
        spark.range(rows).toPandas().to_parquet(path)
        seen += [_signature([spark.read.parquet(path)], DEFAULT_CONFIG) for _ in range(2)]
    assert seen[0] == seen[1] != seen[2] == seen[3]
