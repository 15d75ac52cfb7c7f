"""Numbering, ranking and the star load work without gathering a group in one task,
and give what the plain window functions give."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paystar.operators.keys import assign_keys
from paystar.operators.ranking import rank_within
from paystar.plans import measures, reports, star


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_assign_keys_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("v"), F.col("id"))
    keyed = assign_keys(df, ["v", "id"], "k", partitions=7)
    want = df.withColumn("k", F.row_number().over(Window.orderBy("v", "id")).cast("long"))
    assert _rows(keyed.select("v", "id", "k")) == _rows(want.select("v", "id", "k"))


def test_distributed_ranking_equals_windows(spark, data_root):
    staged = spark.read.parquet(os.path.join(data_root, "sf0.01", "staged_payments.parquet"))
    dims = star.build_dimensions(staged)
    rows = star.star_rows(staged, dims)
    summary = reports.surgeon_summary(rows, 2023)
    tb = ["surgeon_name", "specialty", "state", "city", "hospital_name", "region", "sales_district"]
    by_company = Window.partitionBy("company_name")
    windows = (summary.withColumn("r", F.rank().over(by_company.orderBy(F.desc("total_paid"))))
               .withColumn("p", F.percent_rank().over(by_company.orderBy("total_paid"))))
    ranked = rank_within(summary, ["company_name"], "total_paid", "r", "p", tiebreak=tb)
    assert ranked.columns == windows.columns and _rows(ranked) == _rows(windows)
    totals = measures.surgeon_rank_by_total(rows)
    assert totals.filter(F.col("surgeon_rank") == 1).count() >= totals.select("company_name", "payment_year") \
        .distinct().count()


def test_star_load_is_repeatable(spark, data_root, scratch_dir):
    from paystar.plans.refresh import load_star
    staged = spark.read.parquet(os.path.join(data_root, "sf0.001", "staged_payments.parquet"))
    first = load_star(staged, scratch_dir)
    snapshot = {t: _rows(getattr(first, t)) for t in ("dim_surgeon", "fact_payments", "dim_date")}
    second = load_star(staged, scratch_dir)
    assert {t: _rows(getattr(second, t)) for t in snapshot} == snapshot
    fact = second.fact_payments
    assert fact.select("payment_key").distinct().count() == fact.count()
    assert fact.join(second.dim_surgeon, "surgeon_key", "left_anti").count() == 0


def test_plans_have_no_python_udf_or_cartesian_product(spark, data_root):
    staged = spark.read.parquet(os.path.join(data_root, "sf0.001", "staged_payments.parquet"))
    dims = star.build_dimensions(staged)
    rows = star.star_rows(staged, dims)
    for df in (reports.monthly_trend(reports.monthly_totals(rows, dims.date)), measures.payment_mix(rows),
               reports.surgeon_summary(rows, 2023)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_year_filter_prunes_stored_fact_partitions(spark, data_root, scratch_dir):
    from paystar.plans.refresh import load_star, stored_star_rows
    staged = spark.read.parquet(os.path.join(data_root, "sf0.001", "staged_payments.parquet"))
    tables = load_star(staged, scratch_dir)
    summary = reports.surgeon_summary(stored_star_rows(tables), 2023)
    plan = summary._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(payment_year" in plan and "(payment_year" in plan
    assert "= 2023)" in plan
    monthly = reports.monthly_totals(stored_star_rows(tables), tables.dim_date, (2021, 2022))
    plan = monthly._jdf.queryExecution().executedPlan().toString()
    assert "(payment_year" in plan and ">= 2021)" in plan and "<= 2022)" in plan.split("PartitionFilters: [isnotnull(payment_year")[1]
