"""The warehouse load and the whole scheduled refresh.

Every step replaces its output folder and later steps read what the earlier
ones stored, so each step starts from stored tables rather than a long lineage.
A refresh that stopped midway is restarted by running it again: a step whose
output was stored for the same inputs is skipped, and the rest are recomputed
and replaced.  Keys are assigned deterministically, so a rerun gives the same
tables as a single clean run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.config import DEFAULT_CONFIG, PipelineConfig
from paystar.plans import activity, ingest, measures, outlook, pages, quality, reports, star
from paystar.plans.quality import StarTables
from paystar.sources import sinks

STAR_TABLES = ("dim_company", "dim_geography", "dim_date", "dim_surgeon", "fact_payments")


def load_star(staging: DataFrame, root: str, cfg: PipelineConfig = DEFAULT_CONFIG,
              match: str = star.NAME_STATE) -> StarTables:
    """Build the four dimensions and the fact from staging, store all five as a
    full refresh (the fact partitioned by ``payment_year``) and return the
    stored tables.  The fact is built from the stored dimensions, so it never
    refers to a key missing from them.  Row counts, the reconciliation and the
    company totals are stored under ``checks``."""
    spark = staging.sparkSession
    dims = star.build_dimensions(staging, cfg)
    stored = {}
    for name, df in (("dim_company", dims.company), ("dim_geography", dims.geography),
                     ("dim_date", dims.date), ("dim_surgeon", dims.surgeon)):
        path = sinks.star_path(root, name)
        sinks.replace_table(df, path)
        stored[name] = spark.read.parquet(path)
    stored_dims = star.Dimensions(stored["dim_company"], stored["dim_geography"], stored["dim_date"],
                                  stored["dim_surgeon"])
    fact_path = sinks.star_path(root, "fact_payments")
    sinks.replace_table(star.build_fact(staging, stored_dims, match), fact_path, partition_by=["payment_year"])
    fact = spark.read.parquet(fact_path).select(*star.FACT_COLUMNS)
    tables = StarTables(stored["dim_company"], stored["dim_surgeon"], stored["dim_geography"],
                        stored["dim_date"], fact)
    checks = {
        "etl_row_counts": quality.table_row_counts({
            "dim_company": tables.dim_company, "dim_geography": tables.dim_geography,
            "dim_date": tables.dim_date, "staging": staging, "fact_payments": fact,
            "dim_surgeon": tables.dim_surgeon}),
        "reconcile_load": quality.reconcile_load(staging, fact, cfg.unmatched_attention_pct),
        "etl_company_totals": quality.etl_company_totals(fact, tables.dim_company),
    }
    for name, df in checks.items():
        sinks.replace_table(df, sinks.output_path(root, "checks", name))
    return tables


def stored_star_rows(tables: StarTables) -> DataFrame:
    """Star-view rows over stored star tables."""
    dims = star.Dimensions(tables.dim_company, tables.dim_geography, tables.dim_date, tables.dim_surgeon)
    return star.star_view(tables.fact_payments, dims)


def _signature(frames: Sequence[DataFrame], cfg: PipelineConfig) -> str:
    """Fingerprint of a refresh's inputs: path, size and modification time of the files read, and its parameters."""
    names = sorted({f for df in frames for f in df.inputFiles()})
    listed = frames[0].sparkSession.read.format("binaryFile").load(names) if names else None
    files = sorted(map(tuple, listed.select("path", "length", "modificationTime").collect())) if names else []
    h = hashlib.sha256(repr((files, cfg)).encode())
    return h.hexdigest()


def _done(spark: SparkSession, root: str, step: str, signature: str) -> bool:
    path = sinks.output_path(root, "_manifest", step)
    return sinks.is_stored(spark, path) and not spark.read.parquet(path).filter(F.col("signature") == signature).isEmpty()


def _mark(spark: SparkSession, root: str, step: str, signature: str, rows: int) -> None:
    df = spark.createDataFrame([(step, signature, rows)], "step string, signature string, rows bigint")
    df.write.mode("overwrite").parquet(sinks.output_path(root, "_manifest", step))


def run_refresh(spark: SparkSession, frames: Sequence[DataFrame], root: str,
                cfg: PipelineConfig = DEFAULT_CONFIG, resume: bool = True) -> DataFrame:
    """Ingest the exports, reload the star, rebuild the gold table and every
    report, in order.  Returns one row per step: its name, output folder, rows
    stored and whether it ran or was already complete for these inputs."""
    signature = _signature(frames, cfg)
    log: list[tuple[str, str, int, str]] = []
    upstream_ran = False

    def step(name: str, path: str, build: Callable[[], int]) -> None:
        nonlocal upstream_ran
        if resume and not upstream_ran and _done(spark, root, name, signature) and sinks.is_stored(spark, path):
            rows = spark.read.parquet(sinks.output_path(root, "_manifest", name)).first()["rows"]
            log.append((name, path, int(rows), "complete"))
            return
        rows = build()
        _mark(spark, root, name, signature, rows)
        upstream_ran = True
        log.append((name, path, rows, "ran"))

    ingest_root = sinks.output_path(root, "ingest")
    step("ingest", sinks.staging_path(ingest_root),
         lambda: ingest.run_ingest(frames, ingest_root, cfg, None).rows_loaded)
    staging = spark.read.parquet(sinks.staging_path(ingest_root))

    star_root = sinks.output_path(root, "star")

    def build_star() -> int:
        return load_star(staging, star_root, cfg).fact_payments.count()
    step("load_star", sinks.star_path(star_root, "fact_payments"), build_star)
    tables = StarTables(*[spark.read.parquet(sinks.star_path(star_root, t)) for t in
                          ("dim_company", "dim_surgeon", "dim_geography", "dim_date", "fact_payments")])
    # The reports all read the fact with its dimension attributes: join once,
    # store it, and let each report scan only the columns it needs.
    view_path = sinks.star_path(star_root, "star_view")
    step("star_view", view_path,
         lambda: sinks.replace_table(stored_star_rows(tables), view_path, partition_by=["payment_year"]))
    rows = spark.read.parquet(view_path).select(*star.STAR_VIEW_COLUMNS)

    gold_path = sinks.gold_path(root)
    step("gold", gold_path, lambda: sinks.replace_table(measures.gold_rows(rows, cfg.focal_company), gold_path))
    gold = spark.read.parquet(gold_path)

    # Reports that must not repeat payments read them matched on all surgeon columns.
    full_path = sinks.star_path(star_root, "full_match_rows")
    dims = star.Dimensions(tables.dim_company, tables.dim_geography, tables.dim_date, tables.dim_surgeon)
    step("full_match_rows", full_path, lambda: sinks.replace_table(
        star.star_rows(staging, dims, star.FULL), full_path, partition_by=["payment_year"]))
    full = spark.read.parquet(full_path)

    # Measures that only add amounts and count rows read a small stored cube.
    cube_path = sinks.star_path(star_root, "payment_cube")
    step("payment_cube", cube_path, lambda: sinks.replace_table(measures.payment_cube(rows), cube_path))
    cube = spark.read.parquet(cube_path)

    sets_path = sinks.star_path(star_root, "monthly_surgeon_sets")
    step("monthly_surgeon_sets", sets_path, lambda: sinks.replace_table(activity.monthly_surgeon_sets(full), sets_path))
    sets = spark.read.parquet(sets_path)

    ranks_path = sinks.output_path(root, "reports", "surgeon_ranks")
    step("surgeon_ranks", ranks_path, lambda: sinks.replace_table(
        reports.surgeon_ranks(reports.surgeon_summary(rows, cfg.report_year)), ranks_path))
    ranks = spark.read.parquet(ranks_path)
    monthly = reports.monthly_totals(rows, tables.dim_date, cfg.trend_years)
    report_frames: dict[str, Callable[[], DataFrame]] = {
        "surgeon_leaderboard": lambda: reports.surgeon_leaderboard(ranks, cfg.focal_company, cfg.leaderboard_size),
        "surgeon_leaderboard_full_match": lambda: reports.surgeon_leaderboard(
            reports.surgeon_ranks(reports.surgeon_summary(full.filter(F.col("company_name") == cfg.focal_company), cfg.report_year)),
            cfg.focal_company, cfg.leaderboard_size),
        "surgeon_account_changes": lambda: reports.account_changes(full, cfg.focal_company, cfg.trend_years),
        "surgeons_for_period": lambda: activity.surgeons_for_period(sets, activity.reporting_periods(spark, cfg.trend_years)),
        "relationship_spells": lambda: activity.relationship_spells(full),
        "territory_totals": lambda: activity.territory_totals(rows, cfg.focal_company),
        "competitor_gap": lambda: reports.competitor_gap(monthly, cfg.company_labels(), cfg.focal_company),
        "quota_forecast": lambda: outlook.quota_forecast(full, tables.dim_company, tables.dim_geography, cfg.report_year),
        "unusual_payments": lambda: outlook.unusual_payments(staging),
        "surgeon_summary": lambda: reports.surgeon_summary(rows, cfg.report_year),
        "surgeon_rank_by_total": lambda: measures.surgeon_rank_by_total(rows),
        "surgeon_concentration": lambda: measures.surgeon_concentration(rows),
        "monthly_totals": lambda: monthly,
        "monthly_trend": lambda: reports.monthly_trend(monthly, "rows"),
        "monthly_trend_calendar": lambda: reports.monthly_trend(monthly, "calendar"),
        "territory_scorecard_state": lambda: measures.territory_scorecard(cube, cfg.focal_company, "state"),
        "territory_scorecard_district": lambda: measures.territory_scorecard(cube, cfg.focal_company,
                                                                             "sales_district"),
        "payment_mix": lambda: measures.payment_mix(cube),
        "quota_attainment": lambda: measures.quota_attainment(cube, cfg.focal_company, "sales_district",
                                                              cfg.quota_growth),
        "kpi_summary": lambda: measures.kpi_summary(rows),
        "ytd_payments": lambda: measures.ytd_payments(cube),
        "yoy_growth": lambda: measures.yoy_growth(cube),
        "rolling_12_month_avg": lambda: measures.rolling_12_month_avg(cube),
        "market_share": lambda: measures.market_share(cube),
        "district_rank_by_total": lambda: measures.district_rank_by_total(cube),
        "payments_by_state": lambda: measures.payments_by_state(gold),
        "executive_scorecard_page": lambda: pages.executive_scorecard(rows),
        "territory_page": lambda: pages.territory(rows, gold, cfg.focal_company, cfg.quota_growth),
        "leaderboard_page": lambda: pages.leaderboard(rows, cfg.focal_company, cfg.report_year),
        "trend_page": lambda: pages.trend(rows, tables.dim_date, cfg.trend_years, cfg.quota_growth),
    }
    for name, make in report_frames.items():
        path = sinks.output_path(root, "reports", name)
        step(name, path, lambda make=make, path=path: sinks.replace_table(make(), path))
    return spark.createDataFrame(log, "step string, output string, rows bigint, status string")
