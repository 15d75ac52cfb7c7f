"""Ingest: yearly export rows -> audited, cleaned staging rows.

The scan, the maker and specialty filters, the cleaning expressions and the
validation filter form one narrow stage per input with no shuffle; only the
reports (audit, funnel, distributions, summary) aggregate, and each of them is a
single partial-then-final aggregation.  Each input frame is one export file (or
one program year of a table) and keeps its own header layout, so columns are
resolved per frame and never once for the combined rows.
"""

from __future__ import annotations

from collections.abc import Sequence
import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paystar import config as C
from paystar.config import DEFAULT_CONFIG, PipelineConfig
from paystar.operators import clean
from paystar.sources import exports, sinks

log = logging.getLogger(__name__)


def _round1(num: Column, den: Column) -> Column:
    """num x 100 / den rounded half up to 1 decimal, exactly; null when den is 0."""
    q = F.try_divide(num.cast("decimal(20,0)") * F.lit(100), den.cast("decimal(20,0)"))
    return F.round(q, 1).cast("double")


def year_frames(exports_df: DataFrame, years: Sequence[int]) -> list[DataFrame]:
    """The rows of the given program years of one export table, as one frame.

    A table has one header layout, so its years share one scan (with the year
    filter pushed into it) rather than one scan per year."""
    return [exports.select_program_years(exports_df, years)]


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


# ------------------------------------------------------------------ steps

def orthopedic_rows(frames: Sequence[DataFrame], cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows passing the maker and specialty filters, raw columns kept, aligned
    by current column names."""
    kept = [clean.filter_orthopedic(f, cfg) for f in frames]
    return exports.union_source_years(kept, cfg.header_aliases)


def staging_rows(frames: Sequence[DataFrame], cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Filter, clean (per header layout) and validate into the 15 staging columns."""
    return union_all([clean.clean_and_validate(clean.filter_orthopedic(f, cfg), cfg) for f in frames])


def null_audit(rows: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG, top: int | None = None) -> DataFrame:
    """Missing-value percentage of every column, highest first (the ``top``
    highest only, when given).

    A value is missing when null or one of the configured missing tokens.  All
    columns are measured in one aggregation pass, then unpivoted to
    ``(column, null_pct)``."""
    cols = [c for c in rows.columns]
    tokens = list(cfg.missing_tokens)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(c).isNull() | F.col(c).cast("string").isin(tokens)).alias(f"_m{i}")
             for i, c in enumerate(cols)]
    one = rows.agg(*aggs)
    stacked = one.select(
        "_rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_m{i}").alias("missing"))
                            for i, c in enumerate(cols)])).alias("m"))
    out = (stacked.select(
               F.col("m.column").alias("column"),
               F.when(F.col("_rows") > 0,
                      F.col("m.missing").cast("double") * 100.0 / F.col("_rows").cast("double")).alias("null_pct"))
           .orderBy(F.col("null_pct").desc_nulls_last(), "column"))
    return out if top is None else out.limit(top)


def ingest_funnel(frames: Sequence[DataFrame], cfg: PipelineConfig = DEFAULT_CONFIG,
                  kept: DataFrame | None = None) -> DataFrame:
    """Rows read, kept by the filters and removed by validation, per program
    year and overall (source_year 'ALL').

    Of the exports themselves only the year column is counted; ``kept`` may pass
    rows already filtered."""
    rows = kept if kept is not None else orthopedic_rows(frames, cfg)
    year, none = F.col(C.PROGRAM_YEAR).alias("source_year"), F.lit(0).cast("long")
    cleaned = rows.select(year, *[c.alias(n) for n, c in clean.clean_columns(rows, cfg).items()])
    valid = F.coalesce(clean.valid_payment_predicate(cfg), F.lit(False))
    counts = [f.groupBy(year).agg(F.count(F.lit(1)).alias("rows_read"), none.alias("rows_kept"), none.alias("rows_invalid"))
              for f in frames]
    counts.append(cleaned.groupBy("source_year").agg(none.alias("rows_read"), F.count(F.lit(1)).alias("rows_kept"),
                                                     F.count_if(~valid).alias("rows_invalid")))
    years = union_all(counts).groupBy("source_year").agg(
        F.sum("rows_read").alias("rows_read"), F.sum("rows_kept").alias("rows_kept"),
        F.sum("rows_invalid").alias("rows_invalid"))
    total = years.agg(F.lit("ALL").alias("source_year"), F.sum("rows_read").alias("rows_read"),
                      F.sum("rows_kept").alias("rows_kept"), F.sum("rows_invalid").alias("rows_invalid"))
    both = years.unionByName(total)
    return both.select(
        "source_year",
        F.coalesce(F.col("rows_read"), F.lit(0)).cast("long").alias("rows_read"),
        F.coalesce(F.col("rows_kept"), F.lit(0)).cast("long").alias("rows_kept"),
        _round1(F.col("rows_kept"), F.col("rows_read")).alias("pct_kept"),
        F.coalesce(F.col("rows_invalid"), F.lit(0)).cast("long").alias("rows_invalid"),
        _round1(F.col("rows_invalid"), F.col("rows_kept")).alias("pct_invalid"))


def value_distribution(df: DataFrame, column: str, label: str = "rows") -> DataFrame:
    """Rows per value of ``column``, most frequent first."""
    return (df.groupBy(column).agg(F.count(F.lit(1)).alias(label))
              .orderBy(F.col(label).desc(), F.col(column)))


def company_distribution(frames: Sequence[DataFrame], cfg: PipelineConfig = DEFAULT_CONFIG,
                         kept: DataFrame | None = None) -> DataFrame:
    """Filtered rows per company label; ``kept`` may pass rows already filtered."""
    rows = kept if kept is not None else orthopedic_rows(frames, cfg)
    return value_distribution(rows.select(clean.company_label(F.col(C.PAYER_NAME), cfg).alias("company_name")),
                              "company_name")


def payment_type_distribution(frames: Sequence[DataFrame], cfg: PipelineConfig = DEFAULT_CONFIG,
                              kept: DataFrame | None = None) -> DataFrame:
    """Filtered rows per payment-type bucket; ``kept`` may pass rows already filtered."""
    rows = kept if kept is not None else orthopedic_rows(frames, cfg)
    return value_distribution(rows.select(clean.payment_type_bucket(F.col(C.NATURE), cfg).alias("payment_type")),
                              "payment_type")


def ingest_summary(staging: DataFrame) -> DataFrame:
    """One row: rows, distinct companies, surgeon names and states, date range,
    and the total rounded to whole dollars (halves to even)."""
    return staging.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.countDistinct("company_name").alias("companies"),
        F.countDistinct("surgeon_name").alias("unique_surgeons"),
        F.countDistinct("state").alias("states"),
        F.min("payment_date").alias("first_date"),
        F.max("payment_date").alias("last_date"),
        F.bround(F.sum("payment_usd"), 0).cast("decimal(24,0)").alias("total_usd"))


def top_companies(staging: DataFrame, k: int = 5) -> DataFrame:
    """The k companies with the largest totals, ties by name.  The per-company
    totals are one row per company label, so the final sort is tiny."""
    totals = staging.groupBy("company_name").agg(F.sum("payment_usd").alias("total_usd"))
    order = Window.orderBy(F.col("total_usd").desc(), F.col("company_name"))
    return (totals.withColumn("position", F.row_number().over(order))
                  .filter(F.col("position") <= k)
                  .select("position", "company_name", "total_usd")
                  .orderBy("position"))


# -------------------------------------------------------------- whole run

@dataclass
class IngestRun:
    staging: DataFrame
    rows_loaded: int
    null_audit: DataFrame
    funnel: DataFrame
    summary: DataFrame
    top_companies: DataFrame
    company_distribution: DataFrame
    payment_type_distribution: DataFrame


def run_ingest(frames: Sequence[DataFrame], target_root: str,
               cfg: PipelineConfig = DEFAULT_CONFIG, table: str | None = "raw.raw_payments") -> IngestRun:
    """The whole ingest: filter, audit, clean, validate, export, load, report.

    Writes the null audit and the clean rows as CSV under ``target_root``,
    replaces the staging table there and reads its row count back.  Any failed
    write raises.  The returned staging frame reads the stored table, so later
    steps do not recompute the ingest."""
    kept = orthopedic_rows(frames, cfg).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        audit = null_audit(kept, cfg)
        audit_path = sinks.output_path(target_root, "audit", "null_audit")
        sinks.write_csv(audit, audit_path)
        stored_audit = sinks.read_csv_text(staging_session(frames), audit_path, ["column", "null_pct"])
        shown = stored_audit.select("column", F.col("null_pct").cast("double").alias("null_pct")) \
            .orderBy(F.col("null_pct").desc_nulls_last(), "column").limit(15).collect()
        log.info("columns with the most missing values: %s",
                 ", ".join(f"{r['column']} {r['null_pct']:.1f}%" for r in shown if r["null_pct"] is not None))
        # Cleaning reads the persisted filter output, whose legacy columns are
        # already renamed; every column the cleaning resolves is then present
        # under one name, so the result equals cleaning each file on its own.
        staging = clean.clean_and_validate(kept, cfg)
        path = sinks.staging_path(target_root)
        rows = sinks.replace_table(staging, path, table)
        # The clean CSV is exported from the stored table, not cleaned again.
        stored_staging = staging.sparkSession.read.parquet(path).select(*C.STAGING_COLUMNS)
        sinks.write_csv(sinks.as_text(stored_staging), sinks.output_path(target_root, "processed", "clean_payments"))
        # These reports read the persisted filtered rows, not the exports; the funnel also counts the exports' rows.
        for name, df in (("company_distribution", company_distribution(frames, cfg, kept)),
                         ("payment_type_distribution", payment_type_distribution(frames, cfg, kept)),
                         ("funnel", ingest_funnel(frames, cfg, kept))):
            sinks.write_csv(df, sinks.output_path(target_root, "reports", name))
    finally:
        kept.unpersist()
    spark = staging_session(frames)
    stored = spark.read.parquet(sinks.staging_path(target_root))
    run = IngestRun(
        staging=stored, rows_loaded=rows,
        null_audit=sinks.read_csv_text(spark, audit_path, ["column", "null_pct"]).select(
            "column", F.col("null_pct").cast("double").alias("null_pct")),
        funnel=read_funnel(spark, target_root), summary=ingest_summary(stored),
        top_companies=top_companies(stored),
        company_distribution=read_report(spark, target_root, "company_distribution", "company_name"),
        payment_type_distribution=read_report(spark, target_root, "payment_type_distribution", "payment_type"))
    for name in ("summary", "top_companies"):
        sinks.write_csv(getattr(run, name), sinks.output_path(target_root, "reports", name))
    return run


def ingest_csv_folder(spark: SparkSession, folder: str, target_root: str, cfg: PipelineConfig = DEFAULT_CONFIG,
                      table: str | None = None) -> DataFrame:
    """The whole ingest from a folder of yearly export CSV files; returns a load log with one row per file.

    The log counts a file's records, those with too many fields (dropped) or too
    few (padded), the rows that the filters keep, the rows staged and their sum.
    Fails if a year of ``cfg`` has no file."""
    exported = exports.split_export_files(exports.read_export_lines(spark, folder), cfg.years)
    frames = exported.frames()
    run_ingest([f.drop("file_name", "first_line") for f in frames], target_root, cfg, table)
    kept = [clean.filter_orthopedic(f, cfg) for f in frames]
    staged = union_all([f.select("file_name", *[c.alias(n) for n, c in clean.clean_columns(f, cfg).items()])
                        for f in kept])
    valid = clean.valid_payment_predicate(cfg)
    rows = staged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows_kept"), F.count_if(valid).alias("rows_staged"),
        F.sum(F.when(valid, F.col("payment_usd"))).alias("staged_usd"))
    log_path = sinks.output_path(target_root, "reports", "load_log")
    sinks.replace_table(exported.file_counts().join(rows, "file_name", "left").select(
        "file_name", "records", "records_dropped", "records_padded",
        F.coalesce("rows_kept", F.lit(0)).alias("rows_kept"), F.coalesce("rows_staged", F.lit(0)).alias("rows_staged"),
        F.coalesce("staged_usd", F.lit(0)).cast("decimal(24,2)").alias("staged_usd")), log_path)
    return spark.read.parquet(log_path)


def read_report(spark, root: str, name: str, label: str) -> DataFrame:
    """A stored label distribution, with its counts typed back."""
    df = sinks.read_csv_text(spark, sinks.output_path(root, "reports", name), [label, "rows"])
    return df.select(label, F.col("rows").cast("long").alias("rows"))


def read_funnel(spark: SparkSession, root: str) -> DataFrame:
    """The stored funnel, with its counts and percentages typed back."""
    types = {"source_year": "string", "rows_read": "long", "rows_kept": "long", "pct_kept": "double",
             "rows_invalid": "long", "pct_invalid": "double"}
    df = sinks.read_csv_text(spark, sinks.output_path(root, "reports", "funnel"), list(types))
    return df.select(*[F.col(name).cast(kind).alias(name) for name, kind in types.items()])


def staging_session(frames: Sequence[DataFrame]):
    return frames[0].sparkSession
