"""Republished payments merged into their latest version, and the surgeons they went to.

Exports repeat a payment under one record id whenever it is corrected.  The
merged table keeps the versions of the latest publication date only, so a
correction replaces the old amount.  Merging is repeatable: versions already
merged and new export rows go through the same step, in any order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystar import config as C
from paystar.config import DEFAULT_CONFIG, PipelineConfig
from paystar.functions import parse_mdy_date, strip_ws
from paystar.operators import clean
from paystar.sources import sinks

PUBLICATION_DATE = "Payment_Publication_Date"
PROFILE_ID_COLUMNS = ("Covered_Recipient_Profile_ID", "Physician_Profile_ID")
MERGED_COLUMNS = (*C.STAGING_COLUMNS, "published_date", "profile_id")


def payment_versions(frames: Sequence[DataFrame], cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every published version, cleaned, with ``passes``: whether the ingest would stage it.

    Versions that fail keep their record id and date only, as they can still
    replace an earlier version that passed."""
    out = None
    for f in frames:
        cols = clean.clean_columns(f, cfg)
        profile = F.col(clean.first_present(f, PROFILE_ID_COLUMNS))
        rows = f.select(
            *[cols[c].alias(c) for c in C.STAGING_COLUMNS],
            parse_mdy_date(F.col(PUBLICATION_DATE)).alias("published_date"),
            strip_ws(F.coalesce(profile, F.lit(""))).alias("profile_id"),
            (clean.maker_predicate(f, cfg) & clean.specialty_predicate(f, cfg)).alias("_kept"))
        rows = rows.withColumn("passes", F.coalesce(F.col("_kept") & clean.valid_payment_predicate(cfg), F.lit(False)))
        rows = rows.select(*[c if c in ("record_id", "published_date") else F.when(F.col("passes"), F.col(c)).alias(c)
                             for c in MERGED_COLUMNS], "passes")
        out = rows if out is None else out.unionByName(rows)
    return out


def latest_versions(versions: DataFrame) -> DataFrame:
    """The distinct versions of each record's latest publication date; unreadable dates come first."""
    latest = versions.groupBy(F.col("record_id").alias("_id")).agg(F.max("published_date").alias("_latest"))
    return versions.distinct().join(
        latest, F.col("record_id").eqNullSafe(F.col("_id")) & F.col("published_date").eqNullSafe(F.col("_latest")),
        "left_semi")


def merged_payments(versions: DataFrame) -> DataFrame:
    """The payments among merged versions: those that the ingest would stage."""
    return versions.filter("passes").select(*MERGED_COLUMNS)


def store_publications(frames: Sequence[DataFrame], root: str, cfg: PipelineConfig = DEFAULT_CONFIG,
                       update: bool = False) -> DataFrame:
    """Store the merged table of ``frames`` under ``root`` and return its payments.

    With ``update``, ``frames`` holds new export rows only, which are merged into
    the table stored last.  Each run writes a folder of its own and then notes it
    as complete, so a run that stops half-way leaves the earlier table in use."""
    spark = frames[0].sparkSession
    done = sinks.output_path(root, "complete_runs")
    last = spark.read.parquet(done).agg(F.max("run")).first()[0] if sinks.is_stored(spark, done) else 0
    versions = payment_versions(frames, cfg)
    if update and last:
        versions = versions.unionByName(spark.read.parquet(sinks.output_path(root, "versions", str(last))))
    path = sinks.output_path(root, "versions", str(last + 1))
    sinks.replace_table(latest_versions(versions), path)
    spark.range(last + 1, last + 2).withColumnRenamed("id", "run").coalesce(1).write.mode("append").parquet(done)
    return merged_payments(spark.read.parquet(path))


def surgeon_master(payments: DataFrame, focal: str) -> DataFrame:
    """One row per profile id: latest name and place, spellings, companies, and exact totals.

    Payments are first summed per person, name, place and company, so a person
    holding much of the table reaches the last step as a few rows."""
    who = ["surgeon_name", "specialty", "city", "state"]
    parts = payments.filter("profile_id != ''").groupBy("profile_id", *who, "company_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum("payment_usd").alias("usd"),
        F.min("payment_date").alias("first"), F.max("payment_date").alias("last"))
    latest = F.min(F.struct((-F.unix_date("last")).alias("age"), *who))
    return (parts.groupBy("profile_id").agg(
                latest.alias("now"),
                F.countDistinct("surgeon_name").alias("name_spellings"),
                F.countDistinct(F.struct("city", "state")).alias("places"),
                F.countDistinct("company_name").alias("companies"),
                F.sum("n").alias("payments"),
                F.sum("usd").cast("decimal(24,2)").alias("total_usd"),
                F.coalesce(F.sum(F.when(F.col("company_name") == focal, F.col("usd"))), F.lit(0))
                .cast("decimal(24,2)").alias("focal_usd"),
                F.min("first").alias("first_payment_date"), F.max("last").alias("last_payment_date"))
            .select("profile_id", *[F.col(f"now.{c}").alias(c) for c in who], "name_spellings", "places", "companies",
                    "payments", "total_usd", "focal_usd", "first_payment_date", "last_payment_date"))
