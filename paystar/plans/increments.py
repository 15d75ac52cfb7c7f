"""Adding payments to a stored star without rebuilding it.

Payments arrive in named batches.  A batch adds its new surgeons after those
already known and writes its own part of the fact, so keys once given stay
valid and earlier parts stay untouched.  It is noted as complete last: adding it
again changes nothing, and a batch that stopped half-way is written anew.

Below the root lie ``fact_payments/batch=...`` (one part per batch),
``dim_surgeon/batch=...`` (the surgeons first seen in it), the three fixed
dimensions, and ``complete_batches``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.config import DEFAULT_CONFIG, PipelineConfig
from paystar.functions import match_key
from paystar.operators.keys import assign_keys
from paystar.plans import star
from paystar.sources import sinks

# payment_key order within a batch: the columns of the fact after record id and surgeon key, as they stand.
_ORDER = ["record_id", "surgeon_key", *(c for c in star.FACT_COLUMNS if c not in ("payment_key", "record_id", "surgeon_key"))]


def _complete(spark: SparkSession, root: str) -> dict[str, tuple[int, int]]:
    """Batches added so far, with the number of surgeon and fact rows after each."""
    path = sinks.output_path(root, "complete_batches")
    if not sinks.is_stored(spark, path):
        return {}
    return {r.batch: (r.surgeons, r.payments) for r in spark.read.parquet(path).collect()}


def _parts(spark: SparkSession, root: str, table: str, batches: list[str]) -> DataFrame | None:
    """The parts of a table that complete batches wrote."""
    if not batches:
        return None
    paths = [sinks.output_path(root, table, f"batch={b}") for b in batches]
    return spark.read.parquet(*paths)


def read_surgeons(spark: SparkSession, root: str) -> DataFrame:
    """The surgeon dimension after all complete batches."""
    return _parts(spark, root, "dim_surgeon", list(_complete(spark, root)))


def read_fact(spark: SparkSession, root: str) -> DataFrame:
    """The fact after all complete batches."""
    return _parts(spark, root, "fact_payments", list(_complete(spark, root))).select(*star.FACT_COLUMNS)


def _new_surgeons(staging: DataFrame, known: DataFrame | None, after: int, cfg: PipelineConfig) -> DataFrame:
    """Surgeon rows of the batch that no earlier one had, numbered from ``after`` + 1 by their compared values."""
    rows = star.build_dim_surgeon(staging, cfg)
    if known is None:
        return rows
    keys = [match_key(F.col(c)).alias(f"_k_{c}") for c in star.SURGEON_COLUMNS]
    names = [f"_k_{c}" for c in star.SURGEON_COLUMNS]
    fresh = rows.drop("surgeon_key").select(*keys, *star.SURGEON_COLUMNS).join(known.select(*keys), names, "left_anti")
    numbered = assign_keys(fresh, names, "_number")
    return numbered.select((F.col("_number") + after).cast("int").alias("surgeon_key"), *star.SURGEON_COLUMNS)


def add_batch(staging: DataFrame, batch: str, root: str, cfg: PipelineConfig = DEFAULT_CONFIG) -> bool:
    """Add the payments of ``batch`` to the star under ``root``; False if it was added before.

    The first batch creates the star.  Surgeons show the smallest spelling of the
    batch in which they were first seen."""
    spark = staging.sparkSession
    done = _complete(spark, root)
    if batch in done:
        return False
    surgeons, payments = max(done.values(), default=(0, 0))
    fixed = {"dim_company": star.build_dim_company, "dim_geography": star.build_dim_geography, "dim_date": star.build_dim_date}
    if not done:
        for name, build in fixed.items():
            sinks.replace_table(build(spark, cfg), sinks.output_path(root, name))
    known = _parts(spark, root, "dim_surgeon", list(done))
    part = lambda table: sinks.output_path(root, table, f"batch={batch}")
    surgeons += sinks.replace_table(_new_surgeons(staging, known, surgeons, cfg), part("dim_surgeon"))
    company, geography, date = (spark.read.parquet(sinks.output_path(root, name)) for name in fixed)
    dims = star.Dimensions(company, geography, date, _parts(spark, root, "dim_surgeon", [*done, batch]))
    rows = star.star_rows(staging, dims, star.FULL, surgeon_attributes=False)
    keyed = assign_keys(rows.select(*(c for c in star.FACT_COLUMNS if c != "payment_key")), _ORDER, "payment_key")
    fact = keyed.withColumn("payment_key", F.col("payment_key") + payments).select(*star.FACT_COLUMNS)
    payments += sinks.replace_table(fact, part("fact_payments"))
    note = spark.createDataFrame([(batch, surgeons, payments)], "batch string, surgeons long, payments long")
    note.coalesce(1).write.mode("append").parquet(sinks.output_path(root, "complete_batches"))
    return True


def add_years(staging: DataFrame, root: str, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add staged payments to the star under ``root``, one batch per payment year, and return the fact.

    Years already added are left as they are."""
    years = [r.payment_year for r in staging.select("payment_year").distinct().orderBy("payment_year").collect()]
    for year in years:
        add_batch(staging.filter(F.col("payment_year") == year), str(year), root, cfg)
    return read_fact(staging.sparkSession, root)
