"""Staging rows to a star schema: four dimensions and the payment fact.

Three dimensions have a fixed size set by their seed (7 companies, 50 states,
2,922 calendar days) and are broadcast into every join.  The surgeon dimension
is derived from the data and grows with it, so adaptive execution chooses how
to join it and splits hot keys.

Surgeon identity is compared upper-cased with trailing blanks removed, so case
variants and trailing blanks of one name fall together.  Two match modes build
the fact:

``name_state``  each payment is joined to every surgeon row with the same name
                and state.  A name seen with two cities in one state gets the
                payment twice; this is how the warehouse has always been loaded
                and what its reports show.
``full``        each payment is joined to the one surgeon row equal on all six
                surgeon columns, so no payment is repeated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paystar import config as C
from paystar.config import DEFAULT_CONFIG, PipelineConfig
from paystar.functions import date_key, match_key, week_of_year
from paystar.operators.keys import assign_keys

SURGEON_COLUMNS = ("surgeon_name", "npi", "specialty", "city", "state", "hospital_name")
NAME_STATE = "name_state"
FULL = "full"

FACT_COLUMNS = ("payment_key", "company_key", "surgeon_key", "geo_key", "date_key", "payment_usd",
                "payment_type", "payment_year", "payment_month", "payment_quarter", "device_name",
                "record_id")

# payment_key order: record id, then surgeon key, then every other fact column,
# so that only fully identical rows are interchangeable and reruns give the
# same keys.
FACT_KEY_ORDER = ("record_id", "surgeon_key", "company_key", "geo_key", "date_key", "payment_usd",
                  "payment_type", "payment_year", "payment_month", "payment_quarter", "device_name")

STAR_VIEW_COLUMNS = ("payment_key", "record_id", "payment_usd", "payment_type", "payment_year",
                     "payment_month", "payment_quarter", "device_name", "full_date", "company_name",
                     "is_focal", "surgeon_key", "surgeon_name", "specialty", "city", "state",
                     "hospital_name", "region", "sales_district")


# ------------------------------------------------------------------ seeds

def build_dim_company(spark: SparkSession, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Seven company groups with tier and focal/competitor flags; keys in rule order."""
    rows = [(i + 1, r.label, r.tier) for i, r in enumerate(cfg.company_rules)]
    rows.append((len(rows) + 1, C.FALLBACK_COMPANY, C.FALLBACK_COMPANY_TIER))
    schema = T.StructType([
        T.StructField("company_key", T.IntegerType(), False),
        T.StructField("company_name", T.StringType(), False),
        T.StructField("company_tier", T.StringType(), True),
    ])
    df = spark.createDataFrame(rows, schema)
    focal = F.col("company_name") == F.lit(cfg.focal_company)
    return df.withColumn("is_focal", focal).withColumn("is_competitor", ~focal)


def build_dim_geography(spark: SparkSession, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """The fifty US states with name, region and sales district; keys in state-name order."""
    ordered = sorted(cfg.states, key=lambda s: s[1])
    rows = [(i + 1, code, name, region, district) for i, (code, name, region, district) in enumerate(ordered)]
    schema = T.StructType([
        T.StructField("geo_key", T.IntegerType(), False),
        T.StructField("state", T.StringType(), False),
        T.StructField("state_name", T.StringType(), True),
        T.StructField("region", T.StringType(), True),
        T.StructField("sales_district", T.StringType(), True),
    ])
    return spark.createDataFrame(rows, schema)


def build_dim_date(spark: SparkSession, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """A gap-free daily calendar between the configured first and last day."""
    start, end = cfg.calendar
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("full_date"))
    d = F.col("full_date")
    month_name = F.date_format(d, "MMMM")
    return days.select(
        date_key(d).cast("int").alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string"), F.lit(" "), F.year(d).cast("string")).alias("quarter_name"),
        F.month(d).alias("month"),
        month_name.alias("month_name"),
        F.substring(month_name, 1, 3).alias("month_short"),
        week_of_year(d).alias("week_of_year"),
        F.dayofweek(d).alias("day_of_week"),
        (~F.dayofweek(d).isin(1, 7)).alias("is_weekday"),
    )


# -------------------------------------------------------------- surgeons

def _us_state(col_name: str, cfg: PipelineConfig) -> F.Column:
    return match_key(F.col(col_name)).isin([s[0] for s in cfg.states])


def surgeon_candidates(staging: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Staging rows that can name a surgeon: a non-blank name and a US state."""
    return staging.filter((F.length(F.trim(F.col("surgeon_name"))) > 0) & _us_state("state", cfg))


def build_dim_surgeon(staging: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct surgeon rows over six compared columns, numbered densely.

    Rows equal in all six columns (upper-cased, trailing blanks removed) form
    one surgeon row showing the smallest original spelling of each column.
    ``surgeon_key`` follows ascending compared values.  Payments are first
    reduced to distinct spellings with a hash aggregate, so a hot surgeon
    reaches the shuffle once per map task, and the smallest-spelling grouping
    runs on those few rows only."""
    spellings = surgeon_candidates(staging, cfg).select(*SURGEON_COLUMNS).distinct()
    keyed = spellings.select(
        *[match_key(F.col(c)).alias(f"_k_{c}") for c in SURGEON_COLUMNS], *SURGEON_COLUMNS)
    distinct = keyed.groupBy(*[f"_k_{c}" for c in SURGEON_COLUMNS]).agg(
        *[F.min(c).alias(c) for c in SURGEON_COLUMNS])
    numbered = assign_keys(distinct, [f"_k_{c}" for c in SURGEON_COLUMNS], "surgeon_key")
    return numbered.select(F.col("surgeon_key").cast("int").alias("surgeon_key"), *SURGEON_COLUMNS)


# ------------------------------------------------------------------ fact

@dataclass
class Dimensions:
    company: DataFrame
    geography: DataFrame
    date: DataFrame
    surgeon: DataFrame


def build_dimensions(staging: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> Dimensions:
    spark = staging.sparkSession
    return Dimensions(build_dim_company(spark, cfg), build_dim_geography(spark, cfg),
                      build_dim_date(spark, cfg), build_dim_surgeon(staging, cfg))


def _surgeon_match_keys(match: str) -> tuple[str, ...]:
    if match == NAME_STATE:
        return ("surgeon_name", "state")
    if match == FULL:
        return SURGEON_COLUMNS
    raise ValueError(f"unknown match mode {match!r}")


def star_rows(staging: DataFrame, dims: Dimensions, match: str = NAME_STATE,
              surgeon_attributes: bool = True) -> DataFrame:
    """Fact rows with the attributes of their dimension rows, without ``payment_key``.

    Payments with amount > 0 are looked up in the company (exact name), the
    geography (state), the calendar (``yyyyMMdd`` key) and the surgeon
    dimension (by ``match``).  Unmatched payments drop out; with ``name_state``
    a payment matching k surgeon rows appears k times.  Carrying the dimension
    attributes here saves joining the fact back to its dimensions for reports.
    """
    match_cols = _surgeon_match_keys(match)
    # Payments without a surgeon name match no surgeon: keep them out of the join.
    pay = staging.filter((F.col("payment_usd") > 0) & (F.trim("surgeon_name") != ""))
    pay = pay.withColumn("_date_key", date_key(F.col("payment_date")).cast("int"))
    pay = pay.withColumn("_state_key", match_key(F.col("state")))
    for c in match_cols:
        pay = pay.withColumn(f"_m_{c}", match_key(F.col(c)))

    company = dims.company.select("company_key", "company_name", "is_focal")
    geo = dims.geography.select("geo_key", F.col("state").alias("_state_key"), "region", "sales_district")
    cal = dims.date.select(F.col("date_key").alias("_date_key"), "full_date")
    surgeon_cols = ["surgeon_key"] + ([f"_s_{c}" for c in SURGEON_COLUMNS] if surgeon_attributes else [])
    surgeon = dims.surgeon.select(
        *[match_key(F.col(c)).alias(f"_m_{c}") for c in match_cols],
        "surgeon_key", *[F.col(c).alias(f"_s_{c}") for c in SURGEON_COLUMNS])
    surgeon = surgeon.select(*[f"_m_{c}" for c in match_cols], *surgeon_cols)

    rows = (pay.join(F.broadcast(company), "company_name")
               .join(F.broadcast(geo), "_state_key")
               .join(F.broadcast(cal), "_date_key"))
    rows = rows.join(surgeon, [f"_m_{c}" for c in match_cols])
    out = rows.withColumn("date_key", F.col("_date_key"))
    if surgeon_attributes:
        for c in SURGEON_COLUMNS:
            out = out.withColumn(c, F.col(f"_s_{c}"))
    return out.drop(*[c for c in out.columns if c.startswith(("_m_", "_s_"))], "_date_key", "_state_key")


def build_fact(staging: DataFrame, dims: Dimensions, match: str = NAME_STATE) -> DataFrame:
    """The payment fact with ``payment_key`` numbered 1..n by (record_id,
    surgeon_key), ties broken by the other fact columns."""
    rows = star_rows(staging, dims, match, surgeon_attributes=False)
    fact = rows.select(*[c for c in FACT_COLUMNS if c != "payment_key"])
    keyed = assign_keys(fact, list(FACT_KEY_ORDER), "payment_key")
    return keyed.select(*FACT_COLUMNS)


def star_view(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """The fact joined to its four dimensions on their keys, one row per fact row."""
    company = dims.company.select("company_key", "company_name", "is_focal")
    geo = dims.geography.select("geo_key", "region", "sales_district")
    cal = dims.date.select("date_key", "full_date")
    rows = (fact.join(F.broadcast(company), "company_key")
                .join(F.broadcast(geo), "geo_key")
                .join(F.broadcast(cal), "date_key"))
    rows = rows.join(dims.surgeon, "surgeon_key")
    return rows.select(*STAR_VIEW_COLUMNS)


def keyed_star_view(staging: DataFrame, dims: Dimensions, match: str = NAME_STATE) -> DataFrame:
    """Star view rows with ``payment_key``: the narrow fact is numbered first
    (the sort moves only fact columns), then joined to its dimensions by key."""
    return star_view(build_fact(staging, dims, match), dims)
