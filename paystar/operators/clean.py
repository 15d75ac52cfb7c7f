"""Cleaning transforms of export rows.

Each function takes export rows with their source column names and returns a
DataFrame; none of them triggers an action.  Column names are resolved per
input frame, so a frame in the older header layout is cleaned from its own
columns.  All matching is done with native expressions (``rlike``,
``contains``, ``CASE WHEN``) that Catalyst compiles once per task.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystar import config as C
from paystar.config import DEFAULT_CONFIG, PipelineConfig
from paystar.functions import (
    parse_mdy_date, parse_usd, strip_ws, title_case, upper_stripped,
)


def first_present(df: DataFrame, names: Sequence[str]) -> str | None:
    """The first of ``names`` that is a column of ``df``."""
    for n in names:
        if n in df.columns:
            return n
    return None


def _col_or(df: DataFrame, name: str | None, default: Column) -> Column:
    return F.col(name) if name and name in df.columns else default


# ---------------------------------------------------------------- predicates

def _payer_upper(payer: Column) -> Column:
    """Upper-cased payer name, null as ''.  Outer blanks are left in place:
    every rule looks for its keywords anywhere in the name, so they cannot
    change a match, and stripping them would cost a regular expression per row."""
    return F.upper(F.coalesce(payer, F.lit("")))


def maker_predicate(df: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> Column:
    """True when the payer name contains any orthopedic-maker keyword."""
    pattern = "|".join(cfg.maker_keywords)
    return _payer_upper(F.col(C.PAYER_NAME)).rlike(pattern)


def specialty_predicate(df: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> Column:
    """True when the layout's specialty column holds an orthopedic-related word,
    case-sensitively.  A frame with no specialty column passes whole."""
    spec = first_present(df, C.SPECIALTY_COLUMNS)
    if spec is None:
        return F.lit(True)
    pattern = "|".join(re.escape(k) for k in cfg.specialty_keywords)
    return F.coalesce(F.col(spec).rlike(pattern), F.lit(False))


def filter_manufacturers(df: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    return df.filter(maker_predicate(df, cfg))


def filter_specialties(df: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    return df.filter(specialty_predicate(df, cfg))


def filter_orthopedic(df: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Maker and specialty filters together, as one scan-side predicate."""
    return df.filter(maker_predicate(df, cfg) & specialty_predicate(df, cfg))


# ----------------------------------------------------------------- mappers

def company_label(payer: Column, cfg: PipelineConfig = DEFAULT_CONFIG) -> Column:
    """Ordered keyword rules from payer name to company label; first match wins."""
    p = _payer_upper(payer)
    expr = None
    for rule in cfg.company_rules:
        if rule.all_of:
            cond = None
            for k in rule.all_of:
                c = p.contains(k)
                cond = c if cond is None else cond & c
        else:
            cond = None
            for k in rule.any_of:
                c = p.contains(k)
                cond = c if cond is None else cond | c
        expr = F.when(cond, rule.label) if expr is None else expr.when(cond, rule.label)
    return expr.otherwise(C.FALLBACK_COMPANY)


def payment_type_bucket(nature: Column, cfg: PipelineConfig = DEFAULT_CONFIG) -> Column:
    """Ordered substring rules from nature of payment to a bucket; null is Other."""
    t = F.lower(F.coalesce(nature, F.lit("none")))
    expr = None
    for label, words in cfg.payment_type_rules:
        cond = None
        for w in words:
            c = t.contains(w)
            cond = c if cond is None else cond | c
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(C.FALLBACK_PAYMENT_TYPE)


def standardize_companies(df: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    return df.withColumn("company_name", company_label(F.col(C.PAYER_NAME), cfg))


def bucket_payment_types(df: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    return df.withColumn("payment_type", payment_type_bucket(F.col(C.NATURE), cfg))


def derive_payment_dates(df: DataFrame) -> DataFrame:
    d = parse_mdy_date(F.col(C.PAYMENT_DATE))
    return (df.withColumn("payment_date", d)
              .withColumn("payment_year", F.year("payment_date"))
              .withColumn("payment_month", F.month("payment_date"))
              .withColumn("payment_quarter", F.quarter("payment_date")))


def parse_amounts(df: DataFrame) -> DataFrame:
    return df.withColumn("payment_usd", parse_usd(F.col(C.AMOUNT)))


def normalize_locations(df: DataFrame) -> DataFrame:
    return (df.withColumn("state", upper_stripped(F.col(C.STATE)))
              .withColumn("city", strip_ws(title_case(F.coalesce(F.col(C.CITY), F.lit(""))))))


def recipient_columns(df: DataFrame) -> dict[str, Column]:
    """Surgeon name, specialty, NPI, hospital and device, resolved from the
    frame's own header layout."""
    first = _col_or(df, first_present(df, C.FIRST_NAME_COLUMNS), F.lit(None).cast("string"))
    last = _col_or(df, first_present(df, C.LAST_NAME_COLUMNS), F.lit(None).cast("string"))
    spec = _col_or(df, first_present(df, C.SPECIALTY_COLUMNS), F.lit(None).cast("string"))
    blank = F.lit("")
    return {
        "surgeon_name": strip_ws(F.concat(F.coalesce(first, blank), F.lit(" "), F.coalesce(last, blank))),
        "specialty": strip_ws(F.coalesce(spec, F.lit("Unknown"))),
        "npi": F.coalesce(_col_or(df, C.LEGACY_NPI, blank), blank),
        "hospital_name": strip_ws(F.coalesce(_col_or(df, C.HOSPITAL, blank), blank)),
        "device_name": strip_ws(F.coalesce(_col_or(df, C.LEGACY_DEVICE, blank), blank)),
    }


def normalize_recipients(df: DataFrame) -> DataFrame:
    return df.withColumns(recipient_columns(df))


def valid_payment_predicate(cfg: PipelineConfig = DEFAULT_CONFIG) -> Column:
    """Positive amount, a date, a two-character state and a year in range."""
    lo, hi = cfg.valid_years
    return (F.col("payment_usd").isNotNull() & (F.col("payment_usd") > 0)
            & F.col("payment_date").isNotNull()
            & (F.length("state") == 2)
            & F.col("payment_year").between(lo, hi))


def filter_valid_payments(df: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    return df.filter(valid_payment_predicate(cfg))


def clean_columns(df: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> dict[str, Column]:
    """The 15 staging columns as expressions over one export frame."""
    d = parse_mdy_date(F.col(C.PAYMENT_DATE))
    rec = recipient_columns(df)
    return {
        "company_name": company_label(F.col(C.PAYER_NAME), cfg),
        "surgeon_name": rec["surgeon_name"],
        "npi": rec["npi"],
        "specialty": rec["specialty"],
        "city": strip_ws(title_case(F.coalesce(F.col(C.CITY), F.lit("")))),
        "state": upper_stripped(F.col(C.STATE)),
        "hospital_name": rec["hospital_name"],
        "payment_date": d,
        "payment_year": F.year(d),
        "payment_month": F.month(d),
        "payment_quarter": F.quarter(d),
        "payment_usd": parse_usd(F.col(C.AMOUNT)),
        "payment_type": payment_type_bucket(F.col(C.NATURE), cfg),
        "device_name": rec["device_name"],
        "record_id": F.col(C.RECORD_ID),
    }


def project_staging(df: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Clean one export frame into the 15 staging columns, in table order."""
    cols = clean_columns(df, cfg)
    return df.select(*[cols[c].alias(c) for c in C.STAGING_COLUMNS])


def clean_and_validate(df: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Filtered export rows to staging rows: clean, then keep valid payments."""
    return project_staging(df, cfg).filter(valid_payment_predicate(cfg))
