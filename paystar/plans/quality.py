"""Checks of the staging table and the loaded star.

Counts that compare two large tables (staging rows missing from the fact, fact
keys missing from a dimension) first pre-aggregate each side to one row per key,
so a key repeated across many rows (a hot surgeon, a repeated record) is
shuffled once per map task instead of once per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystar.functions import match_key, parse_mdy_date, parse_usd


def verify_staging_profile(staging: DataFrame) -> DataFrame:
    """Per company: records, total paid and earliest and latest payment year."""
    return (staging.groupBy("company_name").agg(
                F.count(F.lit(1)).alias("records"), F.sum("payment_usd").alias("total_usd"),
                F.min("payment_year").alias("earliest_year"), F.max("payment_year").alias("latest_year"))
            .orderBy(F.col("total_usd").desc(), "company_name"))


def verify_staging_key_nulls(staging: DataFrame) -> DataFrame:
    """Null counts of the staging key columns; all are 0 after a clean ingest."""
    return staging.agg(
        F.count_if(F.col("company_name").isNull()).alias("null_company"),
        F.count_if(F.col("payment_usd").isNull()).alias("null_amount"),
        F.count_if(F.col("state").isNull()).alias("null_state"),
        F.count_if(F.col("payment_date").isNull()).alias("null_date"))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Labelled row counts, one row per table, in the order given."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _rows_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key with its row count: a partial aggregate before any shuffle."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))


def reconcile_load(staging: DataFrame, fact: DataFrame, attention_pct: float = 10.0) -> DataFrame:
    """Staging rows whose record id is in no fact row, their share, the
    attention flag, and fact rows in excess of matched staging rows.

    Both sides are first reduced to one row per record id, then joined on it,
    so a record repeated many times is shuffled once per map task."""
    staged = staging.groupBy("record_id").agg(F.count(F.lit(1)).alias("_staged"))
    loaded = fact.groupBy("record_id").agg(F.count(F.lit(1)).alias("_loaded"))
    totals = staged.join(loaded, "record_id", "full").agg(
        F.coalesce(F.sum("_staged"), F.lit(0)).alias("staging_rows"),
        F.coalesce(F.sum("_loaded"), F.lit(0)).alias("fact_rows"),
        F.coalesce(F.sum(F.when(F.col("_loaded").isNull(), F.col("_staged"))), F.lit(0)).alias("unmatched_rows"))
    pct = F.round(F.try_divide(F.col("unmatched_rows").cast("decimal(20,0)") * 100,
                               F.col("staging_rows").cast("decimal(20,0)")), 1).cast("double")
    return totals.select(
        F.col("staging_rows").cast("long").alias("staging_rows"),
        F.col("fact_rows").cast("long").alias("fact_rows"),
        F.col("unmatched_rows").cast("long").alias("unmatched_rows"),
        pct.alias("unmatched_pct"),
        (pct > attention_pct).alias("needs_attention"),
        (F.col("fact_rows") - (F.col("staging_rows") - F.col("unmatched_rows"))).cast("long")
        .alias("excess_fact_rows"))


def etl_company_totals(fact: DataFrame, dim_company: DataFrame) -> DataFrame:
    """Per company with fact rows: records, total paid and distinct surgeon keys."""
    per_key = fact.groupBy("company_key").agg(
        F.count(F.lit(1)).alias("records"), F.sum("payment_usd").alias("total_usd"),
        F.countDistinct("surgeon_key").alias("unique_surgeons"))
    return (per_key.join(F.broadcast(dim_company.select("company_key", "company_name")), "company_key")
                   .select("company_name", "records", "total_usd", "unique_surgeons")
                   .orderBy(F.col("total_usd").desc(), "company_name"))


@dataclass
class StarTables:
    dim_company: DataFrame
    dim_surgeon: DataFrame
    dim_geography: DataFrame
    dim_date: DataFrame
    fact_payments: DataFrame


PRIMARY_KEYS = (("dim_company", "company_key"), ("dim_surgeon", "surgeon_key"),
                ("dim_geography", "geo_key"), ("dim_date", "date_key"), ("fact_payments", "payment_key"))
FOREIGN_KEYS = (("company_key", "dim_company"), ("surgeon_key", "dim_surgeon"),
                ("geo_key", "dim_geography"), ("date_key", "dim_date"))
NOT_NULL = (("dim_company", "company_name"), ("dim_geography", "state"), ("dim_date", "full_date"),
            ("fact_payments", "company_key"), ("fact_payments", "surgeon_key"), ("fact_payments", "geo_key"),
            ("fact_payments", "date_key"), ("fact_payments", "payment_usd"))
# Column length limits of the warehouse schema, in characters.
MAX_LENGTHS = (
    ("dim_company", "company_name", 100), ("dim_company", "company_tier", 30),
    ("dim_surgeon", "surgeon_name", 200), ("dim_surgeon", "npi", 20), ("dim_surgeon", "specialty", 500),
    ("dim_surgeon", "city", 100), ("dim_surgeon", "state", 2), ("dim_surgeon", "hospital_name", 300),
    ("dim_geography", "state", 2), ("dim_geography", "state_name", 50), ("dim_geography", "region", 30),
    ("dim_geography", "sales_district", 50),
    ("dim_date", "quarter_name", 8), ("dim_date", "month_name", 12), ("dim_date", "month_short", 4),
    ("fact_payments", "payment_type", 50), ("fact_payments", "device_name", 300),
    ("fact_payments", "record_id", 50),
)


def _unpivot(counts: DataFrame, table: str, labels: list[tuple[str, str, str]]) -> DataFrame:
    """One-row aggregate (one column per rule) to rows of (table, rule, column, violations)."""
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(column).alias("column"),
                 F.coalesce(F.col(alias), F.lit(0)).cast("long").alias("violations"))
        for alias, rule, column in labels])).alias("v")).select("v.*")


def check_constraints(star: StarTables) -> DataFrame:
    """Rows breaking each key, reference, not-null and length rule, one row per
    rule and column, zero counts included.

    Each table is read at most three times however many rules it has: one
    aggregation counts every not-null and length rule, one grouping by the
    primary key finds shared keys, and for the fact one pass turns the four
    foreign keys into (column, key, rows) triples that are anti-joined with all
    dimension keys at once."""
    tables = {"dim_company": star.dim_company, "dim_surgeon": star.dim_surgeon,
              "dim_geography": star.dim_geography, "dim_date": star.dim_date,
              "fact_payments": star.fact_payments}
    parts = []
    for table, key in PRIMARY_KEYS:
        per_key = _rows_per_key(tables[table], key)
        v = per_key.agg(F.sum(F.when(F.col(key).isNull() | (F.col("_n") > 1), F.col("_n")).otherwise(0))
                        .alias("pk"))
        parts.append(_unpivot(v, table, [("pk", "primary_key", key)]))

    fact = star.fact_payments
    pairs = fact.select(F.explode(F.array(*[
        F.struct(F.lit(key).alias("_col"), F.col(key).cast("long").alias("_key")) for key, _ in FOREIGN_KEYS
    ])).alias("p")).select("p.*")
    per_key = pairs.groupBy("_col", "_key").agg(F.count(F.lit(1)).alias("_n"))
    known = None
    for key, dim in FOREIGN_KEYS:
        k = tables[dim].select(F.lit(key).alias("_col"), F.col(key).cast("long").alias("_key")) \
            .filter(F.col("_key").isNotNull()).distinct()
        known = k if known is None else known.unionByName(k)
    missing = per_key.join(known, ["_col", "_key"], "left_anti")
    fk = missing.groupBy("_col").agg(F.sum("_n").alias("_missing"))
    expected = fact.sparkSession.createDataFrame([(key,) for key, _ in FOREIGN_KEYS], "_col string")
    parts.append(expected.join(fk, "_col", "left").select(
        F.lit("fact_payments").alias("table_name"), F.lit("foreign_key").alias("rule"),
        F.col("_col").alias("column"), F.coalesce(F.col("_missing"), F.lit(0)).cast("long").alias("violations")))

    for table, df in tables.items():
        labels, aggs = [], []
        for t, column in NOT_NULL:
            if t == table:
                alias = f"nn_{column}"
                aggs.append(F.count_if(F.col(column).isNull()).alias(alias))
                labels.append((alias, "not_null", column))
        for t, column, limit in MAX_LENGTHS:
            if t == table:
                alias = f"len_{column}"
                aggs.append(F.count_if(F.length(F.col(column)) > limit).alias(alias))
                labels.append((alias, "max_length", column))
        if aggs:
            parts.append(_unpivot(df.agg(*aggs), table, labels))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ambiguous_surgeon_matches(staging: DataFrame, dim_surgeon: DataFrame, dim_company: DataFrame) -> DataFrame:
    """Name-and-state pairs matching several surgeon rows, with the payments
    each repeats in a name-and-state load: excess = payments x (rows - 1)."""
    pairs = (dim_surgeon.groupBy(match_key(F.col("surgeon_name")).alias("_name"),
                                 match_key(F.col("state")).alias("_state"))
             .agg(F.min("surgeon_name").alias("surgeon_name"), F.min("state").alias("state"),
                  F.count(F.lit(1)).alias("surgeon_rows"))
             .filter(F.col("surgeon_rows") >= 2))
    pays = (staging.filter(F.col("payment_usd") > 0)
            .join(F.broadcast(dim_company.select("company_name")), "company_name", "left_semi")
            .groupBy(match_key(F.col("surgeon_name")).alias("_name"), match_key(F.col("state")).alias("_state"))
            .agg(F.count(F.lit(1)).alias("payments")))
    out = pairs.join(pays, ["_name", "_state"], "left").withColumn("payments", F.coalesce("payments", F.lit(0)))
    return out.select("surgeon_name", "state", "surgeon_rows", F.col("payments").cast("long").alias("payments"),
                      (F.col("payments") * (F.col("surgeon_rows") - 1)).cast("long").alias("excess_fact_rows"))


def republished_records(exports_rows: DataFrame) -> DataFrame:
    """Record ids published more than once in the exports.

    Corrections are republished under the same record id with another amount,
    change type and a later publication date; the ingest keeps every version,
    so each of these records counts more than once in the totals.  One row per
    such record: the number of versions, distinct readable amounts, first and
    last publication date, and the change type and amount of the latest
    version (ties on the date go to the larger change type, then amount).
    Copies of one record are reduced per map task before the shuffle."""
    rows = exports_rows.select(
        F.col("Record_ID").alias("record_id"), "Change_Type",
        parse_usd(F.col("Total_Amount_of_Payment_USDollars")).alias("usd"),
        parse_mdy_date(F.col("Payment_Publication_Date")).alias("published"))
    g = rows.groupBy("record_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.countDistinct("usd").alias("distinct_amounts"),
        F.min("published").alias("first_published"),
        F.max("published").alias("last_published"),
        F.max(F.struct("published", "Change_Type", "usd")).alias("_latest"))
    return (g.filter(F.col("versions") > 1)
             .select("record_id", "versions", "distinct_amounts", "first_published", "last_published",
                     F.col("_latest.Change_Type").alias("latest_change_type"),
                     F.col("_latest.usd").alias("latest_usd")))


def state_coverage(staging: DataFrame, dim_geography: DataFrame) -> DataFrame:
    """Staged rows and totals per state code and payment year, flagged by
    whether the geography holds the state: codes it lacks (DC, territories,
    military mail) drop out of every star report, and this shows how much."""
    per_state = staging.groupBy("state", "payment_year").agg(
        F.count(F.lit(1)).alias("records"), F.sum("payment_usd").alias("total_usd"))
    known = F.broadcast(dim_geography.select(F.col("state").alias("_geo_state")).withColumn("_known", F.lit(True)))
    out = per_state.join(known, match_key(F.col("state")) == F.col("_geo_state"), "left")
    return out.select("state", "payment_year", "records", "total_usd",
                      F.coalesce(F.col("_known"), F.lit(False)).alias("in_geography"))
