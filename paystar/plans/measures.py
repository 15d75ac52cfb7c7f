"""Dashboard measures over star rows.

Each measure is a grouped aggregate followed, where it needs one, by a window
over the aggregated rows.  The windows are partitioned so that each partition
holds a bounded number of rows: years of one state or district, months of one
company, the payment types of one group, or the companies of one year.  Prior
periods are looked up with ``rangeBetween`` frames on the period number, so a
missing period yields null rather than the row before it.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paystar.config import PAYMENT_TYPES
from paystar.functions import growth_pct, rounded_pct, share_pct
from paystar.operators.ranking import rank_within

COMPANY_YEAR = ("company_name", "payment_year")
# Type of summed amounts; a window sum of one such total is cast back to it.
MONEY_TOTAL = "decimal(24,2)"


def _where(star: DataFrame, where: Column | None) -> DataFrame:
    return star if where is None else star.filter(where)


def money_sum(column: str = "payment_usd") -> Column:
    """Exact sum of amounts as decimal(24,2), for payment rows and cube rows alike."""
    return F.sum(column).cast(MONEY_TOTAL)


def record_count(rows: DataFrame) -> Column:
    """Rows represented: the row count of payment rows, or the sum of a cube's
    ``records`` column."""
    return F.sum("records").cast("long") if "records" in rows.columns else F.count(F.lit(1))


# Grain of the reporting cube: every measure that only adds amounts and counts
# rows by these columns can read the cube instead of payment rows.
CUBE_GRAIN = ("company_name", "is_focal", "payment_year", "payment_month", "state", "region", "sales_district",
              "payment_type")


def payment_cube(star: DataFrame) -> DataFrame:
    """Star rows summed to the reporting grain: amount and rows per cell.  Its
    size is bounded by companies x months x states x payment types, not by
    payments."""
    return star.groupBy(*CUBE_GRAIN).agg(money_sum().alias("payment_usd"),
                                         F.count(F.lit(1)).alias("records"))


def kpi_summary(star: DataFrame, by: Sequence[str] = COMPANY_YEAR, where: Column | None = None) -> DataFrame:
    """Total payments, payment records and unique surgeon keys per group."""
    return _where(star, where).groupBy(*by).agg(
        money_sum().alias("total_payments"),
        F.count(F.lit(1)).alias("payment_records"),
        F.countDistinct("surgeon_key").alias("unique_surgeons"))


def _prior_year(total: str, key: Sequence[str], year: str = "payment_year") -> Column:
    """The same key's ``total`` for ``year`` - 1, null when that year has no row."""
    w = Window.partitionBy(*key).orderBy(F.col(year)).rangeBetween(-1, -1)
    return F.sum(total).over(w).cast(MONEY_TOTAL)


def yearly_growth(star: DataFrame, level: str, company: str | None = "Stryker") -> DataFrame:
    """Yearly total per ``level`` value (state or sales district) with the prior
    year's total and the growth in dollars and percent."""
    rows = star if company is None else star.filter(F.col("company_name") == company)
    totals = rows.groupBy(level, "payment_year").agg(money_sum().alias("total_usd"))
    out = totals.withColumn("prior_year_usd", _prior_year("total_usd", [level]))
    return out.select(
        level, "payment_year", "total_usd", "prior_year_usd",
        (F.col("total_usd") - F.col("prior_year_usd")).alias("yoy_growth_usd"),
        growth_pct(F.col("total_usd"), F.col("prior_year_usd")).alias("yoy_growth_pct"))


def territory_scorecard(star: DataFrame, company: str = "Stryker", level: str = "state") -> DataFrame:
    if level not in ("state", "sales_district"):
        raise ValueError(f"unknown territory level {level!r}")
    return yearly_growth(star, level, company)


def payment_mix(star: DataFrame, by: Sequence[str] = COMPANY_YEAR) -> DataFrame:
    """Total, records and share of the group's total for each payment type."""
    g = star.groupBy(*by, "payment_type").agg(money_sum().alias("total_usd"),
                                              record_count(star).alias("records"))
    group_total = F.sum("total_usd").over(Window.partitionBy(*by))
    return g.withColumn("pct_of_group", share_pct(F.col("total_usd"), group_total))


# Award tiers, highest first: (label, multiple of the quota actual must reach).
QUOTA_TIERS = (("President's Club", "1.10"), ("At Quota", "1.00"))
BELOW_QUOTA = "Below Quota"


def growth_factor(growth: str) -> Column:
    """1 + growth as an exact decimal literal."""
    factor = Decimal(1) + Decimal(growth)
    scale = max(2, -factor.as_tuple().exponent)
    return F.lit(str(factor)).cast(f"decimal({scale + 2},{scale})")


def quota_attainment(star: DataFrame, company: str = "Stryker", by: str = "sales_district",
                     growth: str = "0.08", tiers: Sequence[tuple[str, str]] = QUOTA_TIERS) -> DataFrame:
    """Attainment against a quota of ``growth`` over the prior year's total.

    quota = prior x (1 + growth) exactly; attainment = actual / quota x 100
    rounded half up to 1 decimal; the tier compares actual with multiples of
    the quota exactly, highest tier first.  With no prior year every quota
    column is null."""
    rows = star.filter(F.col("company_name") == company)
    totals = rows.groupBy(by, "payment_year").agg(money_sum().alias("actual_usd"))
    totals = totals.withColumn("prior_year_usd", _prior_year("actual_usd", [by]))
    quota = (F.col("prior_year_usd") * growth_factor(growth)).cast("decimal(28,4)")
    out = totals.withColumn("quota_usd", quota)
    tier = None
    for label, mult in tiers:
        cond = F.col("actual_usd") >= F.col("quota_usd") * F.lit(mult).cast("decimal(6,4)")
        tier = F.when(cond, label) if tier is None else tier.when(cond, label)
    tier = F.when(F.col("quota_usd").isNotNull(), tier.otherwise(BELOW_QUOTA))
    return out.select(
        by, "payment_year", "actual_usd", "prior_year_usd", "quota_usd",
        (F.col("actual_usd") - F.col("quota_usd")).cast("decimal(29,4)").alias("gap_to_quota_usd"),
        rounded_pct(F.col("actual_usd"), F.col("quota_usd")).alias("attainment_pct"),
        tier.alias("quota_tier"))


def monthly_group_totals(star: DataFrame, by: Sequence[str] = ("company_name",)) -> DataFrame:
    return star.groupBy(*by, "payment_year", "payment_month").agg(money_sum().alias("monthly_total"))


def ytd_payments(star: DataFrame, by: Sequence[str] = ("company_name",), where: Column | None = None) -> DataFrame:
    """Monthly total and the running total that restarts each calendar year;
    each window holds at most the twelve months of one group and year."""
    m = monthly_group_totals(_where(star, where), by)
    w = (Window.partitionBy(*by, "payment_year").orderBy("payment_month")
         .rowsBetween(Window.unboundedPreceding, 0))
    return m.withColumn("ytd_total", F.sum("monthly_total").over(w).cast(MONEY_TOTAL))


def yoy_growth(star: DataFrame, years: Sequence[int] | None = None,
               by: Sequence[str] = ("company_name",)) -> DataFrame:
    """Per group and month: the same calendar month a year earlier, looked up
    over all data, then the growth; the year filter applies afterwards."""
    m = monthly_group_totals(star, by).withColumnRenamed("monthly_total", "total_usd")
    w = Window.partitionBy(*by, "payment_month").orderBy("payment_year").rangeBetween(-1, -1)
    out = m.withColumn("prior_year_usd", F.sum("total_usd").over(w).cast(MONEY_TOTAL))
    out = out.select(
        *by, "payment_year", "payment_month", "total_usd", "prior_year_usd",
        (F.col("total_usd") - F.col("prior_year_usd")).alias("yoy_growth_usd"),
        growth_pct(F.col("total_usd"), F.col("prior_year_usd")).alias("yoy_growth_pct"))
    return out if years is None else out.filter(F.col("payment_year").isin(list(years)))


def rolling_12_month_avg(star: DataFrame, by: Sequence[str] = ("company_name",),
                         where: Column | None = None) -> DataFrame:
    """Mean of the monthly totals present in this and the 11 calendar months before."""
    m = monthly_group_totals(_where(star, where), by)
    idx = F.col("payment_year") * 12 + F.col("payment_month")
    w = Window.partitionBy(*by).orderBy(idx).rangeBetween(-11, 0)
    return m.withColumn("rolling_avg", F.round(F.avg("monthly_total").over(w), 6).cast("decimal(28,6)"))


def market_share(star: DataFrame, company: str | None = None, by: Sequence[str] = ("payment_year",),
                 where: Column | None = None) -> DataFrame:
    """Each company's share of all companies' payments per group (default: per
    year); a company filter applies after the shares are computed.  Each window
    holds the companies of one group."""
    totals = _where(star, where).groupBy(*by, "company_name").agg(money_sum().alias("total_usd"))
    market = F.sum("total_usd").over(Window.partitionBy(*by)).cast(MONEY_TOTAL)
    out = (totals.withColumn("market_total_usd", market)
                 .withColumn("share_pct", share_pct(F.col("total_usd"), F.col("market_total_usd"))))
    return out if company is None else out.filter(F.col("company_name") == company)


def rank_by_total(star: DataFrame, entity: Sequence[str], by: Sequence[str] = COMPANY_YEAR,
                  where: Column | None = None, rank_col: str = "rank") -> DataFrame:
    """Total per ``entity`` within each ``by`` group, ranked descending (ties
    share a rank, gaps follow).  Large groups are ranked in distributed form."""
    totals = _where(star, where).groupBy(*by, *entity).agg(money_sum().alias("total_usd"))
    return rank_within(totals, by, "total_usd", rank_col, tiebreak=list(entity))


def surgeon_rank_by_total(star: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Surgeon rows ranked by total within each company and year.  A surgeon
    key has one name (and state), so they are grouping keys, not minimums."""
    return rank_by_total(star, ["surgeon_key", "surgeon_name", *extra_keys], rank_col="surgeon_rank")


def surgeon_concentration(star: DataFrame, k: int = 25) -> DataFrame:
    """How concentrated each company's yearly payments are in its top surgeon
    accounts: surgeon keys paid, the total, the total of the surgeon keys
    ranked k or better (ties included) and its share of the total."""
    ranked = surgeon_rank_by_total(star)
    return ranked.groupBy("company_name", "payment_year").agg(
        F.count(F.lit(1)).alias("surgeons"),
        F.sum("total_usd").cast(MONEY_TOTAL).alias("total_usd"),
        F.coalesce(F.sum(F.when(F.col("surgeon_rank") <= k, F.col("total_usd"))), F.lit(0)).cast(MONEY_TOTAL)
        .alias("top_total_usd"),
    ).withColumn("top_share_pct", share_pct(F.col("top_total_usd"), F.col("total_usd")))


def district_rank_by_total(star: DataFrame) -> DataFrame:
    """Sales districts ranked by total within each company and year; a group
    holds at most one row per district of the geography seed, so a window."""
    totals = star.groupBy("company_name", "payment_year", "sales_district").agg(money_sum().alias("total_usd"))
    w = Window.partitionBy(*COMPANY_YEAR).orderBy(F.col("total_usd").desc())
    return totals.withColumn("district_rank", F.rank().over(w))


def gold_rows(star_view_rows: DataFrame, company: str = "Stryker") -> DataFrame:
    """The company's star-view rows with a ``year_quarter`` label such as 2023-Q1."""
    rows = star_view_rows.filter(F.col("company_name") == company)
    yq = F.concat(F.col("payment_year").cast("string"), F.lit("-Q"), F.col("payment_quarter").cast("string"))
    return rows.select(
        "payment_key", "record_id", "full_date", "payment_year", "payment_quarter", yq.alias("year_quarter"),
        "payment_usd", "payment_type", "device_name", "surgeon_name", "specialty", "city", "state",
        "hospital_name", "region", "sales_district", "company_name")


def payments_by_state(gold: DataFrame) -> DataFrame:
    """Total and records per state of the gold table."""
    return gold.groupBy("state").agg(money_sum().alias("total_usd"), record_count(gold).alias("records"))


def type_shares(star: DataFrame, by: Sequence[str], types: Sequence[str] = PAYMENT_TYPES) -> DataFrame:
    """Per group, the percent of its total paid as each payment type (0 when absent)."""
    pivoted = star.groupBy(*by).pivot("payment_type", list(types)).agg(F.sum("payment_usd"))
    total = None
    for t in types:
        c = F.coalesce(F.col(f"`{t}`"), F.lit(0))
        total = c if total is None else total + c
    out = pivoted.withColumn("_total", total)
    for t in types:
        out = out.withColumn(f"_pct_{t}", F.coalesce(share_pct(F.coalesce(F.col(f"`{t}`"), F.lit(0)),
                                                               F.col("_total")), F.lit(0.0)))
    return out.select(*by, *[F.col(f"`_pct_{t}`").alias(f"_pct_{t}") for t in types])
