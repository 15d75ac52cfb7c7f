"""The data behind each dashboard page, combining measures on one grain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paystar.config import PAYMENT_TYPES
from paystar.functions import growth_pct, rounded_pct, share_pct
from paystar.plans import measures, reports

# Output column of each payment type's share on the leaderboard page.
TYPE_SHARE_COLUMNS = (
    ("Royalty", "pct_royalty"), ("Consulting", "pct_consulting"), ("Speaking / Education", "pct_speaking"),
    ("Research", "pct_research"), ("Meals & Events", "pct_meals"), ("Travel", "pct_travel"),
    ("Other", "pct_other"),
)


def executive_scorecard(star: DataFrame) -> DataFrame:
    """Per company and year: headline measures, prior-year growth and market share."""
    kpi = measures.kpi_summary(star)
    prior = F.sum("total_payments").over(
        Window.partitionBy("company_name").orderBy("payment_year").rangeBetween(-1, -1)).cast(measures.MONEY_TOTAL)
    market = F.sum("total_payments").over(Window.partitionBy("payment_year"))
    out = kpi.withColumn("prior_year_payments", prior).withColumn("_market", market)
    return out.select(
        "company_name", "payment_year", "total_payments", "payment_records", "unique_surgeons",
        "prior_year_payments",
        (F.col("total_payments") - F.col("prior_year_payments")).alias("yoy_growth_usd"),
        growth_pct(F.col("total_payments"), F.col("prior_year_payments")).alias("yoy_growth_pct"),
        share_pct(F.col("total_payments"), F.col("_market")).alias("market_share_pct"))


def territory(star: DataFrame, gold: DataFrame | None = None, company: str = "Stryker",
              growth: str = "0.08") -> DataFrame:
    """The company's district growth and quota attainment per year, with the
    number of distinct states paid in the district that year, counted on the
    stored gold table when given, else on the company's star rows (the same
    rows)."""
    growth_rows = measures.territory_scorecard(star, company, "sales_district")
    quota = measures.quota_attainment(star, company, "sales_district", growth).select(
        "sales_district", "payment_year", "quota_usd", "attainment_pct", "quota_tier")
    paid = gold if gold is not None else star.filter(F.col("company_name") == company)
    states = paid.groupBy("sales_district", "payment_year").agg(F.countDistinct("state").alias("states_paid"))
    return (growth_rows.join(quota, ["sales_district", "payment_year"])
                       .join(states, ["sales_district", "payment_year"], "left")
                       .select("sales_district", "payment_year", "total_usd", "prior_year_usd", "yoy_growth_pct",
                               "quota_usd", "attainment_pct", "quota_tier",
                               F.coalesce(F.col("states_paid"), F.lit(0)).cast("long").alias("states_paid")))


def leaderboard(star: DataFrame, company: str = "Stryker", year: int = 2023) -> DataFrame:
    """The company's surgeons in ``year`` ranked by total, with the share of
    each payment type in each surgeon's total."""
    rows = star.filter((F.col("company_name") == company) & (F.col("payment_year") == year))
    # Name and state belong to the surgeon key, so they ride along as keys.
    ranked = measures.surgeon_rank_by_total(rows, extra_keys=("state",))
    shares = measures.type_shares(rows, ["surgeon_key"], PAYMENT_TYPES)
    out = ranked.join(shares, "surgeon_key")
    return out.select("surgeon_key", "surgeon_name", "state", "total_usd", "surgeon_rank",
                      *[F.col(f"`_pct_{t}`").alias(name) for t, name in TYPE_SHARE_COLUMNS])


def trend(star: DataFrame, calendar: DataFrame, years: tuple[int, int] = (2021, 2023),
          growth: str = "0.08") -> DataFrame:
    """The monthly trend of every company beside its yearly quota attainment
    (the year's total against the prior year's total x (1 + growth))."""
    monthly = reports.monthly_totals(star, calendar, years)
    trend_rows = reports.monthly_trend(monthly, "rows")
    yearly = star.groupBy("company_name", "payment_year").agg(F.sum("payment_usd").alias("_actual"))
    yearly = yearly.withColumn("_prior", F.sum("_actual").over(
        Window.partitionBy("company_name").orderBy("payment_year").rangeBetween(-1, -1)))
    quota = (F.col("_prior") * measures.growth_factor(growth)).cast("decimal(28,4)")
    yearly = yearly.select(
        "company_name", F.col("payment_year").alias("year"),
        F.col("_actual").alias("year_total"), quota.alias("year_quota_usd"),
        rounded_pct(F.col("_actual"), quota).alias("year_attainment_pct"))
    return (trend_rows.join(yearly, ["company_name", "year"], "left")
                      .orderBy("company_name", "month_start"))
