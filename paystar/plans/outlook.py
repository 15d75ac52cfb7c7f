"""Payments that stand out, and payments to come."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paystar.operators.keys import ensure_checkpoint_dir
from paystar.operators.medians import medians

LIMIT = 3.5
#: Scales the median deviation of normally distributed values to their standard deviation.
NORMAL = 0.6745


def unusual_payments(staging: DataFrame, limit: float = LIMIT) -> DataFrame:
    """Payments far above what the same company usually pays for the same purpose.

    Amounts are compared by their logarithm with the median of their company and
    payment type; ``score`` is the distance in robust standard deviations.
    Repeated rows count, and are listed, each.  Groups in which half of all
    payments are equal have no spread and list none."""
    by = ["company_name", "payment_type"]
    paid = staging.filter("payment_usd > 0").withColumn("_log", F.log(F.col("payment_usd").cast("double")))
    amounts = paid.groupBy(*by, "_log").agg(F.count(F.lit(1)).alias("n"))
    centres = medians(amounts, by, "_log", "n", "centre")
    apart = amounts.join(F.broadcast(centres), by).withColumn("apart", F.abs(F.col("_log") - F.col("centre")))
    usual = centres.join(medians(apart, by, "apart", "n", "spread"), by).filter("spread > 0")
    score = F.lit(NORMAL) * (F.col("_log") - F.col("centre")) / F.col("spread")
    return (paid.join(F.broadcast(usual), by).withColumn("score", score).filter(F.col("score") > limit)
            .select("record_id", *by, "surgeon_name", "state", "payment_date", "payment_usd",
                    F.exp("centre").alias("typical_usd"), "score"))


def quota_forecast(fact: DataFrame, dim_company: DataFrame, dim_geography: DataFrame, year: int = 2023,
                   growth_quota: str = "1.08") -> DataFrame:
    """Monthly forecast per sales district of the focal company for ``year``, from the two years before.

    A district's forecast is its median month, after the season is taken out,
    times the season.  The season is a month's share of all districts' payments
    in the history, moved half-way to an even one: single large payments weigh on
    it otherwise.  Districts and months are few, whatever the size of the fact."""
    money = "decimal(24,2)"
    focal = dim_company.filter("is_focal").select("company_key")
    monthly = (fact.select("company_key", "geo_key", "payment_year", "payment_month", "payment_usd")
               .filter(F.col("payment_year").between(year - 2, year)).join(F.broadcast(focal), "company_key")
               .join(F.broadcast(dim_geography.select("geo_key", "sales_district")), "geo_key")
               .groupBy("sales_district", "payment_year", "payment_month").agg(F.sum("payment_usd").cast(money).alias("usd")))
    ensure_checkpoint_dir(fact.sparkSession)
    monthly = monthly.checkpoint()  # a few hundred rows, read several times below
    districts = monthly.filter(F.col("payment_year") < year).select("sales_district").distinct()
    months = F.explode(F.sequence(F.lit(0), F.lit(35))).alias("k")
    grid = (districts.select("sales_district", months)
            .select("sales_district", (F.floor(F.col("k") / 12) + year - 2).cast("int").alias("payment_year"),
                    (F.col("k") % 12 + 1).alias("payment_month"))
            .join(monthly, ["sales_district", "payment_year", "payment_month"], "left")
            .withColumn("usd", F.coalesce("usd", F.lit(0).cast(money))))
    history = grid.filter(F.col("payment_year") < year)
    of_month = history.groupBy("payment_month").agg(F.sum("usd").cast("double").alias("usd"))
    season = of_month.select("payment_month", (
        0.5 + 0.5 * F.col("usd") / F.avg("usd").over(Window.partitionBy())).alias("season"))
    level = (history.join(season, "payment_month").groupBy("sales_district")
             .agg(F.median(F.col("usd").cast("double") / F.col("season")).alias("level"),
                  (F.sum(F.when(F.col("payment_year") == year - 1, F.col("usd")).otherwise(0)).cast(money)
                   * F.lit(growth_quota).cast("decimal(3,2)")).cast("decimal(28,4)").alias("quota_usd")))
    usd_of = lambda y: F.max(F.when(F.col("payment_year") == y, F.col("usd"))).cast(money)
    months = (grid.groupBy("sales_district", "payment_month").agg(usd_of(year).alias("actual_usd"), usd_of(year - 1).alias("prior_year_usd"))
              .join(season, "payment_month").join(level, "sales_district")
              .withColumn("forecast_usd", F.col("level") * F.col("season")))
    expected = F.sum("forecast_usd").over(Window.partitionBy("sales_district"))
    return months.select(
        "sales_district", F.make_date(F.lit(year), "payment_month", F.lit(1)).alias("month_start"), "forecast_usd", "actual_usd",
        "prior_year_usd", "quota_usd",
        F.when(F.col("quota_usd") != 0, expected * 100 / F.col("quota_usd").cast("double")).alias("expected_attainment_pct"))
