"""How many surgeons companies pay in any period, for how long, and where.

Surgeons of a month are kept as sets of their keys, one bitmap per company,
month and 32,768 keys.  Sets merge exactly, so the surgeons of a quarter, a
year or the whole market come from the stored sets and payments are read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paystar.functions import growth_pct, match_key

MARKET = "All companies"
MONEY_TOTAL = "decimal(24,2)"


def monthly_surgeon_sets(star: DataFrame) -> DataFrame:
    """The surgeon keys that each company paid in each month, as bitmaps.

    Keys are made distinct first: a surgeon paid often in a month reaches the
    shuffle once per task."""
    paid = star.select("company_name", F.trunc("full_date", "month").alias("month"), "surgeon_key").distinct()
    return (paid.groupBy("company_name", "month", F.bitmap_bucket_number("surgeon_key").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("surgeon_key")).alias("surgeons")))


def reporting_periods(spark: SparkSession, years: tuple[int, int]) -> DataFrame:
    """The months, quarters and years of ``years``, and the twelve months up to each month."""
    lo, hi = years
    last = F.explode(F.sequence(F.make_date(F.lit(lo), F.lit(1), F.lit(1)), F.make_date(F.lit(hi), F.lit(12), F.lit(1)),
                                F.expr("INTERVAL 1 MONTH")))
    month = F.month("last_month")
    kinds = [("month", 1, F.lit(True)), ("quarter", 3, month % 3 == 0), ("year", 12, month == 12), ("12 months", 12, F.lit(True))]
    kind = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.lit(length).alias("length"), ends.alias("ends"))
                               for name, length, ends in kinds]))
    return (spark.range(1).select(last.alias("last_month")).withColumn("_kind", kind).filter("_kind.ends")
            .select(F.col("_kind.name").alias("period_type"),
                    F.add_months("last_month", 1 - F.col("_kind.length")).alias("first_month"), "last_month"))


def surgeons_for_period(sets: DataFrame, periods: DataFrame) -> DataFrame:
    """Distinct surgeons whom each company, and all companies together, paid in each period.

    ``periods`` has ``first_month`` and ``last_month`` (first days of months,
    both included) beside any columns of its own.  Companies without payments
    in a period have no row."""
    by = periods.columns
    months = periods.withColumn("month", F.explode(F.sequence("first_month", "last_month", F.expr("INTERVAL 1 MONTH"))))
    merged = (sets.join(months, "month").groupBy(*by, "company_name", "bucket")
              .agg(F.bitmap_or_agg("surgeons").alias("surgeons")))
    market = merged.groupBy(*by, F.lit(MARKET).alias("company_name"), "bucket").agg(F.bitmap_or_agg("surgeons").alias("surgeons"))
    return (merged.unionByName(market).groupBy(*by, "company_name")
            .agg(F.sum(F.bitmap_count("surgeons")).alias("surgeons")))


def relationship_spells(star: DataFrame, pause: int = 0) -> DataFrame:
    """Unbroken runs of months in which a company paid a surgeon (a name and state).

    Up to ``pause`` months without payment don't end a run.  ``star`` must hold
    each payment once.  Payments are summed by month first, so the windows see
    at most one row per month of the calendar for a surgeon and company."""
    pair = ["company_name", "_name", "state"]
    monthly = (star.groupBy("company_name", match_key(F.col("surgeon_name")).alias("_name"), match_key(F.col("state")).alias("state"),
                            F.trunc("full_date", "month").alias("month"))
               .agg(F.min("surgeon_name").alias("surgeon_name"), F.count(F.lit(1)).alias("payments"), F.sum("payment_usd").alias("usd")))
    in_order = Window.partitionBy(*pair).orderBy("month")
    number = F.year("month") * 12 + F.month("month")
    begins = F.coalesce(number - F.lag(number).over(in_order) > pause + 1, F.lit(True))
    spells = (monthly.withColumn("surgeon_name", F.min("surgeon_name").over(Window.partitionBy(*pair)))
              .withColumn("_begins", begins.cast("int")).withColumn("spell", F.sum("_begins").over(in_order).cast("int")))
    return (spells.groupBy(*pair, "surgeon_name", "spell")
            .agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.count(F.lit(1)).alias("months_paid"),
                 F.sum("payments").alias("payments"), F.sum("usd").cast(MONEY_TOTAL).alias("total_usd"))
            .select("company_name", "surgeon_name", "state", "spell", "first_month", "last_month", "months_paid", "payments", "total_usd"))


def territory_totals(star: DataFrame, company: str) -> DataFrame:
    """The company's yearly totals per state, sales district and region and overall, with growth.

    Payments are summed per state once and the wider levels add up those sums.
    That holds for surgeons too, as a surgeon key belongs to one state."""
    states = (star.filter(F.col("company_name") == company).groupBy("payment_year", "region", "sales_district", "state")
              .agg(F.sum("payment_usd").alias("usd"), F.count(F.lit(1)).alias("records"), F.countDistinct("surgeon_key").alias("surgeons")))
    year, place = "payment_year", ["region", "sales_district", "state"]
    level = (F.when(F.grouping("state") == 0, "state").when(F.grouping("sales_district") == 0, "district")
             .when(F.grouping("region") == 0, "region").otherwise("company"))
    totals = (states.groupingSets([[year, *place], [year, "sales_district"], [year, "region"], [year]], year, *place)
              .agg(level.alias("level"), F.sum("usd").cast(MONEY_TOTAL).alias("total_usd"), F.sum("records").alias("payment_records"),
                   F.sum("surgeons").alias("unique_surgeons")))
    before = Window.partitionBy("level", *place).orderBy(year).rangeBetween(-1, -1)
    return (totals.withColumn("prior_year_usd", F.max("total_usd").over(before))
            .select("level", *place, year, "total_usd", "payment_records", "unique_surgeons", "prior_year_usd",
                    growth_pct(F.col("total_usd"), F.col("prior_year_usd")).alias("yoy_growth_pct")))
