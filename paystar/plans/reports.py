"""The surgeon leaderboard and the monthly trend.

Both start from star rows (payments with their dimension attributes).  The
aggregations shuffle only partial aggregates, so a hot surgeon or company never
reaches one reducer whole.  Ranking within a company goes through
:func:`~paystar.operators.ranking.rank_within`, which spreads a company over
many tasks; the monthly windows run over at most one
row per company and calendar month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paystar.functions import growth_pct, match_key, month_boundaries_between, whole_dollars
from paystar.operators.ranking import rank_within

SUMMARY_TEXT = ("surgeon_name", "specialty", "state", "city", "hospital_name")
SUMMARY_COLUMNS = ("surgeon_name", "specialty", "state", "city", "hospital_name", "region", "sales_district",
                   "company_name", "payment_year", "total_paid", "payment_count", "payment_type_count",
                   "largest_single_payment", "first_payment_date", "most_recent_payment",
                   "relationship_months")
LEADERBOARD_COLUMNS = ("national_rank", "surgeon_name", "specialty", "state", "city", "hospital_name",
                       "sales_district", "company_name", "total_paid_fmt", "payment_count",
                       "payment_type_count", "largest_payment_fmt", "relationship_months", "pct_rank")
TREND_COLUMNS = ("year", "month", "month_name", "month_short", "quarter_name", "month_start", "company_name",
                 "is_focal", "monthly_total", "rolling_12mo_avg", "active_surgeons", "mom_growth_pct",
                 "yoy_growth_pct")


def surgeon_summary(star: DataFrame, year: int | None = 2023) -> DataFrame:
    """Per surgeon, company and year: totals, counts, largest payment, first and
    last date and months of relationship.

    Surgeons group by name, specialty, state, city and hospital compared
    upper-cased with trailing blanks removed (not by NPI or key), showing the
    smallest original spelling.

    The payment rows are first reduced per surgeon row and payment type with a
    hash aggregate (fixed-width buffers only; a surgeon row's text is the same
    on all its payments, so it rides along as grouping keys).  Only those
    reduced rows reach the final grouping, whose smallest-spelling minimums
    need a sort-based aggregate."""
    rows = star if year is None else star.filter(F.col("payment_year") == year)
    per_type = rows.groupBy("surgeon_key", *SUMMARY_TEXT, "region", "sales_district", "company_name",
                            "payment_year", "payment_type").agg(
        F.sum("payment_usd").alias("_paid"),
        F.count(F.lit(1)).alias("_count"),
        F.max("payment_usd").alias("_largest"),
        F.min("full_date").alias("_first"),
        F.max("full_date").alias("_last"))
    keys = [match_key(F.col(c)).alias(f"_g_{c}") for c in SUMMARY_TEXT]
    g = per_type.groupBy(*keys, "region", "sales_district", "company_name", "payment_year").agg(
        *[F.min(c).alias(c) for c in SUMMARY_TEXT],
        F.sum("_paid").cast("decimal(24,2)").alias("total_paid"),
        F.sum("_count").alias("payment_count"),
        F.countDistinct("payment_type").alias("payment_type_count"),
        F.max("_largest").alias("largest_single_payment"),
        F.min("_first").alias("first_payment_date"),
        F.max("_last").alias("most_recent_payment"))
    g = g.withColumn("relationship_months",
                     month_boundaries_between(F.col("first_payment_date"), F.col("most_recent_payment")))
    return g.select(*SUMMARY_COLUMNS)


def surgeon_ranks(summary: DataFrame) -> DataFrame:
    """Rank summary rows within their company by total paid (descending, ties
    share a rank with gaps) and add the ascending percentile."""
    return rank_within(summary, ["company_name"], "total_paid", "national_rank", "percentile_score",
                       tiebreak=[match_key(F.col(c)) for c in SUMMARY_TEXT] + ["region", "sales_district",
                                                                               "payment_year"])


def surgeon_leaderboard(ranks: DataFrame, company: str = "Stryker", k: int = 25) -> DataFrame:
    """The company's surgeons with rank <= k, ties kept (possibly more than k
    rows), percentiles taken before the cut, in rank order."""
    top = ranks.filter((F.col("company_name") == company) & (F.col("national_rank") <= k))
    return (top.select(
                F.col("national_rank").cast("int").alias("national_rank"),
                "surgeon_name", "specialty", "state", "city", "hospital_name", "sales_district", "company_name",
                whole_dollars(F.col("total_paid")).alias("total_paid_fmt"),
                "payment_count", "payment_type_count",
                whole_dollars(F.col("largest_single_payment")).alias("largest_payment_fmt"),
                "relationship_months",
                F.round(F.col("percentile_score") * 100, 1).alias("pct_rank"))
            .orderBy("national_rank", "total_paid_fmt", "surgeon_name", "city", "specialty", "hospital_name"))


def monthly_totals(star: DataFrame, calendar: DataFrame, years: tuple[int, int] = (2021, 2023)) -> DataFrame:
    """Per company and calendar month of ``years``: total, distinct surgeon keys
    and rows, with the calendar's month labels and the focal flag.  Months with
    no payments have no row."""
    lo, hi = years
    cal = calendar.filter(F.col("year").between(lo, hi)).select(
        "full_date", "year", "month", "month_name", "month_short", "quarter_name")
    # payment_year is the year of the date; filtering on it prunes the stored fact's partitions.
    rows = star.filter(F.col("payment_year").between(lo, hi)).join(F.broadcast(cal), "full_date")
    return (rows.groupBy("year", "month", "month_name", "month_short", "quarter_name",
                         F.make_date(F.col("year"), F.col("month"), F.lit(1)).alias("month_start"),
                         "company_name", "is_focal")
                .agg(F.sum("payment_usd").alias("monthly_total"),
                     F.countDistinct("surgeon_key").alias("active_surgeons"),
                     F.count(F.lit(1)).alias("payment_records")))


def _month_window(frame: str) -> Window:
    by_company = Window.partitionBy("company_name")
    if frame == "rows":
        return by_company.orderBy("month_start")
    if frame == "calendar":
        return by_company.orderBy(F.col("year") * 12 + F.col("month"))
    raise ValueError(f"unknown frame {frame!r}")


def rolling_average(monthly: DataFrame, periods: int = 12, frame: str = "rows",
                    name: str = "rolling_12mo_avg") -> DataFrame:
    """Mean monthly total of this and up to ``periods - 1`` earlier periods per
    company, rounded half up to 6 decimals.  ``frame='rows'`` counts rows
    present; ``frame='calendar'`` counts calendar months, so missing months are
    simply absent from the mean."""
    w = _month_window(frame)
    w = w.rowsBetween(-(periods - 1), 0) if frame == "rows" else w.rangeBetween(-(periods - 1), 0)
    return monthly.withColumn(name, F.round(F.avg("monthly_total").over(w), 6).cast("decimal(28,6)"))


def period_growth(monthly: DataFrame, lags: dict[str, int] | None = None, frame: str = "rows") -> DataFrame:
    """Growth against the total ``lag`` periods earlier, for each output column.

    (total - prior) / prior x 100, rounded half up to 1 decimal; null unless the
    prior period exists and its total is > 0.  With ``frame='rows'`` the prior
    period is the row ``lag`` rows earlier; with ``frame='calendar'`` it is the
    calendar month ``lag`` months earlier."""
    lags = lags or {"mom_growth_pct": 1, "yoy_growth_pct": 12}
    w = _month_window(frame)
    out = monthly
    for name, lag in lags.items():
        prior = (F.lag("monthly_total", lag).over(w) if frame == "rows"
                 else F.sum("monthly_total").over(w.rangeBetween(-lag, -lag)))
        out = out.withColumn(name, growth_pct(F.col("monthly_total"), prior))
    return out


def monthly_trend(monthly: DataFrame, frame: str = "rows") -> DataFrame:
    """Rolling twelve-month average and month-on-month and year-on-year growth.

    ``frame='rows'`` counts rows present (a missing month shifts the
    comparison, as the warehouse report always has); ``frame='calendar'``
    measures calendar months, so a missing month is simply absent from the
    average and leaves its comparisons null.  Each window holds one company's
    months, at most one row per calendar month."""
    out = period_growth(rolling_average(monthly, 12, frame), frame=frame)
    return out.select(*TREND_COLUMNS).orderBy("company_name", "month_start")


def competitor_gap(monthly: DataFrame, companies: Sequence[str], focal: str) -> DataFrame:
    """The focal company's monthly total minus each competitor's, and its trend against a year earlier.

    ``companies`` names all companies.  A competitor without any month has no
    row.  The trend compares sizes, whoever leads."""
    rivals = F.array(*[F.lit(c) for c in companies if c != focal])
    is_focal = F.col("company_name") == focal
    by_company = Window.partitionBy("company_name")
    year_before = by_company.orderBy(F.year("month_start") * 12 + F.month("month_start")).rangeBetween(-12, -12)
    zero = F.lit(0).cast("decimal(24,2)")
    total = lambda own: F.coalesce(F.sum(F.when(own, F.col("monthly_total"))), zero).cast("decimal(24,2)")
    gaps = (monthly.select("month_start", "monthly_total", is_focal.alias("_focal"),
                           F.explode(F.when(is_focal, rivals).otherwise(F.array("company_name"))).alias("company_name"))
            .groupBy("company_name", "month_start")
            .agg(total(F.col("_focal")).alias("focal_total"), total(~F.col("_focal")).alias("competitor_total"),
                 F.count_if(~F.col("_focal")).alias("_months"))
            .withColumn("_months", F.sum("_months").over(by_company)).filter("_months > 0")
            .withColumn("gap_usd", (F.col("focal_total") - F.col("competitor_total")).cast("decimal(25,2)"))
            .withColumn("prior_year_gap_usd", F.max("gap_usd").over(year_before)))
    change = F.abs("gap_usd") - F.abs("prior_year_gap_usd")
    return gaps.select("company_name", "month_start", "focal_total", "competitor_total", "gap_usd", "prior_year_gap_usd",
                       F.when(change > 0, "widening").when(change < 0, "narrowing").when(change == 0, "unchanged")
                       .alias("gap_trend"))


def account_changes(star: DataFrame, focal: str, years: tuple[int, int] = (2021, 2023)) -> DataFrame:
    """Accounts the focal company won, kept or lost in each of ``years``, with its share and the top rival.

    An account is a surgeon name and state.  ``star`` must hold each payment
    once.  Payments are first summed per account, year and company; the steps
    after that see a few rows per account."""
    lo, hi = years
    account = ["_name", "state"]
    sums = (star.groupBy(match_key(F.col("surgeon_name")).alias("_name"), match_key(F.col("state")).alias("state"),
                         "payment_year", "company_name")
            .agg(F.sum("payment_usd").cast("decimal(24,2)").alias("usd"), F.min("surgeon_name").alias("surgeon_name"))
            .withColumn("surgeon_name", F.min("surgeon_name").over(Window.partitionBy(*account)))
            .filter(F.col("payment_year").between(lo - 1, hi)))
    own = F.col("company_name") == focal
    # Each sum counts in its own year, and the focal company's also in the next.
    placed = sums.withColumn("_later", F.explode(F.when(own, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
    now = F.col("_later") == 0
    rival = F.min(F.when(now & ~own, F.struct((-F.col("usd")).alias("minus_usd"), "company_name")))
    total = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("usd"))), F.lit(0)).cast("decimal(24,2)")
    out = (placed.groupBy(*account, "surgeon_name", (F.col("payment_year") + F.col("_later")).cast("int").alias("payment_year"))
           .agg(total(now & own).alias("focal_usd"), total(~now).alias("prior_focal_usd"),
                total(now).alias("_all"), rival.alias("_rival"))
           .filter(F.col("payment_year").between(lo, hi) & (F.col("focal_usd") + F.col("prior_focal_usd") > 0)))
    return out.select(
        "surgeon_name", "state", "payment_year",
        F.when(F.col("prior_focal_usd") == 0, "New").when(F.col("focal_usd") == 0, "Lapsed").otherwise("Retained")
        .alias("status"),
        "focal_usd", "prior_focal_usd",
        F.try_divide(F.col("focal_usd").cast("double") * 100, F.col("_all").cast("double")).alias("share_pct"),
        F.col("_rival.company_name").alias("top_rival"),
        (-F.col("_rival.minus_usd")).cast("decimal(24,2)").alias("top_rival_usd"))
