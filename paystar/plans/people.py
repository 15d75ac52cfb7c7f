"""Surgeons as people: linked without an id, and followed through time.

Names come in varying case, without a first or last name, and with several
cities.  ``link_surgeons`` finds the rows of one person by record linkage: a row
that lacks a detail takes it from the only fuller row that agrees with it in all
others.  ``surgeon_history`` keeps the details of each person with the period in
which they held."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SURGEON_DETAILS = ("surgeon_name", "specialty", "city", "state")


def _plain(column: str) -> Column:
    """Upper-cased text without outer or repeated blanks; '' for a missing detail."""
    text = F.upper(F.trim(F.regexp_replace(F.coalesce(column, F.lit("")), r"\s+", " ")))
    return F.when(text == "UNKNOWN", "").otherwise(text) if column == "specialty" else text


def _completed(rows: DataFrame, detail: str, agree: list[str]) -> DataFrame:
    """``rows`` whose empty ``detail`` is filled in where just one value occurs beside equal ``agree`` columns."""
    known = (rows.filter(F.col(detail) != "").groupBy(*agree)
             .agg(F.min(detail).alias("_only"), F.max(detail).alias("_other")).filter("_only = _other"))
    lacking = rows.filter(F.col(detail) == "").join(known, agree, "left")
    return rows.filter(F.col(detail) != "").unionByName(
        lacking.withColumn(detail, F.coalesce("_only", F.col(detail))).drop("_only", "_other"))


def _full_names(rows: DataFrame) -> DataFrame:
    """``rows`` whose name is the first or last part of just one longer name of the same place and specialty takes that name."""
    place = ["specialty", "city", "state"]
    words = F.split("name", " ")
    size = F.size(words)
    cuts = F.sequence(F.lit(1), size - 1)
    parts = F.concat(F.transform(cuts, lambda k: F.array_join(F.slice(words, 1, k), " ")),
                     F.transform(cuts, lambda k: F.array_join(F.slice(words, k + 1, size), " ")))
    # Only names that no longer name holds can complete another, or first names would chain people together.
    longer = (rows.filter(size > 1).select(*place, "name").distinct()
              .select(*place, F.col("name").alias("_full"), F.explode(F.array_distinct(parts)).alias("name")))
    inner = longer.select(*place, "name").distinct().withColumnRenamed("name", "_full")
    known = (longer.join(inner, [*place, "_full"], "left_anti").groupBy(*place, "name")
             .agg(F.min("_full").alias("_only"), F.max("_full").alias("_other")).filter("_only = _other"))
    return (rows.join(known, [*place, "name"], "left")
            .withColumn("name", F.coalesce("_only", "name")).drop("_only", "_other"))


def link_surgeons(surgeons: DataFrame) -> DataFrame:
    """One row per distinct name, specialty, city and state, with the ``person_id`` it belongs to and its ``payments``.

    Each row of ``surgeons`` stands for a number of ``payments``.

    People are told apart by name, specialty and state, after missing details
    are filled in: a name cut short from the full names in the same city, a city
    or specialty from other rows of the name in the state.  A detail with several
    candidates stays missing.  Cities alone don't separate people, as surgeons move.
    The id is a hash of these three, so it stays the same as data grows."""
    rows = surgeons.groupBy(*SURGEON_DETAILS).agg(F.sum("payments").alias("payments"))
    plain = rows.select(*[F.col(c).alias(f"_{c}") for c in SURGEON_DETAILS], "payments",
                        *[_plain(c).alias({"surgeon_name": "name"}.get(c, c)) for c in SURGEON_DETAILS])
    full = _completed(plain, "specialty", ["name", "city", "state"])
    full = _completed(full, "city", ["name", "specialty", "state"])
    full = _full_names(full)
    return full.select(*[F.col(f"_{c}").alias(c) for c in SURGEON_DETAILS],
                       F.xxhash64("name", "specialty", "state").alias("person_id"), "payments")


def linkage_quality(surgeons: DataFrame, links: DataFrame) -> DataFrame:
    """One row: precision and recall of ``links`` by the surgeons' ``profile_id``, averaged over payments.

    A payment's precision is the share of payments with its person_id that have
    its profile_id; its recall is the share the other way round."""
    sizes = (surgeons.join(links.drop("payments"), [*SURGEON_DETAILS])
             .groupBy("profile_id", "person_id").agg(F.sum("payments").alias("n")))
    person = sizes.groupBy("person_id").agg(F.sum("n").alias("of_person"))
    profile = sizes.groupBy("profile_id").agg(F.sum("n").alias("of_profile"))
    both = sizes.join(person, "person_id").join(profile, "profile_id")
    share = lambda of: F.sum(F.col("n") * F.col("n") / F.col(of)) / F.sum("n")
    return both.agg(share("of_person").alias("precision"), share("of_profile").alias("recall"),
                    F.coalesce(F.sum("n"), F.lit(0)).alias("payments"))


def surgeon_history(payments: DataFrame) -> DataFrame:
    """One row per person (``profile_id``) and period of equal specialty, city and state.

    Of several details on one day, the smallest by these columns hold.  A period
    lasts until the day before the next one starts; the last has no end.  A
    person's rows are first summed by day, so the windows see at most one row per
    person and day."""
    details = ("specialty", "city", "state")
    days = payments.groupBy("profile_id", "payment_date", *details).agg(
        F.count(F.lit(1)).alias("n"), F.sum("payment_usd").alias("usd"))
    days = days.groupBy("profile_id", "payment_date").agg(
        F.min(F.struct(*details)).alias("now"), F.sum("n").alias("n"), F.sum("usd").alias("usd"))
    through = Window.partitionBy("profile_id").orderBy("payment_date")
    changed = ~F.col("now").eqNullSafe(F.lag("now").over(through))
    periods = (days.withColumn("changed", changed.cast("int"))
               .withColumn("period", F.sum("changed").over(through))
               .groupBy("profile_id", "period").agg(
                   F.min("payment_date").alias("valid_from"), F.first("now").alias("now"),
                   F.sum("n").alias("payments"), F.sum("usd").cast("decimal(24,2)").alias("total_usd")))
    following = F.lead("valid_from").over(Window.partitionBy("profile_id").orderBy("valid_from"))
    return periods.select("profile_id", "valid_from", F.date_sub(following, 1).alias("valid_to"),
                          *[F.col(f"now.{c}").alias(c) for c in details], "payments", "total_usd")


def with_details_of_day(payments: DataFrame, history: DataFrame) -> DataFrame:
    """``payments`` with the specialty, city and state that their surgeon had on the day of payment."""
    details = ("specialty", "city", "state")
    held = history.select(F.col("profile_id").alias("_id"), "valid_from", "valid_to",
                          *[F.col(c).alias(f"{c}_of_day") for c in details])
    on_day = (F.col("payment_date") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("payment_date") <= F.col("valid_to")))
    return payments.join(held, (F.col("profile_id") == F.col("_id")) & on_day, "left").drop("_id", "valid_from", "valid_to")
