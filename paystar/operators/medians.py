"""Exact medians of groups of any size.

Values are first counted in narrow bins, of which a group has a bounded number.
Only the one or two bins that hold the middle of a group are then read value by
value, so no task ever sorts a whole group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def medians(rows: DataFrame, by: Sequence[str], value: str, count: str, name: str, bin_width: float = 0.005) -> DataFrame:
    """(``by``, ``name``): the median of ``value`` per group, each value standing for ``count`` equal ones.

    The median of an even number of values is the mean of the middle two.
    ``bin_width`` should cut the range of values into thousands of bins, not more."""
    counted = rows.groupBy(*by, F.floor(F.col(value) / bin_width).alias("_bin"), F.col(value).alias("_value")).agg(
        F.sum(count).alias("_n"))
    bins = counted.groupBy(*by, "_bin").agg(F.sum("_n").alias("_in_bin"))
    group = Window.partitionBy(*by)
    upto = F.sum("_in_bin").over(group.orderBy("_bin"))
    total = F.sum("_in_bin").over(group)
    # Places counted from 0: of the two middle values, which are one if the number is odd.
    bins = (bins.withColumn("_before", upto - F.col("_in_bin")).withColumn("_low", F.floor((total - 1) / 2))
            .withColumn("_high", F.floor(total / 2))
            .filter((F.col("_before") <= F.col("_high")) & (F.col("_before") + F.col("_in_bin") > F.col("_low"))))
    middle = counted.join(F.broadcast(bins), [*by, "_bin"])
    end = F.col("_before") + F.sum("_n").over(Window.partitionBy(*by, "_bin").orderBy("_value"))
    middle = middle.withColumn("_end", end)
    holds = lambda place: (F.col("_end") > F.col(place)) & (F.col("_end") - F.col("_n") <= F.col(place))
    return middle.groupBy(*by).agg(((F.max(F.when(holds("_low"), F.col("_value"))) +
                                     F.max(F.when(holds("_high"), F.col("_value")))) / 2).alias(name))
