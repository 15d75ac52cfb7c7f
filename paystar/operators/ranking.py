"""Ranking within groups of any size.

``rank()`` over ``Window.partitionBy(group)`` sorts each group inside one task.
Here the rows are numbered in (group, value descending) order by
:func:`~paystar.operators.keys.assign_keys`, which spreads a group over many
tasks.  Rank and percentile follow from the first and last numbers of each group
and of each tie, which are plain aggregates joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystar.operators.keys import assign_keys


def _join_back(rows: DataFrame, totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join per-key totals to rows; null keys match each other."""
    renamed = totals.withColumnsRenamed({k: f"_k_{k}" for k in keys})
    same = [rows[k].eqNullSafe(renamed[f"_k_{k}"]) for k in keys]
    return rows.join(renamed, same).drop(*[f"_k_{k}" for k in keys])


def rank_within(df: DataFrame, group: Sequence[str], value: str, rank_col: str,
                percentile_col: str | None = None, tiebreak: Sequence[str] = ()) -> DataFrame:
    """The columns of ``df`` in their order, then ``rank_col`` = 1 + rows of the
    group with a larger ``value`` (ties share a rank, gaps follow) and optionally
    ``percentile_col`` = (rows with a smaller value) / (group rows - 1), 0 for a
    lone row."""
    group = list(group)
    numbered = assign_keys(df, [*group, F.col(value).desc(), *tiebreak], "_rn")
    groups = numbered.groupBy(*group).agg(F.min("_rn").alias("_g_first"), F.max("_rn").alias("_g_last"))
    ties = numbered.groupBy(*group, value).agg(F.min("_rn").alias("_t_first"), F.max("_rn").alias("_t_last"))
    out = _join_back(_join_back(numbered, groups, group), ties, [*group, value])
    added = [(F.col("_t_first") - F.col("_g_first") + 1).cast("int").alias(rank_col)]
    if percentile_col:
        others = (F.col("_g_last") - F.col("_g_first")).cast("double")
        below = (F.col("_g_last") - F.col("_t_last")).cast("double")
        added.append(F.when(others > 0, below / others).otherwise(F.lit(0.0)).alias(percentile_col))
    return out.select(*[F.col(c) for c in df.columns], *added)
