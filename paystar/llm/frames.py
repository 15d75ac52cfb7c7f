"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystar.operators.keys import ensure_checkpoint_dir

BLANKS = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    An expression used inside a lambda is otherwise evaluated again for every
    element that the lambda visits."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS, -1), "")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the cluster's checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, weight: Column | None = None, limit: int = 500_000) -> DataFrame:
    """Mark ``df`` for broadcast if its values number at most ``limit``.

    ``weight`` counts the values of a row (1 by default).  Larger tables are
    left to an ordinary shuffle join.  Pass a stored ``df``: it is read here
    and again by the join."""
    total = df.agg(F.sum(weight if weight is not None else F.lit(1))).first()[0] or 0
    return F.broadcast(df) if total <= limit else df
