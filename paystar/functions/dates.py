"""Date expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# month/day/year with one or two digit month and day and a four-digit year.
_MDY = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def parse_mdy_date(col: Column) -> Column:
    """Parse month/day/year text into a date; null unless the text is exactly
    that shape and names a real calendar day."""
    return F.when(col.rlike(_MDY), F.try_to_date(col, "M/d/yyyy"))


def date_key(col: Column) -> Column:
    """Integer ``yyyyMMdd`` key of a date."""
    return F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)


def week_of_year(col: Column) -> Column:
    """Week number where week 1 runs from 1 January to the first Saturday and
    each later week starts on a Sunday (not ISO weeks)."""
    jan1_weekday = F.dayofweek(F.trunc(col, "year"))
    return F.floor((F.dayofyear(col) + jan1_weekday - 2) / 7).cast("int") + 1


def month_boundaries_between(start: Column, end: Column) -> Column:
    """Number of month boundaries crossed from ``start`` to ``end``:
    12 x (year difference) + (month difference), so 31 January to 1 February
    is 1."""
    return ((F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))).cast("int")
