"""Column expressions shared by the operators.

Each function takes and returns a ``pyspark.sql.Column`` built only from Spark
built-ins, so it runs inside whole-stage code generation with no Python worker.
"""

from paystar.functions.text import strip_ws, title_case, match_key, upper_stripped
from paystar.functions.money import parse_usd, whole_dollars, growth_pct, rounded_pct, share_pct
from paystar.functions.dates import (
    parse_mdy_date, date_key, week_of_year, month_boundaries_between,
)

__all__ = [
    "strip_ws", "title_case", "match_key", "upper_stripped",
    "parse_usd", "whole_dollars", "growth_pct", "rounded_pct", "share_pct",
    "parse_mdy_date", "date_key", "week_of_year", "month_boundaries_between",
]
