"""Money expressions: parsing amounts, formatting whole dollars, growth and shares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paystar.functions.text import strip_ws

# A plain decimal number: optional sign, digits with an optional point, optional
# exponent.  Words such as nan or inf and accounting brackets do not match.
_PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_ZERO_NUMBER = r"^[+-]?(0+(\.0*)?|\.0+)([eE][+-]?[0-9]+)?$"


def parse_usd(col: Column) -> Column:
    """Amount text to ``decimal(14,2)``.

    Commas and dollar signs are removed and outer white space stripped; the rest
    must be a plain number.  It is rounded half up to cents, and anything else,
    or a value needing more than 12 integer digits, becomes null.
    """
    text = strip_ws(F.regexp_replace(col, r"[,$]", ""))
    # A zero with a large exponent (0e40) is zero; the decimal cast alone would
    # reject it for its exponent.
    zero = text.rlike(_ZERO_NUMBER)
    return F.when(text.rlike(_PLAIN_NUMBER),
                  F.when(zero, F.lit(0).cast("decimal(14,2)")).otherwise(text.try_cast("decimal(14,2)")))


def whole_dollars(col: Column) -> Column:
    """``$`` plus whole dollars with comma thousands, halves rounded up."""
    rounded = F.round(col, 0)
    return F.when(
        col.isNotNull(),
        F.concat(
            F.when(rounded < 0, F.lit("-$")).otherwise(F.lit("$")),
            F.format_number(F.abs(rounded), 0),
        ),
    )


def rounded_pct(part: Column, whole: Column) -> Column:
    """part x 100 / whole of two decimals, rounded half up to 1 decimal; null
    when whole is 0.  Tenths of a percent are counted by remainder: a quotient
    cut to some decimals first could round up twice."""
    size = F.nullif(F.abs(whole), F.lit(0))
    doubled = F.abs(part) * F.lit(2000) + size
    tenths = (doubled - doubled % (size * F.lit(2))) / (size * F.lit(2))
    return F.when((part < 0) != (whole < 0), -tenths).otherwise(tenths).cast("double") / F.lit(10.0)


def growth_pct(current: Column, prior: Column) -> Column:
    """(current - prior) / prior x 100, rounded half up to 1 decimal; null
    unless prior > 0."""
    return F.when(prior > 0, rounded_pct(current - prior, prior))


def share_pct(part: Column, whole: Column) -> Column:
    """part x 100 / whole as an unrounded double; null when whole is 0."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))
