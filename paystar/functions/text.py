"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (tabs and no-break spaces included);
# ``F.trim`` removes spaces only.
_OUTER_WS = r"(?U)^\s+|\s+$"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(col, _OUTER_WS, "")


def upper_stripped(col: Column) -> Column:
    """Upper-case, outer white space removed, null taken as ''."""
    return strip_ws(F.upper(F.coalesce(col, F.lit(""))))


def title_case(col: Column) -> Column:
    """Title case per maximal run of letters.

    Each run of letters gets its first letter upper-cased and the rest
    lower-cased; every other character is kept.  Unlike ``initcap`` this
    capitalises after apostrophes, hyphens and digits: ``O'FALLON`` becomes
    ``O'Fallon`` and ``29TH ST`` becomes ``29Th St``.
    """
    runs = F.regexp_extract_all(col, F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(r.substr(1, 1)), F.lower(r.substr(F.lit(2), F.length(r)))),
        ).otherwise(r),
    )
    return F.when(col.isNull(), F.lit(None)).otherwise(F.array_join(cased, ""))


def match_key(col: Column) -> Column:
    """Comparison key of a case-insensitive, trailing-blank-insensitive match."""
    return F.upper(F.rtrim(col))
