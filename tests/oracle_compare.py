"""Compare a Spark result with the result of reference SQL run in DuckDB.

Rows are compared as multisets: both sides are normalised (decimals and
integers as exact text, dates as ISO text, floats rounded to 9 significant
digits) and sorted before comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("general_payments", "legacy_general_payments", "staged_payments", "payment_export_lines")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if v is None:
        return "<null>"
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return f"{v:.9g}"
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v.to_integral_value() else format(v.normalize(), "f")
    if isinstance(v, int):
        return str(v)
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()[:10] if isinstance(v, dt.date) and not isinstance(v, dt.datetime) else v.isoformat()
    return str(v)


def normalise(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, data_dir: str, sql: str) -> list[str]:
    """Differences between the Spark result and the SQL result (empty when equal)."""
    problems = []
    cols, expected = duckdb_rows(data_dir, sql)
    if list(spark_df.columns) != cols:
        problems.append(f"columns differ: spark {spark_df.columns} sql {cols}")
    got = normalise([tuple(r) for r in spark_df.collect()])
    want = normalise(expected)
    if len(got) != len(want):
        problems.append(f"row counts differ: spark {len(got)} sql {len(want)}")
    got_counts, want_counts = Counter(got), Counter(want)
    missing = list((want_counts - got_counts).elements())
    extra = list((got_counts - want_counts).elements())
    if missing or extra:
        problems.append(f"{len(missing)} sql rows not in spark, e.g. {missing[:2]}; "
                        f"{len(extra)} spark rows not in sql, e.g. {extra[:2]}")
    return problems
