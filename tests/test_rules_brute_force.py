"""Scalar rules checked in bulk against plain Python on generated strings."""

from __future__ import annotations

import random
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from pyspark.sql import functions as F

from paystar.functions import growth_pct, parse_mdy_date, parse_usd, rounded_pct, strip_ws, title_case


def _strings(alphabet, n, max_len, seed):
    rng = random.Random(seed)
    return [("".join(rng.choice(alphabet) for _ in range(rng.randint(0, max_len))),) for _ in range(n)]


def test_title_case_matches_python_title(spark):
    rows = _strings("abcXYZ'-. 09\t", 400, 12, 7)
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(strip_ws(title_case(F.col("s")))).collect()]
    assert got == [s.title().strip() for (s,) in rows]


def _python_usd(text):
    t = text.replace(",", "").replace("$", "").strip()
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    try:
        v = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** 12 else None


def test_amounts_match_decimal_reference(spark):
    rows = _strings("0123456789.,$e-+ n", 600, 9, 11)
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(parse_usd(F.col("s"))).collect()]
    assert got == [_python_usd(s) for (s,) in rows]


def test_dates_match_python_parse(spark):
    import datetime as dt
    rows = _strings("0123456789/", 600, 10, 13) + [("2/29/2024",), ("2/29/2023",), ("12/31/1999",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(parse_mdy_date(F.col("s"))).collect()]

    def py(s):
        m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", s)
        if not m:
            return None
        try:
            return dt.date(int(m.group(3)), int(m.group(1)), int(m.group(2)))
        except ValueError:
            return None
    assert got == [py(s) for (s,) in rows]


def test_percentages_round_once(spark):
    rng = random.Random(5)
    cents = lambda top: Decimal(rng.randint(-top, top)).scaleb(-2)
    rows = [(Decimal("1000500002.00"), Decimal("1000000002.00")), (Decimal("1000.50"), Decimal("1000.00")),
            (Decimal("999.50"), Decimal("1000.00")), (Decimal("999.99"), Decimal("1000.00")),
            (Decimal("5.00"), Decimal("0.00")), (None, Decimal("1.00")), (Decimal("1.00"), None)]
    rows += [(cents(10**k), cents(10**rng.randint(1, 12))) for k in range(1, 13) for _ in range(20)]

    def pct(part, whole):
        """Half up on whole numbers of cents."""
        a, b = int(abs(part) * 100), int(abs(whole) * 100)
        tenths = (2000 * a + b) // (2 * b)
        return (-tenths if (part < 0) != (whole < 0) else tenths) / 10

    df = spark.createDataFrame(rows, "a decimal(24,2), b decimal(24,2)")
    got = df.select(rounded_pct(F.col("a"), F.col("b")), growth_pct(F.col("a"), F.col("b"))).collect()
    known = [a is not None and b is not None for a, b in rows]
    assert [r[0] for r in got] == [pct(a, b) if k and b else None for k, (a, b) in zip(known, rows)]
    assert [r[1] for r in got] == [pct(a - b, b) if k and b > 0 else None for k, (a, b) in zip(known, rows)]
    assert [r[1] for r in got[:4]] == [0.0, 0.1, -0.1, 0.0]
