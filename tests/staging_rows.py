"""Builders of small staging tables for tests.  All people, places and amounts
are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from paystar.config import STAGING_COLUMNS

SCHEMA = ("company_name string, surgeon_name string, npi string, specialty string, city string, state string, "
          "hospital_name string, payment_date date, payment_year int, payment_month int, payment_quarter int, "
          "payment_usd decimal(14,2), payment_type string, device_name string, record_id string")


def staging(spark, rows):
    """Rows given as dicts with at least name, city, state, date, amount, record_id."""
    out = []
    for r in rows:
        d = r["date"] if isinstance(r["date"], dt.date) else dt.date.fromisoformat(r["date"])
        out.append((r.get("company", "Stryker"), r["name"], r.get("npi", ""), r.get("specialty", "Orthopaedic Surgery"),
                    r["city"], r["state"], r.get("hospital", ""), d, d.year, d.month, (d.month - 1) // 3 + 1,
                    Decimal(str(r["amount"])), r.get("type", "Consulting"), r.get("device", ""), str(r["record_id"])))
    df = spark.createDataFrame(out, SCHEMA)
    assert tuple(df.columns) == STAGING_COLUMNS
    return df


# Five payments of the focal company: one name with two cities in one state, a
# surgeon in DC (not a state) and a blank name (a teaching hospital).
DUPLICATING_JOIN_ROWS = [
    dict(record_id=1, name="Ann Lee", city="Austin", state="TX", date="2023-01-31", amount="100.00"),
    dict(record_id=2, name="Ann Lee", city="Dallas", state="TX", date="2023-02-01", amount="200.00"),
    dict(record_id=3, name="Bo Kim", city="Fresno", state="CA", date="2023-03-15", amount="250.00"),
    dict(record_id=4, name="Cy Roe", city="Washington", state="DC", date="2023-04-01", amount="50.00"),
    dict(record_id=5, name="", city="Albany", state="NY", date="2023-05-01", amount="75.00"),
]
