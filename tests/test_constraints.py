"""Constraint checks and quota tiers on small tables made up for the tests."""

from __future__ import annotations

import pytest

from paystar.plans import measures, quality, star
from staging_rows import staging


def test_each_broken_rule_is_counted(spark):
    rows = staging(spark, [dict(record_id=k, name=f"Ann {k}", city="Austin", state="TX", date="2023-01-01", amount=5)
                           for k in range(3)])
    dims = star.build_dimensions(rows)
    fact = star.build_fact(rows, dims)
    first = fact.filter("record_id = '0'")
    broken = (fact.unionByName(first)  # repeats a key
              .unionByName(first.selectExpr("* EXCEPT (payment_key, surgeon_key)", "99L AS payment_key", "77 AS surgeon_key"))
              .unionByName(first.selectExpr("* EXCEPT (payment_key, payment_usd, record_id)", "98L AS payment_key",
                                            "CAST(NULL AS DECIMAL(14,2)) AS payment_usd", "repeat('x', 51) AS record_id")))
    tables = quality.StarTables(dims.company, dims.surgeon, dims.geography, dims.date, broken)
    found = {(r.table_name, r.rule, r.column): r.violations
             for r in quality.check_constraints(tables).filter("violations > 0").collect()}
    assert found == {("fact_payments", "primary_key", "payment_key"): 2,
                     ("fact_payments", "foreign_key", "surgeon_key"): 1,
                     ("fact_payments", "not_null", "payment_usd"): 1,
                     ("fact_payments", "max_length", "record_id"): 1}


@pytest.mark.parametrize("paid, tier", [("1079.99", "Below Quota"), ("1080.00", "At Quota"), ("1187.99", "At Quota"),
                                        ("1188.00", "President's Club")])
def test_quota_tier_at_its_limits(spark, paid, tier):
    # Last year's 1,000 dollars make a quota of 1,080.
    pay = lambda i, year, usd: dict(record_id=i, name="Ann Lee", city="Austin", state="TX", date=f"{year}-01-01", amount=usd)
    rows = staging(spark, [pay(1, 2022, "1000.00"), pay(2, 2023, paid)])
    facts = star.star_rows(rows, star.build_dimensions(rows))
    found = measures.quota_attainment(facts, "Stryker", "sales_district", "0.08").filter("payment_year = 2023").collect()
    assert [r.quota_tier for r in found] == [tier]
