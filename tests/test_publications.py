"""Merged publications and the reports on them, on rows made up for the tests."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

from paystar import config as C
from paystar.plans import publications, reports, star
from staging_rows import staging

FIELDS = (C.RECORD_ID, C.PAYER_NAME, C.AMOUNT, C.PAYMENT_DATE, C.STATE, C.CITY, C.NATURE, C.HOSPITAL,
          "Covered_Recipient_First_Name", "Covered_Recipient_Last_Name", "Covered_Recipient_Specialty_1",
          "Covered_Recipient_Profile_ID", "Payment_Publication_Date")


def export(spark, *rows):
    """Export rows from (record id, amount, profile id, city, publication date)."""
    return spark.createDataFrame(
        [(i, "STRYKER", usd, "03/01/2023", "TX", city, "Consulting", None, "Ann", "Lee", "Orthopaedic Surgery", who, day)
         for i, usd, who, city, day in rows], ", ".join(f"{f} string" for f in FIELDS))


FIRST = [("1", "100", " 7 ", "Austin", "06/30/2023"), ("2", "50", "7", "Dallas", "06/30/2023"),
         ("3", "70", "8", "Waco", "not a date"), ("4", "20", None, "Waco", "06/30/2023")]
LATER = [("1", "110", "7", "Austin", "01/15/2024"), ("2", "-5", "7", "Dallas", "01/15/2024"),
         ("3", "75", "8", "Waco", "06/30/2022"), ("4", "20", None, "Waco", "06/30/2023")]


def test_latest_version_replaces_earlier_ones(spark, scratch_dir):
    whole = publications.store_publications([export(spark, *FIRST, *LATER)], f"{scratch_dir}/whole")
    assert {r.record_id: r.payment_usd for r in whole.collect()} == {"1": 110, "3": 75, "4": 20}  # 2 now fails validation
    for k, parts in enumerate([(FIRST, LATER), (LATER, FIRST), (FIRST, LATER, LATER)]):
        for part in parts:
            merged = publications.store_publications([export(spark, *part)], f"{scratch_dir}/{k}", update=True)
        assert Counter(merged.collect()) == Counter(whole.collect())


def test_surgeon_master_counts_each_payment_once(spark):
    versions = publications.latest_versions(publications.payment_versions([export(spark, *FIRST)]))
    rows = {r.profile_id: r for r in publications.surgeon_master(publications.merged_payments(versions), "Stryker").collect()}
    assert set(rows) == {"7", "8"}
    assert (rows["7"].city, rows["7"].places, rows["7"].payments, rows["7"].total_usd) == ("Austin", 2, 2, Decimal(150))


def test_accounts_won_kept_and_lost(spark):
    pay = lambda i, name, year, usd, company="Stryker", city="Austin": dict(
        record_id=i, name=name, city=city, state="TX", date=f"{year}-05-01", amount=usd, company=company)
    rows = staging(spark, [
        pay(1, "Ann Lee", 2020, 10), pay(2, "ANN LEE", 2021, 30, city="Dallas"), pay(3, "Ann Lee", 2021, 60, "Arthrex"),
        pay(4, "Ann Lee", 2021, 10, "Zimmer Biomet"), pay(5, "Bo Kim", 2023, 5), pay(6, "Cy Roe", 2022, 5, "Arthrex")])
    facts = star.star_rows(rows, star.build_dimensions(rows), star.FULL)
    got = {(r.surgeon_name, r.payment_year): r for r in reports.account_changes(facts, "Stryker").collect()}
    assert {k: r.status for k, r in got.items()} == {
        ("ANN LEE", 2021): "Retained", ("ANN LEE", 2022): "Lapsed", ("Bo Kim", 2023): "New"}
    ann = got["ANN LEE", 2021]
    assert (ann.share_pct, ann.top_rival, ann.top_rival_usd) == (30.0, "Arthrex", 60)
    assert got["ANN LEE", 2022].share_pct is None and got["ANN LEE", 2022].top_rival is None


def test_gap_compares_calendar_months(spark):
    monthly = spark.sql("""
        SELECT * FROM VALUES (DATE'2021-01-01', 'Stryker', 100.00), (DATE'2021-01-01', 'Arthrex', 150.00),
            (DATE'2022-01-01', 'Arthrex', 50.00), (DATE'2022-03-01', 'Stryker', 10.00)
        AS t(month_start, company_name, monthly_total)""")
    rows = reports.competitor_gap(monthly, ["Stryker", "Arthrex", "Zimmer Biomet"], "Stryker").orderBy("month_start").collect()
    assert [(r.company_name, int(r.gap_usd), r.prior_year_gap_usd, r.gap_trend) for r in rows] == [
        ("Arthrex", -50, None, None), ("Arthrex", -50, Decimal("-50.00"), "unchanged"), ("Arthrex", 10, None, None)]
