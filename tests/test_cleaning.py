"""Hand-made cases for the cleaning rules, worked out from the rules by hand.

All names, places and amounts below are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from paystar import config as C
from paystar.operators import clean


def _one_col(spark, name, values):
    return spark.createDataFrame([(v,) for v in values], f"`{name}` string")


def test_maker_filter_and_company_labels(spark):
    payers = ["Johnson Health", "Johnson DePuy", "Acme Biometrics", "Medacta", None,
              "  stryker sales  ", "Wrightwood Medical Supply", "SMITH & NEPHEW INC", "smith and nephew"]
    df = _one_col(spark, C.PAYER_NAME, payers).withColumn("_i", F.monotonically_increasing_id())
    out = (df.withColumn("kept", clean.maker_predicate(df))
             .withColumn("company", clean.company_label(F.col(C.PAYER_NAME)))
             .orderBy("_i").collect())
    assert [r["kept"] for r in out] == [False, True, True, True, False, True, False, True, True]
    assert [r["company"] for r in out] == ["J&J MedTech", "J&J MedTech", "Zimmer Biomet", "Other Ortho",
                                           "Other Ortho", "Stryker", "Wright Medical", "Smith+Nephew",
                                           "Smith+Nephew"]


def test_specialty_filter_is_case_sensitive_and_layout_aware(spark):
    current = _one_col(spark, "Covered_Recipient_Specialty_1", ["Hand Surgery", "hand surgery", None, "Spine"])
    assert [r[0] for r in clean.filter_specialties(current).collect()] == ["Hand Surgery", "Spine"]
    legacy = _one_col(spark, "Physician_Specialty", ["Physical Medicine", "Cardiology"])
    assert clean.filter_specialties(legacy).count() == 1
    neither = _one_col(spark, "Other", ["x", None])
    assert clean.filter_specialties(neither).count() == 2


def test_dates(spark):
    df = _one_col(spark, C.PAYMENT_DATE, ["1/5/2023", "02/30/2023", "2023-01-05", "12/31/2020", "", None,
                                         " 01/05/2023"])
    out = clean.derive_payment_dates(df).collect()
    assert [r["payment_date"] for r in out] == [dt.date(2023, 1, 5), None, None, dt.date(2020, 12, 31),
                                                None, None, None]
    assert [r["payment_quarter"] for r in out][:4] == [1, None, None, 4]


def test_amounts(spark):
    df = _one_col(spark, C.AMOUNT, ["$1,234.56", "1e3", "(5)", "nan", " 125.50 ", "-5.00", "0.004", "0.005",
                                   "inf", "", None, "1234567890123", "\t$7 "])
    out = [r["payment_usd"] for r in clean.parse_amounts(df).collect()]
    assert out == [Decimal("1234.56"), Decimal("1000.00"), None, None, Decimal("125.50"), Decimal("-5.00"),
                   Decimal("0.00"), Decimal("0.01"), None, None, None, None, Decimal("7.00")]


def test_locations(spark):
    df = spark.createDataFrame(
        [("O'FALLON", " tx "), ("WINSTON-SALEM", "TEX"), ("29TH ST", None), ("ST. ARLEN", "\tca\t"),
         (None, "ny"), ("éCOLE", "NY")],
        f"{C.CITY} string, {C.STATE} string")
    out = clean.normalize_locations(df).collect()
    assert [r["city"] for r in out] == ["O'Fallon", "Winston-Salem", "29Th St", "St. Arlen", "", "École"]
    assert [r["state"] for r in out] == ["TX", "TEX", "", "CA", "NY", "NY"]


def test_payment_buckets(spark):
    df = _one_col(spark, C.NATURE, ["speaker, other than consulting", "Educational research", None,
                                   "FOOD AND BEVERAGE", "Royalty or License", "Travel and Lodging", "Gift"])
    out = [r["payment_type"] for r in clean.bucket_payment_types(df).collect()]
    assert out == ["Consulting", "Speaking / Education", "Other", "Meals & Events", "Royalty", "Travel", "Other"]


def test_recipients_resolve_per_layout(spark):
    current = spark.createDataFrame(
        [("Ann ", " Lee", None, None, "General Hospital ")],
        "Covered_Recipient_First_Name string, Covered_Recipient_Last_Name string, "
        "Covered_Recipient_Specialty_1 string, Physician_NPI_missing string, Teaching_Hospital_Name string")
    r = clean.normalize_recipients(current).first()
    assert (r["surgeon_name"], r["specialty"], r["npi"], r["hospital_name"], r["device_name"]) == \
        ("Ann   Lee", "Unknown", "", "General Hospital", "")
    legacy = spark.createDataFrame(
        [(None, "Kim", "Spine Surgery ", "1234567890", None, " Knee Kit ")],
        "Physician_First_Name string, Physician_Last_Name string, Physician_Specialty string, "
        "Physician_NPI string, Teaching_Hospital_Name string, Name_of_Associated_Device_or_Medical_Supply string")
    r = clean.normalize_recipients(legacy).first()
    assert (r["surgeon_name"], r["specialty"], r["npi"], r["hospital_name"], r["device_name"]) == \
        ("Kim", "Spine Surgery", "1234567890", "", "Knee Kit")


def test_validation(spark):
    rows = [(Decimal("0"), dt.date(2023, 1, 1), "TX"), (Decimal("5"), dt.date(2023, 1, 1), "TEX"),
            (Decimal("5"), dt.date(2017, 6, 1), "TX"), (Decimal("5"), dt.date(2018, 1, 1), "TX"),
            (Decimal("5"), dt.date(2024, 12, 31), "DC"), (Decimal("5"), dt.date(2025, 1, 1), "TX"),
            (None, dt.date(2023, 1, 1), "TX"), (Decimal("5"), None, "TX")]
    df = spark.createDataFrame(rows, "payment_usd decimal(14,2), payment_date date, state string") \
        .withColumn("payment_year", F.year("payment_date"))
    kept = clean.filter_valid_payments(df).select("payment_date").collect()
    assert [r[0] for r in kept] == [dt.date(2018, 1, 1), dt.date(2024, 12, 31)]
