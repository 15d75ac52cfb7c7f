"""Rules, seeds and parameters of the pipeline.

The keyword lists, rule orders and seed rows below are part of the result: a
payer name is labelled by the *first* rule that matches, so reordering a list
changes the output.  They are kept as plain data so a caller can pass variants.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Payer-name keywords (regular expressions) that mark an orthopedic maker.  A row
# is kept when the upper-cased payer name contains a match of any of them.
MAKER_KEYWORDS: tuple[str, ...] = (
    "STRYKER", "HOWMEDICA", "OSTEONICS",
    "ZIMMER", "BIOMET",
    "DEPUY", "SYNTHES",
    "SMITH.*NEPHEW", "SMITH AND NEPHEW",
    "ARTHREX",
    "WRIGHT MEDICAL",
    "EXACTECH",
    "CONFORMIS",
    "MEDACTA",
)

# Specialty words matched case-sensitively anywhere in the recipient specialty.
SPECIALTY_KEYWORDS: tuple[str, ...] = (
    "Orthopaedic", "Orthopedic", "Hand", "Spine", "Physical Medicine",
)


@dataclass(frozen=True)
class CompanyRule:
    """Label ``label`` applies when the upper-cased payer name contains any of
    ``any_of`` (or, when ``all_of`` is set, every one of ``all_of``)."""

    label: str
    tier: str
    any_of: tuple[str, ...] = ()
    all_of: tuple[str, ...] = ()


# Company labels in rule order, which is also dimension-key order (1..7).  The
# last label is the fallback for names no rule matches.
COMPANY_RULES: tuple[CompanyRule, ...] = (
    CompanyRule("Stryker", "Large Cap", any_of=("STRYKER", "HOWMEDICA", "OSTEONICS")),
    CompanyRule("Zimmer Biomet", "Large Cap", any_of=("ZIMMER", "BIOMET")),
    CompanyRule("J&J MedTech", "Large Cap", any_of=("DEPUY", "SYNTHES", "JOHNSON")),
    CompanyRule("Smith+Nephew", "Large Cap", all_of=("SMITH", "NEPHEW")),
    CompanyRule("Arthrex", "Mid Size", any_of=("ARTHREX",)),
    CompanyRule("Wright Medical", "Mid Size", any_of=("WRIGHT",)),
)
FALLBACK_COMPANY = "Other Ortho"
FALLBACK_COMPANY_TIER = "Niche"

# Payment-type buckets in rule order: (label, substrings of the lower-cased
# nature of payment).  Anything unmatched is "Other".
PAYMENT_TYPE_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Royalty", ("royalt",)),
    ("Consulting", ("consult",)),
    ("Speaking / Education", ("speaker", "educ")),
    ("Research", ("research",)),
    ("Meals & Events", ("food", "beverage")),
    ("Travel", ("travel",)),
)
FALLBACK_PAYMENT_TYPE = "Other"
PAYMENT_TYPES: tuple[str, ...] = tuple(r[0] for r in PAYMENT_TYPE_RULES) + (FALLBACK_PAYMENT_TYPE,)

# The fifty US states: code, name, region, sales district.  Keys follow state
# name order.  DC and territories are deliberately absent.
US_STATES: tuple[tuple[str, str, str, str], ...] = (
    ("AL", "Alabama", "South", "Southeast"),
    ("AK", "Alaska", "West", "Pacific"),
    ("AZ", "Arizona", "West", "Mountain West"),
    ("AR", "Arkansas", "South", "South Central"),
    ("CA", "California", "West", "Pacific"),
    ("CO", "Colorado", "West", "Mountain West"),
    ("CT", "Connecticut", "Northeast", "New England"),
    ("DE", "Delaware", "Northeast", "Mid-Atlantic"),
    ("FL", "Florida", "South", "Southeast"),
    ("GA", "Georgia", "South", "Southeast"),
    ("HI", "Hawaii", "West", "Pacific"),
    ("ID", "Idaho", "West", "Mountain West"),
    ("IL", "Illinois", "Midwest", "Great Lakes"),
    ("IN", "Indiana", "Midwest", "Great Lakes"),
    ("IA", "Iowa", "Midwest", "Plains"),
    ("KS", "Kansas", "Midwest", "Plains"),
    ("KY", "Kentucky", "South", "Southeast"),
    ("LA", "Louisiana", "South", "South Central"),
    ("ME", "Maine", "Northeast", "New England"),
    ("MD", "Maryland", "Northeast", "Mid-Atlantic"),
    ("MA", "Massachusetts", "Northeast", "New England"),
    ("MI", "Michigan", "Midwest", "Great Lakes"),
    ("MN", "Minnesota", "Midwest", "Plains"),
    ("MS", "Mississippi", "South", "South Central"),
    ("MO", "Missouri", "Midwest", "Plains"),
    ("MT", "Montana", "West", "Mountain West"),
    ("NE", "Nebraska", "Midwest", "Plains"),
    ("NV", "Nevada", "West", "Mountain West"),
    ("NH", "New Hampshire", "Northeast", "New England"),
    ("NJ", "New Jersey", "Northeast", "Mid-Atlantic"),
    ("NM", "New Mexico", "West", "Mountain West"),
    ("NY", "New York", "Northeast", "Mid-Atlantic"),
    ("NC", "North Carolina", "South", "Southeast"),
    ("ND", "North Dakota", "Midwest", "Plains"),
    ("OH", "Ohio", "Midwest", "Great Lakes"),
    ("OK", "Oklahoma", "South", "South Central"),
    ("OR", "Oregon", "West", "Pacific"),
    ("PA", "Pennsylvania", "Northeast", "Mid-Atlantic"),
    ("RI", "Rhode Island", "Northeast", "New England"),
    ("SC", "South Carolina", "South", "Southeast"),
    ("SD", "South Dakota", "Midwest", "Plains"),
    ("TN", "Tennessee", "South", "Southeast"),
    ("TX", "Texas", "South", "South Central"),
    ("UT", "Utah", "West", "Mountain West"),
    ("VT", "Vermont", "Northeast", "New England"),
    ("VA", "Virginia", "South", "Mid-Atlantic"),
    ("WA", "Washington", "West", "Pacific"),
    ("WV", "West Virginia", "South", "Mid-Atlantic"),
    ("WI", "Wisconsin", "Midwest", "Great Lakes"),
    ("WY", "Wyoming", "West", "Mountain West"),
)

# Text that the pandas CSV reader turns into a missing value by default; the
# null audit counts these as missing too (case and blanks are not folded).
MISSING_TOKENS: tuple[str, ...] = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None",
    "#N/A", "#N/A N/A", "#NA", "<NA>", "1.#IND", "1.#QNAN", "-1.#IND", "-1.#QNAN",
)

# Older export headers and the current names they were renamed to.
LEGACY_HEADER_ALIASES: dict[str, str] = {
    "Physician_First_Name": "Covered_Recipient_First_Name",
    "Physician_Last_Name": "Covered_Recipient_Last_Name",
    "Physician_Specialty": "Covered_Recipient_Specialty_1",
}

# Source column names of the export files.
PAYER_NAME = "Applicable_Manufacturer_or_Applicable_GPO_Making_Payment_Name"
AMOUNT = "Total_Amount_of_Payment_USDollars"
PAYMENT_DATE = "Date_of_Payment"
NATURE = "Nature_of_Payment_or_Transfer_of_Value"
STATE = "Recipient_State"
CITY = "Recipient_City"
RECORD_ID = "Record_ID"
PROGRAM_YEAR = "Program_Year"
HOSPITAL = "Teaching_Hospital_Name"
LEGACY_NPI = "Physician_NPI"
LEGACY_DEVICE = "Name_of_Associated_Device_or_Medical_Supply"
# The first column that exists wins.
FIRST_NAME_COLUMNS = ("Covered_Recipient_First_Name", "Physician_First_Name")
LAST_NAME_COLUMNS = ("Covered_Recipient_Last_Name", "Physician_Last_Name")
SPECIALTY_COLUMNS = ("Physician_Specialty", "Covered_Recipient_Specialty_1")

# The 15 staging columns, in table order.
STAGING_COLUMNS: tuple[str, ...] = (
    "company_name", "surgeon_name", "npi", "specialty", "city", "state",
    "hospital_name", "payment_date", "payment_year", "payment_month",
    "payment_quarter", "payment_usd", "payment_type", "device_name", "record_id",
)


@dataclass(frozen=True)
class PipelineConfig:
    """Parameters of one pipeline run.

    ``focal_company`` is the company the reports are written for.  ``years`` are
    the program years the yearly ingest reads; ``valid_years`` the payment years
    validation keeps.  ``calendar`` bounds the date dimension.
    """

    focal_company: str = "Stryker"
    years: tuple[int, ...] = (2021, 2022, 2023)
    valid_years: tuple[int, int] = (2018, 2024)
    report_year: int = 2023
    trend_years: tuple[int, int] = (2021, 2023)
    calendar: tuple[str, str] = ("2018-01-01", "2025-12-31")
    leaderboard_size: int = 25
    quota_growth: str = "0.08"
    unmatched_attention_pct: float = 10.0
    maker_keywords: tuple[str, ...] = MAKER_KEYWORDS
    specialty_keywords: tuple[str, ...] = SPECIALTY_KEYWORDS
    company_rules: tuple[CompanyRule, ...] = COMPANY_RULES
    payment_type_rules: tuple[tuple[str, tuple[str, ...]], ...] = PAYMENT_TYPE_RULES
    states: tuple[tuple[str, str, str, str], ...] = US_STATES
    missing_tokens: tuple[str, ...] = MISSING_TOKENS
    header_aliases: dict[str, str] = field(default_factory=lambda: dict(LEGACY_HEADER_ALIASES))

    def company_labels(self) -> list[str]:
        return [r.label for r in self.company_rules] + [FALLBACK_COMPANY]


DEFAULT_CONFIG = PipelineConfig()
