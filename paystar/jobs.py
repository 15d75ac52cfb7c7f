"""Jobs: each query of the pipeline as a function of ``(spark, data_dir)``.

``data_dir`` is a folder of Parquet tables named after their contents:
``general_payments`` and ``legacy_general_payments`` (yearly export rows in the
current and the older header layout), ``payment_export_lines`` (raw lines of
export files) and ``staged_payments`` (cleaned staging rows).  Each job reads the
tables it needs, runs the pipeline steps and returns a DataFrame; jobs that
store tables write them under :func:`output_root`, one folder per job, with
full-refresh semantics.

Star-schema jobs build the star from ``staged_payments`` in the ``name_state``
match mode unless their name says otherwise.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar import config as C
from paystar.config import DEFAULT_CONFIG, PipelineConfig
from paystar.operators import clean
from paystar.plans import activity, increments, ingest, measures, outlook, pages, people, publications, quality, reports, star
from paystar.plans.refresh import run_refresh
from paystar.sources import exports, sinks

LOG = logging.getLogger(__name__)
CFG: PipelineConfig = DEFAULT_CONFIG
OUTPUT_ROOT_CONF = "spark.paystar.outputRoot"
STAGING_TABLE = "raw.raw_payments"


def output_root(spark: SparkSession, job: str) -> str:
    """Where a job stores its tables: ``spark.paystar.outputRoot`` if set, else a
    ``paystar`` folder in the session's warehouse location, then the job name."""
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/paystar"
    return f"{root.rstrip('/')}/{job}"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return exports.read_table(spark, f"{data_dir.rstrip('/')}/{name}.parquet")


def _general(spark, data_dir):
    return _table(spark, data_dir, "general_payments")


def _legacy(spark, data_dir):
    return _table(spark, data_dir, "legacy_general_payments")


def _staged(spark, data_dir):
    return _table(spark, data_dir, "staged_payments")


def _yearly_frames(spark, data_dir, cfg=CFG):
    return ingest.year_frames(_general(spark, data_dir), cfg.years)


def _all_year_frames(spark, data_dir):
    """Every row of both layouts: the older exports (2018-2020), then the current ones."""
    return [_legacy(spark, data_dir), _general(spark, data_dir)]


def _star(spark, data_dir, match=star.NAME_STATE):
    staged = _staged(spark, data_dir)
    dims = star.build_dimensions(staged, CFG)
    return staged, dims, star.star_rows(staged, dims, match)


# ------------------------------------------------------------ cleaning steps

def filter_manufacturers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows whose payer name matches an orthopedic maker keyword."""
    df = _general(spark, data_dir)
    return clean.filter_manufacturers(df, CFG).select(
        C.RECORD_ID, C.PROGRAM_YEAR, "Change_Type", F.col(C.PAYER_NAME).alias("payer_name"),
        F.col(C.AMOUNT).alias("amount_text"))


def filter_specialties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of both layouts whose specialty names an orthopedic-related field."""
    parts = []
    for df in (_general(spark, data_dir), _legacy(spark, data_dir)):
        spec = clean.first_present(df, C.SPECIALTY_COLUMNS)
        kept = clean.filter_specialties(df, CFG)
        parts.append(kept.select(C.RECORD_ID, C.PROGRAM_YEAR,
                                 (F.col(spec) if spec else F.lit(None).cast("string")).alias("specialty")))
    return parts[0].unionByName(parts[1])


def standardize_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company label of every export row."""
    return _general(spark, data_dir).select(
        C.RECORD_ID, F.col(C.PAYER_NAME).alias("payer_name"),
        clean.company_label(F.col(C.PAYER_NAME), CFG).alias("company_name"))


def derive_payment_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment date and its year, month and quarter for every export row."""
    df = clean.derive_payment_dates(_general(spark, data_dir))
    return df.select(C.RECORD_ID, F.col(C.PAYMENT_DATE).alias("date_text"), "payment_date", "payment_year",
                     "payment_month", "payment_quarter")


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment amount in dollars and cents for every export row."""
    df = clean.parse_amounts(_general(spark, data_dir))
    return df.select(C.RECORD_ID, F.col(C.AMOUNT).alias("amount_text"), "payment_usd")


def normalize_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned state and city of every export row."""
    return clean.normalize_locations(_general(spark, data_dir)).select(C.RECORD_ID, "state", "city")


def normalize_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surgeon name, specialty, NPI, hospital and device of rows of both layouts."""
    parts = [clean.normalize_recipients(df).select(C.RECORD_ID, "surgeon_name", "specialty", "npi",
                                                   "hospital_name", "device_name")
             for df in (_general(spark, data_dir), _legacy(spark, data_dir))]
    return parts[0].unionByName(parts[1])


def bucket_payment_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment-type bucket of every export row."""
    return _general(spark, data_dir).select(
        C.RECORD_ID, F.col(C.NATURE).alias("nature"),
        clean.payment_type_bucket(F.col(C.NATURE), CFG).alias("payment_type"))


def filter_valid_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned export rows that pass validation (no maker or specialty filter)."""
    df = clean.normalize_locations(clean.derive_payment_dates(clean.parse_amounts(_general(spark, data_dir))))
    return clean.filter_valid_payments(df, CFG).select(C.RECORD_ID, "payment_usd", "payment_date",
                                                       "payment_year", "state")


# ------------------------------------------------------------------ ingest

def read_payment_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records parsed from raw export lines of program years 2021-2023."""
    lines = _table(spark, data_dir, "payment_export_lines")
    rec = exports.parse_export_lines(lines, CFG.years)
    renamed = {
        "recipient_type": "Covered_Recipient_Type", "first_name": "Covered_Recipient_First_Name",
        "last_name": "Covered_Recipient_Last_Name", "specialty": "Covered_Recipient_Specialty_1",
        "hospital_name": C.HOSPITAL, "payer_name": C.PAYER_NAME, "amount_text": C.AMOUNT,
        "nature_text": C.NATURE, "device_text": "Name_of_Drug_or_Biological_or_Device_or_Medical_Supply_1",
    }
    order = ["file_name", "first_line", "Change_Type", C.RECORD_ID, C.PROGRAM_YEAR, "recipient_type",
             "first_name", "last_name", C.CITY, C.STATE, "specialty", "hospital_name", "payer_name",
             "amount_text", C.PAYMENT_DATE, "nature_text", "Contextual_Information", "device_text"]

    def pick(name):
        src = renamed.get(name, name)
        return (F.col(src) if src in rec.columns else F.lit(None).cast("string")).alias(name)
    return rec.select(*[pick(n) for n in order])


def union_source_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of both header layouts appended by column name."""
    u = exports.union_source_years([_general(spark, data_dir), _legacy(spark, data_dir)], CFG.header_aliases)
    return u.select(
        C.RECORD_ID, C.PROGRAM_YEAR, "Change_Type", C.PAYMENT_DATE,
        F.col("Covered_Recipient_First_Name").alias("first_name"),
        F.col("Covered_Recipient_Last_Name").alias("last_name"),
        F.col("Covered_Recipient_Specialty_1").alias("specialty"),
        F.col("Covered_Recipient_Profile_ID").alias("recipient_profile_id"),
        F.col("Covered_Recipient_NPI").alias("recipient_npi"),
        "Physician_Profile_ID", "Physician_NPI",
        F.col(C.PAYER_NAME).alias("payer_name"), F.col(C.AMOUNT).alias("amount_text"))


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-value percentage of every export column over the filtered rows.

    Saves all rows as CSV and prints the 15 highest."""
    path = sinks.output_path(output_root(spark, "null_audit"), "null_audit")
    sinks.write_csv(ingest.null_audit(ingest.orthopedic_rows(_yearly_frames(spark, data_dir), CFG), CFG), path)
    audit = (sinks.read_csv_text(spark, path, ["column", "null_pct"])
             .select("column", F.col("null_pct").cast("double").alias("null_pct"))
             .orderBy(F.col("null_pct").desc_nulls_last(), "column"))
    audit.show(15, truncate=False)
    return audit


def ingest_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, kept and removed by validation per program year and overall."""
    return ingest.ingest_funnel(_yearly_frames(spark, data_dir), CFG)


def company_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filtered export rows per company label."""
    return ingest.company_distribution(_yearly_frames(spark, data_dir), CFG)


def payment_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filtered export rows per payment-type bucket."""
    return ingest.payment_type_distribution(_yearly_frames(spark, data_dir), CFG)


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the staging rows the yearly ingest produces."""
    return ingest.ingest_summary(ingest.staging_rows(_yearly_frames(spark, data_dir), CFG))


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five companies with the largest totals in the ingested staging rows."""
    return ingest.top_companies(ingest.staging_rows(_yearly_frames(spark, data_dir), CFG), 5)


def ingest_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole yearly ingest (2021-2023); returns the stored staging rows."""
    run = ingest.run_ingest(_yearly_frames(spark, data_dir), output_root(spark, "ingest_payments"), CFG,
                            STAGING_TABLE)
    return run.staging


def ingest_all_program_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingest widened to program years 2018-2023 over both header layouts."""
    run = ingest.run_ingest(_all_year_frames(spark, data_dir),
                            output_root(spark, "ingest_all_program_years"), CFG, STAGING_TABLE)
    return run.staging


def damaged_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Damaged records of all export files, with their place, fault and text (stored)."""
    path = output_root(spark, "damaged_export_records")
    sinks.replace_table(exports.damaged_records(_table(spark, data_dir, "payment_export_lines")), path)
    return spark.read.parquet(path)


def ingest_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ingest starting from raw export lines."""
    lines = _table(spark, data_dir, "payment_export_lines")
    frames = exports.parse_export_layouts(lines, CFG.years)
    run = ingest.run_ingest(frames, output_root(spark, "ingest_export_files"), CFG, STAGING_TABLE)
    return run.staging


def ingest_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ingest from a folder of export CSV files (``...py<year>.csv``); returns the load log per file."""
    return ingest.ingest_csv_folder(spark, folder, output_root(spark, "ingest_csv_folder"), CFG, STAGING_TABLE)


def merge_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """All program years with each payment in its latest published version (stored)."""
    return publications.store_publications(_all_year_frames(spark, data_dir), output_root(spark, "merge_publications"), CFG)


def _merged(spark, data_dir):
    """All payments to surgeons with a profile id, each in its latest published version."""
    versions = publications.latest_versions(publications.payment_versions(_all_year_frames(spark, data_dir), CFG))
    return publications.merged_payments(versions).filter("profile_id != ''")


def surgeon_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per surgeon over all program years, linked by profile id."""
    return publications.surgeon_master(_merged(spark, data_dir), CFG.focal_company)


def surgeon_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each surgeon's specialty and place with the period in which they held (stored)."""
    path = output_root(spark, "surgeon_history")
    sinks.replace_table(people.surgeon_history(_merged(spark, data_dir)), path)
    return spark.read.parquet(path)


def link_surgeons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surgeon rows linked into people without their profile ids.

    The ids then measure the links: precision and recall are stored beside them and logged."""
    payments = _merged(spark, data_dir).filter("surgeon_name != ''").select(*people.SURGEON_DETAILS, "profile_id")
    root = output_root(spark, "link_surgeons")
    rows = sinks.output_path(root, "surgeon_rows")
    sinks.replace_table(payments.groupBy(*people.SURGEON_DETAILS, "profile_id").agg(F.count(F.lit(1)).alias("payments")), rows)
    stored, path = spark.read.parquet(rows), sinks.output_path(root, "links")
    sinks.replace_table(people.link_surgeons(stored), path)
    links = spark.read.parquet(path)
    sinks.replace_table(people.linkage_quality(stored, links), sinks.output_path(root, "quality"))
    quality_row = spark.read.parquet(sinks.output_path(root, "quality")).first()
    LOG.info("surgeon links: precision %.4f, recall %.4f over %d payments", *quality_row)
    return links


def unusual_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged payments far above what the same company usually pays for the same purpose."""
    return outlook.unusual_payments(_staged(spark, data_dir))


def quota_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The focal company's monthly payments per sales district in 2023, forecast from the two years before."""
    staged = _staged(spark, data_dir)
    dims = star.build_dimensions(staged, CFG)
    return outlook.quota_forecast(star.star_rows(staged, dims, star.FULL, surgeon_attributes=False), dims.company, dims.geography)


def export_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write staging rows as CSV and return them as read back, all as text."""
    staged = _staged(spark, data_dir).select(*C.STAGING_COLUMNS)
    path = sinks.output_path(output_root(spark, "export_clean_csv"), "clean_payments")
    sinks.write_csv(sinks.as_text(staged), path)
    return sinks.read_csv_text(spark, path, list(C.STAGING_COLUMNS))


def load_staging_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the staging table with the staged rows; report the count read back."""
    staged = _staged(spark, data_dir).select(*C.STAGING_COLUMNS)
    rows = sinks.replace_table(staged, sinks.staging_path(output_root(spark, "load_staging_table")),
                               STAGING_TABLE)
    return spark.createDataFrame([(rows,)], "rows_loaded bigint")


# -------------------------------------------------------------------- star

def build_dim_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company dimension (stored); staged names it lacks are stored beside it."""
    root = output_root(spark, "build_dim_company")
    dim = star.build_dim_company(spark, CFG)
    sinks.replace_table(dim, sinks.star_path(root, "dim_company"))
    lacking = _staged(spark, data_dir).select("company_name").distinct().join(dim, "company_name", "left_anti")
    sinks.replace_table(lacking, sinks.output_path(root, "coverage", "companies_missing"))
    return dim


def build_dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """The geography dimension (stored); staged states it lacks are stored beside it."""
    root = output_root(spark, "build_dim_geography")
    dim = star.build_dim_geography(spark, CFG)
    sinks.replace_table(dim, sinks.star_path(root, "dim_geography"))
    lacking = _staged(spark, data_dir).select("state").distinct().join(dim, "state", "left_anti")
    sinks.replace_table(lacking, sinks.output_path(root, "coverage", "states_missing"))
    return dim


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar dimension (stored); staged rows dated outside it are counted."""
    root = output_root(spark, "build_dim_date")
    dim = star.build_dim_date(spark, CFG)
    sinks.replace_table(dim, sinks.star_path(root, "dim_date"))
    outside = (_staged(spark, data_dir).join(F.broadcast(dim.select(F.col("full_date").alias("payment_date"))),
                                             "payment_date", "left_anti")
               .agg(F.count(F.lit(1)).alias("rows_outside_calendar")))
    sinks.replace_table(outside, sinks.output_path(root, "coverage", "dates_outside"))
    return dim


def build_dim_surgeon(spark: SparkSession, data_dir: str) -> DataFrame:
    """The surgeon dimension derived from staging."""
    return star.build_dim_surgeon(_staged(spark, data_dir), CFG)


def build_fact_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payment fact, name-and-state surgeon match."""
    staged = _staged(spark, data_dir)
    return star.build_fact(staged, star.build_dimensions(staged, CFG), star.NAME_STATE)


def build_fact_payments_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payment fact, full six-column surgeon match (no repeated payments)."""
    staged = _staged(spark, data_dir)
    return star.build_fact(staged, star.build_dimensions(staged, CFG), star.FULL)


def star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with their dimension attributes."""
    staged = _staged(spark, data_dir)
    return star.keyed_star_view(staged, star.build_dimensions(staged, CFG))


def _load(spark: SparkSession, data_dir: str, job: str, match: str = star.NAME_STATE):
    from paystar.plans.refresh import load_star
    return load_star(_staged(spark, data_dir), output_root(spark, job), CFG, match)


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the four dimensions and the fact; return the stored fact."""
    return _load(spark, data_dir, "load_star_schema").fact_payments


def update_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """A star loaded year by year: each payment year is added to the stored tables.

    Every run loads a star of its own, in a new folder."""
    root = sinks.output_path(output_root(spark, "update_star_schema"), uuid.uuid4().hex)
    return increments.add_years(_staged(spark, data_dir), root, CFG)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, reference, not-null and length rules over the stored star."""
    return quality.check_constraints(_load(spark, data_dir, "check_constraints"))


# ----------------------------------------------------------------- quality

def verify_staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-company profile of the staging table."""
    return quality.verify_staging_profile(_staged(spark, data_dir))


def verify_staging_key_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of the staging key columns."""
    return quality.verify_staging_key_nulls(_staged(spark, data_dir))


def etl_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the seeded dimensions, staging, fact and surgeons."""
    staged, dims, rows = _star(spark, data_dir)
    return quality.table_row_counts({
        "dim_company": dims.company, "dim_geography": dims.geography, "dim_date": dims.date,
        "staging": staged, "fact_payments": rows, "dim_surgeon": dims.surgeon})


def reconcile_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows lost by the name-and-state load and fact rows in excess."""
    staged, _, rows = _star(spark, data_dir)
    return quality.reconcile_load(staged, rows, CFG.unmatched_attention_pct)


def etl_company_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows, total paid and distinct surgeon keys per company."""
    staged, dims, rows = _star(spark, data_dir)
    return quality.etl_company_totals(rows, dims.company)


def republished_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record ids published more than once across both export layouts."""
    cols = ["Record_ID", "Change_Type", C.AMOUNT, "Payment_Publication_Date"]
    rows = _general(spark, data_dir).select(*cols).unionByName(_legacy(spark, data_dir).select(*cols))
    return quality.republished_records(rows)


def state_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows and totals per state and year, flagged by whether the star can hold them."""
    return quality.state_coverage(_staged(spark, data_dir), star.build_dim_geography(spark, CFG))


def ambiguous_surgeon_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name-and-state pairs matching several surgeon rows and the payments they repeat."""
    staged = _staged(spark, data_dir)
    dims = star.build_dimensions(staged, CFG)
    return quality.ambiguous_surgeon_matches(staged, dims.surgeon, dims.company)


# ----------------------------------------------------------------- reports

def surgeon_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per surgeon, company and 2023: totals, counts, dates, relationship months."""
    _, _, rows = _star(spark, data_dir)
    return reports.surgeon_summary(rows, CFG.report_year)


def surgeon_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """2023 surgeon summaries ranked within their company, with percentiles."""
    _, _, rows = _star(spark, data_dir)
    return reports.surgeon_ranks(reports.surgeon_summary(rows, CFG.report_year))


def _leaderboard(rows: DataFrame) -> DataFrame:
    """Ranks are per company, so only the focal company's payments are summarised."""
    focal = rows.filter(rows["company_name"] == CFG.focal_company)
    ranks = reports.surgeon_ranks(reports.surgeon_summary(focal, CFG.report_year))
    return reports.surgeon_leaderboard(ranks, CFG.focal_company, CFG.leaderboard_size)


def surgeon_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The focal company's top 25 surgeons by 2023 payments, ties kept."""
    _, _, rows = _star(spark, data_dir)
    return _leaderboard(rows)


def surgeon_leaderboard_full_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leaderboard computed on the fact without repeated payments."""
    _, _, rows = _star(spark, data_dir, star.FULL)
    return _leaderboard(rows)


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company and calendar month of 2021-2023: totals, surgeons, records."""
    _, dims, rows = _star(spark, data_dir)
    return reports.monthly_totals(rows, dims.date, CFG.trend_years)


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trend with windows counted over rows present."""
    _, dims, rows = _star(spark, data_dir)
    return reports.monthly_trend(reports.monthly_totals(rows, dims.date, CFG.trend_years), "rows")


def monthly_trend_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trend with windows over calendar months."""
    _, dims, rows = _star(spark, data_dir)
    return reports.monthly_trend(reports.monthly_totals(rows, dims.date, CFG.trend_years), "calendar")


def competitor_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly payment gap between the focal company and each competitor."""
    _, dims, rows = _star(spark, data_dir)
    monthly = reports.monthly_totals(rows, dims.date, CFG.trend_years)
    return reports.competitor_gap(monthly, CFG.company_labels(), CFG.focal_company)


def surgeon_account_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surgeon accounts the focal company won, kept or lost each year, with the strongest rival."""
    _, _, rows = _star(spark, data_dir, star.FULL)
    return reports.account_changes(rows, CFG.focal_company, CFG.trend_years)


def surgeons_for_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct surgeons paid per company in each month, quarter, year and run of twelve months.

    Merged from monthly sets of surgeons, which are stored."""
    _, _, rows = _star(spark, data_dir, star.FULL)
    path = sinks.output_path(output_root(spark, "surgeons_for_period"), "monthly_sets")
    sinks.replace_table(activity.monthly_surgeon_sets(rows), path)
    return activity.surgeons_for_period(spark.read.parquet(path), activity.reporting_periods(spark, CFG.trend_years))


def relationship_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken runs of months in which a company paid a surgeon."""
    _, _, rows = _star(spark, data_dir, star.FULL)
    return activity.relationship_spells(rows)


# ---------------------------------------------------------------- measures

def territory_scorecard_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The focal company's year-on-year growth by state."""
    _, _, rows = _star(spark, data_dir)
    return measures.territory_scorecard(rows, CFG.focal_company, "state")


def territory_scorecard_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """The focal company's year-on-year growth by sales district."""
    _, _, rows = _star(spark, data_dir)
    return measures.territory_scorecard(rows, CFG.focal_company, "sales_district")


def territory_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The focal company's yearly totals per state, district and region and overall."""
    _, _, rows = _star(spark, data_dir)
    return activity.territory_totals(rows, CFG.focal_company)


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company-year's payments by payment type, with shares."""
    _, _, rows = _star(spark, data_dir)
    return measures.payment_mix(rows)


def quota_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The focal company's district attainment against an 8% growth quota."""
    _, _, rows = _star(spark, data_dir)
    return measures.quota_attainment(rows, CFG.focal_company, "sales_district", CFG.quota_growth)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total payments, records and unique surgeons per company and year."""
    _, _, rows = _star(spark, data_dir)
    return measures.kpi_summary(rows)


def ytd_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly and year-to-date totals per company."""
    _, _, rows = _star(spark, data_dir)
    return measures.ytd_payments(rows)


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-month prior-year totals and growth per company."""
    _, _, rows = _star(spark, data_dir)
    return measures.yoy_growth(rows)


def rolling_12_month_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling twelve-calendar-month average of monthly totals per company."""
    _, _, rows = _star(spark, data_dir)
    return measures.rolling_12_month_avg(rows)


def market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's share of the year's payments."""
    _, _, rows = _star(spark, data_dir)
    return measures.market_share(rows)


def surgeon_rank_by_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surgeon rows ranked by total within each company and year."""
    _, _, rows = _star(spark, data_dir)
    return measures.surgeon_rank_by_total(rows)


def surgeon_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each company-year's payments going to its top 25 surgeon keys."""
    _, _, rows = _star(spark, data_dir)
    return measures.surgeon_concentration(rows, CFG.leaderboard_size)


def district_rank_by_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales districts ranked by total within each company and year."""
    _, _, rows = _star(spark, data_dir)
    return measures.district_rank_by_total(rows)


def _gold(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    staged = _staged(spark, data_dir)
    view = star.keyed_star_view(staged, star.build_dimensions(staged, CFG))
    path = sinks.gold_path(output_root(spark, job))
    sinks.replace_table(measures.gold_rows(view, CFG.focal_company), path)
    return spark.read.parquet(path)


def gold_company_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the focal company's denormalized payments with year-quarter."""
    return _gold(spark, data_dir, "gold_company_payments")


def payments_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The focal company's total and records per state, from the stored gold table."""
    return measures.payments_by_state(_gold(spark, data_dir, "payments_by_state"))


# ------------------------------------------------------------------- pages

def executive_scorecard_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline measures, growth and market share per company and year."""
    _, _, rows = _star(spark, data_dir)
    return pages.executive_scorecard(rows)


def territory_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """The focal company's district growth, quota attainment and states paid."""
    _, _, rows = _star(spark, data_dir)
    return pages.territory(rows, None, CFG.focal_company, CFG.quota_growth)


def leaderboard_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """The focal company's 2023 surgeons ranked, with payment-type shares."""
    _, _, rows = _star(spark, data_dir)
    return pages.leaderboard(rows, CFG.focal_company, CFG.report_year)


def trend_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trend of every company beside its yearly quota attainment."""
    _, dims, rows = _star(spark, data_dir)
    return pages.trend(rows, dims.date, CFG.trend_years, CFG.quota_growth)


def end_to_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduled refresh: ingest, star load, gold table and every report."""
    return run_refresh(spark, _yearly_frames(spark, data_dir), output_root(spark, "end_to_end_refresh"), CFG)
