"""Record-level jobs over the landed admission rows: parse, filter, normalize, mask, pick versions.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds the landed
tables as Parquet, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.functions.masks import days_to_shift, keyed_hash, mask_hash
from caretrail.operators.cleaning import drop_incomplete, length_of_stay, normalize_fields, parse_dates
from caretrail.operators.dedup import keep_latest, latest_first
from caretrail.operators.masking import apply_mask_policy
from caretrail.plans import inputs
from caretrail.schema import RAW_FIELDS
from caretrail.sources.feed import require_columns

LINE = ["source_file", "line_no"]


def parsed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows bound by name to the fifteen fields, dates parsed; lineage kept."""
    landed = require_columns(inputs.feed(spark, tables_dir), RAW_FIELDS)
    return parse_dates(landed)


def read_admission_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row typed under the fixed schema; bad dates become NULL, nothing else changes."""
    return parsed_records(spark, tables_dir).select(*LINE, *RAW_FIELDS)


def drop_incomplete_admissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed rows that carry a patient id, an admission date and a department."""
    return drop_incomplete(parsed_records(spark, tables_dir)).select(*LINE, *RAW_FIELDS)


def normalize_admission_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gender, department, diagnosis code and flag standardized on every landed row."""
    return normalize_fields(inputs.feed(spark, tables_dir)).select(
        *LINE, "gender", "department", "diagnosis_code", "readmission_flag"
    )


def length_of_stay_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length of stay in days of every landed row, from its parsed dates."""
    return parsed_records(spark, tables_dir).select(
        *LINE, "admission_date", "discharge_date", length_of_stay().alias("length_of_stay_days")
    )


def mask_patient_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row with the masking policy table applied to its text fields."""
    rules = inputs.policy(spark, tables_dir)
    return apply_mask_policy(inputs.feed(spark, tables_dir), rules).select(*LINE, *RAW_FIELDS)


def pseudonymize_with_salt(spark: SparkSession, tables_dir: str, salt: str = "demo-salt") -> DataFrame:
    """Keyed (HMAC-SHA-256) pseudonym of every distinct raw patient id, with its row count.

    Both hashes are computed per row before the aggregation, so the shuffle
    carries hashes and never the raw id.
    """
    ids = inputs.feed(spark, tables_dir).where(F.col("patient_id").isNotNull())
    return (
        ids.select(
            mask_hash("patient_id").alias("id_hash_unsalted"),
            keyed_hash("patient_id", salt).alias("pseudonym"),
        )
        .groupBy("id_hash_unsalted", "pseudonym")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("id_hash_unsalted", "pseudonym", "rows")
    )


def shift_patient_dates(spark: SparkSession, tables_dir: str, salt: str = "demo-salt") -> DataFrame:
    """Stays for release, each patient's dates moved back by a secret number of days.

    Stay lengths and the gaps between a patient's stays stay true. The salt is no part of
    the result; keep it away from whoever gets the stays.
    """
    secret = {"patient_pseudonym": keyed_hash("patient_id", salt), "_shift": days_to_shift("patient_id", salt)}
    return inputs.stays(spark, tables_dir, extra=secret).select(
        "patient_pseudonym",
        F.date_sub("admission_date", "_shift").alias("admission_date"),
        F.date_sub("discharge_date", "_shift").alias("discharge_date"),
        "department", "diagnosis_code", "readmission_flag", "length_of_stay_days",
    )


LATEST_COLUMNS = [
    "patient_id",
    "admission_date",
    "source_file",
    "line_no",
    "landed_at",
    "first_name",
    "last_name",
    "date_of_birth",
    "gender",
    "contact_number",
    "email",
    "discharge_date",
    "department",
    "diagnosis_code",
    "diagnosis_desc",
    "attending_doctor",
    "hospital_id",
    "readmission_flag",
]


def latest_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete rows reduced to the last-landed version per (raw patient id, admission date)."""
    complete = drop_incomplete(parsed_records(spark, tables_dir))
    return keep_latest(
        complete, ["patient_id", "admission_date"], latest_first("landed_at", "source_file", "line_no")
    )


def keep_latest_admission(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per patient and admission date: the version that landed last."""
    return latest_records(spark, tables_dir).select(*LATEST_COLUMNS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) of the record-level jobs.

_RAW = ", ".join(RAW_FIELDS)

READ_ADMISSION_CSV_SQL = f"WITH {inputs.PARSED_FEED_SQL} SELECT source_file, line_no, {_RAW} FROM parsed"

DROP_INCOMPLETE_ADMISSIONS_SQL = (
    f"WITH {inputs.PARSED_FEED_SQL} SELECT source_file, line_no, {_RAW} FROM parsed "
    "WHERE patient_id IS NOT NULL AND admission_date IS NOT NULL AND department IS NOT NULL"
)

NORMALIZE_ADMISSION_FIELDS_SQL = """
SELECT source_file, line_no, upper(trim(gender, ' ')) AS gender, upper(trim(department, ' ')) AS department,
       trim(diagnosis_code, ' ') AS diagnosis_code,
       CASE WHEN upper(trim(readmission_flag, ' ')) IN ('YES', 'Y', '1') THEN 'Y' ELSE 'N' END AS readmission_flag
FROM admission_feed"""

LENGTH_OF_STAY_SQL = (
    f"WITH {inputs.PARSED_FEED_SQL} SELECT source_file, line_no, admission_date, discharge_date, "
    "CAST(discharge_date - admission_date AS INTEGER) AS length_of_stay_days FROM parsed"
)

# Written for the default policy table (hash the id, mask names and mail, drop the birth
# date, star the phone digits).
MASK_PATIENT_FIELDS_SQL = """
SELECT source_file, line_no, sha256(patient_id) AS patient_id, '***MASKED***' AS first_name,
       '***MASKED***' AS last_name, CAST(NULL AS VARCHAR) AS date_of_birth, gender,
       regexp_replace(contact_number, '[0-9]', '*', 'g') AS contact_number, '***MASKED***' AS email,
       admission_date, discharge_date, department, diagnosis_code, diagnosis_desc, attending_doctor,
       hospital_id, readmission_flag
FROM admission_feed"""

KEEP_LATEST_ADMISSION_SQL = f"""
WITH {inputs.PARSED_FEED_SQL}
SELECT {", ".join(LATEST_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY patient_id, admission_date
                               ORDER BY landed_at DESC, source_file DESC, line_no DESC) AS rn
  FROM parsed
  WHERE patient_id IS NOT NULL AND admission_date IS NOT NULL AND department IS NOT NULL)
WHERE rn = 1"""
