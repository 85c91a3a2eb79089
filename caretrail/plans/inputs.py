"""Input tables of a landing folder, and the stays every report starts from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.operators.cleaning import Instant
from caretrail.operators.dedup import feed_to_bronze
from caretrail.operators.masking import DEFAULT_POLICY, read_mask_policy
from caretrail.plans.layers import silver_plan
from caretrail.sources.feed import read_feed, read_hl7

FEED_TABLE = "admission_feed"
HL7_TABLE = "hl7_messages"
POLICY_TABLE = "mask_policy"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def feed(spark: SparkSession, tables_dir: str, spread: bool = True) -> DataFrame:
    """The landed admission rows; ``spread=False`` keeps the scan as stored (for batch ingest,
    whose partitioned write redistributes the rows anyway)."""
    return read_feed(spark, table_path(tables_dir, FEED_TABLE), spread)


def hl7(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_hl7(spark, table_path(tables_dir, HL7_TABLE))


def policy(spark: SparkSession, tables_dir: str):
    return read_mask_policy(spark, table_path(tables_dir, POLICY_TABLE))


def landed_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze records of the whole feed, each stamped with its file's arrival time."""
    return feed_to_bronze(feed(spark, tables_dir), F.col("landed_at"))


def stays(
    spark: SparkSession,
    tables_dir: str,
    at: Instant = None,
    order_by: list[Column] | None = None,
    extra: dict[str, Column] | None = None,
    bronze: DataFrame | None = None,
) -> DataFrame:
    """Silver stays of the whole feed, computed in place (not stored), default masking policy."""
    source = bronze if bronze is not None else landed_bronze(spark, tables_dir)
    silver, _ = silver_plan(source, DEFAULT_POLICY, at, order_by, extra=extra)
    return silver


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over views named after the landed tables. Tests
# run it next to the Spark jobs and compare the results row for row.


def round2_sql(expr: str) -> str:
    """Round half up to 2 places through the decimal text of the double, as Spark does."""
    return f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE)"


def landed_date_sql(col: str) -> str:
    """SQL parsing landed ``YYYY-M-D`` text to a date, NULL otherwise."""
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END"
    )


# CTE ``parsed``: every landed row with its three dates parsed.
PARSED_FEED_SQL = f"""
parsed AS (
  SELECT source_file, line_no, landed_at, patient_id, first_name, last_name,
         {landed_date_sql('date_of_birth')} AS date_of_birth, gender, contact_number, email,
         {landed_date_sql('admission_date')} AS admission_date,
         {landed_date_sql('discharge_date')} AS discharge_date,
         department, diagnosis_code, diagnosis_desc, attending_doctor, hospital_id, readmission_flag
  FROM admission_feed
)"""

# CTEs ``parsed``, ``complete``, ``cleaned`` and ``stays``: the silver stays of the feed
# (default masking policy, versions ordered by arrival, file and line).
SILVER_STAYS_SQL = PARSED_FEED_SQL + """,
complete AS (
  SELECT * FROM parsed
  WHERE patient_id IS NOT NULL AND admission_date IS NOT NULL AND department IS NOT NULL
),
cleaned AS (
  SELECT '***MASKED***' AS first_name, '***MASKED***' AS last_name, CAST(NULL AS DATE) AS date_of_birth,
         upper(trim(gender, ' ')) AS gender,
         regexp_replace(contact_number, '[0-9]', '*', 'g') AS contact_number,
         '***MASKED***' AS email, admission_date, discharge_date,
         upper(trim(department, ' ')) AS department, trim(diagnosis_code, ' ') AS diagnosis_code,
         diagnosis_desc, attending_doctor, hospital_id,
         CASE WHEN upper(trim(readmission_flag, ' ')) IN ('YES', 'Y', '1') THEN 'Y' ELSE 'N' END AS readmission_flag,
         landed_at AS ingestion_timestamp, 'silver' AS layer, 'EHR_SYSTEM' AS data_source,
         CAST(discharge_date - admission_date AS INTEGER) AS length_of_stay_days,
         sha256(patient_id) AS patient_id, source_file, line_no
  FROM complete
),
stays AS (
  SELECT * EXCLUDE (rn, source_file, line_no) FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id, admission_date
                                 ORDER BY ingestion_timestamp DESC, source_file DESC, line_no DESC) AS rn
    FROM cleaned)
  WHERE rn = 1
)"""
