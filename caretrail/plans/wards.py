"""Reports that hold stays against what else hospitals record: messages, beds, dispositions, landed files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.operators import encounters, profiles
from caretrail.operators.cleaning import drop_incomplete
from caretrail.plans import inputs
from caretrail.plans.messages import COMBINED_STAYS_SQL, HL7_ROWS_SQL, combined_stays


def hl7_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One encounter per HL7 stay, put together from all its messages."""
    return encounters.hl7_encounters(inputs.hl7(spark, tables_dir))


def bed_occupancy_rate(spark: SparkSession, tables_dir: str, threshold_pct: float = 85) -> DataFrame:
    """Daily occupancy of every ward through 2024-12-31, from the stays of both feeds and the staffed beds."""
    columns = ["hospital_id", "department", "admission_date", "discharge_date"]
    stays = inputs.stays(spark, tables_dir).select(*columns).unionAll(hl7_encounters(spark, tables_dir).select(*columns))
    beds = spark.read.parquet(inputs.table_path(tables_dir, "staffed_beds"))
    return encounters.bed_occupancy(stays, beds, dt.date(2024, 12, 31), threshold_pct)


def recovery_rates_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recovery and death rates per diagnosis category, from recorded dispositions."""
    discharges = spark.read.parquet(inputs.table_path(tables_dir, "discharge_records"))
    return encounters.recovery_rates(combined_stays(spark, tables_dir), discharges)


def source_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file, how many rows silver keeps and why it leaves out the others."""
    bronze = inputs.landed_bronze(spark, tables_dir)
    per_file = {
        "landed_rows": bronze,
        "lines": bronze.select("source_file", "line_no").distinct(),
        "complete": drop_incomplete(bronze).select("source_file", "line_no").distinct(),
        "kept_rows": inputs.stays(spark, tables_dir, extra={"source_file": F.col("source_file")}),
    }
    counts = None
    for name, rows in per_file.items():
        one = rows.groupBy("source_file").agg(F.count(F.lit(1)).alias(name))
        counts = one if counts is None else counts.join(one, "source_file", "left")
    counts = counts.fillna(0)
    return counts.select(
        "source_file", "landed_rows", (F.col("landed_rows") - F.col("lines")).alias("repeated_rows"),
        (F.col("lines") - F.col("complete")).alias("incomplete_rows"),
        (F.col("complete") - F.col("kept_rows")).alias("superseded_rows"), "kept_rows",
    )


def research_extract(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Stays without ids, exact dates, doctors or free text, where at least ``k`` patients share their traits."""
    traits = ["admission_year", "age_band", "gender", "department"]
    stays = inputs.stays(spark, tables_dir, extra={"age_band": profiles.age_band()}).withColumn(
        "admission_year", F.year("admission_date")
    )
    shared = stays.groupBy(*traits).agg(F.count_distinct("patient_id").alias("patients")).where(F.col("patients") >= k)
    same = F.lit(True)
    for c in traits:
        same &= F.col(f"s.{c}").eqNullSafe(F.col(f"g.{c}"))
    released = stays.alias("s").join(shared.alias("g"), same, "left_semi")
    return released.select(*traits, "diagnosis_code", "length_of_stay_days", "readmission_flag")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_r2 = inputs.round2_sql


def _best(field: str) -> str:
    return (
        f"arg_max({field}, (list_position(['ADT^A01', 'ADT^A08', 'ADT^A03'], message_type), received_at, control_id)) "
        f"FILTER (WHERE {field} IS NOT NULL)"
    )


# CTEs ``hl7rows`` and ``encounters``.
_ENCOUNTERS_SQL = f"""{HL7_ROWS_SQL},
encounters AS (
  SELECT hospital_id, sha256(patient_id) AS patient_id, admission_date, {_best('discharge_date')} AS discharge_date,
         upper(trim({_best('department')}, ' ')) AS department, trim({_best('diagnosis_code')}, ' ') AS diagnosis_code,
         {_best('attending_doctor')} AS attending_doctor,
         CASE WHEN upper(trim({_best('readmission_flag')}, ' ')) IN ('YES', 'Y', '1') THEN 'Y' ELSE 'N' END AS readmission_flag,
         count(DISTINCT control_id) FILTER (WHERE message_type = 'ADT^A01') AS admits,
         count(DISTINCT control_id) FILTER (WHERE message_type = 'ADT^A08') AS updates,
         count(DISTINCT control_id) FILTER (WHERE message_type = 'ADT^A03') AS discharges
  FROM hl7rows
  WHERE message_type IN ('ADT^A01', 'ADT^A08', 'ADT^A03') AND hospital_id IS NOT NULL
    AND hl7rows.patient_id IS NOT NULL AND admission_date IS NOT NULL
  GROUP BY hospital_id, hl7rows.patient_id, admission_date
)"""

HL7_ENCOUNTERS_SQL = f"WITH {_ENCOUNTERS_SQL} SELECT * FROM encounters"

BED_OCCUPANCY_RATE_SQL = f"""
WITH {inputs.SILVER_STAYS_SQL}, {_ENCOUNTERS_SQL},
spans AS (
  SELECT upper(trim(hospital_id, ' ')) AS hospital_id, upper(trim(department, ' ')) AS department, admission_date AS st,
         least(coalesce(discharge_date, DATE '2025-01-01'), DATE '2025-01-01') AS en
  FROM (SELECT hospital_id, department, admission_date, discharge_date FROM stays
        UNION ALL SELECT hospital_id, department, admission_date, discharge_date FROM encounters)
  WHERE hospital_id IS NOT NULL AND department IS NOT NULL
),
days AS (
  SELECT hospital_id, department, CAST(unnest(generate_series(st, en - 1, INTERVAL 1 DAY)) AS DATE) AS census_date
  FROM spans WHERE st < en
),
census AS (SELECT hospital_id, department, census_date, count(*) AS in_house FROM days GROUP BY 1, 2, 3),
staffed AS (
  SELECT c.*, (SELECT CAST(coalesce(sum(b.beds), 0) AS BIGINT) FROM staffed_beds b
               WHERE upper(trim(b.hospital_id, ' ')) = c.hospital_id AND upper(trim(b.department, ' ')) = c.department
                 AND b.valid_from <= c.census_date AND (b.valid_to IS NULL OR b.valid_to >= c.census_date)) AS staffed_beds
  FROM census c
)
SELECT *, occupancy_pct > 85 AS above_threshold FROM (
  SELECT *, CASE WHEN staffed_beds > 0 THEN {_r2('in_house / staffed_beds * 100')} END AS occupancy_pct FROM staffed)"""

RECOVERY_RATES_BY_CATEGORY_SQL = f"""
WITH {COMBINED_STAYS_SQL},
last AS (
  SELECT sha256(patient_id) AS patient_id, admission_date, trim(disposition, ' ') AS code FROM discharge_records
  QUALIFY row_number() OVER (PARTITION BY patient_id, admission_date
                             ORDER BY recorded_on DESC NULLS LAST, record_id DESC NULLS LAST) = 1
),
counts AS (
  SELECT upper(left(diagnosis_code, 3)) AS diagnosis_category, count(*) AS total_cases,
         count(*) FILTER (WHERE code = '01') AS went_home, count(*) FILTER (WHERE code IN ('02', '03')) AS transferred,
         count(*) FILTER (WHERE code = '20') AS died, count(*) FILTER (WHERE code NOT IN ('01', '02', '03', '20')) AS other,
         count(*) FILTER (WHERE code IS NULL) AS unknown
  FROM stays LEFT JOIN last USING (patient_id, admission_date) GROUP BY 1
)
SELECT *, CASE WHEN total_cases > unknown THEN {_r2('went_home / (total_cases - unknown) * 100')} END AS recovery_rate_pct,
       CASE WHEN total_cases > unknown THEN {_r2('died / (total_cases - unknown) * 100')} END AS death_rate_pct
FROM counts"""

SOURCE_RECONCILIATION_SQL = f"""
WITH {inputs.PARSED_FEED_SQL},
lines AS (
  SELECT *, patient_id IS NOT NULL AND admission_date IS NOT NULL AND department IS NOT NULL AS complete,
         row_number() OVER (PARTITION BY source_file, line_no) AS copy
  FROM parsed
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY complete AND copy = 1, patient_id, admission_date
                               ORDER BY landed_at DESC, source_file DESC, line_no DESC) AS version
  FROM lines
)
SELECT source_file, count(*) AS landed_rows, count(*) FILTER (WHERE copy > 1) AS repeated_rows,
       count(*) FILTER (WHERE copy = 1 AND NOT complete) AS incomplete_rows,
       count(*) FILTER (WHERE copy = 1 AND complete AND version > 1) AS superseded_rows,
       count(*) FILTER (WHERE copy = 1 AND complete AND version = 1) AS kept_rows
FROM ranked GROUP BY 1"""
