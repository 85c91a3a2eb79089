"""Reports on patients who come back: how soon, after what kind of discharge, and where more often than expected."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from caretrail.operators import encounters, profiles, readmission
from caretrail.plans import inputs
from caretrail.plans.messages import COMBINED_STAYS_SQL, combined_stays


def time_to_readmission(spark: SparkSession, tables_dir: str, observed_to: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Share of discharged patients not yet back after each number of days, per department."""
    return readmission.time_to_readmission(combined_stays(spark, tables_dir), observed_to)


def disposition_by_readmission(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-day readmission by how the earlier stay ended: home, transfer, against advice and so on."""
    discharges = spark.read.parquet(inputs.table_path(tables_dir, "discharge_records"))
    return encounters.readmission_by_disposition(combined_stays(spark, tables_dir), discharges)


def risk_adjusted_readmissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hospitals' 30-day readmissions against what their mix of departments and patient ages leads to expect."""
    stays = combined_stays(spark, tables_dir, extra={"age_band": profiles.age_band()})
    return readmission.risk_adjusted(stays, ["department", "age_band"])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_NEXT_SQL = "lead(admission_date) OVER (PARTITION BY patient_id ORDER BY admission_date) AS next_admission"

TIME_TO_READMISSION_SQL = f"""
WITH {COMBINED_STAYS_SQL},
known AS (SELECT *, {_NEXT_SQL} FROM stays WHERE admission_date <= DATE '2024-12-31'),
followed AS (
  SELECT department, CAST(coalesce(next_admission, DATE '2024-12-31') - discharge_date AS INTEGER) AS days,
         next_admission IS NOT NULL AS returned
  FROM known WHERE discharge_date <= DATE '2024-12-31'
),
returns AS (
  SELECT r.department, r.days, (SELECT count(*) FROM followed f WHERE f.department = r.department AND f.days >= r.days) AS at_risk,
         r.readmitted
  FROM (SELECT department, days, count(*) AS readmitted FROM followed WHERE returned AND days >= 0 GROUP BY 1, 2) r
)
SELECT *, product(1 - readmitted / at_risk) OVER (PARTITION BY department ORDER BY days) AS not_readmitted_share
FROM returns"""

DISPOSITION_BY_READMISSION_SQL = f"""
WITH {COMBINED_STAYS_SQL},
last AS (
  SELECT sha256(patient_id) AS patient_id, admission_date, trim(disposition, ' ') AS code FROM discharge_records
  QUALIFY row_number() OVER (PARTITION BY patient_id, admission_date
                             ORDER BY recorded_on DESC NULLS LAST, record_id DESC NULLS LAST) = 1
),
counts AS (
  SELECT CASE WHEN code IS NULL THEN 'unknown' WHEN code = '01' THEN 'home' WHEN code IN ('02', '03') THEN 'transferred'
              WHEN code = '07' THEN 'against_advice' WHEN code = '20' THEN 'died' ELSE 'other' END AS disposition,
         count(*) AS discharged_stays, count(*) FILTER (WHERE next_admission - discharge_date BETWEEN 0 AND 30) AS readmitted_stays
  FROM (SELECT *, {_NEXT_SQL} FROM stays) LEFT JOIN last USING (patient_id, admission_date)
  WHERE discharge_date IS NOT NULL GROUP BY 1
)
SELECT *, {inputs.round2_sql('readmitted_stays / discharged_stays * 100')} AS readmission_rate_pct FROM counts"""
