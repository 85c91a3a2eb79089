"""HL7 hospitals joining the CSV flow: extraction, combined stays, combined readmission."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.operators.cleaning import stamp_ingest
from caretrail.operators.dedup import latest_first
from caretrail.operators.readmission import readmission_within
from caretrail.plans import inputs
from caretrail.schema import BRONZE_COLUMNS, RAW_FIELDS
from caretrail.sources.hl7 import extract_hl7

EXTRACT_COLUMNS = ["control_id", "received_at", "message_type", *RAW_FIELDS]


def extract_hl7_admissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each received HL7 message as one admission record (repeats kept)."""
    return extract_hl7(inputs.hl7(spark, tables_dir)).select(*EXTRACT_COLUMNS)


def hl7_bronze(messages: DataFrame) -> DataFrame:
    """Extracted messages as bronze records, stamped with their receive time."""
    extracted = extract_hl7(messages)
    stamped = stamp_ingest(extracted, F.col("received_at"), "HL7").withColumns(
        {"source_file": F.lit(None).cast("string"), "line_no": F.lit(None).cast("int")}
    )
    return stamped.select(*BRONZE_COLUMNS, "control_id")


# Versions across feeds: latest ingestion first; at equal times a CSV row ranks above an
# HL7 row; then the feed's own tie order (file and line, or control id), greatest first.
def combined_order():
    return [
        F.col("ingestion_timestamp").desc_nulls_last(),
        F.col("_from_csv").desc(),
        *latest_first("source_file", "line_no", "control_id"),
    ]


def combined_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    csv = inputs.landed_bronze(spark, tables_dir).select(
        *BRONZE_COLUMNS, F.lit(None).cast("string").alias("control_id"), F.lit(1).alias("_from_csv")
    )
    hl7 = hl7_bronze(inputs.hl7(spark, tables_dir)).withColumn("_from_csv", F.lit(0))
    return csv.unionByName(hl7)


def combined_stays(spark: SparkSession, tables_dir: str, at=None, extra=None) -> DataFrame:
    bronze = combined_bronze(spark, tables_dir)
    return inputs.stays(spark, tables_dir, at=at, order_by=combined_order(), extra=extra, bronze=bronze)


def combined_admissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver stays from both feeds, cleaned, masked and deduplicated together."""
    return combined_stays(spark, tables_dir)


def combined_readmission_within_30_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date-based 30-day readmission over both feeds, catching returns to another hospital."""
    return readmission_within(combined_stays(spark, tables_dir), 30)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_r2 = inputs.round2_sql


def _compact_date(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{8}}') THEN CAST(try_strptime({expr}, '%Y%m%d') AS DATE) END"


def _f(seg: str, n: int, header: bool = False) -> str:
    return f"split_part({seg}[{n if header else n + 1}], '~', 1)"


def _c(seg: str, n: int, k: int) -> str:
    return f"nullif(split_part({_f(seg, n)}, '^', {k}), '')"


# CTE ``hl7rows``: each message extracted into the record layout.
HL7_ROWS_SQL = f"""
hl7segs AS (
  SELECT control_id AS message_control_id, received_at, message,
         regexp_split_to_array(message, '\\r\\n|\\r|\\n') AS segs
  FROM hl7_messages
),
hl7fields AS (
  SELECT message_control_id, received_at,
         string_split(list_filter(segs, lambda s: starts_with(s, 'MSH|'))[1], '|') AS msh,
         string_split(list_filter(segs, lambda s: starts_with(s, 'PID|'))[1], '|') AS pid,
         string_split(list_filter(segs, lambda s: starts_with(s, 'PV1|'))[1], '|') AS pv1,
         string_split(list_filter(segs, lambda s: starts_with(s, 'DG1|'))[1], '|') AS dg1
  FROM hl7segs
),
hl7rows AS (
  SELECT message_control_id, nullif({_f('msh', 10, True)}, '') AS control_id, received_at,
         nullif({_f('msh', 9, True)}, '') AS message_type,
         {_c('pid', 3, 1)} AS patient_id, {_c('pid', 5, 2)} AS first_name, {_c('pid', 5, 1)} AS last_name,
         {_compact_date(f"nullif({_f('pid', 7)}, '')")} AS date_of_birth,
         nullif({_f('pid', 8)}, '') AS gender,
         {_c('pid', 13, 1)} AS contact_number, {_c('pid', 13, 4)} AS email,
         {_compact_date(f"substr(nullif({_f('pv1', 44)}, ''), 1, 8)")} AS admission_date,
         {_compact_date(f"substr(nullif({_f('pv1', 45)}, ''), 1, 8)")} AS discharge_date,
         nullif({_f('pv1', 10)}, '') AS department,
         {_c('dg1', 3, 1)} AS diagnosis_code, {_c('dg1', 3, 2)} AS diagnosis_desc,
         {_c('pv1', 7, 2)} AS attending_doctor,
         nullif({_f('msh', 4, True)}, '') AS hospital_id,
         CASE WHEN nullif({_f('pv1', 13)}, '') = 'R' THEN 'Y' ELSE nullif({_f('pv1', 13)}, '') END AS readmission_flag
  FROM hl7fields
)"""

EXTRACT_HL7_ADMISSIONS_SQL = f"WITH {HL7_ROWS_SQL} SELECT {', '.join(EXTRACT_COLUMNS)} FROM hl7rows"

_RAW = ", ".join(RAW_FIELDS)

# CTE ``stays`` over both feeds (replaces the CSV-only chain of the landing SQL).
COMBINED_STAYS_SQL = inputs.PARSED_FEED_SQL + f""",
{HL7_ROWS_SQL},
bronze AS (
  SELECT {_RAW}, landed_at AS ingestion_timestamp, 'EHR_SYSTEM' AS data_source, 1 AS from_csv,
         source_file, line_no, CAST(NULL AS VARCHAR) AS control_id
  FROM parsed
  UNION ALL
  SELECT {_RAW}, received_at, 'HL7', 0, NULL, NULL, control_id FROM hl7rows
),
cleaned AS (
  SELECT '***MASKED***' AS first_name, '***MASKED***' AS last_name, CAST(NULL AS DATE) AS date_of_birth,
         upper(trim(gender, ' ')) AS gender,
         regexp_replace(contact_number, '[0-9]', '*', 'g') AS contact_number,
         '***MASKED***' AS email, admission_date, discharge_date,
         upper(trim(department, ' ')) AS department, trim(diagnosis_code, ' ') AS diagnosis_code,
         diagnosis_desc, attending_doctor, hospital_id,
         CASE WHEN upper(trim(readmission_flag, ' ')) IN ('YES', 'Y', '1') THEN 'Y' ELSE 'N' END AS readmission_flag,
         ingestion_timestamp, 'silver' AS layer, data_source,
         CAST(discharge_date - admission_date AS INTEGER) AS length_of_stay_days,
         sha256(patient_id) AS patient_id, from_csv, source_file, line_no, control_id
  FROM bronze
  WHERE patient_id IS NOT NULL AND admission_date IS NOT NULL AND department IS NOT NULL
),
stays AS (
  SELECT * EXCLUDE (rn, from_csv, source_file, line_no, control_id) FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id, admission_date
                                 ORDER BY ingestion_timestamp DESC, from_csv DESC, source_file DESC NULLS LAST,
                                          line_no DESC NULLS LAST, control_id DESC NULLS LAST) AS rn
    FROM cleaned)
  WHERE rn = 1
)"""

COMBINED_ADMISSIONS_SQL = f"""
WITH {COMBINED_STAYS_SQL}
SELECT first_name, last_name, date_of_birth, gender, contact_number, email, admission_date, discharge_date,
       department, diagnosis_code, diagnosis_desc, attending_doctor, hospital_id, readmission_flag,
       ingestion_timestamp, layer, data_source, length_of_stay_days, patient_id,
       CAST(NULL AS TIMESTAMP) AS transformed_timestamp, true AS pii_masked
FROM stays"""

COMBINED_READMISSION_WITHIN_30_DAYS_SQL = f"""
WITH {COMBINED_STAYS_SQL},
nxt AS (
  SELECT *, lead(admission_date) OVER (PARTITION BY patient_id ORDER BY admission_date) AS next_admission
  FROM stays
),
g AS (
  SELECT hospital_id, department, count(*) AS discharged_stays,
         count(*) FILTER (WHERE next_admission - discharge_date BETWEEN 0 AND 30) AS readmitted_stays
  FROM nxt WHERE discharge_date IS NOT NULL GROUP BY 1, 2
)
SELECT hospital_id, department, discharged_stays, readmitted_stays,
       {_r2('readmitted_stays / discharged_stays * 100')} AS readmission_rate_pct
FROM g"""
