"""Reports over the stays and the landing history, as ``(spark, tables_dir)`` functions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from caretrail.operators import audits, census, kpis, profiles, quality, readmission
from caretrail.operators.cleaning import drop_incomplete
from caretrail.plans import inputs
from caretrail.plans.records import parsed_records
from caretrail.schema import RAW_FIELDS


# ---------------------------------------------------------------- trends


def admission_trends_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily admissions per hospital and department, against the previous day with data."""
    return kpis.trends_by_grain(inputs.stays(spark, tables_dir), "day")


def admission_trends_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ISO-week admissions per hospital and department, against the previous week with data."""
    return kpis.trends_by_grain(inputs.stays(spark, tables_dir), "week")


def admission_trends_monthly_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly admissions with empty months as zero, so growth compares adjacent months."""
    return kpis.trends_by_grain(inputs.stays(spark, tables_dir), "month", fill_gaps=True)


def outcomes_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome measures per ICD-10 category (first three characters) and department."""
    return kpis.outcomes_by_category(inputs.stays(spark, tables_dir))


def readmission_rates_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag-based rates per hospital and department, per hospital, and overall."""
    return kpis.readmission_rates_rollup(inputs.stays(spark, tables_dir))


# ---------------------------------------------------------------- readmission


def readmission_within_30_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date-based 30-day readmission rate per hospital and department of the first stay."""
    return readmission.readmission_within(inputs.stays(spark, tables_dir), 30)


def readmission_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stay numbered into readmission episodes (returns within 30 days of discharge)."""
    return readmission.readmission_chains(inputs.stays(spark, tables_dir), 30)


def overlapping_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of one patient's stays whose date ranges overlap."""
    return readmission.overlapping_stays(inputs.stays(spark, tables_dir))


# ---------------------------------------------------------------- occupancy


def daily_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Midnight census per hospital and day through 2024-12-31."""
    return census.daily_census(inputs.stays(spark, tables_dir), dt.date(2024, 12, 31))


def bed_days_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bed days per hospital, department and calendar month."""
    return census.bed_days_by_month(inputs.stays(spark, tables_dir))


def rolling_30_day_admissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 30-day admissions per hospital for every day with admissions."""
    return census.rolling_admissions(inputs.stays(spark, tables_dir), 30)


def admission_day_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hospital days with admissions above mean + 3 standard deviations of the hospital's days."""
    return census.admission_day_anomalies(inputs.stays(spark, tables_dir), 3.0)


# ---------------------------------------------------------------- profiles


def top_diagnoses_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most frequent codes of each department."""
    return profiles.top_diagnoses(inputs.stays(spark, tables_dir), 5)


def frequent_admitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 pseudonymized patients with the most stays."""
    return profiles.frequent_admitters(inputs.stays(spark, tables_dir), 100)


def gender_mix_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stays per department and recorded gender, with shares."""
    return profiles.gender_mix(inputs.stays(spark, tables_dir))


def doctor_workload_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stays, bed days and distinct diagnoses per doctor, hospital and month."""
    return profiles.doctor_workload(inputs.stays(spark, tables_dir))


def los_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length-of-stay histogram per department."""
    return profiles.los_distribution(inputs.stays(spark, tables_dir))


def los_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and 90th percentile of stay length per hospital and department."""
    return profiles.los_percentiles(inputs.stays(spark, tables_dir))


def approx_los_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of stay length per department."""
    return profiles.approx_los_percentiles(inputs.stays(spark, tables_dir))


def approx_distinct_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct patients per hospital and month."""
    return profiles.approx_distinct_patients(inputs.stays(spark, tables_dir))


def approx_top_diagnoses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter diagnosis codes across all stays."""
    return profiles.heavy_hitter_codes(inputs.stays(spark, tables_dir), 20, 0.005)


def diagnosis_description_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes recorded with more than one description."""
    return profiles.description_conflicts(inputs.stays(spark, tables_dir))


def stratified_review_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fifty hash-ordered stays per department for manual review."""
    return profiles.review_sample(inputs.stays(spark, tables_dir), 50)


def age_band_admissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stays per department and age band at admission, from the birth date before masking."""
    band = {"age_band": profiles.age_band("date_of_birth", "admission_date")}
    return profiles.age_band_counts(inputs.stays(spark, tables_dir, extra=band))


# ---------------------------------------------------------------- landing audits


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking each data-quality rule, over the whole landing history."""
    return quality.quality_report(inputs.feed(spark, tables_dir))


def quarantine_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows failing a blocking rule, with all the rules they break."""
    return quality.quarantine(inputs.feed(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing lag per hospital and landing month."""
    return quality.late_arrivals(inputs.feed(spark, tables_dir), 7)


def correction_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admissions whose record changed between landings."""
    return quality.correction_history(inputs.feed(spark, tables_dir))


def within_file_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys recorded twice with different values in one file."""
    return quality.within_file_conflicts(inputs.feed(spark, tables_dir))


def same_day_multi_hospital(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients admitted on one date at two or more hospitals."""
    complete = drop_incomplete(parsed_records(spark, tables_dir))
    return quality.same_day_multi_hospital(complete)


FRESHNESS_AS_OF = dt.datetime(2025, 4, 1)


def hospital_feed_freshness(spark: SparkSession, tables_dir: str, as_of: dt.datetime = FRESHNESS_AS_OF) -> DataFrame:
    """Last arrival and days of silence per hospital and channel at ``as_of``."""
    return audits.feed_freshness(inputs.feed(spark, tables_dir), inputs.hl7(spark, tables_dir), as_of)


def hl7_feed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily profile of the HL7 feed per sender."""
    return audits.hl7_profile(inputs.hl7(spark, tables_dir))


def masking_verification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver values of each policy column that still equal or reveal a raw value."""
    rules = inputs.policy(spark, tables_dir)
    return audits.masking_leaks(inputs.stays(spark, tables_dir), inputs.feed(spark, tables_dir), rules)


def patient_record_linkage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of patient ids sharing a name and birth date or an e-mail address."""
    return audits.link_records(inputs.feed(spark, tables_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) of the reports, over views named after the landed tables.

_S = inputs.SILVER_STAYS_SQL
_r2 = inputs.round2_sql


def _trend_sql(period: str, filled: bool = False) -> str:
    base = f"""
WITH {_S},
periods AS (
  SELECT hospital_id, department, {period} AS period_start, count(*) AS total_admissions,
         {_r2('avg(length_of_stay_days)')} AS avg_length_of_stay,
         count(DISTINCT diagnosis_code) AS unique_diagnoses
  FROM stays GROUP BY 1, 2, 3
)"""
    if filled:
        base += """,
spans AS (SELECT hospital_id, department, min(period_start) AS f, max(period_start) AS l FROM periods GROUP BY 1, 2),
grid AS (
  SELECT hospital_id, department, CAST(unnest(generate_series(f, l, INTERVAL 1 MONTH)) AS DATE) AS period_start
  FROM spans
),
filled AS (
  SELECT g.hospital_id, g.department, g.period_start, coalesce(p.total_admissions, 0) AS total_admissions,
         p.avg_length_of_stay, coalesce(p.unique_diagnoses, 0) AS unique_diagnoses
  FROM grid g LEFT JOIN periods p
    ON g.hospital_id IS NOT DISTINCT FROM p.hospital_id AND g.department = p.department
   AND g.period_start = p.period_start
)"""
    source = "filled" if filled else "periods"
    return base + f"""
SELECT hospital_id, department, period_start, total_admissions, avg_length_of_stay, unique_diagnoses,
       prev AS prev_admissions, {_r2('(total_admissions - prev) / nullif(prev, 0) * 100')} AS growth_pct
FROM (SELECT *, lag(total_admissions) OVER (PARTITION BY hospital_id, department ORDER BY period_start) AS prev
      FROM {source})"""


ADMISSION_TRENDS_DAILY_SQL = _trend_sql("admission_date")
ADMISSION_TRENDS_WEEKLY_SQL = _trend_sql("CAST(date_trunc('week', admission_date) AS DATE)")
ADMISSION_TRENDS_MONTHLY_FILLED_SQL = _trend_sql("CAST(date_trunc('month', admission_date) AS DATE)", filled=True)

_OUTCOME_CASE = """CASE WHEN score >= 90 THEN 'EXCELLENT' WHEN score >= 75 THEN 'GOOD' WHEN score >= 60 THEN 'FAIR'
            ELSE 'NEEDS_IMPROVEMENT' END"""

OUTCOMES_BY_CATEGORY_SQL = f"""
WITH {_S},
cat AS (
  SELECT upper(substr(diagnosis_code, 1, 3)) AS diagnosis_category, department, count(*) AS total_cases,
         {_r2('avg(length_of_stay_days)')} AS avg_los_days,
         count(*) FILTER (WHERE readmission_flag = 'Y') AS readmissions
  FROM stays GROUP BY 1, 2
)
SELECT diagnosis_category, department, total_cases, avg_los_days, readmissions, score AS outcome_score,
       {_OUTCOME_CASE} AS outcome_category
FROM (SELECT *, {_r2('(1 - readmissions / total_cases) * 100')} AS score FROM cat)"""

READMISSION_RATES_ROLLUP_SQL = f"""
WITH {_S},
g AS (
  SELECT CASE grouping(hospital_id, department) WHEN 0 THEN 'department' WHEN 1 THEN 'hospital' ELSE 'total' END AS level,
         hospital_id, department, count(*) AS total_patients,
         count(*) FILTER (WHERE readmission_flag = 'Y') AS readmitted_patients
  FROM stays GROUP BY ROLLUP (hospital_id, department)
)
SELECT level, hospital_id, department, total_patients, readmitted_patients, rate AS readmission_rate_pct,
       CASE WHEN rate >= 20 THEN 'HIGH' WHEN rate >= 10 THEN 'MEDIUM' ELSE 'LOW' END AS risk_category
FROM (SELECT *, {_r2('readmitted_patients / total_patients * 100')} AS rate FROM g)"""

READMISSION_WITHIN_30_DAYS_SQL = f"""
WITH {_S},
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

READMISSION_CHAINS_SQL = f"""
WITH {_S},
o AS (
  SELECT patient_id, admission_date,
         CAST(row_number() OVER (PARTITION BY patient_id ORDER BY admission_date) AS INTEGER) AS stay_seq,
         CASE WHEN admission_date - lag(discharge_date) OVER (PARTITION BY patient_id ORDER BY admission_date)
                   BETWEEN 0 AND 30 THEN 0 ELSE 1 END AS starts
  FROM stays
),
c AS (
  SELECT *, CAST(sum(starts) OVER (PARTITION BY patient_id ORDER BY admission_date) AS INTEGER) AS chain_no FROM o
)
SELECT patient_id, admission_date, stay_seq, chain_no,
       CAST(row_number() OVER (PARTITION BY patient_id, chain_no ORDER BY admission_date) AS INTEGER) AS position_in_chain
FROM c"""

OVERLAPPING_STAYS_SQL = f"""
WITH {_S},
v AS (SELECT patient_id, admission_date, discharge_date FROM stays
      WHERE discharge_date IS NOT NULL AND length_of_stay_days >= 0)
SELECT a.patient_id, a.admission_date AS first_admission, b.admission_date AS second_admission,
       CAST(least(a.discharge_date, b.discharge_date) - b.admission_date AS INTEGER) AS overlap_days
FROM v a JOIN v b ON a.patient_id = b.patient_id AND b.admission_date > a.admission_date
                 AND b.admission_date < a.discharge_date"""

DAILY_CENSUS_SQL = f"""
WITH {_S},
s AS (
  SELECT hospital_id, admission_date AS st,
         least(coalesce(discharge_date, DATE '2025-01-01'), DATE '2025-01-01') AS en
  FROM stays WHERE length_of_stay_days IS NULL OR length_of_stay_days >= 0
),
d AS (
  SELECT hospital_id, CAST(unnest(generate_series(st, en - 1, INTERVAL 1 DAY)) AS DATE) AS census_date
  FROM s WHERE st < en
)
SELECT hospital_id, census_date, count(*) AS in_house FROM d GROUP BY 1, 2"""

BED_DAYS_BY_MONTH_SQL = f"""
WITH {_S},
n AS (
  SELECT hospital_id, department, patient_id, admission_date,
         CAST(unnest(generate_series(admission_date, discharge_date - 1, INTERVAL 1 DAY)) AS DATE) AS night
  FROM stays WHERE discharge_date > admission_date
)
SELECT hospital_id, department, CAST(date_trunc('month', night) AS DATE) AS month_start, count(*) AS bed_days,
       count(DISTINCT (patient_id, admission_date)) AS stays
FROM n GROUP BY 1, 2, 3"""

ROLLING_30_DAY_ADMISSIONS_SQL = f"""
WITH {_S},
d AS (SELECT hospital_id, admission_date, count(*) AS admissions FROM stays GROUP BY 1, 2)
SELECT hospital_id, admission_date, admissions, rolling_30d, {_r2('rolling_30d / 30')} AS rolling_avg
FROM (SELECT *, sum(admissions) OVER (PARTITION BY hospital_id ORDER BY admission_date
                                      RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW) AS rolling_30d
      FROM d)"""

ADMISSION_DAY_ANOMALIES_SQL = f"""
WITH {_S},
d AS (SELECT hospital_id, admission_date, count(*) AS admissions FROM stays WHERE hospital_id IS NOT NULL GROUP BY 1, 2),
span AS (SELECT hospital_id, min(admission_date) AS f, max(admission_date) AS l FROM d GROUP BY 1),
cal AS (
  SELECT s.hospital_id, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS day FROM span s
),
z AS (
  SELECT c.hospital_id, coalesce(d.admissions, 0) AS admissions
  FROM cal c LEFT JOIN d ON c.hospital_id = d.hospital_id AND c.day = d.admission_date
),
st AS (SELECT hospital_id, avg(admissions) AS mean_daily, stddev_pop(admissions) AS sd_daily FROM z GROUP BY 1)
SELECT d.hospital_id, d.admission_date, d.admissions, mean_daily, sd_daily,
       (d.admissions - mean_daily) / sd_daily AS z_score
FROM d JOIN st USING (hospital_id)
WHERE sd_daily > 0 AND d.admissions > mean_daily + 3 * sd_daily"""

TOP_DIAGNOSES_BY_DEPARTMENT_SQL = f"""
WITH {_S},
c AS (SELECT department, diagnosis_code, count(*) AS stays FROM stays WHERE diagnosis_code IS NOT NULL GROUP BY 1, 2)
SELECT department, rank, diagnosis_code, stays FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY department ORDER BY stays DESC, diagnosis_code) AS INTEGER) AS rank
  FROM c)
WHERE rank <= 5"""

FREQUENT_ADMITTERS_SQL = f"""
WITH {_S},
p AS (
  SELECT patient_id, count(*) AS stays, min(admission_date) AS first_admission, max(admission_date) AS last_admission,
         count(DISTINCT hospital_id) AS hospitals,
         count(*) FILTER (WHERE readmission_flag = 'Y') AS flagged_readmissions
  FROM stays GROUP BY 1
)
SELECT rank, patient_id, stays, first_admission, last_admission, hospitals, flagged_readmissions FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY stays DESC, patient_id) AS INTEGER) AS rank FROM p)
WHERE rank <= 100"""

GENDER_MIX_BY_DEPARTMENT_SQL = f"""
WITH {_S},
c AS (SELECT department, gender, count(*) AS stays FROM stays GROUP BY 1, 2)
SELECT department, gender, stays,
       {_r2('stays / sum(stays) OVER (PARTITION BY department) * 100')} AS share_pct
FROM c"""

DOCTOR_WORKLOAD_MONTHLY_SQL = f"""
WITH {_S}
SELECT attending_doctor, hospital_id, CAST(date_trunc('month', admission_date) AS DATE) AS month_start,
       count(*) AS stays,
       CAST(sum(CASE WHEN length_of_stay_days > 0 THEN length_of_stay_days ELSE 0 END) AS BIGINT) AS bed_days,
       count(DISTINCT diagnosis_code) AS distinct_diagnoses
FROM stays WHERE attending_doctor IS NOT NULL GROUP BY 1, 2, 3"""

LOS_DISTRIBUTION_SQL = f"""
WITH {_S},
c AS (
  SELECT department,
         CASE WHEN length_of_stay_days IS NULL THEN 'unknown' WHEN length_of_stay_days < 0 THEN 'negative'
              WHEN length_of_stay_days = 0 THEN '0' WHEN length_of_stay_days = 1 THEN '1'
              WHEN length_of_stay_days <= 3 THEN '2-3' WHEN length_of_stay_days <= 7 THEN '4-7'
              WHEN length_of_stay_days <= 14 THEN '8-14' WHEN length_of_stay_days <= 30 THEN '15-30'
              ELSE '31+' END AS bucket,
         count(*) AS stays
  FROM stays GROUP BY 1, 2
)
SELECT department, bucket, stays, {_r2('stays / sum(stays) OVER (PARTITION BY department) * 100')} AS share_pct
FROM c"""

LOS_PERCENTILES_SQL = f"""
WITH {_S}
SELECT hospital_id, department, count(*) AS stays,
       quantile_cont(length_of_stay_days, 0.5) AS median_los, quantile_cont(length_of_stay_days, 0.9) AS p90_los,
       max(length_of_stay_days) AS max_los
FROM stays WHERE length_of_stay_days IS NOT NULL GROUP BY 1, 2"""

DIAGNOSIS_DESCRIPTION_CONFLICTS_SQL = f"""
WITH {_S},
d AS (SELECT diagnosis_code, diagnosis_desc, count(*) AS n FROM stays WHERE diagnosis_code IS NOT NULL GROUP BY 1, 2),
top AS (
  SELECT diagnosis_code, diagnosis_desc AS top_description FROM (
    SELECT *, row_number() OVER (PARTITION BY diagnosis_code ORDER BY n DESC, CAST(diagnosis_desc AS BLOB)) AS r
    FROM d WHERE diagnosis_desc IS NOT NULL)
  WHERE r = 1
),
g AS (
  SELECT diagnosis_code, count(diagnosis_desc) AS descriptions, CAST(sum(n) AS BIGINT) AS stays FROM d GROUP BY 1
)
SELECT g.diagnosis_code, descriptions, stays, top_description
FROM g JOIN top USING (diagnosis_code) WHERE descriptions >= 2"""

STRATIFIED_REVIEW_SAMPLE_SQL = f"""
WITH {_S},
k AS (SELECT department, patient_id, admission_date,
             sha256(patient_id || '|' || strftime(admission_date, '%Y-%m-%d')) AS sample_key FROM stays)
SELECT department, rank, patient_id, admission_date, sample_key FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY department ORDER BY sample_key) AS INTEGER) AS rank FROM k)
WHERE rank <= 50"""

AGE_BAND_ADMISSIONS_SQL = inputs.PARSED_FEED_SQL.join(["WITH ", ""]) + """,
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id, admission_date
                                 ORDER BY landed_at DESC, source_file DESC, line_no DESC) AS rn
    FROM parsed WHERE patient_id IS NOT NULL AND admission_date IS NOT NULL AND department IS NOT NULL)
  WHERE rn = 1
),
a AS (
  SELECT upper(trim(department, ' ')) AS department,
         CASE WHEN date_of_birth IS NULL OR date_of_birth > admission_date THEN 'unknown'
              ELSE (SELECT CASE WHEN age >= 80 THEN '80+' WHEN age >= 65 THEN '65-79' WHEN age >= 40 THEN '40-64'
                                WHEN age >= 18 THEN '18-39' ELSE '0-17' END
                    FROM (SELECT date_diff('year', date_of_birth, admission_date)
                                 - CASE WHEN strftime(admission_date, '%m%d') < strftime(date_of_birth, '%m%d')
                                        THEN 1 ELSE 0 END AS age))
         END AS age_band
  FROM kept
)
SELECT department, age_band, count(*) AS stays FROM a GROUP BY 1, 2"""

QUALITY_REPORT_SQL = f"""
WITH j AS (
  SELECT *, {inputs.landed_date_sql('admission_date')} AS adm, {inputs.landed_date_sql('discharge_date')} AS dis
  FROM admission_feed
),
k AS (SELECT *, count(*) OVER (PARTITION BY patient_id, adm) AS key_rows FROM j),
c AS (
  SELECT count(*) AS total_rows,
    count(*) FILTER (WHERE patient_id IS NULL) AS missing_patient_id,
    count(*) FILTER (WHERE department IS NULL) AS missing_department,
    count(*) FILTER (WHERE admission_date IS NOT NULL AND adm IS NULL) AS bad_admission_date,
    count(*) FILTER (WHERE admission_date IS NULL) AS missing_admission_date,
    count(*) FILTER (WHERE discharge_date IS NOT NULL AND dis IS NULL) AS bad_discharge_date,
    count(*) FILTER (WHERE dis < adm) AS discharge_before_admission,
    count(*) FILTER (WHERE readmission_flag IS NOT NULL
                       AND upper(trim(readmission_flag, ' ')) NOT IN ('YES', 'Y', '1', 'NO', 'N', '0')) AS unknown_flag,
    count(*) FILTER (WHERE patient_id IS NOT NULL AND adm IS NOT NULL AND key_rows > 1) AS duplicate_key
  FROM k
)
SELECT rule, violations, total_rows, {_r2('violations / total_rows * 100')} AS violation_pct FROM (
  SELECT total_rows, unnest(['missing_patient_id', 'missing_department', 'bad_admission_date',
                             'missing_admission_date', 'bad_discharge_date', 'discharge_before_admission',
                             'unknown_flag', 'duplicate_key']) AS rule,
         unnest([missing_patient_id, missing_department, bad_admission_date, missing_admission_date,
                 bad_discharge_date, discharge_before_admission, unknown_flag, duplicate_key]) AS violations
  FROM c)"""

LATE_ARRIVAL_REPORT_SQL = inputs.PARSED_FEED_SQL.join(["WITH ", ""]) + f""",
l AS (
  SELECT hospital_id, CAST(date_trunc('month', CAST(landed_at AS DATE)) AS DATE) AS landing_month,
         CAST(CAST(landed_at AS DATE) - coalesce(discharge_date, admission_date) AS INTEGER) AS lag_days
  FROM parsed WHERE admission_date IS NOT NULL
)
SELECT hospital_id, landing_month, count(*) AS rows, count(*) FILTER (WHERE lag_days > 7) AS late_rows,
       max(lag_days) AS max_lag_days, {_r2('count(*) FILTER (WHERE lag_days > 7) / count(*) * 100')} AS late_pct
FROM l GROUP BY 1, 2"""


_RAW = ", ".join(RAW_FIELDS)
_CHANGED = ", ".join(
    f"CASE WHEN f.{c} IS DISTINCT FROM l.{c} THEN '{c}' END" for c in RAW_FIELDS
)

_KEYED_RAW_SQL = f"""
k AS (
  SELECT *, {inputs.landed_date_sql('admission_date')} AS adm FROM admission_feed
  WHERE patient_id IS NOT NULL AND {inputs.landed_date_sql('admission_date')} IS NOT NULL
)"""

CORRECTION_HISTORY_SQL = f"""
WITH {_KEYED_RAW_SQL},
o AS (
  SELECT *, row_number() OVER (PARTITION BY patient_id, adm ORDER BY landed_at, source_file, line_no) AS r_first,
            row_number() OVER (PARTITION BY patient_id, adm ORDER BY landed_at DESC, source_file DESC, line_no DESC) AS r_last
  FROM k
),
v AS (
  SELECT patient_id, adm, count(DISTINCT ({_RAW})) AS versions, min(landed_at) AS first_landed_at,
         max(landed_at) AS last_landed_at
  FROM k GROUP BY 1, 2
)
SELECT sha256(v.patient_id) AS patient_id, v.adm AS admission_date, versions, first_landed_at, last_landed_at,
       list_filter([{_CHANGED}], lambda x: x IS NOT NULL) AS changed_fields
FROM v
JOIN o f ON f.patient_id = v.patient_id AND f.adm = v.adm AND f.r_first = 1
JOIN o l ON l.patient_id = v.patient_id AND l.adm = v.adm AND l.r_last = 1
WHERE versions >= 2"""

WITHIN_FILE_CONFLICTS_SQL = f"""
WITH {_KEYED_RAW_SQL}
SELECT source_file, sha256(patient_id) AS patient_id, adm AS admission_date, count(DISTINCT ({_RAW})) AS rows,
       max(line_no) AS kept_line_no
FROM k GROUP BY source_file, patient_id, adm HAVING count(DISTINCT ({_RAW})) >= 2"""

SAME_DAY_MULTI_HOSPITAL_SQL = inputs.PARSED_FEED_SQL.join(["WITH ", ""]) + """,
c AS (SELECT * FROM parsed WHERE patient_id IS NOT NULL AND admission_date IS NOT NULL AND department IS NOT NULL),
kept AS (
  SELECT patient_id, admission_date, hospital_id AS kept_hospital_id FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id, admission_date
                                 ORDER BY landed_at DESC, source_file DESC, line_no DESC) AS rn FROM c)
  WHERE rn = 1
),
m AS (SELECT patient_id, admission_date, count(DISTINCT hospital_id) AS hospitals FROM c
      WHERE hospital_id IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT hospital_id) >= 2)
SELECT sha256(m.patient_id) AS patient_id, m.admission_date, hospitals, kept_hospital_id
FROM m JOIN kept USING (patient_id, admission_date)"""

HOSPITAL_FEED_FRESHNESS_SQL = """
WITH a AS (
  SELECT regexp_extract(source_file, '^landing/ehr/([^/]+)/', 1) AS hospital, 'CSV' AS channel,
         max(landed_at) AS last_arrival, count(DISTINCT source_file) AS arrivals
  FROM admission_feed WHERE landed_at <= TIMESTAMPTZ '2025-04-01 00:00:00+00' GROUP BY 1
  UNION ALL
  SELECT sending_facility, 'HL7', max(received_at), count(*)
  FROM hl7_messages WHERE received_at <= TIMESTAMPTZ '2025-04-01 00:00:00+00' GROUP BY 1
)
SELECT hospital, channel, last_arrival, arrivals,
       CAST(floor(epoch(TIMESTAMPTZ '2025-04-01 00:00:00+00' - last_arrival) / 86400) AS INTEGER) AS silent_days
FROM a"""

HL7_FEED_PROFILE_SQL = """
WITH m AS (
  SELECT *, regexp_split_to_array(message, '\r\n|\r|\n') AS segs,
         row_number() OVER (PARTITION BY control_id ORDER BY received_at) AS copy_no
  FROM hl7_messages
),
t AS (
  SELECT *, split_part(split_part(list_filter(segs, lambda s: starts_with(s, 'MSH|'))[1], '|', 9), '~', 1) AS mtype,
         len(list_filter(segs, lambda s: starts_with(s, 'PV1|') OR s = 'PV1')) > 0 AS has_pv1,
         len(list_filter(segs, lambda s: starts_with(s, 'DG1|') OR s = 'DG1')) > 0 AS has_dg1
  FROM m
)
SELECT sending_facility, CAST(received_at AS DATE) AS received_date, count(*) AS messages,
       count(*) FILTER (WHERE mtype = 'ADT^A01') AS a01, count(*) FILTER (WHERE mtype = 'ADT^A03') AS a03,
       count(*) FILTER (WHERE mtype = 'ADT^A08') AS a08, count(*) FILTER (WHERE copy_no > 1) AS duplicates,
       count(*) FILTER (WHERE NOT has_pv1) AS no_pv1, count(*) FILTER (WHERE NOT has_dg1) AS no_dg1
FROM t GROUP BY 1, 2"""

MASKING_VERIFICATION_SQL = f"""
WITH {_S},
n AS (SELECT count(*) AS checked_rows FROM stays),
r AS (
  SELECT 'patient_id' AS column_name, count(*) FILTER (WHERE patient_id IN (SELECT patient_id FROM admission_feed WHERE patient_id IS NOT NULL)) AS leaked_rows FROM stays
  UNION ALL SELECT 'first_name', count(*) FILTER (WHERE first_name IN (SELECT first_name FROM admission_feed WHERE first_name IS NOT NULL)) FROM stays
  UNION ALL SELECT 'last_name', count(*) FILTER (WHERE last_name IN (SELECT last_name FROM admission_feed WHERE last_name IS NOT NULL)) FROM stays
  UNION ALL SELECT 'date_of_birth', count(*) FILTER (WHERE date_of_birth IS NOT NULL) FROM stays
  UNION ALL SELECT 'contact_number', count(*) FILTER (WHERE regexp_matches(contact_number, '[0-9]')
       OR contact_number IN (SELECT contact_number FROM admission_feed WHERE contact_number IS NOT NULL)) FROM stays
  UNION ALL SELECT 'email', count(*) FILTER (WHERE email IN (SELECT email FROM admission_feed WHERE email IS NOT NULL)) FROM stays
)
SELECT column_name, checked_rows, leaked_rows FROM r, n"""


# ---------------------------------------------------------------------------
# Predictive jobs (no reference SQL: checked by held-out quality instead).


def readmission_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readmission-within-30-days risk for held-out discharged stays (Jul-Nov 2024)."""
    from caretrail.functions.dates import age_in_years
    from caretrail.operators import models

    age = {
        "age_band": profiles.age_band("date_of_birth", "admission_date"),
        "age_years": age_in_years("date_of_birth", "admission_date"),
    }
    return models.readmission_risk(inputs.stays(spark, tables_dir, extra=age))


def length_of_stay_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length of stay predicted at admission for stays admitted from July 2024."""
    from caretrail.operators import models

    band = {"age_band": profiles.age_band("date_of_birth", "admission_date")}
    return models.length_of_stay_predictions(inputs.stays(spark, tables_dir, extra=band))


def admission_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily admissions per hospital and department for the 28 days after the data ends."""
    from caretrail.operators import models

    return models.volume_forecast(inputs.stays(spark, tables_dir), 28, 8)

QUARANTINE_ROWS_SQL = f"""
WITH j AS (
  SELECT *, {inputs.landed_date_sql('admission_date')} AS adm, {inputs.landed_date_sql('discharge_date')} AS dis
  FROM admission_feed
),
k AS (SELECT *, count(*) OVER (PARTITION BY patient_id, adm) AS key_rows FROM j),
r AS (
  SELECT *,
    patient_id IS NULL AS r1, department IS NULL AS r2, admission_date IS NOT NULL AND adm IS NULL AS r3,
    admission_date IS NULL AS r4, discharge_date IS NOT NULL AND dis IS NULL AS r5, coalesce(dis < adm, false) AS r6,
    readmission_flag IS NOT NULL AND upper(trim(readmission_flag, ' ')) NOT IN ('YES', 'Y', '1', 'NO', 'N', '0') AS r7,
    patient_id IS NOT NULL AND adm IS NOT NULL AND key_rows > 1 AS r8
  FROM k
)
SELECT source_file, line_no, {", ".join(RAW_FIELDS)},
       list_filter([CASE WHEN r1 THEN 'missing_patient_id' END, CASE WHEN r2 THEN 'missing_department' END,
                    CASE WHEN r3 THEN 'bad_admission_date' END, CASE WHEN r4 THEN 'missing_admission_date' END,
                    CASE WHEN r5 THEN 'bad_discharge_date' END, CASE WHEN r6 THEN 'discharge_before_admission' END,
                    CASE WHEN r7 THEN 'unknown_flag' END, CASE WHEN r8 THEN 'duplicate_key' END],
                   lambda x: x IS NOT NULL) AS failed_rules
FROM r WHERE r1 OR r2 OR r3 OR r4 OR r5 OR r6"""


def transfer_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Episodes of care linking a patient's transfers and overlapping stays across hospitals."""
    return readmission.transfer_episodes(inputs.stays(spark, tables_dir))


TRANSFER_EPISODES_SQL = f"""
WITH {_S},
r AS (
  SELECT patient_id, admission_date, discharge_date, hospital_id,
         max(coalesce(discharge_date, admission_date)) OVER (
           PARTITION BY patient_id ORDER BY admission_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM stays
),
e AS (
  SELECT *, CAST(sum(CASE WHEN reach IS NULL OR admission_date > reach THEN 1 ELSE 0 END) OVER (
           PARTITION BY patient_id ORDER BY admission_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS episode_no
  FROM r
)
SELECT patient_id, episode_no, min(admission_date) AS first_admission, max(discharge_date) AS last_discharge,
       count(*) AS stays, count(DISTINCT hospital_id) AS hospitals
FROM e GROUP BY patient_id, episode_no"""
