"""Reports that tell a signal from chance: smoothed outcome scores, seasons of admissions, alarms on a changed feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from caretrail.operators import census, kpis, quality
from caretrail.plans import inputs
from caretrail.plans.reports import OUTCOMES_BY_CATEGORY_SQL


def smoothed_outcome_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome scores per diagnosis category that a handful of cases can't push to either end of a ranking."""
    # Read twice, for the overall spread and for the scores, so kept at its small, aggregated size.
    return kpis.smoothed_scores(kpis.outcomes_by_category(inputs.stays(spark, tables_dir)).checkpoint())


def admission_seasonality(
    spark: SparkSession, tables_dir: str, first_day: dt.date = dt.date(2022, 1, 1), last_day: dt.date = dt.date(2024, 12, 31)
) -> DataFrame:
    """Daily admissions of each department as trend, weekday pattern, time of year and the rest."""
    return census.admission_seasonality(inputs.stays(spark, tables_dir), first_day, last_day)


def feed_drift_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months in which a hospital's feed changed character: other codes, other date layouts, missing values."""
    return quality.feed_drift(inputs.feed(spark, tables_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

SMOOTHED_OUTCOME_SCORES_SQL = f"""
WITH outcomes AS ({OUTCOMES_BY_CATEGORY_SQL}),
g AS (SELECT diagnosis_category, department, total_cases AS n, readmissions AS r, sum(r) OVER () / sum(n) OVER () AS p FROM outcomes),
t AS (
  SELECT *, sum(n * (r / n - p) * (r / n - p)) OVER () AS s, sum(n) OVER () AS big_n, sum(n * n) OVER () AS q, count(*) OVER () AS k FROM g
),
v AS (SELECT *, CASE WHEN k = 1 THEN 0 ELSE greatest(0, (s - (k - 1) * p * (1 - p)) / (big_n - q / big_n)) END AS v FROM t),
w AS (SELECT *, CASE WHEN v = 0 THEN 0 ELSE v / (v + p * (1 - p) / n) END AS w FROM v),
m AS (SELECT *, 100 * (1 - p - w * (r / n - p)) AS smoothed_score FROM w)
SELECT diagnosis_category, department, n AS total_cases, 100 * (1 - r / n) AS raw_score, smoothed_score,
       greatest(0, smoothed_score - 196 * sqrt(v * (1 - w))) AS score_low,
       least(100, smoothed_score + 196 * sqrt(v * (1 - w))) AS score_high
FROM m"""

ADMISSION_SEASONALITY_SQL = f"""
WITH {inputs.SILVER_STAYS_SQL},
c AS (
  SELECT department, admission_date, count(*) AS admissions FROM stays
  WHERE admission_date BETWEEN DATE '2022-01-01' AND DATE '2024-12-31' GROUP BY 1, 2
),
d AS (
  SELECT g.department, CAST(day AS DATE) AS admission_date, coalesce(c.admissions, 0) AS admissions
  FROM (SELECT department, unnest(generate_series(DATE '2022-01-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS day
        FROM (SELECT DISTINCT department FROM c)) g
  LEFT JOIN c ON c.department = g.department AND c.admission_date = CAST(g.day AS DATE)
),
t AS (
  SELECT *, CASE WHEN admission_date BETWEEN DATE '2022-01-01' + 182 AND DATE '2024-12-31' - 182 THEN
         avg(admissions) OVER (PARTITION BY department ORDER BY admission_date ROWS BETWEEN 182 PRECEDING AND 182 FOLLOWING) END AS trend
  FROM d
),
e AS (
  SELECT *, avg(admissions - trend) OVER (PARTITION BY department, dayofweek(admission_date))
            - avg(admissions - trend) OVER (PARTITION BY department) AS weekday_effect,
         avg(admissions - trend) OVER (PARTITION BY department, month(admission_date))
            - avg(admissions - trend) OVER (PARTITION BY department) AS month_effect
  FROM t
)
SELECT department, admission_date, admissions, trend, weekday_effect, month_effect,
       admissions - trend - weekday_effect - month_effect AS rest
FROM e"""


def _layout(field: str) -> str:
    return f"CASE WHEN {field} IS NOT NULL THEN CASE WHEN {inputs.landed_date_sql(field)} IS NULL THEN 'other' ELSE 'date' END END"


FEED_DRIFT_ALARMS_SQL = f"""
WITH judged AS (
  SELECT regexp_extract(source_file, '^landing/ehr/([^/]+)/', 1) AS hospital, CAST(date_trunc('month', landed_at) AS DATE) AS landing_month,
         unnest(['gender', 'department', 'readmission_flag', 'date_of_birth', 'admission_date', 'discharge_date']) AS field,
         unnest([gender, department, readmission_flag, {_layout('date_of_birth')}, {_layout('admission_date')},
                 {_layout('discharge_date')}]) AS value
  FROM admission_feed
),
months AS (SELECT DISTINCT hospital, landing_month, field FROM judged),
compared AS (
  SELECT m.hospital, m.landing_month, m.field, j.value, count(*) FILTER (WHERE j.landing_month = m.landing_month) AS here,
         count(*) FILTER (WHERE j.landing_month < m.landing_month) AS before
  FROM months m JOIN judged j ON j.hospital = m.hospital AND j.field = m.field AND j.landing_month <= m.landing_month
  GROUP BY ALL
),
totals AS (
  SELECT *, CAST(sum(here) OVER w AS BIGINT) AS month_rows, CAST(sum(before) OVER w AS BIGINT) AS earlier_rows FROM compared
  WINDOW w AS (PARTITION BY hospital, landing_month, field)
)
SELECT hospital, landing_month, field, month_rows, earlier_rows, distance,
       distance > sqrt(distinct_values / least(month_rows, earlier_rows)) + 1e-9 AS alarm
FROM (SELECT hospital, landing_month, field, month_rows, earlier_rows, count(*) AS distinct_values,
             sum(abs(here / month_rows - before / earlier_rows)) / 2 AS distance
      FROM totals WHERE earlier_rows > 0 GROUP BY 1, 2, 3, 4, 5)"""
