"""Stored-layer jobs over a landing folder, each in a fresh warehouse under the shared root.

Every function takes ``(spark, tables_dir)`` and returns what a reader sees after
the job: the stored table read back through its explicit schema, or the row
counts the job observed while writing.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caretrail.functions.dates import utc_timestamp
from caretrail.operators import kpis
from caretrail.operators.dedup import feed_to_bronze
from caretrail.operators.masking import masked_columns
from caretrail.plans import inputs
from caretrail.plans.layers import (
    BRONZE_TABLE,
    GOLD_TABLES,
    OUTCOMES_TABLE,
    RATES_TABLE,
    SILVER_TABLE,
    TRENDS_TABLE,
    clean_admissions_job,
    cluster_table,
    daily_run,
    ingest_admissions,
    now_utc,
    read_layer,
    refresh_gold,
    register_layer,
    write_clustered,
)
from caretrail.schema import BRONZE_COLUMNS, SILVER_COLUMNS, bronze_schema, silver_schema
from caretrail.sources.storage import Warehouse, append_table, overwrite_table, read_table, register_table

log = logging.getLogger(__name__)

SPEC = {g.table: g for g in GOLD_TABLES}


def _short(table: str) -> str:
    return table.split(".", 1)[1]


def ingest_admission_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every landed row to a fresh bronze table and read it back."""
    warehouse = Warehouse.fresh(spark, "ingest")
    rows = ingest_admissions(spark, inputs.feed(spark, tables_dir, spread=False), warehouse)
    log.info("bronze: %d rows ingested into %s", rows, warehouse.path(BRONZE_TABLE))
    return read_layer(spark, warehouse, BRONZE_TABLE)


def clean_admissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild silver from all bronze records and read the stored stays back."""
    warehouse = Warehouse.fresh(spark, "clean")
    counts = clean_admissions_job(spark, inputs.landed_bronze(spark, tables_dir), warehouse)
    log.info("silver: %d bronze rows read, %d stays kept", counts.bronze, counts.silver)
    return read_layer(spark, warehouse, SILVER_TABLE)


def _one_gold(spark: SparkSession, tables_dir: str, table: str, frame_fn) -> DataFrame:
    """Compute one gold table from the stays and store it in its clustered layout."""
    warehouse = Warehouse.fresh(spark, _short(table))
    at = utc_timestamp(now_utc())
    frame = frame_fn(inputs.stays(spark, tables_dir), at).persist()
    try:
        write_clustered(spark, frame, SPEC[table], warehouse.path(table))
    finally:
        frame.unpersist()
    register_layer(spark, warehouse, table)
    return read_layer(spark, warehouse, table)


def admission_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly admissions per hospital and department, stored partitioned by hospital."""
    return _one_gold(spark, tables_dir, TRENDS_TABLE, kpis.admission_trends)


def readmission_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag-based readmission rates per hospital and department, highest first."""
    stored = _one_gold(
        spark, tables_dir, RATES_TABLE, lambda s, at: kpis.readmission_rates(s, at, ordered=False)
    )
    return kpis.sort_by_rate(stored)


def treatment_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcomes per diagnosis code, description and department, most cases first."""
    stored = _one_gold(
        spark, tables_dir, OUTCOMES_TABLE, lambda s, at: kpis.treatment_outcomes(s, at, ordered=False)
    )
    return kpis.sort_by_cases(stored)


def _gold_summary(spark: SparkSession, rows: dict[str, int], at: dt.datetime) -> DataFrame:
    """One row per gold table with its written row count and the run's (UTC) time."""
    data = [(_short(t), int(n)) for t, n in rows.items()]
    summary = spark.createDataFrame(data, "table_name string, row_count bigint")
    return summary.withColumn("gold_timestamp", utc_timestamp(at))


def refresh_gold_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store silver, rebuild the three gold tables from it with one run time, cluster them."""
    warehouse = Warehouse.fresh(spark, "gold")
    clean_admissions_job(spark, inputs.landed_bronze(spark, tables_dir), warehouse)
    result = refresh_gold(spark, read_layer(spark, warehouse, SILVER_TABLE), warehouse)
    return _gold_summary(spark, result.rows, result.gold_timestamp)


def _stage_rows(spark: SparkSession, pairs: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame([(s, int(n)) for s, n in pairs], "stage string, row_count bigint")


def run_daily(spark: SparkSession, tables_dir: str, job: str = "daily"):
    """Feed to bronze to silver to gold on an empty warehouse, masking by the policy table.

    The whole landing history is ingested in one run, so each row is stamped with
    its file's arrival time; versions are then ordered by when they landed.
    """
    warehouse = Warehouse.fresh(spark, job)
    return daily_run(
        spark,
        inputs.feed(spark, tables_dir, spread=False),
        warehouse,
        policy=inputs.policy(spark, tables_dir),
        ingest_time=F.col("landed_at"),
    )


def daily_refresh_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of each stage of a daily run from an empty warehouse."""
    run = run_daily(spark, tables_dir)
    return _stage_rows(
        spark,
        [
            ("ingested", run.ingested),
            ("bronze", run.bronze_read),
            ("silver", run.silver.silver),
            *[(_short(t), run.gold.rows[t]) for t in (TRENDS_TABLE, RATES_TABLE, OUTCOMES_TABLE)],
        ],
    )


def stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows ingested, read back from bronze, complete, and kept in silver."""
    warehouse = Warehouse.fresh(spark, "stages")
    ingested = ingest_admissions(spark, inputs.feed(spark, tables_dir, spread=False), warehouse, F.col("landed_at"))
    counts = clean_admissions_job(spark, read_layer(spark, warehouse, BRONZE_TABLE), warehouse)
    return _stage_rows(
        spark,
        [("ingested", ingested), ("bronze_read", counts.bronze), ("complete", counts.complete), ("silver", counts.silver)],
    )


def register_layer_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the five stored tables of a daily run and count their rows through the catalog."""
    run = run_daily(spark, tables_dir, "catalog")
    rows = []
    for table in (BRONZE_TABLE, SILVER_TABLE, TRENDS_TABLE, RATES_TABLE, OUTCOMES_TABLE):
        register_layer(spark, run.warehouse, table)
        name = run.warehouse.catalog_name(table)
        count = spark.table(name).count()
        parts = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
        rows.append((table, count, parts))
    return spark.createDataFrame(
        rows, "table_name string, row_count bigint, partition_columns array<string>"
    )


def cluster_gold_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the three stored gold tables clustered on their keys; rows per rewritten table."""
    warehouse = Warehouse.fresh(spark, "cluster")
    clean_admissions_job(spark, inputs.landed_bronze(spark, tables_dir), warehouse)
    gold = refresh_gold(spark, read_layer(spark, warehouse, SILVER_TABLE), warehouse, cluster=False)
    rows = []
    for spec in GOLD_TABLES:
        source = warehouse.path(spec.table)
        rewritten = cluster_table(spark, source, source + "__clustered", spec, rows=gold.rows[spec.table])
        rows.append((_short(spec.table), rewritten))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


SILVER_CHECK_COLUMNS = ["patient_id", "admission_date", "department", "hospital_id", "length_of_stay_days"]


def replace_silver(spark: SparkSession, silver: DataFrame, path: str) -> DataFrame:
    """Overwrite the silver location with a new snapshot and return it as stored.

    Schema and partitions are replaced entirely; a target the snapshot reads from
    is refused.
    """
    overwrite_table(silver, path, ["department"])
    return read_table(spark, path, silver_schema())


def overwrite_silver_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace a silver location holding an older layout with today's snapshot.

    The location first holds the snapshot of the rows landed before 2023 in a
    former layout (partitioned by hospital, with the raw lineage columns); the new
    snapshot must leave no row, column or partition of it behind.
    """
    warehouse = Warehouse.fresh(spark, "replace")
    path = warehouse.path(SILVER_TABLE)
    older = inputs.landed_bronze(spark, tables_dir).where(F.col("landed_at") < utc_timestamp("2023-01-01"))
    overwrite_table(older.select(*BRONZE_COLUMNS), path, ["hospital_id"])
    stored = replace_silver(spark, inputs.stays(spark, tables_dir, now_utc()), path)
    return stored.select(*SILVER_CHECK_COLUMNS)


WIDENING_CUTOFF = dt.datetime(2024, 1, 1)


def append_with_schema_widening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append bronze in two batches, the second carrying a new column, and read the widened table."""
    warehouse = Warehouse.fresh(spark, "widen")
    path = warehouse.path(BRONZE_TABLE)
    bronze = feed_to_bronze(inputs.feed(spark, tables_dir), now_utc())
    early = F.col("landed_at") < utc_timestamp(WIDENING_CUTOFF)
    append_table(bronze.where(early).select(*BRONZE_COLUMNS), path, ["hospital_id"])
    wide = bronze.where(~early).select(*BRONZE_COLUMNS).withColumn("intake_channel", F.lit("CSV"))
    append_table(wide, path, ["hospital_id"])
    schema = T.StructType(bronze_schema().fields + [T.StructField("intake_channel", T.StringType())])
    register_table(
        spark, warehouse.catalog_name(BRONZE_TABLE), path, schema, ["hospital_id"],
        database_location=warehouse.database_path("bronze"), replace=True,
    )
    return read_table(spark, path, schema, merge_schema=True).select(
        "patient_id", "admission_date", "hospital_id", "source_file", "line_no", "intake_channel"
    )


AUDIT_STEPS = (
    "ingest", "drop_incomplete", "normalize", "mask", "deduplicate",
    "admission_trends", "readmission_rates", "treatment_outcomes",
)


def audit_rows(run, policy, run_id: str, logged_at: dt.datetime) -> list[tuple]:
    """Audit rows of one daily run: counts and masked column names only, no patient value."""
    s = run.silver
    gold = {_short(t): n for t, n in run.gold.rows.items()}
    steps = [
        ("ingest", run.ingested, run.ingested, []),
        ("drop_incomplete", s.bronze, s.complete, []),
        ("normalize", s.complete, s.complete, []),
        ("mask", s.complete, s.complete, masked_columns(policy)),
        ("deduplicate", s.complete, s.silver, []),
        *[(name, s.silver, gold[name], []) for name in ("admission_trends", "readmission_rates", "treatment_outcomes")],
    ]
    return [(run_id, step, int(i), int(o), cols, logged_at) for step, i, o, cols in steps]


AUDIT_SCHEMA = "run_id string, step string, rows_in bigint, rows_out bigint, masked_columns array<string>, logged_at timestamp"


def audit_log(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """Run the daily job and append one audit row per step to the audit table."""
    import uuid

    run_id = run_id or f"run-{uuid.uuid4().hex[:12]}"
    run = run_daily(spark, tables_dir, "audited")
    rows = audit_rows(run, inputs.policy(spark, tables_dir), run_id, now_utc())
    path = f"{run.warehouse.root}/audit/transform_log"
    append_table(spark.createDataFrame(rows, AUDIT_SCHEMA), path)
    return spark.read.schema(AUDIT_SCHEMA).parquet(path).where(F.col("run_id") == run_id)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) of the stored layers. Run-time stamps are not fixed by
# the data, so the SQL gives them as NULL and tests leave them out.

_S = inputs.SILVER_STAYS_SQL
_r2 = inputs.round2_sql

CLEAN_ADMISSIONS_SQL = f"""
WITH {_S}
SELECT {", ".join(c if c != "transformed_timestamp" else "CAST(NULL AS TIMESTAMP) AS transformed_timestamp"
                  for c in SILVER_COLUMNS if c != "pii_masked")}, true AS pii_masked
FROM stays"""

# CTE ``monthly``: admissions per hospital, department and calendar month of the stays.
_MONTHLY_SQL = f"""
monthly AS (
  SELECT hospital_id, department, CAST(year(admission_date) AS INTEGER) AS admission_year,
         CAST(month(admission_date) AS INTEGER) AS admission_month, count(*) AS total_admissions,
         {_r2('avg(length_of_stay_days)')} AS avg_length_of_stay,
         count(DISTINCT diagnosis_code) AS unique_diagnoses
  FROM stays GROUP BY 1, 2, 3, 4
)"""

ADMISSION_TRENDS_SQL = f"""
WITH {_S}, {_MONTHLY_SQL}
SELECT hospital_id, department, admission_year, admission_month, total_admissions, avg_length_of_stay,
       unique_diagnoses, prev AS prev_month_admissions,
       {_r2('(total_admissions - prev) / prev * 100')} AS mom_growth_pct,
       CAST(NULL AS TIMESTAMP) AS gold_timestamp
FROM (SELECT *, lag(total_admissions) OVER (PARTITION BY hospital_id, department
                                            ORDER BY admission_year, admission_month) AS prev
      FROM monthly)"""

_RATES_SQL = """
rates AS (
  SELECT hospital_id, department, count(*) AS total_patients,
         count(*) FILTER (WHERE readmission_flag = 'Y') AS readmitted_patients
  FROM stays GROUP BY 1, 2
)"""

READMISSION_RATES_SQL = f"""
WITH {_S}, {_RATES_SQL}
SELECT hospital_id, department, total_patients, readmitted_patients, rate AS readmission_rate_pct,
       CASE WHEN rate >= 20 THEN 'HIGH' WHEN rate >= 10 THEN 'MEDIUM' ELSE 'LOW' END AS risk_category,
       CAST(NULL AS TIMESTAMP) AS gold_timestamp
FROM (SELECT *, {_r2('readmitted_patients / total_patients * 100')} AS rate FROM rates)"""

_OUTCOMES_SQL = f"""
outcomes AS (
  SELECT diagnosis_code, diagnosis_desc, department, count(*) AS total_cases,
         {_r2('avg(length_of_stay_days)')} AS avg_los_days,
         count(*) FILTER (WHERE readmission_flag = 'Y') AS readmissions
  FROM stays GROUP BY 1, 2, 3
)"""

TREATMENT_OUTCOMES_SQL = f"""
WITH {_S}, {_OUTCOMES_SQL}
SELECT diagnosis_code, diagnosis_desc, department, total_cases, avg_los_days, readmissions,
       score AS outcome_score,
       CASE WHEN score >= 90 THEN 'EXCELLENT' WHEN score >= 75 THEN 'GOOD' WHEN score >= 60 THEN 'FAIR'
            ELSE 'NEEDS_IMPROVEMENT' END AS outcome_category,
       CAST(NULL AS TIMESTAMP) AS gold_timestamp
FROM (SELECT *, {_r2('(1 - readmissions / total_cases) * 100')} AS score FROM outcomes)"""

DAILY_REFRESH_RUN_SQL = f"""
WITH {_S}, {_MONTHLY_SQL}, {_RATES_SQL}, {_OUTCOMES_SQL}
SELECT 'ingested' AS stage, count(*) AS row_count FROM admission_feed
UNION ALL SELECT 'bronze', count(*) FROM admission_feed
UNION ALL SELECT 'silver', count(*) FROM stays
UNION ALL SELECT 'admission_trends', count(*) FROM monthly
UNION ALL SELECT 'readmission_rates', count(*) FROM rates
UNION ALL SELECT 'treatment_outcomes', count(*) FROM outcomes"""

STAGE_COUNTS_SQL = f"""
WITH {_S}
SELECT 'ingested' AS stage, count(*) AS row_count FROM admission_feed
UNION ALL SELECT 'bronze_read', count(*) FROM admission_feed
UNION ALL SELECT 'complete', count(*) FROM complete
UNION ALL SELECT 'silver', count(*) FROM stays"""

CLUSTER_GOLD_TABLES_SQL = f"""
WITH {_S}, {_MONTHLY_SQL}, {_RATES_SQL}, {_OUTCOMES_SQL}
SELECT 'admission_trends' AS table_name, count(*) AS row_count FROM monthly
UNION ALL SELECT 'readmission_rates', count(*) FROM rates
UNION ALL SELECT 'treatment_outcomes', count(*) FROM outcomes"""

REGISTER_LAYER_TABLES_SQL = f"""
WITH {_S}, {_MONTHLY_SQL}, {_RATES_SQL}, {_OUTCOMES_SQL}
SELECT 'bronze.patient_raw' AS table_name, count(*) AS row_count, ['hospital_id'] AS partition_columns
FROM admission_feed
UNION ALL SELECT 'silver.patient_clean', count(*), ['department'] FROM stays
UNION ALL SELECT 'gold.admission_trends', count(*), ['hospital_id'] FROM monthly
UNION ALL SELECT 'gold.readmission_rates', count(*), CAST([] AS VARCHAR[]) FROM rates
UNION ALL SELECT 'gold.treatment_outcomes', count(*), ['department'] FROM outcomes"""

OVERWRITE_SILVER_PARTITIONS_SQL = f"""
WITH {_S}
SELECT patient_id, admission_date, nullif(department, '') AS department, hospital_id, length_of_stay_days
FROM stays"""

APPEND_WITH_SCHEMA_WIDENING_SQL = f"""
WITH {inputs.PARSED_FEED_SQL}
SELECT patient_id, admission_date, hospital_id, source_file, line_no,
       CASE WHEN landed_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' THEN 'CSV' END AS intake_channel
FROM parsed"""

# Run stamps (ingestion time, gold time, log time, run id) are given as NULL; tests
# compare the remaining columns.
INGEST_ADMISSION_CSV_SQL = f"""
WITH {inputs.PARSED_FEED_SQL}
SELECT {", ".join(c for c in BRONZE_COLUMNS if c not in ("ingestion_timestamp", "source_file", "line_no", "layer", "data_source"))},
       CAST(NULL AS TIMESTAMP) AS ingestion_timestamp, source_file, line_no, 'bronze' AS layer, 'EHR_SYSTEM' AS data_source
FROM parsed"""

REFRESH_GOLD_KPIS_SQL = f"""
WITH {_S}, {_MONTHLY_SQL}, {_RATES_SQL}, {_OUTCOMES_SQL}
SELECT 'admission_trends' AS table_name, count(*) AS row_count, CAST(NULL AS TIMESTAMP) AS gold_timestamp FROM monthly
UNION ALL SELECT 'readmission_rates', count(*), NULL FROM rates
UNION ALL SELECT 'treatment_outcomes', count(*), NULL FROM outcomes"""

AUDIT_LOG_SQL = f"""
WITH {_S}, {_MONTHLY_SQL}, {_RATES_SQL}, {_OUTCOMES_SQL},
n AS (
  SELECT (SELECT count(*) FROM admission_feed) AS feed, (SELECT count(*) FROM complete) AS complete,
         (SELECT count(*) FROM stays) AS silver, (SELECT count(*) FROM monthly) AS trends,
         (SELECT count(*) FROM rates) AS rates, (SELECT count(*) FROM outcomes) AS outcomes,
         (SELECT list(column_name ORDER BY column_name) FROM mask_policy) AS masked
)
SELECT NULL AS run_id, step, rows_in, rows_out, masked_columns, CAST(NULL AS TIMESTAMP) AS logged_at FROM (
  SELECT 'ingest' AS step, feed AS rows_in, feed AS rows_out, CAST([] AS VARCHAR[]) AS masked_columns FROM n
  UNION ALL SELECT 'drop_incomplete', feed, complete, [] FROM n
  UNION ALL SELECT 'normalize', complete, complete, [] FROM n
  UNION ALL SELECT 'mask', complete, complete, masked FROM n
  UNION ALL SELECT 'deduplicate', complete, silver, [] FROM n
  UNION ALL SELECT 'admission_trends', silver, trends, [] FROM n
  UNION ALL SELECT 'readmission_rates', silver, rates, [] FROM n
  UNION ALL SELECT 'treatment_outcomes', silver, outcomes, [] FROM n)"""
