"""Stored layers against their reference SQL, and the laws that tie them together."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from caretrail.operators import kpis
from caretrail.plans import inputs, jobs
from tests.compare import assert_same, duck

RUN_STAMPS = ("transformed_timestamp", "gold_timestamp", "ingestion_timestamp")

CASES = [
    (jobs.clean_admissions, jobs.CLEAN_ADMISSIONS_SQL, ("transformed_timestamp",)),
    (jobs.admission_trends, jobs.ADMISSION_TRENDS_SQL, ("gold_timestamp",)),
    (jobs.readmission_rates, jobs.READMISSION_RATES_SQL, ("gold_timestamp",)),
    (jobs.treatment_outcomes, jobs.TREATMENT_OUTCOMES_SQL, ("gold_timestamp",)),
    (jobs.daily_refresh_run, jobs.DAILY_REFRESH_RUN_SQL, ()),
    (jobs.stage_counts, jobs.STAGE_COUNTS_SQL, ()),
    (jobs.cluster_gold_tables, jobs.CLUSTER_GOLD_TABLES_SQL, ()),
    (jobs.register_layer_tables, jobs.REGISTER_LAYER_TABLES_SQL, ()),
    (jobs.overwrite_silver_partitions, jobs.OVERWRITE_SILVER_PARTITIONS_SQL, ()),
    (jobs.append_with_schema_widening, jobs.APPEND_WITH_SCHEMA_WIDENING_SQL, ()),
]


@pytest.mark.parametrize("job,sql,drop", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, odd_dir, job, sql, drop):
    assert assert_same(job(spark, odd_dir), duck(odd_dir), sql, drop) > 0


def test_silver_keys_unique_and_masked(spark, odd_dir):
    silver = jobs.clean_admissions(spark, odd_dir)
    assert silver.columns == jobs.SILVER_COLUMNS
    assert silver.groupBy("patient_id", "admission_date").count().where("count > 1").count() == 0
    assert silver.where("first_name <> '***MASKED***' OR email <> '***MASKED***' OR date_of_birth IS NOT NULL").count() == 0
    assert silver.where(F.col("contact_number").rlike("[0-9]")).count() == 0
    assert silver.where(~F.col("patient_id").rlike("^[0-9a-f]{64}$")).count() == 0


def test_gold_totals_equal_silver(spark, odd_dir):
    silver = inputs.stays(spark, odd_dir)
    n = silver.count()
    for frame, col in (
        (kpis.admission_trends(silver), "total_admissions"),
        (kpis.readmission_rates(silver), "total_patients"),
        (kpis.treatment_outcomes(silver), "total_cases"),
    ):
        assert frame.agg(F.sum(col)).first()[0] == n


def test_cube_gives_same_gold_as_direct(spark, odd_dir):
    silver = inputs.stays(spark, odd_dir)
    cube = kpis.gold_from_cube(kpis.kpi_cube(silver), F.lit(None).cast("timestamp"))
    direct = {
        "admission_trends": kpis.admission_trends(silver, F.lit(None).cast("timestamp")),
        "readmission_rates": kpis.readmission_rates(silver, F.lit(None).cast("timestamp")),
        "treatment_outcomes": kpis.treatment_outcomes(silver, F.lit(None).cast("timestamp")),
    }
    for name, frame in direct.items():
        assert Counter(map(tuple, frame.collect())) == Counter(map(tuple, cube[name].collect())), name


def test_rates_are_ordered(spark, small_dir):
    rows = jobs.readmission_rates(spark, small_dir).collect()
    keys = [(-r.readmission_rate_pct, r.hospital_id or "", r.department or "") for r in rows]
    assert keys == sorted(keys)


def test_dedup_plan_limits_before_shuffle(spark, small_dir):
    plan = inputs.stays(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


STAMPED = [
    (jobs.ingest_admission_csv, jobs.INGEST_ADMISSION_CSV_SQL, ("ingestion_timestamp",)),
    (jobs.refresh_gold_kpis, jobs.REFRESH_GOLD_KPIS_SQL, ("gold_timestamp",)),
    (jobs.audit_log, jobs.AUDIT_LOG_SQL, ("run_id", "logged_at")),
]


@pytest.mark.parametrize("job,sql,drop", STAMPED, ids=[c[0].__name__ for c in STAMPED])
def test_stamped_jobs_match_reference_sql(spark, odd_dir, job, sql, drop):
    assert assert_same(job(spark, odd_dir), duck(odd_dir), sql, drop) > 0


def test_one_run_time_for_all_gold_tables(spark, small_dir):
    rows = jobs.refresh_gold_kpis(spark, small_dir).collect()
    assert len({r.gold_timestamp for r in rows}) == 1


def test_salted_pseudonyms_for_every_id(spark, small_dir):
    import hashlib
    import hmac

    from caretrail.plans import records

    ids = [r.patient_id for r in inputs.feed(spark, small_dir).where("patient_id IS NOT NULL").collect()]
    want = {}
    for i in ids:
        key = hashlib.sha256(i.encode()).hexdigest()
        want.setdefault(key, [hmac.new(b"demo-salt", i.encode(), hashlib.sha256).hexdigest(), 0])[1] += 1
    got = {r.id_hash_unsalted: [r.pseudonym, r.rows] for r in records.pseudonymize_with_salt(spark, small_dir).collect()}
    assert got == want
