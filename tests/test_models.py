"""Predictive jobs judged on held-out data, and the approximate reports against exact answers."""

from __future__ import annotations

import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from caretrail.plans import inputs, reports
from tests.conftest import data_root


@pytest.fixture(scope="module")
def mid_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


def test_risk_scores_rank_readmissions_higher(spark, mid_dir):
    scored = reports.readmission_risk_model(spark, mid_dir).cache()
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(
        scored.withColumn("label", F.col("label").cast("double"))
    )
    means = {r.label: r.m for r in scored.groupBy("label").agg(F.avg("score").alias("m")).collect()}
    assert auc > 0.55
    assert means[1] > means[0]


def test_los_beats_department_median(spark, mid_dir):
    pred = reports.length_of_stay_model(spark, mid_dir)
    assert pred.where(F.col("predicted_los") < 0).count() == 0
    mae = pred.agg(F.avg(F.abs(F.col("actual_los") - F.col("predicted_los")))).first()[0]
    stays = inputs.stays(spark, mid_dir).where(F.col("length_of_stay_days") >= 0)
    med = (
        stays.where(F.col("discharge_date") < F.lit("2024-07-01").cast("date"))
        .groupBy("department")
        .agg(F.percentile("length_of_stay_days", 0.5).alias("m"))
    )
    test = stays.where(F.col("admission_date") >= F.lit("2024-07-01").cast("date")).join(med, "department", "left")
    baseline = test.agg(F.avg(F.abs(F.col("length_of_stay_days") - F.coalesce("m", F.lit(0.0))))).first()[0]
    assert mae < baseline


def test_forecast_covers_every_group_for_28_days(spark, small_dir):
    fc = reports.admission_volume_forecast(spark, small_dir)
    groups = inputs.stays(spark, small_dir).select("hospital_id", "department").distinct().count()
    assert fc.count() == groups * 28
    assert fc.where(F.col("forecast_admissions") < 0).count() == 0


def test_approx_reports_within_stated_error(spark, odd_dir):
    stays = inputs.stays(spark, odd_dir)
    exact = stays.groupBy("hospital_id", F.year("admission_date").alias("y"), F.month("admission_date").alias("m")).agg(
        F.count_distinct("patient_id").alias("exact")
    )
    approx = reports.approx_distinct_patients(spark, odd_dir)
    joined = approx.join(
        exact,
        (approx.hospital_id.eqNullSafe(exact.hospital_id)) & (approx.admission_year == exact.y) & (approx.admission_month == exact.m),
    )
    assert joined.where(F.abs(F.col("distinct_patients_approx") - F.col("exact")) > 0.08 * F.col("exact")).count() == 0
    top = {r.diagnosis_code: r.stays_estimate for r in reports.approx_top_diagnoses(spark, odd_dir).collect()}
    counts = stays.where("diagnosis_code IS NOT NULL").groupBy("diagnosis_code").count().collect()
    total = sum(r["count"] for r in counts)
    for r in counts:
        if r["count"] >= 0.01 * total:
            assert r.diagnosis_code in top
        if r.diagnosis_code in top:
            assert abs(top[r.diagnosis_code] - r["count"]) <= 0.001 * total


def test_approx_percentiles_rank_error(spark, odd_dir):
    stays = inputs.stays(spark, odd_dir).where("length_of_stay_days IS NOT NULL")
    approx = {r.department: r for r in reports.approx_los_percentiles(spark, odd_dir).collect()}
    values = {}
    for r in stays.select("department", "length_of_stay_days").collect():
        values.setdefault(r.department, []).append(r.length_of_stay_days)
    for dept, vals in values.items():
        vals.sort()
        n = len(vals)
        for p, got in ((0.5, approx[dept].median_los_approx), (0.9, approx[dept].p90_los_approx)):
            lo = sum(v < got for v in vals)
            hi = sum(v <= got for v in vals)
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1


def test_features_are_computed_once(spark, small_dir):
    plan = reports.readmission_risk_model(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "FileScan" not in plan
