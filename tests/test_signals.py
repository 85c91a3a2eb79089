"""Smoothed scores, seasons and drift alarms: against reference SQL and on rows with a planted pattern."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from caretrail.operators.census import admission_seasonality
from caretrail.operators.kpis import smoothed_scores
from caretrail.plans import signals
from tests.compare import assert_same, duck

CASES = [
    (signals.smoothed_outcome_scores, signals.SMOOTHED_OUTCOME_SCORES_SQL),
    (signals.admission_seasonality, signals.ADMISSION_SEASONALITY_SQL),
    (signals.feed_drift_alarms, signals.FEED_DRIFT_ALARMS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, odd_dir, job, sql):
    assert assert_same(job(spark, odd_dir), duck(odd_dir), sql) > 0


def outcomes(spark, rows):
    return spark.createDataFrame(rows, "diagnosis_category string, department string, total_cases bigint, readmissions bigint")


def test_few_cases_dont_lead_the_ranking(spark):
    rows = [("A", "D", 1000, 100), ("B", "D", 1000, 300), ("C", "D", 1, 0), ("E", "D", 1, 1)]
    found = {r.diagnosis_category: r for r in smoothed_scores(outcomes(spark, rows)).collect()}
    assert max(found, key=lambda c: found[c].raw_score) == "C"
    assert max(found, key=lambda c: found[c].smoothed_score) == "A" and min(found, key=lambda c: found[c].smoothed_score) == "B"
    overall = 100 * (1 - 401 / 2002)
    for r in found.values():
        assert min(r.raw_score, overall) <= r.smoothed_score <= max(r.raw_score, overall)
        assert 0 <= r.score_low <= r.smoothed_score <= r.score_high <= 100
    alone = smoothed_scores(outcomes(spark, rows[:1])).first()
    assert alone.smoothed_score == alone.score_low == alone.score_high == pytest.approx(90)
    assert smoothed_scores(outcomes(spark, [])).collect() == []


def test_planted_weekday_pattern_is_found(spark):
    first, last = dt.date(2022, 1, 1), dt.date(2023, 12, 31)
    every = spark.range(730).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("admission_date"), F.lit("D").alias("department"))
    copies = F.when(F.weekday("admission_date") == 0, 9).otherwise(2)  # Mondays are busy
    stays = every.withColumn("copy", F.explode(F.sequence(F.lit(1), copies)))
    days = admission_seasonality(stays, first, last).collect()
    assert len(days) == 730
    effects = {r.admission_date.weekday(): r.weekday_effect for r in days}
    assert effects[0] == pytest.approx(6, abs=0.05) and all(effects[d] == pytest.approx(-1, abs=0.05) for d in range(1, 7))
    known = [r for r in days if r.trend is not None]
    assert len(known) == 730 - 364
    assert all(r.trend + r.weekday_effect + r.month_effect + r.rest == pytest.approx(r.admissions) for r in known)
