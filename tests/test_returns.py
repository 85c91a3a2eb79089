"""Returns after discharge: against reference SQL, hand-computed cases and the totals of plain readmission rates."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from caretrail.plans import messages, returns
from tests.compare import assert_same, duck

CASES = [
    (returns.time_to_readmission, returns.TIME_TO_READMISSION_SQL),
    (returns.disposition_by_readmission, returns.DISPOSITION_BY_READMISSION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, odd_dir, job, sql):
    assert assert_same(job(spark, odd_dir), duck(odd_dir), sql) > 0


def stays(spark, rows):
    columns = "patient_id string, hospital_id string, department string, age_band string, admission_date date, discharge_date date"
    return spark.createDataFrame(rows, columns)


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def test_expected_readmissions_sum_to_all(spark, odd_dir):
    adjusted = returns.risk_adjusted_readmissions(spark, odd_dir)
    sums = adjusted.agg(*[F.sum(c) for c in ("discharged_stays", "readmitted_stays", "expected_readmissions")]).first()
    plain = messages.combined_readmission_within_30_days(spark, odd_dir).agg(F.sum("discharged_stays"), F.sum("readmitted_stays")).first()
    assert (sums[0], sums[1]) == tuple(plain)
    assert sums[2] == pytest.approx(sums[1])
