"""Record-level jobs against their reference SQL, on the small and the odd tables."""

from __future__ import annotations

import datetime as dt
import hmac
from collections import Counter

import pytest
from pyspark.sql import functions as F

from caretrail.plans import inputs, records
from tests.compare import assert_same, duck

CASES = [
    (records.read_admission_csv, records.READ_ADMISSION_CSV_SQL),
    (records.drop_incomplete_admissions, records.DROP_INCOMPLETE_ADMISSIONS_SQL),
    (records.normalize_admission_fields, records.NORMALIZE_ADMISSION_FIELDS_SQL),
    (records.length_of_stay_days, records.LENGTH_OF_STAY_SQL),
    (records.mask_patient_fields, records.MASK_PATIENT_FIELDS_SQL),
    (records.keep_latest_admission, records.KEEP_LATEST_ADMISSION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert assert_same(job(spark, tables), duck(tables), sql) > 0


def test_keep_latest_is_idempotent_and_order_free(spark, odd_dir):
    from caretrail.operators.dedup import keep_latest, latest_first

    once = records.latest_records(spark, odd_dir)
    order = latest_first("landed_at", "source_file", "line_no")
    twice = keep_latest(once.repartition(7), ["patient_id", "admission_date"], order)
    shuffled = keep_latest(
        records.drop_incomplete_admissions(spark, odd_dir).join(
            records.parsed_records(spark, odd_dir).select("source_file", "line_no", "landed_at").distinct(),
            ["source_file", "line_no"],
        ).repartition(5, "line_no"),
        ["patient_id", "admission_date"],
        order,
    )
    cols = records.LATEST_COLUMNS
    assert sorted(once.select(*cols).collect()) == sorted(twice.select(*cols).collect())
    assert sorted(once.select(*cols).collect()) == sorted(shuffled.select(*cols).collect())


def test_salted_pseudonym_is_hmac(spark, small_dir):
    import hashlib
    import hmac

    row = (
        records.inputs.feed(spark, small_dir).where("patient_id IS NOT NULL").select("patient_id").first()
    )
    out = records.pseudonymize_with_salt(spark, small_dir, salt="demo-salt")
    expected_unsalted = hashlib.sha256(row.patient_id.encode()).hexdigest()
    got = out.where(out.id_hash_unsalted == expected_unsalted).first()
    want = hmac.new(b"demo-salt", row.patient_id.encode(), hashlib.sha256).hexdigest()
    assert got.pseudonym == want
    assert out.count() == records.inputs.feed(spark, small_dir).where("patient_id IS NOT NULL").select(
        "patient_id"
    ).distinct().count()


def test_shifted_dates_keep_intervals(spark, odd_dir):
    def shift(patient_id):
        return int(hmac.new(b"s3", f"shift:{patient_id}".encode(), "sha256").hexdigest()[:8], 16) % 365 + 1

    true = inputs.stays(spark, odd_dir, extra={"raw_id": F.col("patient_id")})
    expected = Counter()
    for r in true.collect():
        moved = [d and d - dt.timedelta(days=shift(r.raw_id)) for d in (r.admission_date, r.discharge_date)]
        pseudonym = hmac.new(b"s3", r.raw_id.encode(), "sha256").hexdigest()
        expected[(pseudonym, *moved, r.department, r.diagnosis_code, r.readmission_flag, r.length_of_stay_days)] += 1
    assert Counter(map(tuple, records.shift_patient_dates(spark, odd_dir, "s3").collect())) == expected
