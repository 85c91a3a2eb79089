"""Two landed CSV batches taken through bronze, silver and gold, against hand-computed tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from caretrail.plans.layers import (
    OUTCOMES_TABLE,
    RATES_TABLE,
    SILVER_TABLE,
    TRENDS_TABLE,
    BRONZE_TABLE,
    clean_admissions_job,
    ingest_admissions,
    read_layer,
    refresh_gold,
)
from caretrail.sources.feed import read_landed_csv
from caretrail.sources.storage import Warehouse

HEADER = (
    "patient_id,first_name,last_name,date_of_birth,gender,contact_number,email,admission_date,discharge_date,"
    "department,diagnosis_code,diagnosis_desc,attending_doctor,hospital_id,readmission_flag"
)
# Made-up patients for the test; padding spaces are significant.
BATCH_1 = [
    "P001,Ann,Test,1980-01-01, f ,+1 (555) 010-0001,a@example.org,2024-01-05,2024-01-08, cardiology ,I21.9,Heart attack,Dr A,H1,no",
    "P002,Bo,Test,1975-02-02,M,555-0102 x7,b@example.org,2024-01-20,2024-01-22,Cardiology, I50.9 ,Heart failure,Dr A,H1, yes",
    "P001,Ann,Test,1980-01-01,F,+1 (555) 010-0001,a@example.org,2024-02-09,2024-02-10,CARDIOLOGY,I21.9,Heart attack,Dr A,H1,1",
    "P003,,,,male,,,2024-04-03,,cardiology,I21.9,Heart attack,Dr B,H1,TRUE",
    "P004,Di,Test,1990-04-04,F,555-0104,d@example.org,2024-04-10,2024-04-09,cardiology,,,Dr B,H1,",
    "P002,Bo,Test,1975-02-02,M,555-0102 x7,b@example.org,2024-02-22,2024-02-22,oncology,C34.9,Lung cancer,Dr C,H2,N",
    "P005,Ed,Test,1965-05-05,M,555-0105,e@example.org,2024-03-01,2024-03-05,oncology,C34.9,Lung cancer,Dr C,,y",
    ",Fay,Test,1970-06-06,F,555-0106,f@example.org,2024-03-02,2024-03-03,oncology,C34.9,Lung cancer,Dr C,H2,N",
    "P007,Gus,Test,1971-07-07,M,555-0107,g@example.org,03/04/2024,2024-03-06,oncology,C34.9,Lung cancer,Dr C,H2,N",
    "P008,Hal,Test,1972-08-08,M,555-0108,h@example.org,2024-03-07,2024-03-08,,C34.9,Lung cancer,Dr C,H2,N",
]
# The second batch corrects the first row's discharge date.
BATCH_2 = [
    "P001,Ann,Test,1980-01-01, f ,+1 (555) 010-0001,a@example.org,2024-01-05,2024-01-10, cardiology ,I21.9,Heart attack,Dr A,H1,no",
]


def land(tmp_path, name, lines):
    folder = tmp_path / name
    folder.mkdir()
    (folder / "batch.csv").write_text("\n".join([HEADER, *lines]) + "\n")
    return str(folder)


def as_landed(df, at):
    return df.withColumns({"line_no": F.lit(None).cast("int"), "landed_at": F.lit(at).cast("timestamp")})


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    tmp = tmp_path_factory.mktemp("golden")
    warehouse = Warehouse(str(tmp / "warehouse"))
    for name, lines, at in (("b1", BATCH_1, dt.datetime(2024, 5, 1)), ("b2", BATCH_2, dt.datetime(2024, 5, 2))):
        landed = as_landed(read_landed_csv(spark, land(tmp, name, lines)), at)
        ingest_admissions(spark, landed, warehouse, at)
    counts = clean_admissions_job(spark, read_layer(spark, warehouse, BRONZE_TABLE), warehouse)
    silver = read_layer(spark, warehouse, SILVER_TABLE)
    refresh_gold(spark, silver, warehouse)
    return warehouse, counts, silver


def test_silver(spark, run):
    warehouse, counts, silver = run
    assert (counts.bronze, counts.silver) == (11, 7)
    p001 = "df1e40051eff4bcf9b4ebc93083bfcad7f5195746b3e657de6b72bf3cb8897c3"
    first = silver.where((F.col("patient_id") == p001) & (F.col("admission_date") == dt.date(2024, 1, 5))).first()
    assert first.discharge_date == dt.date(2024, 1, 10) and first.length_of_stay_days == 5
    bo = silver.where(F.col("admission_date") == dt.date(2024, 1, 20)).first()
    assert bo.contact_number == "***-**** x*" and bo.diagnosis_code == "I50.9" and bo.readmission_flag == "Y"
    p3 = silver.where(F.col("admission_date") == dt.date(2024, 4, 3)).first()
    assert (p3.first_name, p3.email, p3.contact_number, p3.gender) == ("***MASKED***", "***MASKED***", None, "MALE")


def test_trends(spark, run):
    warehouse, _, _ = run
    got = {
        (r.hospital_id, r.department, r.admission_month): (
            r.total_admissions, r.avg_length_of_stay, r.unique_diagnoses, r.prev_month_admissions, r.mom_growth_pct,
        )
        for r in read_layer(spark, warehouse, TRENDS_TABLE).collect()
    }
    assert got == {
        ("H1", "CARDIOLOGY", 1): (2, 3.5, 2, None, None),
        ("H1", "CARDIOLOGY", 2): (1, 1.0, 1, 2, -50.0),
        ("H1", "CARDIOLOGY", 4): (2, -1.0, 1, 1, 100.0),
        ("H2", "ONCOLOGY", 2): (1, 0.0, 1, None, None),
        (None, "ONCOLOGY", 3): (1, 4.0, 1, None, None),
    }


def test_rates_and_outcomes(spark, run):
    warehouse, _, _ = run
    rates = {
        (r.hospital_id, r.department): (r.total_patients, r.readmitted_patients, r.readmission_rate_pct, r.risk_category)
        for r in read_layer(spark, warehouse, RATES_TABLE).collect()
    }
    assert rates == {
        (None, "ONCOLOGY"): (1, 1, 100.0, "HIGH"),
        ("H1", "CARDIOLOGY"): (5, 2, 40.0, "HIGH"),
        ("H2", "ONCOLOGY"): (1, 0, 0.0, "LOW"),
    }
    outcomes = {
        (r.diagnosis_code, r.diagnosis_desc, r.department): (
            r.total_cases, r.avg_los_days, r.readmissions, r.outcome_score, r.outcome_category,
        )
        for r in read_layer(spark, warehouse, OUTCOMES_TABLE).collect()
    }
    assert outcomes == {
        ("I21.9", "Heart attack", "CARDIOLOGY"): (3, 3.0, 1, 66.67, "FAIR"),
        ("C34.9", "Lung cancer", "ONCOLOGY"): (2, 2.0, 1, 50.0, "NEEDS_IMPROVEMENT"),
        ("I50.9", "Heart failure", "CARDIOLOGY"): (1, 2.0, 1, 0.0, "NEEDS_IMPROVEMENT"),
        (None, None, "CARDIOLOGY"): (1, -1.0, 0, 100.0, "EXCELLENT"),
    }


def test_header_problems_fail_before_binding(spark, tmp_path):
    swapped = HEADER.replace("first_name,last_name", "last_name,first_name")
    folder = tmp_path / "swapped"
    folder.mkdir()
    (folder / "x.csv").write_text(swapped + "\n" + BATCH_1[0] + "\n")
    with pytest.raises(Exception):
        read_landed_csv(spark, str(folder)).collect()


def test_empty_batch_writes_nothing(spark, tmp_path):
    folder = tmp_path / "empty"
    folder.mkdir()
    (folder / "x.csv").write_text(HEADER + "\n")
    warehouse = Warehouse(str(tmp_path / "wh"))
    with pytest.raises(ValueError):
        ingest_admissions(spark, as_landed(read_landed_csv(spark, str(folder)), dt.datetime(2024, 5, 1)), warehouse)
    assert not (tmp_path / "wh").exists()


def test_malformed_lines_are_kept_for_quarantine(spark, tmp_path):
    folder = tmp_path / "malformed"
    folder.mkdir()
    # Made-up lines for the test: one short, one with an extra field.
    short = "P010,Ivy,Test,1980-01-01,F"
    long = BATCH_1[1] + ",extra"
    (folder / "x.csv").write_text("\n".join([HEADER, BATCH_1[0], short, long]) + "\n")
    rows = read_landed_csv(spark, str(folder), keep_malformed=True).collect()
    marked = {r.malformed_line for r in rows if r.malformed_line is not None}
    assert marked == {short, long}
    good = [r for r in rows if r.malformed_line is None]
    assert len(good) == 1 and good[0].patient_id == "P001"
