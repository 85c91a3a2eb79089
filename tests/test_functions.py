"""Column builders and sinks on small hand-made inputs, including the awkward cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from caretrail.functions import (
    mask_digits,
    normalize_flag,
    normalize_label,
    outcome_band,
    outcome_score,
    parse_calendar_date,
    rate_pct,
    risk_band,
)
from caretrail.operators import kpis
from caretrail.sources.storage import append_table, overwrite_table, read_table


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_landed_dates(spark):
    bad = ["01/02/2024", "2024-02-30", "20240105", " 2024-01-05", "2024-01-05 ", "2024", "2024-01-05 10:00:00", None]
    good = {"2024-1-5": dt.date(2024, 1, 5), "2024-02-29": dt.date(2024, 2, 29), "2023-12-31": dt.date(2023, 12, 31)}
    rows = one_col(spark, bad + list(good)).select("v", parse_calendar_date("v").alias("d")).collect()
    got = {r.v: r.d for r in rows}
    assert all(got[b] is None for b in bad)
    assert all(got[k] == v for k, v in good.items())


def test_flags_and_labels(spark):
    yes = ["yes", " YES ", "y", "1", "Y", " 1"]
    no = ["TRUE", "01", None, "\tY", "N/A", "no", "0"]
    rows = one_col(spark, yes + no).select("v", normalize_flag("v").alias("f")).collect()
    assert all(r.f == "Y" for r in rows if r.v in yes)
    assert all(r.f == "N" for r in rows if r.v not in yes)
    labels = one_col(spark, [" cardiology ", "\tEmergency", " ", None]).select(normalize_label("v").alias("l")).collect()
    assert [r.l for r in labels] == ["CARDIOLOGY", "\tEMERGENCY", "", None]


def test_digit_mask_keeps_shape(spark):
    rows = one_col(spark, ["555-0102 x7", "+1 (555) 010-0001", None]).select(mask_digits("v").alias("m")).collect()
    assert [r.m for r in rows] == ["***-**** x*", "+* (***) ***-****", None]


def test_rates_round_after_dividing_and_bands_use_rounded_value(spark):
    df = spark.createDataFrame([(23, 160), (4999, 25000), (0, 5), (5, 0)], "part long, whole long")
    rows = df.select(rate_pct("part", "whole").alias("r")).withColumn("band", risk_band("r")).collect()
    assert [(r.r, r.band) for r in rows] == [(14.37, "MEDIUM"), (20.0, "HIGH"), (0.0, "LOW"), (None, None)]
    bands = one_col(spark, [9.99, 10.0, 19.99, 20.0], "double").select(risk_band("v").alias("b")).collect()
    assert [r.b for r in bands] == ["LOW", "MEDIUM", "MEDIUM", "HIGH"]
    scores = one_col(spark, [59.99, 60.0, 75.0, 90.0], "double").select(outcome_band("v").alias("b")).collect()
    assert [r.b for r in scores] == ["NEEDS_IMPROVEMENT", "FAIR", "GOOD", "EXCELLENT"]
    score = spark.createDataFrame([(1, 3)], "bad long, total long").select(outcome_score("bad", "total")).first()[0]
    assert score == 66.67


def test_mean_stay_rounds_half_up_on_decimal_text(spark):
    lengths = [1] * 23 + [0] * 17
    df = spark.createDataFrame([(x,) for x in lengths], "length_of_stay_days int")
    assert df.agg(kpis.mean_stay()).first()[0] == 0.58
    empty = spark.createDataFrame([(None,), (None,)], "length_of_stay_days int")
    assert empty.agg(kpis.mean_stay()).first()[0] is None


def test_previous_month_crosses_year_end(spark):
    rows = [("H1", "X", dt.date(2023, 12, 3), 1), ("H1", "X", dt.date(2024, 1, 9), 2), ("H1", "X", dt.date(2024, 1, 10), 2)]
    silver = spark.createDataFrame(
        [(h, d, a, "P", None, "N", los) for h, d, a, los in rows],
        "hospital_id string, department string, admission_date date, patient_id string, "
        "diagnosis_code string, readmission_flag string, length_of_stay_days int",
    )
    out = kpis.admission_trends(silver).orderBy("admission_year").collect()
    assert (out[1].admission_year, out[1].admission_month, out[1].prev_month_admissions) == (2024, 1, 1)
    assert out[1].mom_growth_pct == 100.0 and out[0].mom_growth_pct is None


def test_hospital_text_survives_partitioning(spark, tmp_path):
    df = spark.createDataFrame([(1, "0012"), (2, None), (3, "H1")], "id int, hospital_id string")
    path = str(tmp_path / "t")
    append_table(df, path, ["hospital_id"])
    back = {r.id: r.hospital_id for r in read_table(spark, path, df.schema).collect()}
    assert back == {1: "0012", 2: None, 3: "H1"}


def test_append_widens_and_overwrite_replaces(spark, tmp_path):
    path = str(tmp_path / "w")
    first = spark.createDataFrame([(1, "H1")], "id int, hospital_id string")
    wide = spark.createDataFrame([(2, "H2", "ER")], "id int, hospital_id string, ward string")
    append_table(first, path, ["hospital_id"])
    append_table(wide, path, ["hospital_id"])
    back = spark.read.schema(wide.schema).option("mergeSchema", "true").parquet(path)
    assert sorted((r.id, r.ward) for r in back.collect()) == [(1, None), (2, "ER")]
    replacement = spark.createDataFrame([(9, "CARDIOLOGY")], "id int, department string")
    overwrite_table(replacement, path, ["department"])
    again = spark.read.parquet(path)
    assert again.columns == ["id", "department"] and again.count() == 1


def test_overwrite_refuses_its_own_input(spark, tmp_path):
    path = str(tmp_path / "self")
    overwrite_table(spark.createDataFrame([(1,)], "id int"), path)
    with pytest.raises(ValueError):
        overwrite_table(spark.read.parquet(path).withColumn("id", F.col("id") + 1), path)
