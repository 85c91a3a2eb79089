"""Streaming jobs over small made-up landings: late files, broken batches, lost progress."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

MESSAGE = "MSH|^~\\&|A|H0111|||20240101||ADT^A01|{id}|P|2.5\rPID|1||P1||Doe^Jo\rPV1|1|I\r"


@pytest.fixture
def dirs(tmp_path):
    return [str(tmp_path / name) for name in ("landing", "out", "checkpoint", "other_checkpoint")]


def test_alerts_follow_the_latest_version_of_each_stay(spark):
    from pyspark.sql import functions as F

    from caretrail.streaming.incremental import STAY, patient_alerts

    # made-up stays: admitted, landed, discharged
    versions = [("P1", "2024-01-01", 1, "2024-01-05"), ("P1", "2024-01-01", 3, "2024-01-09"),
                ("P1", "2024-01-20", 2, None), ("P2", "2024-01-01", 1, None), ("P2", "2024-01-08", 1, None)]
    rows = spark.createDataFrame(versions, "patient_id string, admission_date string, landed int, discharge_date string")
    rows = rows.withColumns({
        "admission_date": F.to_date("admission_date"), "discharge_date": F.to_date("discharge_date"),
        "ingestion_timestamp": F.timestamp_seconds("landed"), "from_csv": F.lit(1), "line_no": F.lit(1),
        **{c: F.lit("x") for c in ("source_file", "control_id", "hospital_id", "department")},
    })
    patients = rows.groupBy("patient_id").agg(F.collect_set(F.struct(*STAY)).alias("versions"))
    found = patient_alerts(patients, 30).select("patient_id", F.col("admission_date").cast("string"), "days_since_discharge")
    assert sorted(map(tuple, found.collect())) == [("P1", "2024-01-20", 11), ("P2", None, None)]
