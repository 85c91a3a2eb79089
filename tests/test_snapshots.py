"""Publishing a table under one name: whole versions only, also while and after a publish stops."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from caretrail.plans.snapshots import publish, show_version, versions


def seen(spark, name):
    return sorted(map(tuple, spark.table(name).collect()))


def test_readers_see_whole_versions(spark, tmp_path):
    name, folder = "published.stays", str(tmp_path / "stays")
    first = spark.createDataFrame([(1, ""), (2, "ICU")], "id int, department string")
    assert publish(spark, name, first, folder, ["department"], ["department"]) == 1
    began = spark.table(name)
    assert seen(spark, name) == [(1, ""), (2, "ICU")]

    broken = spark.range(100).select(F.when(F.col("id") == 99, F.raise_error("stopped")).otherwise(1).cast("int").alias("id"), F.lit("ER").alias("department"))
    with pytest.raises(Exception, match="stopped"):
        publish(spark, name, broken, folder, ["department"], ["department"])
    assert seen(spark, name) == [(1, ""), (2, "ICU")] and versions(spark, name) == [1]

    wider = spark.createDataFrame([(3, "x", "ER")], "id int, note string, department string")
    assert publish(spark, name, wider, folder, ["department"]) == 2
    assert seen(spark, name) == [(3, "x", "ER")]
    assert began.count() == 2  # opened before, still whole
    show_version(spark, name, 1, ["department"])
    assert seen(spark, name) == [(1, ""), (2, "ICU")]
    with pytest.raises(ValueError, match="no version 7"):
        show_version(spark, name, 7)


def test_rows_are_stored_where_they_were_computed(spark, tmp_path):
    rows = spark.range(0, 4, 1, 4).select("id", F.lit("ER").alias("department"))
    publish(spark, "published.moves", rows, str(tmp_path / "moves"), ["department"])
    assert len(list((tmp_path / "moves").rglob("*.parquet"))) == 4  # one for each task: no shuffle in between
    assert spark.table("published.moves").count() == 4
