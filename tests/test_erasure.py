"""Erasing patients: who is covered, what is left, and a removal that stops midway."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from caretrail.operators.audits import link_records
from caretrail.plans import erasure, inputs
from caretrail.plans.jobs import run_daily
from caretrail.plans.layers import BRONZE_TABLE, SILVER_TABLE, read_layer
from caretrail.schema import SILVER_COLUMNS


def covered_by_hand(feed, clusters):
    """(file, line) of every covered row, by plain loops over the rows."""
    asked = {c for p, c in clusters.items() if p.startswith("0")}

    def keys(r):
        names = [x and x.strip(" ").lower() for x in (r.first_name, r.last_name)]
        if None not in names and r.date_of_birth is not None:
            yield ("name", *names, r.date_of_birth)
        if r.email is not None:
            yield ("mail", r.email.strip(" ").lower())

    def is_asked(r):
        return r.patient_id is not None and clusters[hashlib.sha256(r.patient_id.encode()).hexdigest()] in asked

    known = {k for r in feed if is_asked(r) for k in keys(r)}
    return {(r.source_file, r.line_no) for r in feed if is_asked(r) or (r.patient_id is None and known & set(keys(r)))}


def test_nothing_of_covered_patients_is_left(spark, odd_dir):
    landed = inputs.feed(spark, odd_dir)
    warehouse = run_daily(spark, odd_dir, "erasure-test").warehouse
    silver_before = Counter(map(tuple, read_layer(spark, warehouse, SILVER_TABLE).collect()))
    requests = landed.select(F.sha2("patient_id", 256).alias("patient_id")).where(F.col("patient_id").startswith("0"))
    changes = erasure.erase(spark, warehouse, landed, requests)

    covered = covered_by_hand(landed.collect(), {r.patient_id: r.cluster_id for r in link_records(landed).collect()})
    expected = Counter((r.source_file, r.line_no) for r in landed.collect() if (r.source_file, r.line_no) not in covered)
    files = spark.read.option("recursiveFileLookup", True).parquet(warehouse.path(BRONZE_TABLE))
    assert covered and Counter(map(tuple, files.select("source_file", "line_no").collect())) == expected

    silver = read_layer(spark, warehouse, SILVER_TABLE)
    left = landed.join(spark.createDataFrame(list(covered), "source_file string, line_no int"), ["source_file", "line_no"], "left_anti")
    rebuilt = inputs.stays(spark, odd_dir, bronze=erasure_bronze(left))
    compared = [c for c in SILVER_COLUMNS if c != "transformed_timestamp"]
    assert Counter(map(tuple, silver.select(compared).collect())) == Counter(map(tuple, rebuilt.select(compared).collect()))
    assert Counter(map(tuple, silver.collect())) <= silver_before
    assert changes[BRONZE_TABLE] == (landed.count(), sum(expected.values()))

    again = erasure.erase(spark, warehouse, landed, requests)
    assert all(before == after == changes[table][1] for table, (before, after) in again.items())


def erasure_bronze(landed):
    from caretrail.operators.dedup import feed_to_bronze

    return feed_to_bronze(landed, F.col("landed_at"))


def test_a_stopped_removal_loses_no_other_row(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    spark.range(100).withColumn("part", F.col("id") % 3).write.partitionBy("part").parquet(path)
    gone = spark.createDataFrame([(0,), (7,)], "id bigint")

    def stops_midway(df, path, partition_by, touched):
        df.limit(0).drop("part").write.mode("overwrite").parquet(f"{path}/part=1")
        raise RuntimeError("stopped")

    def remove():
        erasure.restore_kept(spark, path, ["part"])
        stored = spark.read.schema("id bigint, part bigint").parquet(path)
        erasure.remove_rows(spark, stored, path, gone, ["id"], ["part"])

    with monkeypatch.context() as m:
        m.setattr(erasure, "replace_partitions", stops_midway)
        with pytest.raises(RuntimeError):
            remove()
    assert spark.read.parquet(path).count() < 90
    for _ in range(2):
        remove()
        assert {r.id for r in spark.read.parquet(path).collect()} == set(range(100)) - {0, 7}
    assert spark.read.parquet(f"{path}__kept").isEmpty()
