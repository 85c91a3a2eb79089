"""Registration must never cost another table its data; written files are sorted for look-ups."""

import pytest
from pyspark.sql import types as T

from caretrail.sources.storage import append_table, register_table, replace_partitions

ID = T.StructType([T.StructField("id", T.LongType())])


@pytest.mark.parametrize("replace", [False, True])
def test_managed_table_keeps_its_data(spark, tmp_path, replace):
    spark.sql("CREATE DATABASE IF NOT EXISTS kept")
    spark.range(3).write.mode("overwrite").saveAsTable("kept.rows")
    if replace:
        with pytest.raises(ValueError, match="managed"):
            register_table(spark, "kept.rows", str(tmp_path), ID, replace=True)
    else:
        register_table(spark, "kept.rows", str(tmp_path), ID)
    assert spark.table("kept.rows").count() == 3


def test_name_moves_only_on_request(spark, tmp_path):
    for rows in (1, 2):
        spark.range(rows).write.parquet(str(tmp_path / str(rows)))
        register_table(spark, "moved.rows", str(tmp_path / str(rows)), ID)
        assert spark.table("moved.rows").count() == 1
    register_table(spark, "moved.rows", str(tmp_path / "2"), ID, replace=True)
    assert spark.table("moved.rows").count() == 2


def test_partitioned_files_are_sorted(spark, tmp_path):
    rows = spark.range(1000).selectExpr("id % 3 AS part", "hash(id) AS k")
    append_table(rows, str(tmp_path / "t"), ["part"], sort_by=["k"])
    for file in (tmp_path / "t").rglob("*.parquet"):
        keys = [r.k for r in spark.read.parquet(str(file)).collect()]
        assert keys == sorted(keys)


def test_partitions_are_replaced_by_rows_of_the_same_table_without_a_copy(spark, tmp_path, monkeypatch):
    monkeypatch.delattr("caretrail.sources.storage.set_aside")
    path, schema = str(tmp_path / "t"), "id long, kind string, part string"
    rows = [(1, "a", "x/1"), (2, "b", "x/1"), (3, "b", "y"), (4, "b", ""), (5, "a", "z"), (6, "b", None)]
    append_table(spark.createDataFrame(rows, schema), path, ["part"])
    stored = spark.read.schema(schema).parquet(path)
    replace_partitions(stored.where("kind = 'a'"), path, ["part"], stored.where("part IS NULL OR part <> 'z'").select("part"))
    assert sorted(map(tuple, spark.read.schema(schema).parquet(path).collect())) == [(1, "a", "x/1"), (5, "a", "z")]
