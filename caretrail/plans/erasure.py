"""Erasure of all stored data of patients who ask for it."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.functions.dates import utc_timestamp
from caretrail.operators.audits import identity_keys, link_records, row_identity_keys
from caretrail.plans import inputs
from caretrail.plans.daily import QUARANTINE_TABLE
from caretrail.plans.jobs import run_daily
from caretrail.plans.layers import BRONZE_TABLE, GOLD_TABLES, SILVER_TABLE, now_utc, read_layer, refresh_gold
from caretrail.sources.storage import Warehouse, path_exists, replace_partitions

LINE = ["source_file", "line_no"]
#: Tables that rows are taken out of, and how they are partitioned.
PARTITIONS = {BRONZE_TABLE: ["hospital_id"], QUARANTINE_TABLE: ["run_id"], SILVER_TABLE: ["department"]}
#: Row counts of every erasure; holds nothing about the patients.
ERASURE_LOG = "audit.erasures"


def covered_patients(landed: DataFrame, requests: DataFrame) -> DataFrame:
    """Hashed ids of everyone in ``requests`` (column ``patient_id``, hashed), their other registrations included."""
    people = link_records(landed)
    asked = people.join(requests, "patient_id", "left_semi").select("cluster_id").distinct()
    return people.join(asked, "cluster_id", "left_semi").select("patient_id").checkpoint()


def covered_lines(landed: DataFrame, patients: DataFrame) -> DataFrame:
    """Landed lines of these patients, and lines without patient id that carry one of their names or e-mails."""
    named = landed.withColumn("patient_id", F.sha2("patient_id", 256)).join(patients, "patient_id", "left_semi")
    keys = identity_keys(landed).withColumn("node", F.sha2("node", 256)).join(patients.withColumnRenamed("patient_id", "node"), "node", "left_semi")
    nameless = landed.where(F.col("patient_id").isNull()).select(*LINE, F.explode(row_identity_keys()).alias("key"))
    return named.select(*LINE).union(nameless.join(keys, "key", "left_semi").select(*LINE)).distinct().checkpoint()


def restore_kept(spark: SparkSession, path: str, partition_by: Sequence[str]) -> None:
    """Put back what a removal that stopped midway had kept beside the table at ``path``."""
    kept_path = f"{path}__kept"
    if path_exists(spark, f"{kept_path}/_SUCCESS"):
        kept = spark.read.parquet(kept_path)
        if not kept.isEmpty():
            replace_partitions(kept, path, partition_by, kept)


def remove_rows(spark: SparkSession, stored: DataFrame, path: str, gone: DataFrame, on: Sequence[str], partition_by: Sequence[str]) -> None:
    """Rewrite the partitions at ``path`` that hold rows named in ``gone``, without these rows.

    What stays of those partitions is first kept whole beside the table, until they are
    replaced. If a removal stops midway, :func:`restore_kept` has to put it back before
    anything else reads or writes the table.
    """
    kept_path = f"{path}__kept"
    touched = stored.join(gone, on, "left_semi").select(*partition_by).distinct().checkpoint()
    if not touched.isEmpty():
        same = reduce(and_, [F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}")) for c in partition_by])
        kept = stored.alias("s").join(F.broadcast(touched.alias("t")), same, "left_semi").join(gone, on, "left_anti")
        kept.write.mode("overwrite").parquet(kept_path)
        replace_partitions(spark.read.schema(kept.schema).parquet(kept_path), path, partition_by, touched)
    if path_exists(spark, kept_path):
        spark.createDataFrame([], stored.schema).write.mode("overwrite").parquet(kept_path)


def row_counts(spark: SparkSession, warehouse: Warehouse) -> dict[str, int]:
    tables = [BRONZE_TABLE, SILVER_TABLE, *(g.table for g in GOLD_TABLES)]
    return {t: read_layer(spark, warehouse, t).count() for t in tables}


def erase(spark: SparkSession, warehouse: Warehouse, landed: DataFrame, requests: DataFrame) -> dict[str, tuple[int, int]]:
    """Erase the patients in ``requests`` from all layers; returns each table's rows before and after.

    ``landed`` are the landed rows behind bronze, which tell who is one person. Rows of
    other patients stay as they are in bronze, quarantine and silver, whose ids have to be
    unsalted hashes; gold is computed anew. The landed files themselves, and records that
    couldn't be parsed (``bronze.malformed_records``), are for their keeper to clear. An
    erasure that stopped midway has to be repeated before the next daily run.
    """
    for table, partition_by in PARTITIONS.items():
        restore_kept(spark, warehouse.path(table), partition_by)
    before = row_counts(spark, warehouse)
    patients = covered_patients(landed, requests)
    lines = covered_lines(landed, patients)
    remove_rows(spark, read_layer(spark, warehouse, BRONZE_TABLE), warehouse.path(BRONZE_TABLE), lines, LINE, PARTITIONS[BRONZE_TABLE])
    quarantine = warehouse.path(QUARANTINE_TABLE)
    if path_exists(spark, quarantine):
        remove_rows(spark, spark.read.parquet(quarantine), quarantine, lines, LINE, PARTITIONS[QUARANTINE_TABLE])
    remove_rows(spark, read_layer(spark, warehouse, SILVER_TABLE), warehouse.path(SILVER_TABLE), patients, ["patient_id"], PARTITIONS[SILVER_TABLE])
    refresh_gold(spark, read_layer(spark, warehouse, SILVER_TABLE), warehouse)
    after = row_counts(spark, warehouse)
    changes = {table: (before[table], after[table]) for table in before}
    log = spark.createDataFrame([(t, *n) for t, n in changes.items()], "table_name string, rows_before bigint, rows_after bigint")
    log.coalesce(1).withColumn("erased_at", utc_timestamp(now_utc())).write.mode("append").parquet(warehouse.path(ERASURE_LOG))
    return changes


def erase_patients(spark: SparkSession, tables_dir: str, requested: str = "0") -> DataFrame:
    """Rows of every table before and after erasing all patients whose hashed id starts with ``requested``."""
    warehouse = run_daily(spark, tables_dir, "erasure").warehouse
    landed = inputs.feed(spark, tables_dir)
    requests = landed.select(F.sha2("patient_id", 256).alias("patient_id")).where(F.col("patient_id").startswith(requested))
    changes = erase(spark, warehouse, landed, requests)
    names = {BRONZE_TABLE: "bronze", SILVER_TABLE: "silver"}
    rows = [(names.get(t, t.split(".")[1]), *n) for t, n in changes.items()]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")
