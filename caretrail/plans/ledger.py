"""A ledger of sealed files, by which auditors can prove stored bronze unaltered or find the altered file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.functions.dates import parse_calendar_date
from caretrail.operators.ledger import differing_files, file_hashes, seal_files
from caretrail.plans import inputs
from caretrail.plans.layers import BRONZE_TABLE, ingest_admissions, read_layer
from caretrail.schema import DATE_FIELDS, RAW_FIELDS
from caretrail.sources.storage import Warehouse, append_table, path_exists

#: In a database of its own: who may change bronze should have no right to change the ledger.
LEDGER_TABLE = "ledger.sealed_files"
LEDGER_COLUMNS = ["hospital", "source_file", "landed_microseconds", "row_count", "content_hash", "seal"]
SEALS = {"seal": "content_hash", "record_seal": "record_hash"}


def _record(**changed) -> list:
    # Bronze is partitioned by hospital id and can't tell an empty one from NULL.
    return [changed.get(c, F.nullif(F.col(c), F.lit("")) if c == "hospital_id" else F.col(c)) for c in RAW_FIELDS]


def seal_landing(spark: SparkSession, landed: DataFrame, warehouse: Warehouse) -> None:
    """Add the landed files that the ledger doesn't hold yet, continuing each hospital's chain.

    ``content_hash`` covers the rows as they landed, ``record_hash`` the records that
    bronze has to hold for them, with dates parsed.
    """
    path, ledger = warehouse.path(LEDGER_TABLE), None
    if path_exists(spark, path):
        ledger = spark.read.parquet(path)
        landed = landed.join(ledger.select("source_file"), "source_file", "left_anti")
    parsed = {c: parse_calendar_date(c) for c in DATE_FIELDS}
    files = file_hashes(landed, {"content_hash": RAW_FIELDS, "record_hash": _record(**parsed)})
    append_table(seal_files(files, SEALS, ledger), path)


def altered_bronze_files(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Files whose records in bronze aren't those that were sealed, each with what is wrong."""
    stored = read_layer(spark, warehouse, BRONZE_TABLE).withColumn("landed_at", F.col("ingestion_timestamp"))
    found = file_hashes(stored, {"record_hash": _record()})
    return differing_files(spark.read.parquet(warehouse.path(LEDGER_TABLE)), found, "record_hash")


def broken_seals(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Files whose seal doesn't follow from the ledger's own lines: one of them was altered, or an earlier one.

    Whoever can rewrite the whole ledger can also seal it anew, so keep each hospital's
    latest seal somewhere else as well.
    """
    ledger = spark.read.parquet(warehouse.path(LEDGER_TABLE))
    again = seal_files(ledger.drop(*SEALS), SEALS)
    return again.join(ledger, ["source_file", *SEALS], "left_anti").select("hospital", "source_file")


def sealed_landing_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all landed rows in bronze and their seals apart from it, then hold bronze against the seals."""
    warehouse = Warehouse.fresh(spark, "ledger")
    landed = inputs.feed(spark, tables_dir, spread=False)
    ingest_admissions(spark, landed, warehouse, F.col("landed_at"))
    seal_landing(spark, landed, warehouse)
    wrong = altered_bronze_files(spark, warehouse).limit(20).collect()
    if wrong:
        raise ValueError("bronze differs from the sealed files: " + ", ".join(f"{r.source_file} ({r.difference})" for r in wrong))
    return spark.read.parquet(warehouse.path(LEDGER_TABLE)).select(*LEDGER_COLUMNS)
