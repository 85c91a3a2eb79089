"""The ledger of landed files: against hashes computed row by row, in several landings, and after tampering."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from caretrail.operators.ledger import file_hashes, seal_files
from caretrail.plans import inputs, ledger
from caretrail.plans.layers import BRONZE_TABLE, ingest_admissions, read_layer
from caretrail.schema import RAW_FIELDS
from caretrail.sources.storage import Warehouse, overwrite_table


def digest(*values):
    texts = ("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def expected_ledger(feed):
    rows, first = {}, {}
    for r in feed.withColumn("us", F.unix_micros("landed_at")).collect():
        rows[r.source_file, r.line_no] = [r[c] for c in RAW_FIELDS]
        first[r.source_file] = min(first.get(r.source_file, r.us), r.us)
    files = []
    for name, lines in groupby(sorted(rows), key=lambda k: k[0]):
        lines = list(lines)
        content = digest(*(v for k in lines for v in (k[1], *rows[k])))
        files.append((name.split("/")[2], first[name], name, len(lines), content))
    seals, out = {}, set()
    for hospital, landed, name, count, content in sorted(files):
        seals[hospital] = digest(seals.get(hospital), name, landed, content)
        out.add((hospital, name, landed, count, content, seals[hospital]))
    return out


@pytest.fixture(scope="module")
def sealed(spark, odd_dir):
    """Bronze and ledger after two landings."""
    warehouse = Warehouse.fresh(spark, "ledger-test")
    feed = inputs.feed(spark, odd_dir)
    ingest_admissions(spark, feed, warehouse, F.col("landed_at"))
    ledger.seal_landing(spark, feed.where(F.col("source_file").isin(early_files(feed))), warehouse)
    ledger.seal_landing(spark, feed, warehouse)
    return warehouse


def early_files(feed):
    files = feed.groupBy("source_file").agg(F.min("landed_at").alias("at")).orderBy("at", "source_file").collect()
    return [f.source_file for f in files[: len(files) // 2]]


def test_equals_hashes_row_by_row(spark, odd_dir):
    found = ledger.sealed_landing_ledger(spark, odd_dir)
    assert found.columns == ledger.LEDGER_COLUMNS
    rows = list(map(tuple, found.collect()))
    assert set(rows) == expected_ledger(inputs.feed(spark, odd_dir)) and len(rows) == len(set(rows))


def test_later_landings_continue_the_chain(spark, odd_dir, sealed):
    stored = spark.read.parquet(sealed.path(ledger.LEDGER_TABLE)).select(*ledger.LEDGER_COLUMNS)
    assert set(map(tuple, stored.collect())) == expected_ledger(inputs.feed(spark, odd_dir))
    assert ledger.broken_seals(spark, sealed).isEmpty() and ledger.altered_bronze_files(spark, sealed).isEmpty()


def test_altered_rows_are_located(spark, sealed):
    bronze = read_layer(spark, sealed, BRONZE_TABLE)
    changed, removed = [r.source_file for r in bronze.select("source_file").distinct().orderBy("source_file").limit(2).collect()]
    line = bronze.where(F.col("source_file") == changed).agg(F.min("line_no")).first()[0]
    here = (F.col("source_file") == changed) & (F.col("line_no") == line)
    tampered = Warehouse(sealed.root + "-tampered")
    altered = bronze.where(F.col("source_file") != removed).withColumn("diagnosis_desc", F.when(here, "changed").otherwise(F.col("diagnosis_desc")))
    overwrite_table(altered, tampered.path(BRONZE_TABLE), ["hospital_id"])
    stored = spark.read.parquet(sealed.path(ledger.LEDGER_TABLE))
    overwrite_table(stored, tampered.path(ledger.LEDGER_TABLE))
    assert set(map(tuple, ledger.altered_bronze_files(spark, tampered).collect())) == {(changed, "altered"), (removed, "missing")}

    forged = Warehouse(sealed.root + "-forged")
    overwrite_table(stored.withColumn(
        "content_hash", F.when(F.col("source_file") == changed, "0" * 64).otherwise(F.col("content_hash"))), forged.path(ledger.LEDGER_TABLE))
    assert changed in {r.source_file for r in ledger.broken_seals(spark, forged).collect()}


def test_no_rows(spark, odd_dir):
    files = file_hashes(inputs.feed(spark, odd_dir).limit(0), {"content_hash": RAW_FIELDS})
    assert seal_files(files, {"seal": "content_hash"}).collect() == []
