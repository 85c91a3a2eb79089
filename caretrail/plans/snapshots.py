"""Tables that readers see change all at once: every version in a folder of its own, one name for all of them."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.sources.storage import append_table, register_table


def versions(spark: SparkSession, name: str) -> list[int]:
    """Numbers of the published versions, oldest first."""
    database, table = name.split(".")
    if not spark.catalog.databaseExists(database):
        return []
    found = (re.fullmatch(rf"{table}__v(\d+)", t.name) for t in spark.catalog.listTables(database, f"{table}__v*"))
    return sorted(int(m[1]) for m in found if m)


def show_version(spark: SparkSession, name: str, version: int, blank: Sequence[str] = ()) -> None:
    """Make ``name`` show a published version, as a rollback does; no data is written.

    The name is a view, and replacing it is a single change in the catalog: whoever opens
    it sees either the old version or the new one. Readers that have opened it already keep
    reading the files of their version. Columns in ``blank`` show empty text for NULL.
    """
    table = f"{name}__v{version}"
    if version not in versions(spark, name):
        raise ValueError(f"{name} has no version {version}")
    columns = (f"coalesce(`{c}`, '') AS `{c}`" if c in blank else f"`{c}`" for c in spark.table(table).columns)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(columns)} FROM {table}")


def publish(
    spark: SparkSession, name: str, rows: DataFrame, folder: str, partition_by: Sequence[str] = (), blank: Sequence[str] = ()
) -> int:
    """Store ``rows`` as the next version of the table ``name`` and show it; returns its number.

    Data is written to a new folder below ``folder`` and named only when it is complete, so a
    publish that stops at any point changes nothing for readers. Earlier versions stay for
    :func:`show_version`. ``blank`` names partition columns that hold empty text but no NULL,
    since a partition can't tell the two apart. Publish one version of a table at a time.

    Rows are written by the tasks that computed them, which saves shuffling a whole version
    once more. As each task writes a file per partition, partition by columns of few values.
    """
    path = f"{folder}/{uuid.uuid4().hex}"
    append_table(rows, path, partition_by, rebalance=False)
    version = max(versions(spark, name), default=0) + 1
    register_table(spark, f"{name}__v{version}", path, rows.schema, partition_by)
    show_version(spark, name, version, blank)
    return version


def seen_by_readers(spark: SparkSession, name: str, landed: str = "ingestion_timestamp") -> Mapping:
    """Rows and latest landing that a reader finds who opens the table by its name."""
    return spark.table(name).agg(F.count("*").alias("row_count"), F.max(landed).alias("latest_landing")).first().asDict()
