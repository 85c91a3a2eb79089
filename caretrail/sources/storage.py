"""Where the layers live, and how they are written, read back and named in the catalog.

Tables are Parquet directories. Partition values are always read back through an
explicit schema, because inference would turn a hospital id such as ``0012`` into
the number 12. An overwrite refuses a target that its own input reads from,
because Parquet overwrites are not atomic and would destroy the data being read.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder every executor can reach"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/caretrail/{job}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


@dataclass(frozen=True)
class Warehouse:
    """Locations of the three layers and their side tables under one root.

    ``prefix`` starts the names of its databases in the catalog. A one-off run has
    its own, so it never touches the names of a lasting warehouse.
    """

    root: str
    prefix: str = ""

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> Warehouse:
        return cls(new_run_dir(spark, job), f"run_{uuid.uuid4().hex[:12]}_")

    def catalog_name(self, table: str) -> str:
        return self.prefix + table

    def path(self, table: str) -> str:
        """``'silver.patient_clean'`` -> ``<root>/silver/patient_clean``."""
        database, name = table.split(".")
        return f"{self.root}/{database}/{name}"

    def database_path(self, database: str) -> str:
        return f"{self.root}/{database}.db"


def _norm(path: str) -> str:
    for prefix in ("file://", "file:"):
        if path.startswith(prefix):
            path = path[len(prefix):]
    return path.rstrip("/")


def _root_paths(df: DataFrame) -> list[str] | None:
    """Root folders of the file relations ``df`` scans, from its analyzed plan.

    One entry per relation rather than per file, so the check stays cheap on a
    table of a million files. Returns None when the plan cannot be inspected.
    """
    try:
        leaves = df._jdf.queryExecution().analyzed().collectLeaves()
        roots = []
        it = leaves.iterator()
        while it.hasNext():
            leaf = it.next()
            if leaf.getClass().getSimpleName() != "LogicalRelation":
                continue
            relation = leaf.relation()
            if relation.getClass().getSimpleName() != "HadoopFsRelation":
                continue
            paths = relation.location().rootPaths().iterator()
            while paths.hasNext():
                roots.append(paths.next().toString())
        return roots
    except Exception:
        return None


def reads_from(df: DataFrame, path: str) -> bool:
    """True when ``df`` scans files at or under ``path`` (or ``path`` lies under one of its roots)."""
    target = _norm(path) + "/"
    roots = _root_paths(df)
    if roots is None:
        return any(_norm(f).startswith(target) for f in df.inputFiles())
    return any((_norm(r) + "/").startswith(target) or target.startswith(_norm(r) + "/") for r in roots)


def balanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows clustered by the partition columns with a REBALANCE.

    Without it every task writes one file per partition value it holds (tasks x
    values small files). Adaptive execution sizes the rebalanced partitions,
    coalescing small ones and splitting a dominant value (such as one hospital
    holding a tenth of the rows) across several tasks.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def append_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    rebalance: bool = True,
    sort_by: Sequence[str] = (),
) -> None:
    """Append rows; files already in the table are never touched.

    ``sort_by`` orders rows within each written file, so Parquet min/max
    statistics let readers skip row groups when they look up those keys.
    """
    if rebalance:
        df = balanced(df, partition_by)
    if sort_by:  # a partitioned write keeps an order only if it starts with the partition columns
        df = df.sortWithinPartitions(*partition_by, *sort_by)
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    max_records_per_file: int | None = None,
    rebalance: bool = True,
    sort_by: Sequence[str] = (),
) -> None:
    """Replace every row, column and partition at ``path``.

    Refuses a target that ``df`` itself reads, since the overwrite would delete
    its own input before reading it. ``rebalance=False`` keeps a layout the
    caller already arranged (for example a clustered one); ``sort_by`` as in
    :func:`append_table`.
    """
    if reads_from(df, path):
        raise ValueError(f"refusing to overwrite {path}: it is an input of the data being written")
    if rebalance:
        df = balanced(df, partition_by)
    if sort_by:  # a partitioned write keeps an order only if it starts with the partition columns
        df = df.sortWithinPartitions(*partition_by, *sort_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    merge_schema: bool = False,
) -> DataFrame:
    """Read a stored table with its explicit schema, columns in the schema's order."""
    reader = spark.read.schema(schema)
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    return reader.parquet(path).select(*schema.fieldNames())


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: T.StructType,
    partition_by: Sequence[str] = (),
    database_location: str | None = None,
    replace: bool = False,
) -> None:
    """Name a stored path as an external catalog table and make its partitions visible.

    Creates the database if missing. An existing name is kept as it is, unless
    ``replace`` asks to point it to this location and schema. That is refused for a
    managed table, since dropping it would delete its data.
    """
    database = name.split(".")[0]
    location = f" LOCATION '{database_location}'" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{location}")
    if replace and spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType == "MANAGED":
            raise ValueError(f"{name} is a managed table; dropping it would delete its data")
        spark.sql(f"DROP TABLE {name}")
    partitioned = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING parquet"
        f"{partitioned} LOCATION '{path}'"
    )
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


@contextmanager
def set_aside(df: DataFrame) -> Iterator[DataFrame]:
    """The rows of ``df``, computed once and stored in a shared folder of their own for as long as they are used."""
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, "aside")
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str], touched: DataFrame, rebalance: bool = True) -> None:
    """Overwrite the ``touched`` partitions with the rows of ``df``; all others stay as they are.

    ``df`` may read the table it replaces: a dynamic overwrite writes all new files to a
    staging folder, and only then removes the old ones. It visits only partitions that get
    rows, so those left without any are emptied one by one afterwards. ``rebalance=False``
    is for rows that mostly come out of the same partitions, and so need no shuffle.
    """
    spark, seen = df.sparkSession, Observation()
    values = {_as_text(row) for row in touched.select(*partition_by).distinct().collect()}
    texts = F.array(*[F.col(c).cast("string") for c in partition_by])
    rows = df.observe(seen, F.to_json(F.collect_set(texts)).alias("partitions"))
    (
        (balanced(rows, partition_by) if rebalance else rows)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    emptied = values - {_as_text(row) for row in json.loads(seen.get["partitions"])}
    names = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    for row in emptied:
        folder = "/".join(names.getPartitionPathString(c, value) for c, value in zip(partition_by, row))
        spark.createDataFrame([], df.drop(*partition_by).schema).write.mode("overwrite").parquet(f"{path}/{folder}")


def _as_text(values: Sequence) -> tuple[str | None, ...]:
    """Partition values as their folders name them, where empty text and NULL are one."""
    return tuple(None if value in (None, "") else str(value) for value in values)
