"""The three-layer jobs: landed rows to bronze, bronze to silver, silver to gold.

Each job takes its input as a DataFrame and a :class:`Warehouse`, writes its
tables, registers them in the catalog and returns the row counts it observed
while writing (``DataFrame.observe``), so no count costs a second pass.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from caretrail.functions.dates import utc_timestamp
from caretrail.operators import kpis
from caretrail.operators.cleaning import Instant, drop_incomplete, normalize_fields, stamp_clean, with_length_of_stay
from caretrail.operators.clustering import cluster_rows
from caretrail.operators.dedup import STAY_KEY, feed_to_bronze, keep_latest
from caretrail.operators.masking import DEFAULT_POLICY, MaskRule, apply_mask_policy
from caretrail.schema import (
    BRONZE_COLUMNS,
    SILVER_COLUMNS,
    bronze_schema,
    malformed_schema,
    outcomes_schema,
    rates_schema,
    silver_schema,
    trends_schema,
)
from caretrail.sources.feed import check_csv_records, csv_records, landed_fields, malformed_records, require_columns, require_rows
from caretrail.sources.storage import (
    Warehouse,
    append_table,
    overwrite_table,
    path_exists,
    read_table,
    register_table,
)

BRONZE_TABLE = "bronze.patient_raw"
MALFORMED_TABLE = "bronze.malformed_records"
SILVER_TABLE = "silver.patient_clean"
TRENDS_TABLE = "gold.admission_trends"
RATES_TABLE = "gold.readmission_rates"
OUTCOMES_TABLE = "gold.treatment_outcomes"


@dataclass(frozen=True)
class GoldSpec:
    """How one gold table is computed, laid out and clustered."""

    table: str
    schema_fn: object
    partition_by: tuple[str, ...]
    cluster_by: tuple[str, ...]


GOLD_TABLES = (
    GoldSpec(TRENDS_TABLE, trends_schema, ("hospital_id",), ("hospital_id", "department")),
    GoldSpec(RATES_TABLE, rates_schema, (), ("hospital_id", "department")),
    GoldSpec(OUTCOMES_TABLE, outcomes_schema, ("department",), ("diagnosis_code", "department")),
)

LAYOUT = {
    BRONZE_TABLE: (bronze_schema, ("hospital_id",)),
    SILVER_TABLE: (silver_schema, ("department",)),
    **{g.table: (g.schema_fn, g.partition_by) for g in GOLD_TABLES},
}


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def register_layer(spark: SparkSession, warehouse: Warehouse, table: str, replace: bool = False) -> None:
    schema_fn, partition_by = LAYOUT[table]
    register_table(
        spark,
        warehouse.catalog_name(table),
        warehouse.path(table),
        schema_fn(),
        partition_by,
        database_location=warehouse.database_path(table.split(".")[0]),
        replace=replace,
    )


def read_layer(spark: SparkSession, warehouse: Warehouse, table: str) -> DataFrame:
    """A stored layer by path with its explicit schema.

    Silver and outcomes are partitioned by department, which the NULL filter
    guarantees non-NULL; a blank department is stored as the NULL partition, so
    it is restored to ``''`` here.
    """
    schema_fn, partition_by = LAYOUT[table]
    df = read_table(spark, warehouse.path(table), schema_fn())
    if "department" in partition_by:
        df = df.withColumn("department", F.coalesce(F.col("department"), F.lit("")))
    return df


# ---------------------------------------------------------------- bronze


def ingest_admissions(
    spark: SparkSession,
    landed: DataFrame,
    warehouse: Warehouse,
    ingested_at: Instant = None,
) -> int:
    """Append a landed batch to bronze, partitioned by hospital, and register it.

    Fails before writing if a required column is missing or the batch is empty.
    Returns the number of rows appended.
    """
    require_columns(landed)
    require_rows(landed)
    at = ingested_at if ingested_at is not None else now_utc()
    bronze, obs = _counted(feed_to_bronze(landed, at).select(*BRONZE_COLUMNS), "ingested")
    append_table(bronze, warehouse.path(BRONZE_TABLE), ["hospital_id"], sort_by=["source_file", "line_no"])
    register_layer(spark, warehouse, BRONZE_TABLE)
    return int(obs.get["rows"])


def ingest_csv_folder(spark: SparkSession, folder: str, warehouse: Warehouse, ingested_at: Instant = None) -> int:
    """Append the records of a folder of CSV files to bronze; returns how many were new.

    Records with too few or too many fields are kept apart, whole, in a table beside
    bronze (``bronze.malformed_records``), as they hold raw personal data too. What either
    table holds already is left out, so the job can be run again after new files landed or
    after it was stopped half-way.
    """
    records = check_csv_records(csv_records(spark, folder))

    def unknown(rows: DataFrame, table: str) -> DataFrame:
        if not path_exists(spark, warehouse.path(table)):
            return rows
        line = ["source_file", "line_no"]
        stored = spark.read.schema("source_file string, line_no int").parquet(warehouse.path(table))
        # only files with new lines have their whole records compared; the others are known by their line numbers
        files = rows.select(*line).join(stored, line, "left_anti").select("source_file").distinct()
        return rows.join(F.broadcast(files), "source_file", "left_semi").join(stored, line, "left_anti")

    append_table(unknown(malformed_records(records), MALFORMED_TABLE), warehouse.path(MALFORMED_TABLE))
    register_table(spark, warehouse.catalog_name(MALFORMED_TABLE), warehouse.path(MALFORMED_TABLE), malformed_schema(),
                   database_location=warehouse.database_path("bronze"))
    landed = unknown(landed_fields(records), BRONZE_TABLE)
    return 0 if landed.isEmpty() else ingest_admissions(spark, landed, warehouse, ingested_at)


# ---------------------------------------------------------------- silver


@dataclass
class SilverCounts:
    bronze: int = 0
    complete: int = 0
    silver: int = 0


def silver_plan(
    bronze: DataFrame,
    policy: Sequence[MaskRule] = DEFAULT_POLICY,
    at: Instant = None,
    order_by: Sequence[Column] | None = None,
    observe: bool = False,
    extra: dict[str, Column] | None = None,
) -> tuple[DataFrame, dict[str, Observation]]:
    """The silver plan, optionally observing row counts at each stage while it runs.

    ``extra`` columns are computed on the complete rows before masking (for
    example an age band from the raw birth date) and kept after the silver columns.
    """
    observations: dict[str, Observation] = {}

    def tap(df: DataFrame, name: str) -> DataFrame:
        if not observe:
            return df
        df, observations[name] = _counted(df, name)
        return df

    complete = tap(drop_incomplete(tap(bronze, "bronze")), "complete")
    if extra:
        complete = complete.withColumns(extra)
    # A hash tells patients apart just as the id does: the short ids are compared, and only stays that are kept get hashed.
    last = [rule for rule in policy if rule.column == "patient_id" and rule.kind == "HASH"]
    cleaned = complete.transform(normalize_fields).transform(with_length_of_stay).transform(
        apply_mask_policy, [rule for rule in policy if rule not in last]
    )
    stays = keep_latest(cleaned, STAY_KEY, order_by).transform(apply_mask_policy, last)
    silver = stamp_clean(stays, at).select(*SILVER_COLUMNS, *(extra or {}))
    return tap(silver, "silver"), observations


def clean_admissions_job(
    spark: SparkSession,
    bronze: DataFrame,
    warehouse: Warehouse,
    policy: Sequence[MaskRule] = DEFAULT_POLICY,
    at: Instant = None,
    order_by: Sequence[Column] | None = None,
) -> SilverCounts:
    """Rebuild silver from all of bronze and replace the stored snapshot.

    The overwrite refuses a target that bronze is read from. Returns the bronze,
    complete and silver row counts observed during the single write.
    """
    silver, obs = silver_plan(bronze, policy, at if at is not None else now_utc(), order_by, observe=True)
    overwrite_table(silver, warehouse.path(SILVER_TABLE), ["department"], sort_by=list(STAY_KEY))
    register_layer(spark, warehouse, SILVER_TABLE)
    return SilverCounts(*(int(obs[k].get["rows"]) for k in ("bronze", "complete", "silver")))


# ---------------------------------------------------------------- gold


def gold_frames(cube: DataFrame, at: Instant) -> dict[str, DataFrame]:
    """The three gold tables, keyed by catalog name, from a persisted KPI cube."""
    frames = kpis.gold_from_cube(cube, at)
    return {f"gold.{name}": frame for name, frame in frames.items()}


def write_gold(
    spark: SparkSession, frame: DataFrame, spec: GoldSpec, path: str
) -> int:
    counted, obs = _counted(frame, spec.table)
    overwrite_table(counted, path, spec.partition_by)
    return int(obs.get["rows"])


@dataclass
class GoldResult:
    gold_timestamp: dt.datetime
    rows: dict[str, int] = field(default_factory=dict)
    clustered_rows: dict[str, int] = field(default_factory=dict)


def cluster_table(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    spec: GoldSpec,
    rows: int | None = None,
    rows_per_file: int = 1_000_000,
) -> int:
    """Rewrite a stored gold table clustered on its keys into a new location; returns its rows.

    ``rows`` (known from the write that produced the table) sizes the output
    without another pass. A partitioned table gets at least one task per core,
    each writing a contiguous range of partition values.
    """
    stored = read_table(spark, source_path, spec.schema_fn())
    if rows is None:
        rows = stored.count()
    n_files = max(1, -(-rows // rows_per_file))
    if spec.partition_by:
        n_files = max(n_files, spark.sparkContext.defaultParallelism)
    clustered = cluster_rows(stored, spec.cluster_by, spec.partition_by, n_files)
    counted, obs = _counted(clustered, spec.table + "_clustered")
    overwrite_table(counted, target_path, spec.partition_by, rebalance=False)
    return int(obs.get["rows"])


def write_clustered(
    spark: SparkSession, frame: DataFrame, spec: GoldSpec, path: str, rows_per_file: int = 1_000_000
) -> int:
    """Write a gold frame directly in its clustered layout; returns its rows.

    The frame is small (groups, not stays) and comes from a persisted cube, so
    counting it to size the files is cheap. The result is the layout
    :func:`cluster_table` would give by rewriting the table afterwards.
    """
    rows = frame.count()
    n_files = max(1, -(-rows // rows_per_file))
    if spec.partition_by:
        n_files = max(n_files, spark.sparkContext.defaultParallelism)
    clustered = cluster_rows(frame, spec.cluster_by, spec.partition_by, n_files)
    counted, obs = _counted(clustered, spec.table)
    overwrite_table(counted, path, spec.partition_by, rebalance=False)
    return int(obs.get["rows"])


def refresh_gold(
    spark: SparkSession,
    silver: DataFrame,
    warehouse: Warehouse,
    at: Instant = None,
    cluster: bool = True,
) -> GoldResult:
    """Rebuild the three gold tables with one shared run time, clustered, and register them.

    Silver is scanned once into a small cube from which all three tables follow.
    With ``cluster`` each table is written range-partitioned and sorted on its
    lookup keys; without it, in plain partitioned layout.
    """
    run_at = at if at is not None else now_utc()
    result = GoldResult(run_at)
    # The cube is small and reused by all three tables; persisting it is safe
    # because a lost block is recomputed from silver.
    cube = kpis.kpi_cube(silver).persist()
    try:
        frames = gold_frames(cube, utc_timestamp(run_at))
        for spec in GOLD_TABLES:
            path = warehouse.path(spec.table)
            if cluster:
                result.rows[spec.table] = write_clustered(spark, frames[spec.table], spec, path)
                result.clustered_rows[spec.table] = result.rows[spec.table]
            else:
                result.rows[spec.table] = write_gold(spark, frames[spec.table], spec, path)
            register_layer(spark, warehouse, spec.table)
    finally:
        cube.unpersist()
    return result


# ---------------------------------------------------------------- daily run


@dataclass
class DailyRun:
    warehouse: Warehouse
    ingested: int
    bronze_read: int
    silver: SilverCounts
    gold: GoldResult


def daily_run(
    spark: SparkSession,
    landed: DataFrame,
    warehouse: Warehouse,
    policy: Sequence[MaskRule] = DEFAULT_POLICY,
    ingest_time: Instant = None,
) -> DailyRun:
    """Landed rows to bronze, bronze to silver, silver to gold, each stored and registered.

    ``ingest_time`` stamps bronze; pass the landed-at column to order versions by
    their arrival when a whole landing history is ingested in one run. Silver is
    rebuilt from stored bronze and gold from stored silver.
    """
    ingested = ingest_admissions(spark, landed, warehouse, ingest_time)
    bronze = read_layer(spark, warehouse, BRONZE_TABLE)
    silver_counts = clean_admissions_job(spark, bronze, warehouse, policy)
    silver = read_layer(spark, warehouse, SILVER_TABLE)
    gold = refresh_gold(spark, silver, warehouse)
    return DailyRun(warehouse, ingested, silver_counts.bronze, silver_counts, gold)
