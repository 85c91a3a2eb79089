"""Readers of the landed inputs: admission rows, HL7 messages, the masking policy, CSV files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caretrail.schema import FEED_LINEAGE, RAW_FIELDS, REQUIRED_COLUMNS, raw_text_schema


def spread_narrow(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-repartition a scan that yields fewer partitions than the cluster has cores.

    A landing table stored as one large row group is read by one task, which
    would then parse, hash and mask every row alone. Large inputs (many files or
    row groups) are left untouched, so this never adds a shuffle at scale. The
    hash on ``keys`` keeps the spread deterministic when a task is retried.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys)


def read_feed(spark: SparkSession, path: str, spread: bool = True) -> DataFrame:
    """Landed admission rows: lineage (file, line, arrival) and the fifteen fields as text."""
    scan = spark.read.parquet(path).select(*FEED_LINEAGE, *RAW_FIELDS)
    return spread_narrow(scan, "source_file", "line_no") if spread else scan


def landing_hospital() -> Column:
    """Hospital that a landed file comes from, by its folder below ``landing/ehr/``."""
    return F.regexp_extract("source_file", r"^landing/ehr/([^/]+)/", 1)


def read_hl7(spark: SparkSession, path: str) -> DataFrame:
    """Received HL7 v2 messages, one row per message."""
    scan = spark.read.parquet(path).select("control_id", "received_at", "sending_facility", "message")
    return spread_narrow(scan, "control_id", "received_at")


def require_columns(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Raise ``ValueError`` naming every required column the batch lacks."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"batch lacks required columns: {', '.join(missing)}")
    return df


def require_rows(df: DataFrame) -> DataFrame:
    """Raise ``ValueError`` when the batch holds no row."""
    if df.isEmpty():
        raise ValueError("batch is empty: nothing to ingest")
    return df


def read_landed_csv(
    spark: SparkSession, path: str | Sequence[str], keep_malformed: bool = False
) -> DataFrame:
    """Headered CSV files bound by name to the fifteen text fields.

    The header of every file is checked against the fixed schema
    (``enforceSchema=false``), so a file with swapped or missing names fails the
    read instead of shifting values into the wrong column. Values keep their
    text exactly: no trimming, no NULL spellings other than the empty field.

    With ``keep_malformed`` a line with too few or too many fields keeps its raw
    text in ``malformed_line`` (NULL for well-formed lines), so it can be
    quarantined rather than silently padded or cut.
    """
    paths = [path] if isinstance(path, str) else list(path)
    schema = raw_text_schema()
    if keep_malformed:
        schema = T.StructType(schema.fields + [T.StructField("_corrupt_record", T.StringType())])
    reader = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("enforceSchema", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "PERMISSIVE")
    )
    if keep_malformed:
        reader = reader.option("columnNameOfCorruptRecord", "_corrupt_record")
    df = reader.csv(paths).withColumn("source_file", F.col("_metadata.file_path"))
    if keep_malformed:
        df = df.withColumnRenamed("_corrupt_record", "malformed_line")
    return df


# One field of a CSV record after its comma: quoted (quotes inside are doubled) or plain up to the next comma.
CSV_FIELD = r'(?s),("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'


def csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of every CSV file below ``folder``: ``source_file, line_no, header, values``.

    ``line_no`` is the record's position in its file; the header record is 1. A record may
    have any number of fields, and all of them are in ``values``, empty ones as NULL. Quoted
    fields may span lines, so a file is read by one task, in order.
    """
    # read as one column, a record with more fields keeps its text in the column for corrupt records
    records = (
        spark.read.schema("only string, record string")
        .option("columnNameOfCorruptRecord", "record")
        .option("recursiveFileLookup", "true")
        .option("multiLine", "true")
        .option("escape", '"')
        .csv(folder)
    )
    unquoted = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), "record"), F.lit(CSV_FIELD), F.lit(1)),
        lambda x: F.when(x.startswith('"') & x.endswith('"') & (F.length(x) > 1), F.replace(F.substr(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))).otherwise(x),
    )
    fields = F.when(F.col("record").isNull(), F.array("only")).otherwise(unquoted)
    records = records.select(
        F.col("_metadata.file_path").alias("source_file"), F.monotonically_increasing_id().alias("_row"),
        F.transform(fields, lambda x: F.nullif(x, F.lit(""))).alias("values"),
    )
    names = F.transform(F.min_by("values", "_row"), lambda name: F.trim(F.translate(name, "\ufeff", "")))
    headers = records.groupBy("source_file").agg(names.alias("header"), F.min("_row").alias("_first"))
    line = (F.col("_row") - F.col("_first") + 1).cast("int")
    # one small row per file, so that the records themselves stay where they are read
    return records.join(F.broadcast(headers), "source_file").select("source_file", line.alias("line_no"), "header", "values")


def check_csv_records(records: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Raise ``ValueError`` if a file lacks a required column or no file holds a record."""
    complete = F.forall(F.array(*map(F.lit, required)), lambda name: F.array_contains(F.array_compact("header"), name))
    found = records.agg(
        F.count_if(F.col("line_no") > 1).alias("records"), F.min(F.when(~complete, F.col("source_file"))).alias("lacking")
    ).first()
    if found.lacking:
        raise ValueError(f"{found.lacking} lacks one of the required columns: {', '.join(required)}")
    if not found.records:
        raise ValueError("the folder holds no records: nothing to ingest")
    return records


def landed_fields(records: DataFrame) -> DataFrame:
    """The fifteen text fields of :func:`csv_records` that have as many fields as their file's header.

    Fields are found by the names in the header, in any order.
    """
    def value(name: str) -> Column:
        return F.get("values", (F.array_position("header", F.lit(name)) - 1).cast("int")).alias(name)

    whole = records.where((F.col("line_no") > 1) & (F.size("values") == F.size("header")))
    return whole.select("source_file", "line_no", *map(value, RAW_FIELDS))


def malformed_records(records: DataFrame) -> DataFrame:
    """Records with more or fewer fields than their file's header, with all their fields."""
    bad = records.where((F.col("line_no") > 1) & (F.size("values") != F.size("header")))
    return bad.select("source_file", "line_no", F.size("values").alias("field_count"), F.col("values").alias("fields"))


def landed_headers(spark: SparkSession, path: str) -> DataFrame:
    """The first line of every landed CSV file under ``path``: ``source_file, header``.

    Lines are scanned as text; within a file split Spark reads lines in order, so
    the line with the smallest row id among those of the split starting at byte
    0 is the file's first line. Only that line per file leaves the aggregation.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value"),
    )
    return (
        lines.where(F.col("_block") == 0)
        .groupBy("source_file")
        .agg(F.min_by("value", "_row").alias("header"))
    )


def check_headers(headers: DataFrame, expected: Sequence[str] = RAW_FIELDS) -> DataFrame:
    """Compare each file's header names with the fixed schema, before any row is bound.

    ``status`` is 'ok', 'swapped' (same names, other order), 'missing' (a schema
    name absent) or 'unexpected' (an unknown name). Only 'ok' files may be read
    by position.
    """
    want = F.array(*[F.lit(c) for c in expected])
    names = F.transform(F.split(F.regexp_replace("header", "\r$", ""), ","), lambda x: F.trim(x))
    checked = headers.withColumn("header_names", names)
    missing = F.array_except(want, F.col("header_names"))
    unexpected = F.array_except(F.col("header_names"), want)
    status = (
        F.when(F.col("header_names") == want, F.lit("ok"))
        .when(F.size(missing) > 0, F.lit("missing"))
        .when(F.size(unexpected) > 0, F.lit("unexpected"))
        .otherwise(F.lit("swapped"))
    )
    return checked.select(
        "source_file",
        "header_names",
        missing.alias("missing"),
        unexpected.alias("unexpected"),
        status.alias("status"),
        (status == F.lit("ok")).alias("accepted"),
    )
