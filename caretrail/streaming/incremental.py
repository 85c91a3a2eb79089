"""Streaming views that must follow corrections: daily admissions and readmission alerts.

For daily admissions each micro-batch stores the latest version of every stay it brings
in a folder of its own, replaced if the batch is retried. The current version of a stay
is the latest over all folders. Readmission alerts keep every patient's stays in the
state of the stream. Stops, retries and even a replay of all files after a lost
checkpoint change no result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.functions.dates import utc_timestamp
from caretrail.operators.cleaning import stamp_ingest
from caretrail.operators.dedup import STAY_KEY, clean_records, feed_to_bronze, keep_latest
from caretrail.plans.layers import now_utc
from caretrail.schema import BRONZE_COLUMNS
from caretrail.sources.hl7 import extract_hl7
from caretrail.streaming.batches import batch_name, write_batch
from caretrail.streaming.files import landed_stream
from caretrail.streaming.messages import message_stream


def current_stays(versions: DataFrame, *cols: str) -> DataFrame:
    """The given columns of each stay's latest version (greatest ``ord``)."""
    latest = versions.groupBy(*STAY_KEY).agg(F.max_by(F.struct(*cols), "ord").alias("_v"))
    return latest.select(*STAY_KEY, *[F.col(f"_v.{c}").alias(c) for c in cols])


# ---------------------------------------------------------------- daily admissions


def landing_order() -> Column:
    return F.struct("ingestion_timestamp", "source_file", "line_no")


def daily_admissions_stream(
    spark: SparkSession, landing_dir: str, versions_dir: str, checkpoint_dir: str, files_per_trigger: int | None = 500
):
    """Store the stay versions behind the per-hospital daily counts as landed files stream in.

    :func:`read_daily_admissions` gives the counts as of the last stored batch.
    """

    def record(batch: DataFrame, number: int) -> None:
        stays = keep_latest(clean_records(feed_to_bronze(batch, F.col("landed_at"))))
        write_batch(
            stays.select(*STAY_KEY, "hospital_id", landing_order().alias("ord")), versions_dir, batch_name(batch, number)
        )

    query = (
        landed_stream(spark, landing_dir, files_per_trigger)
        .writeStream.foreachBatch(record)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def read_daily_admissions(spark: SparkSession, versions_dir: str) -> DataFrame:
    """Stays per hospital and admission date, each counted where its latest version puts it."""
    stays = current_stays(spark.read.parquet(versions_dir), "hospital_id")
    return stays.groupBy("hospital_id", "admission_date").agg(F.count(F.lit(1)).alias("admissions"))


# ---------------------------------------------------------------- readmission alerts

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ALERT_COLUMNS = [
    "patient_id", "admission_date", "hospital_id", "department",
    "previous_discharge_date", "previous_hospital_id", "days_since_discharge",
]


def combined_stream(spark: SparkSession, landing_dir: str, message_dir: str, files_per_trigger: int | None) -> DataFrame:
    """Landed CSV rows and received HL7 messages as one stream of bronze records."""
    csv = feed_to_bronze(landed_stream(spark, landing_dir, files_per_trigger), F.col("landed_at")).select(
        *BRONZE_COLUMNS, F.lit(None).cast("string").alias("control_id"), F.lit(1).alias("from_csv")
    )
    hl7 = (
        stamp_ingest(extract_hl7(message_stream(spark, message_dir, files_per_trigger)), F.col("received_at"), "HL7")
        .withColumns({"source_file": F.lit(None).cast("string"), "line_no": F.lit(None).cast("int")})
        .select(*BRONZE_COLUMNS, "control_id", F.lit(0).alias("from_csv"))
    )
    return csv.unionByName(hl7)


# A stay as the state of the stream keeps it. Sorted, the stays of a patient are in order of admission and the
# versions of each in order of landing, NULL first.
STAY = ["admission_date", "ingestion_timestamp", "from_csv", "source_file", "line_no", "control_id",
        "hospital_id", "department", "discharge_date"]


def patient_alerts(patients: DataFrame, days: int) -> DataFrame:
    """Readmissions among the ``versions`` of each patient's stays; one row without an admission date if there are none."""

    def is_latest(stay: Column, n: Column) -> Column:
        return ~F.get("versions", n + 1)["admission_date"].eqNullSafe(stay["admission_date"])

    def alert(stay: Column, n: Column) -> Column:
        previous = F.get("stays", n - 1)
        return F.struct(
            stay["admission_date"].alias("admission_date"), stay["hospital_id"].alias("hospital_id"),
            stay["department"].alias("department"), previous["discharge_date"].alias("previous_discharge_date"),
            previous["hospital_id"].alias("previous_hospital_id"),
            F.datediff(stay["admission_date"], previous["discharge_date"]).alias("days_since_discharge"),
        )

    ordered = patients.select("patient_id", F.array_sort("versions").alias("versions"))
    stays = ordered.select("patient_id", F.filter("versions", is_latest).alias("stays"))
    alerts = stays.select("patient_id", F.transform("stays", alert).alias("alerts"))
    found = F.filter("alerts", lambda a: a["days_since_discharge"].between(0, days))
    return alerts.select("patient_id", F.explode_outer(found).alias("a")).select("patient_id", "a.*")


def readmission_alerts_stream(
    spark: SparkSession,
    landing_dir: str,
    message_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int | None = 500,
    days: int = 30,
):
    """Raise readmission alerts as admissions arrive from either feed, following corrections.

    A stay raises an alert if it begins 0 to ``days`` days after the discharge of the patient's
    previous stay. Each batch stores the alerts of the patients it brings news of, which
    replace their earlier ones. A batch reads only its own rows and the state of their
    patients, which the checkpoint keeps in RocksDB.
    """
    stays = clean_records(combined_stream(spark, landing_dir, message_dir, files_per_trigger))
    # Corrections may land a year after a stay, so every version is kept for good; copies are kept once.
    patients = stays.groupBy("patient_id").agg(F.collect_set(F.struct(*STAY)).alias("versions"))

    def store(batch: DataFrame, number: int) -> None:
        alerts = patient_alerts(batch, days).withColumn("taken_at", utc_timestamp(now_utc()))
        write_batch(alerts, output_dir, batch_name(batch, number))

    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        query = (
            patients.writeStream.foreachBatch(store)
            .outputMode("update")
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)
    query.awaitTermination()
    return query


def read_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Current alerts: each patient's most recent snapshot."""
    snapshots = spark.read.parquet(output_dir)
    last = snapshots.groupBy("patient_id").agg(F.max("taken_at").alias("taken_at"))
    current = snapshots.join(last, ["patient_id", "taken_at"]).where(F.col("admission_date").isNotNull())
    return current.select(*ALERT_COLUMNS)
