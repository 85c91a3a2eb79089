"""HL7 encounters assembled from their admit, update and discharge messages, and what hangs on them: ward occupancy, dispositions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretrail.functions.labels import normalize_code, normalize_flag, normalize_label, trim_spaces
from caretrail.functions.masks import mask_hash
from caretrail.functions.measures import rate_pct
from caretrail.operators.census import daily_census
from caretrail.operators.cleaning import with_length_of_stay
from caretrail.operators.kpis import diagnosis_category
from caretrail.operators.readmission import readmitted_within, with_next_admission
from caretrail.sources.hl7 import extract_hl7

ENCOUNTER_KEY = ["hospital_id", "patient_id", "admission_date"]
ENCOUNTER_FIELDS = ["discharge_date", "department", "diagnosis_code", "attending_doctor", "readmission_flag"]
# Message types that describe a stay, the most telling last.
STAY_MESSAGES = ["ADT^A01", "ADT^A08", "ADT^A03"]


def hl7_encounters(messages: DataFrame) -> DataFrame:
    """One row per hospital, patient and admission date.

    Each field comes from the highest-ranked message that has it: discharges before
    updates before admits, then the latest received. So neither a late nor a re-sent
    message hides a discharge.
    """
    records = extract_hl7(messages.withColumn("text", F.col("message"))).dropna(subset=ENCOUNTER_KEY)
    known = records.where(F.col("message_type").isin(STAY_MESSAGES))
    # Texts only rank copies received at one time, so they are numbered there and not carried any further.
    copies = Window.partitionBy(*ENCOUNTER_KEY, "message_type", "control_id", "received_at").orderBy("text")
    known = known.withColumn("copy", F.row_number().over(copies)).drop("text")
    kind = F.array_position(F.array(*map(F.lit, STAY_MESSAGES)), F.col("message_type"))
    rank = F.struct(kind, "received_at", "control_id", "copy")

    def ids(message_type: str) -> Column:
        return F.count_distinct(F.when(F.col("message_type") == message_type, F.col("control_id")))

    chosen = known.groupBy(*ENCOUNTER_KEY).agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), rank)).alias(c) for c in ENCOUNTER_FIELDS],
        *[ids(t).alias(name) for t, name in zip(STAY_MESSAGES, ("admits", "updates", "discharges"))],
    )
    return chosen.withColumns({
        "patient_id": mask_hash("patient_id"), "department": normalize_label("department"),
        "diagnosis_code": normalize_code("diagnosis_code"), "readmission_flag": normalize_flag("readmission_flag"),
    }).select(*ENCOUNTER_KEY, *ENCOUNTER_FIELDS, "admits", "updates", "discharges")


def bed_occupancy(stays: DataFrame, beds: DataFrame, through: dt.date, threshold_pct: float = 85) -> DataFrame:
    """Daily census of every ward against the beds staffed that day; wards above the threshold are flagged."""
    ward = ["hospital_id", "department"]
    names = {c: normalize_label(c) for c in ward}
    in_house = daily_census(with_length_of_stay(stays.dropna(subset=ward).withColumns(names)), through, ward)
    day = F.col("census_date")
    staffed = in_house.join(beds.withColumns(names), ward, "left").groupBy(*ward, "census_date", "in_house").agg(
        F.coalesce(
            F.sum(F.when((F.col("valid_from") <= day) & (F.coalesce("valid_to", day) >= day), F.col("beds"))), F.lit(0)
        ).alias("staffed_beds")
    )
    rate = rate_pct("in_house", F.when(F.col("staffed_beds") > 0, F.col("staffed_beds")))
    return staffed.withColumn("occupancy_pct", rate).withColumn("above_threshold", F.col("occupancy_pct") > threshold_pct)


def with_disposition(stays: DataFrame, discharges: DataFrame) -> DataFrame:
    """Stays with ``code``, the disposition recorded last for each; NULL without a record."""
    last = discharges.groupBy(mask_hash("patient_id").alias("patient_id"), "admission_date").agg(
        F.max_by("disposition", F.struct("recorded_on", "record_id")).alias("code")
    )
    return stays.join(last.withColumn("code", trim_spaces("code")), ["patient_id", "admission_date"], "left")


# Disposition codes by what became of the patient.
DISPOSITIONS = {"home": ["01"], "transferred": ["02", "03"], "against_advice": ["07"], "died": ["20"]}


def readmission_by_disposition(stays: DataFrame, discharges: DataFrame, days: int = 30) -> DataFrame:
    """Readmission within ``days`` by how the earlier stay ended; unrecorded ends are ``unknown``."""
    kind = F.when(F.col("code").isNull(), "unknown")
    for name, codes in DISPOSITIONS.items():
        kind = kind.when(F.col("code").isin(codes), name)
    discharged = with_next_admission(stays).where(F.col("discharge_date").isNotNull())
    return (
        with_disposition(discharged, discharges)
        .groupBy(kind.otherwise("other").alias("disposition"))
        .agg(F.count(F.lit(1)).alias("discharged_stays"), F.count_if(readmitted_within(days)).alias("readmitted_stays"))
        .withColumn("readmission_rate_pct", rate_pct("readmitted_stays", "discharged_stays"))
    )


def recovery_rates(stays: DataFrame, discharges: DataFrame) -> DataFrame:
    """How the stays of each diagnosis category ended, by the disposition recorded last for each stay."""
    code = F.col("code")
    ends = {"went_home": ["01"], "transferred": ["02", "03"], "died": ["20"]}
    listed = [c for codes in ends.values() for c in codes]
    counts = (
        with_disposition(stays, discharges)
        .groupBy(diagnosis_category().alias("diagnosis_category"))
        .agg(
            F.count(F.lit(1)).alias("total_cases"),
            *[F.count_if(code.isin(codes)).alias(name) for name, codes in ends.items()],
            F.count_if(~code.isin(listed)).alias("other"),
            F.count_if(code.isNull()).alias("unknown"),
        )
    )
    known = F.col("total_cases") - F.col("unknown")
    return counts.withColumns({"recovery_rate_pct": rate_pct("went_home", known), "death_rate_pct": rate_pct("died", known)})
