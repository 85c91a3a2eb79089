"""Descriptive reports over stays: rankings, mixes, distributions, percentiles, samples.

Rankings run their window over aggregated rows (one per group and code), and
top-n selections are planned by Spark as per-partition limits before the
shuffle, so neither depends on the size of the largest department.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretrail.functions.dates import age_in_years
from caretrail.functions.measures import rate_pct


def top_diagnoses(stays: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most frequent codes per department; ties by code ascending."""
    counts = (
        stays.where(F.col("diagnosis_code").isNotNull())
        .groupBy("department", "diagnosis_code")
        .agg(F.count(F.lit(1)).alias("stays"))
    )
    w = Window.partitionBy("department").orderBy(F.desc("stays"), F.asc("diagnosis_code"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("department", "rank", "diagnosis_code", "stays")
    )


def frequent_admitters(stays: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` (pseudonymized) patients with most stays; ties by patient id."""
    per_patient = stays.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("stays"),
        F.min("admission_date").alias("first_admission"),
        F.max("admission_date").alias("last_admission"),
        F.count_distinct("hospital_id").alias("hospitals"),
        F.count_if(F.col("readmission_flag") == "Y").alias("flagged_readmissions"),
    )
    top = per_patient.orderBy(F.desc("stays"), F.asc("patient_id")).limit(n)
    w = Window.orderBy(F.desc("stays"), F.asc("patient_id"))
    return top.withColumn("rank", F.row_number().over(w)).select(
        "rank", "patient_id", "stays", "first_admission", "last_admission", "hospitals", "flagged_readmissions"
    )


def share_within(df: DataFrame, group: str, count_col: str = "stays") -> Column:
    """``count_col`` as a percentage of its ``group`` total, rounded half up to 2 places."""
    return rate_pct(F.col(count_col), F.sum(count_col).over(Window.partitionBy(group)))


def gender_mix(stays: DataFrame) -> DataFrame:
    """Stays per department and cleaned gender, with the share of the department."""
    counts = stays.groupBy("department", "gender").agg(F.count(F.lit(1)).alias("stays"))
    return counts.withColumn("share_pct", share_within(counts, "department")).select(
        "department", "gender", "stays", "share_pct"
    )


def doctor_workload(stays: DataFrame) -> DataFrame:
    """Stays, bed days and distinct diagnoses per doctor, hospital and admission month."""
    return (
        stays.where(F.col("attending_doctor").isNotNull())
        .withColumn("month_start", F.trunc("admission_date", "month"))
        .groupBy("attending_doctor", "hospital_id", "month_start")
        .agg(
            F.count(F.lit(1)).alias("stays"),
            F.sum(F.when(F.col("length_of_stay_days") > 0, F.col("length_of_stay_days")).otherwise(0))
            .cast("long")
            .alias("bed_days"),
            F.count_distinct("diagnosis_code").alias("distinct_diagnoses"),
        )
    )


# Length-of-stay buckets for capacity planning: label and inclusive day range.
LOS_BUCKETS = (("0", 0, 0), ("1", 1, 1), ("2-3", 2, 3), ("4-7", 4, 7), ("8-14", 8, 14), ("15-30", 15, 30))


def los_bucket(los: str = "length_of_stay_days") -> Column:
    c = F.col(los)
    expr = F.when(c.isNull(), F.lit("unknown")).when(c < 0, F.lit("negative"))
    for label, lo, hi in LOS_BUCKETS:
        expr = expr.when(c.between(lo, hi), F.lit(label))
    return expr.otherwise(F.lit("31+"))


def los_distribution(stays: DataFrame) -> DataFrame:
    counts = stays.withColumn("bucket", los_bucket()).groupBy("department", "bucket").agg(
        F.count(F.lit(1)).alias("stays")
    )
    return counts.withColumn("share_pct", share_within(counts, "department")).select(
        "department", "bucket", "stays", "share_pct"
    )


def los_percentiles(stays: DataFrame) -> DataFrame:
    """Exact median and 90th percentile (linear interpolation) per hospital and department.

    Spark's exact ``percentile`` keeps a count per distinct value, so its state
    grows with the distinct stay lengths of a group, not with its stays.
    """
    return (
        stays.where(F.col("length_of_stay_days").isNotNull())
        .groupBy("hospital_id", "department")
        .agg(
            F.count(F.lit(1)).alias("stays"),
            F.percentile(F.col("length_of_stay_days"), F.lit(0.5)).alias("median_los"),
            F.percentile(F.col("length_of_stay_days"), F.lit(0.9)).alias("p90_los"),
            F.max("length_of_stay_days").alias("max_los"),
        )
    )


def approx_los_percentiles(stays: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile per department with rank error at most 1/``accuracy`` of n."""
    q = F.percentile_approx(F.col("length_of_stay_days"), [0.5, 0.9], accuracy)
    return (
        stays.where(F.col("length_of_stay_days").isNotNull())
        .groupBy("department")
        .agg(F.count(F.lit(1)).alias("stays"), q.alias("_q"))
        .select(
            "department",
            "stays",
            F.col("_q")[0].cast("int").alias("median_los_approx"),
            F.col("_q")[1].cast("int").alias("p90_los_approx"),
        )
    )


def approx_distinct_patients(stays: DataFrame, lg_buckets: int = 14) -> DataFrame:
    """Distinct patients per hospital and month, from one HyperLogLog sketch a group.

    A sketch keeps small groups exactly and has a relative error near
    ``1 / sqrt(2 ** lg_buckets)`` beyond, so one pass serves groups of every size.
    """
    sketch = F.hll_sketch_agg("patient_id", lg_buckets)
    return stays.groupBy(
        "hospital_id", F.year("admission_date").alias("admission_year"), F.month("admission_date").alias("admission_month")
    ).agg(F.count(F.lit(1)).alias("stays"), F.hll_sketch_estimate(sketch).alias("distinct_patients_approx"))


def heavy_hitter_codes(stays: DataFrame, k: int = 20, min_share: float = 0.005) -> DataFrame:
    """Up to ``k`` codes with the most stays among those holding at least ``min_share`` of all.

    One aggregation pass; its state is one counter per distinct code, merged
    map-side, so memory is bounded by the code vocabulary, not by the stays.
    """
    coded = stays.where(F.col("diagnosis_code").isNotNull())
    counts = coded.groupBy("diagnosis_code").agg(F.count(F.lit(1)).alias("stays_estimate"))
    total = F.sum("stays_estimate").over(Window.partitionBy())
    return (
        counts.withColumn("_share", F.col("stays_estimate") / total)
        .where(F.col("_share") >= min_share)
        .orderBy(F.desc("stays_estimate"), F.asc("diagnosis_code"))
        .limit(k)
        .select("diagnosis_code", "stays_estimate")
    )


def description_conflicts(stays: DataFrame) -> DataFrame:
    """Codes recorded with two or more distinct descriptions, with the most used one."""
    per_desc = (
        stays.where(F.col("diagnosis_code").isNotNull())
        .groupBy("diagnosis_code", "diagnosis_desc")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    described = F.col("diagnosis_desc").isNotNull()
    # Most stays first, then the smaller text in binary order.
    best = F.min(F.when(described, F.struct((-F.col("n")).alias("neg"), F.col("diagnosis_desc").alias("d"))))
    return (
        per_desc.groupBy("diagnosis_code")
        .agg(
            F.count_if(described).alias("descriptions"),
            F.sum("n").alias("stays"),
            best["d"].alias("top_description"),
        )
        .where(F.col("descriptions") >= 2)
        .select("diagnosis_code", F.col("descriptions").cast("long"), F.col("stays").cast("long"), "top_description")
    )


def review_sample(stays: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` stays per department with the smallest sample key (repeatable, hash-ordered)."""
    keyed = stays.withColumn(
        "sample_key",
        F.sha2(F.concat(F.col("patient_id"), F.lit("|"), F.date_format("admission_date", "yyyy-MM-dd")), 256),
    )
    w = Window.partitionBy("department").orderBy("sample_key")
    return (
        keyed.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("department", "rank", "patient_id", "admission_date", "sample_key")
    )


# Age bands at admission: label and inclusive lower bound, from the oldest band down.
AGE_BANDS = (("80+", 80), ("65-79", 65), ("40-64", 40), ("18-39", 18), ("0-17", 0))


def age_band(birth: str = "date_of_birth", on: str = "admission_date") -> Column:
    """Band of whole years at ``on``; 'unknown' without a birth date or when born later."""
    age = age_in_years(birth, on)
    expr = F.when(F.col(birth).isNull() | (F.col(birth) > F.col(on)), F.lit("unknown"))
    for label, lower in AGE_BANDS:
        expr = expr.when(age >= lower, F.lit(label))
    return expr.otherwise(F.lit("unknown"))


def age_band_counts(stays_with_band: DataFrame) -> DataFrame:
    return stays_with_band.groupBy("department", "age_band").agg(F.count(F.lit(1)).alias("stays"))
