"""Column layouts of the admission record and of the bronze, silver and gold tables.

Every job in the library selects its output through these lists, so the stored
layers keep one column order no matter how a plan was built.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The fifteen fields of one admission record, in landed-file order.
RAW_FIELDS = [
    "patient_id",
    "first_name",
    "last_name",
    "date_of_birth",
    "gender",
    "contact_number",
    "email",
    "admission_date",
    "discharge_date",
    "department",
    "diagnosis_code",
    "diagnosis_desc",
    "attending_doctor",
    "hospital_id",
    "readmission_flag",
]

# Record fields that hold calendar dates once parsed.
DATE_FIELDS = ["date_of_birth", "admission_date", "discharge_date"]

# Columns a landed batch must carry before anything is bound or written.
REQUIRED_COLUMNS = ["patient_id", "admission_date", "department", "hospital_id"]

# Columns whose values must be present for a row to become a stay.
COMPLETE_VALUES = ["patient_id", "admission_date", "department"]

# Lineage of every landed row.
FEED_LINEAGE = ["source_file", "line_no", "landed_at"]


def raw_text_schema() -> T.StructType:
    """The fifteen fields as landed text."""
    return T.StructType([T.StructField(name, T.StringType(), True) for name in RAW_FIELDS])


def typed_record_schema() -> T.StructType:
    """The fifteen fields with the three dates parsed."""
    return T.StructType(
        [
            T.StructField(name, T.DateType() if name in DATE_FIELDS else T.StringType(), True)
            for name in RAW_FIELDS
        ]
    )


BRONZE_COLUMNS = RAW_FIELDS + ["ingestion_timestamp", "source_file", "line_no", "layer", "data_source"]


def bronze_schema() -> T.StructType:
    return T.StructType(
        typed_record_schema().fields
        + [
            T.StructField("ingestion_timestamp", T.TimestampType(), True),
            T.StructField("source_file", T.StringType(), True),
            T.StructField("line_no", T.IntegerType(), True),
            T.StructField("layer", T.StringType(), True),
            T.StructField("data_source", T.StringType(), True),
        ]
    )


def malformed_schema() -> T.StructType:
    """CSV records whose number of fields differs from their file's header."""
    return T.StructType(
        [
            T.StructField("source_file", T.StringType()),
            T.StructField("line_no", T.IntegerType()),
            T.StructField("field_count", T.IntegerType()),
            T.StructField("fields", T.ArrayType(T.StringType())),
        ]
    )


SILVER_COLUMNS = [
    "first_name",
    "last_name",
    "date_of_birth",
    "gender",
    "contact_number",
    "email",
    "admission_date",
    "discharge_date",
    "department",
    "diagnosis_code",
    "diagnosis_desc",
    "attending_doctor",
    "hospital_id",
    "readmission_flag",
    "ingestion_timestamp",
    "layer",
    "data_source",
    "length_of_stay_days",
    "patient_id",
    "transformed_timestamp",
    "pii_masked",
]


def silver_schema() -> T.StructType:
    typed = {f.name: f.dataType for f in typed_record_schema().fields}
    extra = {
        "ingestion_timestamp": T.TimestampType(),
        "layer": T.StringType(),
        "data_source": T.StringType(),
        "length_of_stay_days": T.IntegerType(),
        "transformed_timestamp": T.TimestampType(),
        "pii_masked": T.BooleanType(),
    }
    return T.StructType(
        [T.StructField(c, extra.get(c, typed.get(c)), True) for c in SILVER_COLUMNS]
    )


TRENDS_COLUMNS = [
    "hospital_id",
    "department",
    "admission_year",
    "admission_month",
    "total_admissions",
    "avg_length_of_stay",
    "unique_diagnoses",
    "prev_month_admissions",
    "mom_growth_pct",
    "gold_timestamp",
]

RATES_COLUMNS = [
    "hospital_id",
    "department",
    "total_patients",
    "readmitted_patients",
    "readmission_rate_pct",
    "risk_category",
    "gold_timestamp",
]

OUTCOMES_COLUMNS = [
    "diagnosis_code",
    "diagnosis_desc",
    "department",
    "total_cases",
    "avg_los_days",
    "readmissions",
    "outcome_score",
    "outcome_category",
    "gold_timestamp",
]


def trends_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("hospital_id", T.StringType()),
            T.StructField("department", T.StringType()),
            T.StructField("admission_year", T.IntegerType()),
            T.StructField("admission_month", T.IntegerType()),
            T.StructField("total_admissions", T.LongType()),
            T.StructField("avg_length_of_stay", T.DoubleType()),
            T.StructField("unique_diagnoses", T.LongType()),
            T.StructField("prev_month_admissions", T.LongType()),
            T.StructField("mom_growth_pct", T.DoubleType()),
            T.StructField("gold_timestamp", T.TimestampType()),
        ]
    )


def rates_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("hospital_id", T.StringType()),
            T.StructField("department", T.StringType()),
            T.StructField("total_patients", T.LongType()),
            T.StructField("readmitted_patients", T.LongType()),
            T.StructField("readmission_rate_pct", T.DoubleType()),
            T.StructField("risk_category", T.StringType()),
            T.StructField("gold_timestamp", T.TimestampType()),
        ]
    )


def outcomes_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("diagnosis_code", T.StringType()),
            T.StructField("diagnosis_desc", T.StringType()),
            T.StructField("department", T.StringType()),
            T.StructField("total_cases", T.LongType()),
            T.StructField("avg_los_days", T.DoubleType()),
            T.StructField("readmissions", T.LongType()),
            T.StructField("outcome_score", T.DoubleType()),
            T.StructField("outcome_category", T.StringType()),
            T.StructField("gold_timestamp", T.TimestampType()),
        ]
    )
