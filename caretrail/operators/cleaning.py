"""Row-level steps from landed text to a clean stay.

Each step is a ``DataFrame -> DataFrame`` function meant for ``DataFrame.transform``.
None of them shuffles; Catalyst collapses them into one projection and pushes the
NULL filter into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretrail.functions.dates import parse_calendar_date, utc_timestamp
from caretrail.functions.labels import normalize_code, normalize_flag, normalize_label
from caretrail.schema import COMPLETE_VALUES, DATE_FIELDS

Instant = dt.datetime | Column | None


def _instant(at: Instant) -> Column:
    if at is None:
        return F.current_timestamp()
    if isinstance(at, Column):
        return at
    return utc_timestamp(at)


def parse_dates(df: DataFrame, fields: Sequence[str] = DATE_FIELDS) -> DataFrame:
    """Landed date text to dates; bad layouts and impossible dates become NULL."""
    return df.withColumns({c: parse_calendar_date(c) for c in fields})


def drop_incomplete(df: DataFrame, cols: Sequence[str] = COMPLETE_VALUES) -> DataFrame:
    """Keep rows whose ``cols`` are all non-NULL (whitespace-only text counts as present)."""
    cond = None
    for c in cols:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return df.where(cond)


def normalize_fields(df: DataFrame) -> DataFrame:
    """Trim and upper-case gender and department, trim codes, map the flag to Y or N."""
    return df.withColumns(
        {
            "gender": normalize_label("gender"),
            "department": normalize_label("department"),
            "diagnosis_code": normalize_code("diagnosis_code"),
            "readmission_flag": normalize_flag("readmission_flag"),
        }
    )


def length_of_stay(admission: str = "admission_date", discharge: str = "discharge_date") -> Column:
    """Discharge minus admission in calendar days; NULL when either date is NULL."""
    return F.datediff(F.col(discharge), F.col(admission))


def with_length_of_stay(df: DataFrame) -> DataFrame:
    return df.withColumn("length_of_stay_days", length_of_stay())


def stamp_ingest(
    df: DataFrame,
    at: Instant = None,
    data_source: str = "EHR_SYSTEM",
) -> DataFrame:
    """Bronze lineage: ingestion time (one value per run), layer and data source."""
    return df.withColumns(
        {
            "ingestion_timestamp": _instant(at),
            "layer": F.lit("bronze"),
            "data_source": F.lit(data_source),
        }
    )


def stamp_clean(df: DataFrame, at: Instant = None) -> DataFrame:
    """Silver lineage: transformation time, layer and the masking marker."""
    return df.withColumns(
        {
            "transformed_timestamp": _instant(at),
            "layer": F.lit("silver"),
            "pii_masked": F.lit(True),
        }
    )


def stamp_kpi(df: DataFrame, at: Instant = None) -> DataFrame:
    """Gold lineage: the run time shared by all gold tables of one run."""
    return df.withColumn("gold_timestamp", _instant(at))
