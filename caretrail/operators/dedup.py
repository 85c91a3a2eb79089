"""Latest-version selection and the assembly of the clean (silver) layer.

Deduplication is a top-1 window per key. Catalyst plans it with a partial
``WindowGroupLimit`` before the shuffle, so each map task forwards at most one
row per key: a key repeated many times (a file landed again and again) costs no
more shuffle than a single row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretrail.operators.cleaning import (
    Instant,
    drop_incomplete,
    normalize_fields,
    parse_dates,
    stamp_ingest,
    with_length_of_stay,
)
from caretrail.operators.masking import DEFAULT_POLICY, MaskRule, apply_mask_policy
from caretrail.schema import BRONZE_COLUMNS, RAW_FIELDS

STAY_KEY = ("patient_id", "admission_date")


def latest_first(*cols: str) -> list[Column]:
    """Ordering that puts the greatest value of each column first, NULLs last."""
    return [F.col(c).desc_nulls_last() for c in cols]


# Version order of a landed record: latest arrival, then greatest file name, then line.
LANDING_ORDER = ("ingestion_timestamp", "source_file", "line_no")


def keep_latest(
    df: DataFrame,
    keys: Sequence[str] = STAY_KEY,
    order_by: Sequence[Column] | None = None,
) -> DataFrame:
    """One row per ``keys``: the first under ``order_by`` (latest version first).

    The order should be total within a key; rows it cannot tell apart must be
    identical copies for the choice to be deterministic.
    """
    order = list(order_by) if order_by is not None else latest_first(*LANDING_ORDER)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop(
        "_version_rank"
    )


def feed_to_bronze(feed: DataFrame, ingested_at: Instant = None, data_source: str = "EHR_SYSTEM") -> DataFrame:
    """Landed rows as bronze records: dates parsed, lineage stamped, nothing dropped.

    ``ingested_at`` is the run time by default; a column such as ``landed_at``
    stamps each row with its own arrival instead.
    """
    parsed = parse_dates(feed)
    return stamp_ingest(parsed, ingested_at, data_source).select(
        *BRONZE_COLUMNS, *[c for c in feed.columns if c not in BRONZE_COLUMNS and c not in RAW_FIELDS]
    )


def clean_records(bronze: DataFrame, policy: Sequence[MaskRule] = DEFAULT_POLICY, salt: str | None = None) -> DataFrame:
    """NULL filter, normalization, stay length and masking; not yet deduplicated."""
    return (
        bronze.transform(drop_incomplete)
        .transform(normalize_fields)
        .transform(with_length_of_stay)
        .transform(apply_mask_policy, policy, salt)
    )
