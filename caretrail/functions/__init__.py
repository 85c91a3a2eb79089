"""Column builders: each takes and returns a Spark ``Column`` and runs inside codegen."""

from caretrail.functions.dates import (
    age_in_years,
    parse_calendar_date,
    parse_compact_date,
    utc_date,
    utc_timestamp,
)
from caretrail.functions.labels import normalize_code, normalize_flag, normalize_label, trim_spaces
from caretrail.functions.masks import days_to_shift, keyed_hash, mask_constant, mask_digits, mask_hash, mask_null
from caretrail.functions.measures import band, growth_pct, outcome_band, outcome_score, rate_pct, risk_band

__all__ = [
    "age_in_years",
    "band",
    "days_to_shift",
    "growth_pct",
    "keyed_hash",
    "mask_constant",
    "mask_digits",
    "mask_hash",
    "mask_null",
    "normalize_code",
    "normalize_flag",
    "normalize_label",
    "outcome_band",
    "outcome_score",
    "parse_calendar_date",
    "parse_compact_date",
    "rate_pct",
    "risk_band",
    "trim_spaces",
    "utc_date",
    "utc_timestamp",
]
