"""Rates, scores and bands of the KPI tables.

Arithmetic is in doubles, dividing first and rounding half up to two places at the
end, so 23 of 160 gives 14.37. Bands test the rounded value. Division uses
``try_divide``: a zero or NULL denominator gives NULL, and a NULL value falls in
no band.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from caretrail.functions._col import as_column

# Readmission-rate bands, tested from the top: at least 20 is HIGH, at least 10 MEDIUM, else LOW.
RISK_BANDS = ((20, "HIGH"), (10, "MEDIUM"))
RISK_DEFAULT = "LOW"
# Outcome-score bands: at least 90 EXCELLENT, 75 GOOD, 60 FAIR, else NEEDS_IMPROVEMENT.
OUTCOME_BANDS = ((90, "EXCELLENT"), (75, "GOOD"), (60, "FAIR"))
OUTCOME_DEFAULT = "NEEDS_IMPROVEMENT"


def _ratio(part: Column | str, whole: Column | str) -> Column:
    return F.try_divide(as_column(part).cast("double"), as_column(whole).cast("double"))


def rate_pct(part: Column | str, whole: Column | str) -> Column:
    """``part / whole * 100`` rounded half up to 2 places."""
    return F.round(_ratio(part, whole) * 100, 2)


def outcome_score(bad: Column | str, total: Column | str) -> Column:
    """``(1 - bad / total) * 100`` rounded half up to 2 places."""
    return F.round((F.lit(1.0) - _ratio(bad, total)) * 100, 2)


def growth_pct(current: Column | str, previous: Column | str) -> Column:
    """``(current - previous) / previous * 100`` rounded; NULL without a previous value."""
    current, previous = as_column(current), as_column(previous)
    return F.round(_ratio(current - previous, previous) * 100, 2)


def band(value: Column | str, thresholds: Sequence[tuple[float, str]], default: str) -> Column:
    """First label whose threshold ``value`` reaches, tested in the given order; NULL stays NULL."""
    value = as_column(value)
    expr = None
    for threshold, label in thresholds:
        cond = value >= F.lit(threshold)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.when(value.isNotNull(), F.lit(default))
    return expr.when(value.isNotNull(), F.lit(default))


def risk_band(rate: Column | str) -> Column:
    return band(rate, RISK_BANDS, RISK_DEFAULT)


def outcome_band(score: Column | str) -> Column:
    return band(score, OUTCOME_BANDS, OUTCOME_DEFAULT)
