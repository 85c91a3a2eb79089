"""Gold KPIs over silver stays.

All measures are single-level group-bys planned as partial and final hash
aggregates, so a dominant hospital or department is combined map-side before the
shuffle. NULL keys form their own groups. Windows (previous period) run after
aggregation, over at most one row per group and period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretrail.functions.measures import growth_pct, outcome_band, outcome_score, rate_pct, risk_band
from caretrail.operators.cleaning import Instant, stamp_kpi
from caretrail.schema import OUTCOMES_COLUMNS, RATES_COLUMNS, TRENDS_COLUMNS

def flagged() -> Column:
    return F.col("readmission_flag") == F.lit("Y")


def count_admissions() -> Column:
    return F.count(F.lit(1))


def mean_stay() -> Column:
    """Mean of non-NULL stay lengths in double, rounded half up to 2 places."""
    return F.round(F.avg(F.col("length_of_stay_days").cast("double")), 2)


def stay_sums() -> list[Column]:
    """Sum and number of known stay lengths; they add up over groups and give the exact mean."""
    days = F.col("length_of_stay_days")
    return [F.sum(days.cast("double")).alias("los_sum"), F.count(days).alias("los_n")]


def distinct_diagnoses() -> Column:
    """Exact, case-sensitive count of distinct non-NULL codes."""
    return F.count_distinct("diagnosis_code")


def count_flagged() -> Column:
    return F.count_if(flagged())


def calendar_parts(df: DataFrame, date_col: str = "admission_date") -> DataFrame:
    return df.withColumns(
        {"admission_year": F.year(date_col), "admission_month": F.month(date_col)}
    )


def previous_period(
    df: DataFrame, value: str, keys: list[str], order_by: list[str], name: str = "prev_admissions"
) -> DataFrame:
    """Adds ``name``: ``value`` of the previous row of the same ``keys`` in ``order_by`` order.

    Run over aggregated periods, the previous row is the previous period *with
    data*; NULL on a group's first period.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(name, F.lag(value, 1).over(w))


MONTH_KEYS = ["hospital_id", "department", "admission_year", "admission_month"]
WARD_KEYS = ["hospital_id", "department"]
OUTCOME_KEYS = ["diagnosis_code", "diagnosis_desc", "department"]


def monthly_admissions(silver: DataFrame) -> DataFrame:
    """Admissions, mean stay and distinct diagnoses per hospital, department and calendar month."""
    return calendar_parts(silver).groupBy(*MONTH_KEYS).agg(
        count_admissions().alias("total_admissions"),
        mean_stay().alias("avg_length_of_stay"),
        distinct_diagnoses().alias("unique_diagnoses"),
    )


def trends_from(monthly: DataFrame, at: Instant = None) -> DataFrame:
    """Trends from monthly measures: each month beside the previous one that has data."""
    order = ["admission_year", "admission_month"]
    trends = previous_period(monthly, "total_admissions", WARD_KEYS, order, "prev_month_admissions")
    growth = growth_pct("total_admissions", "prev_month_admissions")
    return stamp_kpi(trends.withColumn("mom_growth_pct", growth), at).select(*TRENDS_COLUMNS)


def rates_from(counts: DataFrame, at: Instant = None) -> DataFrame:
    """Readmission rates and risk bands from ``total_patients`` and ``readmitted_patients`` per ward."""
    rates = counts.withColumn("readmission_rate_pct", rate_pct("readmitted_patients", "total_patients"))
    return stamp_kpi(rates.withColumn("risk_category", risk_band("readmission_rate_pct")), at).select(*RATES_COLUMNS)


def outcomes_from(measures: DataFrame, at: Instant = None, keep: Sequence[str] = ()) -> DataFrame:
    """Outcome scores from ``total_cases``, ``readmissions`` and the sum and number of known stay lengths.

    Columns named in ``keep`` stay behind the others.
    """
    mean = F.round(F.try_divide("los_sum", F.col("los_n").cast("double")), 2)
    outcomes = measures.withColumns({"avg_los_days": mean, "outcome_score": outcome_score("readmissions", "total_cases")})
    return stamp_kpi(outcomes.withColumn("outcome_category", outcome_band("outcome_score")), at).select(*OUTCOMES_COLUMNS, *keep)


def admission_trends(silver: DataFrame, at: Instant = None) -> DataFrame:
    """Monthly admissions, mean stay and distinct diagnoses per hospital and department.

    The previous month is the previous month *with data* for the same hospital and
    department; growth is NULL on the first month.
    """
    return trends_from(monthly_admissions(silver), at)


def readmission_rates(silver: DataFrame, at: Instant = None, ordered: bool = True) -> DataFrame:
    """Share of stays flagged as readmissions per hospital and department, with a risk band."""
    counts = silver.groupBy(*WARD_KEYS).agg(count_admissions().alias("total_patients"), count_flagged().alias("readmitted_patients"))
    out = rates_from(counts, at)
    return sort_by_rate(out) if ordered else out


def sort_by_rate(rates: DataFrame) -> DataFrame:
    """Highest rate first; ties by hospital and department, NULLs first."""
    return rates.orderBy(
        F.col("readmission_rate_pct").desc_nulls_last(),
        F.col("hospital_id").asc_nulls_first(),
        F.col("department").asc_nulls_first(),
    )


def treatment_outcomes(silver: DataFrame, at: Instant = None, ordered: bool = True) -> DataFrame:
    """Cases, mean stay, flagged readmissions and outcome score per code, description, department."""
    measures = silver.groupBy(*OUTCOME_KEYS).agg(
        count_admissions().alias("total_cases"), count_flagged().alias("readmissions"), *stay_sums()
    )
    out = outcomes_from(measures, at)
    return sort_by_cases(out) if ordered else out


def sort_by_cases(outcomes: DataFrame) -> DataFrame:
    """Most cases first; ties by code, description and department, NULLs first."""
    return outcomes.orderBy(
        F.col("total_cases").desc_nulls_last(),
        F.col("diagnosis_code").asc_nulls_first(),
        F.col("diagnosis_desc").asc_nulls_first(),
        F.col("department").asc_nulls_first(),
    )


GRAINS = ("day", "week", "month")


def period_start(grain: str, date_col: str = "admission_date") -> Column:
    """First day of the period holding ``date_col``: the day, its ISO (Monday) week, or its month."""
    if grain == "day":
        return F.col(date_col)
    if grain == "week":
        return F.date_trunc("week", F.col(date_col)).cast("date")
    if grain == "month":
        return F.trunc(F.col(date_col), "month")
    raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")


TREND_GRAIN_COLUMNS = [
    "hospital_id",
    "department",
    "period_start",
    "total_admissions",
    "avg_length_of_stay",
    "unique_diagnoses",
    "prev_admissions",
    "growth_pct",
]


def trends_by_grain(silver: DataFrame, grain: str = "month", fill_gaps: bool = False) -> DataFrame:
    """Admissions per hospital, department and period, with growth over the previous period.

    Without ``fill_gaps`` the previous period is the previous one with data. With
    it, every calendar month from a group's first to its last month appears, empty
    ones with zero stays, so growth compares adjacent months (NULL after a zero).
    """
    keys = ["hospital_id", "department"]
    periods = (
        silver.withColumn("period_start", period_start(grain))
        .groupBy(*keys, "period_start")
        .agg(
            count_admissions().alias("total_admissions"),
            mean_stay().alias("avg_length_of_stay"),
            distinct_diagnoses().alias("unique_diagnoses"),
        )
    )
    if fill_gaps:
        if grain != "month":
            raise ValueError("gap filling is defined for monthly periods")
        periods = _fill_months(periods, keys)
    return (
        previous_period(periods, "total_admissions", keys, ["period_start"])
        .withColumn("growth_pct", growth_pct("total_admissions", "prev_admissions"))
        .select(*TREND_GRAIN_COLUMNS)
    )


def _fill_months(periods: DataFrame, keys: list[str]) -> DataFrame:
    """Add zero rows for the empty months inside each group's span.

    The calendar of each group is generated from its own first and last month
    (bounded by the data's date range), then merged with the measured months by a
    second aggregation instead of a join, so NULL hospital ids need no special join.
    """
    spans = periods.groupBy(*keys).agg(
        F.min("period_start").alias("_first"), F.max("period_start").alias("_last")
    )
    calendar = spans.select(
        *keys,
        F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("period_start"),
        F.lit(0).cast("long").alias("total_admissions"),
        F.lit(None).cast("double").alias("avg_length_of_stay"),
        F.lit(0).cast("long").alias("unique_diagnoses"),
    )
    return (
        periods.unionByName(calendar)
        .groupBy(*keys, "period_start")
        .agg(
            F.sum("total_admissions").alias("total_admissions"),
            F.max("avg_length_of_stay").alias("avg_length_of_stay"),
            F.sum("unique_diagnoses").alias("unique_diagnoses"),
        )
    )


def diagnosis_category(code: str = "diagnosis_code") -> Column:
    """ICD-10 category: the first three characters of the cleaned code, upper-cased."""
    return F.upper(F.substring(F.col(code), 1, 3))


def outcomes_by_category(silver: DataFrame) -> DataFrame:
    """Treatment outcome measures per diagnosis category and department."""
    return (
        silver.withColumn("diagnosis_category", diagnosis_category())
        .groupBy("diagnosis_category", "department")
        .agg(
            count_admissions().alias("total_cases"),
            mean_stay().alias("avg_los_days"),
            count_flagged().alias("readmissions"),
        )
        .withColumn("outcome_score", outcome_score("readmissions", "total_cases"))
        .withColumn("outcome_category", outcome_band("outcome_score"))
        .select(
            "diagnosis_category",
            "department",
            "total_cases",
            "avg_los_days",
            "readmissions",
            "outcome_score",
            "outcome_category",
        )
    )


def smoothed_scores(outcomes: DataFrame) -> DataFrame:
    """Outcome scores drawn towards the overall score, the more so the fewer the cases.

    Empirical Bayes shrinkage: how far the true rates of the groups lie apart is estimated
    from all groups at once (method of moments), and each group's own rate counts by that
    spread against the chance variation of its number of cases. ``score_low`` and
    ``score_high`` bound the true score in about 95 of 100 groups.
    """
    n, r = F.col("total_cases"), F.col("readmissions")
    overall = outcomes.agg(
        F.count(F.lit(1)).alias("groups"), F.sum(n).alias("cases"), (F.sum(r) / F.sum(n)).alias("p"),
        F.sum(r * r / n).alias("squares"), F.sum(n.cast("double") * n).alias("cases_squared"),
    )
    p, cases = F.col("p"), F.col("cases")
    chance = p * (1 - p)
    between = F.col("squares") - p * p * cases - (F.col("groups") - 1) * chance
    spread = F.when(F.col("groups") > 1, F.greatest(F.lit(0.0), between / (cases - F.col("cases_squared") / cases))).otherwise(0.0)
    spread_row = overall.select("p", chance.alias("chance"), spread.alias("spread"))

    weight = F.when(F.col("spread") > 0, F.col("spread") / (F.col("spread") + F.col("chance") / n)).otherwise(0.0)
    margin = 196 * F.sqrt(F.col("spread") * (1 - F.col("weight")))
    score = F.col("smoothed_score")
    return (
        outcomes.join(F.broadcast(spread_row))  # a single row
        .withColumn("weight", weight)
        .withColumn("smoothed_score", 100 * (1 - p - F.col("weight") * (r / n - p)))
        .select(
            "diagnosis_category", "department", "total_cases", (100 * (1 - r / n)).alias("raw_score"), "smoothed_score",
            F.greatest(F.lit(0.0), score - margin).alias("score_low"), F.least(F.lit(100.0), score + margin).alias("score_high"),
        )
    )


def readmission_rates_rollup(silver: DataFrame) -> DataFrame:
    """Flag-based rates per hospital and department, per hospital, and in total.

    One ``ROLLUP`` aggregation; ``grouping_id`` tells a subtotal's NULL department
    from a real NULL key.
    """
    level = (
        F.when(F.col("_gid") == 0, F.lit("department"))
        .when(F.col("_gid") == 1, F.lit("hospital"))
        .otherwise(F.lit("total"))
    )
    return (
        silver.rollup("hospital_id", "department")
        .agg(
            count_admissions().alias("total_patients"),
            count_flagged().alias("readmitted_patients"),
            F.grouping_id().alias("_gid"),
        )
        .withColumn("level", level)
        .withColumn("readmission_rate_pct", rate_pct("readmitted_patients", "total_patients"))
        .withColumn("risk_category", risk_band("readmission_rate_pct"))
        .select(
            "level",
            "hospital_id",
            "department",
            "total_patients",
            "readmitted_patients",
            "readmission_rate_pct",
            "risk_category",
        )
    )


def kpi_cube(silver: DataFrame) -> DataFrame:
    """One pre-aggregate from which all three gold tables follow.

    Grain: hospital, department, year, month, code, description. Every measure adds up
    across the grain.
    """
    return (
        calendar_parts(silver)
        .groupBy(*MONTH_KEYS, "diagnosis_code", "diagnosis_desc")
        .agg(count_admissions().alias("n"), count_flagged().alias("flagged"), *stay_sums())
    )


def gold_from_cube(cube: DataFrame, at: Instant = None) -> dict[str, DataFrame]:
    """The three gold tables (trends, rates, outcomes) from :func:`kpi_cube`, unordered."""
    sums = [F.sum("los_sum").alias("los_sum"), F.sum("los_n").alias("los_n")]
    monthly = cube.groupBy(*MONTH_KEYS).agg(
        F.sum("n").alias("total_admissions"),
        F.round(F.try_divide(F.sum("los_sum"), F.sum("los_n").cast("double")), 2).alias("avg_length_of_stay"),
        distinct_diagnoses().alias("unique_diagnoses"),
    )
    counts = cube.groupBy(*WARD_KEYS).agg(F.sum("n").alias("total_patients"), F.sum("flagged").alias("readmitted_patients"))
    measures = cube.groupBy(*OUTCOME_KEYS).agg(F.sum("n").alias("total_cases"), F.sum("flagged").alias("readmissions"), *sums)
    return {
        "admission_trends": trends_from(monthly, at),
        "readmission_rates": rates_from(counts, at),
        "treatment_outcomes": outcomes_from(measures, at),
    }
