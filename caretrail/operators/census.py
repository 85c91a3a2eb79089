"""Occupancy and volume over calendar time: census, bed days, rolling counts, anomalies.

Stays are turned into per-day or per-month events and aggregated first; windows
then run over at most one row per hospital and day, so a dominant hospital costs
one calendar's worth of rows, not its share of the stays.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def daily_census(stays: DataFrame, through: dt.date = dt.date(2024, 12, 31), by: Sequence[str] = ("hospital_id",)) -> DataFrame:
    """Patients in house per ``by`` and day (admission <= day < discharge), up to ``through``.

    A stay without discharge is in house until ``through``. Each stay contributes
    +1 at admission and -1 at its (capped) end; the running sum of the aggregated
    deltas is the census, expanded to every day until the next change.
    """
    end_cap = F.lit(through + dt.timedelta(days=1))
    spans = stays.where(
        F.col("length_of_stay_days").isNull() | (F.col("length_of_stay_days") >= 0)
    ).select(
        *by,
        F.col("admission_date").alias("start"),
        F.least(F.coalesce("discharge_date", end_cap), end_cap).alias("end"),
    ).where(F.col("start") < F.col("end"))
    deltas = (
        spans.select(*by, F.col("start").alias("day"), F.lit(1).alias("delta"))
        .unionByName(spans.select(*by, F.col("end").alias("day"), F.lit(-1).alias("delta")))
        .groupBy(*by, "day")
        .agg(F.sum("delta").alias("delta"))
    )
    w = Window.partitionBy(*by).orderBy("day")
    levels = deltas.withColumn(
        "in_house", F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).withColumn("next_day", F.lead("day", 1).over(w))
    return levels.where((F.col("in_house") > 0) & F.col("next_day").isNotNull()).select(
        *by,
        F.explode(F.sequence(F.col("day"), F.date_sub(F.col("next_day"), 1))).alias("census_date"),
        F.col("in_house").cast("long").alias("in_house"),
    )


def bed_days_by_month(stays: DataFrame) -> DataFrame:
    """Nights per hospital, department and month, each stay split across the months it covers."""
    nights = stays.where(F.col("discharge_date") > F.col("admission_date")).select(
        "hospital_id", "department", "admission_date", "discharge_date",
        F.explode(
            F.sequence(
                F.trunc("admission_date", "month"),
                F.trunc(F.date_sub("discharge_date", 1), "month"),
                F.expr("INTERVAL 1 MONTH"),
            )
        ).alias("month_start"),
    )
    in_month = F.datediff(
        F.least(F.col("discharge_date"), F.add_months(F.col("month_start"), 1)),
        F.greatest(F.col("admission_date"), F.col("month_start")),
    )
    return (
        nights.withColumn("nights", in_month)
        .groupBy("hospital_id", "department", "month_start")
        .agg(F.sum("nights").cast("long").alias("bed_days"), F.count(F.lit(1)).alias("stays"))
        .select("hospital_id", "department", "month_start", "bed_days", "stays")
    )


def daily_admissions(stays: DataFrame, keys: tuple[str, ...] = ("hospital_id",)) -> DataFrame:
    return stays.groupBy(*keys, "admission_date").agg(F.count(F.lit(1)).alias("admissions"))


def rolling_admissions(stays: DataFrame, days: int = 30) -> DataFrame:
    """Per hospital and admission day: that day's stays and the trailing ``days``-day total."""
    daily = daily_admissions(stays).withColumn("_day", F.unix_date("admission_date"))
    w = Window.partitionBy("hospital_id").orderBy("_day").rangeBetween(-(days - 1), 0)
    return (
        daily.withColumn("rolling_30d", F.sum("admissions").over(w))
        .withColumn("rolling_avg", F.round(F.col("rolling_30d") / F.lit(float(days)), 2))
        .select("hospital_id", "admission_date", "admissions", "rolling_30d", "rolling_avg")
    )


def admission_day_anomalies(stays: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Hospital days whose admissions exceed mean + ``sigmas`` standard deviations.

    Mean and population deviation are over every calendar day from the
    hospital's first to last admission, empty days as zero. The empty days add
    nothing to the sums, so they never need to be materialized: with n calendar
    days, S the sum and Q the sum of squares, var = (n*Q - S^2) / n^2, computed
    in exact integers before the final division.
    """
    daily = daily_admissions(stays.where(F.col("hospital_id").isNotNull()))
    stats = daily.groupBy("hospital_id").agg(
        (F.datediff(F.max("admission_date"), F.min("admission_date")) + 1).cast("long").alias("n"),
        F.sum("admissions").alias("s"),
        F.sum(F.col("admissions") * F.col("admissions")).alias("q"),
    )
    mean: Column = F.col("s") / F.col("n")
    var: Column = (F.col("n") * F.col("q") - F.col("s") * F.col("s")).cast("double") / (
        F.col("n").cast("double") * F.col("n").cast("double")
    )
    stats = stats.select("hospital_id", mean.alias("mean_daily"), F.sqrt(var).alias("sd_daily"))
    return (
        daily.join(stats, "hospital_id")
        .where((F.col("sd_daily") > 0) & (F.col("admissions") > F.col("mean_daily") + sigmas * F.col("sd_daily")))
        .select(
            "hospital_id",
            "admission_date",
            "admissions",
            "mean_daily",
            "sd_daily",
            ((F.col("admissions") - F.col("mean_daily")) / F.col("sd_daily")).alias("z_score"),
        )
    )


def admission_seasonality(stays: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Daily admissions per department as the sum of trend, weekday effect, month effect and rest.

    The trend is the mean of the 365 days around a day, so it is NULL for half a year at
    either end of the period; weekday and month effects are given for those days too.
    """
    admitted = (
        stays.where(F.col("admission_date").between(F.lit(first_day), F.lit(last_day)))
        .groupBy("department", "admission_date")
        .agg(F.count(F.lit(1)).alias("admissions"))
    )
    calendar = F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("admission_date")
    days = (
        admitted.select("department").distinct().select("department", calendar)
        .join(admitted, ["department", "admission_date"], "left")
        .fillna(0, ["admissions"])
    )
    year_around = Window.partitionBy("department").orderBy("admission_date").rowsBetween(-182, 182)
    trend = F.when(F.count("admissions").over(year_around) == 365, F.avg("admissions").over(year_around))
    excess = F.col("admissions") - F.col("trend")

    def effect(period: Column) -> Column:
        return F.avg(excess).over(Window.partitionBy("department", period)) - F.avg(excess).over(Window.partitionBy("department"))

    return (
        days.withColumn("trend", trend)
        .withColumns({"weekday_effect": effect(F.weekday("admission_date")), "month_effect": effect(F.month("admission_date"))})
        .withColumn("rest", excess - F.col("weekday_effect") - F.col("month_effect"))
        .select("department", "admission_date", "admissions", "trend", "weekday_effect", "month_effect", "rest")
    )
