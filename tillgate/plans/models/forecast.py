"""Forecast daily revenue by gender and evaluate it on a holdout period."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    least,
    lit,
    max_by,
    percentile,
    pmod,
    regr_sxx,
    regr_sxy,
    sequence,
    sqrt,
    weekday,
)

from tillgate.functions.prices import revenue
from tillgate.operators.joins import join_null_safe
from tillgate.session import materialize
from tillgate.sinks.output import OutputFolder
from tillgate.sources.tables import read_table

# Start of the last four weeks in the stored fact table.
HOLDOUT_START = dt.date(2023, 3, 4)

# Ridge penalty on the slope. It equals Sxx for twelve weekly points, so it halves their slope.
_SLOPE_PENALTY = 7**2 * (12**3 - 12) / 12
_WINSORIZE_FRACTION = 0.05
_SERIES_KEY = ("gender", "weekday")


def daily_revenue(fact: DataFrame) -> DataFrame:
    """Return ``revenue`` per ``gender`` and ``day``, omitting days without rows."""
    return (
        fact.filter(col("invoice_date").isNotNull())
        .groupBy("gender", col("invoice_date").alias("day"))
        .agg(revenue().alias("revenue"))
    )


def fit_weekday_trends(daily_df: DataFrame, cutoff: dt.date) -> DataFrame:
    """Fit a linear trend per gender and weekday on all days before ``cutoff``.

    Days without sales are filled with 0. Each series is winsorized first, so that a single bulk
    order does not skew the fit, and a ridge penalty shrinks the slope towards 0, more strongly for
    shorter series. ``level`` is the intercept at the cutoff, ``slope`` the change per day, and
    ``baseline`` the seasonal naive forecast: that weekday's revenue in the last training week.
    """
    day, amount = col("day"), col("revenue")
    last_week = cutoff - dt.timedelta(weeks=1)
    first_day = least(F.min(day), lit(last_week))
    date_spine = (
        daily_df.filter(day < cutoff)
        .groupBy("gender")
        .agg(sequence(first_day, date_sub(lit(cutoff), 1)).alias("days"))
        .select("gender", explode("days").alias("day"))
    )

    # Each window partition has only one row per training week.
    window = Window.partitionBy(*_SERIES_KEY)
    low, high = (
        percentile(amount, q).over(window)
        for q in (_WINSORIZE_FRACTION, 1 - _WINSORIZE_FRACTION)
    )
    slope = regr_sxy("y", "x") / (regr_sxx("y", "x") + _SLOPE_PENALTY)
    return (
        join_null_safe(date_spine, daily_df, ["gender", "day"])
        .fillna({"revenue": 0.0})
        .withColumn("weekday", weekday(day))
        .withColumn("x", datediff(day, lit(cutoff)))
        .withColumn("y", least(greatest(amount, low), high))
        .groupBy(*_SERIES_KEY)
        .agg(
            (avg("y") - slope * avg("x")).alias("level"),
            slope.alias("slope"),
            max_by(amount, day).alias("baseline"),
        )
    )


def forecast_days(model: DataFrame, cutoff: dt.date, weeks: int) -> DataFrame:
    """Return daily ``baseline`` and ``forecast`` per gender for ``weeks`` weeks from ``cutoff``."""
    first_offset = pmod(col("weekday") - cutoff.weekday(), 7)
    days_ahead = explode(sequence(first_offset, lit(7 * weeks - 1), lit(7)))
    return model.withColumn("ahead", days_ahead).select(
        "gender",
        date_add(lit(cutoff), "ahead").alias("forecast_date"),
        "baseline",
        (col("level") + col("slope") * col("ahead")).alias("forecast"),
    )


def forecast_gender_revenue(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: dt.date = HOLDOUT_START,
    weeks: int = 4,
) -> DataFrame:
    """Train on the days before ``cutoff``, forecast the following weeks, and report the RMSE."""
    folder = OutputFolder(spark, output)
    daily_df = materialize(daily_revenue(read_table(spark, data_dir, "stored_fact")))
    model = folder.replace(
        "models/weekday_trends", fit_weekday_trends(daily_df, cutoff)
    )
    actuals = daily_df.toDF("gender", "forecast_date", "actual")
    scored = (
        join_null_safe(
            forecast_days(model, cutoff, weeks), actuals, ["gender", "forecast_date"]
        )
        .fillna({"actual": 0.0})
        .select(*actuals.columns, "baseline", "forecast")
    )
    folder.replace(
        "reports/forecast_errors", scored.agg(_rmse("forecast"), _rmse("baseline"))
    )
    return scored


def _rmse(prediction_col: str) -> Column:
    return sqrt(avg((col(prediction_col) - col("actual")) ** 2)).alias(
        f"{prediction_col}_rmse"
    )
