"""Conversion by hour, weekday and date of the session start, in UTC.

Window functions here run over small aggregates with one row per hour, weekday or date.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.arithmetic import ratio
from cartwise.functions.utc import SATURDAY, utc_date, utc_hour, utc_weekday
from cartwise.operators.funnels import filter_valid_sessions
from cartwise.operators.groups import conversion_by, summarise

DAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]


def conversion_by_hour(funnels: DataFrame) -> DataFrame:
    """Compute hourly traffic and conversion, flagging the peak and trough. Ties go to the earliest hour."""
    hour = utc_hour("session_start").alias("hour")
    hourly_stats = conversion_by(
        filter_valid_sessions(funnels), [hour], "has_transaction"
    )
    return hourly_stats.selectExpr(
        "*",
        "row_number() OVER (ORDER BY conv_rate DESC, hour) = 1 AS is_peak",
        "row_number() OVER (ORDER BY conv_rate, hour) = 1 AS is_trough",
    )


def conversion_by_weekday(funnels: DataFrame) -> DataFrame:
    """Compute traffic and conversion per weekday, plus the workday/weekend gap in percentage points."""
    weekday = utc_weekday("session_start").alias("weekday")
    weekday_stats = conversion_by(
        filter_valid_sessions(funnels), [weekday], "has_transaction"
    )
    global_window = Window.partitionBy()

    def conversion_rate_where(condition: Column) -> Column:
        sums = (
            F.sum(F.when(condition, F.col(c))).over(global_window)
            for c in ("conversions", "sessions")
        )
        return ratio(*sums)

    return weekday_stats.select(
        "weekday",
        F.get(F.lit(DAY_NAMES), "weekday").alias("day_name"),
        "sessions",
        "conversions",
        "conv_rate",
        conversion_rate_where(F.col("weekday") < SATURDAY).alias("workday_rate"),
        conversion_rate_where(F.col("weekday") >= SATURDAY).alias("weekend_rate"),
    ).withColumn("gap_points", F.expr("100 * abs(workday_rate - weekend_rate)"))


def conversion_by_weekday_and_hour(funnels: DataFrame) -> DataFrame:
    """Compute traffic and conversion for each (weekday, hour) pair that has valid sessions."""
    group_cols = [
        utc_weekday("session_start").alias("weekday"),
        utc_hour("session_start").alias("hour"),
    ]
    return conversion_by(filter_valid_sessions(funnels), group_cols, "has_transaction")


def daily_conversion_trend(funnels: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute daily sessions and conversion rate, with a simple moving average over ``window_days`` rates.

    Dates without valid sessions have a null rate and do not count towards the window size.
    """
    daily_stats = summarise(
        funnels,
        [utc_date("session_start").alias("session_date")],
        all_sessions="count(*)",
        valid_sessions="sum(valid_funnel)",
        conversions="sum(valid_funnel * has_transaction)",
    ).withColumn("conv_rate", ratio("conversions", "valid_sessions"))
    date_window = Window.partitionBy(F.isnull("conv_rate")).orderBy("session_date")
    moving_average = F.avg("conv_rate").over(
        date_window.rowsBetween(1 - window_days, 0)
    )
    return daily_stats.withColumn(f"conv_rate_ma{window_days}", moving_average)
