"""Daily order forecasts per product category.

The forecast is level * seasonal factor * weekday factor. The level is the daily average of the last
eight weeks, so it follows the trend. The seasonal factor compares the same days in prior years with
their own eight-week baseline, so it also captures the expected growth. For small categories, both
factors are shrunk towards the marketplace-wide values.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    weekday,
    when,
)

from orderloom import defaults
from orderloom.sources import read_tables
from orderloom.warehouse.star import join_product_prices

DAYS_PER_WEEK = 7
DAYS_PER_YEAR = 365.25
LEVEL_DAYS = 8 * DAYS_PER_WEEK
MAX_DAYS = 26 * DAYS_PER_WEEK

# Order counts at which an observed ratio and its prior get equal weight, per category and overall.
CATEGORY_PRIOR_WEIGHT = 5_000
MARKET_PRIOR_WEIGHT = 20


def _aggregate_order_history(
    daily_counts: DataFrame, start: date, days: int
) -> DataFrame:
    """Sum the order counts behind each forecast component, per product type and forecast day."""
    offset = datediff("seen_on", lit(start))
    years_back = -floor((offset + LEVEL_DAYS + DAYS_PER_WEEK) / DAYS_PER_YEAR)
    days_back = ceil(years_back * DAYS_PER_YEAR).cast("int")
    # A new category has no prior years of history, and may have less than eight weeks.
    first_offset = F.min(offset).over(Window.partitionBy("product_type"))
    aligned = daily_counts.withColumns(
        {
            "past": offset < 0,
            "this_year": years_back == 0,
            "whole_earlier_year": (years_back > 0)
            & (first_offset <= -days_back - LEVEL_DAYS),
            "place": offset + days_back,
            "level_days": least(
                greatest(-first_offset, lit(DAYS_PER_WEEK)), lit(LEVEL_DAYS)
            ),
        }
    )

    horizon = col("ahead")
    aligned_offset = col("place")
    day = date_add(lit(start), horizon)
    in_level_weeks = aligned_offset.between(-LEVEL_DAYS, -1)
    conditions = {
        "history": col("past"),
        "same_weekday": col("past") & (weekday("seen_on") == weekday(day)),
        "level": col("this_year") & in_level_weeks,
        "earlier_level": col("whole_earlier_year") & in_level_weeks,
        "earlier_week": col("whole_earlier_year")
        & (F.abs(aligned_offset - horizon) <= DAYS_PER_WEEK // 2),
        "actual_orders": col("seen_on") == day,
    }
    return (
        aligned.withColumn("ahead", explode(sequence(lit(0), lit(days - 1))))
        .groupBy("product_type", "level_days", day.alias("day"))
        .agg(
            *(
                F.sum(when(condition, col("count")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            )
        )
        .where(col("history") > 0)
    )


def _smoothed_ratio(numerator: str, denominator: str, prior: float) -> Column:
    """Shrink a product type's ratio towards the market ratio, itself shrunk towards ``prior``."""
    day_window = Window.partitionBy("day")
    market_ratio = (F.sum(numerator).over(day_window) + MARKET_PRIOR_WEIGHT * prior) / (
        F.sum(denominator).over(day_window) + MARKET_PRIOR_WEIGHT
    )
    return (col(numerator) + CATEGORY_PRIOR_WEIGHT * market_ratio) / (
        col(denominator) + CATEGORY_PRIOR_WEIGHT
    )


def forecast_daily(daily_counts: DataFrame, start: date, days: int) -> DataFrame:
    """Forecast daily orders from the order ``count`` per ``product_type`` and ``seen_on`` date.

    Counts on or after ``start`` are returned as ``actual_orders`` and do not affect the forecast.
    """
    if not 1 <= days <= MAX_DAYS:
        raise ValueError(f"days must be from 1 to {MAX_DAYS}")
    baseline_week_ratio = DAYS_PER_WEEK / LEVEL_DAYS
    level = col("level") / col("level_days")
    seasonal_factor = (
        _smoothed_ratio("earlier_week", "earlier_level", baseline_week_ratio)
        / baseline_week_ratio
    )
    weekday_factor = (
        _smoothed_ratio("same_weekday", "history", 1 / DAYS_PER_WEEK) * DAYS_PER_WEEK
    )
    return _aggregate_order_history(daily_counts, start, days).select(
        "product_type",
        "day",
        (level * seasonal_factor * weekday_factor).alias("forecast_orders"),
        "actual_orders",
    )


def forecast_category_orders(
    spark: SparkSession,
    data_dir: str,
    start: date = defaults.FORECAST_START,
    days: int = 28,
) -> DataFrame:
    """Forecast daily orders per category from trend and seasonality, alongside the actuals."""
    orders, products = read_tables(spark, data_dir, "f_order", "d_product")
    daily_counts = (
        join_product_prices(orders, products)
        .select("product_type", col("order_created_date").alias("seen_on"))
        .dropna()
        .groupBy("product_type", "seen_on")
        .count()
    )
    return forecast_daily(daily_counts, start, days)
