"""The mart's ten measures, computed per group of orders or per individual order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, try_divide, when

from orderloom.functions.money import AMOUNT, platform_fee
from orderloom.functions.orders import (
    DELIVERY,
    DONE,
    IN_PROGRESS,
    completion_days,
    has_status,
    order_month,
)
from orderloom.operators.medians import (
    build_histogram,
    aggregate_histogram,
    aggregate_with_median,
)

MEASURE_COLUMNS = (
    "sum_paid",
    "sum_got",
    "q_orders",
    "av_sum_per_order",
    "median_days_complete_order",
    "count_order_created",
    "count_order_in_progress",
    "count_order_delivery",
    "count_order_done",
    "count_order_not_done",
)

_MEDIAN_COLUMN = "median_days_complete_order"
_CATEGORY_COLUMN = "top_product_category"


def _order_measure_exprs() -> dict[str, Column]:
    """Return expressions for a priced order's contribution to each additive measure.

    An order with a null status counts as neither done nor not done.
    """
    conditions = {
        "q_orders": lit(True),
        "q_priced": col("product_price").isNotNull(),
        "count_order_in_progress": has_status(IN_PROGRESS),
        "count_order_delivery": has_status(DELIVERY),
        "count_order_done": has_status(DONE),
        "count_order_not_done": ~has_status(DONE),
    }
    count_exprs = {
        name: when(condition, 1).otherwise(0).cast("long")
        for name, condition in conditions.items()
    }
    return {"sum_paid": col("product_price"), **count_exprs}


def _sum_exprs() -> dict[str, Column]:
    return {name: F.sum(expr) for name, expr in _order_measure_exprs().items()}


def _with_derived_measures(totals: DataFrame) -> DataFrame:
    sum_paid = col("sum_paid").cast(AMOUNT)
    derived_exprs = {
        "sum_paid": sum_paid,
        "sum_got": platform_fee(sum_paid),
        "av_sum_per_order": try_divide(sum_paid.cast("double"), "q_priced"),
        # Every order counts as created in its period, regardless of its current status.
        "count_order_created": col("q_orders"),
    }
    return totals.withColumns(derived_exprs).drop("q_priced")


def aggregate_measures(
    priced_orders: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Aggregate the order measures by ``group_cols``."""
    aggregated = aggregate_with_median(
        priced_orders, group_cols, _sum_exprs(), completion_days(), _MEDIAN_COLUMN
    )
    return _with_derived_measures(aggregated)


def aggregate_monthly_measures(priced_orders: DataFrame) -> DataFrame:
    """Aggregate the measures by customer and ``month``, and add ``top_product_category``.

    The top category is the customer's most ordered product type across all months, with ties broken
    by smallest value. It is derived from the same histogram as the median, so orders are priced and
    shuffled only once. The histogram reduces even the highest-volume customer to one row per month,
    product type and number of completion days.
    """
    group_cols = ["customer_id", "month"]
    sum_exprs = _sum_exprs()
    orders_with_month = priced_orders.select("*", order_month())
    category_order_count = F.sum("q_orders").over(
        Window.partitionBy("customer_id", "product_type")
    )
    sort_key = when(
        isnotnull("product_type"), struct(-col("q_of_type"), "product_type")
    )
    histogram = (
        build_histogram(
            orders_with_month,
            [*group_cols, "product_type"],
            sum_exprs,
            completion_days(),
        )
        .withColumn("q_of_type", category_order_count)
        .withColumn(
            _CATEGORY_COLUMN,
            F.min(sort_key).over(Window.partitionBy("customer_id")).product_type,
        )
    )
    return _with_derived_measures(
        aggregate_histogram(
            histogram, group_cols, list(sum_exprs), _MEDIAN_COLUMN, [_CATEGORY_COLUMN]
        )
    )


def with_order_measures(priced_orders: DataFrame) -> DataFrame:
    """Add the measure columns at order grain, without a shuffle."""
    measure_exprs = {
        **_order_measure_exprs(),
        _MEDIAN_COLUMN: completion_days().cast("double"),
    }
    return _with_derived_measures(priced_orders.withColumns(measure_exprs))
