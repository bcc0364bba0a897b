"""Probability that a customer orders again within a quarter.

A logistic regression is trained on the previous quarter, with features as of its start and repeat
orders during it as labels. It then scores the features as of the start of the target quarter.
"""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    lit,
    log1p,
    when,
)

from orderloom import defaults
from orderloom.operators.sets import union_with_tag
from orderloom.sources import read_table
from orderloom.storage import materialize

MONTHS_PER_QUARTER = 3
LOOKBACK_DAYS = (30, 90, 180, 365)
REGULARIZATION = 0.001


def _feature_exprs(age_days: Column) -> dict[str, Column]:
    """Return per-customer feature aggregations. ``age_days`` must be null for future orders."""
    order_count = count(age_days)
    recency = F.min(age_days)
    tenure = F.max(age_days)
    avg_gap_days = (tenure - recency + 30) / order_count
    return {
        "orders": log1p(order_count),
        "recency": log1p(recency),
        "tenure": log1p(tenure),
        "silent_share": recency / tenure,
        "gaps_missed": log1p(recency / avg_gap_days),
        **{
            f"orders_{days}": log1p(count_if(age_days <= days))
            for days in LOOKBACK_DAYS
        },
    }


def build_customer_features(orders: DataFrame, start: Column) -> DataFrame:
    """Build customer features from orders before ``start`` and labels from the quarter it opens."""
    order_date = col("order_created_date")
    features = _feature_exprs(when(order_date < start, datediff(start, order_date)))
    return (
        orders.dropna(subset="customer_id")
        .where(order_date < add_months(start, MONTHS_PER_QUARTER))
        .groupBy("customer_id")
        .agg(
            bool_or(order_date >= start).alias("ordered_again"),
            *(expr.alias(name) for name, expr in features.items()),
        )
        .dropna(subset="recency")
    )


def predict_repeat_probability(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Fit a model on ``train_df`` and add the predicted ``probability`` to ``scoring_df``."""
    customer_count, repeat_count = train_df.agg(
        count("*"), count_if("ordered_again")
    ).first()
    if repeat_count in (0, customer_count):
        return scoring_df.withColumn(
            "probability", lit((repeat_count + 1) / (customer_count + 2))
        )
    feature_cols = train_df.drop("customer_id", "ordered_again").columns
    regression = GeneralizedLinearRegression(
        family="binomial",
        regParam=REGULARIZATION,
        tol=1e-3,
        predictionCol="probability",
    )
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    pipeline = Pipeline(stages=[assembler, regression])
    model = pipeline.fit(
        train_df.withColumn("label", col("ordered_again").cast("double"))
    )
    return model.transform(scoring_df)


def predict_repeat_purchase(
    spark: SparkSession, data_dir: str, quarter_start: date = defaults.QUARTER_START
) -> DataFrame:
    """Predict repeat purchases in a quarter from earlier orders only, alongside the actuals."""
    orders = read_table(spark, data_dir, "f_order")
    start = lit(quarter_start)
    start_dates = {"past": add_months(start, -MONTHS_PER_QUARTER), "coming": start}
    features_by_quarter = {
        name: build_customer_features(orders, day) for name, day in start_dates.items()
    }
    features = materialize(union_with_tag(features_by_quarter, "quarter"))
    train_df, scoring_df = (
        features.where(col("quarter") == name).drop("quarter") for name in start_dates
    )
    return predict_repeat_probability(train_df, scoring_df).select(
        "customer_id", "probability", "ordered_again"
    )
