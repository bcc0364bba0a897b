"""Predict order completion time in days.

Durations are modelled as a product of factors for category, season, craftsman and product. Each
factor is fitted to the residuals of the previous ones and shrunk towards 1 where it has few
training orders. The model is stored as one table per factor, so it scales with the catalogue.
"""

from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expm1,
    greatest,
    lit,
    log1p,
    month,
    when,
    zeroifnull,
)

from orderloom import defaults
from orderloom.functions.orders import completion_days
from orderloom.functions.text import normalize_text
from orderloom.operators.joins import join_lookup
from orderloom.sources import read_tables
from orderloom.storage import materialize

# Factors in fitting order, each with its smoothing weight: the order count at which its effect is
# shrunk by half.
FACTORS = {"category": 1, "season": 50, "craftsman_id": 3, "product_id": 5}


@dataclass(frozen=True)
class DurationModel:
    """An additive model of log(1 + days): a global mean plus one table of effects per factor."""

    base: float
    effects: dict[str, DataFrame]

    @classmethod
    def fit(cls, train_df: DataFrame) -> Self:
        """Fit the model to rows that have the factor columns and ``actual_days``."""
        group_stats = materialize(
            train_df.groupBy(*FACTORS).agg(
                count("*").alias("orders"),
                F.sum(log1p("actual_days")).alias("log_days"),
            )
        )
        global_mean = group_stats.agg(F.sum("log_days") / F.sum("orders")).first()[0]
        model = cls(global_mean or 0.0, {})
        residual_sum = F.sum(col("log_days") - col("orders") * col("expected"))
        for factor, smoothing in FACTORS.items():
            effect = (residual_sum / (F.sum("orders") + smoothing)).alias("effect")
            factor_effects = materialize(
                model._with_expected(group_stats).groupBy(factor).agg(effect)
            )
            model = cls(model.base, {**model.effects, factor: factor_effects})
        return model

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_days``. Unseen and null factor values have no effect."""
        predicted_days = greatest(expm1("expected"), lit(0.0))
        return (
            self._with_expected(df)
            .withColumn("predicted_days", predicted_days)
            .drop("expected")
        )

    def _with_expected(self, df: DataFrame) -> DataFrame:
        df = df.withColumn("expected", lit(self.base))
        for factor, factor_effects in self.effects.items():
            df = (
                join_lookup(df, factor_effects, [factor], "left")
                .withColumn("expected", col("expected") + zeroifnull("effect"))
                .drop("effect")
            )
        return df


def predict_completion_days(
    spark: SparkSession, data_dir: str, cutoff: date = defaults.TRAINING_CUTOFF
) -> DataFrame:
    """Train on orders completed before ``cutoff``; predict for orders created on or after it."""
    orders, products = read_tables(spark, data_dir, "f_order", "d_product")
    categories = products.select(
        "product_id", normalize_text("product_type").alias("category")
    )
    features = join_lookup(orders, categories, ["product_id"], "left").withColumns(
        {
            "season": month("order_created_date"),
            "actual_days": when(completion_days() >= 0, completion_days()),
        }
    )
    train_df = features.where(col("order_completion_date") < cutoff).dropna(
        subset="actual_days"
    )
    scoring_df = features.where(col("order_created_date") >= cutoff)
    predictions = DurationModel.fit(train_df).predict(scoring_df)
    return predictions.select("order_id", "predicted_days", "actual_days")
