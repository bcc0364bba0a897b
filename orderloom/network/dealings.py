"""The bipartite graph of customer-craftsman interactions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from orderloom.storage import materialize


def build_interactions(orders: DataFrame) -> DataFrame:
    """Materialize one row per customer-craftsman pair, with its order count as ``orders``."""
    pair_cols = ["customer_id", "craftsman_id"]
    return materialize(
        orders.dropna(subset=pair_cols)
        .groupBy(pair_cols)
        .agg(count("*").alias("orders"))
    )


def count_customers_per_craftsman(interactions: DataFrame) -> DataFrame:
    """Return each craftsman's customer count as ``q_customers``."""
    return interactions.groupBy("craftsman_id").agg(count("*").alias("q_customers"))
