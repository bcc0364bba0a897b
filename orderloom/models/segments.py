"""Customer segmentation by k-means clustering of RFM metrics."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
    when,
)

from orderloom import defaults
from orderloom.reports.buyers import TABLES, buying_profiles
from orderloom.sources import read_tables
from orderloom.storage import materialize

SEED = 1


def segment(rfm_metrics: DataFrame, segments: int) -> DataFrame:
    """Cluster customers by their RFM metrics and add the cluster number as ``segment``.

    Order count and spend are log-transformed so that a few wholesale buyers do not dominate the
    scale, and all three features are standardized.
    """
    features = [
        col("recency_days").cast("double"),
        log("q_orders"),
        log1p(greatest(col("spend").cast("double"), lit(0.0))),
    ]
    stat_exprs = [
        struct(avg(feature), when(F.min(feature) < F.max(feature), stddev_pop(feature)))
        for feature in features
    ]
    stats = rfm_metrics.agg(*stat_exprs).first()
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, stats, strict=True)
        if stddev
    ]
    if not scaled_features:
        return rfm_metrics.withColumn("segment", lit(0))
    features_df = rfm_metrics.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    kmeans = KMeans(
        k=segments, seed=SEED, maxIter=50, tol=0.005, predictionCol="segment"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    report_date: date = defaults.REPORT_DATE,
    segments: int = 5,
) -> DataFrame:
    """Cluster customers into segments with similar recency, frequency and spend."""
    rfm_metrics = buying_profiles(*read_tables(spark, data_dir, *TABLES), report_date)
    return segment(materialize(rfm_metrics), segments)
