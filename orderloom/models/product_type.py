"""Naive Bayes classification of products into categories by name and description.

The model is a table derived from word and category counts and is applied with a join, so the
vocabulary needs no size limit and never has to fit on one machine.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    concat_ws,
    explode,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    sha2,
    unhex,
    when,
)

from orderloom.functions.text import normalize_text
from orderloom.operators.joins import join_lookup
from orderloom.operators.ranking import mode_per_group
from orderloom.sources import read_tables
from orderloom.storage import materialize
from orderloom.warehouse.star import PRODUCT

SMOOTHING = 1.0
"""Additive smoothing pseudocount per word, split across categories in proportion to their size."""

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Added to every text to carry the class prior, so even a text with only unseen words gets a score.
_BIAS_TOKEN = ""


def _explode_words() -> Column:
    """Explode the name and description into one row per distinct word, plus the bias token."""
    tokens = regexp_extract_all(
        lower(concat_ws(" ", *PRODUCT.key)), lit(_WORD_PATTERN), 0
    )
    return explode(array_union(tokens, lit([_BIAS_TOKEN]))).alias("word")


def fit_word_log_odds(products: DataFrame) -> DataFrame:
    """Return the log-odds weight (``evidence``) for each ``word`` and ``predicted_type``.

    Types that differ only in case or surrounding spaces are merged under the most frequent
    spelling. A word that never occurs in a category has weight 0, so its row is omitted.
    """
    labeled = products.dropna(subset="product_type").withColumn(
        "category", normalize_text("product_type")
    )
    spelling_counts = materialize(labeled.groupBy("category", "product_type").count())
    category_sizes = spelling_counts.groupBy("category").agg(
        F.sum("count").alias("size")
    )
    categories = mode_per_group(
        spelling_counts, ["category"], "product_type", "count"
    ).join(category_sizes, "category")
    word_counts = (
        labeled.select("category", _explode_words()).groupBy("category", "word").count()
    )

    prior = col("size") / spelling_counts.agg(F.sum("count")).scalar()
    log_odds = when(col("word") == _BIAS_TOKEN, log(prior)).otherwise(
        log1p(col("count") / (SMOOTHING * prior))
    )
    return join_lookup(word_counts, categories, ["category"]).select(
        "word", col("product_type").alias("predicted_type"), log_odds.alias("evidence")
    )


def classify(products: DataFrame, word_log_odds: DataFrame) -> DataFrame:
    """Add ``predicted_type``, the category with the highest total log-odds for the product."""
    # Use a hash as the join key to avoid shuffling the full text once per word.
    text_hash = unhex(sha2(concat_ws(" ", *PRODUCT.key), 256))
    products = products.withColumn("text", text_hash)
    words = materialize(products.select("text", _explode_words()).distinct())
    # Decimal sums are order-independent, so near ties resolve deterministically.
    scores = (
        join_lookup(words, word_log_odds, ["word"])
        .groupBy("text", "predicted_type")
        .agg(F.sum(col("evidence").cast("decimal(8,5)")).alias("score"))
    )
    predictions = mode_per_group(scores, ["text"], "predicted_type", "score")
    return join_lookup(products, predictions, ["text"], "left").drop("text")


def predict_product_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a warehouse category for each external product, alongside its source category."""
    products, feed = read_tables(spark, data_dir, "d_product", "ext_products_orders")
    external_products = (
        feed.dropna(subset=PRODUCT.id)
        .groupBy(PRODUCT.id, *PRODUCT.key)
        .agg(F.min("product_type").alias("source_type"))
    )
    classified = classify(external_products, materialize(fit_word_log_odds(products)))
    return classified.select(PRODUCT.id, *PRODUCT.key, "predicted_type", "source_type")
