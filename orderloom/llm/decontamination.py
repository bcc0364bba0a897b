"""Detect benchmark contamination in training documents.

A benchmark item is far shorter than a document that contains it, so Jaccard similarity is not
informative. The metric is containment: the fraction of the item's shingles found in the document.
Candidates come from MinHash sketches of the items, partitioned by size. Each partition's sketch
length guarantees that any document reaching the threshold matches, so there are no false negatives.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    lit,
    log2,
    min_by,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from orderloom.llm.documents import DOC_KEY, select_with_key, join_doc_results
from orderloom.llm.execution import broadcast_if_small, materialize_and_clean_shuffle
from orderloom.llm.text import digest, ascii_lower, words
from orderloom.operators.joins import join_null_safe, join_lookup

_EXTRA_SKETCH_HASHES = 2
"""Sketch hashes beyond the allowed number of misses. They avoid verifying chance matches."""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    max_broadcast_hashes: int = 2_000_000,
) -> DataFrame:
    """Return the document key, ``item_id`` and ``containment`` of each document-item match.

    ``benchmark`` has ``item_id`` and ``text`` columns. Shingles are n-grams of ``shingle_words``
    words, with ASCII letters lowercased. A shorter text is a single shingle, so a shorter item only
    matches documents that consist entirely of it. Null texts and texts without words match nothing.
    Duplicate rows are reported once, and null ids are preserved.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    min_containment = lit(Decimal(str(threshold)))
    items = benchmark.select("item_id", digest("text").alias("item"), "text")
    item_shingles = materialize_and_clean_shuffle(
        _explode_shingles(items.select("item", "text").distinct(), shingle_words)
        .select("item", "shingle", "hash")
        .distinct()
    )
    sketches = materialize_and_clean_shuffle(
        _build_sketches(item_shingles, min_containment)
    )

    def match_shingles(texts: DataFrame, hashes: DataFrame) -> DataFrame:
        lookup_hashes = broadcast_if_small(
            hashes.select("hash").distinct(), max_broadcast_hashes
        )
        return _explode_shingles(texts, shingle_words).join(
            lookup_hashes, "hash", "left_semi"
        )

    texts = select_with_key(docs, "text")
    hits = (
        match_shingles(texts, sketches).select(*DOC_KEY, "windows", "hash").distinct()
    )
    candidates = materialize_and_clean_shuffle(
        join_lookup(hits, sketches, ["hash"])
        .where(col("windows") >= col("size") * min_containment)
        .groupBy(*DOC_KEY, "item", "size", "hits_needed")
        .count()
        .where(col("count") >= col("hits_needed"))
        .select(*DOC_KEY, "item", "size")
    )
    candidate_docs = join_null_safe(
        texts, candidates.select(*DOC_KEY).distinct(), DOC_KEY, "left_semi"
    )
    doc_shingles = (
        match_shingles(candidate_docs, item_shingles)
        .select(*DOC_KEY, "shingle")
        .distinct()
    )
    expected_shingles = join_lookup(candidates, item_shingles, ["item"])
    verified = (
        join_null_safe(
            expected_shingles, doc_shingles, [*DOC_KEY, "shingle"], "left_semi"
        )
        .groupBy(*DOC_KEY, "item", "size")
        .count()
        .where(col("count") >= col("size") * min_containment)
    )
    return materialize_and_clean_shuffle(
        join_lookup(
            verified, items.select("item", "item_id").distinct(), ["item"]
        ).select(*DOC_KEY, "item_id", (col("count") / col("size")).alias("containment"))
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """Add ``contaminated`` and ``n_items`` to every row, based on ``find_contamination``.

    ``item_id`` and ``containment`` describe the item with the highest containment, with ties broken
    by smallest id, and are null for a clean document. Input columns with these names are replaced.
    """
    sort_key = struct(-col("containment"), "item_id")
    matches_by_doc = (
        find_contamination(docs, benchmark, threshold, shingle_words)
        .groupBy(*DOC_KEY)
        .agg(
            count("*").alias("n_items"),
            min_by("item_id", sort_key).alias("item_id"),
            F.max("containment").alias("containment"),
        )
    )
    return join_doc_results(
        docs,
        matches_by_doc,
        contaminated=col("found.n_items").isNotNull(),
        n_items=coalesce("found.n_items", lit(0)),
        item_id=col("found.item_id"),
        containment=col("found.containment"),
    )


def _explode_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Explode ``text`` into one row per shingle, with the text's shingle count in ``windows``.

    ``hash`` is computed directly from the words, so ``shingle`` is only built for retained rows.
    """
    passthrough_cols = [name for name in texts.columns if name != "text"]
    num_windows = greatest(F.size("words") - shingle_words + 1, lit(1))
    starts = when(F.size("words") > 0, sequence(lit(0), num_windows - 1))
    tokens = [get("words", col("start") + offset) for offset in range(shingle_words)]
    return (
        texts.select(*passthrough_cols, words(ascii_lower("text")).alias("words"))
        .select("*", explode(starts).alias("start"))
        .select(
            *passthrough_cols,
            num_windows.alias("windows"),
            xxhash64(*tokens).alias("hash"),
            concat_ws(" ", *tokens).alias("shingle"),
        )
    )


def _build_sketches(item_shingles: DataFrame, min_containment: Column) -> DataFrame:
    """Return one row per sketch hash of each item, with the required matches in ``hits_needed``.

    Items are partitioned by size, rounded up to a power of two. A sketch takes the lowest-sorting
    hashes. Shingles shared by many items sort last; otherwise every document with a boilerplate
    question would become a candidate for all of those items.
    """

    def max_misses(size: Column) -> Column:
        return (size - ceil(size * min_containment)).cast("int")

    hash_frequencies = item_shingles.groupBy("hash").agg(count("*").alias("holders"))
    partition_size = F.pow(2, ceil(log2("size"))).cast("long")
    sorted_hashes = sort_array(collect_set(struct("holders", "hash")))["hash"]
    return (
        join_lookup(item_shingles, hash_frequencies, ["hash"])
        .groupBy("item")
        .agg(count("*").alias("size"), sorted_hashes.alias("hashes"))
        .withColumn(
            "hashes",
            F.slice("hashes", 1, max_misses(partition_size) + _EXTRA_SKETCH_HASHES),
        )
        .withColumn("hits_needed", F.size("hashes") - max_misses(col("size")))
        .select("item", "size", "hits_needed", explode("hashes").alias("hash"))
    )
