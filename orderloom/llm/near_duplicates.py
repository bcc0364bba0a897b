"""Near-duplicate detection by Jaccard similarity of shingle sets, using MinHash LSH.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Assign representatives to LSH buckets using bands of circulant MinHash signatures.
3. Compare each bucket member with a single pivot, using the full sets. This is linear in the
   bucket size and usually connects the whole bucket.
4. For buckets that still span several components, ``find_remaining_edges`` finds all other edges.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from math import ceil, log

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    explode,
    size,
    struct,
    when,
)

from orderloom.llm.documents import (
    DOC_KEY,
    select_with_key,
    with_struct_fields,
    join_doc_results,
)
from orderloom.llm.execution import map_values, materialize_and_clean_shuffle
from orderloom.llm.minhash import compute_band_keys, hash_shingles
from orderloom.llm.set_links import find_remaining_edges
from orderloom.llm.text import encode_utf8
from orderloom.operators.components import find_component_roots
from orderloom.operators.joins import join_null_safe, join_lookup

BAND_ROWS = 5


def compute_num_bands(threshold: float, miss_probability: float) -> int:
    """Return the number of LSH bands that meets ``miss_probability`` for a pair at the threshold."""
    return (
        1
        if threshold == 1
        else ceil(log(miss_probability) / log(1 - threshold**BAND_ROWS))
    )


def group_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept``, overwriting columns with those names.

    Shingles are n-grams of ``shingle_words`` words, ASCII-lowercased; a shorter text is a single
    shingle. Two documents match if the Jaccard similarity of their shingle sets is at least
    ``threshold``. ``component_id`` is the smallest ``doc_id`` in the connected component, and
    ``kept`` flags the document with that id. There are no false positives. A pair exactly at the
    threshold is missed with ``miss_probability``, and more similar pairs far less often.

    A text that is null or has no words matches nothing. Duplicate rows get the same result, while
    different texts with the same id are evaluated separately. A row with a null id matches nothing,
    has a null ``component_id`` and is kept.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    sketch_fn = partial(
        _compute_sketches,
        words=shingle_words,
        bands=compute_num_bands(threshold, miss_probability),
    )
    texts = select_with_key(docs, encode_utf8("text").alias("data"))
    schema = "n_shingles long, node binary, buckets array<long>"
    sketches = materialize_and_clean_shuffle(
        with_struct_fields(texts, map_values(sketch_fn, schema, col("data"))).drop(
            "data"
        )
    )
    nodes = materialize_and_clean_shuffle(
        sketches.dropna(subset=["doc_id", "node"])
        .groupBy("node")
        .agg(F.min(struct(*DOC_KEY, "n_shingles", "buckets")).alias("first"))
        .select("node", "first.*")
    )
    bucket_members = materialize_and_clean_shuffle(_get_bucket_members(nodes))

    def compute_shingles(rows: Iterator[tuple[bytes]]) -> Iterator[tuple[np.ndarray]]:
        return (
            (hash_shingles(data, shingle_words).view(np.int64),) for (data,) in rows
        )

    candidates = join_lookup(
        nodes, bucket_members.select("node").distinct(), ["node"]
    ).select(*DOC_KEY, "node")
    shingle_sets = materialize_and_clean_shuffle(
        join_null_safe(texts, candidates, DOC_KEY)
        .select(
            "node",
            map_values(compute_shingles, "set array<long>", col("data"))["set"].alias(
                "set"
            ),
        )
        .dropDuplicates(["node"])
    )
    components = _find_components(
        bucket_members, shingle_sets, Fraction(str(threshold))
    )

    labelled_nodes = _with_component(nodes.select("node", "doc_id"), components)
    min_doc_ids = labelled_nodes.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    labels = join_lookup(labelled_nodes, min_doc_ids, ["component"]).select(
        "node", "component_id"
    )
    distinct_rows = sketches.select(*DOC_KEY, "n_shingles", "node").distinct()
    doc_id = col("doc.doc_id")
    component_id = when(doc_id.isNotNull(), coalesce("found.component_id", doc_id))
    return join_doc_results(
        docs,
        join_lookup(distinct_rows, labels, ["node"], "left"),
        n_shingles=col("found.n_shingles"),
        component_id=component_id,
        kept=doc_id.eqNullSafe(component_id),
    )


def _compute_sketches(
    texts: Iterator[tuple[bytes]], words: int, bands: int
) -> Iterator[tuple]:
    """Yield each text's shingle count, shingle set digest (its node id) and LSH buckets."""
    for (data,) in texts:
        shingles = hash_shingles(data, words)
        if len(shingles):
            buckets = compute_band_keys(shingles, bands, BAND_ROWS)
            yield len(shingles), xxhash.xxh3_128_digest(shingles), buckets
        else:
            yield 0, None, None


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` of every multi-member ``bucket``, along with the bucket's ``pivot``.

    The pivot is the member with the largest total size of shared buckets across all bands. This
    tends to select the original document over its variants, and the same node in every band, which
    keeps the number of distinct pairs small.
    """
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = node_buckets.groupBy("bucket").count().where(col("count") > 1)
    members = materialize_and_clean_shuffle(
        join_lookup(node_buckets, bucket_sizes, ["bucket"])
        .groupBy("node")
        .agg(F.sum("count").alias("company"), collect_list("bucket").alias("buckets"))
        .select("node", "company", explode("buckets").alias("bucket"))
    )
    pivot = F.max(struct("company", "node"))["node"].alias("pivot")
    return join_lookup(
        members.drop("company"), members.groupBy("bucket").agg(pivot), ["bucket"]
    )


def _find_components(
    bucket_members: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the connected component ``root`` of each ``node`` that is not itself a root."""
    non_pivots = bucket_members.where(col("node") != col("pivot"))
    pairs = join_lookup(
        non_pivots.select("node", "pivot").distinct(), shingle_sets, ["node"]
    )
    intersection_size = size(array_intersect("set", "pivot_set")).cast("long")
    total_size = size("set").cast("long") + size("pivot_set")
    pivot_edges = join_lookup(
        pairs, shingle_sets.toDF("pivot", "pivot_set"), ["pivot"]
    ).where(
        intersection_size * (threshold.denominator + threshold.numerator)
        >= total_size * threshold.numerator
    )
    roots = find_component_roots(pivot_edges, "node", "pivot")

    labelled_members = _with_component(non_pivots, roots)
    is_split = F.min("component") != F.max("component")
    split_buckets = (
        labelled_members.groupBy("bucket").agg(is_split.alias("split")).where("split")
    )
    unresolved_nodes = (
        join_lookup(labelled_members, split_buckets, ["bucket"])
        .select("node", "component")
        .distinct()
    )
    remaining_edges = find_remaining_edges(
        materialize_and_clean_shuffle(
            join_lookup(shingle_sets, unresolved_nodes, ["node"])
        ),
        threshold,
    )
    merged_roots = find_component_roots(remaining_edges, "one", "other")
    relabelled_members = _with_component(roots.toDF("member", "node"), merged_roots)
    return merged_roots.union(relabelled_members.select("member", "component"))


def _with_component(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    joined = join_lookup(nodes, roots, ["node"], "left")
    return joined.withColumn("component", coalesce("root", "node")).drop("root")
