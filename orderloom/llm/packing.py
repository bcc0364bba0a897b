"""Best-fit packing of documents into training sequences, with related documents kept separate."""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence
from functools import partial
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from orderloom.llm.execution import map_groups, materialize_and_clean_shuffle
from orderloom.llm.text import null_to_empty
from orderloom.llm.tokens import count_tokens, tokenize

_PLACEMENT_SCHEMA = (
    "doc_id long, piece long, n_tokens long, source string, cluster long,"
    " sequence_id long, sequence_offset long"
)
_SEQUENCES_PER_SHARD = 2**32


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    cluster: str | None = None,
    vocabulary: str | None = None,
) -> DataFrame:
    """Tokenize documents that have a ``source`` column and pack them with ``pack_sequences``.

    ``cluster`` names an integer column shared by duplicates, such as the ``component_id`` from
    near-duplicate detection. By default, identical texts form a cluster. A null or empty text
    produces only the end-of-text token and belongs to no cluster. Other columns are ignored.
    """
    return pack_sequences(
        count_tokens(_select_with_cluster(docs, cluster), vocabulary), capacity
    )


def training_sequences(
    docs: DataFrame,
    capacity: int = 2048,
    cluster: str | None = None,
    vocabulary: str | None = None,
) -> DataFrame:
    """Pack documents using the same rules as ``pack_documents`` and return the token sequences.

    Each row has a ``sequence_id`` and its unpadded ``tokens``. ``doc_ids`` and ``offsets`` give the
    document and start offset of each piece, as needed to build an attention mask. Every input token
    appears in exactly one sequence, even if ids are duplicated or null.
    """
    # Materialize so that the generated ids stay stable across task retries.
    tokenized = materialize_and_clean_shuffle(
        tokenize(_select_with_cluster(docs, cluster), vocabulary).select(
            monotonically_increasing_id().alias("doc_id"),
            col("doc_id").alias("given_id"),
            "source",
            "cluster",
            "tokens",
            size("tokens").alias("n_tokens"),
        )
    )
    starts = sequence(lit(1), size("tokens"), lit(capacity))
    token_slices = transform(starts, lambda start: F.slice("tokens", start, capacity))
    pieces = tokenized.select(
        "doc_id", "given_id", posexplode(token_slices).alias("piece", "tokens")
    )
    sorted_pieces = sort_array(
        collect_list(struct("sequence_offset", "given_id", "tokens"))
    )
    return (
        pack_sequences(tokenized, capacity)
        .join(pieces, ["doc_id", "piece"])
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("content"))
        .select(
            "sequence_id",
            flatten("content.tokens").alias("tokens"),
            col("content.given_id").alias("doc_ids"),
            col("content.sequence_offset").alias("offsets"),
        )
    )


def pack_sequences(
    token_counts: DataFrame, capacity: int = 2048, shard_pieces: int = 10_000
) -> DataFrame:
    """Assign rows of ``doc_id``, ``n_tokens``, ``source`` and ``cluster`` to sequences.

    A document is split only if it exceeds ``capacity``: ``piece`` k starts at token k * capacity.
    The result has one row per piece, with its ``n_tokens``, ``sequence_id`` and starting
    ``sequence_offset``. Sequence ids are not consecutive.

    No sequence contains two pieces from the same source or cluster; nulls never conflict. A source
    with n pieces therefore needs n sequences, so pass a null source for corpora with very few
    sources. A document without tokens gets one empty piece, and duplicate rows are each packed.

    Pieces are hash-partitioned into shards of about ``shard_pieces``, so every shard gets the same
    distribution of lengths and sources regardless of skew. Each shard is packed in descending order
    of piece length, with ties broken by id.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    documents = materialize_and_clean_shuffle(
        token_counts.select(
            col("doc_id").cast("long"),
            greatest(col("n_tokens").cast("long"), lit(0)).alias("length"),
            col("source").cast("string"),
            col("cluster").cast("long"),
            spark_partition_id().alias("split"),
        )
    )
    num_pieces = greatest(F.ceil(col("length") / capacity), lit(1))
    num_shards = ceil((documents.agg(F.sum(num_pieces)).first()[0] or 1) / shard_pieces)
    # Salt duplicate ids with a per-partition row number so that they also spread across shards.
    salt = row_number().over(
        Window.partitionBy("split", "doc_id").orderBy("length", "source", "cluster")
    )
    sharded_pieces = (
        documents.withColumn("repeat", salt)
        .withColumn("piece", explode(sequence(lit(0), num_pieces - 1)))
        .withColumn(
            "shard", pmod(xxhash64("doc_id", "repeat", "piece"), lit(num_shards))
        )
        .select(
            "shard",
            "doc_id",
            "piece",
            least(col("length") - col("piece") * capacity, lit(capacity)).alias(
                "n_tokens"
            ),
            "source",
            "cluster",
            (col("shard") * _SEQUENCES_PER_SHARD).alias("first_sequence"),
        )
    )
    return map_groups(
        sharded_pieces,
        ["shard"],
        partial(_pack_shard, capacity=capacity),
        _PLACEMENT_SCHEMA,
    )


def best_fit_pack(
    lengths: Sequence[int], conflicts: Sequence[int], capacity: int
) -> Iterator[tuple[int, int]]:
    """Yield a bin id and offset for each item, choosing the best-fitting bin without a conflict.

    ``conflicts`` are bitmaps, and a bin's bitmap is the union of its items' bitmaps. Bins are
    indexed by free space and then by bitmap, so one check rules out all bins with the same bitmap.
    """
    free_sizes: list[int] = []
    bins: dict[int, dict[int, list[int]]] = {}
    num_bins = 0

    def pop_best_fit(length: int, bitmap: int) -> tuple[int, int, int] | None:
        for index in range(bisect_left(free_sizes, length), len(free_sizes)):
            free_size = free_sizes[index]
            for bin_bitmap, bin_ids in bins[free_size].items():
                if not bin_bitmap & bitmap:
                    bin_id = bin_ids.pop()
                    if not bin_ids:
                        del bins[free_size][bin_bitmap]
                    if not bins[free_size]:
                        del bins[free_size], free_sizes[index]
                    return bin_id, free_size, bin_bitmap
        return None

    for length, bitmap in zip(lengths, conflicts, strict=True):
        bin_id, free_size, bin_bitmap = pop_best_fit(length, bitmap) or (
            num_bins,
            capacity,
            0,
        )
        num_bins = max(num_bins, bin_id + 1)
        yield bin_id, capacity - free_size
        if remaining := free_size - length:
            if remaining not in bins:
                insort(free_sizes, remaining)
            bins.setdefault(remaining, {}).setdefault(bin_bitmap | bitmap, []).append(
                bin_id
            )


def _select_with_cluster(docs: DataFrame, cluster: str | None) -> DataFrame:
    text_hash = when(null_to_empty("text") != "", xxhash64("text"))
    cluster_id = col(cluster) if cluster else text_hash
    return docs.select("doc_id", "source", cluster_id.alias("cluster"), "text")


def _pack_shard(pieces: Iterator[tuple], capacity: int) -> Iterator[tuple]:
    def sort_key(row: tuple) -> tuple:
        doc_id, piece, n_tokens, source, cluster, _ = row
        return -n_tokens, doc_id or 0, piece, source or "", cluster or 0

    sorted_pieces = sorted(pieces, key=sort_key)
    _, _, lengths, sources, clusters, _ = zip(*sorted_pieces, strict=True)
    source_bits = _assign_conflict_bits(sources, first=0)
    cluster_bits = _assign_conflict_bits(clusters, first=len(source_bits))
    conflicts = [
        source_bits.get(source, 0) | cluster_bits.get(cluster, 0)
        for source, cluster in zip(sources, clusters, strict=True)
    ]
    placements = best_fit_pack(lengths, conflicts, capacity)
    for (*piece, first_sequence), (bin_id, offset) in zip(
        sorted_pieces, placements, strict=True
    ):
        yield *piece, first_sequence + bin_id, offset


def _assign_conflict_bits(
    labels: Sequence[Hashable], first: int
) -> dict[Hashable, int]:
    """Assign a distinct bit to each duplicated non-null label, since only those can conflict."""
    duplicate_labels = [
        label
        for label, count in Counter(labels).items()
        if count > 1 and label is not None
    ]
    return {
        label: 1 << bit_index for bit_index, label in enumerate(duplicate_labels, first)
    }
