"""Exact substring deduplication: remove passages that repeat in a corpus (Lee et al., 2022).

A byte window is repeated if two suffixes of the corpus share a prefix of that length, so suffixes
only need to be sorted to that depth. Shuffling every suffix would move hundreds of times the corpus
size. Instead, suffixes are bucketed by their window's anchor, which is shared by all identical
windows and by adjacent ones. A run of adjacent windows is shuffled as a single piece of text.
Buckets that cannot contain a repeat are pruned before the shuffle, and identical pieces are
deduplicated and shuffled once with a count.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from math import ceil

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_repeat,
    arrays_zip,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    least,
    length,
    lit,
    make_valid_utf8,
    pmod,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from orderloom.llm.documents import (
    DOC_KEY,
    select_with_key,
    with_struct_fields,
    join_doc_results,
)
from orderloom.llm.execution import (
    map_groups,
    map_partitions,
    map_values,
    materialize_and_clean_shuffle,
)
from orderloom.llm.suffix_sort import (
    find_repeated_suffixes,
    find_run_boundaries,
    compute_window_anchors,
)
from orderloom.llm.text import encode_utf8
from orderloom.operators.joins import join_null_safe, join_lookup

_WINDOW_BATCH_SIZE = 2**14
_RUN_SCHEMA = "start int, windows int, anchor long, digest binary, periodic boolean"
_RANGES_TYPE = "array<struct<start: int, end: int>>"
_RESULT_SCHEMA = (
    f"n_bytes long, n_removed long, removed_spans {_RANGES_TYPE}, kept_bytes binary"
)


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 400, suffixes_per_sort: int = 250_000
) -> DataFrame:
    """Remove every byte covered by a window of ``min_bytes`` that also occurs at another position.

    All occurrences are removed, including the first. Matching windows may overlap or be in the same
    document, but a window never spans two documents. Every row is returned with ``n_bytes``,
    ``n_removed``, the maximal ``removed_spans`` and the remaining ``kept_bytes``, overwriting
    columns with those names. ``text`` is decoded from the remaining bytes, with U+FFFD replacing
    partially removed characters.

    A null text is treated as empty and stays null. Duplicate rows count as repeats of their text,
    and ids may be null.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = select_with_key(docs, encode_utf8("text").alias("data"))
    ranges = _repeated_windows(
        texts, DOC_KEY, min_bytes, min_bytes * 2 // 3, suffixes_per_sort
    )
    docs_with_ranges = join_doc_results(
        docs, materialize_and_clean_shuffle(ranges), removed_spans=col("found.ranges")
    )
    remove_fn = partial(_cut, window=min_bytes)
    removal_result = map_values(
        remove_fn, _RESULT_SCHEMA, encode_utf8("text"), col("removed_spans")
    )
    remaining_text = make_valid_utf8(col("kept_bytes").cast("string"))
    return with_struct_fields(docs_with_ranges, removal_result).withColumn(
        "text", when(col("text").isNotNull(), remaining_text)
    )


def _repeated_windows(
    texts: DataFrame, key: Sequence[str], window: int, slack: int, per_sort: int
) -> DataFrame:
    """Return the start offset ``ranges`` of repeated windows in ``data``, per ``key`` that has any.

    Anchors are ``slack`` bytes shorter than the window. A very common phrase produces a skewed
    anchor with too many distinct pieces for one sort. Those pieces are treated as texts and
    recursively repartitioned by longer anchors. In the worst case the anchor is the whole window,
    and each bucket holds a single piece.
    """
    eligible_texts = texts.select(*key, "data").where(length("data") >= window)
    split_fn = partial(_split_anchor_runs, window=window, anchor_bytes=window - slack)
    key_schema = texts.select(*key).schema.toNullable().toDDL()
    runs = materialize_and_clean_shuffle(
        map_partitions(eligible_texts, split_fn, f"{key_schema}, {_RUN_SCHEMA}")
    )
    may_repeat = (count("*") > 1) | bool_or("periodic")
    candidate_anchors = (
        runs.groupBy("anchor").agg(may_repeat.alias("shared")).where("shared")
    )
    runs = materialize_and_clean_shuffle(
        join_lookup(runs, candidate_anchors, ["anchor"], "left_semi")
    )
    pieces = materialize_and_clean_shuffle(
        _deduplicate_pieces(runs, eligible_texts, key, window)
    )

    anchor_loads = pieces.groupBy("anchor").agg(F.sum("windows").alias("load"))
    is_skewed = (col("load") > per_sort) & lit(slack > 0)
    num_suffixes, has_skew = anchor_loads.agg(F.sum("load"), bool_or(is_skewed)).first()
    skewed_anchors = (
        materialize_and_clean_shuffle(anchor_loads.where(is_skewed))
        if has_skew
        else anchor_loads.limit(0)
    )
    sortable_pieces = join_lookup(pieces, skewed_anchors, ["anchor"], "left_anti")
    sort_group = pmod(xxhash64("anchor"), lit(ceil((num_suffixes or 1) / per_sort)))
    piece_ranges = map_groups(
        sortable_pieces.select(
            sort_group.alias("sort"), "anchor", "piece", "copies", "data"
        ),
        ["sort"],
        partial(_find_repeated_ranges, window=window),
        f"piece binary, ranges {_RANGES_TYPE}",
    )
    if has_skew:
        # Two copies of a piece are enough to detect that it repeats.
        copies = array_repeat("data", least("copies", lit(2)).cast("int"))
        skewed_pieces = join_lookup(pieces, skewed_anchors, ["anchor"]).select(
            "piece", explode(copies).alias("data")
        )
        piece_ranges = piece_ranges.unionByName(
            _repeated_windows(skewed_pieces, ["piece"], window, slack // 8, per_sort)
        )
    occurrences = runs.select(
        struct(*key).alias("origin"), col("start").alias("offset"), "digest"
    )
    occurrence_ranges = join_lookup(
        occurrences, piece_ranges.withColumnRenamed("piece", "digest"), ["digest"]
    )
    starts, ends = (
        collect_set(col("offset") + col(bound)) for bound in ("start", "end")
    )
    # Ranges never overlap, so adjacent ones can be merged by dropping their shared endpoints.
    merged_ranges = arrays_zip(
        sort_array(array_except(starts, ends)), sort_array(array_except(ends, starts))
    )
    return (
        occurrence_ranges.select("origin.*", "offset", inline("ranges"))
        .groupBy(*key)
        .agg(merged_ranges.cast(_RANGES_TYPE).alias("ranges"))
    )


def _deduplicate_pieces(
    runs: DataFrame, texts: DataFrame, key: Sequence[str], window: int
) -> DataFrame:
    """Count the copies of each distinct piece and extract its bytes from one occurrence."""
    pieces_by_text = (
        runs.groupBy("digest", "anchor", "windows")
        .agg(count("*").alias("copies"), F.min(struct(*key, "start")).alias("first"))
        .groupBy(*(col("first")[name].alias(name) for name in key))
        .agg(
            collect_list(struct("digest", "anchor", "windows", "copies", "first.start"))
        )
        .toDF(*key, "pieces")
    )
    piece_bytes = substring("data", col("start") + 1, col("windows") + window - 1)
    return (
        join_null_safe(texts, pieces_by_text, key)
        .select("data", inline("pieces"))
        .select(
            col("digest").alias("piece"),
            "anchor",
            "windows",
            "copies",
            piece_bytes.alias("data"),
        )
    )


def _split_anchor_runs(
    texts: Iterator[tuple], window: int, anchor_bytes: int
) -> Iterator[tuple]:
    """Split each text's windows into runs that share an anchor.

    A single occurrence of an anchor covers at most ``window - anchor_bytes + 1`` windows, so only
    periodic text produces longer runs. Those are split at that length, which reduces them to a few
    distinct pieces. A run can contain an internal repeat only if the bytes common to all its
    windows occur in it twice.
    """
    max_run_length = window - anchor_bytes + 1
    for *key, data in texts:
        for offset in range(0, len(data) - window + 1, _WINDOW_BATCH_SIZE):
            chunk = data[offset : offset + _WINDOW_BATCH_SIZE + window - 1]
            anchors = compute_window_anchors(chunk, window, anchor_bytes)
            run_starts, run_ends = find_run_boundaries(anchors)
            for run_start, run_end, anchor in np.column_stack(
                [run_starts, run_ends, anchors[run_starts]]
            ).tolist():
                for start in range(run_start, run_end, max_run_length):
                    end = min(start + max_run_length, run_end)
                    piece = chunk[start : end + window - 1]
                    overlap = chunk[end - 1 : start + window]
                    is_periodic = piece.find(overlap, piece.find(overlap) + 1) >= 0
                    digest = xxhash.xxh3_128_digest(piece)
                    yield *key, offset + start, end - start, anchor, digest, is_periodic


def _find_repeated_ranges(
    pieces: Iterator[tuple], window: int
) -> Iterable[tuple[bytes, list]]:
    anchors, digests, copies, contents = zip(*sorted(pieces), strict=True)
    window_counts = np.array([len(content) for content in contents]) - window + 1
    piece_indices = np.repeat(np.arange(len(window_counts)), window_counts)
    starts = np.arange(len(piece_indices)) + piece_indices * (window - 1)
    is_repeated = find_repeated_suffixes(
        b"".join(contents),
        starts,
        np.array(copies)[piece_indices],
        np.array(anchors)[piece_indices],
        window,
    )
    suffix_offsets = window_counts.cumsum() - window_counts
    ranges = defaultdict(list)
    for start, end in zip(
        *find_run_boundaries(2 * piece_indices + is_repeated), strict=True
    ):
        if is_repeated[start]:
            offset = suffix_offsets[piece_indices[start]]
            ranges[digests[piece_indices[start]]].append(
                (int(start - offset), int(end - offset))
            )
    return ranges.items()


def _cut(texts: Iterator[tuple], window: int) -> Iterator[tuple]:
    for data, ranges in texts:
        removed_spans, kept_chunks, position = [], [], 0
        for start_range in ranges or ():
            if not removed_spans or start_range["start"] > position:
                kept_chunks.append(data[position : start_range["start"]])
                removed_spans.append({"start": start_range["start"]})
            position = removed_spans[-1]["end"] = start_range["end"] + window - 1
        kept_bytes = b"".join([*kept_chunks, data[position:]])
        yield len(data), len(data) - len(kept_bytes), removed_spans, kept_bytes
