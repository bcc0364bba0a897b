"""Helpers for materializing intermediate results, broadcasting and running NumPy code in tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.storage import materialize

RowFunction = Callable[[Iterator[tuple]], Iterable[tuple]]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_INPUT_BATCH_ROWS = 256
_OUTPUT_BATCH_ROWS = 8192
_OUTPUT_BATCH_BYTES = 4 * 2**20


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and delete its upstream shuffle files.

    These often hold a copy of the corpus and would otherwise stay on disk until garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast join if ``df`` has at most ``max_rows`` rows, otherwise a sort-merge join.

    Triggers a count and assumes fixed-width rows.
    """
    return broadcast(df) if df.count() <= max_rows else df.hint("merge")


def map_values(function: RowFunction, schema: str, *columns: Column) -> Column:
    """Stream the values of ``columns`` through ``function``, which yields one struct per row."""
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    @arrow_udf(return_type)
    def map_arrays(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rows = _as_rows(map(pa.RecordBatch.from_struct_array, arrays))
        return (
            batch.to_struct_array()
            for batch in _to_record_batches(function(rows), arrow_schema)
        )

    # Spark would evaluate a deterministic UDF a second time for a filter on its result.
    return map_arrays.asNondeterministic()(struct(*columns))


def map_partitions(df: DataFrame, function: RowFunction, schema: str) -> DataFrame:
    """Stream each partition through ``function``, with bounded input and output Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: _to_record_batches(function(_as_rows(batches)), arrow_schema),
        schema,
    )


def map_groups(
    df: DataFrame,
    key_cols: Sequence[str],
    function: RowFunction,
    schema: str,
    order: Sequence[Column | str] = (),
) -> DataFrame:
    """Stream each group's rows through ``function``, sorted by ``order``, without ``key_cols``."""
    num_keys = len(key_cols)

    def apply_per_group(sorted_rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, group in groupby(sorted_rows, lambda row: row[:num_keys]):
            yield from function(row[num_keys:] for row in group)

    reordered = df.select(
        *key_cols, *(name for name in df.columns if name not in key_cols)
    )
    partitioned = reordered.repartition(*key_cols).sortWithinPartitions(
        *key_cols, *order
    )
    return map_partitions(partitioned, apply_per_group, schema)


def batch_texts(
    texts: Iterable[bytes], batch_bytes: int, max_texts: int = _OUTPUT_BATCH_ROWS
) -> Iterator[list[bytes]]:
    """Batch texts for vectorized processing, flushing at ``batch_bytes`` or ``max_texts``."""
    batch, size = [], 0
    for text in texts:
        batch.append(text)
        size += len(text)
        if size >= batch_bytes or len(batch) >= max_texts:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _as_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, _INPUT_BATCH_ROWS):
            columns = batch.slice(start, _INPUT_BATCH_ROWS).columns
            yield from zip(*(column.to_pylist() for column in columns), strict=True)


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    item_bytes = {
        col_idx: 1 if pa.types.is_binary(data_type) else 8
        for col_idx, data_type in enumerate(schema.types)
        if pa.types.is_binary(data_type) or pa.types.is_list(data_type)
    }
    pending, size = [], 0
    for row in rows:
        pending.append(row)
        for col_idx, width in item_bytes.items():
            size += 0 if row[col_idx] is None else width * len(row[col_idx])
        if len(pending) >= _OUTPUT_BATCH_ROWS or size >= _OUTPUT_BATCH_BYTES:
            yield pa.record_batch(list(zip(*pending, strict=True)), schema=schema)
            pending, size = [], 0
    if pending:
        yield pa.record_batch(list(zip(*pending, strict=True)), schema=schema)
