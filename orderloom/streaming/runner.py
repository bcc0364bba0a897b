"""Helpers for reading tables as streams and writing streams to stored tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from orderloom.operators.sets import union_with_tag
from orderloom.session import SETTINGS, STATE_STORE_SETTING
from orderloom.sources.readers import require_declared_columns
from orderloom.sources.schemas import SCHEMAS
from orderloom.storage import Store, Table

FEED_COLUMN = "feed"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a file stream.

    A micro-batch reads at most ``files_per_batch`` new files per table. Without a ``poll_interval``
    (such as ``"1 minute"``), the query processes all available files and then stops.
    """

    files_per_batch: int = 1_000
    poll_interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


def stream_table(
    spark: SparkSession, data_dir: str, name: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Stream the Parquet file or directory ``<name>.parquet`` with its declared schema."""
    if Store(spark, data_dir).table(name).exists():
        raise ValueError(
            f"{name} in {data_dir} is a stored table, whose files are replaced and not added to;"
            f" a stream needs a folder {name}.parquet in which new files arrive"
        )
    try:
        require_declared_columns(
            name, spark.read.parquet(f"{data_dir}/{name}.parquet").schema
        )
    except AnalysisException as error:
        no_files_yet = error.getCondition() == "UNABLE_TO_INFER_SCHEMA"
        if not no_files_yet:
            raise
    # The file source requires a directory unless the path is a glob, hence the braces.
    path_glob = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", trigger_config.files_per_batch)
        # By default, Spark ignores files more than a week older than the newest one it has seen.
        .option("maxFileAge", "36500d")
        .parquet(path_glob)
    )


def stream_feeds(
    spark: SparkSession, data_dir: str, names: list[str], trigger_config: TriggerConfig
) -> DataFrame:
    """Union several tables into one stream with all their columns; ``feed`` names the source."""
    streams = {
        name: stream_table(spark, data_dir, name, trigger_config) for name in names
    }
    return union_with_tag(streams, FEED_COLUMN, fill_missing=True)


def run_stream_to_table(
    table: Table,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int | None], None],
    trigger_config: TriggerConfig,
    output_mode: str = "append",
) -> DataFrame:
    """Run ``process_batch`` on each micro-batch to update ``table``, then return the table's rows.

    After a restart, Spark replays the unfinished batch with the same batch id. Writes that are not
    idempotent must be passed that id.
    """
    interval = trigger_config.poll_interval
    trigger_options = (
        {"processingTime": interval} if interval else {"availableNow": True}
    )
    with _use_rocksdb_state_store(table.spark):
        query = (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{table.folder}/stream_progress")
            .trigger(**trigger_options)
            .foreachBatch(process_batch)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not table.exists():
        null_columns = [
            lit(None).cast(column.dataType).alias(column.name)
            for column in stream_df.schema
        ]
        process_batch(table.spark.range(0).select(null_columns), None)
    return table.read()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Keep state off-heap in RocksDB for queries started here, unless a provider is already set."""
    if spark.conf.get(STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(STATE_STORE_SETTING, SETTINGS[STATE_STORE_SETTING])
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE_SETTING)
