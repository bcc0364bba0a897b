"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory deletes the old rows before the new ones exist, and fails outright
if the new rows are derived from the old. Each write therefore goes to its own directory and is
committed by publishing a small version file that lists the directories making up the table::

    <table>/rows/_write=<name>/[<column>=<value>/]
    <table>/versions/<number>.json

A read is always a plain scan of those directories. Files are never modified or deleted, so a
DataFrame keeps reading the snapshot it was created from. Concurrent writers are not supported.
"""

import json
from collections.abc import Callable, Collection, Iterable
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from orderloom.storage import files
from orderloom.storage.partitioning import Partitioning
from orderloom.storage.scratch import scratch_folder

DataCheck = Callable[[DataFrame], None]

COMPRESSION = "zstd"

SMALL_TABLE_ROWS = 500_000
SMALL_FILE_ROWS = 500


@dataclass(frozen=True)
class TableVersion:
    """Table metadata as of one commit. ``folders`` are relative to the ``rows`` directory."""

    number: int = 0
    schema: dict | None = None
    partitioning: Partitioning | None = None
    folders: list[str] = field(default_factory=list)
    batch_id: int | None = None

    @property
    def columns(self) -> StructType:
        """The table schema as a ``StructType``."""
        return StructType.fromJson(self.schema)


def parse_partition_value(folder: str) -> str:
    """Extract the partition value from a ``<column>=<value>`` directory name."""
    return unquote(folder.rpartition("=")[2])


class Table:
    """A versioned Parquet table.

    Writes accept an optional ``batch_id``. A write that repeats the last committed id is skipped,
    which makes replaying a micro-batch after a stream restart idempotent. ``check`` validates the
    written rows before the commit; if it raises, the table is unchanged.

    By default, a write rebalances rows by partition to reduce the number of output files. With
    ``gather=False`` the shuffle is skipped and each task writes one file per partition.
    """

    def __init__(
        self, spark: SparkSession, folder: str, partition_by: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._partition_by = partition_by

    def partitioned_by(self, column: str) -> "Table":
        """Return a handle to this table that partitions by ``column`` on every full write."""
        return Table(self.spark, self.folder, column)

    def version(self) -> TableVersion:
        """Return the latest committed version."""
        version_json = files.read_last_file(
            self.spark, f"{self.folder}/versions/*.json"
        )
        metadata = json.loads(version_json) if version_json else {}
        partitioning = metadata.pop("partitioning", None)
        return TableVersion(
            **metadata, partitioning=partitioning and Partitioning(**partitioning)
        )

    def exists(self) -> bool:
        """Return whether the table has been written and not dropped since."""
        return self.version().schema is not None

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally pruned to the partitions that the rows of ``near`` map to."""
        version = self.version()
        if version.schema is None:
            raise FileNotFoundError(f"there is no table at {self.folder}")
        return self._scan(version.columns, _prune_partition_folders(version, near))

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df`` if it does not already exist."""
        if not self.exists():
            self.replace(df)

    def replace(
        self,
        df: DataFrame,
        *,
        check: DataCheck | None = None,
        batch_id: int | None = None,
        gather: bool = True,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""
        current = self.version()
        empty_version = TableVersion(current.number, batch_id=current.batch_id)
        self._write(empty_version, df, (), check, batch_id, gather)
        return self.read()

    def append(self, df: DataFrame, *, batch_id: int | None = None) -> None:
        """Append ``df``, matching columns by name and filling missing columns with null."""
        self._write(self.version(), df, (), None, batch_id)

    def rewrite(
        self,
        near: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        *,
        check: DataCheck | None = None,
        batch_id: int | None = None,
        gather: bool = True,
    ) -> None:
        """Apply ``transform`` to the partitions that ``near`` maps to, leaving others untouched."""
        current = self.version()
        replaced_folders = _prune_partition_folders(current, near)
        transformed_df = transform(self._scan(current.columns, replaced_folders))
        self._write(current, transformed_df, replaced_folders, check, batch_id, gather)

    def compact(self) -> None:
        """Rewrite the table to merge small files and refit id ranges to its current size."""
        partitioning = self.version().partitioning
        if partitioning:
            self.partitioned_by(partitioning.column).replace(self.read())
        else:
            self.replace(self.read().hint("rebalance"))

    def drop(self) -> None:
        """Drop the table if it exists. Its files are retained for active readers."""
        if self.exists():
            self._publish(TableVersion(self.version().number + 1))

    def obsolete_paths(self) -> list[str]:
        """List the directories and version files left by earlier versions and failed writes.

        They can be expired once no job reads an earlier version. In-progress writes are excluded.
        """
        version = self.version()
        in_use = {
            part
            for folder in version.folders
            for part in (folder, folder.partition("/")[0])
        }
        folders = []
        for write_dir in files.list_names(self.spark, f"{self.folder}/rows"):
            if write_dir < _write_prefix(version.number + 1):
                folders += (
                    self._partitions_in(write_dir)
                    if write_dir in in_use
                    else [write_dir]
                )
        version_files = files.list_names(self.spark, f"{self.folder}/versions")
        return [
            *(
                f"{self.folder}/rows/{folder}"
                for folder in folders
                if folder not in in_use
            ),
            *(
                f"{self.folder}/versions/{name}"
                for name in version_files
                if name < _version_file_name(version)
            ),
        ]

    def _write(
        self,
        base: TableVersion,
        df: DataFrame,
        replaced_folders: Iterable[str],
        check: DataCheck | None,
        batch_id: int | None,
        gather: bool = True,
    ) -> None:
        if batch_id is not None and batch_id == base.batch_id:
            return
        if base.schema:
            df = _align_to_schema(df, base.columns)
        partitioning = base.partitioning
        if self._partition_by and not base.folders:
            partitioning = Partitioning.fit(df, self._partition_by)

        write_dir = _write_prefix(base.number + 1) + uuid4().hex[:12]
        path = f"{self.folder}/rows/{write_dir}"
        if partitioning:
            partition_col = partitioning.name
            output_df = df.withColumn(partition_col, partitioning.value)
            if gather:
                output_df = output_df.hint("rebalance", partition_col)
            if partition_col != partitioning.column:
                output_df = output_df.sortWithinPartitions(
                    partition_col, partitioning.column
                )
            output_df.write.partitionBy(partition_col).parquet(
                path, compression=COMPRESSION
            )
        else:
            df.write.parquet(path, compression=COMPRESSION)
        new_folders = self._partitions_in(write_dir) if partitioning else [write_dir]
        if check:
            check(self._scan(df.schema, new_folders))

        folders = sorted({*base.folders, *new_folders}.difference(replaced_folders))
        last_batch_id = base.batch_id if batch_id is None else batch_id
        schema = df.schema.jsonValue()
        self._publish(
            TableVersion(base.number + 1, schema, partitioning, folders, last_batch_id)
        )

    def _partitions_in(self, write_dir: str) -> list[str]:
        names = files.list_names(self.spark, f"{self.folder}/rows/{write_dir}", "*=*")
        return [f"{write_dir}/{name}" for name in names]

    def _scan(self, schema: StructType, folders: Collection[str]) -> DataFrame:
        if not folders:
            return _align_to_schema(self.spark.range(0).select(), schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.folder}/rows"
        )
        paths = (f"{self.folder}/rows/{folder}" for folder in folders)
        return reader.parquet(*paths).select(schema.names)

    def _publish(self, version: TableVersion) -> None:
        path = f"{self.folder}/versions/{_version_file_name(version)}"
        files.publish(self.spark, path, json.dumps(asdict(version)))


class Store:
    """A directory of tables. Defaults to scratch storage that lasts as long as the application."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = (folder or scratch_folder(spark)).rstrip("/")

    def table(self, name: str) -> Table:
        """Return a handle to the table ``name``, whether or not it exists yet."""
        return Table(self.spark, f"{self.folder}/{name}")

    def tables(self) -> dict[str, Table]:
        """Return the existing tables, keyed by name."""
        candidates = {
            name: self.table(name) for name in files.list_names(self.spark, self.folder)
        }
        return {name: table for name, table in candidates.items() if table.exists()}


def compact_table(spark: SparkSession, storage_dir: str, name: str) -> DataFrame:
    """Merge the small files left by appends to a stored table. No job runs this automatically."""
    table = Store(spark, storage_dir).table(name)
    table.compact()
    return table.read()


def should_compact(df: DataFrame) -> bool:
    """Return whether stored ``df`` has few enough rows, overall or per file, to justify a shuffle."""
    return df.count() < max(SMALL_TABLE_ROWS, SMALL_FILE_ROWS * len(df.inputFiles()))


def _prune_partition_folders(
    version: TableVersion, near: DataFrame | None
) -> list[str]:
    if near is None or not version.partitioning:
        return version.folders
    partition_values = version.partitioning.labels(near)
    return [
        folder
        for folder in version.folders
        if parse_partition_value(folder) in partition_values
    ]


def _write_prefix(version_number: int) -> str:
    return f"_write=v{version_number:010d}-"


def _version_file_name(version: TableVersion) -> str:
    return f"{version.number:010d}.json"


def _align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    target_types = {column.name: column.dataType for column in schema}
    source_types = {column.name: column.dataType for column in df.schema}
    mismatched = [
        name for name, dtype in source_types.items() if target_types.get(name) != dtype
    ]
    if mismatched:
        raise ValueError(
            f"the table lacks these columns or gives them another type: {mismatched}"
        )
    return df.select(
        [
            name if name in source_types else lit(None).cast(dtype).alias(name)
            for name, dtype in target_types.items()
        ]
    )
