"""Register stored tables in the Spark catalog without copying their data."""

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import SparkSession

from orderloom.storage.partitioning import NULL_PARTITION_VALUE
from orderloom.storage.tables import Table, TableVersion, parse_partition_value


def publish(table: Table, name: str, columns: Sequence[str]) -> None:
    """Publish ``columns`` of the table's latest version under the schema-qualified ``name``.

    The version is registered as an external table, and the view ``name`` is atomically repointed
    to it. An existing non-view table called ``name`` is renamed with an ``_until_<hash>`` suffix.
    Publishing is idempotent, and a retry completes an interrupted attempt.
    """
    spark, version = table.spark, table.version()
    version_hash = sha256(
        f"{table.folder} {version.number} {version.folders}".encode()
    ).hexdigest()[:12]
    snapshot_name = f"{name}_snapshot_{version_hash}"
    _register_table(spark, snapshot_name, f"{table.folder}/rows", version)
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType != "VIEW"
    ):
        spark.sql(f"ALTER TABLE {name} RENAME TO {name}_until_{version_hash}")
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(columns)} FROM {snapshot_name}"
    )

    schema, _, table_name = name.rpartition(".")
    for snapshot in spark.catalog.listTables(schema, f"{table_name}_snapshot_*"):
        if snapshot.tableType == "EXTERNAL" and not snapshot.name.endswith(
            version_hash
        ):
            spark.sql(f"DROP TABLE {schema}.{snapshot.name}")


def _register_table(
    spark: SparkSession, name: str, root: str, version: TableVersion
) -> None:
    schema = version.columns.toNullable()
    partitioning = version.partitioning
    partition_paths = {
        parse_partition_value(folder): f"{root}/{folder}" for folder in version.folders
    }
    if len(version.folders) > (len(partition_paths) if partitioning else 1):
        raise ValueError(
            f"{root} has been appended to; compact it before publishing it"
        )
    create_sql = f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}) USING parquet"
    if not partitioning:
        spark.sql(f"{create_sql} LOCATION {_text(*partition_paths.values())}")
        return
    partition_col = partitioning.name
    partition_ddl = (
        partition_col if partition_col in schema.names else f"{partition_col} bigint"
    )
    spark.sql(f"{create_sql} PARTITIONED BY ({partition_ddl}) LOCATION {_text(root)}")
    partition_specs = " ".join(
        f"PARTITION ({partition_col} = {'null' if value == NULL_PARTITION_VALUE else _text(value)})"
        f" LOCATION {_text(path)}"
        for value, path in partition_paths.items()
    )
    if partition_specs:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_specs}")


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
