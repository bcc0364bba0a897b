"""Nightly pipeline from the raw sources to the refreshed report."""

import logging
import re
from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom.mart.load_log import LoadLog
from orderloom.mart.refresh import refresh
from orderloom.mart.report import MART_TABLE, REPORT_COLUMNS
from orderloom.plans.load import load
from orderloom.sources import Inputs
from orderloom.sources.schemas import SCHEMAS
from orderloom.storage import Store, catalog
from orderloom.warehouse.star import STAR_TABLES

logger = logging.getLogger(__name__)

_QUALIFIED_NAME = re.compile(r"\w+(\.\w+)+")


def _run_nightly_load(
    store: Store,
    inputs: Inputs,
    run_time: datetime,
    before_logging: Callable[[], None] | None,
) -> None:
    star = load(store, inputs, run_time)
    logger.info("refreshing the mart")
    mart = store.table(MART_TABLE)
    refresh(
        mart, LoadLog(store), star, run_time=run_time, before_logging=before_logging
    )


def sources_to_report(
    spark: SparkSession, data_dir: str, storage_dir: str, run_time: datetime
) -> DataFrame:
    """Load the warehouse, refresh the mart for the affected customers and log the load.

    After a failure at any step, retry with the same arguments. Once a run is logged, rerunning it
    is a no-op, and different source data with the same ``run_time`` is rejected.
    """
    store = Store(spark, storage_dir)
    _run_nightly_load(store, data_dir, run_time, None)
    return store.table(MART_TABLE).read().select(*REPORT_COLUMNS)


def catalog_nightly_load(
    spark: SparkSession,
    tables: Mapping[str, str],
    mart: str,
    storage_dir: str,
    run_time: datetime,
) -> DataFrame:
    """Run the nightly load on catalog tables and publish the warehouse and mart to the catalog.

    ``tables`` maps each of the twelve tables to its schema-qualified name. Sources are read in
    place. Merged tables are written to ``storage_dir`` and their catalog names become views over
    them, so the files originally registered under those names are left unchanged.
    """
    store = Store(spark, storage_dir)
    publish_targets = {
        name: (tables.get(name, ""), SCHEMAS[name].names) for name in STAR_TABLES
    }
    publish_targets[MART_TABLE] = mart, REPORT_COLUMNS
    for table, (name, _) in publish_targets.items():
        schema = name.rpartition(".")[0]
        if not _QUALIFIED_NAME.fullmatch(name) or not spark.catalog.databaseExists(
            schema
        ):
            raise ValueError(
                f"{table} needs a name in an existing schema, not {name!r}"
            )

    def publish_tables() -> None:
        for table, (name, columns) in publish_targets.items():
            catalog.publish(store.table(table), name, columns)

    _run_nightly_load(store, tables, run_time, publish_tables)
    return spark.table(mart)
