"""The load log, which tracks the watermark: the latest warehouse load timestamp processed."""

from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from orderloom.functions.dates import load_timestamp_lit
from orderloom.operators.constraints import ConstraintError
from orderloom.storage import Store

LOG_TABLE = "load_log"

INITIAL_WATERMARK = datetime(1900, 1, 1)
"""The watermark of an empty log, early enough that every row with a load timestamp is new."""


class LogEntry(NamedTuple):
    """A completed run: the latest load timestamp processed, the run date and the new row count."""

    id: int
    load_dttm: datetime
    run_date: date | None = None
    delta_rows: int | None = None


class LoadLog:
    """An append-only table of log entries, created empty on initialisation if it does not exist."""

    def __init__(self, store: Store, name: str = LOG_TABLE) -> None:
        self._table = store.table(name)
        self._table.create(self._as_rows(LogEntry(0, INITIAL_WATERMARK)).limit(0))

    def read(self) -> DataFrame:
        """Return all entries."""
        return self._table.read()

    def latest(self) -> LogEntry:
        """Return the latest entry, whose load timestamp is the current watermark.

        If the log is empty, return an entry with id 0 and ``INITIAL_WATERMARK``.
        """
        last_row = self.read().orderBy(desc("id")).first()
        return LogEntry(*last_row) if last_row else LogEntry(0, INITIAL_WATERMARK)

    def record(self, entry: LogEntry) -> None:
        """Append ``entry``. Raise ``ConstraintError`` unless its id and timestamp both increase."""
        if entry.id is None or entry.load_dttm is None:
            raise ConstraintError(f"a log entry needs an id and a stamp: {entry}")
        last_entry = self.latest()
        if entry.id <= last_entry.id or entry.load_dttm <= last_entry.load_dttm:
            raise ConstraintError(f"{entry} does not follow {last_entry}")
        self._table.append(self._as_rows(entry))

    def _as_rows(self, entry: LogEntry) -> DataFrame:
        return self._table.spark.range(1, numPartitions=1).select(
            lit(entry.id).cast("long").alias("id"),
            load_timestamp_lit(entry.load_dttm).alias("load_dttm"),
            lit(entry.run_date).cast("date").alias("run_date"),
            lit(entry.delta_rows).cast("long").alias("delta_rows"),
        )


def read_watermark(store: Store) -> datetime:
    """Return the mart's watermark without creating the load log table."""
    return (
        LoadLog(store).latest().load_dttm
        if store.table(LOG_TABLE).exists()
        else INITIAL_WATERMARK
    )
