"""Default business dates, used when the caller does not provide any.

Jobs never read the system clock, so reruns are deterministic. A scheduler passes its own dates.
"""

from datetime import date, datetime

RUN_TIME = datetime(2025, 1, 15, 3)
"""The load timestamp set on written rows. The CLI defaults to the current time instead."""

WATERMARK = datetime(2024, 12, 25, 2)
"""The load timestamp after which warehouse rows count as new."""

LOG_RUN_DATES = (
    date(2024, 10, 1),
    date(2024, 11, 1),
    date(2024, 12, 1),
    date(2025, 1, 1),
    date(2025, 2, 1),
    date(2025, 3, 1),
)
"""The run dates on which the load log is advanced."""

FIRST_TRADING_DAY = date(2022, 1, 1)
"""The start date of daily reports."""

REPORT_DATE = date(2025, 1, 1)
"""The as-of date for reports, which look back from the start of this day."""

TRAINING_CUTOFF = date(2024, 7, 1)
"""The exclusive end date of the training data for the completion-time and recommendation models."""

QUARTER_START = date(2024, 10, 1)
"""The first day of the quarter for which repeat purchases are predicted."""

FORECAST_START = date(2024, 12, 1)
"""The first day of the demand forecast."""
