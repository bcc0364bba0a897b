"""Normalization of user-entered text for comparison."""

from pyspark.sql import Column
from pyspark.sql.functions import contains, lit, lower, trim, when


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text and trim leading and trailing spaces."""
    return lower(trim(text))


def email_key(email: Column | str) -> Column:
    """Return the normalized email, or null for placeholders without an ``@``, such as ``n/a``."""
    return when(contains(email, lit("@")), normalize_text(email))
