"""Helpers for combining and labelling boolean conditions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, nullif, when


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def any_null(columns: Iterable[str]) -> Column:
    """Return true where at least one of ``columns`` is null."""
    return any_of(col(column).isNull() for column in columns)


def null_safe_equal(
    left: DataFrame | Column, right: DataFrame | Column, columns: Iterable[str]
) -> Column:
    """Compare two DataFrames or structs on all ``columns`` using null-safe equality."""
    return all_of(left[column].eqNullSafe(right[column]) for column in columns)


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none is true."""
    return coalesce(
        *(when(condition, label) for label, condition in conditions.items())
    )


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of all true conditions in order, or null if none is true."""
    labels = concat_ws(
        ",", *(when(condition, label) for label, condition in conditions.items())
    )
    return nullif(labels, lit(""))
