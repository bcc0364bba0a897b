"""Column expressions for splitting text into lines and words. Null text is treated as empty."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    split,
    substring,
    transform,
    translate,
    unhex,
    when,
)

WHITESPACE = " \t\n\x0b\x0c\r"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def encode_utf8(text: Column | str) -> Column:
    """Encode the text as UTF-8 bytes."""
    return null_to_empty(text).cast("binary")


def split_lines(text: Column | str) -> Column:
    """Split the text on line feeds. The result always has at least one element."""
    return split(null_to_empty(text), "\n")


def words(text: Column | str) -> Column:
    """Split the text on ASCII whitespace, dropping empty strings."""
    return array_remove(split(null_to_empty(text), r"\s+"), "")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase only A-Z, so that results are independent of locale and Unicode version."""
    is_ascii = octet_length(text) == length(text)
    # On ASCII input, ``lower`` matches ``translate`` and is many times faster.
    return when(is_ascii, lower(text)).otherwise(
        translate(text, _UPPER, _UPPER.lower())
    )


def digest(text: Column | str) -> Column:
    """Return the first 128 bits of the text's SHA-256, for use as a join or grouping key."""
    return substring(unhex(sha2(text, 256)), 1, 16)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    Spark otherwise re-evaluates an expression inside an array function's lambda for every element.
    """
    return transform(array(value), lambda x: body(x))[0]
