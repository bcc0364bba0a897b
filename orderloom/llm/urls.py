"""URL filtering with allow and block rules on host and path."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    coalesce,
    col,
    concat,
    conv,
    explode,
    inline,
    left,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
)

from orderloom.llm.documents import merge_columns
from orderloom.llm.execution import broadcast_if_small
from orderloom.llm.text import ascii_lower, null_to_empty
from orderloom.operators.joins import join_lookup

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a rules DataFrame from a few (verdict, host, path) tuples.

    Read long rule lists from a table instead.
    """
    rule_array = array(*(struct(*map(lit, rule)) for rule in rules))
    array_type = "array<struct<verdict: string, host: string, path: string>>"
    return spark.range(1, numPartitions=1).select(inline(rule_array.cast(array_type)))


def apply_url_rules(
    pages_df: DataFrame,
    rules_df: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = 4,
    max_broadcast_prefixes: int = 2_000_000,
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` based on ``url``.

    ``rules_df`` has the columns ``verdict``, ``host`` and ``path``. A rule matches URLs on its host
    or any subdomain whose path starts with the rule's path. The longest rule takes precedence; ties
    go to block rules, then to the last in alphabetical order. If none matches, ``default`` applies.

    The host is everything between ``://`` and the path, ASCII-lowercased; query and fragment are
    ignored. A null URL, or one without ``://``, has an empty host and path. A rule without a path
    covers the whole host, and one without a host or verdict is ignored. Duplicate rows are
    preserved, and existing columns with the output names are replaced.

    Each URL is expanded into the host suffixes and path prefixes that could match a rule. A join on
    short hash prefixes filters out nearly all candidates; the rest are verified by full digest.
    """
    if not 1 <= prefix_bytes <= 7:
        raise ValueError("prefix_bytes must be between 1 and 7")
    normalized_rules_df = _normalize_rules(rules_df)
    # Collects one row per distinct (label count, path length), regardless of the number of rules.
    rule_shapes = (
        normalized_rules_df.select("labels", "path_length").distinct().collect()
    )
    max_path_length = max((shape.path_length for shape in rule_shapes), default=0)

    url = null_to_empty("page.url")
    host = ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    path = regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    path_prefix = substring(path, 1, max_path_length)
    hash_prefix = conv(substring("digest", 1, 2 * prefix_bytes), 16, 10).cast("long")

    lookup_keys_df = (
        pages_df.alias("page")
        .select(host.alias("host"), path_prefix.alias("stem"))
        .distinct()
        .select(
            "host",
            "stem",
            explode(_build_lookup_expressions(rule_shapes)).alias("expression"),
        )
        .select("host", "stem", sha2("expression", 256).alias("digest"))
        .withColumn("prefix", hash_prefix)
    )
    rule_prefixes_df = normalized_rules_df.select(
        hash_prefix.alias("prefix")
    ).distinct()
    candidates_df = lookup_keys_df.join(
        broadcast_if_small(rule_prefixes_df, max_broadcast_prefixes), "prefix"
    )
    precedence = struct(length("rule"), col("verdict") == BLOCK, "rule", "verdict")
    matches_df = join_lookup(candidates_df, normalized_rules_df, ["digest"])
    best_matches_df = matches_df.groupBy("host", "stem").agg(
        F.max(precedence).alias("best")
    )
    join_condition = host.eqNullSafe(col("decided.host")) & path_prefix.eqNullSafe(
        col("decided.stem")
    )
    new_columns = {
        "host": host,
        "path": path,
        "rule": col("decided.best.rule"),
        "verdict": coalesce("decided.best.verdict", lit(default)),
    }
    joined_df = pages_df.alias("page").join(
        best_matches_df.alias("decided"), join_condition, "left"
    )
    return joined_df.select(merge_columns(pages_df, "page", new_columns))


def _normalize_rules(rules_df: DataFrame) -> DataFrame:
    """Drop invalid and duplicate rules, and concatenate each host and path into ``rule``."""
    rule = concat("host", "path")
    return (
        rules_df.select(
            "verdict",
            ascii_lower("host").alias("host"),
            null_to_empty("path").alias("path"),
        )
        .where(col("verdict").isNotNull() & col("host").rlike(r"\A[^/]+\z"))
        .where((col("path") == "") | col("path").startswith("/"))
        .distinct()
        .select(
            "verdict",
            rule.alias("rule"),
            sha2(rule, 256).alias("digest"),
            size(split("host", r"\.")).alias("labels"),
            length("path").alias("path_length"),
        )
    )


def _build_lookup_expressions(rule_shapes: Iterable[tuple[int, int]]) -> Column:
    def build_expression(shape: Column) -> Column:
        host_suffix = call_function("substring_index", col("host"), lit("."), -shape[0])
        return concat(host_suffix, left("stem", shape[1]))

    shape_array = lit([list(shape) for shape in rule_shapes]).cast("array<array<int>>")
    return array_distinct(transform(shape_array, build_expression))
