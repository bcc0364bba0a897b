"""Rule-based quality filtering, with threshold rules compiled into a single column expression."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    concat,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    replace,
    rtrim,
    sequence,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
)

from orderloom.llm.documents import with_struct_fields
from orderloom.llm.text import let, split_lines, null_to_empty, words


class QualityRule(NamedTuple):
    """Inclusive bounds on a count, or on its ratio to the count named by ``per``."""

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None


QUALITY_RULES = (
    QualityRule("length", "n_words", at_least=50),
    QualityRule("word_length", "word_chars", per="n_words", at_least=2, at_most=14),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.2),
    QualityRule("letters", "n_letters", per="word_chars", at_least=0.6),
    QualityRule("capitals", "n_capitals", per="n_letters", at_most=0.5),
    QualityRule("stop_words", "n_stop_words", per="n_words", at_least=0.02),
    QualityRule("repeated_phrases", "n_repeat_words", per="n_words", at_most=0.5),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    QualityRule("cut_off_lines", "n_cut_off_lines", per="n_lines", at_most=0.3),
)

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    *"the of and to a in is that it for was with as on be by at this are from have".split(),
    *"der die und das den von zu mit ist des sich nicht auf für im ein eine dem".split(),
    *"de la le et les en un une du que est pour qui dans par pas au sur".split(),
    *"el y los se del las por con no una su para es al lo como".split(),
)

COUNT_DESCRIPTIONS = {
    "n_words": "words",
    "word_chars": "characters in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_letters": "letters and their marks",
    "n_capitals": "capital letters",
    "n_stop_words": "stop words, in lower case or capitalised",
    "n_repeat_words": "words in three-word windows that the text has twice or more",
    "n_lines": "lines with a word",
    "n_dup_lines": "such lines that equal an earlier one",
    "n_bullet_lines": "such lines that start with a bullet",
    "n_cut_off_lines": "such lines that end in an ellipsis",
}

_REPETITION_WINDOW_SIZE = 3


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add the ``COUNT_DESCRIPTIONS`` columns, the names of the ``failed_rules`` and ``kept``.

    Rows are evaluated independently, so there is no shuffle and only ``text`` is required. All
    counts are zero for a null text. A ratio with a zero denominator never fails a rule. Existing
    columns with these names are overwritten. For other languages, pass their ``stop_words``.
    """
    unknown_counts = {
        name for rule in rules for name in (rule.count, rule.per) if name
    } - set(COUNT_DESCRIPTIONS)
    if unknown_counts:
        raise ValueError(f"rules refer to unknown counts: {sorted(unknown_counts)}")

    def evaluate_rules(counts: Column) -> Column:
        violations = [when(_violates_rule(rule, counts), rule.name) for rule in rules]
        failed_rules = array_compact(array(*violations).cast("array<string>"))
        return struct(
            *(counts[name].alias(name) for name in COUNT_DESCRIPTIONS),
            failed_rules.alias("failed_rules"),
            (size(failed_rules) == 0).alias("kept"),
        )

    return with_struct_fields(
        docs,
        let(_compute_text_counts(null_to_empty("text"), stop_words), evaluate_rules),
    )


def _violates_rule(rule: QualityRule, counts: Column) -> Column:
    value = (
        try_divide(counts[rule.count], counts[rule.per])
        if rule.per
        else counts[rule.count]
    )
    return (value < lit(rule.at_least)) | (value > lit(rule.at_most))


def _compute_text_counts(text: Column, stop_words: Sequence[str]) -> Column:
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def build_counts(parsed: Column) -> Column:
        tokens, lines = parsed["words"], parsed["lines"]
        word_chars = length(concat_ws("", tokens))
        counts = {
            "n_words": size(tokens),
            "word_chars": word_chars,
            "n_symbols": count_matches(r"[#*$%&|<>]"),
            "n_letters": word_chars - count_matches(r"[^\p{L}\s\p{M}]"),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_stop_words": size(
                F.filter(tokens, lambda word: word.isin(stop_word_forms))
            ),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(r"^\s*[-*•‣◦]\s"))
            ),
            "n_cut_off_lines": size(F.filter(lines, _ends_with_ellipsis)),
        }
        return struct(
            *(counts[name].cast("long").alias(name) for name in COUNT_DESCRIPTIONS)
        )

    non_blank_lines = F.filter(split_lines(text), lambda line: line.rlike(r"\S"))
    return let(
        struct(words(text).alias("words"), non_blank_lines.alias("lines")), build_counts
    )


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = rtrim(replace(line, lit("\r")))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(tokens: Column) -> Column:
    """Count words in repeated n-grams, sorting position-suffixed n-grams to make duplicates adjacent."""
    offsets = range(_REPETITION_WINDOW_SIZE)

    def build_entry(start: Column) -> Column:
        return concat_ws(" ", *(tokens[start + offset] for offset in offsets), start)

    def count_covered_words(entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            ngram = concat(
                substring_index(entry, " ", _REPETITION_WINDOW_SIZE), lit(" ")
            )
            prev_entry = get(entries, index - 1)
            next_entry = get(entries, index + 1)
            return prev_entry.startswith(ngram) | next_entry.startswith(ngram)

        def get_word_positions(entry: Column) -> Column:
            start = substring_index(entry, " ", -1).cast("int")
            return array(*(start + offset for offset in offsets))

        repeated_positions = transform(
            F.filter(entries, is_duplicate), get_word_positions
        )
        return size(array_distinct(flatten(repeated_positions)))

    entries = sort_array(
        transform(sequence(lit(0), size(tokens) - _REPETITION_WINDOW_SIZE), build_entry)
    )
    return when(
        size(tokens) > _REPETITION_WINDOW_SIZE, let(entries, count_covered_words)
    ).otherwise(0)
