"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily parsed into the longest phrases that occur in a sample of each language. The
better the sample predicts the text, the fewer phrases are needed.
"""

from collections.abc import Iterator, Mapping
from math import log2

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    explode,
    greatest,
    length,
    lit,
    lower,
    regexp_replace,
    row_number,
    sequence,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)

from orderloom.llm.automata import (
    SuffixAutomaton,
    pack_lanes,
    build_automaton,
    count_phrases,
)
from orderloom.llm.documents import with_struct_fields
from orderloom.llm.execution import batch_texts, map_groups, map_values
from orderloom.llm.text import encode_utf8

UNDETERMINED = "und"

_EXCERPT_BYTES = 256
_BATCH_BYTES = 4 * 2**20
_LENGTH_BITS = 8


def train_language_automata(
    labelled_docs: DataFrame, sample_bytes: int = 2**16, max_languages: int = 250
) -> dict[str, SuffixAutomaton]:
    """Build a suffix automaton per ``lang`` from at most ``sample_bytes`` of its ``text``.

    Excerpts are sampled by hash from anywhere in the documents, so the sample is independent of row
    order, partitioning and duplicates. Rows without a label or without letters are ignored. An
    automaton uses at most 36 bytes per sampled byte. Raises ``ValueError`` if there are more than
    ``max_languages`` languages.
    """
    max_excerpts = max(sample_bytes // _EXCERPT_BYTES, 1)
    unit_hash = shiftrightunsigned(xxhash64("text"), 11) / 2**53
    valid_docs = labelled_docs.where(col("lang").isNotNull() & _has_letter()).select(
        "lang", "text"
    )
    # Sample about twice as many documents as excerpts, and always at least one.
    sample_rate = greatest(
        2 * max_excerpts / approx_count_distinct(unit_hash), F.min(unit_hash)
    )
    rates = valid_docs.groupBy("lang").agg(sample_rate).take(max_languages + 1)
    if len(rates) > max_languages:
        raise ValueError(
            f"there are more than {max_languages} languages; raise max_languages"
        )
    if not rates:
        return {}
    rate_by_lang = create_map(*(lit(value) for row in rates for value in row))
    starts = sequence(lit(1), length("letters"), lit(_EXCERPT_BYTES))
    excerpt_rank = row_number().over(
        Window.partitionBy("lang").orderBy(xxhash64("excerpt"))
    )
    sample = (
        valid_docs.where(unit_hash <= rate_by_lang[col("lang")])
        .select("lang", _normalize_letters().alias("letters"))
        .select("*", explode(starts).alias("start"))
        .select(
            "lang", substring("letters", col("start"), _EXCERPT_BYTES).alias("excerpt")
        )
        .distinct()
        .withColumn("place", excerpt_rank)
        .where(col("place") <= max_excerpts)
        .select(col("lang").alias("group"), "place", "lang", "excerpt")
    )
    automaton_rows = map_groups(
        sample, ["group"], _train_automaton, "lang string, size long, edges binary"
    ).collect()
    return {
        lang: SuffixAutomaton(size, bytes(edges))
        for lang, size, edges in sorted(automaton_rows)
    }


def identify_languages(
    docs: DataFrame, automata: Mapping[str, SuffixAutomaton]
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1 and its ``bits_per_byte`` to every row.

    Predictions use the full text and no other column. Ties are broken alphabetically by language.
    Null texts and texts without letters are ``UNDETERMINED`` with score 0, as is every text if
    ``automata`` is empty. Input columns with the same names as the added ones are replaced.
    """
    automaton_tuples = {lang: tuple(automata[lang]) for lang in sorted(automata)}
    broadcast_automata = docs.sparkSession.sparkContext.broadcast(automaton_tuples)

    def predict(texts: Iterator[tuple[bytes]]) -> Iterator[tuple]:
        models = {
            lang: SuffixAutomaton(*fields)
            for lang, fields in broadcast_automata.value.items()
        }
        inputs = (text if text and models else b"" for (text,) in texts)
        for batch in batch_texts(inputs, _BATCH_BYTES):
            predictions = _predict_languages([text for text in batch if text], models)
            for text in batch:
                yield next(predictions) if text else (UNDETERMINED, 0.0, None)

    schema = "lang_pred string, score double, bits_per_byte double"
    return with_struct_fields(
        docs, map_values(predict, schema, when(_has_letter(), _normalize_letters()))
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _normalize_letters() -> Column:
    """Lowercase the text, replace each run of non-letters with one space and encode as UTF-8."""
    return encode_utf8(regexp_replace(lower("text"), r"[^\p{L}\p{M}]+", " "))


def _train_automaton(sample: Iterator[tuple[int, str, bytes]]) -> Iterator[tuple]:
    _, languages, excerpts = zip(*sorted(sample), strict=True)
    yield languages[0], *build_automaton(b"".join(excerpts))


def _predict_languages(
    texts: list[bytes], automata: Mapping[str, SuffixAutomaton]
) -> Iterator[tuple]:
    """Yield the predicted language, score and bits per byte for each text.

    A phrase costs the bits that encode its offset and length in the sample, which compensates for
    different sample sizes. The score is the best language's normalized likelihood, with the square
    root of the text length as the temperature because phrases are not independent evidence.
    """
    lanes, first_lanes = pack_lanes(texts)
    bits = np.array(
        [
            np.add.reduceat(count_phrases(automaton, lanes), first_lanes)
            * (log2(automaton.size) + _LENGTH_BITS)
            for automaton in automata.values()
        ]
    )
    sizes = np.array([len(text) for text in texts])
    min_bits = bits.min(axis=0)
    scores = 1 / np.exp2((min_bits - bits) / np.sqrt(sizes)).sum(axis=0)
    languages = list(automata)
    predicted_langs = [languages[lang_idx] for lang_idx in bits.argmin(axis=0)]
    yield from zip(
        predicted_langs, scores.tolist(), (min_bits / sizes).tolist(), strict=True
    )
