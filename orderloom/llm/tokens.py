"""Document tokenization and token counting with a byte-level BPE vocabulary."""

import os
import re
from base64 import b64decode
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import tiktoken
from pyspark.sql import Column, DataFrame

from orderloom.llm.execution import map_values
from orderloom.llm.text import encode_utf8

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern for the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CHUNK_SIZE = 2**14
_TO_LAST_WORD_END = re.compile(r".*\S(?=[ \n])", re.DOTALL)


def count_tokens(docs_df: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Add or replace ``n_tokens``, which includes one end-of-text token even for a null text.

    ``vocabulary_path`` points to a tiktoken rank file on the driver. It defaults to
    ``DEFAULT_VOCABULARY`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    token_count = _aggregate_tokens(
        docs_df, vocabulary_path, lambda chunks: sum(map(len, chunks)), "long"
    )
    return docs_df.withColumn("n_tokens", token_count)


def tokenize(docs_df: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Add or replace ``tokens``, the token ids that ``count_tokens`` counts.

    The end-of-text token uses the first id after the vocabulary.
    """
    tokens = _aggregate_tokens(
        docs_df,
        vocabulary_path,
        lambda chunks: [*chain.from_iterable(chunks)],
        "array<int>",
    )
    return docs_df.withColumn("tokens", tokens)


def load_encoding(rank_file: bytes) -> tiktoken.Encoding:
    """Build the tokenizer from the contents of a rank file."""
    entries = map(bytes.split, rank_file.splitlines())
    ranks = {b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _aggregate_tokens(
    docs_df: DataFrame,
    vocabulary_path: str | None,
    combine: Callable[[Iterator[list[int]]], object],
    return_type: str,
) -> Column:
    """Return a column of ``return_type`` that applies ``combine`` to each text's token chunks."""
    path = Path(
        vocabulary_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    rank_file = docs_df.sparkSession.sparkContext.broadcast(path.read_bytes())

    def encode(texts: Iterator[tuple[bytes]]) -> Iterator[tuple]:
        encoding = load_encoding(rank_file.value)
        for (text,) in texts:
            token_chunks = map(
                encoding.encode_ordinary,
                _split_into_chunks(text.decode(errors="replace")),
            )
            yield (combine(chain(token_chunks, [[encoding.n_vocab]])),)

    return map_values(encode, f"value {return_type}", encode_utf8("text"))["value"]


def _split_into_chunks(text: str) -> Iterator[str]:
    """Split a long text into chunks at word boundaries, which does not affect tokenization.

    A span with no word boundary is split at the size limit, since the tokenizer would stall on it.
    """
    start = 0
    while len(text) - start > _CHUNK_SIZE:
        word_end = _TO_LAST_WORD_END.match(text, start, start + _CHUNK_SIZE)
        end = word_end.end() if word_end else start + _CHUNK_SIZE
        yield text[start:end]
        start = end
    yield text[start:]
