"""Exact token counts for every prefix of a text, and column expressions that query them without re-encoding.

Truncating a text after its n-th token is not the same as finding its longest prefix of n tokens:
a prefix can be merged, and even pre-tokenized, differently from the full text. Counts can also decrease
as a prefix grows. One dynamic programming pass over each word computes all the counts.
"""

from array import array
from collections.abc import Sequence
from operator import sub

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from tablewright.functions.scalars import column
from tablewright.llm.batches import Columns, apply_text_kernel, sanitize_text
from tablewright.llm.tokenizer import (
    TOKENIZER_SLICE_BYTES,
    ChunkConverter,
    CompiledTokenizer,
    compile_tokenizer,
)
from tablewright.llm.words import Texts, lengths_to_offsets

PREFIX_TOKENS = "prefix_tokens"


def count_tokens(
    docs: DataFrame, tokenizer_path: str, *, text_column: str = "text"
) -> DataFrame:
    """Append ``n_tokens`` and ``prefix_tokens``, whose element i is the token count of the first i characters.

    The counts match the tokenizers library with no special tokens added. The tokenizer must be
    a byte-level BPE with the standard pre-tokenization pattern and no normaliser.

    Null text is treated as empty and gets the prefix counts ``[0]``. Texts are never truncated. Duplicate
    rows are preserved, an empty DataFrame stays empty, and existing columns with the same names as the
    output columns are replaced.
    """
    tokenizer = compile_tokenizer(tokenizer_path)
    pre_tokenizer = tokenizer.splitter.pre_tokenizer
    is_standard = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    if (
        not is_standard
        or tokenizer.splitter.normalizer is not None
        or tokenizer.marks_word_ends
    ):
        raise ValueError(
            "prefix counts need a byte-level tokenizer with the standard pattern and no normaliser"
        )

    @ChunkConverter
    def compute_count_deltas(chunks: Sequence[str]) -> list[bytes]:
        chunk_counts = (_chunk_prefix_counts(tokenizer, chunk) for chunk in chunks)
        return [
            array("h", map(sub, counts[1:], counts)).tobytes()
            for counts in chunk_counts
        ]

    def kernel(values: pa.Array) -> Columns:
        texts = Texts.of(values)
        return _build_prefix_tables(
            texts, compute_count_deltas(texts).data.view(np.int16)
        )

    return apply_text_kernel(
        docs,
        text_column,
        kernel,
        f"n_tokens bigint, {PREFIX_TOKENS} array<int>",
        TOKENIZER_SLICE_BYTES,
    )


def tokens_in_prefix(
    n_chars: int | Column, counts_column: str = PREFIX_TOKENS
) -> Column:
    """Return the token count of the first ``n_chars`` characters, or of the whole text if it is shorter."""
    return F.get(
        column(counts_column),
        F.greatest(
            F.lit(0), F.least(F.lit(n_chars), F.size(column(counts_column)) - 1)
        ).cast("int"),
    )


def max_prefix_length(
    max_tokens: int | Column, counts_column: str = PREFIX_TOKENS
) -> Column:
    """Return the length of the longest prefix within ``max_tokens``, or null if the limit is null or negative."""
    counts, max_tokens = column(counts_column), F.lit(max_tokens)
    reverse_position = F.array_position(
        F.reverse(F.transform(counts, lambda count: count <= max_tokens)), True
    )
    offset_from_end = F.when(F.element_at(counts, -1) <= max_tokens, 1).when(
        max_tokens >= 0, reverse_position
    )
    return F.size(counts) - offset_from_end


def truncate_to_tokens(
    max_tokens: int | Column,
    text_column: str = "text",
    counts_column: str = PREFIX_TOKENS,
) -> Column:
    """Truncate the text to its longest prefix with at most ``max_tokens`` tokens."""
    return F.substring(
        sanitize_text(text_column),
        1,
        max_prefix_length(max_tokens, counts_column).cast("int"),
    )


def _build_prefix_tables(texts: Texts, deltas: np.ndarray) -> Columns:
    """Compute cumulative sums of the per-byte token count deltas, keeping those at character boundaries."""
    is_char_end = np.append(~texts.is_continuation()[1:], True)
    offsets = lengths_to_offsets(
        texts.character_offsets(texts.offsets[1:], np.arange(len(texts))) + 1
    )
    counts = np.zeros(offsets[-1], dtype=np.int32)
    for row in range(len(texts)):
        span = slice(texts.offsets[row], texts.offsets[row + 1])
        counts[offsets[row] + 1 : offsets[row + 1]] = np.cumsum(
            deltas[span], dtype=np.int32
        )[is_char_end[span]]
    return {
        "n_tokens": counts[offsets[1:] - 1],
        PREFIX_TOKENS: pa.ListArray.from_arrays(offsets, counts),
    }


def _chunk_prefix_counts(tokenizer: CompiledTokenizer, chunk: str) -> list[int]:
    """Return the token count of each byte prefix. An incomplete special token is treated as ordinary text."""
    if tokenizer.plain_pattern.fullmatch(chunk):
        return tokenizer.automaton.prefix_counts(
            chunk.translate(tokenizer.plain_symbols)
        )
    *segments, tail = tokenizer.special_pattern.split(chunk)
    counts = [0]
    for ordinary, special in zip(segments[::2], segments[1::2]):
        ordinary_counts = _ordinary_prefix_counts(
            tokenizer, ordinary + special, counts.pop()
        )
        counts += [*ordinary_counts[:-1], ordinary_counts[len(ordinary.encode())] + 1]
    return counts[:-1] + _ordinary_prefix_counts(tokenizer, tail, counts[-1])


def _ordinary_prefix_counts(
    tokenizer: CompiledTokenizer, text: str, total: int
) -> list[int]:
    """Return the token count of each byte prefix of a text without special tokens, starting from ``total``.

    A prefix splits into the same words as the full text, except in two cases that are pre-tokenized again:
    trailing whitespace is not split off to start the next word, and an incomplete contraction (such as
    half of 'll) is not treated as a contraction.
    """
    pre_tokenize = tokenizer.splitter.pre_tokenizer.pre_tokenize_str
    prefix_counts = tokenizer.automaton.prefix_counts

    def get_token_count(segment: str) -> int:
        return sum(prefix_counts(word)[-1] for word, _ in pre_tokenize(segment))

    counts = [total]
    previous_start = 0
    previous_total = total
    for word, (start, end) in pre_tokenize(text):
        word_counts = prefix_counts(word, total)
        next_total = word_counts[-1]
        if start and text[start].isspace():
            word_counts[len(text[start].encode())] = previous_total + get_token_count(
                text[previous_start : start + 1]
            )
        elif text[start] == "'" and end - start > 2:
            word_counts[len(text[start : start + 2].encode())] = (
                total + get_token_count(text[start : start + 2])
            )
        counts += word_counts[1:]
        previous_start = start
        previous_total = total
        total = next_total
    return counts
