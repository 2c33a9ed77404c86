"""Byte-pair encoding and decoding of whole texts using a tokenization automaton.

The merges are compiled once (see ``merge_automaton``) and serialized with the tasks. Encoding and decoding
are both projections: each input row produces one output row, regardless of other columns or duplicate
rows, and empty input produces empty output.
"""

import hashlib
from array import array
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.scalars import column
from tablewright.llm.batches import Columns, apply_text_kernel
from tablewright.llm.tokenizer import (
    TOKENIZER_SLICE_BYTES,
    ChunkConverter,
    compile_tokenizer,
)
from tablewright.llm.words import Texts, lengths_to_offsets, prefix_sums

TOKEN_IDS = "token_ids"
DECODE_BATCH_ROWS = 256


def encode(
    docs: DataFrame, tokenizer_path: str, *, text_column: str = "text"
) -> DataFrame:
    """Encode the text, adding or replacing the ``token_ids`` column. The ids match the tokenizers library.

    No special tokens are added, but those present in the text are recognized. Null or empty text yields
    an empty list. Texts and words of any length are encoded in linear time, without truncation.
    """
    tokenizer = compile_tokenizer(tokenizer_path)
    to_ids = ChunkConverter(
        lambda chunks: [
            array("i", tokenizer.encode(chunk)).tobytes() for chunk in chunks
        ]
    )

    def kernel(texts: pa.Array) -> Columns:
        ids = to_ids(Texts.of(texts))
        return {
            TOKEN_IDS: pa.ListArray.from_arrays(
                ids.offsets // 4, ids.data.view(np.int32)
            )
        }

    return apply_text_kernel(
        docs, text_column, kernel, f"{TOKEN_IDS} array<int>", TOKENIZER_SLICE_BYTES
    )


def decode(
    docs: DataFrame, tokenizer_path: str, *, ids_column: str = TOKEN_IDS
) -> DataFrame:
    """Decode token ids by joining their automaton arc labels, adding or replacing the ``decoded`` column.

    As in the tokenizers library, a byte-level decoder concatenates the bytes and replaces invalid UTF-8
    with U+FFFD. Without a decoder, labels are joined with spaces. Special tokens are kept, null and
    unknown ids are skipped, and a null list decodes to an empty string.
    """
    tokenizer = compile_tokenizer(tokenizer_path)
    labels = pa.array([*tokenizer.labels, None], pa.binary())
    separator = tokenizer.separator

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = labels.take(np.minimum(ids.view(np.uint32), len(labels) - 1))
        offsets = prefix_sums(tokens.is_valid().to_numpy(zero_copy_only=False))[
            _list_offsets(id_lists)
        ]
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens.drop_null()), separator
        )

    @F.arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        parts = [
            decode_batch(id_lists.slice(i, DECODE_BATCH_ROWS))
            for i in range(0, len(id_lists), DECODE_BATCH_ROWS)
        ]
        return pa.chunked_array(parts, pa.binary()).combine_chunks()

    decoded_bytes = decode_udf(column(ids_column).try_cast("array<int>"))
    return docs.withColumn("decoded", F.make_valid_utf8(decoded_bytes.cast("string")))


def ids_sha256(ids_column: str = TOKEN_IDS) -> Column:
    """Return the lowercase SHA-256 hex digest of each id list, encoded as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("string")
    def sha256_udf(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().to_numpy().astype("<i4", copy=False)
        digests = [
            hashlib.sha256(ids[start:end]).hexdigest()
            for start, end in pairwise(_list_offsets(id_lists))
        ]
        return pa.array(digests, pa.string())

    return sha256_udf(column(ids_column))


def _list_offsets(lists: pa.Array) -> np.ndarray:
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
