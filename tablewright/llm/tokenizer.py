"""Load and compile byte-level BPE tokenizers, and cache the results for repeated words within a task."""

import json
import os
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tablewright.llm.merge_automaton import MergeAutomaton, compile_merges
from tablewright.llm.words import Texts

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
TOKENIZER_SLICE_BYTES = 4 * 2**20
CHUNKS_PER_CALL = 4096
# A task clears its cache of converted chunks once it grows past this size.
MEMO_BYTES = 48 * 2**20
CACHE_SCHEMA = pa.schema({"chunk": pa.large_string(), "result": pa.large_binary()})

# Byte-level vocabularies map these bytes to the same code points, and all others to code points from U+0100 up.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
SYMBOL_TO_BYTE = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
    chr(256 + n): b for n, b in enumerate(NON_PRINTABLE_BYTES)
}
# With an end-of-word suffix, the last byte of a word maps to a separate symbol.
FINAL_SYMBOL = {symbol: chr(0x200 + byte) for symbol, byte in SYMBOL_TO_BYTE.items()}

# Latin letters up to the end of Latin-1. No Unicode normalisation form composes or reorders them.
PLAIN_LETTERS = "".join(
    letter
    for letter in map(chr, [*range(0x80), *range(0xC0, 0x100)])
    if letter.isalpha()
)
NO_MATCH = "(?!)"

CLAUSE_PUNCTUATION = b".,!?;:"
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
UNICODE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]
# Covers every kind of chunk boundary. Used to check that a tokenizer supports chunking.
CHUNKING_PROBE_TEXT = "One.two, it's  12 345!\n\nThree\tfour é   five;six"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, falling back to the ``TOKENIZER_DIR`` env variable."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return str(Path(directory, name))


def read_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer from a JSON file with truncation and padding disabled. Chunking must not change its ids."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    probe = " ".join(
        [
            CHUNKING_PROBE_TEXT,
            *(token.content for token in tokenizer.get_added_tokens_decoder().values()),
            "end",
        ]
    )
    chunks = _split_into_chunks(Texts.of(pa.array([probe])))[0].to_pylist()
    chunked_encoding = tokenizer.encode(
        chunks, is_pretokenized=True, add_special_tokens=False
    )
    if chunked_encoding.ids != tokenizer.encode(probe, add_special_tokens=False).ids:
        raise ValueError(
            f"{path} has tokens that reach past the end of a word, which is not supported"
        )
    return tokenizer


@dataclass(frozen=True)
class CompiledTokenizer:
    """A tokenizer with its merges compiled to an automaton. ``splitter`` has no vocabulary and only pre-tokenizes.

    Texts that match ``plain_pattern`` are single words, so a fast path translates them with ``plain_symbols`` at
    a tenth of the cost. ``labels`` holds the decoded bytes of each id, and ``separator`` joins them.
    """

    splitter: Tokenizer
    plain_pattern: re.Pattern
    plain_symbols: list[str]
    automaton: MergeAutomaton
    marks_word_ends: bool
    special_ids: dict[str, int]
    special_pattern: re.Pattern
    labels: list[bytes | None]
    separator: bytes

    def encode(self, text: str) -> list[int]:
        """Encode one text to token ids. Special token strings in the text are encoded as those tokens."""
        if self.plain_pattern.fullmatch(text):
            return self._encode_word(text.translate(self.plain_symbols))
        *segments, tail = self.special_pattern.split(text)
        ids = []
        for ordinary, special in zip(segments[::2], segments[1::2]):
            ids += [*self._encode_ordinary(ordinary), self.special_ids[special]]
        return ids + self._encode_ordinary(tail)

    def _encode_ordinary(self, text: str) -> list[int]:
        return [
            id_
            for word in _pre_tokenize(self.splitter, text)
            for id_ in self._encode_word(word)
        ]

    def _encode_word(self, word: str) -> list[int]:
        return self.automaton.encode(
            word[:-1] + FINAL_SYMBOL[word[-1]] if self.marks_word_ends else word
        )


def compile_tokenizer(path: str) -> CompiledTokenizer:
    """Compile a byte-level BPE tokenizer from a JSON file. The file is read only on the driver."""
    return _compile(read_tokenizer(path).to_str())


@lru_cache(maxsize=2)
def _compile(description: str) -> CompiledTokenizer:
    config = json.loads(description)
    model = config["model"]
    decoder_type = (config["decoder"] or {}).get("type")
    has_unsupported_options = any(
        map(model.get, ["dropout", "continuing_subword_prefix", "ignore_merges"])
    )
    if (
        model["type"] != "BPE"
        or has_unsupported_options
        or decoder_type not in (None, "ByteLevel")
    ):
        raise ValueError(
            "expected a plain BPE model, with a byte-level decoder or none"
        )
    vocabulary = model["vocab"]
    end_of_word_suffix = model["end_of_word_suffix"]
    symbols = {symbol: symbol for symbol in SYMBOL_TO_BYTE}
    if end_of_word_suffix:
        symbols |= {
            symbol + end_of_word_suffix: final for symbol, final in FINAL_SYMBOL.items()
        }
    if (
        "ByteLevel" not in json.dumps(config["pre_tokenizer"])
        or not symbols.keys() <= vocabulary.keys()
    ):
        raise ValueError("expected a byte-level vocabulary with a token for every byte")

    merges = [
        (vocabulary[left], vocabulary[right], vocabulary[left + right])
        for left, right in model["merges"]
    ]
    special_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    special_regex = "|".join(map(re.escape, sorted(special_ids, key=len, reverse=True)))
    to_bytes = (
        (lambda token: bytes(map(SYMBOL_TO_BYTE.get, token)))
        if decoder_type
        else str.encode
    )
    id_to_bytes = {id_: to_bytes(token) for token, id_ in vocabulary.items()}
    id_to_bytes |= {id_: token.encode() for token, id_ in special_ids.items()}
    empty_vocab_config = {
        "added_tokens": [],
        "model": model | {"vocab": {}, "merges": []},
    }
    splitter = Tokenizer.from_str(json.dumps(config | empty_vocab_config))
    return CompiledTokenizer(
        splitter,
        *infer_plain_word_rules(splitter, special_ids),
        automaton=compile_merges(
            {vocabulary[token]: symbol for token, symbol in symbols.items()}, merges
        ),
        marks_word_ends=bool(end_of_word_suffix),
        special_ids=special_ids,
        special_pattern=re.compile(f"({special_regex or NO_MATCH})"),
        labels=[id_to_bytes.get(id_) for id_ in range(max(id_to_bytes) + 1)],
        separator=b"" if decoder_type else b" ",
    )


class ChunkConverter:
    """Splits texts at boundaries that no token can span, and replaces each chunk with its converted bytes.

    A chunk is roughly one word. Each task has its own copy of the converter and caches the results. The cache
    is stored in Arrow arrays, which use a quarter of the memory of equivalent Python objects.
    """

    def __init__(self, convert: Callable[[Sequence[str]], Sequence[bytes]]):
        self._convert = convert
        self._memo = CACHE_SCHEMA.empty_table()

    def __call__(self, texts: Texts) -> Texts:
        if self._memo.nbytes > MEMO_BYTES:
            self._memo = CACHE_SCHEMA.empty_table()
        chunks, chunk_offsets = _split_into_chunks(texts)
        encoded = chunks.dictionary_encode()
        converted = Texts.of(self._results(encoded.dictionary).take(encoded.indices))
        return Texts(converted.data, converted.offsets[chunk_offsets])

    def _results(self, unique_chunks: pa.Array) -> pa.Array:
        """Return each chunk's result. Cached keys are looked up in the input, so the cache needs no hash table."""
        positions = pc.index_in(self._memo["chunk"], unique_chunks)
        hits = positions.drop_null().to_numpy()
        results = self._memo["result"].filter(positions.is_valid()).chunks
        misses = np.delete(np.arange(len(unique_chunks)), hits)
        if len(misses):
            results.append(self._learn(unique_chunks.take(misses)))
        input_order = np.argsort(np.concatenate([hits, misses]))
        return (
            pa.chunked_array(results, pa.large_binary())
            .combine_chunks()
            .take(input_order)
        )

    def _learn(self, chunks: pa.Array) -> pa.Array:
        batches = (
            chunks.slice(start, CHUNKS_PER_CALL).to_pylist()
            for start in range(0, len(chunks), CHUNKS_PER_CALL)
        )
        results = pa.concat_arrays(
            [pa.array(self._convert(batch), pa.large_binary()) for batch in batches]
        )
        self._memo = pa.concat_tables(
            [self._memo, pa.table([chunks, results], schema=CACHE_SCHEMA)]
        )
        return results


def _pre_tokenize(splitter: Tokenizer, text: str) -> list[str]:
    normalised = (
        text if splitter.normalizer is None else splitter.normalizer.normalize_str(text)
    )
    return [word for word, _ in splitter.pre_tokenizer.pre_tokenize_str(normalised)]


def infer_plain_word_rules(
    splitter: Tokenizer, added_tokens: Iterable[str]
) -> tuple[re.Pattern, list[str]]:
    """Infer the fast-path pattern and symbol table for words made of letters and an optional leading space.

    The pattern matches nothing if the splitter splits between letters or an added token is such a word.
    """
    symbols = ["".join(_pre_tokenize(splitter, chr(code))) for code in range(256)]
    probes = [PLAIN_LETTERS, f" {PLAIN_LETTERS[::-1]}"]
    is_one_word = all(
        _pre_tokenize(splitter, probe) == [probe.translate(symbols)] for probe in probes
    )
    pattern = re.compile(f" ?[{PLAIN_LETTERS}]+")
    is_safe = is_one_word and not any(map(pattern.fullmatch, added_tokens))
    return pattern if is_safe else re.compile(NO_MATCH), symbols


def _split_into_chunks(texts: Texts) -> tuple[pa.Array, np.ndarray]:
    """Split before ASCII whitespace that follows non-whitespace, and before clause punctuation after a letter."""
    data, is_space = texts.data, texts.is_space()
    may_end_space = data <= ord(" ")
    may_end_space[1:] |= (data[1:] >= 0x80) & texts.is_any_of(
        bytes(UNICODE_SPACE_BYTES)
    )[:-1]
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[1:-1] = (
        is_space[1:] & ~may_end_space[:-1]
        | texts.is_any_of(CLAUSE_PUNCTUATION)[1:] & is_letter[:-1]
    )
    is_boundary[texts.offsets] = True
    offsets = np.flatnonzero(is_boundary)
    chunks = pa.Array.from_buffers(
        pa.large_string(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
    return chunks, np.searchsorted(offsets, texts.offsets)
