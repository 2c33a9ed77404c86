"""Synthetic text data for the corpus tests."""

import random
import re
import string

from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCS_SCHEMA = "doc_id bigint, text string"
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Output and temporary column names used by the operators.
CLASHING_NAMES = [
    *(
        "id",
        "row",
        "rank",
        "hash",
        "content",
        "size",
        "bucket",
        "label",
        "start",
        "length",
        "document",
        "a.b",
    ),
    *(
        "score",
        "kept",
        "n_tokens",
        "token_ids",
        "removed",
        "component_id",
        "_result",
        "_found",
        "_statistics",
    ),
    *("_salt", "_salts", "_hot_key", "_twin_0"),
]
FRAGMENTS = [
    *(" ", "  ", "\n", "\n\n", "\t", "\r\n", " ", " ", "　", "\x85", "\x1c", "\x00"),
    *(
        "the",
        "The",
        "a",
        "aaaa",
        "ing",
        "é",
        "é",
        "ß",
        "ΟΔΟΣ",
        "İ",
        "日本",
        "🙂",
        "12",
        "3",
    ),
    *(
        "'",
        "'s",
        "'re",
        "'ll",
        "l",
        ".",
        ",",
        "!?",
        "---",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|end",
        "</w>",
    ),
]
tricky_texts = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12
).map("".join)


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words that are almost always unique, both within a text and across seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdeéfghiklmnoprstu", k=rng.randint(5, 11)))
        for _ in range(n_words)
    )


def replace_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CLASHING_NAMES if name not in df.columns}
    )


EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "One"),
    (5, "oNE"),
    (6, generate_text(6, 60)),
    (6, generate_text(6, 60)),
    (7, generate_text(7, 40)),
    (7, "Another text under the same id."),
    (None, "A text without an id."),
    (None, None),
    (-(2**62), "Ünïcode: ΟΔΟΣ İ 日本語。🙂 é <|endoftext|> it's\x00"),
    (2**62, generate_text(8, 150_000)),
    (9, "x" * 30_000),
]
