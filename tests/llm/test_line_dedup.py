"""Test line deduplication against an in-memory reference, and removal of duplicate passages embedded in lines."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tablewright.llm import jobs
from tablewright.llm.line_dedup import (
    DedupUnitConfig,
    remove_spans,
    remove_duplicate_spans,
)
from tests.llm.samples import DOCS_SCHEMA, generate_text
from tests.support import assert_rows


def deduplicate_and_check_offsets(
    table, texts: list[str], config: DedupUnitConfig = DedupUnitConfig()
) -> list[str]:
    """Return the deduplicated texts, asserting that the reported offsets account for every change."""
    rows = (
        remove_duplicate_spans(
            table(DOCS_SCHEMA, list(enumerate(texts))[::-1]).repartition(3), config
        )
        .orderBy("doc_id")
        .collect()
    )
    for original, row in zip(texts, rows, strict=True):
        removed_offsets = {
            offset for start, end in row.removed for offset in range(start, end)
        }
        assert row.text == "".join(
            char
            for offset, char in enumerate(original)
            if offset not in removed_offsets
        )
        assert row.removed_chars == len(removed_offsets)
    return [row.text for row in rows]


@pytest.mark.parametrize(
    ("text", "spans", "expected"),
    [
        ("aa\nXX\nbb", [(3, 5)], "aa\nbb"),
        ("aa XX\nbb", [(3, 5)], "aa\nbb"),
        ("aa\nXX bb", [(3, 5)], "aa\nbb"),
        ("XX\naa\nXX", [(6, 8), (0, 2)], "aa"),
        ("aa XX XX\nXX bb", [(3, 8), (6, 8), (9, 11)], "aa bb"),
    ],
)
def test_span_removal_drops_one_adjacent_separator(text, spans, expected):
    assert remove_spans(text, spans)[0] == expected


def test_keeps_first_occurrence_of_duplicate_lines(table, no_broadcasts):
    rng = random.Random(4)
    lines = [generate_text(seed, rng.randint(1, 6)) for seed in range(150)] + [
        "Tous droits réservés"
    ] * 75
    transforms = [str, str.upper, lambda line: line.replace(" ", " \t")]
    docs = [
        [rng.choice(transforms)(line) for line in rng.choices(lines, k=6)]
        for _ in range(120)
    ]
    doc_frequency = Counter(
        words for doc in docs for words in {tuple(line.lower().split()) for line in doc}
    )
    seen, expected = set(), []
    for doc in docs:
        retained_lines = []
        for line in doc:
            words = tuple(line.lower().split())
            retained_lines += (
                [line]
                if (len(words) < 2 and doc_frequency[words] < 5) or words not in seen
                else []
            )
            seen.add(words)
        expected.append("\n".join(retained_lines))
    assert (
        deduplicate_and_check_offsets(
            table,
            ["\n".join(doc) for doc in docs],
            DedupUnitConfig(min_words=2, window_words=None),
        )
        == expected
    )


def test_removes_short_lines_with_high_document_frequency_by_default(
    spark, table, tmp_path
):
    # Synthetic boilerplate for this test.
    boilerplate = f"{generate_text(1, 9)}\nAll rights reserved.\nMenu"
    rare_line = "Thank you."
    repeated_lines = "\n".join(["la la"] * 6)
    bodies = [
        f"{generate_text(10 + id_, 40)}\n{rare_line if id_ else repeated_lines}"
        for id_ in range(5)
    ]
    # The last row is duplicated and must count only once toward document frequency.
    ids = [0, 1, 2, 3, 4, 4]
    docs = table(DOCS_SCHEMA, [(id_, f"{bodies[id_]}\n{boilerplate}") for id_ in ids])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (id_, bodies[id_] if id_ else f"{bodies[id_]}\n{boilerplate}") for id_ in ids
    ]
    result = jobs.repeated_passages(spark, str(tmp_path))
    assert_rows(
        result.select("doc_id", "text", "has_repeats"),
        [(id_, text, id_ > 0) for id_, text in expected],
    )
    assert_rows(corpus_pipeline.cut_repeated_passages(spark, docs, "unused"), expected)


def test_paragraph_mode_compares_whole_paragraphs(table):
    texts = ["a b\nc d\n\ne f", "a b\nx y\n\nA B C D\n \ng h"]
    assert deduplicate_and_check_offsets(
        table, texts, DedupUnitConfig("paragraph", min_words=1, window_words=None)
    ) == [texts[0], "a b\nx y\n\ng h"]


def test_detects_duplicate_passage_at_any_offset(table):
    rng = random.Random(8)
    passages = [
        generate_text(seed, rng.randint(47, 90)).split() for seed in range(40)
    ] * 3
    base_docs = [generate_text(seed, 80).split() for seed in range(100, 220)]
    offsets = rng.choices(range(81), k=120)
    docs = [
        [*base[:offset], *passage, *base[offset:]]
        for base, passage, offset in zip(base_docs, passages, offsets)
    ]
    texts = ["".join(word + rng.choice("      \n") for word in words) for words in docs]
    results = deduplicate_and_check_offsets(table, [*texts, texts[0].strip()])
    assert results[:40] == texts[:40] and results[-1] == ""
    for result, base, passage in zip(results[40:], base_docs[40:], passages[40:]):
        assert [word for word in result.split() if word not in passage] == base
        assert not set(passage[15:-15]) & set(result.split())


def test_removes_duplicate_passage_at_exact_boundaries(table, no_broadcasts):
    rng, texts, expected = random.Random(5), [], []
    for seed in range(0, 300, 10):
        passage = generate_text(seed, rng.randint(47, 90))
        prefix = generate_text(seed + 1, rng.randint(1, 20))
        suffix = generate_text(seed + 2, rng.randint(1, 20))
        unique = [generate_text(seed + i, rng.randint(1, 40)) for i in range(3, 9)]
        # The extended duplicate has a prefix and suffix that the first occurrence of the passage lacks.
        extended = f"{prefix} {passage} {suffix}"
        texts += [
            f"{unique[0]} {passage}",
            f"{unique[1]} {extended} {unique[2]}",
            f"{unique[3]} {extended.upper()} {unique[4]}",
        ]
        expected += [
            f"{unique[0]} {passage}",
            f"{unique[1]} {prefix} {suffix} {unique[2]}",
            f"{unique[3]} {unique[4]}",
        ]
        texts.append(f"{extended} {unique[5]} {passage}")
        expected.append(unique[5])
    assert deduplicate_and_check_offsets(table, texts) == expected


def test_edge_case_documents_without_duplicate_spans_are_unchanged(awkward_docs):
    result = remove_duplicate_spans(awkward_docs)
    assert_rows(
        result.drop("removed", "removed_chars"), awkward_docs.drop("removed").collect()
    )
    assert_rows(result.select("removed", "removed_chars").distinct(), [([], 0)])


def test_null_ranks_sort_last_and_ties_keep_one_occurrence(table):
    line = generate_text(1, 25)
    result = remove_duplicate_spans(
        table(
            DOCS_SCHEMA, [(None, f"null\n{line}"), (5, f"a\n{line}"), (5, f"b\n{line}")]
        )
    ).collect()
    assert [row.doc_id for row in result if line in row.text] == [5]


def test_empty_input_returns_no_rows(no_docs):
    assert remove_duplicate_spans(no_docs).collect() == []
