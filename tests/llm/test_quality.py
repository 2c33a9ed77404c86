"""Text statistics, the sparse rule ensemble and its compiled form."""

import numpy as np
import pyarrow as pa
import pytest

from tablewright.llm.quality import fit_quality
from tablewright.llm.rule_ensemble import fit_rule_ensemble, lasso_logistic
from tablewright.llm.text_statistics import STATISTICS, compute_statistics
from tests.llm.samples import DOCS_SCHEMA, generate_text, with_clashing_columns

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_statistics_of_a_small_text():
    found = compute_statistics(
        pa.array(["", "Go go gö, 42!\nab | cdef.\nab | cdef.", "go go"])
    )
    shares = [count / 35 for count in (1, 2, 7, 2, 2, 1, 1, 2)]
    of_words = [10, 2.7, 0.7, 10 / 3, 0.2, 0.1, 0.4, 1 / 8, 1 / 3]
    assert [found[name][1] for name in STATISTICS] == pytest.approx(shares + of_words)
    assert [found[name][0] for name in STATISTICS] == [0] * len(STATISTICS)


def test_the_lasso_meets_its_optimality_conditions():
    random = np.random.default_rng(0)
    holds = random.random((30, 2000)) < 0.4
    labels = (
        random.random(2000) < 1 / (1 + np.exp(1 - 3 * holds[0] + 2 * holds[1]))
    ).astype(int)
    intercept, weights = lasso_logistic(holds, labels, penalty=25)
    errors = labels - 1 / (1 + np.exp(-intercept - weights @ holds))
    used = weights != 0
    assert (
        weights[0] > 2
        and weights[1] < -1
        and np.abs(weights[2:]).max() < 0.1
        and abs(errors.sum()) < 0.3
    )
    np.testing.assert_allclose(
        holds[used] @ errors, 25 * np.sign(weights[used]), rtol=0.011
    )
    assert np.abs(holds[~used] @ errors).max() <= 25


def test_a_conjunction_is_learned_from_noisy_labels_and_compiled(table):
    random = np.random.default_rng(1)
    points = random.random((3000, 4))
    unseen = random.random((1000, 4))

    def truth(rows: np.ndarray) -> np.ndarray:
        return (rows[:, 0] > 0.3) & (rows[:, 1] <= 0.6)

    labels = (truth(points) ^ (random.random(3000) < 0.05)).astype(int)
    rules = fit_rule_ensemble(dict(zip("abcd", points.T)), labels, penalty=10)
    strongest = max(rules.weights, key=lambda rule: abs(rules.weights[rule]))
    assert {(condition.feature, condition.above) for condition in strongest} >= {
        ("a", True),
        ("b", False),
    }
    assert len(rules.weights) <= 15
    scores = (
        table("a double, b double, c double, d double", unseen.tolist())
        .select(rules.probability())
        .collect()
    )
    assert np.mean((np.ravel(scores) >= 0.5) == truth(unseen)) > 0.99


def test_held_out_junk_is_told_from_prose(table):
    # Kinds of junk that are made up for the test.
    spoil = [
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: text[:9] * 40,
        lambda text: text.replace(" ", "|"),
    ]
    texts = [
        (
            spoil[n % 10](generate_text(n, 20 + n % 70))
            if n % 10 < 3
            else generate_text(n, 20 + n % 70)
        )
        for n in range(600)
    ]
    docs = table(DOCS_SCHEMA, enumerate(texts))
    model = fit_quality(
        docs, table(LABELS_SCHEMA, [(n, int(n % 10 >= 3)) for n in range(400)])
    )
    held_out = model.transform(docs.where("doc_id >= 400")).collect()
    assert all((row.score >= 0.5) == (row.doc_id % 10 >= 3) for row in held_out)


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(4, 1)],
        [(1, 0), (2, 0), (4, 1), (6, 1), (6, 0), (7, 1), (None, 1), (5, None)],
    ],
)
def test_any_labels_give_a_score_to_every_awkward_document(
    table, awkward_docs, no_docs, labels
):
    model = fit_quality(
        awkward_docs, with_clashing_columns(table(LABELS_SCHEMA, labels))
    )
    scores = [
        row.score for row in model.transform(awkward_docs).select("score").collect()
    ]
    assert len(scores) == awkward_docs.count() and all(
        0 < score < 1 for score in scores
    )
    assert labels or set(scores) == {0.5}
    assert model.transform(no_docs).collect() == []
