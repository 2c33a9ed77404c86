"""An interpretable quality classifier based on a small set of weighted rules over text statistics."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.corpus import sample_labelled_docs
from tablewright.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from tablewright.llm.text_statistics import STATISTICS, with_statistics
from tablewright.operators.tables import make_temp_column_name

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QualityModel:
    """A rule ensemble that scores documents using features from ``text_statistics``."""

    rules: RuleEnsemble

    def transform(self, docs: DataFrame, *, text_column: str = "text") -> DataFrame:
        """Append a ``score`` column with the probability of label 1, computed from the full text.

        Null texts are scored as empty texts, whose statistics are all 0. Rows are scored independently,
        including duplicates. Empty input produces empty output, and an existing ``score`` column is replaced.
        """
        stats_column = make_temp_column_name(docs, "statistics")
        docs_with_stats = with_statistics(docs, stats_column, text_column=text_column)
        return docs_with_stats.withColumn(
            "score", self.rules.probability(F.col(stats_column).getField)
        ).drop(stats_column)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_column: str = "quality",
    max_rows: int = 20_000,
    penalty: float = 1.0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Fit a quality model on the texts of at most ``max_rows`` labelled ids, selected by ``sample_labelled_docs``.

    Texts are not collected to the driver, only their statistics. A higher ``penalty`` yields fewer rules.
    Unless both classes are present, every text gets the same score, which is 0.5 if the training set is empty.
    """
    sample = with_statistics(
        sample_labelled_docs(
            docs, labels, label_column, max_rows, id_column, text_column
        )
    )
    collected = sample.select("statistics.*", "label").toArrow()
    training_data = collected.sort_by(
        [(name, "ascending") for name in collected.column_names]
    )
    features = {name: training_data[name].to_numpy() for name in STATISTICS}
    rules = fit_rule_ensemble(
        features, training_data["label"].to_numpy(), penalty=penalty
    )
    log.info("Log-odds of quality, from %d documents:\n%s", len(training_data), rules)
    return QualityModel(rules)
