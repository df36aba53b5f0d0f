"""Detect and redact PII by classifying high-recall regex candidates with gradient-boosted trees.

The patterns in :mod:`~skylag.llm.pii_candidates` match many spans that are not PII. An MLlib gradient-boosted tree
model scores each candidate on format and context features, and per-kind thresholds calibrated on held-out labels
determine which are selected. Only the candidates are shuffled and scored, entirely within the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylag.errors import NoDataError
from skylag.files import Folder
from skylag.llm.documents import (
    ROW_KEY,
    attach_results,
    select_with_row_key,
    text_or_empty,
)
from skylag.llm.pii_candidates import KINDS, generate_candidates
from skylag.llm.spans import redact_spans, collect_spans_by_document
from skylag.session import materialize, scratch_scope

_SCORE_BINS = 100
_EXAMPLES_PER_TASK = 10_000


@dataclass(frozen=True)
class PiiModel:
    """A gradient-boosted tree classifier with a minimum score threshold for each kind of PII."""

    trees: GBTClassificationModel
    thresholds: Mapping[str, float]

    def find(self, docs: DataFrame) -> DataFrame:
        """Add ``personal_data``: each text's PII spans (kind, start, end, certain, score), with code point offsets.

        ``certain`` spans (well-formed email addresses, IPv4 addresses, card numbers and international phone numbers)
        are always included. Other spans are included if they meet their threshold and are not contained in another
        included span.

        Null or empty text yields an empty list. Texts are never truncated. Spans with the same start follow the order
        of ``KINDS``. Duplicate rows get the same list, and empty input yields empty output. An existing
        ``personal_data`` column is overwritten; all other columns pass through.
        """
        threshold = F.create_map(
            *(F.lit(part) for entry in self.thresholds.items() for part in entry)
        )[F.col("kind")]
        scored = materialize(
            _score_candidates(
                self.trees, generate_candidates(select_with_row_key(docs))
            )
        )
        outermost_first = (
            "start",
            F.desc("end"),
            F.desc("certain"),
            F.desc("score"),
            "kind",
        )
        preceding_window = (
            Window.partitionBy(*ROW_KEY)
            .orderBy(*outermost_first)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        max_preceding_end = F.max("end").over(preceding_window)
        selected = (
            scored.filter(F.col("certain") | (F.col("score") >= threshold))
            .withColumn(
                "is_covered",
                F.coalesce(max_preceding_end >= F.col("end"), F.lit(False)),
            )
            .filter("certain OR NOT is_covered")
        )
        annotated = attach_results(
            docs,
            collect_spans_by_document(
                selected, KINDS, ("certain", "score"), "personal_data"
            ),
        )
        return annotated.withColumn(
            "personal_data", F.coalesce("personal_data", F.array())
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Run :meth:`find` and replace each span in ``text`` with a tag like ``<EMAIL>``; overlaps share one tag."""
        return self.find(docs).withColumn(
            "text", redact_spans(text_or_empty(), F.col("personal_data"))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory that does not already contain one.

        The thresholds are written last so that a partially saved model cannot be loaded.
        """
        self.trees.save(f"{path}/trees")
        Folder(spark, path).create_json("thresholds.json", dict(self.thresholds))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PiiModel:
        thresholds = Folder(spark, path).read_json("thresholds.json")
        return cls(GBTClassificationModel.load(f"{path}/trees"), thresholds)


def train_pii_model(
    labelled: DataFrame,
    max_examples: int = 200_000,
    n_trees: int = 16,
    depth: int = 6,
    false_negative_cost: float = 2.0,
) -> PiiModel:
    """Train a model on texts whose ``spans`` (kind, start, end) label all of their PII.

    A candidate is positive if it exactly matches a labelled span. Candidates are downsampled to at most about
    ``max_examples``. Those from a quarter of the texts are held out, and each threshold is chosen to minimize the cost
    on that set, with one false negative weighted as ``false_negative_cost`` false positives.
    """
    is_positive = F.exists(
        "spans",
        lambda span: _span_key(span) == _span_key(F.struct("kind", "start", "end")),
    )
    with scratch_scope(labelled.sparkSession):
        candidates = materialize(
            generate_candidates(select_with_row_key(labelled, "spans"))
            .withColumn("label", is_positive)
            .drop("spans")
        )
        n_candidates = candidates.count()
        examples = candidates.filter(
            F.pmod(F.hash(*ROW_KEY, "start"), F.lit(max(n_candidates, 1)))
            < max_examples
        )
        examples = examples.withColumn(
            "label", F.coalesce(F.col("label").cast("int"), F.lit(0))
        )
        is_held_out = F.pmod("row_hash", F.lit(4)) == 0
        training = examples.filter(~is_held_out).select(
            "label", array_to_vector(F.col("features")).alias("features")
        )
        if training.isEmpty():
            raise NoDataError("The labelled texts hold no candidates to train on.")
        n_partitions = min(n_candidates, max_examples) // _EXAMPLES_PER_TASK + 1
        classifier = GBTClassifier(
            maxIter=n_trees, maxDepth=depth, stepSize=0.5, minInstancesPerNode=3, seed=0
        )
        model = classifier.fit(training.coalesce(n_partitions))
        return PiiModel(
            model,
            _calibrate_thresholds(
                _score_candidates(model, examples.filter(is_held_out)),
                false_negative_cost,
            ),
        )


def _span_key(span: Column) -> Column:
    return F.concat_ws(":", span["kind"], span["start"], span["end"])


def _score_candidates(
    model: GBTClassificationModel, candidates: DataFrame
) -> DataFrame:
    scored = model.transform(
        candidates.withColumn("features", array_to_vector(F.col("features")))
    )
    return scored.select(
        *candidates.drop("features").columns,
        vector_to_array(F.col("probability"))[1].alias("score"),
    )


def _calibrate_thresholds(
    held_out: DataFrame, false_negative_cost: float
) -> dict[str, float]:
    """Return the minimum-cost threshold per kind. Ties resolve to the median, so a kind with no examples gets 0.5."""
    score_bin = F.least(F.floor(F.col("score") * _SCORE_BINS), F.lit(_SCORE_BINS - 1))
    counts = {kind: np.zeros((2, _SCORE_BINS)) for kind in KINDS}
    histogram = (
        held_out.filter("NOT certain").groupBy("kind", "label", score_bin).count()
    )
    for kind, label, bin_index, count in histogram.collect():
        counts[kind][label, bin_index] = count
    thresholds = {}
    for kind, (negatives, positives) in counts.items():
        threshold_costs = np.cumsum(false_negative_cost * positives - negatives)[:-1]
        min_cost_bins = np.flatnonzero(threshold_costs == threshold_costs.min())
        thresholds[kind] = (
            float(min_cost_bins[len(min_cost_bins) // 2] + 1) / _SCORE_BINS
        )
    return thresholds
