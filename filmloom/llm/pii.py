"""Finding and redacting personal data, with SQL functions alone.

Unmistakable formats are always redacted. For the rest, generators propose anything of a likely shape, boosted trees
score each proposal by its format and context, and a threshold per kind, calibrated on held-out examples, decides.
Spark ML fits the trees; they are applied as one SQL expression.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmloom.errors import FilmloomError
from filmloom.llm.columns import text_or_empty, with_computed_columns
from filmloom.llm.pii_candidates import BASE_PATTERNS, with_candidates
from filmloom.llm.spans import concat_and_sort_spans, drop_covered_spans, redacted
from filmloom.sources.workspace import pin


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Up to ``max_examples`` candidates are sampled by hash; a third are held out for calibration.

    Each threshold minimises the cost on the holdout set, where a false negative costs ``miss_cost`` false positives.
    """

    max_examples: int = 200_000
    trees: int = 20
    depth: int = 6
    learning_rate: float = 0.3
    miss_cost: float = 2.0


@dataclass(frozen=True)
class PiiDetector:
    """A trained model. ``margin`` scores a feature array ``f`` in SQL; kinds without a threshold are never redacted."""

    margin: str
    thresholds: Mapping[str, float]

    def accepted(self) -> Column:
        """Return the ``candidates`` whose ``features`` score at or above the threshold for their kind."""
        threshold_map = F.create_map(
            *[F.lit(value) for entry in self.thresholds.items() for value in entry]
        )
        threshold_map = threshold_map.cast("map<string, double>")
        scores = F.expr(f"transform(features, f -> {self.margin})")
        accepted_spans = F.zip_with(
            "candidates",
            scores,
            lambda span, score: F.when(score >= threshold_map[span["kind"]], span),
        )
        return F.array_compact(accepted_spans)


def train_detector(
    labelled_texts: DataFrame, config: TrainingConfig = TrainingConfig()
) -> PiiDetector:
    """Train and calibrate on ``text`` and its ground-truth ``spans`` (kind, start, end), treating nulls as empty.

    A candidate is positive if it exactly matches a ground-truth span. The train/holdout split is grouped by text.
    """
    texts_with_candidates = with_candidates(
        labelled_texts.select(text_or_empty("text").alias("text"), "spans")
    )
    exploded = texts_with_candidates.select(
        "text", "spans", F.inline(F.arrays_zip("candidates", "features"))
    )
    examples = exploded.selectExpr(
        "xxhash64(text) AS draw",
        "candidates.kind",
        "candidates.start",
        "features AS f",
        """double(coalesce(exists(spans, s ->
            s.kind = candidates.kind AND s.start = candidates.start AND s.end = candidates.end), false)) AS label""",
    )
    sample = pin(examples.orderBy("draw", "kind", "start").limit(config.max_examples))
    is_holdout = F.pmod("draw", F.lit(3)) == 0
    training_set = sample.filter(~is_holdout).select(
        array_to_vector(F.col("f")).alias("features"), "label"
    )
    if training_set.isEmpty():
        raise FilmloomError("The labelled texts hold no candidates to learn from.")
    classifier = GBTClassifier(
        maxIter=config.trees,
        maxDepth=config.depth,
        stepSize=config.learning_rate,
        seed=0,
    )
    margin = _build_margin_sql(classifier.setMinInstancesPerNode(3).fit(training_set))
    holdout_scores = sample.filter(is_holdout).selectExpr(
        "kind", "label", f"transform(array(f), f -> {margin})[0] AS score"
    )
    return PiiDetector(margin, _calibrate_thresholds(holdout_scores, config.miss_cost))


def find_personal_data(documents: DataFrame, detector: PiiDetector) -> DataFrame:
    """Return ``doc_id``, ``base_spans``, all PII ``spans`` and the ``redacted`` text for each row.

    Base spans are matches of ``BASE_PATTERNS`` and are always included. An accepted candidate is added unless another
    span contains it. Null text is treated as empty, and texts are scanned in full regardless of length. Rows are
    processed independently with no shuffle, so null and duplicate ids pass through. Other columns are ignored.
    """
    text = F.col("text")
    texts_with_candidates = with_candidates(
        documents.select("doc_id", text_or_empty("text").alias("text"))
    )
    classified = with_computed_columns(
        texts_with_candidates,
        base_spans=concat_and_sort_spans(
            *[pattern.spans(text) for pattern in BASE_PATTERNS]
        ),
        accepted=detector.accepted(),
    )
    base_spans = F.col("base_spans")
    detections = with_computed_columns(
        classified,
        spans=concat_and_sort_spans(
            base_spans, drop_covered_spans(F.col("accepted"), base_spans)
        ),
    )
    return detections.select(
        "doc_id",
        "base_spans",
        "spans",
        redacted(text, F.col("spans")).alias("redacted"),
    )


def _calibrate_thresholds(
    holdout_scores: DataFrame, miss_cost: float
) -> dict[str, float]:
    """Return the minimum-cost threshold per kind, midway between the lowest accepted and highest rejected scores."""
    gains = holdout_scores.groupBy("kind", "score").agg(
        F.sum(F.col("label") * (miss_cost + 1) - 1).alias("gain")
    )
    score_window = Window.partitionBy("kind").orderBy(F.desc("score"))
    next_score = F.coalesce(
        F.lead("score").over(score_window), F.least("score", F.lit(0.0))
    )
    thresholds = gains.select(
        "kind",
        F.sum("gain").over(score_window).alias("gain"),
        ((F.col("score") + next_score) / 2).alias("cut"),
    )
    return dict(
        sorted(
            thresholds.filter("gain > 0")
            .groupBy("kind")
            .agg(F.max(F.struct("gain", "cut"))["cut"])
            .collect()
        )
    )


def _build_margin_sql(model: GBTClassificationModel) -> str:
    """Build a SQL expression for the weighted sum of the trees by parsing their ``toDebugString`` output."""

    def parse_node(lines: Iterator[str]) -> str:
        line = next(lines).strip()
        if line.startswith("Predict: "):
            return f"{float(line.removeprefix('Predict: '))!r}D"
        feature_index, threshold = re.fullmatch(
            r"If \(feature (\d+) <= (\S+)\)", line
        ).groups()
        left_sql = parse_node(lines)
        _ = next(lines)
        right_sql = parse_node(lines)
        return (
            f"if(f[{feature_index}] <= {float(threshold)!r}D, {left_sql}, {right_sql})"
        )

    tree_exprs = [
        parse_node(iter(tree.toDebugString.splitlines()[1:])) for tree in model.trees
    ]
    return " + ".join(
        f"{weight!r}D * {tree_expr}"
        for weight, tree_expr in zip(model.treeWeights, tree_exprs)
    )
