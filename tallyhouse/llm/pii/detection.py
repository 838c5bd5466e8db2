"""Selects the spans to redact: all valid rule matches, plus candidates that reach the model's threshold."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import (
    let,
    quoted_col,
    running,
    clean_text_col,
    with_struct_fields,
)
from tallyhouse.llm.pii.boosting import (
    BoostedTrees,
    logistic,
    fit_platt_scaling,
    threshold_for_precision,
)
from tallyhouse.llm.pii.features import feature_vector
from tallyhouse.llm.pii.patterns import (
    CANDIDATE_PATTERNS,
    PII_KINDS,
    RULES,
    find_matches,
    passes_rule,
)
from tallyhouse.llm.spans import redact_spans

HOLDOUT_MODULUS = 4


@dataclass(frozen=True)
class SpanModel:
    """A span classifier: boosted trees, Platt scaling coefficients, and a probability threshold per PII kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    def probability(self, match: Column) -> Column:
        """Return the calibrated probability that a candidate is PII of its kind."""
        margin = let(feature_vector(match), self.trees.margin_of)
        return 1 / (1 + F.exp(-self.slope * margin - self.intercept))

    def threshold(self, kind: Column) -> Column:
        """Return the minimum probability at which a candidate of this kind is redacted."""
        return F.coalesce(
            *(
                F.when(kind == name, threshold)
                for name, threshold in self.thresholds.items()
            )
        )


def fit_span_model(
    examples: DataFrame,
    *,
    max_candidates: int = 20_000,
    precision: float = 0.95,
    trees: int = 40,
    depth: int = 5,
    rate: float = 0.5,
) -> SpanModel:
    """Train on texts with ground-truth ``spans``. A candidate is positive if its kind, start and end match a span.

    At most ``max_candidates`` are sampled, from texts in random order. Candidates from a quarter of the texts are
    held out to calibrate the trees and to find the lowest threshold per kind that reaches ``precision``.
    """

    def label_match(match: Column) -> Column:
        def is_exact_match(span: Column) -> Column:
            return (
                (span["kind"] == match["kind"])
                & (span["start"] == match["start"])
                & (span["end"] == match["end"])
            )

        label = F.coalesce(F.exists("spans", is_exact_match), F.lit(False))
        return F.struct(feature_vector(match).alias("features"), label.alias("right"))

    texts = examples.select(clean_text_col("text").alias("text"), "spans").repartition(
        "text"
    )
    candidates = texts.select(
        F.xxhash64("text").alias("lot"),
        F.inline(
            F.transform(find_matches(F.col("text"), CANDIDATE_PATTERNS), label_match)
        ),
    )
    sample = candidates.orderBy(*candidates.columns).limit(max_candidates).collect()
    text_hashes, features, labels = (
        np.array([row[name] for row in sample]) for name in candidates.columns
    )
    holdout = text_hashes % HOLDOUT_MODULUS == 0
    if len(set(zip(holdout.tolist(), labels.tolist()))) < 4:
        raise ValueError(
            "too few examples: both right and wrong candidates are needed to train and to calibrate"
        )

    ensemble = BoostedTrees.fit(
        features[~holdout], labels[~holdout], trees, depth, rate
    )
    margins = ensemble.margins(features[holdout])
    slope, intercept = fit_platt_scaling(margins, labels[holdout])
    probabilities = logistic(slope * margins + intercept)
    kind_masks = features[holdout, : len(PII_KINDS)].T > 0
    thresholds = [
        threshold_for_precision(probabilities[mask], labels[holdout][mask], precision)
        for mask in kind_masks
    ]
    return SpanModel(ensemble, slope, intercept, dict(zip(PII_KINDS, thresholds)))


def detect_pii_spans(text: Column, model: SpanModel) -> Column:
    """Return the PII spans in a text, sorted by kind (in ``PII_KINDS`` order) and then by position.

    Each span has ``kind``, ``start``, ``end``, ``by_rule`` and ``probability`` (1 for rule matches). Rule spans are
    always kept. A candidate contained in another selected span is dropped; among spans with the same offsets, a
    rule match takes precedence, then the highest probability.
    """

    def score_match(match: Column) -> Column:
        by_rule = match["pattern"] < len(RULES)
        probability = F.when(by_rule, passes_rule(match).cast("double")).otherwise(
            model.probability(match)
        )
        return F.struct(
            match["kind"],
            match["start"],
            match["end"],
            by_rule.alias("by_rule"),
            probability.alias("probability"),
        )

    def drop_nested(spans: Column) -> Column:
        def should_keep(span: Column, prev_max_end: Column) -> Column:
            return span["by_rule"] | (span["end"] > F.coalesce(prev_max_end, F.lit(0)))

        max_ends = running(spans["end"], F.greatest)
        return let(
            max_ends,
            lambda ends: F.filter(
                spans, lambda span, i: should_keep(span, F.get(ends, i - 1))
            ),
        )

    scored = F.transform(
        let(text, lambda bound: find_matches(bound, RULES + CANDIDATE_PATTERNS)),
        score_match,
    )
    selected = F.filter(
        scored, lambda span: span["probability"] >= model.threshold(span["kind"])
    )
    by_position = _sort_spans(
        selected, lambda s: [s["start"], -s["end"], ~s["by_rule"], -s["probability"]]
    )
    return _sort_spans(
        let(by_position, drop_nested),
        lambda s: [F.array_position(F.lit(list(PII_KINDS)), s["kind"])],
    )


def find_personal_data(
    docs: DataFrame, model: SpanModel, *, text_col: str = "text"
) -> DataFrame:
    """Add a ``pii_spans`` column by applying :func:`detect_pii_spans` to each full text, in one pass with no shuffle.

    Null or empty texts have no spans. Detection uses only the row's text, so nulls in other columns and duplicate
    rows have no effect. An existing ``pii_spans`` column is replaced, and empty input gives empty output.
    """
    return with_struct_fields(
        docs,
        F.struct(detect_pii_spans(clean_text_col(text_col), model).alias("pii_spans")),
    )


def redact_personal_data(
    docs: DataFrame, model: SpanModel, *, text_col: str = "text"
) -> DataFrame:
    """Replace PII in each text with a tag such as ``[EMAIL]``. Null texts and other columns are unchanged."""
    redacted = let(
        clean_text_col(text_col),
        lambda text: let(
            detect_pii_spans(text, model), lambda spans: redact_spans(text, spans)
        ),
    )
    return docs.withColumn(text_col, F.when(quoted_col(text_col).isNotNull(), redacted))


def _sort_spans(spans: Column, key_fn: Callable[[Column], list[Column]]) -> Column:
    """Sort spans by the keys from ``key_fn``, breaking ties by the spans' own fields."""
    return F.sort_array(
        F.transform(
            spans, lambda span: F.struct(F.struct(*key_fn(span)), span.alias("span"))
        )
    )["span"]
