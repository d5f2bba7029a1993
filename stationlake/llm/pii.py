"""PII detection and redaction for email addresses, IP addresses, card numbers and phone numbers.

Strict patterns with validation find definite matches. Loose patterns generate additional, possibly overlapping
candidates, such as obfuscated addresses and national phone numbers. Boosted trees score each candidate on its format
and context, and it is accepted if its calibrated probability meets the threshold for its kind.

Detection, including tree inference, is a single column expression. It runs row by row in the JVM without a shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.json_values import let
from stationlake.llm import spans
from stationlake.llm.boosting import BoostedTrees, fit_boosted_trees, tree_from_lists
from stationlake.llm.calibration import Calibration, fit_calibration, logistic
from stationlake.llm.corpus import text_or_empty
from stationlake.llm.pii_formats import (
    ANY_HINT,
    GENERATORS,
    KINDS,
    CandidateGenerator,
    extract_features,
    passes_validation,
)

MAX_CANDIDATES = 100_000

_FOLDS = 4
_UNREACHABLE_THRESHOLD = 2.0


def _extract_candidates(
    text: Column,
    generators: Sequence[CandidateGenerator],
    build_fn: Callable[[Column, Column], Column],
) -> Column:
    """Return an array of ``build_fn(generator, match)`` for every match of every generator."""
    entries = (
        [F.lit(value).alias(name) for name, value in generator._asdict().items()]
        for generator in generators
    )
    configs = F.array(*map(F.struct, entries))

    def generate(generator: Column) -> Column:
        return F.transform(
            spans.matches(text, generator["pattern"]),
            lambda match: build_fn(generator, match),
        )

    return F.flatten(
        F.transform(
            F.filter(configs, lambda generator: F.rlike(text, generator["hint"])),
            generate,
        )
    )


def _sorted_by(items: Column, key_fn: Callable[[Column], Sequence[Column]]) -> Column:
    return F.sort_array(
        F.transform(items, lambda item: F.struct(*key_fn(item), item.alias("item")))
    )["item"]


@dataclass(frozen=True)
class Detector:
    """A PII detector consisting of boosted trees, their calibration and a probability threshold per kind."""

    trees: BoostedTrees
    calibration: Calibration
    thresholds: dict[str, float]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the detector as one JSON line to the new directory ``path``, to redact later batches consistently."""
        line = json.dumps(
            {
                "trees": self.trees.trees,
                "calibration": self.calibration,
                "thresholds": self.thresholds,
            }
        )
        spark.range(1, numPartitions=1).select(F.lit(line)).write.text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Detector:
        """Load a detector written by ``save``."""
        payload = json.loads(spark.read.text(path).first().value)
        trees = BoostedTrees([tree_from_lists(tree) for tree in payload["trees"]])
        return cls(trees, Calibration(*payload["calibration"]), payload["thresholds"])

    def _judged(self, generator: Column, match: Column) -> Column:
        kind = generator["kind"]
        strict = generator["strict"]
        threshold = F.create_map(
            *(F.lit(part) for entry in self.thresholds.items() for part in entry)
        )[kind]
        meets_threshold = (
            self.calibration.probability(
                self.trees.margin(extract_features(kind, match))
            )
            >= threshold
        )
        span = F.struct(
            kind.alias("kind"),
            *(match[key].alias(key) for key in ("start", "end")),
            strict.alias("strict"),
        )
        return F.when(
            F.when(strict, passes_validation(kind, match["value"])).otherwise(
                meets_threshold
            ),
            span,
        )

    def find(self, text: Column | str = "text") -> Column:
        """Return the PII spans in a text of any length, as an array of ``kind``, ``start``, ``end`` and ``strict``.

        Spans are sorted by start, then by kind in ``KINDS`` order. Offsets are in code points and ends are
        exclusive. Strict spans are always kept; a non-strict span is dropped if another span contains it.
        Null and empty texts have no spans.
        """

        def drop_contained_spans(sorted_spans: Column) -> Column:
            return let(
                spans.running_max_ends(sorted_spans),
                lambda max_ends: F.filter(
                    sorted_spans,
                    lambda span, i: span["strict"] | (span["end"] > max_ends[i]),
                ),
            )

        content = text_or_empty(text)
        accepted = F.filter(
            _extract_candidates(content, GENERATORS, self._judged),
            lambda span: span.isNotNull(),
        )
        pruned = let(
            _sorted_by(
                accepted, lambda span: (span["start"], -span["end"], ~span["strict"])
            ),
            drop_contained_spans,
        )
        ordered = _sorted_by(
            pruned,
            lambda span: (
                span["start"],
                F.array_position(F.lit(list(KINDS)), span["kind"]),
            ),
        )
        return F.when(content.rlike(ANY_HINT), ordered).otherwise(F.array())

    def redact(self, text: Column | str = "text") -> Column:
        """Replace each PII span with a placeholder such as ``[EMAIL]``, leaving other text and nulls unchanged."""
        original = F.col(text) if isinstance(text, str) else text

        def build_placeholder(span: Column) -> Column:
            return F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))

        return let(
            self.find(original),
            lambda pii_spans: spans.replace(original, pii_spans, build_placeholder),
        )


def _select_threshold(
    probabilities: np.ndarray,
    positives: np.ndarray,
    negatives: np.ndarray,
    precision: float,
) -> float:
    """Return the lowest threshold in [0.5, 0.99] that achieves ``precision``, or an unreachable one if none does."""
    for threshold in np.linspace(0.5, 0.99, 50).tolist():
        true_pos = positives[probabilities >= threshold].sum()
        false_pos = negatives[probabilities >= threshold].sum()
        if true_pos and true_pos >= precision * (true_pos + false_pos):
            return threshold
    return _UNREACHABLE_THRESHOLD


def train(
    examples: DataFrame, precision: float = 0.99, max_candidates: int = MAX_CANDIDATES
) -> Detector:
    """Fit a detector to ``examples``: rows of ``text`` and ground-truth ``spans`` (``kind``, ``start``, ``end``).

    Candidates are aggregated by feature vector, and at most ``max_candidates`` distinct ones are sampled by hash.
    A quarter of the texts is held out to calibrate the trees and tune each kind's threshold to the target
    ``precision``. A kind that cannot reach the target, or has no examples, falls back to strict matches only.
    """

    def label_candidate(generator: Column, match: Column) -> Column:
        def is_exact_match(span: Column) -> Column:
            return (
                (span.kind == generator.kind)
                & (span.start == match.start)
                & (span.end == match.end)
            )

        is_positive = F.exists("spans", is_exact_match).eqNullSafe(True)
        features = extract_features(generator.kind, match)
        return F.struct(
            generator.kind.alias("kind"),
            features.alias("features"),
            is_positive.alias("right"),
        )

    labelled = _extract_candidates(
        text_or_empty(), [gen for gen in GENERATORS if not gen.strict], label_candidate
    )
    candidates = examples.select(
        (F.crc32(text_or_empty()) % _FOLDS == 0).alias("held_out"), F.inline(labelled)
    )
    keys = ("features", "held_out", "kind")
    label_counts = candidates.groupBy(*keys).agg(
        F.count_if("right"), F.count_if(~F.col("right"))
    )
    rows = label_counts.orderBy(F.xxhash64(*keys)).limit(max_candidates).collect()
    if not rows:
        return Detector(
            BoostedTrees([]),
            Calibration(),
            dict.fromkeys(KINDS, _UNREACHABLE_THRESHOLD),
        )
    features, held_out, kinds, positives, negatives = map(
        np.array, zip(*rows, strict=True)
    )
    trees = fit_boosted_trees(
        features[~held_out], positives[~held_out], negatives[~held_out]
    )
    margins = trees.margins(features)
    calibration = fit_calibration(
        np.column_stack([margins, positives, negatives])[held_out]
    )
    outcomes = np.array(
        [
            logistic(margins * calibration.slope + calibration.intercept),
            positives,
            negatives,
        ]
    )
    thresholds = {
        kind: _select_threshold(*outcomes[:, held_out & (kinds == kind)], precision)
        for kind in KINDS
    }
    return Detector(trees, calibration, thresholds)


def redact_documents(docs: DataFrame, detector: Detector) -> DataFrame:
    """Redact the text of every row in ``docs``, updating ``n_chars`` (if present) where the text changed."""
    rows = docs.select(F.struct("*").alias("row"), detector.redact().alias("redacted"))
    row = F.col("row").withField("text", F.col("redacted"))
    if "n_chars" in docs.columns:
        length = F.length("redacted").cast(docs.schema["n_chars"].dataType)
        changed = F.col("redacted") != F.col("row.text")
        row = row.withField(
            "n_chars", F.when(changed, length).otherwise(F.col("row.n_chars"))
        )
    return rows.select(row.alias("row")).select("row.*")
