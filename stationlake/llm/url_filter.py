"""Rule-based URL filtering, with a fallback to character-level language models for URLs that match no rule.

The rules provide the training labels. One variable-order Markov model is trained on allowed URLs and another on
blocked URLs, both with Witten-Bell smoothing, which backs off to shorter contexts when data is sparse. A URL's
score is its per-character log-likelihood ratio. 20% of the labelled URLs are held out from training to calibrate
scores into probabilities. The models are stored as tables, and the pipeline runs as DataFrame operations.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.llm.calibration import fit_calibration
from stationlake.llm.corpus import assign_node_ids, materialize, text_or_empty

ALLOW, BLOCK = "allow", "block"

_BEFORE_URL, _AFTER_URL = "\x02", "\x03"
_UNSEEN_CHAR_PROBABILITY = 1 / 256
_NUM_FOLDS = 5
# Sum log-likelihoods as fixed-point integers so that the result does not depend on row order.
_FIXED_POINT_SCALE = 1_000_000


class UrlRule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path after the first ``://``. Both are empty if it is missing."""
    host, path = (
        F.regexp_extract(text_or_empty(url), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    rule_matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("label")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
        )
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule: string, label: string>")
    )


def _extract_ngrams(urls: DataFrame, order: int) -> DataFrame:
    """Explode each URL into one n-gram per character and end marker, with ``order`` characters of left context."""
    padded = F.concat(F.lit(_BEFORE_URL * order), "url", F.lit(_AFTER_URL))
    ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))."))
    return urls.withColumn("gram", F.explode(ngrams)).drop("url")


def _compute_log_likelihood_ratios(urls: DataFrame, order: int) -> DataFrame:
    """Compute the block-to-allow log-likelihood ratio of each n-gram's last character given its context."""
    labels = (BLOCK, ALLOW)
    weights = {
        label: F.when(~F.col("held_out") & (F.col("label") == label), F.col("copies"))
        for label in labels
    }
    totals = (
        F.sum(weight.otherwise(0)).alias(label) for label, weight in weights.items()
    )
    ngram_counts = _extract_ngrams(urls, order).groupBy("gram").agg(*totals)
    suffixes = materialize(ngram_counts, "grams").withColumn(
        "size", F.explode(F.sequence(F.lit(1), F.lit(order + 1)))
    )
    suffixes = suffixes.withColumn("ending", F.right("gram", "size"))
    counts = suffixes.groupBy("ending").agg(
        *(F.sum(label).alias(label) for label in labels)
    )
    counts = counts.withColumn("context", F.left("ending", F.length("ending") - 1))
    contexts = counts.groupBy("context").agg(
        *(F.sum(label).alias(f"{label}_total") for label in labels),
        *(F.count_if(F.col(label) > 0).alias(f"{label}_kinds") for label in labels),
    )

    def build_mixture(label: str) -> Column:
        """Return the character's discounted probability and the backoff weight for the next shorter context."""
        denominator = F.col(f"{label}_total") + F.col(f"{label}_kinds")
        discounted = F.try_divide(label, denominator)
        backoff = F.try_divide(f"{label}_kinds", denominator)
        return F.struct(
            F.coalesce(discounted, F.lit(0.0)).alias("own"),
            F.coalesce(backoff, F.lit(1.0)).alias("passed_on"),
        )

    def log_probability(label: str) -> Column:
        terms = F.col(f"mixtures.{label}")
        interpolated = F.aggregate(
            terms,
            F.lit(_UNSEEN_CHAR_PROBABILITY),
            lambda acc, term: term.own + term.passed_on * acc,
        )
        return F.log(interpolated)

    counts_with_context = counts.join(contexts.hint("merge"), "context")
    mixtures = counts_with_context.select(
        "ending", *(build_mixture(label).alias(label) for label in labels)
    )
    return (
        suffixes.drop(*labels)
        .join(mixtures.hint("merge"), "ending")
        .groupBy("gram")
        .agg(F.sort_array(F.collect_list(F.struct("size", *labels))).alias("mixtures"))
        .select(
            "gram",
            F.round(
                (log_probability(BLOCK) - log_probability(ALLOW)) * _FIXED_POINT_SCALE
            )
            .cast("long")
            .alias("ratio"),
        )
    )


def score_urls(labelled: DataFrame, order: int = 4) -> DataFrame:
    """Return ``url``, ``label``, ``held_out``, ``score`` and ``block_probability`` for each distinct URL and label.

    ``label`` is ``allow``, ``block`` or null. The probability is null unless both models have training data.
    """
    urls = labelled.groupBy("url", "label").agg(F.count("*").alias("copies"))
    urls = assign_node_ids(
        urls.withColumn("held_out", F.crc32("url") % _NUM_FOLDS == 0), "urls"
    )
    # Force a sort-merge join: Spark estimates exploded rows at their source's size and would broadcast them.
    ngrams = _extract_ngrams(urls.select("node", "url"), order).hint("merge")
    ratios = ngrams.join(
        materialize(_compute_log_likelihood_ratios(urls, order), "ratios"), "gram"
    )
    mean_ratios = ratios.groupBy("node").agg(
        (F.sum("ratio") / F.count("*") / _FIXED_POINT_SCALE).alias("score")
    )
    scored = materialize(urls.join(mean_ratios, "node"), "scores")

    # Score magnitudes are at most a few dozen, so only a few thousand bins are collected to the driver.
    bins = scored.filter(F.col("label").isNotNull()).groupBy(
        F.when(F.col("held_out"), F.round("score", 2)).alias("bin")
    )
    label_counts = bins.agg(
        *(
            F.sum((F.col("label") == label).cast("long") * F.col("copies"))
            for label in (BLOCK, ALLOW)
        )
    )
    counts_by_bin = {row[0]: row for row in label_counts.collect()}
    train_counts = counts_by_bin.pop(None, (None, 0, 0))
    probability = F.when(
        F.lit(all(train_counts[1:])),
        fit_calibration(sorted(counts_by_bin.values())).probability(F.col("score")),
    )
    return scored.select(
        "url", "label", "held_out", "score", probability.alias("block_probability")
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    order: int = 4,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``score`` and ``block_probability`` for each row.

    The longest matching rule applies, and block rules take precedence on ties. If no rule matches, ``rule`` is null
    and the URL is blocked if its probability exceeds ``block_threshold``. The models use up to ``order`` characters
    of context over the full lowercased URL. If either model has no training data, all unmatched URLs are allowed.

    Null URLs are treated as empty. Duplicate rows and null ids each get a verdict and contribute to the counts.
    Other columns are ignored, and empty input returns no rows. The rules compile to a single expression, which is
    suitable for hundreds of rules.
    """
    host, path = parse_host_and_path(F.col("url"))
    parsed = pages.select(
        "page_id",
        F.lower(text_or_empty("url")).alias("url"),
        host.alias("host"),
        path.alias("path"),
    )
    matched_rule = _match_longest_rule(F.col("host"), F.col("path"), rules)
    labelled = parsed.withColumns(
        {"rule": matched_rule["rule"], "label": matched_rule["label"]}
    )
    score_aggs = (F.max(name).alias(name) for name in ("score", "block_probability"))
    scores = materialize(
        score_urls(labelled, order).groupBy("url").agg(*score_aggs), "scores"
    )
    prediction = F.when(F.col("block_probability") > block_threshold, BLOCK).otherwise(
        ALLOW
    )
    return labelled.join(scores, "url").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("label", prediction).alias("verdict"),
        "score",
        "block_probability",
    )
