"""Unsupervised named entity recognition for people and places not listed in a gazetteer.

Based on Collins and Singer, "Unsupervised Models for Named Entity Classification" (1999).
Language cues assign a soft label to each candidate name. Training sums these labels per feature:
the name's first and last word, its suffix, and its left and right context. Each lowercase occurrence
of a word is evidence that it is not a name. The model can therefore recognize a name without a cue
if it had one elsewhere, or if it shares a context with names that did. The model is a table of
soft counts, so training is an aggregation and tagging is a join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    log,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    right,
    when,
)

from assayer.functions.columns import evaluate_once, named
from assayer.functions.pii import DEFAULT_THRESHOLD
from assayer.operators.lookup import join_lookup
from assayer.privacy.name_cues import (
    LABELS,
    LOCATION,
    OTHER,
    PERSON,
    Language,
    resolve_language,
    is_single_case,
    predict_label,
    probabilities,
)
from assayer.runtime import spread

_LOWER_CASE_WORD = r"(?<![\p{L}\p{N}.@'’-])\p{Ll}{3,}+(?![\p{L}\p{N}@]|\.\p{L})"
_SUFFIX_LENGTH = 3
# The weight of each feature type, and the cap on a single feature's contribution to the log-odds.
_FEATURE_WEIGHTS = {
    "first_word": 0.5,
    "last_word": 1.0,
    "ending": 0.7,
    "left": 0.5,
    "right": 0.4,
}
_MAX_EVIDENCE = 3.0


@dataclass(frozen=True, eq=False)
class EntityModel:
    """Named entity model. ``counts`` has one row per ``feature``, with a soft count for each of `LABELS`."""

    counts: DataFrame
    language: Language

    @classmethod
    def train(
        cls, df: DataFrame, text_column: str, language: str | Language = "en"
    ) -> EntityModel:
        """Train on unlabelled texts, skipping those that are all lowercase or all uppercase."""
        language = resolve_language(language)
        text = named(text_column)
        texts = spread(df.select(text)).filter(~is_single_case(text))
        span = col("span")
        soft_labels = [
            value.alias(label)
            for label, value in probabilities(span[PERSON], span[LOCATION]).items()
        ]
        spans = texts.select(explode_outer(language.spans(text)).alias("span")).filter(
            span.isNotNull()
        )
        span_examples = spans.select(
            explode(_features(span["features"])).alias("feature"), *soft_labels
        )

        words = texts.select(
            explode(regexp_extract_all(text, lit(_LOWER_CASE_WORD), 0)).alias("word")
        )
        negative_examples = words.select(
            _format_feature("word", col("word")),
            *(lit(float(label == OTHER)) for label in LABELS),
        )
        by_feature = (
            span_examples.union(negative_examples)
            .filter(col("feature").isNotNull())
            .groupBy("feature")
        )
        return cls(
            by_feature.agg(
                *(F.round(F.sum(label), 6).alias(label) for label in LABELS)
            ),
            language,
        )

    def tag(
        self,
        df: DataFrame,
        key: str,
        text_column: str,
        threshold: float = DEFAULT_THRESHOLD,
    ) -> DataFrame:
        """Return ``key``, ``entity_type``, ``entity_text`` and ``confidence`` for each mention meeting ``threshold``."""
        texts = spread(df.select(named(key), named(text_column)))
        span = col("span")
        candidates = self.language.spans(named(text_column))
        spans = texts.select(
            named(key), posexplode_outer(candidates).alias("place", "span")
        )
        features = spans.filter(span.isNotNull()).select(
            named(key),
            "place",
            span["features"]["name"].alias("entity_text"),
            *(span[label].alias(f"cued_{label}") for label in (PERSON, LOCATION)),
            posexplode(_features(span["features"])).alias("kind", "feature"),
        )
        feature_counts = join_lookup(
            features, self.counts, ["feature"], null_matches=False
        )
        log_odds = feature_counts.groupBy(named(key), "place", "entity_text").agg(
            _odds(PERSON), _odds(LOCATION)
        )
        tagged = log_odds.withColumn(
            "label", evaluate_once(predict_label(col(PERSON), col(LOCATION)))
        )
        mentions = tagged.select(
            named(key), "label.entity_type", "entity_text", "label.confidence"
        )
        return mentions.filter(col("confidence") >= threshold)


def _features(span: Column) -> Column:
    """Return a span's features in `_FEATURE_WEIGHTS` order, with null for missing left or right context."""
    first = span["words"][0]
    last = element_at(span["words"], -1)
    suffix = right(last, lit(_SUFFIX_LENGTH))
    features = (
        ("word", first),
        ("word", last),
        ("ending", suffix),
        ("left", span["left"]),
        ("right", span["right"]),
    )
    return array(*(_format_feature(*feature) for feature in features))


def _format_feature(kind: str, value: Column) -> Column:
    return when(value != "", concat(lit(f"{kind}:"), value))


def _odds(label: str) -> Column:
    """Aggregate a span's feature counts into the log-odds of ``label``. Duplicate texts count once."""
    log_ratio = coalesce(log((col(label) + 1) / (col(OTHER) + 1)), lit(0.0))
    evidence = greatest(least(log_ratio, lit(_MAX_EVIDENCE)), lit(-_MAX_EVIDENCE))
    contributions = (
        weight * F.max(when(col("kind") == index, evidence))
        for index, weight in enumerate(_FEATURE_WEIGHTS.values())
    )
    return sum(contributions, F.max(f"cued_{label}")).alias(label)
