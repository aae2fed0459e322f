"""PII detection checks. Messages report the detected entity types, never the matched values."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    map_from_arrays,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
)

from assayer.checks.base import Condition, ReferenceData, register_rule
from assayer.functions import written_numbers
from assayer.functions.columns import (
    ColumnOrName,
    any_of,
    helper_name,
    label,
    slugify,
    to_column,
)
from assayer.functions.pii import (
    DEFAULT_THRESHOLD,
    RECOGNIZERS,
    Recognizer,
    select_recognizers,
)
from assayer.operators.lookup import Lookup
from assayer.privacy.known_names import find_mentions, build_gazetteer_entries
from assayer.privacy.name_cues import LOCATION, PERSON, Language, resolve_language
from assayer.privacy.named_entities import EntityModel

NUMBER_SEARCH_MODES = ("both", "whole", "embedded")


@register_rule("row")
def does_not_contain_pii(
    column: ColumnOrName,
    threshold: float = DEFAULT_THRESHOLD,
    entities: Sequence[str | Recognizer] | None = None,
    model: Callable[[Column, str], Column] | None = None,
    language: str | Language = "en",
    numbers: str = "both",
) -> Condition:
    """Fail text that contains any of ``entities`` with a confidence of at least ``threshold``.

    The defaults are EMAIL_ADDRESS, PHONE_NUMBER, IP_ADDRESS, CREDIT_CARD and US_SSN. PERSON and
    LOCATION are more expensive and, if requested, are detected from context cues for ``language``;
    `does_not_name_entities` is more accurate, using a model trained on your data.

    Args:
        model: detects names, or additional entity types, instead of the cues. A function, typically wrapping
            a pandas UDF, that maps the text column and ``language`` to ``array<struct<entity_type, confidence>>``.
        numbers: ``whole`` evaluates each complete number, including any spaces, dots and hyphens.
            ``embedded`` searches for the most compact formats, even inside a longer sequence of numbers.
    """
    if numbers not in NUMBER_SEARCH_MODES:
        raise ValueError(
            f"numbers must be one of {NUMBER_SEARCH_MODES}, got {numbers!r}"
        )
    text = to_column(column).cast("string")
    number_types = written_numbers.CONFIDENCE_BY_ENTITY_TYPE
    requested = list(RECOGNIZERS | number_types if entities is None else entities)
    entity_types = [entity for entity in requested if isinstance(entity, str)]
    model_entities = [
        name for name in entity_types if name not in RECOGNIZERS | number_types
    ]
    if model is None and (
        unsupported := [
            name for name in model_entities if name not in (PERSON, LOCATION)
        ]
    ):
        raise ValueError(
            f"nothing built in recognizes {unsupported}; pass a Recognizer or a model"
        )

    predicates, findings = [], []
    excluded = {
        *model_entities,
        *(number_types if numbers == "whole" else [written_numbers.US_SSN]),
    }
    for recognizer in select_recognizers(
        [entity for entity in requested if entity not in excluded], threshold
    ):
        predicates.append(recognizer.occurs_in(text))
        findings.append(
            array(
                when(
                    predicates[-1],
                    _format_finding(
                        lit(recognizer.entity_type), lit(recognizer.confidence)
                    ),
                )
            )
        )
    number_confidences = {
        name: score
        for name, score in number_types.items()
        if name in entity_types and score >= threshold
    }
    if number_confidences and numbers != "embedded":
        detected_types = array_intersect(
            lit(list(number_confidences)), written_numbers.detect_number_types(text)
        )
        confidence_map = map_from_arrays(
            lit(list(number_confidences)), lit(list(number_confidences.values()))
        )
        predicates.append(size(detected_types) > 0)
        findings.append(
            transform(
                detected_types, lambda name: _format_finding(name, confidence_map[name])
            )
        )
    if model_entities or model is not None:
        mentions = (
            resolve_language(language).mentions(text)
            if model is None
            else model(text, language)
        )
        mentions = F.filter(
            mentions, lambda mention: mention["confidence"] >= threshold
        )
        if entities is not None:
            mentions = F.filter(
                mentions, lambda mention: mention["entity_type"].isin(entity_types)
            )
        predicates.append(size(mentions) > 0)
        mention_findings = transform(
            mentions,
            lambda mention: _format_finding(
                mention["entity_type"], mention["confidence"]
            ),
        )
        findings.append(coalesce(mention_findings, array()))

    distinct_findings = [array_distinct(concat(*findings))] if findings else []
    return Condition(
        any_of(predicates),
        _build_pii_message(column, distinct_findings),
        slugify(column, "contains_pii"),
    )


@register_rule("dataset")
def does_not_mention(
    column: ColumnOrName,
    ref_column: str,
    ref_df_name: str | None = None,
    ref_table: str | None = None,
    entity_type: str = PERSON,
    min_words: int = 2,
) -> Condition:
    """Fail text that mentions a value of ``ref_column`` in the reference data, such as an account holder's name.

    Values of any length are matched word by word, case-insensitively. Values with fewer than
    ``min_words`` words are ignored, since a first name alone is a weak signal.
    """

    def detect_entities(texts_df: DataFrame, ref_df: DataFrame) -> DataFrame:
        gazetteer_df = build_gazetteer_entries(
            ref_df, ref_column, entity_type, min_words
        )
        return find_mentions(texts_df, "digest", "text", gazetteer_df).withColumn(
            "confidence", lit(1.0)
        )

    reference = ReferenceData(ref_df_name, ref_table)
    return _build_pii_condition(
        column,
        reference,
        detect_entities,
        [entity_type],
        slugify(column, "mentions", ref_column),
    )


@register_rule("dataset")
def does_not_name_entities(
    column: ColumnOrName,
    ref_df_name: str | None = None,
    ref_table: str | None = None,
    entities: Sequence[str] = (PERSON, LOCATION),
    language: str | Language = "en",
    threshold: float = DEFAULT_THRESHOLD,
    report_as: str | None = None,
) -> Condition:
    """Fail text in which a trained `EntityModel` detects a person or location.

    The reference data supplies the model's counts. ``report_as`` names an output column for the
    highest confidence for each of ``entities``.
    """
    if not entities or not set(entities) <= {PERSON, LOCATION}:
        raise ValueError(
            f"entities must be among {PERSON} and {LOCATION}, got {entities!r}"
        )
    language_cues = resolve_language(language)

    def detect_entities(texts_df: DataFrame, counts_df: DataFrame) -> DataFrame:
        mentions_df = EntityModel(counts_df, language_cues).tag(
            texts_df, "digest", "text", threshold
        )
        return mentions_df.where(col("entity_type").isin(*entities))

    reference = ReferenceData(ref_df_name, ref_table)
    return _build_pii_condition(
        column,
        reference,
        detect_entities,
        entities,
        slugify(column, "names_entities"),
        report_as,
    )


def _build_pii_condition(
    column: ColumnOrName,
    reference: ReferenceData,
    detect_entities: Callable[[DataFrame, DataFrame], DataFrame],
    entities: Sequence[str],
    name: str,
    report_as: str | None = None,
) -> Condition:
    """Fail text flagged by ``detect_entities``. Findings are joined back on the text hash, so rows need no key."""
    text = to_column(column).cast("string")
    findings_col = helper_name("found")
    digest = unhex(sha2(text, 256))

    def build_lookup(
        spark: SparkSession,
        ref_dfs: Mapping[str, DataFrame],
        origin: DataFrame,
        scope: Column,
    ) -> Lookup:
        texts_df = origin.where(scope).select(
            digest.alias("digest"), text.alias("text")
        )
        max_confidences = [
            F.max(when(col("entity_type") == entity, col("confidence"))).alias(entity)
            for entity in entities
        ]
        findings_df = (
            detect_entities(texts_df, reference.load(spark, ref_dfs))
            .groupBy("digest")
            .agg(struct(*max_confidences).alias(findings_col))
        )
        return Lookup(findings_df, {"digest": digest})

    confidences = {entity: col(findings_col)[entity] for entity in entities}
    findings = [
        when(score.isNotNull(), _format_finding(lit(entity), score))
        for entity, score in confidences.items()
    ]
    return Condition(
        failed=col(findings_col).isNotNull(),
        message=_build_pii_message(column, findings),
        name=name,
        lookup=build_lookup,
        reported={report_as: col(findings_col)} if report_as else {},
        needs_other_rows=True,
    )


def _build_pii_message(column: ColumnOrName, findings: Sequence[Column]) -> Column:
    return concat(
        lit(f"{label(column)} holds personal data: "), concat_ws(", ", *findings)
    )


def _format_finding(entity_type: Column, confidence: Column) -> Column:
    return format_string("%s (confidence %.2f)", entity_type, confidence.cast("double"))
