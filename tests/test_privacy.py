"""Tests for PII detection and anonymization. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, pandas_udf

from assayer import apply_checks, checks, explode_issues, rule
from assayer.functions.pii import (
    CREDIT_CARD,
    EMAIL_ADDRESS,
    Recognizer,
    select_recognizers,
)
from assayer.privacy.known_names import find_mentions, build_gazetteer_entries
from assayer.privacy.named_entities import EntityModel
from assayer.privacy.patterns import anonymize, list_findings
from tests.brute_force import PATTERNS, find_pii
from tests.support import assert_same_rows, column, get_failing_ids, create_indexed_df

TEXTS = [
    "mail kim@example.org or call 555-0102",
    "host 10.0.0.1",
    "nothing here",
    "",
    None,
]
FRAGMENTS = [
    *"ab1.@-+ \n\U0001f600",
    "555-0100",
    "(555) ",
    "+1 ",
    "10.",
    "255.",
    "256",
    "@x.org",
    "4111111111111111",
]


def test_findings_match_brute_force_search_on_random_text(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(3000)]
    texts += [
        "".join(rng.choices(["1", "25", "9", ".", ".", " "], k=25)) for _ in range(1000)
    ]
    expected = [
        (index, entity_type, match.start() + 1, match.group())
        for index, text in enumerate(texts)
        for entity_type in PATTERNS
        for match in find_pii(text, entity_type)
    ]
    findings_df = list_findings(
        create_indexed_df(spark, "string", texts), "id", "value", select_recognizers()
    )
    assert {row[1] for row in expected} == set(PATTERNS)
    assert_same_rows(findings_df.drop("confidence").collect(), expected)


def test_recognizer_matches_at_end_of_long_text(spark):
    df = create_indexed_df(spark, "string", ["a" * 3_000_000 + " kim@example.org"])
    assert df.select(EMAIL_ADDRESS.matches(col("value"))).first()[0] == [
        "kim@example.org"
    ]


@pytest.mark.parametrize(
    ("options", "failed"),
    [
        ({}, [0, 1]),
        ({"threshold": 0.7}, [0]),
        ({"entities": ["IP_ADDRESS"]}, [1]),
        ({"entities": [Recognizer("NEGATION", "no(?:thing|body)", 0.9)]}, [2]),
    ],
)
def test_pii_check_accepts_entity_types_and_threshold(spark, options, failed):
    assert (
        get_failing_ids(
            create_indexed_df(spark, "string", TEXTS),
            rule(checks.does_not_contain_pii, "value", **options),
        )
        == failed
    )


def test_message_reports_entity_type_and_confidence_without_leaking_pii(spark):
    checked_df = apply_checks(
        create_indexed_df(spark, "string", TEXTS[:1]),
        [rule(checks.does_not_contain_pii, "value")],
    )
    expected = "value holds personal data: EMAIL_ADDRESS (confidence 1.00), PHONE_NUMBER (confidence 0.75)"
    assert column(explode_issues(checked_df), "issue.message") == [expected]


def test_custom_model_adds_entity_types(spark):
    def model(text, language):
        @pandas_udf("array<struct<entity_type:string,confidence:double>>")
        def tag_entities(texts):
            person_entities = [{"entity_type": "PERSON", "confidence": 0.8}]
            return texts.map(
                lambda value: (
                    person_entities
                    if language == "en" and "kim" in (value or "")
                    else []
                )
            )

        return tag_entities(text)

    df = create_indexed_df(spark, "string", TEXTS).coalesce(1)
    assert get_failing_ids(
        df, rule(checks.does_not_contain_pii, "value", entities=["PERSON"], model=model)
    ) == [0]
    assert (
        get_failing_ids(
            df, rule(checks.does_not_contain_pii, "value", 0.9, ["PERSON"], model)
        )
        == []
    )
    with pytest.raises(ValueError, match="nothing built in recognizes"):
        apply_checks(
            df, [rule(checks.does_not_contain_pii, "value", entities=["PASSPORT"])]
        )


def test_anonymize_ignores_invalid_card_numbers(spark):
    df = create_indexed_df(
        spark, "string", ["4111111111111111 and 4111111111111112.", "none", None]
    )
    rows = anonymize(df, "value", {"cards": CREDIT_CARD}).collect()
    assert_same_rows(
        rows,
        [(0, "<CREDIT_CARD> and 4111111111111112.", 1), (1, "none", 0), (2, None, 0)],
    )


@pytest.fixture
def register(spark):
    return create_indexed_df(
        spark,
        "string",
        ["Zoë Arn", "zoë  ARN", "Arn Arn", "Solo", "One Two Three", None],
    )


def test_mentions_ignore_case_and_separators_and_count_overlaps(
    spark, register, every_scale
):
    notes_df = create_indexed_df(
        spark,
        "string",
        ["ZOË-arn, arn\narn", "Zoe Arn, Solo, one two three", "Zoë", "", None],
    )
    mentions_df = find_mentions(
        notes_df,
        "id",
        "value",
        build_gazetteer_entries(register, "value", "PERSON", min_words=2),
    )
    expected = [
        (0, "PERSON", "zoë arn", 1),
        (0, "PERSON", "arn arn", 2),
        (1, "PERSON", "one two three", 1),
    ]
    assert_same_rows(mentions_df.collect(), expected)


def test_does_not_mention_flags_all_duplicates_of_matching_text(spark, register):
    notes_df = create_indexed_df(
        spark, "string", ["ask Zoë Arn", "ask Zoë Arn", "ask Solo", None, "ask Zoë Arn"]
    )
    mention_rule = rule(
        checks.does_not_mention, "value", "value", "register", filter="id < 4"
    )
    assert get_failing_ids(notes_df, mention_rule, ref_dfs={"register": register}) == [
        0,
        1,
    ]


@pytest.mark.parametrize(
    ("language", "person_cue", "place_cue"), [("en", "by", "in"), ("fr", "par", "à")]
)
def test_trained_model_recognizes_entities_without_context_cues(
    spark, language, person_cue, place_cue
):
    people = ["Ana Lindqvist", "Bo Holmqvist", "Cy Sundqvist"]
    towns = ["Marburg", "Warburg", "Aarburg"]
    corpus = [
        f"Pump {person_cue} {person} {place_cue} {town}."
        for person in people
        for town in towns
    ]
    counts_df = EntityModel.train(
        create_indexed_df(spark, "string", corpus), "value", language
    ).counts
    unseen_df = create_indexed_df(
        spark,
        "string",
        [
            "Then Di Almqvist left.",
            "ask: BO HOLMQVIST",
            "to Harburg",
            "Pump ran.",
            None,
        ],
    )

    def get_flagged_ids(**options):
        entity_rule = rule(
            checks.does_not_name_entities,
            "value",
            "model",
            language=language,
            **options,
        )
        return get_failing_ids(unseen_df, entity_rule, ref_dfs={"model": counts_df})

    assert get_flagged_ids() == [0, 1, 2]
    assert get_flagged_ids(entities=["LOCATION"]) == [2]
    assert get_flagged_ids(threshold=0.999) == []


def test_does_not_mention_matches_gazetteer_entries_of_any_length(spark, every_scale):
    names = [
        "Anne-Marie Smith",
        "Sean O'Brien",
        "Juan Carlos Ruiz",
        "Rio de Janeiro",
        "Juan " + "de " * 65 + "Paz",
    ]
    notes_df = create_indexed_df(
        spark,
        "string",
        [*(f"Ask {name}." for name in names), "Anne-Marie", "Juan Carlos de Paz"],
    )
    mention_rule = rule(checks.does_not_mention, "value", "value", "register")
    assert get_failing_ids(
        notes_df,
        mention_rule,
        ref_dfs={"register": create_indexed_df(spark, "string", names)},
    ) == [0, 1, 2, 3, 4]


def test_pii_check_detects_common_number_formats(spark):
    pii_numbers = [
        "4111 1111 1111 1111",
        "378282246310005",
        "123-45-6789",
        "+44 20 7946 0958",
        "415.555.2671",
    ]
    non_pii_numbers = [
        "4111 1111 1111 1112",
        "2025-03-13 06:30",
        "963.9320",
        "310.4.77.900",
        "+1 555",
    ]
    df = create_indexed_df(
        spark,
        "string",
        [f"see {number}." for number in [*pii_numbers, "7-555-0152", *non_pii_numbers]],
    )
    assert get_failing_ids(df, rule(checks.does_not_contain_pii, "value")) == [
        0,
        1,
        2,
        3,
        4,
        5,
    ]
    assert get_failing_ids(
        df, rule(checks.does_not_contain_pii, "value", numbers="whole")
    ) == [0, 1, 2, 3, 4]
    assert get_failing_ids(
        df, rule(checks.does_not_contain_pii, "value", 0.8, ["US_SSN", "PHONE_NUMBER"])
    ) == [2]
