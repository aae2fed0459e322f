"""Tests for row-level checks."""

from __future__ import annotations

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from assayer import Run, checks, rule
from tests.support import INF, NAN, get_failing_ids, frame, create_indexed_df, settings

NUMBERS = [None, 0.5, 1.0, 100.0, 100.5, NAN, INF, -INF]
TEXTS = [None, "", " ", "ab", "AB", "ab\n", "\U0001f600\U0001f600"]


@pytest.mark.parametrize(
    ("check", "arguments", "failed"),
    [
        (checks.is_not_null, [], [None]),
        (checks.is_not_null_and_not_empty, [], [None]),
        (checks.is_in_range, [1, 100], [0.5, 100.5, NAN, INF, -INF]),
        (checks.is_not_less_than, [1], [0.5, -INF]),
        (checks.is_not_greater_than, [100], [100.5, NAN, INF]),
        (checks.is_in_list, [[1, 100, None]], [0.5, 100.5, NAN, INF, -INF]),
    ],
)
def test_checks_on_numbers(spark, check, arguments, failed):
    df = create_indexed_df(spark, "double", NUMBERS)
    assert [
        NUMBERS[index]
        for index in get_failing_ids(df, rule(check, "value", *arguments))
    ] == failed


@pytest.mark.parametrize(
    ("check", "arguments", "passed"),
    [
        (checks.is_not_null, [], TEXTS[1:]),
        (checks.is_not_null_and_not_empty, [], TEXTS[2:]),
        (checks.is_in_list, [["ab"]], [None, "ab"]),
        (checks.is_in_list, [[]], [None]),
        (checks.regex_match, ["b"], [None, "ab", "ab\n"]),
        (checks.regex_match, [r"\Aab\z"], [None, "ab"]),
        (checks.length_bounds, [2, 2], [None, "ab", "AB", "\U0001f600\U0001f600"]),
        (checks.length_bounds, [None, 1], [None, "", " "]),
    ],
)
def test_checks_on_strings(spark, check, arguments, passed):
    failing_ids = get_failing_ids(
        create_indexed_df(spark, "string", TEXTS), rule(check, "value", *arguments)
    )
    assert [
        text for index, text in enumerate(TEXTS) if index not in failing_ids
    ] == passed


def test_bounds_accept_dates_decimals_and_columns(spark):
    rows = [
        (1, date(2025, 1, 1), Decimal("1.10"), 1),
        (2, date(2025, 1, 2), Decimal("1.11"), 2),
    ]
    df = frame(spark, "id int, day date, price decimal(5,2), cap int", rows)

    assert get_failing_ids(
        df, rule(checks.is_not_greater_than, "day", date(2025, 1, 1))
    ) == [2]
    assert get_failing_ids(
        df, rule(checks.is_in_range, "day", "2025-01-02", "2025-01-03")
    ) == [1]
    assert get_failing_ids(
        df, rule(checks.is_not_greater_than, "price", Decimal("1.10"))
    ) == [2]
    assert get_failing_ids(
        df, rule(checks.is_not_greater_than, "price", col("cap"))
    ) == [1]


def test_is_valid_date_requires_exact_format_and_valid_calendar_date(spark):
    valid_dates = [None, "2024-02-29", "0001-01-01", "1582-10-10", "9999-12-31"]
    invalid_dates = [
        "",
        "2023-02-29",
        "0000-01-01",
        "2024-2-29",
        " 2024-02-29",
        "2024-02-29\n",
        "2024-02-29 00:00:00",
    ]
    df = create_indexed_df(spark, "string", invalid_dates + valid_dates)

    assert get_failing_ids(df, rule(checks.is_valid_date, "value")) == list(
        range(len(invalid_dates))
    )
    custom_format_df = create_indexed_df(
        spark, "string", ["29.02.2024", "29x02x2024", "30.02.2024"]
    )
    assert get_failing_ids(
        custom_format_df, rule(checks.is_valid_date, "value", "dd.MM.yyyy")
    ) == [1, 2]


def test_is_valid_timestamp_accepts_time_in_session_timezone_dst_gap(spark):
    df = create_indexed_df(
        spark,
        "string",
        [
            "2025-03-09 02:30:00",
            "2025-03-09 24:00:00",
            "2016-12-31 23:59:60",
            "2025-03-09",
        ],
    )
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert get_failing_ids(df, rule(checks.is_valid_timestamp, "value")) == [
            1,
            2,
            3,
        ]


@pytest.mark.parametrize("data_type", ["timestamp", "timestamp_ntz"])
def test_is_not_in_future_applies_offset_regardless_of_session_timezone(
    spark, data_type
):
    tz = UTC if data_type == "timestamp" else None
    timestamps = [
        None,
        datetime(2025, 5, 1, 0, 1, tzinfo=tz),
        datetime(2025, 5, 1, 0, 1, 0, 1, tzinfo=tz),
    ]
    df = create_indexed_df(
        spark, data_type, [*timestamps, datetime(2999, 1, 1, tzinfo=tz)]
    )

    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert get_failing_ids(
            df,
            rule(checks.is_not_in_future, "value", 60),
            run=Run(as_of=datetime(2025, 5, 1)),
        ) == [2, 3]
        assert get_failing_ids(
            df, rule(checks.is_not_in_future, "value", now="2025-05-01")
        ) == [1, 2, 3]
        assert get_failing_ids(df, rule(checks.is_not_in_future, "value")) == [3]


def test_is_not_in_future_uses_run_start_time_not_evaluation_time(spark):
    df = create_indexed_df(
        spark, "timestamp_ntz", [datetime(2020, 1, 1), datetime(2020, 1, 2)]
    )
    run = Run(started_at=datetime(2020, 1, 1, tzinfo=UTC))
    assert get_failing_ids(df, rule(checks.is_not_in_future, "value"), run=run) == [1]


def test_sql_expression_is_pass_condition_and_null_passes_even_when_negated(spark):
    df = create_indexed_df(spark, "int", [1, -1, None])
    assert get_failing_ids(df, rule(checks.sql_expression, "value > 0")) == [1]
    assert get_failing_ids(
        df, rule(checks.sql_expression, "value > 0", negate=True)
    ) == [0]


@pytest.mark.parametrize(
    "target",
    [
        "box.size",
        "try_element_at(tags, 'colour')",
        "try_element_at(parts, 1)",
        "get(parts, 0)",
        "`odd.name`",
    ],
)
def test_checks_can_target_nested_fields(spark, target):
    schema = "id int, box struct<size:int>, tags map<string,string>, parts array<string>, `odd.name` int"
    rows = [
        (1, {"size": 1}, {"colour": ""}, [""], 1),
        (2, {"size": None}, {"colour": None}, [None], None),
        (3, None, {"Colour": "red"}, [], None),
        (4, None, None, None, None),
    ]
    assert get_failing_ids(
        frame(spark, schema, rows), rule(checks.is_not_null, target)
    ) == [2, 3, 4]


def test_empty_map_is_not_treated_as_empty_string(spark):
    df = create_indexed_df(spark, "map<string,string>", [{}, None])
    assert get_failing_ids(df, rule(checks.is_not_null_and_not_empty, "value")) == [1]


def test_datetime_formats_apply_to_strings_but_not_temporal_types(spark):
    df = spark.sql(
        "SELECT 0 AS id, TIMESTAMP '2025-04-01 10:00:00.25' AS at, DATE '2025-04-01' AS day"
    )
    assert (
        get_failing_ids(
            df,
            rule(checks.is_valid_timestamp, "at"),
            rule(checks.is_valid_date, "day", "dd/MM/yyyy"),
        )
        == []
    )
    assert get_failing_ids(
        df, rule(checks.is_valid_date, "string(day)", "dd/MM/yyyy")
    ) == [0]
