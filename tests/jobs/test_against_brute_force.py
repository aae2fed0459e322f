"""Compare jobs whose exact results can't be expressed in SQL with Python references on edge-case data."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import combinations

import pytest

from assayer.jobs.batch.bills import bills_summary_metrics
from assayer.jobs.discovery.rules import (
    KEYLESS_TABLES,
    primary_key_discovery,
    text_rule_generation,
)
from assayer.jobs.governance import stored_rules
from assayer.jobs.governance.schemas import MONITORED_TABLES, schema_drift_reprofile
from assayer.jobs.privacy.personal_data import (
    pii_anonymize,
    pii_everyday_formats,
    pii_findings,
    pii_quarantine,
)
from assayer.jobs.row_rules.values import issues_with_metadata, json_payload_checks
from assayer.sources.rule_store import RuleTable, load_checks
from tests.brute_force import (
    PATTERNS,
    StoredRules,
    find_pii,
    finite_values,
    exceeds_limit,
    is_below_limit,
    join_names,
    parse_zone,
)
from tests.support import assert_same_rows, column, records


@pytest.fixture(scope="module")
def prod_rules(odd_dir, odd_db):
    return {
        table: StoredRules(odd_dir, odd_db, table, "prod")
        for table in stored_rules.GOVERNED_TABLES
    }


def normalize_nan(value: object) -> object:
    """Replace NaN with a sentinel so that all NaN values compare equal."""
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def test_bills_summary_metrics(spark, odd_dir, workspace):
    bills = records(odd_dir, "dining_bills")
    id_counts = Counter(bill["bill_id"] for bill in bills)
    errors = [
        None in (bill["total_bill"], bill["tip"]) or id_counts[bill["bill_id"]] > 1
        for bill in bills
    ]
    warnings = [
        is_below_limit(bill["total_bill"], 1)
        or exceeds_limit(bill["total_bill"], 100)
        or bill["bill_day"] not in (None, "Sun", "Sat", "Thur", "Fri")
        for bill in bills
    ]
    expected = {
        "input_row_count": len(bills),
        "error_row_count": sum(errors),
        "warning_row_count": sum(warnings),
        "valid_row_count": len(bills) - sum(errors),
        "warning_only_row_count": sum(
            warning and not error for warning, error in zip(warnings, errors)
        ),
        "error_bill_total": sum(
            finite_values(
                (bill for bill, error in zip(bills, errors) if error), "total_bill"
            )
        ),
    }

    bills_summary_metrics(spark, odd_dir, workspace)
    rows = bills_summary_metrics(spark, odd_dir, workspace).collect()

    assert {row.metric_name: row.metric_value for row in rows} == pytest.approx(
        expected
    )
    assert len({(row.run_name, row.run_id) for row in rows}) == 1
    assert workspace.read("metrics").count() == 2 * len(expected)


def test_stored_rules_in_transit(spark, odd_dir, workspace, prod_rules):
    rules = prod_rules["user_orders"]
    expected = []
    for index, order in enumerate(rules.rows):
        errors = rules.failed(index, "error")
        warnings = rules.failed(index, "warn")
        expected.append(
            (
                order["record_id"],
                join_names(errors),
                join_names(warnings),
                not errors,
                bool(errors or warnings),
            )
        )

    assert_same_rows(
        stored_rules.stored_rules_in_transit(spark, odd_dir, workspace).collect(),
        expected,
    )
    assert column(workspace.read("skipped_rules"), "rule_name") == sorted(
        rules.rules.keys() - rules.failures.keys()
    )


def test_stored_rules_at_rest(spark, odd_dir, workspace, prod_rules):
    expected = []
    for table, rules in prod_rules.items():
        for name, rule in rules.rules.items():
            result = None, None, "skipped"
            if name in rules.failures:
                failed_count = sum(rules.failures[name])
                result = (
                    sum(rules.scopes[name]),
                    failed_count,
                    "failed" if failed_count else "passed",
                )
            expected.append(
                (table, name, rule["rule_version"], rule["criticality"], *result)
            )

    assert_same_rows(
        stored_rules.stored_rules_at_rest(spark, odd_dir, workspace).collect(), expected
    )
    counts_df = (
        workspace.read("metrics")
        .filter("metric_name = 'input_row_count'")
        .select("run_name", "metric_value")
    )
    assert dict(counts_df.collect()) == {
        table: len(rules.rows) for table, rules in prod_rules.items()
    }


def test_audit_quality_scores(spark, odd_dir, prod_rules):
    expected = {}
    for table, rules in prod_rules.items():
        weights = {
            name: 1 if rules.rules[name]["criticality"] == "error" else 0.5
            for name in rules.failures
        }
        weighted_failures = sum(
            weight * sum(rules.failures[name]) for name, weight in weights.items()
        )
        weighted_total = sum(
            weight * sum(rules.scopes[name]) for name, weight in weights.items()
        )
        expected[table] = 100 * (1 - weighted_failures / weighted_total)

    scores_df = stored_rules.audit_quality_scores(spark, odd_dir).select(
        "rule_set", "score"
    )
    assert dict(scores_df.collect()) == pytest.approx(expected)


def test_shared_quarantine_report(spark, odd_dir, prod_rules):
    expected = [
        (table, name, rules.rules[name]["criticality"], sum(failure_flags))
        for table, rules in prod_rules.items()
        for name, failure_flags in rules.failures.items()
        if any(failure_flags)
    ]
    assert_same_rows(
        stored_rules.shared_quarantine_report(spark, odd_dir).collect(), expected
    )


def test_rule_promotion_gate(spark, odd_dir, odd_db, workspace, prod_rules):
    expected, expected_versions = [], []
    for table, prod in prod_rules.items():
        test = StoredRules(odd_dir, odd_db, table, "test")
        prod_errors, test_errors = (
            {i for i in range(len(prod.rows)) if rules.failed(i, "error")}
            for rules in (prod, test)
        )
        decision = "block" if test_errors - prod_errors else "promote"
        counts = map(
            len,
            (
                prod.rows,
                prod_errors,
                test_errors,
                test_errors - prod_errors,
                prod_errors - test_errors,
            ),
        )
        expected.append((table, *counts, decision))
        active = prod if decision == "block" else test
        expected_versions += [
            (table, name, rule["rule_version"]) for name, rule in active.rules.items()
        ]

    assert_same_rows(
        stored_rules.rule_promotion_gate(spark, odd_dir, workspace).collect(), expected
    )
    stored_df = (
        RuleTable(spark, workspace.table("prod_rules"))
        .frame()
        .select("rule_set", "rule_name", "rule_version")
    )
    assert_same_rows(
        [row for row in stored_df.collect() if row.rule_set in prod_rules],
        expected_versions,
    )


def test_primary_key_discovery(spark, odd_dir, workspace):
    expected = []
    for table in KEYLESS_TABLES:
        rows, keys = records(odd_dir, table), []
        for candidate in (
            columns
            for key_size in (1, 2, 3)
            for columns in combinations(rows[0], key_size)
        ):
            values = {
                tuple(normalize_nan(row[name]) for name in candidate) for row in rows
            }
            is_key = len(values) == len(rows) and not any(
                None in value for value in values
            )
            if is_key and not any(set(key) < set(candidate) for key in keys):
                keys.append(candidate)
        expected += [
            (table, ",".join(key), len(key), key == keys[0]) for key in keys
        ] or [(table, "", 0, False)]

    assert_same_rows(
        primary_key_discovery(spark, odd_dir, workspace).drop("reason").collect(),
        expected,
    )
    (proposal,) = load_checks(spark, workspace.table("key_rules"), "user_orders")
    assert (proposal["status"], proposal["check"]["arguments"]) == (
        "proposed",
        {"columns": ["record_id"]},
    )


def test_schema_drift_reprofile(spark, odd_dir, workspace):
    snapshots, expected = records(odd_dir, "schema_snapshots"), []
    for table in MONITORED_TABLES:
        fields = [field for field in snapshots if field["table_name"] == table]
        latest_ts = max((field["captured_at"] for field in fields), default=None)
        old_schema = {
            field["field_path"]: field["data_type"]
            for field in fields
            if field["captured_at"] == latest_ts
        }
        new_schema, rows = dict(
            spark.read.parquet(f"{odd_dir}/{table}.parquet").dtypes
        ), records(odd_dir, table)
        if old_schema == new_schema:
            continue
        expected += [
            (table, name, "dropped", old_schema[name], None, None, None)
            for name in old_schema.keys() - new_schema.keys()
        ]
        for name, dtype in new_schema.items():
            change = (
                "added"
                if name not in old_schema
                else "unchanged" if old_schema[name] == dtype else "type_changed"
            )
            values = [normalize_nan(row[name]) for row in rows]
            expected.append(
                (
                    table,
                    name,
                    change,
                    old_schema.get(name),
                    dtype,
                    values.count(None),
                    len({*values} - {None}),
                )
            )

    assert_same_rows(
        schema_drift_reprofile(spark, odd_dir, workspace).collect(), expected
    )
    assert {*column(workspace.read("profiles"), "table_name")} == {
        row[0] for row in expected
    }
    stored_count = workspace.read("snapshots").count()
    assert schema_drift_reprofile(spark, odd_dir, workspace).isEmpty()
    assert len(snapshots) < stored_count == workspace.read("snapshots").count()


def test_text_rule_generation(spark, odd_dir, odd_db):
    failure_conditions = {
        "Total bill must be positive": "total_bill <= 0",
        "tip must be below total bill": "tip >= total_bill",
        "Party size must be between 1 and 6": "party_size NOT BETWEEN 1 AND 6",
        "Bill day must be one of 'Thur', 'Fri', 'Sat' or 'Sun'": "bill_day NOT IN ('Thur', 'Fri', 'Sat', 'Sun')",
        "Bill id must be unique": "bill_id IN (SELECT bill_id FROM dining_bills GROUP BY 1 HAVING count(*) > 1)",
    }
    rows = {
        row.requirement: row for row in text_rule_generation(spark, odd_dir).collect()
    }

    for requirement, condition in failure_conditions.items():
        assert rows[requirement].failed_rows == len(
            odd_db.sql(f"FROM dining_bills WHERE {condition}").fetchall()
        )
    assert all(
        (row.status == "not_understood") == (row.failed_rows is None)
        for row in rows.values()
    )


def test_pii_findings(spark, odd_dir):
    expected = [
        (note["maintenance_id"], entity_type, match.start() + 1, match.group())
        for note in records(odd_dir, "maintenance_records")
        for entity_type in PATTERNS
        for match in find_pii(note["technician_note"], entity_type)
    ]
    rows = pii_findings(spark, odd_dir).collect()
    assert_same_rows([row[:-1] for row in rows], expected)
    assert all(0.5 <= row.confidence <= 1 for row in rows)


def test_pii_quarantine(spark, odd_dir):
    expected = []
    for note in records(odd_dir, "maintenance_records"):
        counts = {
            entity_type: len([*find_pii(note["technician_note"], entity_type)])
            for entity_type in list(PATTERNS)[:2]
        }
        found = [entity_type for entity_type, count in counts.items() if count]
        errors = ["does_not_contain_pii"] * bool(found) + [
            "contains_email_address_data"
        ] * ("EMAIL_ADDRESS" in found)
        expected.append(
            (
                note["maintenance_id"],
                *counts.values(),
                join_names(found),
                join_names(errors),
                bool(found),
            )
        )
    assert_same_rows(pii_quarantine(spark, odd_dir).collect(), expected)


def test_pii_anonymize(spark, odd_dir):
    expected = []
    for document in records(odd_dir, "documents"):
        text, email_count = PATTERNS["EMAIL_ADDRESS"].subn(
            "<EMAIL_ADDRESS>", document["text"] or ""
        )
        text, phone_count = PATTERNS["PHONE_NUMBER"].subn("<PHONE_NUMBER>", text)
        expected.append(
            (document["doc_id"], document["text"] and text, email_count, phone_count)
        )
    assert_same_rows(pii_anonymize(spark, odd_dir).collect(), expected)


def test_json_payload_checks(spark, odd_dir):
    expected = []
    for trip in records(odd_dir, "taxi_trips"):
        zone, error = parse_zone(trip["meter_payload"])
        expected.append(
            (
                trip["trip_id"],
                zone,
                error,
                None if error or 1 <= zone <= 90 else "zone_not_in_range",
            )
        )
    assert_same_rows(json_payload_checks(spark, odd_dir).collect(), expected)


def test_issues_with_metadata(spark, odd_dir):
    expected = []
    for reading in records(odd_dir, "sensor_readings"):
        version = reading["firmware_version"]
        issues = {
            ("dq_errors", "missing", "completeness"): not version,
            ("dq_warnings", "ends_with_beta", "general"): version is not None
            and version.endswith("beta"),
            ("dq_warnings", "prefix", "general"): version is not None
            and not version.startswith("v"),
        }
        expected += [
            (
                reading["measurement_id"],
                result_column,
                f"firmware_version_{name}",
                "plant",
                category,
            )
            for (result_column, name, category), failed in issues.items()
            if failed
        ]
    rows = issues_with_metadata(spark, odd_dir).collect()
    assert_same_rows([row[:-1] for row in rows], expected)
    assert all(row.message for row in rows)


def test_pii_everyday_formats(spark, odd_dir, workspace):
    def classify_number(number: str) -> str | None:
        digits = [
            int(character) for character in reversed(number) if character.isdigit()
        ]
        checksum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        matches_by_type = {
            "PHONE_NUMBER": ("+" in number and 8 <= len(digits) <= 15)
            or re.fullmatch(
                r"(\(\d{3}\) |\d{3}[ .-])\d{3}[ .-]\d{4}|\d{3}-\d{4}", number
            ),
            "US_SSN": re.fullmatch(r"\d{3}-\d{2}-\d{4}", number),
            "IP_ADDRESS": re.fullmatch(r"\d{1,3}(\.\d{1,3}){3}", number)
            and max(map(int, number.split("."))) <= 255,
            "CREDIT_CARD": 13 <= len(digits) <= 19
            and re.fullmatch(r"[\d -]+", number)
            and checksum % 10 == 0,
        }
        return next(
            (
                entity_type
                for entity_type, is_match in matches_by_type.items()
                if is_match
            ),
            None,
        )

    classifiers = {
        r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}": lambda _: "EMAIL_ADDRESS",
        r"\+?(\([0-9]+\)|[0-9]+)([ .-](\([0-9]+\)|[0-9]+))*": classify_number,
    }
    expected = []
    for note in records(odd_dir, "shift_notes"):
        text, types = note["note_text"], []
        for pattern, classify in classifiers.items():
            for match in reversed(list(re.finditer(pattern, text or ""))):
                if entity_type := classify(match.group()):
                    text, types = (
                        f"{text[: match.start()]}<{entity_type}>{text[match.end() :]}",
                        [*types, entity_type],
                    )
        expected.append(
            (
                note["note_id"],
                text,
                len(types),
                ",".join(sorted(set(types))) or None,
                bool(types),
            )
        )

    assert_same_rows(
        pii_everyday_formats(spark, odd_dir, workspace).collect(), expected
    )
    messages = dict(
        workspace.read("quarantine")
        .selectExpr("note_id", "_errors[0].message")
        .collect()
    )
    reported = {
        key: ",".join(sorted(re.findall(r"([A-Z_]+) \(confidence", text)))
        for key, text in messages.items()
    }
    assert reported == {row[0]: row[3] for row in expected if row[4]}
