"""Tests for generating rules and checking schema conformance from data contracts."""

from __future__ import annotations

import pytest
import yaml

from assayer import InvalidRuleError
from assayer.governance.data_contracts import DataContract, check_schema_conformance
from assayer.profiling.text_rules import rules_from_text
from tests.support import get_errors_by_key, get_failing_ids, frame

HEADER = {
    "kind": "DataContract",
    "apiVersion": "v3.0.2",
    "id": "urn:contract:depot:parcels",
    "version": "2.1.0",
}
PARCELS = yaml.safe_load("""
name: parcels
properties:
  - {name: id, logicalType: integer, physicalType: int, required: true, unique: true}
  - name: code
    physicalType: varchar(4)
    logicalTypeOptions: {pattern: "^[A-Z]+$", maxLength: 4}
  - {name: weight, logicalType: number, logicalTypeOptions: {minimum: 0.1, maximum: 30}}
  - {name: sent_on, logicalType: date, logicalTypeOptions: {format: dd.MM.yyyy}}
  - name: box
    physicalType: struct<height:int>
    properties:
      - {name: height, logicalType: integer, logicalTypeOptions: {maximum: 60}}
quality:
  - type: custom
    implementation:
      name: van_not_overloaded
      check: {function: is_aggr_not_greater_than, arguments: {column: weight, aggr_type: sum, limit: 900}}
  - {type: text, description: Weight should be greater than or equal to id}
""")
CONTRACT = DataContract({**HEADER, "schema": [PARCELS]})


@pytest.fixture
def parcels(spark):
    rows = [
        (1, "AB", 30.0, "29.02.2024", {"height": 60}),
        (2, "ABCD\n", 0.0, "2024-02-29", {"height": 61}),
    ]
    schema = (
        "id int, code string, weight double, sent_on string, box struct<height:int>"
    )
    return frame(
        spark, schema, [*rows, *[(key, None, None, None, None) for key in (None, 3, 3)]]
    )


def test_all_constraint_types_are_enforced(parcels):
    assert get_errors_by_key(parcels, "id", CONTRACT.rules().rules) == {
        None: "id_required",
        2: "code_pattern,code_length,weight_range,sent_on_format,box_height_maximum",
        3: "id_unique",
    }


def test_rules_inherit_contract_metadata_and_default_criticality():
    rules = {rule["name"]: rule for rule in CONTRACT.rules("warn").rules}
    contract_metadata = {
        "contract_id": HEADER["id"],
        "contract_version": "2.1.0",
        "schema": "parcels",
    }

    assert {rule["criticality"] for rule in rules.values()} == {"warn"}
    assert rules["van_not_overloaded"]["user_metadata"] == {
        **contract_metadata,
        "rule_type": "explicit",
    }
    rule_metadata = {
        "field": "box.height",
        "rule_type": "predefined",
        "constraint": "maximum",
    }
    assert rules["box_height_maximum"]["user_metadata"] == {
        **contract_metadata,
        **rule_metadata,
    }


def test_text_expectations_are_skipped_but_can_be_converted_to_rules(parcels):
    generated = CONTRACT.rules()
    assert [entry["user_metadata"]["rule_type"] for entry in generated.skipped] == [
        "text"
    ]
    assert get_failing_ids(
        parcels, *rules_from_text(generated.prose, parcels).rules
    ) == [2]


def test_invalid_contracts_are_rejected():
    with pytest.raises(ValueError, match="apiVersion"):
        DataContract({**HEADER, "apiVersion": "v2.2.0"})
    with pytest.raises(ValueError, match="2 datasets"):
        DataContract({**HEADER, "schema": [PARCELS, {"name": "vans"}]}).rules()
    unknown_check = {
        "type": "custom",
        "implementation": {"check": {"function": "is_nice"}},
    }
    with pytest.raises(InvalidRuleError):
        DataContract(
            {
                **HEADER,
                "schema": [PARCELS, {"name": "vans", "quality": [unknown_check]}],
            },
            "vans",
        ).rules()


def test_schema_conformance_counts_unconvertible_values(spark):
    rows = [
        (1.0, 1, "2024-02-29", 0),
        (1.5, 2**53 + 1, "29.02.2024", 0),
        (1e10, None, None, 0),
    ]
    df = frame(spark, "id double, weight long, sent_on string, x int", rows)
    report_df = check_schema_conformance(df, CONTRACT.declared_types())
    assert {
        row.field: (row.status, row.unconvertible_rows) for row in report_df.collect()
    } == {
        "id": ("type_mismatch", 2),
        "weight": ("type_mismatch", 1),
        "sent_on": ("type_mismatch", 1),
        "code": ("missing", None),
        "box": ("missing", None),
        "x": ("undeclared", None),
    }


def test_enforces_key_numeric_format_and_array_constraints_and_reports_unsupported(
    spark,
):
    dataset = yaml.safe_load("""
    name: lines
    properties:
      - {name: part, primaryKey: true}
      - {name: line, primaryKey: true}
      - {name: price, logicalTypeOptions: {minimum: 0, exclusiveMinimum: true, exclusiveMaximum: 9, multipleOf: 0.1}}
      - {name: mail, logicalType: string, logicalTypeOptions: {format: email}}
      - {name: tags, logicalTypeOptions: {minItems: 1, uniqueItems: true}, items: {required: true}}
      - {name: photo, logicalType: string, logicalTypeOptions: {format: binary, maxPixels: 9}}
    """)
    generated = DataContract({**HEADER, "schema": [dataset]}).rules()
    # The email addresses are synthetic test data.
    rows = [
        (0, 1, 1, 0.3, "a@example.org", [1]),
        (1, 1, 2, 0.0, "a@", []),
        (2, 1, 2, 0.25, None, [1, 1]),
    ]
    schema = "id int, part int, line int, price double, mail string, tags array<int>"
    assert get_errors_by_key(
        frame(spark, schema, [*rows, (3, None, 1, 9.0, None, None)]),
        "id",
        generated.rules,
    ) == {
        1: "price_range,mail_format,tags_items,primary_key_unique",
        2: "price_multiple_of,tags_unique_items,primary_key_unique",
        3: "part_required,price_range",
    }
    assert [entry["name"] for entry in generated.skipped] == [
        "tags_each_item",
        "photo_format",
        "photo_maxPixels",
    ]


@pytest.mark.parametrize(("limit", "errors"), [(20, {1: "light"}), (30, {})])
def test_process_text_generates_rules_with_contract_metadata(parcels, limit, errors):
    properties = [
        {"name": "weight", "logicalType": "number", "description": "Gross mass"}
    ]
    quality = [
        {
            "type": "text",
            "name": "light",
            "description": f"If gross_mass > 1, mass cannot exceed {limit}",
        },
        {
            "type": "text",
            "name": "vague",
            "description": "Weight is required. Parcels should look nice.",
        },
    ]
    contract = DataContract(
        {
            **HEADER,
            "schema": [
                {"name": "parcels", "properties": properties, "quality": quality}
            ],
        }
    )
    generated = contract.rules(process_text=True)

    assert get_errors_by_key(parcels, "id", generated.rules) == errors
    expected_metadata = {
        "contract_id": HEADER["id"],
        "contract_version": "2.1.0",
        "schema": "parcels",
        "rule_type": "text_llm",
    }
    assert generated.rules[0]["user_metadata"].items() >= expected_metadata.items()
    assert [entry["name"] for entry in generated.skipped] == ["vague"]
