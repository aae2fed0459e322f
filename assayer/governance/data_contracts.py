"""Generate rules and schema expectations from an Open Data Contract Standard (ODCS) v3 data contract."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, count_if, inline, lit, struct
from pyspark.sql.types import DataType, StringType

from assayer.functions.columns import named, quote, slugify
from assayer.functions.formats import try_parse_string
from assayer.governance.constraints import Constraint, extract_constraints
from assayer.plans.declared import declare_rule, to_rules
from assayer.plans.rules import ERROR
from assayer.profiling.summary import NUMERIC_KINDS, get_type_kind
from assayer.profiling.text_rules import Translator, rules_from_text
from assayer.runtime import get_session
from assayer.sources.files import read_document

# Rule types by origin: a constraint, an embedded check, untranslated free text, and translated free text.
PREDEFINED = "predefined"
EXPLICIT = "explicit"
TEXT = "text"
FROM_TEXT = "text_llm"

# Default Spark types for properties that only declare a logical type.
_LOGICAL_TYPES = {
    "string": "string",
    "integer": "bigint",
    "number": "double",
    "boolean": "boolean",
    "date": "date",
    "timestamp": "timestamp",
}


@dataclass(frozen=True)
class ContractRules:
    """Rule declarations generated from a contract, plus the constraints and expectations that were skipped.

    Entries in both lists are tagged in ``user_metadata`` with ``contract_id``, ``contract_version``,
    ``schema``, ``rule_type`` and, for property-level entries, ``field``.
    """

    rules: list[dict[str, Any]]
    skipped: list[dict[str, Any]]

    @property
    def prose(self) -> list[str]:
        """The skipped free-text expectations, for use with `assayer.profiling.text_rules.rules_from_text`."""
        return [
            entry["description"]
            for entry in self.skipped
            if entry["user_metadata"]["rule_type"] == TEXT
        ]


@dataclass(frozen=True)
class DataContract:
    """A single dataset in a data contract, selected by ``schema_name`` if the contract defines several."""

    content: Mapping[str, Any]
    schema_name: str | None = None

    def __post_init__(self) -> None:
        if self.content.get("kind") != "DataContract" or not str(
            self.content.get("apiVersion")
        ).startswith("v3."):
            raise ValueError(
                "expected a document of kind DataContract with an apiVersion of v3.x"
            )

    @classmethod
    def load(
        cls, spark: SparkSession, location: str, schema_name: str | None = None
    ) -> DataContract:
        """Read a YAML or JSON contract file."""
        return cls(read_document(spark, location), schema_name)

    @property
    def dataset(self) -> Mapping[str, Any]:
        matches = [
            entry
            for entry in self.content.get("schema") or []
            if self.schema_name in (None, entry["name"])
        ]
        if len(matches) != 1:
            raise ValueError(
                f"{len(matches)} datasets of the contract match the schema name {self.schema_name!r}"
            )
        return matches[0]

    def declared_types(self) -> dict[str, DataType]:
        """Return the Spark type of each top-level property. String length limits are left to the rules."""
        column_types = {}
        for prop in self.dataset.get("properties") or []:
            type_name = prop.get("physicalType") or _LOGICAL_TYPES.get(
                prop.get("logicalType")
            )
            if type_name is None:
                raise ValueError(f"property {prop['name']} needs a physicalType")
            is_text = re.match(r"(var)?char|text", type_name, re.IGNORECASE)
            column_types[prop["name"]] = (
                StringType() if is_text else DataType.fromDDL(type_name)
            )
        return column_types

    def rules(
        self,
        default_criticality: str = ERROR,
        *,
        process_text: bool = False,
        translator: Translator | None = None,
    ) -> ContractRules:
        """Generate validated rules from all constraints and embedded checks, listing unsupported ones as skipped.

        Free-text expectations are also skipped, unless ``process_text`` is set and `rules_from_text` can
        translate them. They may refer to a property by its business name or description.
        """
        contract_rules = ContractRules([], [])
        for path, node in [*_iter_properties(self.dataset), ((), self.dataset)]:
            field = ".".join(path)
            for kind, function, arguments in self._constraints(path, node):
                tags = {**self._tags(field, PREDEFINED), "constraint": kind}
                settings = {
                    "name": slugify(field, kind),
                    "criticality": default_criticality,
                    "user_metadata": tags,
                }
                if function is None:
                    contract_rules.skipped.append(
                        {**settings, "description": f"{kind}: {arguments}"}
                    )
                else:
                    contract_rules.rules.append(
                        declare_rule(function, arguments, **settings)
                    )
            for entry in node.get("quality") or []:
                should_translate = process_text and entry.get("type", TEXT) == TEXT
                if should_translate and (
                    text_rules := self._prose_rules(
                        entry, field, default_criticality, translator
                    )
                ):
                    contract_rules.rules.extend(text_rules)
                else:
                    self._add_quality_entry(
                        contract_rules, entry, field, default_criticality
                    )
        to_rules(contract_rules.rules)
        return contract_rules

    def _constraints(
        self, path: tuple[str, ...], node: Mapping
    ) -> Iterator[Constraint]:
        """Yield a property's constraints, or the dataset-level constraints if ``path`` is empty."""
        primary_key = [
            _quote_column_path(prop_path)
            for prop_path, prop in _iter_properties(self.dataset)
            if prop.get("primaryKey")
        ]
        if path:
            is_single_column_key = primary_key == [_quote_column_path(path)]
            yield from extract_constraints(
                _quote_column_path(path),
                {**node, "unique": True} if is_single_column_key else node,
            )
            return
        if len(primary_key) > 1:
            yield Constraint(
                "primary_key_unique", "is_unique", {"columns": primary_key}
            )
        if node.get("relationships"):
            yield Constraint("relationships", None, node["relationships"])

    def _prose_rules(
        self,
        entry: Mapping,
        field: str,
        criticality: str,
        translator: Translator | None,
    ) -> list[dict]:
        """Translate a free-text expectation into rules. Return an empty list if any part can't be translated."""
        columns = (
            lit(None).cast(data_type).alias(name)
            for name, data_type in self.declared_types().items()
        )
        synonyms = {
            prop[key]: prop["name"]
            for prop in self.dataset.get("properties") or []
            for key in ("description", "businessName")
            if prop.get(key)
        }
        empty_df = get_session().range(0).select(*columns)
        text = entry.get("description", "")
        translation = rules_from_text(
            [text],
            empty_df,
            synonyms=synonyms,
            translator=translator,
            criticality=criticality,
        )
        for index, rule in enumerate(translation.rules, start=1):
            del rule["status"]
            rule["user_metadata"] = {
                **rule["user_metadata"],
                **self._tags(field, FROM_TEXT),
            }
            if entry.get("name"):
                rule["name"] = (
                    entry["name"]
                    if len(translation.rules) == 1
                    else f"{entry['name']}_{index}"
                )
        return [] if translation.not_understood else translation.rules

    def _add_quality_entry(
        self,
        contract_rules: ContractRules,
        entry: Mapping,
        field: str,
        criticality: str,
    ) -> None:
        implementation = entry.get("implementation")
        if (
            entry.get("type") == "custom"
            and isinstance(implementation, Mapping)
            and "check" in implementation
        ):
            tags = {
                **implementation.get("user_metadata", {}),
                **self._tags(field, EXPLICIT),
            }
            contract_rules.rules.append(
                {"criticality": criticality, **implementation, "user_metadata": tags}
            )
            return
        contract_rules.skipped.append(
            {
                "name": entry.get("name")
                or slugify(field, "expectation", str(len(contract_rules.skipped) + 1)),
                "criticality": criticality,
                "description": entry.get("description", ""),
                "user_metadata": self._tags(field, entry.get("type", TEXT)),
            }
        )

    def _tags(self, field: str, rule_type: str) -> dict[str, str]:
        tags = {
            "contract_id": self.content.get("id"),
            "contract_version": self.content.get("version"),
            "schema": self.dataset["name"],
            "field": field,
            "rule_type": rule_type,
        }
        return {key: str(value) for key, value in tags.items() if value}


def check_schema_conformance(
    df: DataFrame, declared_types: Mapping[str, DataType]
) -> DataFrame:
    """Return one row per declared or actual column with its ``status``: ok, type_mismatch, missing or undeclared.

    For a type mismatch, ``unconvertible_rows`` counts the non-null values that can't be cast losslessly to
    the declared type. All counts are computed in a single scan of only the mismatched columns.
    """
    actual_types = {field.name: field.dataType for field in df.schema}

    def compare_column(name: str) -> Column:
        declared_type, actual_type = (
            types[name].simpleString() if name in types else None
            for types in (declared_types, actual_types)
        )
        if declared_type is None or actual_type is None:
            status = "missing" if actual_type is None else "undeclared"
            unconvertible_count = lit(None)
        elif declared_type == actual_type:
            status, unconvertible_count = "ok", lit(0)
        else:
            is_unconvertible = named(name).isNotNull() & ~_can_cast_losslessly(
                named(name), actual_types[name], declared_types[name]
            )
            status = "type_mismatch"
            unconvertible_count = count_if(is_unconvertible)
        string_fields = {
            "field": name,
            "declared_type": declared_type,
            "actual_type": actual_type,
            "status": status,
        }
        return struct(
            *(
                lit(value).cast("string").alias(alias)
                for alias, value in string_fields.items()
            ),
            unconvertible_count.cast("bigint").alias("unconvertible_rows"),
        )

    return df.agg(
        array(*map(compare_column, {**declared_types, **actual_types})).alias("fields")
    ).select(inline("fields"))


def _can_cast_losslessly(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Check whether a value can be cast without loss. Strings must strictly match the target type's format."""
    kinds = {get_type_kind(source_type), get_type_kind(target_type)}
    if get_type_kind(target_type) == "text":
        return lit(True)
    if get_type_kind(source_type) == "text" and "nested" not in kinds:
        return try_parse_string(value, target_type).isNotNull()
    if kinds <= set(NUMERIC_KINDS) or kinds <= {"date", "timestamp"}:
        return value.try_cast(target_type).try_cast(source_type).eqNullSafe(value)
    return lit(False)


def _quote_column_path(path: tuple[str, ...]) -> str:
    return ".".join(map(quote, path))


def _iter_properties(
    node: Mapping, parent_path: tuple[str, ...] = ()
) -> Iterator[tuple[tuple[str, ...], Mapping]]:
    """Yield ``(path, property)`` for every property, recursing into nested objects."""
    for prop in node.get("properties") or []:
        path = (*parent_path, prop["name"])
        yield path, prop
        yield from _iter_properties(prop, path)
