"""Parse plain-English requirements into proposed data quality rules.

Common phrasings are parsed directly: "tip should be less than total bill", "party size must
be between 1 and 6", "for rows where tip > 20, meal time must be 'Dinner'". Anything else is passed
to an optional translator, such as a language model, or returned for manual authoring. A column can
be referenced by its name, a synonym, a subset of the words in its name or its unabbreviated name,
provided the match is unambiguous. Every rule is validated against the schema before it is proposed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import StructType

from assayer.functions.columns import quote, slugify, sql_literal
from assayer.plans.declared import PROPOSED, Declaration, declare_rule, validate_checks
from assayer.plans.rules import ERROR
from assayer.plans.usability import split_by_schema

# Takes a sentence, the table schema and profile statistics keyed by column; returns rule declarations.
Translator = Callable[[str, StructType, Mapping[str, Row]], Iterable[Declaration]]

_MODAL = r"(?:must|should|has to|needs to)"
_SENTENCE_END = re.compile(r"[.;](?:\s+|$)|\n+")
# Regex substitutions that normalize alternative phrasings to the form "X must ...".
_REWRITE_RULES = {
    r"^(?:ensure|make sure|check) (?:that )?(.+?) (?:is|are) (not |never )?": r"\1 must \2be ",
    r" (?:cannot|can't|may not|mustn't|shouldn't) ": " must not ",
    r" (?:is|are) (?:required|mandatory)\b": " must be present",
}
# Matches one requirement clause, which ends where "and" is followed by another subject and modal verb.
_CLAUSE = re.compile(
    rf"(.+? {_MODAL} .+?)(?:,? and (?=(?:(?! and )[\w ])+ {_MODAL} )|$)", re.IGNORECASE
)
_REQUIREMENT = re.compile(
    r"(?:(?:for rows where|where|if|when) (?P<scope>.+?), (?:then )?)?"
    rf"(?:the )?(?P<subjects>[\w, ]+?) {_MODAL} (?:always )?(?P<negated>not |never )?(?P<predicate>.+)",
    re.IGNORECASE,
)
_SUBJECT_SEPARATOR = re.compile(r",? and |, ")
# Captures unquoted identifiers in a SQL condition. Quoted text and function names match first so they are skipped.
_SQL_IDENTIFIER = re.compile(
    r"""'[^']*'|"[^"]*"|`[^`]*`|\w+\s*\(|\b(?P<name>[^\W\d][\w.]*)"""
)
_SQL_KEYWORDS = set(
    "and between date false in is like not null or rlike timestamp true".split()
)
# An abbreviation such as "mktsegment" must retain at least this fraction of the full phrase's letters.
_MIN_ABBREVIATION_RATIO = 0.7
_NUMBER_PATTERN = re.compile(r"-?[0-9]+(\.[0-9]+)?")

# Maps predicate patterns to SQL templates. {0} is the column; {1} and {2} are the captured operands.
_CONDITION_TEMPLATES = {
    r"be positive": "{0} > 0",
    r"be negative": "{0} < 0",
    r"be (?:null|missing|empty)": "{0} IS NULL OR string({0}) = ''",
    r"be (?:present|filled|given)": "{0} IS NOT NULL AND string({0}) <> ''",
    r"be (?:in )?upper[ -]?case": "{0} = upper({0})",
    r"be (?:in )?lower[ -]?case": "{0} = lower({0})",
    r"be between (.+) and (.+)": "{0} BETWEEN {1} AND {2}",
    r"be (?:less than or equal to|at most|no more than) (.+)": "{0} <= {1}",
    r"be (?:greater than or equal to|at least|no less than) (.+)": "{0} >= {1}",
    r"be (?:less than|below|before) (.+)": "{0} < {1}",
    r"(?:be greater than|be more than|be above|be after|exceed) (.+)": "{0} > {1}",
    r"(?:start|begin) with (.+)": "startswith({0}, {1})",
    r"end with (.+)": "endswith({0}, {1})",
}
_VALUE_LIST_PATTERN = re.compile(
    r"be (?:(?P<announced>one of )|either )?(?P<entries>.+)", re.IGNORECASE
)
_LIST_ENTRY_PATTERN = re.compile(
    r"""\s*(?:or )?('[^']*'|"[^"]*"|[^,]+?)\s*(?:,|(?= or )|$)"""
)
_USUAL_RANGE_PATTERN = re.compile(
    r"be (?:with)?in (?:its|the) usual range", re.IGNORECASE
)
# Tukey's outer fences: this many interquartile ranges beyond the quartiles.
_USUAL_RANGE_STDDEVS = 3


@dataclass(frozen=True)
class TextRules:
    """Proposed rules and the sentences that could not be converted to valid rules."""

    rules: list[dict[str, Any]]
    not_understood: list[str]


def rules_from_text(
    requirements: Iterable[str],
    df: DataFrame,
    statistics: Sequence[Row] = (),
    *,
    synonyms: Mapping[str, str] | None = None,
    translator: Translator | None = None,
    criticality: str = ERROR,
) -> TextRules:
    """Propose rules for ``df``, each tagged with its source sentence.

    ``statistics`` holds the profile rows for ``df``, and ``synonyms`` maps aliases to column names.
    """
    column_lookup = {**(synonyms or {}), **{name: name for name in df.columns}}
    stats_by_column = {row.column_name: row for row in statistics}
    rules, not_understood = [], []
    for sentence in dict.fromkeys(
        clause for text in requirements for clause in _split_clauses(text)
    ):
        declarations = _translate_sentence(sentence, column_lookup, stats_by_column)
        if not _are_valid_for_schema(declarations, df) and translator is not None:
            declarations = list(translator(sentence, df.schema, stats_by_column))
        if not _are_valid_for_schema(declarations, df):
            not_understood.append(sentence)
            continue
        tags = {
            "status": PROPOSED,
            "user_metadata": {"rule_type": "text", "requirement": sentence},
        }
        for index, declaration in enumerate(declarations, start=1):
            name = slugify(
                sentence.lower(), str(index) if len(declarations) > 1 else ""
            )
            rules.append(
                {"name": name, "criticality": criticality, **declaration, **tags}
            )
    return TextRules(rules, not_understood)


def _split_clauses(text: str) -> Iterator[str]:
    """Split text into individual requirements, normalized to "X must ..." where possible."""
    for sentence in filter(None, map(str.strip, _SENTENCE_END.split(text))):
        for pattern, replacement in _REWRITE_RULES.items():
            sentence = re.sub(
                rf"{pattern}(?=[^']*(?:'[^']*'[^']*)*$)",
                replacement,
                sentence,
                flags=re.IGNORECASE,
            )
        yield from _CLAUSE.findall(sentence) or [sentence]


def _are_valid_for_schema(declarations: Sequence[Declaration], df: DataFrame) -> bool:
    status = validate_checks(declarations)
    return (
        bool(declarations)
        and not status.has_errors
        and not split_by_schema(df, status.rules)[1]
    )


def _translate_sentence(
    sentence: str, column_lookup: Mapping[str, str], stats_by_column: Mapping[str, Row]
) -> list[Declaration]:
    match = _REQUIREMENT.fullmatch(sentence)
    columns = (
        [
            _match_column(phrase, column_lookup)
            for phrase in _SUBJECT_SEPARATOR.split(match["subjects"])
        ]
        if match
        else [None]
    )
    if None in columns:
        return []
    row_filter = match["scope"] and _resolve_column_names(match["scope"], column_lookup)
    rule_options = {"filter": row_filter, "criticality": None}
    negate = bool(match["negated"])
    if match["predicate"].lower() == "be unique" and not negate:
        return [
            declare_rule("is_unique", {"columns": [quote(column)]}, **rule_options)
            for column in columns
        ]
    conditions = [
        _condition(
            column, match["predicate"], column_lookup, stats_by_column.get(column)
        )
        for column in columns
    ]
    if None in conditions:
        return []
    return [
        declare_rule(
            "sql_expression", {"expression": sql, "negate": negate}, **rule_options
        )
        for sql in conditions
    ]


def _condition(
    column: str, predicate: str, column_lookup: Mapping[str, str], stats: Row | None
) -> str | None:
    for pattern, template in _CONDITION_TEMPLATES.items():
        if match := re.fullmatch(pattern, predicate, re.IGNORECASE):
            operands = [_operand_to_sql(text, column_lookup) for text in match.groups()]
            return (
                None if None in operands else template.format(quote(column), *operands)
            )
    if (
        _USUAL_RANGE_PATTERN.fullmatch(predicate)
        and stats is not None
        and stats.p25 is not None
    ):
        margin = _USUAL_RANGE_STDDEVS * (stats.p75 - stats.p25)
        lower_bound = sql_literal(stats.p25 - margin)
        upper_bound = sql_literal(stats.p75 + margin)
        return f"{quote(column)} BETWEEN {lower_bound} AND {upper_bound}"
    if match := _VALUE_LIST_PATTERN.fullmatch(predicate):
        entries = _LIST_ENTRY_PATTERN.findall(match["entries"])
        if match[
            "announced"
        ]:  # After "one of", treat a single unquoted word as a string literal
            entries = [f"'{text}'" if text.isalpha() else text for text in entries]
        allowed_values = [_operand_to_sql(text, column_lookup) for text in entries]
        return (
            None
            if None in allowed_values
            else f"{quote(column)} IN ({', '.join(allowed_values)})"
        )
    return None


def _operand_to_sql(text: str, column_lookup: Mapping[str, str]) -> str | None:
    """Convert a number, quoted string or column reference to SQL, or return None if unresolved."""
    if _NUMBER_PATTERN.fullmatch(text):
        return text
    if re.fullmatch(r"""'[^']*'|"[^"]*\"""", text):
        return sql_literal(text[1:-1])
    column = _match_column(text.removeprefix("the "), column_lookup)
    return column and quote(column)


def _resolve_column_names(condition: str, column_lookup: Mapping[str, str]) -> str:
    def resolve_identifier(match: re.Match) -> str:
        name = match["name"]
        column = (
            name
            and "." not in name
            and name.lower() not in _SQL_KEYWORDS
            and _match_column(name, column_lookup)
        )
        return quote(column) if column else match.group()

    return _SQL_IDENTIFIER.sub(resolve_identifier, condition)


def _match_column(phrase: str, column_lookup: Mapping[str, str]) -> str | None:
    """Resolve a phrase such as "Total bill" to a column, trying the strictest matcher first.

    Return None if no column matches or the best match is ambiguous.
    """
    words = slugify(phrase).lower().split("_")
    matchers = (
        words.__eq__,
        lambda own: sorted(own) == sorted(words),
        set(words).issubset,
        partial(_is_abbreviation, words),
    )
    for matcher in matchers:
        if candidates := {
            column
            for name, column in column_lookup.items()
            if matcher(slugify(name).lower().split("_"))
        }:
            return candidates.pop() if len(candidates) == 1 else None
    return None


def _is_abbreviation(words: Sequence[str], own: Sequence[str]) -> bool:
    """Return whether the column name tokens in ``own`` abbreviate the multi-word phrase ``words``.

    A prefix token of one or two letters is ignored, and only a few interior letters may be omitted.
    """
    abbreviation = "".join(own[1:] if len(own) > 1 and len(own[0]) <= 2 else own)
    full_name = "".join(words)
    is_long_enough = len(words) > 1 and len(
        abbreviation
    ) >= _MIN_ABBREVIATION_RATIO * len(full_name)
    return is_long_enough and bool(re.fullmatch(".{0,2}".join(abbreviation), full_name))
