"""Built-in checks. Importing this package registers them so declarative rules can reference them by name."""

from assayer.checks.aggregates import is_aggr_not_greater_than, is_aggr_not_less_than
from assayer.checks.comparison import compare_datasets
from assayer.checks.keys import foreign_key, is_unique
from assayer.checks.pii import (
    does_not_contain_pii,
    does_not_mention,
    does_not_name_entities,
)
from assayer.checks.row import (
    is_in_list,
    is_in_range,
    is_not_greater_than,
    is_not_in_future,
    is_not_less_than,
    is_not_null,
    is_not_null_and_not_empty,
    is_valid_date,
    is_valid_timestamp,
    length_bounds,
    regex_match,
)
from assayer.checks.sql import sql_expression, sql_query

__all__ = [
    "compare_datasets",
    "does_not_contain_pii",
    "does_not_mention",
    "does_not_name_entities",
    "foreign_key",
    "is_aggr_not_greater_than",
    "is_aggr_not_less_than",
    "is_in_list",
    "is_in_range",
    "is_not_greater_than",
    "is_not_in_future",
    "is_not_less_than",
    "is_not_null",
    "is_not_null_and_not_empty",
    "is_unique",
    "is_valid_date",
    "is_valid_timestamp",
    "length_bounds",
    "regex_match",
    "sql_expression",
    "sql_query",
]
