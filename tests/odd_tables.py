"""Adds edge-case rows to the sample tables: nulls, NaN, blank and padded text, a hot key and many duplicates.

All notes, CSV lines, payloads and rules below are synthetic test data, and many are intentionally malformed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import INF, NAN

# Columns excluded from mutation because jobs may rely on them. The first is the ID column, if the table has one.
PRESERVED_COLUMNS = {
    "sensor_readings": ["measurement_id", "sensor_id", "sensor_type", "ingest_date"],
    "sensor_specs": [None, "sensor_id"],
    "maintenance_records": ["maintenance_id", "ingest_date"],
    "dining_bills": ["bill_id"],
    "landed_csv": ["line_id", "feed", "file_name", "line_no", "line_text"],
    "taxi_trips": ["trip_id"],
    "user_accounts": ["record_id"],
    "user_orders": ["record_id", "load_batch"],
    "migrated_orders": [None, "load_batch"],
    "rule_history": [
        "change_id",
        "env",
        "rule_set",
        "rule_name",
        "rule_version",
        "status",
        "changed_at",
        "row_filter",
    ],
    "run_metrics": ["run_id", "run_name", "input_location", "run_time", "metric_name"],
    "customer": ["c_custkey"],
    "supplier": ["s_suppkey"],
    "orders": ["o_orderkey"],
    "lineitem": [None, "l_orderkey"],
    "events": ["event_id"],
    "documents": ["doc_id"],
    "shift_notes": ["note_id"],
}
SKEWED_TABLES = (
    "sensor_readings",
    "sensor_specs",
    "dining_bills",
    "migrated_orders",
    "run_metrics",
    "lineitem",
)

NOTES = [
    "a@b.co,a@b.co a@b.c first@second@third.org x@y.zz.1 @nobody.org",
    "\U0001f527 +1 (555) 555-0100 1555-0100 555-01000 (555) 555-0101555-0102 7+1 555-0103",
    "10.0.0.1.2 256.1.1.1 1.2.3.456 001.002.003.004 555-0100@example.org",
    "4111111111111111 4111111111111112 04111111111111111 x4111111111111111x",
    "filler " * 5000 + "last@example.org 555-0199",
]
PAYLOADS = [
    '{"zone": 5} trailing',
    '{"zone": 5}{"zone": 6}',
    '{"zone": 5}, {"end": 1}',
    ' \n{"zone": 91, "zone": 7}\t',
    '{"zone": 7, "zone": null}',
    '{"Zone": 7, "inner": {"zone": 7}}',
    '{"\\u007aone": -0}',
    '{"zone": "7"}',
    '{"zone": 7.0}',
    '{"zone": 7e0}',
    '{"zone": 07}',
    '{"zone": NaN}',
    '{"zone": true}',
    '{"zone": [7]}',
    '{"zone": 7,}',
    '{"zone": 9223372036854775807}',
    '{"zone": 9223372036854775808}',
    '{"note": "a \\"quoted\\" \\\\", "zone": 12}',
    '[{"zone": 7}]',
    "null",
    "7",
]
TIMES = [
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "2023-02-29",
    "2024-02-29",
    "2024-1-05",
    "2024-01-05\n",
    "２０２４-01-05",
    "2025-03-09 02:30:00",
    "2016-12-31 23:59:60",
    "2024-01-05 24:00:00",
    "2024-01-05T10:00:00",
]
CSV_LINES = {
    "bills": [
        ",,,,,,",
        "NaN,-0.0,a,b,c,d,2147483647",
        "1,1,a,b,c,d,2147483648",
        "1.,1,a,b,c,d,1",
        "1e3,1,a,b,c,d,1",
        " 1,1,a,b,c,d,1",
        "1,1,a,b,c,d,1\n",
        '1,1,"a,b",c,d,1',
    ],
    "flowers": [",,,,", "4,2,1,0.1,setosa\n", "8,5,7,3,Setosa", "NaN,2,1,1,setosa"],
    "machine_log": [
        ",,,,,,",
        "1,p,l,1,-0.9995,-31,2",
        "1,p,M,1,0.00049999999,2147483648,1",
        "1,p,L,1,9999999.9995,1,0",
        "1,p,H,1,999999999999999999.99999,999999999999999999,0",
    ],
}
# Invalid or edge-case rules for the orders table, as (function, arguments, filter) tuples.
ORDER_RULES = [
    ("sql_expression", '{"expression": "total_amount >"}', None),
    ("is_not_null", '{"column": "order_id"}', "no_such_column > 0"),
    ("is_not_less_than", '{"column": "order_status", "limit": 1}', None),
    (
        "is_in_list",
        '{"column": "order_status", "allowed": ["shipped", null], "note": 1}',
        "item_count > 8",
    ),
    ("is_unique", '{"columns": ["user_id"]}', "item_count > 8"),
    (
        "is_in_range",
        '{"column": "item_count", "min_limit": 0, "max_limit": null}',
        None,
    ),
]


def write_edge_case_tables(source_dir: str, target_dir: Path) -> None:
    """Copy each table in ``source_dir`` to ``target_dir``, with edge-case rows appended."""
    for file in Path(source_dir).glob("*.parquet"):
        table = pq.read_table(file)
        if file.stem in PRESERVED_COLUMNS:
            edge_cases = pa.Table.from_pylist(
                list(_generate_edge_case_rows(file.stem, table)), table.schema
            )
            table = pa.concat_tables([table, edge_cases])
        pq.write_table(table, target_dir / file.name)


def _generate_edge_case_rows(table_name: str, table: pa.Table) -> Iterator[dict]:
    rows = table.to_pylist()
    preserved_columns = PRESERVED_COLUMNS[table_name]
    mutable_fields = [
        field for field in table.schema if field.name not in preserved_columns
    ]
    mutations = [
        _make_column_mutation(field.name, mutate)
        for field in mutable_fields
        for mutate in _get_field_mutations(field)
    ]
    mutations.append(
        lambda row: {column: None for column in row if column not in preserved_columns}
    )
    mutations += [
        lambda row, values=values: values
        for values in _special_values(table_name, rows)
    ]

    for row_id, mutation in zip(count(9_000_000_000_000), mutations):
        row = rows[row_id * 7 % len(rows)]
        id_override = (
            {preserved_columns[0]: type(row[preserved_columns[0]])(row_id)}
            if preserved_columns[0]
            else {}
        )
        yield {**row, **mutation(row), **id_override}
    if table_name in SKEWED_TABLES:
        yield from [rows[len(rows) // 2]] * (len(rows) // 2)


def _make_column_mutation(column: str, mutate: Callable) -> Callable[[dict], dict]:
    return lambda row: {column: mutate(row[column])}


def _get_field_mutations(field: pa.Field) -> list[Callable]:
    values = [None]
    if pa.types.is_floating(field.type):
        values += [NAN, INF, -INF, 0.0, -0.0]
    elif pa.types.is_integer(field.type):
        values += [0, -1, 2**31 - 1]
    elif pa.types.is_string(field.type):
        values += ["", " ", "\U0001f600", "\uffff"]
    mutations = [lambda _, value=value: value for value in values]
    if pa.types.is_string(field.type):
        mutations += [
            lambda text: text and text.upper(),
            lambda text: text and text + "\n",
        ]
    return mutations


def _special_values(table_name: str, rows: list[dict]) -> list[dict]:
    match table_name:
        case "maintenance_records":
            return [{"technician_note": note} for note in NOTES]
        case "documents":
            return [{"text": note} for note in NOTES]
        case "shift_notes":
            return [
                {"note_text": note}
                for note in [*NOTES, "1 " * 20_000, "(1)(2) +(44) 20.7946-0958 1.1.1.1"]
            ]
        case "taxi_trips":
            return [{"meter_payload": payload} for payload in PAYLOADS]
        case "user_accounts":
            return [{"created_on": time, "last_login": time} for time in TIMES]
        case "user_orders":
            return [{"user_id": rows[0]["user_id"]}] * (len(rows) // 2)
        case "landed_csv":
            return [
                {
                    "feed": feed,
                    "file_name": f"odd_{feed}.csv",
                    "line_no": line_no,
                    "line_text": line,
                }
                for feed, lines in CSV_LINES.items()
                for line_no, line in enumerate([lines[0], *lines], start=1)
            ]
        case "rule_history":
            approval = {
                "env": "prod",
                "rule_set": "user_orders",
                "status": "approved",
                "criticality": None,
            }
            approval["changed_at"] = datetime(2025, 4, 15)
            rule_columns = ("check_function", "arguments", "row_filter")
            return [
                {
                    **approval,
                    **dict(zip(rule_columns, rule)),
                    "rule_name": f"odd_{index}",
                }
                for index, rule in enumerate(ORDER_RULES)
            ]
    return []
