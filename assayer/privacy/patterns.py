"""List, mask and count PII using regex patterns. Texts are always scanned in full."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    concat,
    count,
    count_if,
    inline,
    length,
    lit,
    posexplode,
    size,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from assayer.functions.columns import any_of, helper_name, named
from assayer.functions.pii import EMAIL_ADDRESS, Recognizer
from assayer.functions.written_numbers import mask_numbers, detect_number_types
from assayer.operators.feeds import union_all
from assayer.runtime import spread


def list_findings(
    df: DataFrame, key: str, text_column: str, recognizers: Sequence[Recognizer]
) -> DataFrame:
    """Return one row per match with ``entity_type``, ``start_position``, ``matched_text`` and ``confidence``.

    ``key`` must be unique. Positions are 1-based code point offsets, computed as a running sum of
    match and gap lengths. Only the matches and gap lengths are shuffled, not the full text.
    """
    text = named(text_column)

    def extract_candidates(recognizer: Recognizer) -> Column:
        return struct(
            lit(recognizer.entity_type).alias("entity_type"),
            lit(recognizer.confidence).alias("confidence"),
            lit(recognizer.pattern).alias("pattern"),
            recognizer.candidates(text).alias("matches"),
        )

    gap_lengths = transform(split(text, col("pattern")), lambda gap: length(gap))
    matches = (
        spread(df.select(named(key), text))
        .select(named(key), text, inline(array(*map(extract_candidates, recognizers))))
        .withColumn("gaps", when(size("matches") > 0, gap_lengths))
        .select(
            named(key),
            "entity_type",
            "confidence",
            "gaps",
            posexplode("matches").alias("index", "matched_text"),
        )
        .withColumn("stride", col("gaps")[col("index")] + length("matched_text"))
    )
    end_position = F.sum("stride").over(
        Window.partitionBy(named(key), "entity_type").orderBy("index")
    )
    with_positions = matches.withColumn(
        "start_position", (end_position - length("matched_text") + 1).cast("int")
    )

    is_rejected = any_of(
        when(
            col("entity_type") == recognizer.entity_type,
            ~recognizer.verify(col("matched_text")),
        ).otherwise(False)
        for recognizer in recognizers
        if recognizer.verify
    )
    return with_positions.filter(~is_rejected).select(
        named(key), "entity_type", "start_position", "matched_text", "confidence"
    )


def anonymize(
    df: DataFrame, text_column: str, recognizers: Mapping[str, Recognizer]
) -> DataFrame:
    """Replace matches in ``text_column`` with placeholders, applying the recognizers in order.

    Each key of ``recognizers`` names a new column that counts that recognizer's replacements.
    """
    text = named(text_column)
    df = spread(df)
    for count_column, recognizer in recognizers.items():
        with_count = df.withColumn(count_column, recognizer.count(text))
        df = with_count.withColumn(
            text_column,
            when(named(count_column) > 0, recognizer.mask(text)).otherwise(text),
        )
    return df


def anonymize_written_numbers(
    df: DataFrame, text_column: str, replaced_column: str
) -> DataFrame:
    """Mask email addresses, then numeric PII in common formats, listing each match's type in ``replaced_column``."""
    text = named(text_column)
    email_labels = array_repeat(
        lit(EMAIL_ADDRESS.entity_type), EMAIL_ADDRESS.count(text)
    )
    without_emails = spread(df).withColumns(
        {replaced_column: email_labels, text_column: EMAIL_ADDRESS.mask(text)}
    )
    replaced_types = concat(named(replaced_column), detect_number_types(text))
    return without_emails.withColumns(
        {replaced_column: replaced_types, text_column: mask_numbers(text)}
    )


def scan_columns(
    tables: Mapping[str, DataFrame], recognizers: Mapping[str, Recognizer]
) -> DataFrame:
    """Count values containing PII, returning one row per top-level string column of each table.

    Each key of ``recognizers`` names a count column; ``pii_rows`` counts values with any match.
    Every table is scanned once, and matched text is never included in the output.
    """
    scans = [
        _scan_table(name, df, recognizers)
        for name, df in tables.items()
        if _text_columns(df)
    ]
    if not scans:
        raise ValueError("none of the tables has a text column")
    return union_all(scans).withColumn(
        "pii_share", try_divide("pii_rows", "value_rows")
    )


def _scan_table(
    table_name: str, df: DataFrame, recognizers: Mapping[str, Recognizer]
) -> DataFrame:
    columns = _text_columns(df)
    flags, counts = {}, []
    for column in columns:
        flag_columns = {
            count_column: helper_name("found") for count_column in recognizers
        }
        flags.update(
            {
                flag: recognizers[name].occurs_in(named(column))
                for name, flag in flag_columns.items()
            }
        )
        counts.append(
            struct(
                lit(column).alias("column_name"),
                count(named(column)).alias("value_rows"),
                *(count_if(flag).alias(name) for name, flag in flag_columns.items()),
                count_if(any_of(map(col, flag_columns.values()))).alias("pii_rows"),
            )
        )
    totals = (
        spread(df.select(*map(named, columns)))
        .withColumns(flags)
        .agg(array(*counts).alias("columns"))
    )
    return totals.select(lit(table_name).alias("table_name"), inline("columns"))


def _text_columns(df: DataFrame) -> list[str]:
    return [name for name, data_type in df.dtypes if data_type == "string"]
