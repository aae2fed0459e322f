"""Match person and place names from a gazetteer, such as an account table, in free text.

A gazetteer grows with the business, so it is joined against word n-grams rather than loaded into
a single-node matcher. Words are runs of Unicode letters and are lowercased before comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    lower,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    size,
    split,
    substring_index,
)

from assayer.functions.columns import evaluate_once, named
from assayer.operators.lookup import join_lookup
from assayer.runtime import materialize_if_inputs_fixed, spread

# Number of hash buckets for the entries' first words. Bounds the broadcast size regardless of gazetteer size.
_FIRST_WORD_SLOTS = 1 << 21


def build_gazetteer_entries(
    df: DataFrame,
    column: str,
    entity_type: str,
    min_words: int = 1,
    max_words: int | None = None,
) -> DataFrame:
    """Return ``entity_type`` and normalized ``entity_text`` for values of ``column`` within the word count limits."""
    entries = df.select(evaluate_once(_words(named(column))).alias("words")).filter(
        size("words") >= max(min_words, 1)
    )
    if max_words is not None:
        entries = entries.filter(size("words") <= max_words)
    return entries.select(
        lit(entity_type).alias("entity_type"),
        _normalize_phrase(col("words")).alias("entity_text"),
    )


def find_mentions(
    df: DataFrame, key: str, text_column: str, entries: DataFrame
) -> DataFrame:
    """Count ``mentions`` per ``key`` and entry by matching consecutive words, including overlapping matches.

    Entries may have any number of words. Most words in a text start no entry and are filtered out map-side.
    Each remaining word generates one n-gram per possible length of an entry starting with that word.
    """
    gazetteer = materialize_if_inputs_fixed(
        entries.groupBy("entity_text").agg(
            collect_set("entity_type").alias("entity_types")
        )
    )
    slot_sizes = gazetteer.select(
        _hash_to_slot(substring_index("entity_text", " ", 1)).alias("slot"),
        size(split("entity_text", " ")).alias("size"),
    )
    size_bit = expr("shiftleft(1L, size % 64)")
    first_word_index = slot_sizes.groupBy("slot").agg(
        bit_or(size_bit).alias("size_bits")
    )
    ngram_sizes = slot_sizes.agg(collect_set("size")).scalar()

    ngrams = (
        spread(df.select(named(key), named(text_column)))
        .select(named(key), _words(named(text_column)).alias("words"))
        .select("*", posexplode_outer("words").alias("place", "word"))
        .join(broadcast(first_word_index), _hash_to_slot(lower("word")) == col("slot"))
        .withColumn("size", explode(ngram_sizes))
        .filter(
            (col("size_bits").bitwiseAND(size_bit) != 0)
            & (col("place") + col("size") <= size("words"))
        )
        .select(
            named(key),
            _normalize_phrase(F.slice("words", col("place") + 1, col("size"))).alias(
                "entity_text"
            ),
        )
    )
    return (
        join_lookup(ngrams, gazetteer, ["entity_text"])
        .select(named(key), explode("entity_types").alias("entity_type"), "entity_text")
        .groupBy(named(key), "entity_type", "entity_text")
        .agg(count("*").cast("int").alias("mentions"))
    )


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(r"\p{L}+"), 0)


def _normalize_phrase(words: Column) -> Column:
    return lower(array_join(words, " "))


def _hash_to_slot(word: Column) -> Column:
    return pmod(F.hash(word), _FIRST_WORD_SLOTS)
