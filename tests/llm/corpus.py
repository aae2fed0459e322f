"""Small test corpora. All texts are synthetic, and many are deliberate edge cases."""

from __future__ import annotations

import random
import tracemalloc
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "document digest kept keeper fingerprint block node label anchor id group row Rank a.b".split()
# Disable AQE partition coalescing so that small test inputs stay spread across partitions.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def prose(
    num_words: int,
    seed: int,
    syllables: str = "an ber co dil en fa gor hu is ken lo mar ne ol pri",
) -> str:
    """Generate sentences of synthetic words. Different seeds produce unrelated texts."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return "".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        + rng.choice([*" " * 8, ", ", ".\n"])
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    "Two words",
    "two  WORDS",
    "two words",
    "École İstanbul ΟΔΟΣ Straße",
    "école İstanbul ΟΔΟΣ STRAßE",
    "École İSTANBUL ΟΔΟΣ straße",
    "no break space\x1cand\x85more\x00null é ́x",
    "日本語のテキスト。\U0001f600\U0001f9ea \U00020000\U0001d400 �",
    "it's I'll they'RE 12345 6,7!!! <|endoftext|> <|ENDOFTEXT|>.<|startoftext|>x",
    "12 + 34 = 46 !!!",
    "x" * 5000,
    "ab " * 3000,
    prose(70_000, seed=1),
]
# Covers null IDs, duplicate IDs with different texts, and exact duplicate rows.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, start=-3),
    (None, prose(60, seed=2)),
    (None, prose(60, seed=3)),
    (2**62, prose(60, seed=3)),
    (100, prose(60, seed=4)),
    (100, prose(60, seed=5)),
    *[(101, prose(60, seed=6))] * 3,
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs."""
    return frame(spark, "doc_id bigint, text string", rows).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("mine")))


def nulls_first(row: tuple) -> tuple:
    """Return a sort key for a ``(doc_id, text)`` pair that matches the operators' nulls-first ordering."""
    return row[0] is not None, row[0] or 0, encode_utf8(row[1])


def encode_utf8(text: str | None) -> bytes:
    return (text or "").encode()


def measure_peak_memory(func: Callable[[], object]) -> int:
    """Return the peak memory, in bytes, allocated by Python and NumPy while running ``func``."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
