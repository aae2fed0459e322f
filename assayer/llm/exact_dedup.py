"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame functions.

Each input partition sorts its digests into a run with one entry per text. In each round, groups of
``fan_in`` adjacent runs are shuffled and merged into one run, as in a binomial tree, until a single
run is left. A merged run stays partitioned across tasks by digest, and an entry is merged with at
most ``fan_in - 1`` others per round, regardless of how many duplicates it represents.

At every level, entries with the same digest merge only if their length and a second, independent hash
also match. Finally, duplicates are verified by comparing their full texts; no other texts are shuffled.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    decode,
    encode,
    floor,
    is_valid_utf8,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    sha2,
    spark_partition_id,
    struct,
    translate,
    unhex,
    when,
    xxhash64,
)

from assayer.functions.columns import named
from assayer.llm.frames import (
    broadcast_if_small,
    document_key,
    join_salted,
    filter_documents,
    stored,
    text_or_empty,
)

KeepStrategy = Literal["smallest", "largest"]

_DEDUP_KEY = ("digest", "length", "witness")
_LATIN_1 = "ISO-8859-1"


class DigestCollisionError(RuntimeError):
    """Raised when different texts match on every digest, to avoid marking them as duplicates."""


def find_exact_duplicates(
    docs: DataFrame,
    *,
    keep: KeepStrategy = "smallest",
    fold_case: bool = False,
    fan_in: int = 16,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each input row's id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Exactly one row is kept per group of identical texts. This includes fully duplicated rows, which all
    count towards the group size. A null id is kept only if the group has no non-null id. Null text is
    treated as empty, and invalid UTF-8 bytes are compared as is.

    Args:
        keep: whether to keep the smallest or the largest id in each group.
        fold_case: whether to ignore case for ASCII letters. Other letters are always case-sensitive.
        fan_in: the number of runs merged into one per round.
    """
    return _flag_duplicates(
        docs, keep, fold_case, fan_in, id_column, text_column
    ).select(
        col("document.id").alias(id_column),
        col("keeper.id").alias("keep_id"),
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    keep: KeepStrategy = "smallest",
    fold_case: bool = False,
    fan_in: int = 16,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, unchanged."""
    flags = _flag_duplicates(docs, keep, fold_case, fan_in, id_column, text_column)
    return filter_documents(docs, document_key(id_column, text_column), flags)


def merge_runs(
    entries: DataFrame, runs: int, fan_in: int, best: Callable[[str], Column]
) -> DataFrame:
    """Merge runs 0 to ``runs - 1`` into one entry per text, with its ``best`` keeper and total group size.

    ``keeper`` is a struct, so Spark uses sort-based aggregation instead of hash aggregation.
    """
    while True:
        merged_run = floor(col("run") / fan_in).alias("run")
        entries = entries.groupBy(*_DEDUP_KEY, merged_run).agg(
            best("keeper").alias("keeper"), F.sum("group_size").alias("group_size")
        )
        runs = -(-runs // fan_in)
        if runs <= 1:
            return entries.drop("run")


def _flag_duplicates(
    docs: DataFrame,
    keep: KeepStrategy,
    fold_case: bool,
    fan_in: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2")
    text = (
        _lower_ascii(text_or_empty(text_column))
        if fold_case
        else text_or_empty(text_column)
    )
    texts = docs.select(
        document_key(id_column, text_column).alias("document"), text.alias("text")
    )

    doc_id = named("document")["id"]
    agg_func, precedence = (
        (F.min, doc_id.isNull()) if keep == "smallest" else (F.max, doc_id.isNotNull())
    )
    sort_key = struct(
        precedence.alias("precedence"),
        doc_id.alias("id"),
        monotonically_increasing_id().alias("row"),
    )
    run = spark_partition_id().alias("run")
    entries = stored(
        texts.select("document", *_identity("text"), sort_key.alias("own"), run)
    )

    num_runs = (entries.agg(F.max("run")).first()[0] or 0) + 1
    leaves = entries.select(
        *_DEDUP_KEY, "run", col("own").alias("keeper"), lit(1).alias("group_size")
    )
    duplicate_groups = stored(
        merge_runs(leaves, num_runs, fan_in, agg_func).filter(col("group_size") > 1)
    )
    flags = stored(
        join_salted(entries, duplicate_groups, _DEDUP_KEY).select(
            "document",
            "digest",
            coalesce("keeper", "own").alias("keeper"),
            coalesce("group_size", lit(1)).alias("group_size"),
            (coalesce("keeper.row", "own.row") == col("own.row")).alias("kept"),
        )
    )
    _verify_no_collisions(texts, flags.filter(col("group_size") > 1))
    return flags


def _verify_no_collisions(texts: DataFrame, duplicates: DataFrame) -> None:
    """Raise if a group has more than one distinct text. Map-side deduplication keeps large groups from causing skew."""
    members = stored(
        duplicates.select("document", col("keeper.row").alias("group")).distinct()
    )
    distinct_texts = (
        texts.join(broadcast_if_small(members), "document")
        .select("group", "text")
        .distinct()
    )
    collisions = (
        distinct_texts.groupBy("group").count().filter(col("count") > 1).count()
    )
    if collisions:
        raise DigestCollisionError(
            f"{collisions} groups of equal digests hold different texts"
        )


def _identity(text: str) -> list[Column]:
    values = unhex(sha2(text, 256)), octet_length(text), xxhash64(text)
    return [value.alias(name) for name, value in zip(_DEDUP_KEY, values)]


def _lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only.

    ``lower`` is much faster than ``translate``, but also changes non-ASCII letters. Both replace all invalid
    bytes with the same character, so invalid UTF-8 is decoded as Latin-1 and lowercased byte by byte.
    """
    translate_lower = partial(
        translate, matching=string.ascii_uppercase, replace=string.ascii_lowercase
    )
    bytewise_lower = encode(
        translate_lower(decode(text.cast("binary"), _LATIN_1)), _LATIN_1
    ).cast("string")
    is_ascii = octet_length(text) == length(text)
    return (
        when(~is_valid_utf8(text), bytewise_lower)
        .when(is_ascii, lower(text))
        .otherwise(translate_lower(text))
    )
