"""Encode text to byte-level BPE token IDs and decode it back, using a streaming transducer.

Tokenization requires no shuffle, and only the contents of the tokenizer file are broadcast.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from assayer.functions.columns import helper_name, named
from assayer.llm.frames import text_or_empty
from assayer.llm.tasks import make_arrow_udf, unpack_int_lists
from assayer.llm.transducer import BytePairModel
from assayer.runtime import spread

_CHUNK_LENGTH = 2**15


def encode(
    docs_df: DataFrame,
    tokenizer_file: str,
    text_column: str = "text",
    output_column: str = "token_ids",
) -> DataFrame:
    """Add a column of token IDs, matching the ``tokenizers`` library with ``add_special_tokens=False``.

    Special tokens that appear literally in the text map to their IDs. There is no truncation or padding, empty
    text yields an empty array, and every row is encoded independently, including duplicates. ``tokenizer_file``
    is the tokenizer's JSON file and only needs to exist on the driver.
    """
    encode_udf = make_arrow_udf(
        docs_df.sparkSession,
        partial(_encode, _broadcast_model(docs_df, tokenizer_file)),
        "array<int>",
    )
    return spread(docs_df).withColumn(
        output_column, encode_udf(text_or_empty(text_column).cast("binary"))
    )


def decode(
    docs_df: DataFrame,
    tokenizer_file: str,
    ids_column: str = "token_ids",
    output_column: str = "text",
) -> DataFrame:
    """Add a column with the text decoded from each array of token IDs, including special tokens.

    Null arrays are treated as empty. Null and unknown IDs are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    decode_udf = make_arrow_udf(
        docs_df.sparkSession,
        partial(_decode, _broadcast_model(docs_df, tokenizer_file)),
        "string",
    )
    return docs_df.withColumn(
        output_column,
        decode_udf(coalesce(named(ids_column).try_cast("array<int>"), array())),
    )


def round_trip(
    docs_df: DataFrame,
    tokenizer_file: str,
    text_column: str = "text",
    ids_output: str = "token_ids",
    text_output: str = "decoded",
) -> DataFrame:
    """Run `encode` and `decode` in a single UDF, using one Python worker per task instead of two."""
    round_trip_fn = partial(_round_trip, _broadcast_model(docs_df, tokenizer_file))
    temp_column = helper_name("both")
    round_trip_udf = make_arrow_udf(
        docs_df.sparkSession, round_trip_fn, "ids array<int>, text string"
    )
    result_df = spread(docs_df).withColumn(
        temp_column, round_trip_udf(text_or_empty(text_column).cast("binary"))
    )
    return result_df.withColumns(
        {ids_output: col(temp_column)["ids"], text_output: col(temp_column)["text"]}
    ).drop(temp_column)


def _broadcast_model(
    docs_df: DataFrame, tokenizer_file: str
) -> Broadcast[BytePairModel]:
    return docs_df.sparkSession.sparkContext.broadcast(
        BytePairModel(json.loads(Path(tokenizer_file).read_bytes()))
    )


def _encode(model: Broadcast[BytePairModel], texts: pa.Array) -> pa.Array:
    streams = (
        _iter_chunks(text.decode(errors="replace")) for text in texts.to_pylist()
    )
    return unpack_int_lists(
        [b"".join(model.value.encode(stream)) for stream in streams]
    )


def _decode(model: Broadcast[BytePairModel], lists: pa.Array) -> pa.Array:
    ids = lists.values.fill_null(-1).to_numpy()
    offsets = lists.offsets.to_pylist()
    streams = (
        (chunk.tolist() for chunk in _iter_chunks(ids[start:end]))
        for start, end in zip(offsets, offsets[1:])
    )
    return pa.array(
        ["".join(model.value.decode(stream)) for stream in streams], pa.string()
    )


def _round_trip(model: Broadcast[BytePairModel], texts: pa.Array) -> pa.Array:
    ids = _encode(model, texts)
    return pa.StructArray.from_arrays([ids, _decode(model, ids)], ["ids", "text"])


def _iter_chunks(sequence: Sequence) -> Iterator[Sequence]:
    return (
        sequence[start : start + _CHUNK_LENGTH]
        for start in range(0, len(sequence), _CHUNK_LENGTH)
    )
