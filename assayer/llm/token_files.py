"""Store token ids in Zstandard seekable files, which allow random access to individual documents.

Documents are sorted by ascending id within each file, and file names sort in the same order. Each file contains:

* one independent frame per document, with its token ids as little-endian unsigned integers;
* a skippable frame with JSON metadata: ``id_bytes`` (the width of those integers) and ``doc_ids``;
* the seek table, with each frame's compressed size, uncompressed size and checksum.

Any Zstandard decoder can decompress a file to its raw token ids. The Parquet table ``_manifest``,
written last, lists each file with its document id range and global token offset.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterable, Iterator
from contextlib import closing
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, concat, lit, substring
from xxhash import xxh64_intdigest

from assayer.functions.columns import named
from assayer.llm.frames import stored, text_or_empty
from assayer.llm.tasks import (
    BATCH_BYTES,
    RangeReader,
    make_arrow_udf,
    lengths_to_offsets,
    unpack_int_lists,
    map_batches,
    new_file,
    create_output_dir,
    slice_batch,
)
from assayer.llm.tokenizing import BatchTokenizer
from assayer.runtime import get_broadcast_limit, measure_size_bytes
from assayer.sources import files

# Magic numbers and struct layouts of the Zstandard seekable format.
_CONTENTS_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_FRAME_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")

_MANIFEST_DIR = "_manifest"
_WRITE_RESULT_SCHEMA = (
    "file string, first_id bigint, last_id bigint, documents bigint, tokens bigint"
)
_FRAME_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, path string, offset bigint, size bigint, checksum bigint"
# Read and write tasks hold a file's entire seek table in memory, so roll over to a new file at this limit.
_MAX_DOCUMENTS_PER_FILE = 2**20
_OPENING_BYTES = 64

# A document id and the uncompressed content of its frame.
Document = tuple[int | None, bytes]


class CorruptTokenFileError(ValueError):
    """Raised when a token file's seek table or one of its frames is corrupt."""


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    *,
    end_id: int | None = None,
    file_tokens: int = 2**27,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each full text with ``tokenizers``, write the ids to a new directory and return the manifest.

    Each row becomes one document, terminated by ``end_id`` if given; an empty text produces no other
    tokens. Document ids are integers. Null ids sort first, and rows with the same id, including exact
    duplicates, are all kept and ordered by text. A file is closed at the latest after the document
    that brings it to ``file_tokens``, so documents never span files.
    """
    if end_id is not None and not 0 <= end_id < 2**31:
        raise ValueError("end_id must be from 0 to 2**31 - 1")
    if file_tokens < 1:
        raise ValueError("file_tokens must be positive")
    spark = docs.sparkSession
    ending = [] if end_id is None else [end_id]
    tokenizer = spark.sparkContext.broadcast(BatchTokenizer(tokenizer_file))
    input_df = docs.select(
        named(id_column).cast("bigint"), text_or_empty(text_column).cast("binary")
    ).toDF("id", "text")
    # Partitioning on a text prefix preserves the sort order and reduces skew from null or heavily duplicated ids.
    text_prefix = substring("text", 1, _OPENING_BYTES)
    sorted_df = input_df.repartitionByRange("id", text_prefix).sortWithinPartitions(
        "id", "text"
    )
    write = partial(
        _write_partition,
        create_output_dir(spark, folder),
        tokenizer,
        ending,
        file_tokens,
    )

    # An unpartitioned window is fine here: the manifest has only one row per file.
    cumulative_window = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, 0)
    manifest = map_batches(sorted_df, write, _WRITE_RESULT_SCHEMA).withColumn(
        "start", F.sum("tokens").over(cumulative_window) - col("tokens")
    )
    manifest.write.parquet(f"{folder}/{_MANIFEST_DIR}/files")
    return _read_manifest(spark, folder)


def read_token_files(
    spark: SparkSession,
    folder: str,
    requested_ids: DataFrame | None = None,
    *,
    packed: bool = False,
) -> DataFrame:
    """Read documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    A frame checksum mismatch fails the job with `CorruptTokenFileError`.

    Args:
        requested_ids: DataFrame whose first column holds the document ids to read. Only those documents
            are decompressed. If the ids are small enough to broadcast, files are also pruned by id range.
            Unknown, null and duplicate ids are ignored.
        packed: return token ids as a binary of little-endian 32-bit integers instead of an array.
    """
    manifest = _read_manifest(spark, folder)
    read = partial(_read_frames, packed)
    schema = f"doc_id bigint, start bigint, n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}"
    if requested_ids is None:
        return map_batches(
            _list_files(manifest, folder),
            lambda batches: read(_list_frames(batches)),
            schema,
        )
    ids = stored(
        requested_ids.select(requested_ids[0].cast("bigint").alias("doc_id"))
        .dropna()
        .distinct()
    )
    if measure_size_bytes(ids) <= get_broadcast_limit(spark):
        manifest = _prune_files_by_id(manifest, ids)
        ids = broadcast(ids)
    frames = map_batches(
        _list_files(manifest, folder), _list_frames, _FRAME_SCHEMA
    ).join(ids, "doc_id", "left_semi")
    return map_batches(frames.sortWithinPartitions("path", "offset"), read, schema)


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{_WRITE_RESULT_SCHEMA}, start bigint").parquet(
        f"{folder}/{_MANIFEST_DIR}/files"
    )


def _list_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Return the ``path`` and ``start`` of each file in the manifest, with as many partitions as files."""
    path = concat(lit(f"{files.qualify_path(manifest.sparkSession, folder)}/"), "file")
    return manifest.select(path.alias("path"), "start").repartition(
        max(manifest.count(), 1)
    )


def _prune_files_by_id(manifest: DataFrame, ids: DataFrame) -> DataFrame:
    """Filter the manifest to files whose id range contains any of ``ids``, which must be small enough to collect."""
    spark = manifest.sparkSession
    sorted_ids = spark.sparkContext.broadcast(
        np.sort(ids.toArrow()["doc_id"].to_numpy())
    )

    def contains_any_id(first_ids: pa.Array, last_ids: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(sorted_ids.value, first_ids)
            < np.searchsorted(sorted_ids.value, last_ids, "right")
        )

    id_bounds = (coalesce(column, lit(-(2**63))) for column in ("first_id", "last_id"))
    return manifest.filter(
        make_arrow_udf(spark, contains_any_id, "boolean")(*id_bounds)
    )


def _write_partition(
    folder: str,
    tokenizer: Broadcast[BatchTokenizer],
    ending: list[int],
    file_tokens: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    id_dtype = np.dtype(
        "<u2" if max([tokenizer.value.largest_id, *ending]) < 2**16 else "<u4"
    )
    documents = _encode_documents(batches, tokenizer.value, np.array(ending, id_dtype))
    for file_index, first_doc in enumerate(documents):
        file_name = (
            f"part-{TaskContext.get().partitionId():08d}-{file_index:08d}.tokens.zst"
        )
        yield _write_file(
            folder,
            file_name,
            chain([first_doc], documents),
            id_dtype.itemsize,
            file_tokens,
        )


def _encode_documents(
    batches: Iterable[pa.RecordBatch], tokenizer: BatchTokenizer, ending: np.ndarray
) -> Iterator[Document]:
    for batch in filter(len, batches):
        encoded = tokenizer.encode(batch["text"])
        token_ids = encoded.values.to_numpy().astype(ending.dtype)
        offsets = encoded.offsets.to_pylist()
        for doc_id, start, stop in zip(batch["id"].to_pylist(), offsets, offsets[1:]):
            yield doc_id, token_ids[start:stop].tobytes() + ending.tobytes()


def _write_file(
    folder: str,
    file_name: str,
    documents: Iterator[Document],
    id_bytes: int,
    file_tokens: int,
) -> pa.RecordBatch:
    """Write documents until the file reaches its token or document limit, and return its manifest row."""
    compressor = zstandard.ZstdCompressor(level=1)
    seek_table = bytearray()
    doc_ids = []
    token_count = 0
    with new_file(folder, file_name) as file:
        for doc_id, data in islice(documents, _MAX_DOCUMENTS_PER_FILE):
            seek_table += _ENTRY.pack(
                file.write(compressor.compress(data)), len(data), _checksum(data)
            )
            doc_ids.append(doc_id)
            token_count += len(data) // id_bytes
            if token_count >= file_tokens:
                break
        metadata = json.dumps(
            {"id_bytes": id_bytes, "doc_ids": doc_ids}, separators=(",", ":")
        )
        seek_table += _ENTRY.pack(
            file.write(_build_skippable_frame(_CONTENTS_MAGIC, metadata.encode())),
            0,
            _checksum(b""),
        )
        seek_table += _FOOTER.pack(len(doc_ids) + 1, _CHECKSUM_FLAG, _FOOTER_MAGIC)
        file.write(_build_skippable_frame(_SEEK_TABLE_MAGIC, seek_table))
    stats = {
        "first_id": doc_ids[0],
        "last_id": doc_ids[-1],
        "documents": len(doc_ids),
        "tokens": token_count,
    }
    return pa.record_batch(
        {
            "file": [file_name],
            **{key: pa.array([value], pa.int64()) for key, value in stats.items()},
        }
    )


def _list_frames(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the frame location of every document, reading only each file's metadata frame and seek table."""
    for file_info in chain.from_iterable(batch.to_pylist() for batch in batches):
        with closing(RangeReader(file_info["path"])) as reader:
            compressed_sizes, uncompressed_sizes, checksums = _read_seek_table(
                reader, file_info["path"]
            )
            offsets = lengths_to_offsets(compressed_sizes[:-1])
            metadata = json.loads(
                reader.read(int(offsets[-1]), int(compressed_sizes[-1]))[
                    _FRAME_HEADER.size :
                ]
            )
        token_counts = uncompressed_sizes[:-1] // metadata["id_bytes"]
        yield pa.record_batch(
            {
                "doc_id": pa.array(metadata["doc_ids"], pa.int64()),
                "start": file_info["start"] + lengths_to_offsets(token_counts)[:-1],
                "n_tokens": token_counts,
                "path": pa.repeat(file_info["path"], len(token_counts)),
                "offset": offsets[:-1],
                "size": compressed_sizes[:-1],
                "checksum": checksums[:-1],
            }
        )


def _read_seek_table(reader: RangeReader, path: str) -> np.ndarray:
    """Return the frames' compressed sizes, uncompressed sizes and checksums as a three-row array."""
    footer_start = max(reader.size - _FOOTER.size, 0)
    frame_count, flags, magic = _FOOTER.unpack(
        reader.read(footer_start, _FOOTER.size).ljust(_FOOTER.size)
    )
    entries_start = footer_start - frame_count * _ENTRY.size
    if (flags, magic) != (_CHECKSUM_FLAG, _FOOTER_MAGIC) or entries_start < 0:
        raise CorruptTokenFileError(f"{path} doesn't end in a seek table")
    table = (
        np.frombuffer(reader.read(entries_start, frame_count * _ENTRY.size), "<u4")
        .reshape(-1, 3)
        .T.astype(np.int64)
    )
    if table[0].sum() != entries_start - _FRAME_HEADER.size:
        raise CorruptTokenFileError(f"the seek table of {path} doesn't fit its size")
    return table


def _read_frames(
    packed: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_batch(batch, 4 * batch["n_tokens"].to_numpy(), BATCH_BYTES):
            token_ids = list(_decompress_frames(chunk.to_pylist()))
            column = (
                pa.array(token_ids, pa.binary())
                if packed
                else unpack_int_lists(token_ids)
            )
            yield chunk.select(["doc_id", "start", "n_tokens"]).append_column(
                "token_ids", column
            )


def _decompress_frames(frames: list[dict]) -> Iterator[bytes]:
    """Decompress each frame, verify its checksum and yield its token ids widened to 32 bits."""
    decompressor = zstandard.ZstdDecompressor()
    for path, file_frames in groupby(frames, itemgetter("path")):
        with closing(RangeReader(path)) as reader:
            for frame in file_frames:
                try:
                    data = decompressor.decompress(
                        reader.read(frame["offset"], frame["size"])
                    )
                except zstandard.ZstdError:
                    data = None
                if data is None or _checksum(data) != frame["checksum"]:
                    raise CorruptTokenFileError(
                        f"the frame of document {frame['doc_id']} in {path} is damaged"
                    )
                is_uint16 = len(data) == 2 * frame["n_tokens"]
                yield (
                    np.frombuffer(data, "<u2").astype("<u4").tobytes()
                    if is_uint16
                    else data
                )


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return _FRAME_HEADER.pack(magic, len(content)) + content


def _checksum(data: bytes) -> int:
    return xxh64_intdigest(data) & 0xFFFFFFFF
