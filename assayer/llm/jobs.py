"""Predefined corpus jobs. Each applies one operator with its production settings to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    unhex,
)

from assayer.jobs.common import read_table
from assayer.llm import bpe, warc
from assayer.llm.exact_dedup import find_exact_duplicates
from assayer.llm.frames import stored, text_or_empty
from assayer.llm.language_id import identify_language, train_language_model
from assayer.llm.mixing import MixTarget, mix_sources
from assayer.llm.sharding import assign_shards, build_star_links
from assayer.llm.simhash import SimHash, find_near_duplicates
from assayer.llm.substring_dedup import remove_repeated_substrings
from assayer.llm.token_files import read_token_files, write_token_files
from assayer.sources.workspace import Workspace

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
NEAR_DUPLICATES = SimHash(shingle_words=3, max_distance=2)
MIXTURE = MixTarget(entropy=0.999, max_epochs=1.25)


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicates, ignoring ASCII case, and mark the largest id in each group as kept."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep="largest", fold_case=True
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id among its near-duplicates."""
    result = find_near_duplicates(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATES
    )
    return result.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report its token count with digests of the ids and the decoded text."""
    tokenizer_path = tokenizer_file(BYTE_TOKENIZER, tokenizer_dir)
    return bpe.round_trip(
        read_table(spark, data_dir, "documents"), tokenizer_path
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a training mixture the size of the corpus, reweighted so that no source dominates."""
    mixture = mix_sources(read_table(spark, data_dir, "documents"), MIXTURE)
    return mixture.select(
        "doc_id", "source", "n_tokens", "source_weight", "epoch", "position"
    )


def page_archive(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write the pages to WARC files with deduplicated payloads, and read back the record metadata."""
    output_dir = (workspace or Workspace(spark)).path("archives")
    warc.write_pages(
        read_table(spark, data_dir, "pages"), output_dir, revisit_from_bytes=0
    )
    return warc.read_pages(spark, output_dir).drop("url", "payload")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeat occurrences of 100-byte substrings, and summarise each document's removed and remaining text."""
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the documents into eight shards of equal byte size, co-locating identical texts where they fit."""
    text = text_or_empty("text").cast("binary")
    docs = stored(
        read_table(spark, data_dir, "documents").select(
            "doc_id",
            (length(text).cast("bigint") + 1).alias("size"),
            crc32(text).alias("text_crc32"),
            unhex(sha2(text, 256)).alias("digest"),
        )
    )
    sharded = assign_shards(
        docs.drop("digest"), build_star_links(docs, "digest"), shards=8
    )
    size_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on two thirds of the documents, and predict the language of every document."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids to seekable files, then read them back and return each document's offset, length and checksum."""
    output_dir = (workspace or Workspace(spark)).path("tokens")
    tokenizer_path = tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, tokenizer_path, end_id=1
    )
    documents = read_token_files(spark, output_dir, packed=True)
    return documents.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )
