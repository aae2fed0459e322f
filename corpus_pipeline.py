"""Five-stage pipeline that turns raw documents into a tokenized training mixture.

Each stage consumes the full output of the previous stage. Only the last stage modifies rows.
Null text is treated as empty, empty input produces empty output, and other columns pass through.
See the operator docstrings for how null IDs, ties and duplicate rows are handled.
"""

from __future__ import annotations

import argparse
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from assayer.functions.columns import helper_name
from assayer.jobs.common import read_table
from assayer.llm import bpe
from assayer.llm.exact_dedup import drop_exact_duplicates
from assayer.llm.frames import text_or_empty
from assayer.llm.jobs import BYTE_TOKENIZER, MIXTURE, NEAR_DUPLICATES, tokenizer_file
from assayer.llm.language_id import filter_by_language, train_language_model
from assayer.llm.mixing import MIXTURE_COLUMNS, mix_sources
from assayer.llm.simhash import drop_near_duplicates
from assayer.runtime import get_session
from assayer.sources import files
from assayer.sources.workspace import Workspace

# Just below 0.5, so that documents split evenly between two languages are kept.
MIN_LANGUAGE_SHARE = 0.45


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language ID model on the labels, then drop documents with no letters or no dominant language."""
    return filter_by_language(
        docs, train_language_model(docs), min_score=MIN_LANGUAGE_SHARE
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest ID."""
    return drop_exact_duplicates(docs, keep="largest", fold_case=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest ID in each SimHash cluster."""
    return drop_near_duplicates(docs, NEAR_DUPLICATES)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving corpus size. Null counts as its own source."""
    prefix = helper_name("mixture")
    return mix_sources(docs, MIXTURE, prefix=prefix).drop(
        *(prefix + name for name in MIXTURE_COLUMNS)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``round_trips`` (whether decoding restores the text)."""
    tokenizer = tokenizer_file(BYTE_TOKENIZER)
    decoded_col = helper_name("decoded")
    round_trip_df = bpe.round_trip(docs, tokenizer, text_output=decoded_col)
    new_cols = {
        "n_tokens": size("token_ids").cast("bigint"),
        "round_trips": col(decoded_col) == text_or_empty("text"),
    }
    return round_trip_df.withColumns(new_cols).drop("text", decoded_col)


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", balance_sources),
    ("bpe_encoding", tokenize),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    workspace: Workspace | None = None,
    *,
    resume: bool = False,
) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing each stage as Parquet in the workspace.

    Output is never overwritten: an existing stage directory raises `FileExistsError` before any stage runs.
    With ``resume``, reuse the output of the leading stages completed by an earlier run on the same documents.
    """
    workspace = workspace or Workspace(spark)
    names = [name for name, _ in STAGES]
    completed = list(
        takewhile(
            lambda name: resume
            and files.exists(spark, workspace.path(f"{name}/_SUCCESS")),
            names,
        )
    )
    for stage_dir in map(workspace.path, names[len(completed) :]):
        if files.exists(spark, stage_dir):
            raise FileExistsError(
                f"{stage_dir} exists already; only a finished stage can be resumed from"
            )

    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if name not in completed:
            stage(spark, docs, sf_dir).write.parquet(workspace.path(name))
        docs = workspace.read(name)
    return docs


def main() -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("workspace", help="the folder to write each stage's result to")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="go on after the stages that are finished there",
    )
    args = parser.parse_args()

    workspace = Workspace(get_session("corpus_pipeline"), args.workspace)
    run(workspace.spark, args.data_dir, workspace, resume=args.resume)
    for name, _ in STAGES:
        print(f"{workspace.path(name)}: {workspace.read(name).count()} rows")


if __name__ == "__main__":
    main()
