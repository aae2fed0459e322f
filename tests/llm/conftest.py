"""Data fixtures for the corpus jobs."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import records, get_sample_dir


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory):
    """Return a directory of the smallest sample documents and pages plus edge-case texts, three files per table."""
    data_dir = tmp_path_factory.mktemp("corpus")
    for table, id_col, text_col in (
        ("documents", "doc_id", "text"),
        ("pages", "page_id", "html"),
    ):
        sample = pq.read_table(f"{get_sample_dir('sf0.001')}/{table}.parquet")
        texts = [*EDGE_CASE_TEXTS, sample[text_col][7].as_py()]
        edge_case_rows = [
            {id_col: 1000 + 37 * index, text_col: text}
            for index, text in enumerate(texts)
        ]
        rows = pa.concat_tables(
            [sample, pa.Table.from_pylist(edge_case_rows, sample.schema)]
        )
        (data_dir / f"{table}.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                rows[part::3], data_dir / f"{table}.parquet" / f"{part}.parquet"
            )
    return str(data_dir)


@pytest.fixture(scope="session")
def corpus_rows(corpus_dir):
    """Return the ``(doc_id, text)`` pairs in `corpus_dir`, sorted by ascending ID."""
    return sorted(
        (row["doc_id"], row["text"]) for row in records(corpus_dir, "documents")
    )
