"""Corpus fixtures shared by the tests in this package."""

from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import make_edge_case_rows


@pytest.fixture
def random() -> Random:
    return Random(0)


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    """Return the directory of the medium-sized sample tables."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_rows(sample_dir: str) -> list[tuple]:
    """Return ``(doc_id, text)`` tuples for the sample documents and the edge-case rows."""
    sample = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    return [*zip(sample["doc_id"], sample["text"]), *make_edge_case_rows()]


@pytest.fixture
def corpus_dir(tmp_path: Path):
    """Return a function that writes ``(doc_id, text)`` rows to a temporary data directory."""

    def write_corpus(rows: list[tuple]) -> str:
        doc_ids, texts = zip(*rows)
        pq.write_table(
            pa.table({"doc_id": doc_ids, "text": texts}), tmp_path / "documents.parquet"
        )
        return str(tmp_path)

    return write_corpus
