import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def small_corpus(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def small_documents(small_corpus):
    return pq.read_table(f"{small_corpus}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def sample_rows(small_documents):
    """The ``(doc_id, text)`` pairs of the smallest corpus."""
    return [(row["doc_id"], row["text"]) for row in small_documents]
