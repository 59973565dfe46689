import pyarrow.parquet as pq
import pytest

from passagework.llm.inputs import load_piece_model


@pytest.fixture(scope="session")
def pieces():
    """Load the public SentencePiece model."""
    return load_piece_model()


@pytest.fixture(scope="session")
def table(sample):
    """Return a function that reads a sample table as a list of dictionaries."""
    return lambda name: pq.read_table(f"{sample.folder}/{name}.parquet").to_pylist()
