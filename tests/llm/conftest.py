import pyarrow.parquet as pq
import pytest
import tokenizers

from meterflow.llm import bpe, corpus, queries
from tests.helpers import settings


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_docs(sample_dir) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def sample_labels(sample_dir) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def tokenizer() -> bpe.Tokenizer:
    return bpe.Tokenizer(corpus.resolve_vocabulary_path(queries.TOKENIZER_FILE))


@pytest.fixture(scope="session")
def library_tokenizer() -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(
        corpus.resolve_vocabulary_path(queries.TOKENIZER_FILE)
    )


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that small shuffles still run as multiple tasks."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
