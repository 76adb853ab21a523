import pyarrow.parquet as pq
import pytest

from settlecast.llm import byte_bpe, token_counts
from settlecast.llm.queries import BYTE_BPE_FILE, WORD_BPE_FILE, tokenizer_path
from tests.llm.corpus import documents


@pytest.fixture(scope="session")
def codec():
    return byte_bpe.load_codec(tokenizer_path(BYTE_BPE_FILE))


@pytest.fixture(scope="session")
def word_tokenizer():
    return token_counts.load_tokenizer(tokenizer_path(WORD_BPE_FILE))


@pytest.fixture(scope="session")
def sample_texts(tiny):
    """The texts of the smallest sample corpus."""
    return (
        pq.read_table(f"{tiny}/documents.parquet").sort_by("doc_id")["text"].to_pylist()
    )


@pytest.fixture
def folder_of(spark, tmp_path):
    """A factory that writes texts as a documents table and returns the dataset directory."""

    def write_documents(texts):
        documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
        return str(tmp_path)

    return write_documents
