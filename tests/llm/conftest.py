"""Fixtures for the corpus operators. TOKENIZER_DIR points to the directory of BPE rank files."""

import pytest
import tiktoken

from docloom.llm.vocabulary import SPLIT_PATTERN, Vocabulary
from tests.llm import samples
from tests.support import read_records


@pytest.fixture(scope="session")
def odd_documents():
    return samples.edge_case_documents()


@pytest.fixture(scope="session")
def odd(spark, odd_documents):
    return samples.create_documents_df(spark, odd_documents)


@pytest.fixture(scope="session")
def empty(spark):
    return samples.create_documents_df(spark, [])


@pytest.fixture(scope="session")
def sample_documents(data_dir):
    return [
        samples.Document(**record) for record in read_records(data_dir, "documents")
    ]


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="session")
def token_ids(vocabulary):
    """Return a tiktoken encode function to use as an independent reference."""
    encoding = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")
