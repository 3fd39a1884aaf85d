"""Fixtures with the edge cases that every corpus operator must handle."""

import pytest
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from cellweave.llm.pretokens import read_tokenizer
from tests.conftest import sample_dir
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    return make_documents(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return make_documents(spark, [])


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer())
