from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

from stridewind.llm.queries import read_corpus_table
from tests.llm.corpus import DOCS, write_corpus


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("corpus"), DOCS)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty"), [], [])


@pytest.fixture(scope="session")
def docs(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return read_corpus_table(spark, corpus_dir, "documents")
