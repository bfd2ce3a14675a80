"""Fixtures for the training data tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from martwright.llm.queries import VOCABULARY_FILE
from martwright.llm.vocabulary import Vocabulary


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark) -> Iterator[None]:
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def vocabulary(tokenizer_dir) -> Vocabulary:
    return Vocabulary((tokenizer_dir / VOCABULARY_FILE).read_text(encoding="utf-8"))


@pytest.fixture(scope="session")
def library(tokenizer_dir) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_dir / VOCABULARY_FILE))
