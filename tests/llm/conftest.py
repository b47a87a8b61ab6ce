"""Fixtures shared by the corpus tests."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.builders import settings
from tillbook.llm.queries import EOS_TOKEN_ID, PACKING_TOKENIZER, STORAGE_TOKENIZER
from tillbook.llm.tokenizing import Vocabulary


@pytest.fixture(scope="package")
def spark(spark: SparkSession) -> Iterator[SparkSession]:
    """Use three partitions in the shared session, since every Python task has a fixed overhead."""
    partition_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.leafNodeDefaultParallelism": "3",
    }
    with settings(spark, partition_conf):
        yield spark


@pytest.fixture(scope="session")
def byte_vocabulary() -> Vocabulary:
    return Vocabulary.from_file(PACKING_TOKENIZER, EOS_TOKEN_ID)


@pytest.fixture(scope="session")
def word_vocabulary() -> Vocabulary:
    return Vocabulary.from_file(STORAGE_TOKENIZER, EOS_TOKEN_ID)
