import os

import pytest

from tests.helpers import settings


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        yield


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
