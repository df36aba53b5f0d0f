import pytest

from tests.support import session_settings


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    """Reduce parallelism, since the corpora are tiny and every task that runs Python needs a Python worker."""
    with session_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.leafNodeDefaultParallelism": "2",
        },
    ):
        yield
