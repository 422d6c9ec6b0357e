from collections.abc import Callable

import pytest


@pytest.fixture(scope="session")
def table(spark) -> Callable:
    """Small tables from rows; ids and texts by default."""

    def make(rows, schema="doc_id long, text string"):
        return spark.createDataFrame(rows, schema)

    return make
