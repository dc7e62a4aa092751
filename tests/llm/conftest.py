"""Uses the session of the tests above; adds small document tables."""

import pytest


@pytest.fixture
def documents(spark):
    def make(texts, extra=""):
        rows = [(k, t) if not isinstance(t, tuple) else t for k, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id bigint, text string")
    return make
