"""Publishing to and asking a database that only this process sees."""

import copy
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest

from reelhouse.operators.sinks import key_ranges


@pytest.fixture
def url():
    return f"jdbc:derby:memory:{tempfile.mktemp(prefix='t', dir='')};create=true"


def test_key_ranges_take_every_value_once(spark):
    values = [None, "", "a", "b", "b'", "c", "zz"]
    df = spark.createDataFrame([(v,) for v in values], "k string")
    for bounds in ([], ["b"], ["a", "b", "b", "b'"]):
        found = Counter(r.k for condition in key_ranges("k", bounds) for r in df.where(condition.replace("''", "\\'")).collect())
        assert found == Counter(values)
