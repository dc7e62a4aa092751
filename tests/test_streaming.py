"""The streaming principals load: batches, restart without loss or repeats, repeated keys."""

import os
import tempfile

import pytest

from reelhouse.plans.loads import Workspace, loaded_rows
from reelhouse.plans.model import TABLE_BY_NAME
from reelhouse.plans.validation import LoadError
from reelhouse.plans.warehouse import Warehouse
from reelhouse.streaming import principals
from reelhouse.streaming.principals import principals_stream_load, run_stream_load, stream_source

HEADER = "tconst\tordering\tnconst\tcategory\tjob\tcharacters\n"


class Stream:
    """A folder that files arrive in, and the warehouse they are loaded into."""

    def __init__(self, spark):
        self.spark = spark
        self.base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        self.source = os.path.join(self.base, "in")
        os.makedirs(self.source)
        self.warehouse = Warehouse(spark, f"{self.base}/warehouse", TABLE_BY_NAME)
        self.parents = {"title_basics": spark.createDataFrame([("tt1",), ("tt2",)], "tconst string"),
                        "name_basics": spark.createDataFrame([("nm1",), ("nm2",)], "nconst string")}

    def arrive(self, name, *lines):
        with open(os.path.join(self.source, name), "w", encoding="utf-8") as f:
            f.write(HEADER + "".join(l.replace("|", "\t") + "\n" for l in lines))

    def run(self):
        rows = run_stream_load(stream_source(self.spark, "tsv", self.source), self.warehouse, self.parents, f"{self.base}/stream")
        return sorted(map(tuple, rows.collect()))


@pytest.fixture
def stream(spark):
    return Stream(spark)


FIRST = [("tt1", 1, "nm1", "actor", None, "A"), ("tt2", 1, None, "self", None, "Self x")]


def test_restart_appends_only_new_files(stream, monkeypatch):
    stream.arrive("a.tsv", 'tt1|1|nm1|actor|\\N|["A"]', "tt1|2|nm9|actor|\\N|\\N", 'tt9|1|nm1|self|\\N|["B"]')
    stream.arrive("b.tsv", 'tt2|1|\\N|self|\\N|["Self [x]"]')
    assert stream.run() == FIRST
    stream.arrive("c.tsv", "tt2|2|nm2|writer|story|\\N")
    # the run stops after it has stored the batch, before Spark notes that it is done
    stored = principals.write_record

    def stop(*args):
        stored(*args)
        raise KeyError("stopped")
    monkeypatch.setattr(principals, "write_record", stop)
    with pytest.raises(LoadError, match="stopped"):
        stream.run()
    monkeypatch.setattr(principals, "write_record", stored)
    for _ in range(2):
        assert stream.run() == sorted([*FIRST, ("tt2", 2, "nm2", "writer", "story", None)])
    entry = stream.warehouse.current()[1]["title_principals"]
    assert (entry.num_rows, entry.rows_pruned, entry.rows_written, len(entry.paths)) == (5, 2, 3, 3)


@pytest.mark.parametrize("line, message", [
    ("tt1|1|nm2|actor|\\N|\\N", "more than once"), ("tt9|1|\\N|self|\\N|\\N", "more than once"), ("tt1|x|nm2|actor|\\N|\\N", "typed read"),
    ("tt1|3|nm2|juggler|\\N|\\N", "enum"), ("tt1|\\N|nm2|actor|\\N|\\N", "nulls")])
def test_bad_row_stops_the_load_and_leaves_the_table(stream, line, message):
    stream.arrive("a.tsv", "tt1|1|nm1|actor|\\N|\\N", "tt9|1|nm1|self|\\N|\\N")
    before = stream.run()
    stream.arrive("b.tsv", "tt1|2|nm1|actor|\\N|\\N", line)
    with pytest.raises(LoadError, match=message):
        stream.run()
    assert sorted(map(tuple, stream.warehouse.table("title_principals").collect())) == before


def test_job_publishes_what_a_load_publishes_and_resumes(spark, data_dir, root, monkeypatch):
    folder = f"{data_dir}/sf0.001"
    expected = sorted(map(tuple, loaded_rows(Workspace(spark, folder, root), "title_principals").collect()), key=repr)
    assert sorted(map(tuple, principals_stream_load(spark, folder, root).collect()), key=repr) == expected
    monkeypatch.setattr(principals.PrincipalsStreamLoad, "process", lambda *_: pytest.fail("a batch came twice"))
    principals_stream_load(spark, folder, root)
    assert sorted(map(tuple, Workspace(spark, folder, root).warehouse.table("title_principals").collect()), key=repr) == expected


def test_stream_keeps_no_credits_in_state(stream):
    stream.arrive("a.tsv", "tt1|1|nm1|actor|\\N|\\N")
    stream.run()
    assert not os.path.exists(f"{stream.base}/stream/checkpoint/state")
