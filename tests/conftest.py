import gzip
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    s = (SparkSession.builder.master("local[4]")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.session.timeZone", "UTC")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None) and not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield s


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1; it must be named by TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def root():
    """A new warehouse root for one test."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture
def no_broadcasts(spark):
    """Joins shuffle both sides, as they do for tables too large to be sent to every task."""
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {n: spark.conf.get(n, None) for n in names}
    for n in names:
        spark.conf.set(n, "-1")
    yield
    for n, value in before.items():
        spark.conf.unset(n) if value is None else spark.conf.set(n, value)


HEADERS = {
    "title.basics": "tconst titleType primaryTitle originalTitle isAdult startYear endYear runtimeMinutes genres",
    "name.basics": "nconst primaryName birthYear deathYear primaryProfession knownForTitles",
    "title.crew": "tconst directors writers",
    "title.akas": "titleId ordering title region language types attributes isOriginalTitle",
    "title.episode": "tconst parentTconst seasonNumber episodeNumber",
    "title.principals": "tconst ordering nconst category job characters",
    "title.ratings": "tconst averageRating numVotes",
}

# A small made-up snapshot: keys tt9 and nm9 exist in no dump on purpose,
# and the rows carry an unbalanced quote, a flag other than 0 or 1, a long
# line, a short line, repeated list items, empty fields and NULL orderings.
GOLDEN = {
    "title.basics": [
        "tt1|movie|Harbour Lights|Havenlichten|0|1999|\\N|101|Drama,Romance",
        'tt2|tvSeries|"Open Quote|Été|0|2005|2008|45|Comedy',
        "tt3|tvEpisode|Pilot|Pilot|2019|2005|\\N|\\N|\\N",
        "tt4|tvEpisode|Long Row|Long Row|1|2006|\\N|44|Comedy|surplus",
        "tt5|short|Short Row",
    ],
    "name.basics": [
        "nm1|Ada Vale|1950|\\N|director,writer|tt1,tt9",
        "nm2|Bo Marsh|1970|2020|actor|tt2,tt2",
        "nm3|Cy North||\\N|\\N|\\N",
    ],
    "title.crew": [
        "tt1|nm1,nm9|nm1,nm2",
        "tt2|\\N|nm9",
        "tt3|nm2|\\N",
        "tt9|nm1|nm1",
        "\\N|nm3|\\N",
    ],
    "title.akas": [
        "tt1|1|Havenlichten|\\N|\\N|original|\\N|1",
        "tt1|2|Hafenlichter|DE|de|\\N|\\N|0",
        "tt2|\\N|Alias A|US|\\N|\\N|\\N|\\N",
        "tt2|\\N|Alias B|GB|\\N|\\N|\\N|0",
        "tt9|1|Ghost|US|en|\\N|\\N|0",
    ],
    "title.episode": [
        "tt3|tt2|1|40000",
        "tt4|tt9|1|2",
        "tt9|tt2|1|3",
        "tt5|tt2|\\N|\\N",
    ],
    "title.principals": [
        'tt1|1|nm2|actor|\\N|["Sam","Narrator"]',
        'tt1|2|nm1|director|"lead"|\\N',
        'tt1|3|nm9|actress|\\N|["Ghost"]',
        'tt2|1|\\N|self|\\N|["Self [archive]"]',
        "tt2|2|nm3|actor|\\N|[]",
        "tt9|1|nm1|writer|story|\\N",
    ],
    "title.ratings": [
        "tt1|5.7|2100",
        "tt2|10.0|5",
    ],
}


def write_snapshot(folder, dumps=None, drop=()):
    """Write gzip TSV dumps (``|`` stands for a tab) into ``folder``."""
    dumps = dumps or GOLDEN
    os.makedirs(folder, exist_ok=True)
    for name, lines in dumps.items():
        if name in drop:
            continue
        text = "\t".join(HEADERS[name].split()) + "\n" + "".join(l.replace("|", "\t") + "\n" for l in lines)
        with gzip.open(os.path.join(folder, f"{name}.tsv.gz"), "wt", encoding="utf-8") as f:
            f.write(text)
    return folder


@pytest.fixture
def golden_dir():
    return write_snapshot(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
