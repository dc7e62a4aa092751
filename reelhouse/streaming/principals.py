"""Loading principal credits that arrive as a stream of files.

Credits are typed and cleaned exactly as the batch load does, checked by the
same rules and pruned against static title and person keys.  A
(tconst, ordering) may arrive only once in the whole stream: once everything
available is taken in, and before anything is published, one grouping of all
keys that ever arrived finds repeats.  So a batch costs in proportion to its
own rows, and no task holds earlier credits in memory.

Progress is exactly-once without deleting anything: a batch writes its kept
rows to a fresh folder, then a record naming that folder under its batch id.
A batch whose record exists is skipped when the stream restarts, and folders
without a record are never read, so a stop at any point neither loses nor
repeats rows.  What has been consumed is published as title_principals.
"""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.casts import missing_to_null, parse_field
from reelhouse.operators.integrity import KEY_METRICS, prune_orphans, table_metrics
from reelhouse.plans.build import build, conform, prune_rules
from reelhouse.plans.loads import PARENTS, Workspace
from reelhouse.plans.model import PRINCIPALS, TABLE_BY_NAME
from reelhouse.plans.validation import FAILING_METRICS, LoadError, validate_loads
from reelhouse.plans.warehouse import Entry, Warehouse
from reelhouse.session import new_run_id
from reelhouse.sources.records import read_records, write_record
from reelhouse.sources.snapshot import file_listing
from reelhouse.sources.tsv import TSV_OPTIONS, string_schema

PROGRESS_SCHEMA = "batch_id bigint, arrived string, path string, num_rows bigint, rows_written bigint"
#: Bytes of files that the job takes in at once: a batch is spread over all executors and has a fixed cost.
BATCH_BYTES = 16 << 30
SPEC = TABLE_BY_NAME["title_principals"]


class _Typed:
    """Presents credits that are typed already as the typed principals dump."""

    def __init__(self, rows: DataFrame):
        self._rows = rows

    def typed(self, table: str) -> DataFrame:
        return self._rows


def credits_of(source: DataFrame) -> DataFrame:
    """The source's text rows as title_principals stores them; a field that fails its typed read stops the stream."""
    text = source.select([missing_to_null(F.col(c)).alias(c) for c in PRINCIPALS.columns])
    typed = []
    for f in PRINCIPALS.fields:
        value, failed = parse_field(F.col(f.name), f)
        error = F.raise_error(F.concat(F.lit(f"{f.name} fails its typed read: "), f.name))
        typed.append((F.when(failed, error).otherwise(value) if f.typed else value).alias(f.name))
    return build("title_principals", _Typed(text.select(typed)))


class PrincipalsStreamLoad:
    """Takes batches of credits into ``folder`` and publishes them as the warehouse's title_principals."""

    def __init__(self, warehouse: Warehouse, parents: dict[str, DataFrame], folder: str):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.parents = parents
        self.folder = folder.rstrip("/")
        self.failure: Exception | None = None

    def progress(self) -> DataFrame:
        """One row for each batch taken in."""
        return read_records(self.spark, f"{self.folder}/batches", PROGRESS_SCHEMA)

    def take(self, batch: DataFrame, batch_id: int) -> None:
        """Process a batch, keeping the reason if it fails: Spark's own error does not name it."""
        try:
            self.process(batch, batch_id)
        except Exception as exc:
            self.failure = exc
            raise

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Check and store one batch of credits, as credits_of gives them."""
        if self.progress().where(F.col("batch_id") == batch_id).limit(1).count():
            return
        path = f"{self.folder}/arrived/{batch_id}-{new_run_id()}"
        batch.write.parquet(path)
        arrived = self.spark.read.schema(SPEC.ddl).parquet(path)
        found = table_metrics(arrived, SPEC, set(FAILING_METRICS) - KEY_METRICS["primary_key"]).collect()
        bad = {(r.metric, r.column_name): r.value for r in found if r.value and r.metric in FAILING_METRICS}
        if bad:
            raise LoadError(f"batch {batch_id}: title_principals rules fail {bad}")
        kept = prune_orphans(arrived, prune_rules(SPEC.name, self.parents))
        stored, written = self.warehouse.write_table(SPEC.name, conform(SPEC.name, kept))
        rows = next(r.value for r in found if r.metric == "rows")
        write_record(self.spark, f"{self.folder}/batches/{batch_id:012d}", [(batch_id, path, stored, rows, written)], PROGRESS_SCHEMA)

    def require_single_keys(self, paths: list[str]) -> None:
        """Refuse a stream in which a key arrived twice, also if its rows were pruned."""
        arrived = self.spark.read.schema(SPEC.ddl).parquet(*paths)
        found = {r.metric: r.value for r in table_metrics(arrived, SPEC, KEY_METRICS["primary_key"]).collect()}
        if found["pk_duplicate"]:
            raise LoadError(f"a (tconst, ordering) arrived more than once in the stream: {found['pk_duplicate']} rows")
        if found["pk_null"]:
            raise LoadError(f"{found['pk_null']} rows of the stream lack a part of their key")

    def publish(self) -> DataFrame:
        """Publish the kept rows of every batch as title_principals; other tables stay as they are."""
        batches = self.progress().orderBy("batch_id").collect()
        if batches:
            self.require_single_keys([b.arrived for b in batches])
        total, written = sum(b.num_rows for b in batches), sum(b.rows_written for b in batches)
        paths = [b.path for b in batches] or [self.warehouse.write_empty(SPEC.name)]
        self.warehouse.commit([Entry(SPEC.name, paths, None, None, total, total - written, written)])
        return self.warehouse.table(SPEC.name)


def stream_source(spark: SparkSession, fmt: str, path: str, max_files_per_trigger: int = 1, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """The principals dump as a stream of text rows; a batch has one or more files, or as many as fit into the bytes given."""
    schema = string_schema(PRINCIPALS.columns)
    limit = ("maxBytesPerTrigger", max_bytes_per_trigger) if max_bytes_per_trigger else ("maxFilesPerTrigger", max_files_per_trigger)
    reader = spark.readStream.schema(schema).option(*limit)
    folder, _, name = path.rstrip("/").rpartition("/")
    if _is_file(spark, path):
        # A file source streams folders: take the file's folder, filtered to its name.
        reader = reader.option("pathGlobFilter", name)
        path = folder
    if fmt == "parquet":
        return reader.parquet(path)
    return reader.options(**TSV_OPTIONS).csv(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    listed = file_listing(spark, [path]).select("path").limit(2).collect()
    return len(listed) == 1 and listed[0].path.rstrip("/").endswith("/" + path.rstrip("/").rpartition("/")[2])


def run_stream_load(source: DataFrame, warehouse: Warehouse, parents: dict[str, DataFrame], folder: str) -> DataFrame:
    """Consume everything available now, then publish; running it again with the same ``folder`` resumes.

    parents: title_basics and name_basics.
    """
    load = PrincipalsStreamLoad(warehouse, parents, folder)
    query = (credits_of(source).writeStream.foreachBatch(load.take)
             .option("checkpointLocation", f"{load.folder}/checkpoint").trigger(availableNow=True).start())
    try:
        query.awaitTermination()
    except StreamingQueryException as exc:
        raise LoadError(f"streaming load stopped: {load.failure or exc}") from exc
    return load.publish()


def principals_stream_load(spark: SparkSession, snapshot_dir: str, root: str | None = None) -> DataFrame:
    """Stream the principals dump into title_principals, pruned against static titles and people.

    Progress is kept in the workspace: a later call takes in only the files
    that have arrived since.
    """
    ws = Workspace.for_snapshot(spark, snapshot_dir, root)
    src = ws.source(*PARENTS)
    validate_loads(src, list(PARENTS))
    ws.snapshot.require(["raw_principals"])
    source = stream_source(spark, *ws.snapshot.location("raw_principals"), max_bytes_per_trigger=BATCH_BYTES)
    return run_stream_load(source, ws.warehouse, {p: build(p, src) for p in PARENTS}, f"{ws.root}/streams/credits")
