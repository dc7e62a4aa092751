"""Sinks: Parquet tables split by a column's values, and chunked JDBC publishing.

Every write goes to a folder the caller names and that does not exist yet;
nothing here deletes or overwrites files.  Replacing an earlier copy is
done by publishing a new folder (see :mod:`reelhouse.plans.warehouse`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.specs import TableSpec


def partition_label(col: str) -> str:
    return f"p_{col}"


def partition_value(c: Column) -> Column:
    """The directory value of a partition.

    Spark stores both NULL and the empty string in its default partition,
    so every present value gets a ``v`` prefix: the empty string lands in
    ``v`` and NULL alone in the default partition.
    """
    return F.concat(F.lit("v"), c.cast("string"))


def write_partitioned(df: DataFrame, col: str, path: str, max_records_per_file: int = 0) -> None:
    """Write ``df`` split into one directory per value of ``col``.

    The column stays in the data files with its declared type; the
    directory level is an encoded copy (:func:`partition_value`).  Rows are
    rebalanced by that value first: small values meet in one task, which
    writes one file for each, and a value holding much of the table is
    split over many tasks.  ``max_records_per_file`` bounds single files.
    """
    label = partition_label(col)
    out = df.withColumn(label, partition_value(F.col(col))).hint("rebalance", F.col(label))
    writer = out.write.mode("errorifexists").partitionBy(label)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)


def read_partitioned(spark: SparkSession, spec: TableSpec, col: str, path: str) -> DataFrame:
    """Read a table written by :func:`write_partitioned`, columns in declared order."""
    label = partition_label(col)
    schema = f"{spec.ddl}, {label} string"
    return spark.read.schema(schema).parquet(path)


def select_partition(df: DataFrame, spec: TableSpec, col: str, value) -> DataFrame:
    """Rows of one partition value (``None`` for NULL), pruned at the directory level."""
    label = partition_label(col)
    cond = F.col(label).isNull() if value is None else F.col(label) == partition_value(F.lit(value))
    return df.where(cond).select(*spec.column_names)


def jdbc_column_types(spec: TableSpec, text_type: str = "TEXT") -> dict[str, str]:
    """Each column's type in a database.  Unlimited text is ``text_type``; a closed value list needs only its longest value."""
    types = {}
    for c in spec.columns:
        limit = max(map(len, c.domain)) if c.domain else c.max_length
        if c.sql_type == "string":
            types[c.name] = f"VARCHAR({limit})" if limit else text_type
        else:
            types[c.name] = {"int": "INTEGER"}.get(c.sql_type, c.sql_type.upper())
    return types


def append_jdbc(df: DataFrame, url: str, table: str, batch_rows: int, properties: dict | None = None) -> None:
    """Create a database table from ``df``: every task inserts its rows in batches of at most ``batch_rows``."""
    (df.write.format("jdbc").options(url=url, dbtable=table, batchsize=batch_rows, isolationLevel="READ_COMMITTED", **(properties or {}))
     .mode("errorifexists").save())


def key_ranges(key: str, bounds: list[str]) -> list[str]:
    """Conditions that cut a table at the ascending ``bounds`` of a text column; every row meets exactly one."""
    quoted = ["'" + b.replace("'", "''") + "'" for b in dict.fromkeys(bounds)]
    if not quoted:
        return ["1 = 1"]
    between = [f"{key} >= {a} AND {key} < {b}" for a, b in zip(quoted, quoted[1:])]
    return [f"{key} < {quoted[0]} OR {key} IS NULL", *between, f"{key} >= {quoted[-1]}"]


def read_jdbc(spark: SparkSession, url: str, table: str, spec: TableSpec, properties: dict | None = None,
              ranges: list[str] | None = None) -> DataFrame:
    """A database table with its declared types, one task and connection for each of ``ranges`` (see :func:`key_ranges`)."""
    df = spark.read.jdbc(url, table, predicates=ranges or ["1 = 1"], properties=properties or {})
    lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(lower[c.name.lower()]).cast(c.sql_type).alias(c.name) for c in spec.columns])


def query_jdbc(spark: SparkSession, url: str, query: str, properties: dict | None = None, schema: str | None = None) -> DataFrame:
    """Let an external database run ``query`` and fetch only its result, typed by ``schema`` where given."""
    typed = {"customSchema": schema} if schema else {}
    return spark.read.format("jdbc").options(url=url, query=query, **typed, **(properties or {})).load()


def execute_jdbc(spark: SparkSession, url: str, statements: list[str], properties: dict | None = None) -> None:
    """Run statements on a database in one transaction: all take effect, or none and the error is raised."""
    connection = _connect(spark, url, properties)
    try:
        connection.setAutoCommit(False)
        try:
            statement = connection.createStatement()
            for sql in statements:
                statement.execute(sql)
        except Exception:
            connection.rollback()
            raise
        connection.commit()
    finally:
        connection.close()


def jdbc_tables(spark: SparkSession, url: str, properties: dict | None = None) -> set[str]:
    """Lower-case names of the tables a database holds."""
    connection = _connect(spark, url, properties)
    try:
        found, names = connection.getMetaData().getTables(None, None, None, None), set()
        while found.next():
            names.add(found.getString("TABLE_NAME").lower())
        return names
    finally:
        connection.close()


def _connect(spark: SparkSession, url: str, properties: dict | None):
    jvm = spark.sparkContext._jvm
    given = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        given.setProperty(k, str(v))
    return jvm.java.sql.DriverManager.getConnection(url, given)
