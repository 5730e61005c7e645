"""Table writes over Parquet folders on shared storage.

A table is a folder of Parquet files. Writes are Spark jobs whose output
becomes visible at job commit, so a failed or retried job leaves either the
old contents or the new ones. No write deletes anything: a *replaced* table
gets a new, uniquely named version folder (``v{millis}-{id}``) inside the
table folder, and readers take the newest committed version. Old versions
stay until an operator removes them.

* :func:`replace_table` -- a new version with the frame's rows and schema.
* :func:`replace_empty` -- a new, empty version with the frame's schema.
* :func:`publish_version` -- let readers see a version that was written unpublished.
* :func:`append_rows` -- add rows by column name, no deduplication.
* :func:`publish_view` -- a catalog view over a table's current version, for SQL.
* :func:`ensure_table` -- create an empty table with a schema if missing.
* :func:`reload_staging` -- a fresh staging version holding one batch.
* :func:`merge_insert_only` -- ``MERGE ... WHEN NOT MATCHED THEN INSERT`` as an
  anti-join against the target's distinct keys, then an append. A replay of
  the same source inserts nothing.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareway.operators.joins import anti_join_new
from fareway.session import _hadoop_fs, table_exists


def new_version(path: str, turn: int = 0) -> str:
    """A fresh, uniquely named version folder inside the table folder ``path``.

    Versions named together and written at the same time follow one another by ``turn``.
    """
    return f"{path.rstrip('/')}/v{int(time.time() * 1000) + turn:013d}-{uuid.uuid4().hex[:8]}"


def committed_children(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the sub-folders of ``path`` starting with ``prefix`` whose write committed."""
    fs, root = _hadoop_fs(spark, path)
    if not fs.exists(root):
        return []
    names = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and fs.exists(
                status.getPath().suffix("/_SUCCESS")):
            names.append(name)
    return sorted(names)


def committed_or_listed(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of all sub-folders of ``path`` starting with ``prefix``."""
    fs, root = _hadoop_fs(spark, path)
    if not fs.exists(root):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(root)
                  if s.isDirectory() and s.getPath().getName().startswith(prefix))


def current_version(spark: SparkSession, path: str) -> str | None:
    """The newest committed version folder of a replaced table, or None."""
    versions = committed_children(spark, path, "v")
    return f"{path.rstrip('/')}/{versions[-1]}" if versions else None


def read_current(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """The newest committed version of a replaced table."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no committed version of table {path}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(version)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  max_records_per_file: int | None = None, published: bool = True, version: str | None = None) -> str:
    """Replace the table at ``path`` with ``df``'s rows and schema; return the new version.

    ``max_records_per_file`` bounds the rows of each output file (the unit a
    reader or a retried task handles). A version that isn't ``published`` is written
    without its mark of success, so readers keep to the one before. ``version`` is
    its folder, if that was named before.
    """
    version = version or new_version(path)
    writer = df.write.mode("errorifexists")
    if not published:
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    return version


def publish_version(spark: SparkSession, version: str) -> None:
    """Make a version written with ``published=False`` the table's current one, in one step."""
    fs, mark = _hadoop_fs(spark, f"{version}/_SUCCESS")
    fs.create(mark).close()


def replace_empty(df: DataFrame, path: str) -> str:
    """Recreate the table, empty, with ``df``'s schema; return the new version."""
    return replace_table(df.limit(0), path)


def publish_view(spark: SparkSession, name: str, folder: str) -> None:
    """Let SQL read the Parquet ``folder`` under ``name``; an earlier view of that name now shows this folder."""
    quoted = ".".join(f"`{part}`" for part in name.split("."))
    spark.sql(f"CREATE OR REPLACE VIEW {quoted} AS SELECT * FROM parquet.`{folder}`")


def ensure_table(spark: SparkSession, path: str, schema: T.StructType,
                 partition_by: list[str] | None = None) -> bool:
    """Create an empty table with ``schema`` unless one exists; True if created.

    The empty write appends, so an existing folder is never cleared.
    """
    if table_exists(spark, path):
        return False
    empty = spark.createDataFrame([], schema)
    writer = empty.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return True


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table in ``schema``'s column order (partition columns included)."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def append_rows(df: DataFrame, path: str, schema: T.StructType,
                partition_by: list[str] | None = None) -> None:
    """Append ``df`` to the table, binding columns by name to ``schema``."""
    rows = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    writer = rows.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def reload_staging(df: DataFrame, path: str, partition_by: list[str] | None = None, version: str | None = None) -> str:
    """A fresh staging version holding one batch (``TRUNCATE`` + load); return its folder."""
    return replace_table(df, path, partition_by, version=version)


def merge_insert_only(spark: SparkSession, source: DataFrame, path: str, key: str,
                      schema: T.StructType, partition_by: list[str] | None = None) -> None:
    """Insert the source rows whose ``key`` is not yet in the target; never update or delete.

    ``MERGE ... WHEN NOT MATCHED THEN INSERT``: rows sharing a new key inside
    the source are all inserted (there is no uniqueness constraint), and a
    replay of the same source inserts nothing. The target is read (its key
    column only) before the append commits.
    """
    target_keys = spark.read.parquet(path).select(key)
    append_rows(anti_join_new(source, target_keys, key), path, schema, partition_by)
