"""Writing a table to a relational database over JDBC, in batches.

The database is the caller's: URL, table, credentials and driver come in as
arguments, with no defaults. Each partition writes over its own connection
in insert batches of ``batch_size`` rows, and ``num_partitions`` caps the
number of concurrent connections. ``replace`` drops and recreates the
table; ``append`` adds rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MODES = {"replace": "overwrite", "append": "append"}


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "replace", batch_size: int = 1000,
               num_partitions: int | None = None, properties: dict[str, str] | None = None) -> None:
    """Write ``df`` to ``table``: ``replace`` creates or replaces it, ``append`` adds rows."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {sorted(MODES)}")
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", int(batch_size)).mode(MODES[mode]))
    if num_partitions:
        writer = writer.option("numPartitions", int(num_partitions))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def read_jdbc(spark: SparkSession, url: str, table: str,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read a table back, timestamps as wall-clock values."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("preferTimestampNTZ", True))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def export_table(df: DataFrame, url: str, table: str, mode: str = "replace", batch_size: int = 1000,
                 num_partitions: int | None = None, properties: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` in batches and return the rows the database then holds."""
    write_jdbc(df, url, table, mode, batch_size, num_partitions, properties)
    return read_jdbc(df.sparkSession, url, table, properties).select(*df.columns)
