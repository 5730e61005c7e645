"""Session settings and shared storage locations.

Jobs never pick a machine-local folder on their own: work tables live under
the folder the cluster names in ``spark.checkpoint.dir`` (shared storage), or
under a folder the caller passes in.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime broadcast choice,
# partition coalescing toward ~256 MB and skew-join splitting), shuffle output
# written compactly, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "fareway", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def side_by_side(spark: SparkSession, job: Callable[[Any], Any], items: Sequence) -> Iterator:
    """Results of ``job(item)`` in the order of ``items``, whose Spark jobs run at the same time.

    A gzip file is read by one task, so a job for each file leaves most of the
    cluster idle unless several run together.
    """
    if not items:
        return
    with ThreadPoolExecutor(min(len(items), spark.sparkContext.defaultParallelism)) as pool:
        yield from pool.map(inheritable_thread_target(spark)(job), items)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    The context's checkpoint folder wins; otherwise ``spark.checkpoint.dir``
    from the session's configuration is applied to the context. Without
    either, jobs that checkpoint cannot run: an error says so.
    """
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return str(current.get()).rstrip("/")
    named = spark.conf.get("spark.checkpoint.dir", None)
    if not named:
        raise RuntimeError("no checkpoint folder: set spark.checkpoint.dir to a shared folder")
    spark.sparkContext.setCheckpointDir(named)
    return named.rstrip("/")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def file_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on whatever file system its URI names."""
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def table_exists(spark: SparkSession, path: str) -> bool:
    """A Parquet table exists once a write to its folder has committed."""
    return file_exists(spark, f"{path.rstrip('/')}/_SUCCESS")
