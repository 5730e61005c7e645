"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from fareway.session import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """The same rows, written once and read from there: later steps neither compute them again nor depend on how they were made."""
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/work-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
