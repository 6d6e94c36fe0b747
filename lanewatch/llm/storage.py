"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lanewatch.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder that all executors share, and read it back.

    This cuts the lineage: a lost executor costs the tasks it was running,
    never the steps before.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
