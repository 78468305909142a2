"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from estatelens.workspace import output_path


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    The copy outlives lost executors, cuts the lineage and makes values that
    depend on row order final.
    """
    path = output_path(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
