"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from topicatlas import tables


def write_and_reread(df: DataFrame, name: str) -> DataFrame:
    """`df` written once as Parquet under `spark.checkpoint.dir` and read back.

    This cuts the plan: later steps read the files, also after executors that
    computed them are gone.
    """
    path = tables.new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
