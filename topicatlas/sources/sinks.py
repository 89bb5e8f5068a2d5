"""Writing prepared tables: Parquet for reuse, JSON records for browsers.

Executors write their partitions directly; no row passes through the
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write `df` once as Parquet under `path` and return the table read back.

    Reading back cuts the lineage: later queries start from the written
    files, and a lost executor costs a re-read rather than a rebuild.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _without_nan(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def export_json(df: DataFrame, path: str) -> None:
    """One UTF-8 JSON record per line per row, every field present.

    Missing values are written as explicit JSON null (Spark omits null
    fields by default) and NaN becomes null, since JSON has no NaN.
    """
    _without_nan(df).write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def read_json_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Records written by `export_json`, read with the given schema."""
    return spark.read.schema(schema).json(path)
