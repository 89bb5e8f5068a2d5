"""The growth map as a stored table that takes new points by merge.

The table is a folder of versions.  Each merge writes one new version, which
holds the buckets (by hash of the title) that it touched, whole.  A version
counts once Spark has written its `_SUCCESS` file, the last step of a write;
each bucket is read from its newest such version.  A merge that stops
halfway therefore leaves the table as it was, and nothing stored is ever
overwritten.  Folders that newer versions have replaced stay until someone
deletes them; `replaced_folders` lists them.

A title's row depends only on its first point (and the static metadata,
label and count tables), so a merge keeps per title the row with the lowest
`point_ord`, old or new.  Merging a batch again changes nothing.

One merge at a time may write to a table.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicatlas.operators.dedup import keep_first
from topicatlas.plans import maps

VERSION = "version"
BUCKET = "title_bucket"
# The table's bucket count, stored in every row (one dictionary entry per file).
BUCKET_COUNT = "title_buckets"

TABLE_SCHEMA = T.StructType(
    [
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("cluster_label", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("session_title", T.StringType()),
        T.StructField("session_type", T.StringType()),
        T.StructField("growth", T.LongType()),
        T.StructField("year", T.LongType()),
        T.StructField("abstract", T.StringType()),
        T.StructField("point_ord", T.LongType()),
        T.StructField("topic_id", T.LongType()),
        T.StructField(BUCKET_COUNT, T.IntegerType()),
        T.StructField(BUCKET, T.IntegerType()),
    ]
)


def default_buckets(spark: SparkSession) -> int:
    """Title buckets of a new table: the session's shuffle parallelism.

    A cluster sized for its data runs with a matching shuffle partition
    count, so each bucket stays about one task's worth of rows.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def title_bucket(title, buckets: int) -> F.Column:
    """Stable bucket of a title (null titles share one bucket)."""
    return F.pmod(F.xxhash64(title), F.lit(buckets)).cast("int")


def growth_rows_for(
    points: DataFrame, metadata: DataFrame, labels: DataFrame, counts: DataFrame, buckets: int
) -> DataFrame:
    """Growth rows, with point order, topic id and bucket, for a batch of points."""
    rows = maps.growth_map(points, metadata, labels, counts, keep_point_order=True)
    return rows.withColumns(
        {BUCKET_COUNT: F.lit(buckets).cast("int"), BUCKET: title_bucket(F.col("title"), buckets)}
    )


def _children(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly in `path`; none if it is absent."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []


def _versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of all versions, finished or not, ascending."""
    return sorted(int(name.split("=")[1]) for name in _children(spark, path) if name.startswith(f"{VERSION}="))


def _bucket_folders(spark: SparkSession, path: str) -> tuple[dict[int, str], list[str]]:
    """The folder that holds each bucket now, and the bucket folders replaced since."""
    current, replaced = {}, []
    for version in _versions(spark, path):
        folder = os.path.join(path, f"{VERSION}={version}")
        names = _children(spark, folder)
        if "_SUCCESS" not in names:
            continue
        for name in names:
            if name.startswith(f"{BUCKET}="):
                bucket = int(name.split("=")[1])
                if bucket in current:
                    replaced.append(current[bucket])
                current[bucket] = os.path.join(folder, name)
    return current, replaced


def replaced_folders(spark: SparkSession, path: str) -> list[str]:
    """Bucket folders that no new reader needs; delete them once running readers are done."""
    return _bucket_folders(spark, path)[1]


def read_table(spark: SparkSession, path: str, buckets: Collection[int] | None = None) -> DataFrame:
    """The stored rows (with point order, topic id and bucket), of `buckets` or all; empty if absent."""
    current, _ = _bucket_folders(spark, path)
    folders = [folder for bucket, folder in current.items() if buckets is None or bucket in buckets]
    if not folders:
        return spark.createDataFrame([], TABLE_SCHEMA)
    rows = spark.read.schema(TABLE_SCHEMA).option("basePath", path).parquet(*folders)
    return rows.select(*TABLE_SCHEMA.fieldNames())


def stored_buckets(spark: SparkSession, path: str) -> int | None:
    """The bucket count the table at `path` was written with, or None if it has no rows."""
    row = read_table(spark, path).select(BUCKET_COUNT).limit(1).first()
    return int(row[0]) if row else None


def published(table: DataFrame) -> DataFrame:
    """The growth map's nine published columns."""
    return table.select(*maps.GROWTH_MAP_COLUMNS)


def write_version(rows: DataFrame, path: str) -> None:
    """Write growth rows, whole buckets of them, as the table's next version."""
    version = max(_versions(rows.sparkSession, path), default=-1) + 1
    (
        rows.select(*TABLE_SCHEMA.fieldNames())
        .repartition(BUCKET)
        .write.mode("errorifexists")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .partitionBy(BUCKET)
        .parquet(os.path.join(path, f"{VERSION}={version}"))
    )


def merge_points(
    spark: SparkSession,
    path: str,
    points: DataFrame,
    metadata: DataFrame,
    labels: DataFrame,
    counts: DataFrame,
    staging_root: str,
    buckets: int | None = None,
) -> None:
    """Merge a batch of map points into the table at `path`, by title.

    A title new to the table is inserted; an existing title's row is
    replaced only when the batch holds a point with a lower `point_ord`.
    `staging_root` is a shared folder for the batch's own growth rows.
    The bucket count of an existing table is read from the table itself.
    """
    buckets = stored_buckets(spark, path) or buckets or default_buckets(spark)
    stage = os.path.join(staging_root, f"merge-{uuid.uuid4().hex}")
    growth_rows_for(points, metadata, labels, counts, buckets).write.parquet(stage)
    incoming = spark.read.schema(TABLE_SCHEMA).parquet(stage)
    # At most `buckets` numbers.
    touched = {row[0] for row in incoming.select(BUCKET).distinct().collect()}
    if touched:
        current = read_table(spark, path, touched)
        write_version(keep_first(current.unionByName(incoming), "title", "point_ord"), path)
