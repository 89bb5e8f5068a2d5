"""Reading the map tables and locating where jobs may write.

The tables are Parquet, one dataset per name under a root folder.  Scans
are lazy, so projections and filters of later steps reach the Parquet
reader (`ReadSchema`, `PushedFilters`).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

METADATA = "abstract_meta"
POINTS = "map_points"
TOPIC_NAMES = "topic_names"
CLUSTER_LABELS = "cluster_labels"
TOPIC_COUNTS = "topic_counts"
VIEW_REQUESTS = "view_requests"
SOURCE_FILES = "source_files"
EXPORT_CHUNKS = "export_chunks"
SUBMISSIONS = "submissions"


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table `name` under `root`."""
    return spark.read.parquet(table_path(root, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Taken from `spark.checkpoint.dir` (or the context's checkpoint folder).
    Jobs never fall back to a machine-local folder: on a cluster every
    executor must see what is written.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of job `name`."""
    return os.path.join(shared_dir(spark), "topicatlas", f"{name}-{uuid.uuid4().hex}")
