"""Keeping the stored growth map current while map points arrive as a stream.

Each micro-batch of points is merged into the growth table by title (see
`topicatlas.plans.growth_table`).  The stream's checkpoint records which
input has been committed, so a restarted query resumes after the last
committed batch.  A batch that ran but was not committed before a stop is
run again on restart; the merge keeps the lowest point order per title, so
running it twice gives the same table.  No point is lost and none counts
twice.

Metadata and labels are reduced to one row per title when the stream starts,
not again for every batch; a restart picks up their changes.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from topicatlas.plans import growth_table, maps


def start_growth_stream(
    points_stream: DataFrame,
    metadata: DataFrame,
    labels: DataFrame,
    counts: DataFrame,
    table_path: str,
    checkpoint_dir: str,
    buckets: int | None = None,
    available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start merging `points_stream` into the growth table at `table_path`.

    With `available_now` the query processes what has arrived and stops;
    otherwise it runs until stopped.  `checkpoint_dir` must be on shared
    storage and be reused by every restart of the same stream.
    """
    spark = points_stream.sparkSession
    staging = os.path.join(checkpoint_dir, "staging")

    def written_once(rows: DataFrame) -> DataFrame:
        path = os.path.join(staging, f"static-{uuid.uuid4().hex}")
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    metadata = written_once(maps.first_metadata(metadata, with_abstract=False))
    labels = written_once(maps.first_labels(labels))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        growth_table.merge_points(spark, table_path, batch, metadata, labels, counts, staging, buckets)

    writer = points_stream.writeStream.foreachBatch(upsert).option(
        "checkpointLocation", os.path.join(checkpoint_dir, "offsets")
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
