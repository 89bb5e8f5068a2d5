"""Facet counts (years, session types) kept current over a stream of metadata rows.

The counts are a streaming aggregation: its running totals live in the
state store under the query's checkpoint, so after a stop the restarted
query continues from the committed totals and never counts a row twice.
Facet values are few (years, session types), so every micro-batch writes
the complete small table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicatlas.functions.scalars import fill_int

YEAR = "year"
SESSION_TYPE = "session_type"


def facet_rows(metadata: DataFrame) -> DataFrame:
    """(facet, value) per metadata row: its filled year as text and its session type."""
    pairs = F.array(
        F.struct(F.lit(YEAR).alias("facet"), fill_int("years").cast("string").alias("value")),
        F.struct(F.lit(SESSION_TYPE).alias("facet"), F.col("session_type").alias("value")),
    )
    return metadata.select(F.explode(pairs).alias("_f")).select("_f.facet", "_f.value")


def facet_counts(metadata: DataFrame) -> DataFrame:
    """Rows per (facet, value); works on a batch or a streaming DataFrame."""
    return facet_rows(metadata).groupBy("facet", "value").agg(F.count(F.lit(1)).alias("rows"))


def start_facet_stream(
    metadata_stream: DataFrame,
    table_path: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the facet table at `table_path` equal to the counts over all rows so far."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    writer = (
        facet_counts(metadata_stream)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", os.path.join(checkpoint_dir, "state"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
