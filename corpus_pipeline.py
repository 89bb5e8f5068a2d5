"""From raw documents to a mixed, tokenized training corpus.

Each stage gets the documents that the one before kept, written as Parquet,
and all but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicatlas.llm import importance_sampling, jobs, near_documents, pieces, severity, source_mix
from topicatlas.llm.storage import write_and_reread
from topicatlas.tables import read_table


def _only(docs: DataFrame, decided: DataFrame, wanted: str) -> DataFrame:
    """The documents that `decided` (doc_id and more) wants; those without an id stay."""
    out = decided.where(f"doc_id is not null and not ({wanted})").select(F.col("doc_id").alias("_out_id")).distinct()
    return docs.join(out, docs["doc_id"] == out["_out_id"], "left_anti")


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that read unlike those rated good."""
    return _only(docs, importance_sampling.select_by_quality(docs, read_table(spark, sf_dir, "labels")), "kept")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rated toxic by a model that all original documents with ratings taught."""
    model = severity.fit_severity(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return _only(docs, severity.score_severity(docs, model), "not toxic")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that of the least id."""
    return _only(docs, near_documents.near_duplicates(docs), "kept")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target shares."""
    return source_mix.repeat_documents(docs, source_mix.mix_sources(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled pieces of every document."""
    return pieces.encode_pieces(docs, jobs.piece_model())


STAGES = [
    ("quality", select_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("pieces", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the `documents` table under `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_reread(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
