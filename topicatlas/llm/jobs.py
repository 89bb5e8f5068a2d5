"""Ready-made jobs over the text tables, each a function of (spark, folder of input tables).

Every job covers all rows and whole texts of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicatlas.llm import importance_sampling, katz, licences, near_documents, near_vectors, packing, page_text, pieces, severity, source_mix, vector_search
from topicatlas.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def piece_model() -> str:
    """The piece vocabulary's file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def quality_selection(spark: SparkSession, root: str) -> DataFrame:
    """Which documents an importance-weighted draw towards well-rated text keeps."""
    return importance_sampling.select_by_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Expected toxicity grade of every document."""
    docs = read_table(spark, root, "documents")
    return severity.score_severity(docs, severity.fit_severity(docs, read_table(spark, root, "labels")))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 0.75 of their 5-word shingles."""
    return near_documents.near_duplicates(read_table(spark, root, "documents"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words that a weighted mix of the sources takes from every document."""
    return source_mix.mix_sources(read_table(spark, root, "documents"))


def sampled_pieces(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible sampled piece segmentation of every document, decoded again as a check."""
    return pieces.encode_pieces(read_table(spark, root, "documents"), piece_model())


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings of equal label with a cosine of at least 0.93."""
    return near_vectors.link_vectors(read_table(spark, root, "embeddings"))


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return page_text.extract_pages(read_table(spark, root, "pages"))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 vectors of largest inner product for every twentieth embedding."""
    vectors = read_table(spark, root, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), 20)


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice in the documents."""
    return licences.scan_licences(read_table(spark, root, "documents"))


def text_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a word-pair model."""
    return katz.score_texts(read_table(spark, root, "documents"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's tokens stand in sequences of 2,048, with a checksum of the tokens."""
    tokens = packing.tokenize(read_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER))
    pieces = tokens.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(pieces)
