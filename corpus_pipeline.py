"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes what the one before it left, as Parquet, and all but the last
return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.exact_dedup import exact_groups
from gridcast.llm.language import UNKNOWN, fit_languages, identify
from gridcast.llm.mixing import mix, repeated
from gridcast.llm.near_dedup import near_groups
from gridcast.llm.packing import pack, tokenised_pieces
from gridcast.llm.storage import stored

TOKENIZER, LENGTH = "word_bpe_49k.json", 2048


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in which no language can be told: those without a letter, and those between two languages."""
    model = fit_languages(docs, "text", "lang")
    found = docs.select(F.struct(*docs.columns).alias("document"), identify(model, F.col("text")).alias("found"))
    return found.filter((F.col("found.lang") != UNKNOWN) & ~F.col("found.ambiguous")).select("document.*")


def _chosen(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents with one of the ids, and all documents without an id, as nothing tells those apart."""
    return docs.join(ids, "doc_id", "left_semi").select(docs.columns).unionByName(docs.filter("doc_id IS NULL"))


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group with equal text."""
    kept = exact_groups(docs, "doc_id", "text").filter("kept").select("doc_id")
    return _chosen(docs, kept)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group with nearly equal text."""
    kept = near_groups(docs, "doc_id", "text").filter("doc_id = group_id").select("doc_id")
    return _chosen(docs, kept)


def source_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources' words have their target weights."""
    # Their columns may have the names of those that the mix adds.
    named = docs.toDF(*(f"document_{c}" for c in docs.columns))
    return repeated(mix(named, "document_doc_id", "document_text", "document_source"), named.columns).toDF(*docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences of a fixed length."""
    pieces = tokenised_pieces(docs, "doc_id", "text", os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), LENGTH)
    return pack(stored(pieces, "pieces"), LENGTH)


STAGES = [
    ("language", known_language),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("source weights", source_weights),
    ("sequences", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder, each stored before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
