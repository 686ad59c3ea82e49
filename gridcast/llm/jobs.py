"""Jobs over a folder of corpus tables: each reads ``<folder>/<table>.parquet`` whole and applies one operator to it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import perplexity
from gridcast.llm.chat import perspectives
from gridcast.llm.exact_dedup import exact_groups
from gridcast.llm.fingerprints import fingerprint, likeness, word_hashes
from gridcast.llm.language import fit_languages, identify
from gridcast.llm.mixing import mix
from gridcast.llm.near_dedup import near_groups
from gridcast.llm.ordering import with_previous
from gridcast.llm.packing import pack, tokenised_pieces
from gridcast.llm.phrases import collocations
from gridcast.llm.quality import fit_quality
from gridcast.llm.samples import split_of
from gridcast.llm.simhash import simhash_groups
from gridcast.llm.storage import stored
from gridcast.llm.toxicity import class_share, fit_toxicity
from gridcast.llm.whitening import whitened


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document for toxicity, having learned from four fifths of the labelled ones.

    ``score`` is the probability of label 1; the held-out fifth serves to measure it.
    """
    documents = _table(spark, folder, "documents").select("doc_id", "text", (split_of("doc_id", 5) == 0).alias("held_out"))
    labels = _table(spark, folder, "labels").select("doc_id", "toxic")
    model = fit_toxicity(documents.filter("NOT held_out"), "text", "toxic", labels, "doc_id")
    return documents.select("doc_id", "held_out", class_share(model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document for quality, having learned from three quarters of the labelled ones.

    ``score`` is the probability of label 1; documents are called good from 0.7 on.
    """
    documents = _table(spark, folder, "documents").select("doc_id", "text", (split_of("doc_id", 4) == 2).alias("held_out"))
    labels = _table(spark, folder, "labels").select("doc_id", "quality")
    model = fit_quality(documents.filter("NOT held_out"), "text", "quality", labels, "doc_id")
    return documents.select("doc_id", "held_out", class_share(model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicts the language of every document, having learned from three quarters of those whose language is known."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang", (split_of("doc_id", 4) == 2).alias("held_out"))
    model = fit_languages(documents.filter("NOT held_out"), "text", "lang")
    found = documents.select("doc_id", "held_out", identify(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Packs the token ids of all documents into as few training sequences of 2048 as it can.

    ``tokenizers`` is the folder of vocabularies (default: the environment variable TOKENIZER_DIR).
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = tokenised_pieces(_table(spark, folder, "documents"), "doc_id", "text", path, 2048)
    return pack(stored(pieces, "pieces"), 2048)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mixes all documents so that the sources' words have the weights 3, 1, 2, in turn, and no document appears more than twice."""
    mixed = mix(_table(spark, folder, "documents").select("doc_id", "text", "source"), "doc_id", "text", "source")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups documents whose texts agree in all but white space, and tells which one of each group stays."""
    groups = exact_groups(_table(spark, folder, "documents"), "doc_id", "text")
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints every document and an edited copy of it, and compares it with that copy and with the next document.

    In the edited text, the start of the next document (by id; the first follows the last) takes the place of the last quarter.
    A document without an id has no next one: its edited text only lacks the last quarter, and ``near_next`` is null.
    """
    documents = _table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sketched = documents.withColumn("words", word_hashes(F.col("text"))).select("doc_id", "text", fingerprint(F.col("words")).alias("print"))
    # Both joins below take the same columns of the same rows by id, so Spark fingerprints and shuffles the texts once for both.
    known = sketched.filter("doc_id IS NOT NULL")
    lengths = documents.select(F.col("doc_id").alias("previous"), F.floor(F.length("text") / 4).cast("int").alias("wanted"))
    wanted = with_previous(documents.filter("doc_id IS NOT NULL"), "doc_id").join(lengths, "previous")
    starts = known.join(wanted, "doc_id").select(
        F.col("previous").alias("doc_id"), F.substring("text", F.lit(1), F.col("wanted")).alias("start"), F.col("print").alias("next_print")
    )
    n_chars = F.length("text").cast("bigint")
    edited = F.concat(F.substring("text", F.lit(1), (n_chars - F.floor(n_chars / 4)).cast("int")), F.coalesce("start", F.lit("")))
    alone = sketched.filter("doc_id IS NULL").withColumns({"start": F.lit(None).cast("string"), "next_print": F.lit(None).cast("array<bigint>")})
    both = known.join(starts, "doc_id", "left").unionByName(alone).select("doc_id", n_chars.alias("n_chars"), "print", "next_print", edited.alias("edited"))
    compared = both.withColumn("words", word_hashes(F.col("edited"))).withColumn("edited_print", fingerprint(F.col("words")))
    return compared.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        F.array_join("print", " ").alias("fingerprint"), F.array_join("edited_print", " ").alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"), F.when(F.col("next_print").isNotNull(), likeness(F.col("print"), F.col("next_print"))).alias("near_next"),
    )


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Renders every conversation once for each participant, with that participant as the assistant."""
    return perspectives(_table(spark, folder, "conversations"), "conv_id", "turn", "role", "text")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups documents that agree in at least four fifths of their words, in order; ``kept`` marks the one that stays of each group.

    Documents without an id are in no group, and all of them stay.
    """
    documents = _table(spark, folder, "documents")
    alone = documents.filter("doc_id IS NULL").select(F.col("doc_id").cast("bigint"), F.lit(None).cast("bigint").alias("group_id"))
    groups = near_groups(documents, "doc_id", "text").unionByName(alone)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("group_id")))


def document_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document with a bigram model of four fifths of them; the others are held out to measure it."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", (split_of("doc_id", 5) == 1).alias("held_out"))
    model = perplexity.train(documents.filter("NOT held_out"), "text")
    scored = documents.select("doc_id", "held_out", perplexity.score(model, F.col("text")).alias("s"))
    return scored.select(
        "doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(model.train_tokens).cast("bigint").alias("train_tokens"), "s.base_score", "s.score"
    )


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Gives every document a 64-bit fingerprint, and groups documents whose fingerprints are linked by at most two differing bits."""
    groups = simhash_groups(_table(spark, folder, "documents"), "doc_id", "text")
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("group_id").alias("component_id"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Turns every embedding into at most eight numbers of variance 1 that don't correlate, the most telling first."""
    return whitened(_table(spark, folder, "embeddings"), "vec_id", "embedding")


def collocated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Lists each language's 2000 firmest phrases of two to four words."""
    return collocations(_table(spark, folder, "documents"), "text", "lang")
