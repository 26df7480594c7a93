"""The operators applied to a folder of Parquet tables, one function per result."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageflow.llm import (
    bpe,
    bytes_model,
    language,
    licenses,
    mixing,
    quality,
    simhash,
    token_files,
    topk,
    wordpiece,
)
from pageflow.llm.text import word_count
from pageflow.session import shared_work_dir

SOURCE_WEIGHTS = (5, 2, 1)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document, the rules' joint verdict and its probability."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    docs = quality.with_statistics(docs, "text", "stats").select("doc_id", "stats").checkpoint()
    stats, model = F.col("stats"), quality.fit_quality(docs, "stats")
    failed, good = quality.base_failed(stats), quality.quality(stats, model)
    return docs.select(
        "doc_id", *(stats[c].alias(c) for c in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        failed.alias("base_failed"), (~failed & (good >= 0.5)).alias("kept"),
        good.alias("probability"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every document."""
    return simhash.near_duplicates(read(spark, folder, "documents"))


def fold(parts: int):
    """A document's part of `parts`, by the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labels of two thirds of them."""
    docs = read(spark, folder, "documents")
    model = language.fit_languages(docs.where(fold(3) != 1))
    found = docs.select("doc_id", (fold(3) == 1).alias("held_out"),
                        language.identify(spark, F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
                        "found.score", "found.accepted")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of every document, learned from six sevenths of them."""
    docs = read(spark, folder, "documents")
    scores = bytes_model.score(docs, "doc_id", "text", fold(7) != 2)
    return scores.select("doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score", "bits_per_byte")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The words the mix takes of every document, with its source's size and target."""
    docs = read(spark, folder, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    weights = mixing.cycled_weights(docs, "source", SOURCE_WEIGHTS)
    mixed = mixing.with_copies(docs, weights, "doc_id", "source", "size", "mixed")
    return mixed.select("doc_id", "size", "mixed.source_size", "mixed.target",
                        (F.col("size") * F.col("mixed.copies")).alias("taken"))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = read(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), topk.scaled(F.col("embedding"), 256).alias("vector"))
    return topk.search(vectors.where("id % 50 = 0"), vectors, 5).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = read(spark, folder, "documents")
    codec = bpe.build_codec(docs, "text", tokenizer_file("byte_bpe_50k.json"))
    encoded = bpe.encode(docs.select("doc_id", "text"), "text", codec, decoded="decoded")
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document in token files written for all."""
    target = f"{shared_work_dir(spark)}/tokens-{uuid.uuid4().hex}"
    token_files.write_tokens(read(spark, folder, "documents"), target,
                             tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_files.read_tokens(spark, target).select(
        F.col("id").alias("doc_id"), "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words, word pieces and unknown words of every document."""
    first, further = wordpiece.sentencepiece_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    return read(spark, folder, "documents").select("doc_id", wordpiece.count_pieces(
        spark, F.col("text"), first, further).alias("c")).select("doc_id", "c.*")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names, and the best match with one's notices."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = licenses.with_licenses(docs, "text", "found")
    return found.select(
        "doc_id", F.transform("found", lambda m: m["license"]).alias("licenses"),
        F.array_max(F.transform("found", lambda m: m["dice"])).alias("dice"))
