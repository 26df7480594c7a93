"""From raw documents to token ids for training, stage by stage.

Each stage takes the documents that the one before it kept.  Stages are written as Parquet
and read again in between, so that a failure repeats one stage and not all.

    spark-submit --py-files pageflow.zip corpus_pipeline.py TABLES
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageflow.llm import bpe, language, mixing, quality, simhash
from pageflow.llm.queries import SOURCE_WEIGHTS, tokenizer_file
from pageflow.llm.text import unused_name
from pageflow.session import build_session, shared_work_dir


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that read like their language; the rest is rejected.

    If none has a language label, there is nothing to learn from, and all documents stay.
    """
    found = unused_name(docs, "found")
    model = language.fit_languages(docs)
    if model is None:
        return docs
    judged = docs.withColumn(found, language.identify(spark, F.col("text"), model))
    return judged.where(F.col(found)["accepted"]).drop(found)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules together judge good."""
    return quality.keep_good(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each_group(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix(docs, mixing.cycled_weights(docs, "source", SOURCE_WEIGHTS))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's id, source and token ids."""
    codec = bpe.build_codec(docs, "text", tokenizer_file("byte_bpe_50k.json"))
    return bpe.encode(docs.select("doc_id", "source", "text"), "text", codec)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", without_near_duplicates),
    ("mixing", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table `documents` of `folder`."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    target = f"{shared_work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs


if __name__ == "__main__":
    tokens = run(build_session("corpus-pipeline"), sys.argv[1])
    print(f"{tokens.count()} documents in {tokens.inputFiles()[0].rpartition('/')[0]}")
