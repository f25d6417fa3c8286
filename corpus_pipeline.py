"""From raw documents to encoded training texts, in stages that each read what the one before has written."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from farelens.llm.contamination import drop_contaminated
from farelens.llm.personal_data import mask_personal_data
from farelens.llm.pieces import MODEL, encode_pieces
from farelens.llm.quality import keep_good, learn_quality
from farelens.llm.similar_texts import keep_one_of_each
from farelens.llm.texts import fold
from farelens.session import new_run_dir


def good_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; a third of the labels stays unseen, to measure it on."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    return keep_good(docs, learn_quality(docs, labels.where(fold(3) != 1)))


def distinct_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of exact and near copies."""
    return keep_one_of_each(docs)


def unseen_tests(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def private_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Mask personal data in the texts."""
    return mask_personal_data(docs)


def encoded_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Add the piece ids of each text, and whether decoding them gives it back."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL))


STAGES = [
    ("quality", good_texts),
    ("near copies", distinct_texts),
    ("benchmark passages", unseen_tests),
    ("personal data", private_data),
    ("pieces", encoded_texts),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's table stays in the run's own folder."""
    out = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{out}/{k}")
        docs = spark.read.parquet(f"{out}/{k}")
    return docs
