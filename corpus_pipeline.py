"""Prepares a corpus for training: filter, deduplicate, mix and pack.

Each stage is a function of (spark, docs, data_dir).  Its result is written as Parquet below
``spark.checkpoint.dir`` and read again as the next stage's documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lakeworks.llm import exact_dedup, mixing, near_dedup, packing, quality
from lakeworks.sources.tables import load, work_root


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality filter keeps."""
    return quality.keep_quality(docs, load(spark, data_dir, "labels", ["doc_id", "quality"]))


def without_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return near_dedup.drop_near_copies(docs)


def mixed_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A sample whose sources, languages and topics meet the target weights."""
    return mixing.mixed(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every piece of the remaining documents with its training sequence and place."""
    return packing.pack(docs)


STAGES = [
    ("quality filter", good_documents),
    ("exact dedup", without_exact_copies),
    ("near dedup", without_near_copies),
    ("source mix", mixed_to_targets),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = load(spark, data_dir, "documents")
    folder = f"{work_root(spark)}/corpus/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
