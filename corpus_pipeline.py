"""From raw documents to the tokens of a training corpus, in five stages.

Each stage takes what the one before has kept.  Its result is written under
``spark.checkpoint.dir`` and read again, so that a stopped run loses one stage at
most and no stage repeats another's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuenca.llm import bpe, exact_dedup, mixing, near_dedup, quality
from cuenca.llm.storage import documents, staged
from cuenca.sources.tables import read_table


def reject_junk(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier takes for good ones."""
    return quality.good_documents(docs, read_table(spark, folder, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each distinct text."""
    return exact_dedup.without_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar texts."""
    return near_dedup.without_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the numbers that the mix of sources takes: some twice, some not at all."""
    return mixing.mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    tokens = bpe.encode_and_decode(docs)
    return tokens.withColumn("text", F.decode("decoded", "UTF-8")).drop("decoded")


STAGES = [
    ("quality classifier", reject_junk),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = documents(spark, folder)
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, folder))
    return docs
