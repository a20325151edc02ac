"""Turn raw documents into packed training sequences, one stage after the other.

Each stage takes the documents that the one before it kept and returns
documents with the same columns; the last returns where their words lie in
the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm import mixing, near_duplicates, packing, quality, secrets, tables


def keep_sound(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.keep_sound(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.keep_one(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    return secrets.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their weights."""
    return mixing.repeat_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_sound),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder, each stage's result written before the next."""
    docs = tables.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
