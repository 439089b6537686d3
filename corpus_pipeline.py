"""From raw documents to packed training sequences, one stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.llm import mixing, near_copies, packing, quality, suffix_merge
from sunledger.llm.staging import documents, staged


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that resemble the texts labelled good."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality.resample(docs, labels).filter("kept").select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one with the lowest id; copies share runs of five words."""
    copies = staged(near_copies.near_copies(docs, shingle_words=5).filter("not kept").select("doc_id"), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without the passages of 200 bytes and more that occur elsewhere."""
    return suffix_merge.without_repeats(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the proportions of the standing mix, none twice."""
    return mixing.mix(docs).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences."""
    return packing.pack(packing.token_pieces(docs))


STAGES = [
    ("quality", keep_good_texts),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the corpus in ``folder``; each result is written before the next stage reads it."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
