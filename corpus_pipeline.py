"""From raw documents to packed training sequences.

Each stage gets the documents that the one before it kept; ``run`` writes every
stage's result to the shared folder and rereads it for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm import mixing, packing, passages, simhash, toxicity
from ledgerline.llm.texts import read_corpus
from ledgerline.session import WorkTables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    return toxicity.without_toxic(docs, toxicity.corpus_model(spark, docs, sf_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.without_near_duplicates(docs, WorkTables(spark, "pipeline-copies"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has."""
    return passages.without_repeated_passages(docs, WorkTables(spark, "pipeline-passages"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated, kept or left out so that each source meets its target."""
    return mixing.mixed_documents(docs, WorkTables(spark, "pipeline-mix"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of token ids with their places in the training sequences."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed pieces."""
    work = WorkTables(spark, "pipeline")
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = work.finish(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
