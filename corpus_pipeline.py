"""From raw documents to training sequences.

Each stage takes the documents its predecessor kept and is written before the
next one starts, so a lost executor re-reads files instead of repeating work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from screenlens.llm import language, packing, quality, simhash
from screenlens.llm.mixing import Mixture
from screenlens.llm.scratch import Scratch


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in none of the known languages."""
    return language.keep_known_languages(docs)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, with cutoffs learned from the labels."""
    return quality.keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources as the target weights ask."""
    return Mixture(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of one length."""
    return packing.pack(docs)


STAGES = [
    ("language_id", identify_languages),
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents stored in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    before = None
    for _, stage in STAGES:
        scratch = Scratch(spark)
        docs = scratch.save(stage(spark, docs, sf_dir))
        if before:
            before.clear()
        before = scratch
    return docs
