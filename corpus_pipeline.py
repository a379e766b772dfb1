"""Prepares a corpus for training, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns what is left of ``docs``; the last one
returns the shard of every document.  ``data_dir`` holds the other tables: ``labels`` to learn
toxicity from and ``benchmark`` with the texts to keep out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkdex.llm.decontamination import decontaminated
from linkdex.llm.mixing import mix_documents
from linkdex.llm.near_dedup import without_near_copies
from linkdex.llm.sharding import shard_plan
from linkdex.llm.toxicity import without_toxic
from linkdex.session import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the model learnt from ``labels`` calls toxic go."""
    return without_toxic(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return without_near_copies(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold text of ``benchmark`` go."""
    return decontaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the order of the mix, as often as it takes them."""
    return mix_documents(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The shard of each document and its place in it."""
    return shard_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
