"""Prepare a corpus of documents for training: filter, deduplicate, decontaminate, mix, shard.

Each stage takes (spark, docs, sf_dir) and returns the rows that the next one reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.decontamination import without_benchmark
from offerlens.llm.mixing import mixed_texts
from offerlens.llm.near_duplicates import without_near_duplicates
from offerlens.llm.quality import THRESHOLD, quality_score, train_quality
from offerlens.llm.sharding import assign_shards
from offerlens.storage import run_folder

SHARDS = 24


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of low quality. The labels refer to the stored documents."""
    stored = spark.read.parquet(f"{sf_dir}/documents.parquet")
    network = train_quality(stored, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality_score("text", network) >= F.lit(THRESHOLD))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw passages until each source has its target share of the words."""
    return mixed_texts(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard and the place in it of every passage."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark),
    ("mixture", mix),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's rows are written and read again."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
