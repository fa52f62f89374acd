"""Helpers for jobs of several steps: written intermediate tables and task counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlens.storage import run_folder


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write rows once to the shared checkpoint folder and read them from there.

    Later steps start from the files: a lost executor costs a read, not a recomputation,
    and joins on a skewed key can be split at run time.
    """
    path = run_folder(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def task_count(spark: SparkSession) -> int:
    """Number of tasks to deal work to that is heavier than its bytes suggest."""
    setting = spark.conf.get("spark.sql.shuffle.partitions")
    return int(setting) if setting.isdigit() else 4 * spark.sparkContext.defaultParallelism
