"""Intermediate tables of the corpus jobs, in the folder all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from snapkeep.session import fresh_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to shared storage and return it read back.

    What follows starts from the files, so a lost executor costs only the tasks it ran since.
    """
    spark, path = df.sparkSession, fresh_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
