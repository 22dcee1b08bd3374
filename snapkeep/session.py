"""Where jobs keep durable intermediate state.

Staging tables, stream checkpoints and lineage cuts live under the shared
folder the cluster names in ``spark.checkpoint.dir``.  The setting is read from
the session; a caller that has none (a local test) must set it first.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for durable state")
    return root.rstrip("/")


def ensure_checkpoint_dir(df: DataFrame) -> None:
    """Point ``DataFrame.checkpoint()`` at the checkpoint root when the context has no folder yet."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the checkpoint root (not created here)."""
    return f"{checkpoint_root(spark)}/snapkeep/{purpose}-{uuid.uuid4().hex[:12]}"


def quote(name: str) -> str:
    """Quote a possibly qualified identifier (``db.table``) for Spark SQL."""
    parts = name.split(".")
    for p in parts:
        if not p or "`" in p:
            raise ValueError(f"bad identifier {name!r}")
    return ".".join(f"`{p}`" for p in parts)


def create_database(spark: SparkSession, name: str, location: str) -> str:
    """Create a database at an explicit location (shared storage), returning its name."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(name)} LOCATION '{location}'")
    return name


def work_database(spark: SparkSession, purpose: str) -> str:
    """A fresh database under the checkpoint root, for a job's own tables."""
    location = fresh_folder(spark, purpose)
    name = "snapkeep_" + location.rsplit("/", 1)[1].replace("-", "_")
    return create_database(spark, name, location)
