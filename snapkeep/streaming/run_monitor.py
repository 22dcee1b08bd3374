"""Streaming monitor of copy-task runs: the latest state per task and business date.

Run-log rows arrive as files.  A row logged twice has the same ``run_id`` and
may arrive any time later, so de-duplication keeps every ``run_id`` seen in the
stream's state (one small entry per run; use a RocksDB state store on a
cluster).  The per-(dag, business date) aggregate is then republished in full
after each micro-batch through a staged swap, so readers always see a complete
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from snapkeep.plans import publish as P
from snapkeep.plans.run_log import run_business_date


def latest_state_stream(runs: DataFrame) -> DataFrame:
    """The streaming aggregate: attempts and last attempt per (dag, business date)."""
    dated = (runs.dropDuplicates(["run_id"])
             .withColumn("business_date", run_business_date(F.col("execution_date"), F.col("argv"), True))
             .where(F.col("business_date").isNotNull()))
    last = F.max(F.struct("try_number", "queued_at", "run_id", "state")).alias("last")
    return (dated.groupBy("dag_id", "business_date")
            .agg(F.count(F.lit(1)).alias("attempts"), last)
            .select("dag_id", "business_date", "attempts", F.col("last.state").alias("last_state"),
                    F.col("last.try_number").alias("last_try_number")))


def start_run_monitor(spark: SparkSession, landing: str, schema: StructType, target_table: str,
                      checkpoint_location: str, *, available_now: bool = True,
                      interval: str = "1 minute") -> StreamingQuery:
    """Keep ``target_table`` equal to the latest state of every run that has landed."""

    def publish_batch(state: DataFrame, batch_id: int) -> None:
        P.publish(state.sparkSession, state, target_table, f"batch:{batch_id}", "parquet")

    stream = latest_state_stream(spark.readStream.schema(schema).parquet(landing))
    writer = (stream.writeStream.outputMode("complete").foreachBatch(publish_batch)
              .option("checkpointLocation", checkpoint_location))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
