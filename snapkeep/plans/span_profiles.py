"""Small summaries of each dated copy that add up: distinct orders and amount quantiles for any span of dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep.functions.dates import business_day
from snapkeep.plans import publish as P
from snapkeep.session import work_database
from snapkeep.sources.files import read_table
from snapkeep.sources.warehouse import PARTITION_COLUMN, dated_days

SPANS = (7, 30)
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
#: Sketch sizes: about 0.8 % error of distinct counts (2^14 counters), and about 0.4 % of the rank of a quantile.
COUNTERS_LOG2, RANK_SIZE = 14, 800


def summarize(dated: DataFrame, key: str, amount: str) -> DataFrame:
    """One row per date: a sketch of its keys and one of its amounts, one amount per key."""
    per_key = dated.groupBy(PARTITION_COLUMN, key).agg(F.min(amount).cast("double").alias("amount"))
    return per_key.groupBy(PARTITION_COLUMN).agg(F.hll_sketch_agg(key, COUNTERS_LOG2).alias("keys"),
                                                 F.kll_sketch_agg_double("amount", RANK_SIZE).alias("amounts"))


def store_summaries(spark: SparkSession, dated: DataFrame, summaries: str, dates: Sequence[str], key: str = "id", amount: str = "amount") -> None:
    """Put the summaries of ``dates`` into the table ``summaries``, in place of earlier ones; only these dates' copies are read."""
    new = summarize(dated.where(F.col(PARTITION_COLUMN).isin(*dates)), key, amount)
    if spark.catalog.tableExists(summaries):
        P.replace_partitions(spark, new, summaries, PARTITION_COLUMN, list(dates))
    else:
        P.create_only(spark, new.select("keys", "amounts", PARTITION_COLUMN), summaries, "parquet", [PARTITION_COLUMN])


def span_profiles(summaries: DataFrame, spans: Sequence[int] = SPANS) -> DataFrame:
    """For every date and span of days that ends with it: distinct keys and quantiles, from the summaries alone."""
    # A summary counts for the dates on which a span that holds it can end.
    day = business_day(PARTITION_COLUMN)
    ends = summaries.select(F.col(PARTITION_COLUMN).cast("string").alias("date")).distinct()
    spread = summaries.select("keys", "amounts", F.explode(F.array(*[F.lit(s) for s in spans])).alias("span_days"), day.alias("_day"))
    spread = spread.select("keys", "amounts", "span_days", F.explode(F.sequence("_day", F.date_add("_day", F.col("span_days") - 1))).alias("_end"))
    merged = (spread.select("*", F.date_format("_end", "yyyyMMdd").alias("date")).join(ends, "date", "left_semi")
              .groupBy("date", "span_days").agg(F.hll_sketch_estimate(F.hll_union_agg("keys")).cast("double").alias("approx_orders"),
                                                F.kll_merge_agg_double("amounts", RANK_SIZE).alias("_amounts")))
    return merged.select("date", "span_days", "approx_orders", *[F.kll_sketch_get_quantile_double("_amounts", F.lit(q)).alias(name) for name, q in QUANTILES.items()])


def order_span_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct orders and amount quantiles of the 7 and 30 days up to each date, from summaries stored date by date."""
    summaries, dated = f"{work_database(spark, 'profiles')}.order_days", read_table(spark, tables, "ods_trade_order")
    days = dated_days(dated)
    store_summaries(spark, dated, summaries, days[:-1])
    store_summaries(spark, dated, summaries, days[-1:])
    return span_profiles(spark.table(summaries))
