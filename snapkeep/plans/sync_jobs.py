"""The scheduled copy run: every source table requested for a business date, loaded into its warehouse table.

The run log says which tables to copy and how (dated or full, split column,
key span).  For each requested (db, tb) the parameters of its last run that
business date are used; tables without a registered source are reported, not
loaded.  Shards of one table (same table name in several databases) land in
one target together.  Independent targets load concurrently from a small
thread pool; each load is its own set of Spark jobs (read, stage, write).
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from snapkeep.plans.loads import load_table
from snapkeep.plans.run_log import distinct_runs, run_parameters
from snapkeep.session import work_database
from snapkeep.sources.files import read_table
from snapkeep.sources.jdbc import DEFAULT_SPAN, FrameSource, JdbcSource, read_source

log = logging.getLogger(__name__)

REPORT_SCHEMA = ("db string, tb string, target_table string, dated boolean, business_date string, "
                 "split_column string, ranges int, rows_loaded bigint, status string")
# The project's source tables, given as copies named after the source table.
PROJECT_SOURCES = {("trade_00", "trade_order"): "trade_order_src", ("member_00", "member"): "member_src"}


def requested_loads(runs: DataFrame, business_date: str) -> list[dict]:
    """The last requested load of each (db, tb) for ``business_date`` (one small row per table)."""
    params = run_parameters(runs).join(distinct_runs(runs).select("run_id", "try_number", "queued_at"), "run_id")
    w = Window.partitionBy("db", "tb").orderBy(F.col("try_number").desc(), F.col("queued_at").desc(),
                                               F.col("run_id").desc())
    last = (params.where((F.col("business_date") == business_date) & F.col("db").isNotNull()
                         & F.col("tb").isNotNull())
            .withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n"))
    return [r.asDict() for r in last.orderBy("db", "tb").collect()]


def default_target_name(db: str, tb: str) -> str:
    """Warehouse copy of source table ``tb``: ``ods_<tb>``; shards of one table share it."""
    return f"ods_{tb}"


def sync_requested(spark: SparkSession, runs: DataFrame, sources: Mapping[tuple[str, str], FrameSource | JdbcSource],
                   database: str, business_date: str, parallel_tables: int = 4,
                   target_name: Callable[[str, str], str] = default_target_name) -> DataFrame:
    """Load every table requested for ``business_date``; returns one report row per request.

    Requests whose sources map to the same target (shards of one table in
    several databases) are read separately and loaded together in one write,
    so they never overwrite each other.  Different targets load concurrently.
    """
    groups: dict[str, list[dict]] = {}
    report: list[tuple] = []
    for req in requested_loads(runs, business_date):
        target = f"{database}.{target_name(req['db'], req['tb'])}"
        if (req["db"], req["tb"]) not in sources:
            report.append((req["db"], req["tb"], target, req["dated"], business_date, req["split_column"], None,
                           None, "no source registered"))
        else:
            groups.setdefault(target, []).append(req)

    def load(target: str, reqs: list[dict]) -> list[tuple]:
        dated = {r["dated"] for r in reqs}
        if len(dated) > 1:
            return [(r["db"], r["tb"], target, r["dated"], business_date, r["split_column"], None, None,
                     "dated and full requests for one target") for r in reqs]
        extracts, ranges, counts = [], [], []
        for r in reqs:
            df, split = read_source(spark, sources[(r["db"], r["tb"])], r["split_column"],
                                    r["per_partition_num"] or DEFAULT_SPAN)
            counts.append(Observation())
            extracts.append(df.observe(counts[-1], F.count(F.lit(1)).alias("rows")))  # counted while loading
            ranges.append(split.num_partitions if split else 1)
        extract = extracts[0]
        for other in extracts[1:]:
            extract = extract.unionByName(other)
        is_dated = dated.pop()
        load_table(spark, extract, target, business_date if is_dated else None)
        return [(r["db"], r["tb"], target, is_dated, business_date, r["split_column"], k, n.get["rows"], "loaded")
                for r, k, n in zip(reqs, ranges, counts)]

    def attempt(target: str, reqs: list[dict]) -> list[tuple]:
        try:
            return load(target, reqs)
        except Exception:  # one table must not hide the outcome of the others
            log.exception("loading %s failed", target)
            return [(r["db"], r["tb"], target, r["dated"], business_date, r["split_column"], None, None, "failed") for r in reqs]

    with ThreadPoolExecutor(max_workers=max(1, parallel_tables)) as pool:
        for rows in pool.map(lambda item: attempt(*item), groups.items()):
            report.extend(rows)
    return spark.createDataFrame(report, REPORT_SCHEMA)


def sync_all_sources_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Copy every project source table requested for the log's latest business date."""
    runs = read_table(spark, tables, "sync_runs")
    latest = run_parameters(runs).agg(F.max("business_date")).collect()[0][0]
    sources = {k: FrameSource(read_table(spark, tables, v)) for k, v in PROJECT_SOURCES.items()}
    return sync_requested(spark, runs, sources, work_database(spark, "ods"), latest)
