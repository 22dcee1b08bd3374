"""The copy job's run log (``sync_runs``): parameters, business dates, outcomes and gaps.

Each run carries ``key=value`` arguments (``db``, ``tb``, ``inc``, ``column``,
``per_partition_num``, ``date``, ...) and the scheduler's execution date.  A row
logged twice has the same ``run_id`` and counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep.functions.dates import business_date_from_execution, closing_instant, opening_instant
from snapkeep.sources.files import read_table
from snapkeep.sources.jdbc import DEFAULT_SPAN

RUNS = "sync_runs"
TARGET_PREFIX = "ods_"


def argv_value(argv: Column, key: str) -> Column:
    """Value of ``key`` in a ``key=value`` argument list: split at the first '=', the last item wins."""
    hits = F.filter(argv, lambda x: F.substring_index(x, "=", 1) == F.lit(key))
    last = F.try_element_at(hits, F.lit(-1))
    return F.when(F.instr(last, "=") > 0, last.substr(F.instr(last, "=") + 1, F.length(last)))


def run_business_date(execution_date: Column, argv: Column, fall_back_when_unparseable: bool) -> Column:
    """Business date of a run: from the execution date, else the ``date=`` argument.

    With ``fall_back_when_unparseable`` a malformed execution date also falls
    back to ``date=``; otherwise only a missing one does.
    """
    from_exec = business_date_from_execution(execution_date)
    explicit = argv_value(argv, "date")
    if fall_back_when_unparseable:
        return F.coalesce(from_exec, explicit)
    return F.when(execution_date.isNotNull(), from_exec).otherwise(explicit)


def distinct_runs(runs: DataFrame) -> DataFrame:
    """One row per run; rows logged twice are exact copies, so any one is kept."""
    return runs.dropDuplicates(["run_id"])


def run_parameters(runs: DataFrame) -> DataFrame:
    """The load each run performs: source, dated or not, business date, split and target table."""
    argv = F.col("argv")
    column = argv_value(argv, "column")
    inc = argv_value(argv, "inc")
    per = argv_value(argv, "per_partition_num")
    tb = argv_value(argv, "tb")
    return distinct_runs(runs).select(
        "run_id",
        argv_value(argv, "db").alias("db"),
        tb.alias("tb"),
        (inc.isNotNull() & (inc != F.lit(""))).alias("dated"),
        run_business_date(F.col("execution_date"), argv, False).alias("business_date"),
        column.alias("split_column"),
        F.when(per.isNotNull(), per.try_cast("bigint"))
        .when(column.isNotNull(), F.lit(DEFAULT_SPAN).cast("bigint")).alias("per_partition_num"),
        F.concat(F.lit(TARGET_PREFIX), tb).alias("target_table"))


def latest_state(runs: DataFrame) -> DataFrame:
    """Per (dag, business date): attempts and the outcome of the last attempt.

    The last attempt has the greatest try number, then the latest queue time,
    then the greatest run id.
    """
    dated = (distinct_runs(runs)
             .withColumn("business_date", run_business_date(F.col("execution_date"), F.col("argv"), True))
             .where(F.col("business_date").isNotNull()))
    last = F.max(F.struct("try_number", "queued_at", "run_id", "state")).alias("last")
    return (dated.groupBy("dag_id", "business_date")
            .agg(F.count(F.lit(1)).alias("attempts"), last)
            .select("dag_id", "business_date", "attempts", F.col("last.state").alias("last_state"),
                    F.col("last.try_number").alias("last_try_number")))


def run_gaps(runs: DataFrame) -> DataFrame:
    """(dag, business date) pairs in the log's date range with no successful run, and their attempts.

    The calendar is generated per dag from the range's bounds (two literals
    from one aggregate row), then matched to per-(dag, date) outcomes.
    """
    dated = (distinct_runs(runs)
             .withColumn("business_date", run_business_date(F.col("execution_date"), F.col("argv"), True))
             .where(F.col("business_date").isNotNull()))
    lo, hi = dated.agg(F.min("business_date"), F.max("business_date")).collect()[0]
    outcomes = (dated.groupBy("dag_id", "business_date")
                .agg(F.count(F.lit(1)).alias("attempts"),
                     F.max(F.col("state") == F.lit("success")).alias("succeeded")))
    if lo is None:
        return outcomes.where(F.lit(False)).select("dag_id", "business_date", "attempts")
    days = F.transform(F.sequence(F.to_date(F.lit(lo), "yyyyMMdd"), F.to_date(F.lit(hi), "yyyyMMdd")),
                       lambda d: F.date_format(d, "yyyyMMdd"))
    calendar = runs.select("dag_id").distinct().select("dag_id", F.explode(days).alias("business_date"))
    return (calendar.join(outcomes, ["dag_id", "business_date"], "left")
            .where(~F.coalesce(F.col("succeeded"), F.lit(False)))
            .select("dag_id", "business_date", F.coalesce(F.col("attempts"), F.lit(0)).alias("attempts")))


def business_date(spark: SparkSession, tables: str) -> DataFrame:
    """Business date of every run from its execution date text."""
    return distinct_runs(read_table(spark, tables, RUNS)).select(
        "run_id", "execution_date", business_date_from_execution(F.col("execution_date")).alias("business_date"))


def sync_run_parameters(spark: SparkSession, tables: str) -> DataFrame:
    """Parameters of the load each logged run performs."""
    return run_parameters(read_table(spark, tables, RUNS))


def sync_run_latest_state(spark: SparkSession, tables: str) -> DataFrame:
    """Outcome of the last attempt per copy task and business date."""
    return latest_state(read_table(spark, tables, RUNS))


def sync_run_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Copy tasks and business dates with no successful run."""
    return run_gaps(read_table(spark, tables, RUNS))


def validity_bounds(spark: SparkSession, tables: str) -> DataFrame:
    """Closing and opening instants of each business date of the dated order table."""
    days = read_table(spark, tables, "ods_trade_order").select("date").distinct()
    return days.select("date", closing_instant(F.col("date")).alias("closing_at"),
                       opening_instant(F.col("date")).alias("opening_at"))


# --- reference SQL --------------------------------------------------------------------------

_EXEC_DATE = (
    "CASE WHEN regexp_full_match(substr(execution_date, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN strftime(TRY_CAST(replace(substr(execution_date, 1, 19), 'T', ' ') AS TIMESTAMP) + INTERVAL 8 HOUR, '%Y%m%d') END"
)
_ARG = ("(SELECT CASE WHEN instr(x, '=') > 0 THEN substr(x, instr(x, '=') + 1) END "
        "FROM (SELECT list_filter(argv, lambda a: split_part(a, '=', 1) = '{k}')[-1] AS x))")
_RUNS = "(SELECT * FROM sync_runs QUALIFY row_number() OVER (PARTITION BY run_id) = 1)"
BUSINESS_DATE_SQL = f"SELECT run_id, execution_date, {_EXEC_DATE} AS business_date FROM {_RUNS}"
SYNC_RUN_PARAMETERS_SQL = (
    "SELECT run_id, " + _ARG.format(k="db") + " AS db, " + _ARG.format(k="tb") + " AS tb, "
    "coalesce(" + _ARG.format(k="inc") + " <> '', false) AS dated, "
    f"CASE WHEN execution_date IS NOT NULL THEN {_EXEC_DATE} ELSE " + _ARG.format(k="date") + " END AS business_date, "
    + _ARG.format(k="column") + " AS split_column, "
    "CASE WHEN " + _ARG.format(k="per_partition_num") + " IS NOT NULL THEN TRY_CAST("
    + _ARG.format(k="per_partition_num") + " AS BIGINT) WHEN " + _ARG.format(k="column") +
    " IS NOT NULL THEN CAST(4000000 AS BIGINT) END AS per_partition_num, "
    "'ods_' || " + _ARG.format(k="tb") + " AS target_table FROM " + _RUNS
)
_DATED_RUNS = (
    f"(SELECT *, coalesce({_EXEC_DATE}, " + _ARG.format(k="date") + f") AS business_date FROM {_RUNS})"
)
SYNC_RUN_LATEST_STATE_SQL = (
    "SELECT dag_id, business_date, count(*) AS attempts, "
    "arg_max(state, (try_number, queued_at, run_id)) AS last_state, "
    "arg_max(try_number, (try_number, queued_at, run_id)) AS last_try_number "
    f"FROM {_DATED_RUNS} WHERE business_date IS NOT NULL GROUP BY dag_id, business_date"
)
SYNC_RUN_GAPS_SQL = (
    f"WITH r AS (SELECT * FROM {_DATED_RUNS} WHERE business_date IS NOT NULL), "
    "cal AS (SELECT strftime(d, '%Y%m%d') AS business_date FROM (SELECT unnest(generate_series("
    "strptime(min(business_date), '%Y%m%d'), strptime(max(business_date), '%Y%m%d'), INTERVAL 1 DAY)) AS d FROM r)), "
    "dags AS (SELECT DISTINCT dag_id FROM sync_runs), "
    "o AS (SELECT dag_id, business_date, count(*) AS attempts, bool_or(state = 'success') AS ok FROM r GROUP BY ALL) "
    "SELECT dags.dag_id, cal.business_date, coalesce(o.attempts, 0) AS attempts FROM dags CROSS JOIN cal "
    "LEFT JOIN o ON o.dag_id = dags.dag_id AND o.business_date = cal.business_date WHERE NOT coalesce(o.ok, false)"
)
VALIDITY_BOUNDS_SQL = (
    "SELECT date, CAST(try_strptime(date, '%Y%m%d') AS DATE) + INTERVAL 1 DAY - INTERVAL 100 MILLISECOND AS closing_at, "
    "CAST(CAST(try_strptime(date, '%Y%m%d') AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) AS opening_at "
    "FROM (SELECT DISTINCT date FROM ods_trade_order)"
)
