"""Reading source tables, whole or in parallel key ranges.

A source is anything that can report the bounds of a numeric split column and
read itself, optionally split into key ranges:

* ``JdbcSource`` reads a database table through Spark's JDBC reader.  Bounds
  come from one ``MIN``/``MAX`` query pushed to the database; a split read
  hands column, bounds and partition count to Spark, which opens one
  connection per range.  Bounds only set the stride: NULL keys and keys below
  the range land in the first range and keys above it in the last, so a split
  read returns exactly the rows of a plain read.
* ``FrameSource`` wraps a DataFrame that stands for a source table (for
  example a Parquet copy of it).  Its files are read in parallel as they are
  split already, so a range read of it moves no rows.

The number of ranges is ``floor((upper - lower) / span)`` with
``upper = max + 1``, clamped to ``[1, max_partitions]``; a column without
values gives one unsplit read.  ``span`` is a span of key values, not a row
count: sparse keys give near-empty ranges (see ``split_range_row_counts`` and
``split_boundaries_by_quantile`` for measuring and avoiding that).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

DEFAULT_SPAN = 4_000_000
DEFAULT_MAX_PARTITIONS = 10_000


@dataclass(frozen=True)
class RangeSplit:
    column: str
    lower: int | None
    upper: int | None
    num_partitions: int

    @property
    def stride(self) -> int:
        """Key span of one range, computed as Spark's JDBC reader computes it."""
        if self.lower is None or self.upper is None:
            return 0
        return self.upper // self.num_partitions - self.lower // self.num_partitions


def plan_split(column: str, minimum: int | None, maximum: int | None, span: int = DEFAULT_SPAN,
               max_partitions: int = DEFAULT_MAX_PARTITIONS) -> RangeSplit:
    """Bounds ``[min, max + 1)`` and the clamped range count for a split read."""
    if span <= 0 or max_partitions <= 0:
        raise ValueError("span and max_partitions must be positive")
    if minimum is None or maximum is None:
        return RangeSplit(column, None, None, 1)
    lower, upper = int(minimum), int(maximum) + 1
    n = max(1, min(max_partitions, (upper - lower) // span))
    return RangeSplit(column, lower, upper, n)


def split_bounds_column(column: Column, span: int, max_partitions: int) -> Column:
    """``(lower_bound, upper_bound, num_partitions)`` as aggregate expressions over a column."""
    lower = F.min(column).cast("bigint")
    upper = (F.max(column).cast("bigint") + F.lit(1))
    n = F.when(lower.isNull(), F.lit(1)).otherwise(
        F.greatest(F.lit(1), F.least(F.lit(max_partitions),
                                      F.floor((upper - lower) / F.lit(span)).cast("int"))))
    return F.struct(lower.alias("lower_bound"), upper.alias("upper_bound"), n.cast("int").alias("num_partitions"))


def range_index(column: Column, split: RangeSplit) -> Column:
    """The range (0-based) Spark's JDBC reader puts a key in; NULL keys go to range 0."""
    if split.lower is None or split.num_partitions == 1:
        return F.lit(0)
    raw = F.floor((column.cast("decimal(38,0)") - F.lit(split.lower)) / F.lit(split.stride))
    return F.coalesce(F.least(F.greatest(raw, F.lit(0)), F.lit(split.num_partitions - 1)), F.lit(0)).cast("int")


def boundary_predicates(column: str, boundaries: list[int], quote: str = "`") -> list[str]:
    """WHERE clauses for ranges cut at ``boundaries``: ``(-inf, b1)`` with NULLs, ``[b1, b2)``, ..., ``[bk, +inf)``.

    Every row satisfies exactly one clause, so reading all of them returns the whole table.
    """
    if quote in column:
        raise ValueError(f"bad column name {column!r}")
    cuts = sorted({int(b) for b in boundaries})
    c = f"{quote}{column}{quote}"
    if not cuts:
        return ["1 = 1"]
    preds = [f"{c} < {cuts[0]} OR {c} IS NULL"]
    preds += [f"{c} >= {lo} AND {c} < {hi}" for lo, hi in zip(cuts, cuts[1:])]
    preds.append(f"{c} >= {cuts[-1]}")
    return preds


def boundary_index(column: Column, boundaries: list[int]) -> Column:
    """The range a key falls in when cut at ``boundaries`` (the number of boundaries <= key); NULL -> 0."""
    cuts = F.array(*[F.lit(int(b)) for b in sorted({int(b) for b in boundaries})])
    return F.coalesce(F.size(F.filter(cuts, lambda b: b <= column)), F.lit(0))


def balanced_boundaries(df: DataFrame, column: str, ranges: int, accuracy: int = 10_000) -> list[int]:
    """Keys that cut ``df`` into ``ranges`` ranges of about equal rows (approximate percentiles).

    Run it on a copy that has nearly the same keys as the source (yesterday's
    dated copy, say) to plan a balanced read without scanning the source.
    """
    if ranges < 2:
        return []
    probs = [k / ranges for k in range(1, ranges)]
    row = df.agg(F.percentile_approx(column, probs, accuracy)).collect()[0][0]
    return sorted({int(b) for b in (row or []) if b is not None})


def _check_numeric(df: DataFrame, column: str) -> None:
    if column not in df.columns:
        raise ValueError(f"no split column {column!r}")
    if not isinstance(df.schema[column].dataType, IntegralType):
        raise TypeError(f"split column {column!r} must be an integer column, not {df.schema[column].dataType}")


@dataclass
class FrameSource:
    """A DataFrame standing for a source table."""

    df: DataFrame

    def bounds(self, column: str) -> tuple[int | None, int | None]:
        _check_numeric(self.df, column)
        row = self.df.agg(F.min(column), F.max(column)).collect()[0]
        return row[0], row[1]

    def read(self, split: RangeSplit | None = None) -> DataFrame:
        """All rows; ``split`` is for databases, as a scan of files is parallel by itself."""
        return self.df

    def read_at(self, column: str, boundaries: list[int]) -> DataFrame:
        """Rows clustered by the ranges that ``boundaries`` cut, each range read by one task."""
        _check_numeric(self.df, column)
        return self.df.repartitionByRange(len(set(boundaries)) + 1, boundary_index(F.col(column), boundaries))


@dataclass
class JdbcSource:
    """A table in a database reachable over JDBC.

    ``options`` are passed to Spark's JDBC reader (``user``, ``password``,
    ``driver``, ...).  ``fetchsize`` defaults to 10,000 rows so drivers that
    would otherwise buffer a whole result set stream it instead.
    ``quote`` is the identifier quote of the database: a backtick for MySQL,
    a double quote for ANSI databases.
    """

    url: str
    table: str
    options: dict[str, str] = field(default_factory=dict)
    quote: str = "`"

    def reader_options(self) -> dict[str, str]:
        opts = {"fetchsize": "10000", "preferTimestampNTZ": "true"}
        opts.update({k: str(v) for k, v in self.options.items()})
        return opts

    def bounds_query(self, column: str) -> str:
        q = self.quote
        if q in column:
            raise ValueError(f"bad column name {column!r}")
        return f"SELECT MIN({q}{column}{q}), MAX({q}{column}{q}) FROM {self.table}"

    def bounds(self, spark: SparkSession, column: str) -> tuple[int | None, int | None]:
        row = (spark.read.format("jdbc").options(**self.reader_options())
               .option("url", self.url).option("query", self.bounds_query(column)).load().collect()[0])
        return row[0], row[1]

    def read(self, spark: SparkSession, split: RangeSplit | None = None) -> DataFrame:
        props = self.reader_options()
        if split is None or split.lower is None:
            return spark.read.jdbc(self.url, self.table, properties=props)
        return spark.read.jdbc(self.url, self.table, column=split.column, lowerBound=split.lower,
                               upperBound=split.upper, numPartitions=split.num_partitions, properties=props)


    def read_at(self, spark: SparkSession, column: str, boundaries: list[int]) -> DataFrame:
        """One connection per range cut at ``boundaries`` (row-balanced when they are quantiles)."""
        return spark.read.jdbc(self.url, self.table, predicates=boundary_predicates(column, boundaries, self.quote),
                               properties=self.reader_options())


def read_source(spark: SparkSession, source: FrameSource | JdbcSource, split_column: str | None = None,
                span: int = DEFAULT_SPAN, max_partitions: int = DEFAULT_MAX_PARTITIONS,
                boundaries: list[int] | None = None) -> tuple[DataFrame, RangeSplit | None]:
    """Read a source whole, split on ``split_column`` after computing its bounds, or cut at ``boundaries``.

    With ``boundaries`` (for example from ``balanced_boundaries`` over yesterday's
    copy) no bounds query is needed and the ranges hold about equal rows.
    """
    if split_column is None:
        return (source.read(spark) if isinstance(source, JdbcSource) else source.read()), None
    if boundaries is not None:
        cuts = sorted({int(b) for b in boundaries})
        split = RangeSplit(split_column, cuts[0] if cuts else None, cuts[-1] if cuts else None, len(cuts) + 1)
        df = (source.read_at(spark, split_column, cuts) if isinstance(source, JdbcSource)
              else source.read_at(split_column, cuts))
        return df, split
    lo, hi = source.bounds(spark, split_column) if isinstance(source, JdbcSource) else source.bounds(split_column)
    split = plan_split(split_column, lo, hi, span, max_partitions)
    df = source.read(spark, split) if isinstance(source, JdbcSource) else source.read(split)
    return df, split
