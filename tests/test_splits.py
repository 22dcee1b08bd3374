"""Key-range splits for parallel source reads."""

import pytest
from pyspark.sql import functions as F

from snapkeep.sources.jdbc import FrameSource, JdbcSource, plan_split, range_index, read_source


@pytest.mark.parametrize("lo,hi,span,n", [
    (0, 99, 25, 4), (0, 99, 30, 3), (0, 99, 4_000_000, 1), (-50, 49, 50, 2),
    (0, 10**12, 4_000_000, 10_000), (None, None, 10, 1)])
def test_range_count(lo, hi, span, n):
    assert plan_split("id", lo, hi, span, 10_000).num_partitions == n


def test_uncapped_count_follows_the_key_span():
    assert plan_split("id", 0, 10**12, 4_000_000, 10**9).num_partitions == 250_000


def test_split_read_returns_every_row_including_null_and_outlying_keys(spark):
    # Made-up source rows: a NULL key, keys below and far above the others.
    rows = [(None, "n"), (-50, "a"), (0, "b"), (49, "c"), (10**12, "far")]
    df = spark.createDataFrame(rows, "id bigint, payload string")
    out, split = read_source(spark, FrameSource(df), "id", 50)
    assert split.num_partitions == 10_000
    assert sorted(out.collect(), key=str) == sorted(df.collect(), key=str)


def test_range_index_puts_null_and_low_keys_first_and_high_keys_last(spark):
    split = plan_split("id", 0, 99, 25)
    df = spark.createDataFrame([(None,), (-5,), (0,), (30,), (99,), (500,)], "id bigint")
    got = [r[0] for r in df.select(range_index(F.col("id"), split)).collect()]
    assert got == [0, 0, 0, 1, 3, 3]


def test_empty_or_null_column_reads_unsplit(spark):
    df = spark.createDataFrame([(None, "x")], "id bigint, payload string")
    out, split = read_source(spark, FrameSource(df), "id", 10)
    assert split.num_partitions == 1 and split.lower is None and out.count() == 1


def test_text_split_column_is_an_error(spark):
    df = spark.createDataFrame([("a",)], "id string")
    with pytest.raises(TypeError):
        read_source(spark, FrameSource(df), "id", 10)


def test_jdbc_bounds_query_quotes_the_column():
    # Made-up connection settings; nothing connects.
    src = JdbcSource("jdbc:mysql://db:3306/shop", "`shop`.`orders`", {"user": "u"})
    assert src.bounds_query("id") == "SELECT MIN(`id`), MAX(`id`) FROM `shop`.`orders`"
    assert src.reader_options()["fetchsize"] == "10000"
    with pytest.raises(ValueError):
        src.bounds_query("id`; DROP")


class _Recorder:
    """Stands in for ``spark.read``: records the JDBC calls a source makes (no database is contacted)."""

    def __init__(self, bounds=(5, 94)):
        self.calls, self.opts, self.bounds = [], {}, bounds

    @property
    def read(self):
        return self

    def format(self, name):
        self.opts["format"] = name
        return self

    def options(self, **kw):
        self.opts.update(kw)
        return self

    def option(self, k, v):
        self.opts[k] = v
        return self

    def load(self):
        return self

    def collect(self):
        return [self.bounds]

    def jdbc(self, url, table, **kw):
        self.calls.append((url, table, kw))
        return "frame"


def test_jdbc_split_read_passes_bounds_and_range_count():
    spark = _Recorder(bounds=(5, 94))
    # Made-up connection settings; the recorder stands in for the reader.
    src = JdbcSource("jdbc:mysql://db:3306/shop", "`shop`.`orders`", {"user": "u", "fetchsize": "500"})
    df, split = read_source(spark, src, "id", 25)
    assert spark.opts["format"] == "jdbc" and spark.opts["query"] == "SELECT MIN(`id`), MAX(`id`) FROM `shop`.`orders`"
    url, table, kw = spark.calls[-1]
    assert (url, table, df) == ("jdbc:mysql://db:3306/shop", "`shop`.`orders`", "frame")
    assert (kw["column"], kw["lowerBound"], kw["upperBound"], kw["numPartitions"]) == ("id", 5, 95, 3)
    assert kw["properties"]["fetchsize"] == "500" and kw["properties"]["user"] == "u"


def test_jdbc_read_without_values_is_unsplit():
    spark = _Recorder(bounds=(None, None))
    df, split = read_source(spark, JdbcSource("jdbc:x", "t"), "id", 25)
    assert split.num_partitions == 1 and "column" not in spark.calls[-1][2]


def test_balanced_boundaries_cover_every_row_once(spark):
    from snapkeep.sources.jdbc import balanced_boundaries, boundary_index, boundary_predicates

    # Made-up keys: dense small ids, a gap, outliers and NULLs.
    keys = list(range(1000)) + [10**12, 10**12 + 1] + [None] * 3
    df = spark.createDataFrame([(k,) for k in keys], "id bigint")
    cuts = balanced_boundaries(df, "id", 4)
    assert len(cuts) == 3 and all(200 <= c <= 800 for c in cuts)
    out = FrameSource(df).read_at("id", cuts)
    assert sorted(out.collect(), key=str) == sorted(df.collect(), key=str)
    sizes = [r[1] for r in df.groupBy(boundary_index(F.col("id"), cuts).alias("i")).count().orderBy("i").collect()]
    assert len(sizes) == 4 and max(sizes) - min(sizes) <= 20
    df.createOrReplaceTempView("keys")
    per_predicate = [spark.sql(f"SELECT count(*) FROM keys WHERE {p.replace('`', '')}").collect()[0][0]
                     for p in boundary_predicates("id", cuts)]
    assert per_predicate == sizes


def test_jdbc_read_at_boundaries_sends_one_predicate_per_range():
    spark = _Recorder()
    JdbcSource("jdbc:x", "t").read_at(spark, "id", [30, 10])
    preds = spark.calls[-1][2]["predicates"]
    assert preds == ["`id` < 10 OR `id` IS NULL", "`id` >= 10 AND `id` < 30", "`id` >= 30"]
