"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

import os

import duckdb


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for file in os.listdir(sf_dir):
        if file.endswith(".parquet"):
            con.execute(f"CREATE VIEW {file.removesuffix('.parquet')} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, file)}')")
    return con


def assert_same_rows(df, sql: str, sf_dir: str) -> int:
    """Multiset equality of a Spark DataFrame and a DuckDB query, column names and order included."""
    con = duck(sf_dir)
    got = df.toArrow()
    con.register("got", got)
    want = con.sql(sql)
    assert list(got.column_names) == list(want.columns), (got.column_names, want.columns)
    con.execute(f"CREATE TEMP TABLE want AS {sql}")
    extra = con.sql("SELECT count(*) FROM (SELECT * FROM got EXCEPT ALL SELECT * FROM want)").fetchall()[0][0]
    missing = con.sql("SELECT count(*) FROM (SELECT * FROM want EXCEPT ALL SELECT * FROM got)").fetchall()[0][0]
    if extra or missing:
        sample = con.sql("SELECT 'extra' AS side, * FROM (SELECT * FROM got EXCEPT ALL SELECT * FROM want) "
                         "UNION ALL SELECT 'missing', * FROM (SELECT * FROM want EXCEPT ALL SELECT * FROM got) "
                         "LIMIT 10").fetchall()
        raise AssertionError(f"{extra} extra and {missing} missing rows; sample: {sample}")
    return got.num_rows
