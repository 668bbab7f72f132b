"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, Row

from daybook.sources.landed import landed_path
from daybook.sources.schemas import LANDED


def duckdb_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{landed_path(root, name)}')")
    return con


def canon(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if isinstance(v, int):
        return v
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        return canon(v.item(), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, Row):
        return tuple(canon(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(canon(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return ("list",) + tuple(canon(x, digits) for x in v)
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(canon(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, [tuple(canon(x) for x in r) for r in rel.fetchall()]


def assert_same(df: DataFrame, con, sql: str, check_names: bool = True) -> None:
    cols, expected = duck_rows(con, sql)
    if check_names:
        assert df.columns == cols, f"columns differ:\n{df.columns}\n{cols}"
    got = spark_rows(df)
    want, have = Counter(expected), Counter(got)
    missing = want - have
    extra = have - want
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(expected)} expected; "
        f"missing {sum(missing.values())}: {list(missing)[:3]}; extra {sum(extra.values())}: {list(extra)[:3]}")
