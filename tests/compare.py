"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ["wiki_pages", "entity_lines", "dump_xml", "title_lists", "basket_lines", "itemset_lines", "stop_headings"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int = 9):
    if isinstance(v, float):
        return round(v, digits) if math.isfinite(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def normalised(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(spark_df, data_dir: str, sql: str) -> int:
    scols, srows = spark_rows(spark_df)
    dcols, drows = duckdb_rows(data_dir, sql)
    assert scols == dcols, (scols, dcols)
    a, b = normalised(srows), normalised(drows)
    only_spark = a - b
    only_duck = b - a
    assert not only_spark and not only_duck, (
        f"{len(only_spark)} rows only in Spark, e.g. {list(only_spark)[:3]}; "
        f"{len(only_duck)} only in DuckDB, e.g. {list(only_duck)[:3]}"
    )
    return len(srows)
