"""Helpers for comparing Spark results with expected rows and reference SQL."""

import os
from datetime import date, datetime
from decimal import Decimal

import duckdb

from bayline.sources.tables import SCHEMAS


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with one view per Parquet table in ``root``."""
    con = duckdb.connect()
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(root, f)}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", str(v.normalize()) if v == v.to_integral() else str(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", str(Decimal(v)))
    if isinstance(v, float):
        return ("f", round(v, 9))
    if isinstance(v, (datetime, date)):
        return ("t", v.isoformat())
    if v is None:
        return ("z", "")
    return ("s", str(v))


def normalize(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def rows(spark, name, *some):
    """Rows of a table by their first columns; the others are null."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([(*row, *[None] * (len(schema) - len(row))) for row in some], schema)
