import decimal
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import Row

import curbline.plans

SQL_DIR = Path(curbline.plans.__file__).parent / "sql"
TABLES = ["parking_tickets", "centerline", "street_index", "segment_list", "consumer_complaints"]


def norm(v):
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    return v


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], [norm(r) for r in cur.fetchall()]


def rows(df):
    return [norm(r) for r in df.collect()]


def same_rows(a, b):
    return Counter(a) == Counter(b)
