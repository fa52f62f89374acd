"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

import datetime as dt
import decimal
import json
import math
import os

import duckdb

TABLES = ["flight_offers", "search_requests", "offer_responses", "view_actions"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.10g}")
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.10g}")
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalise(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def _parsed(rows, names, json_columns):
    if not json_columns:
        return rows
    at = [names.index(c) for c in json_columns if c in names]
    out = []
    for r in rows:
        r = list(r)
        for i in at:
            if r[i] is not None:
                r[i] = _norm(json.loads(r[i]))
        out.append(tuple(r))
    return out


def spark_rows(df, json_columns=()):
    return normalise(_parsed(df.collect(), df.columns, json_columns))


def duck_rows(con, sql, json_columns=()):
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    return normalise(_parsed(result.fetchall(), names, json_columns))


# Columns holding JSON text, compared after parsing.
JSON_COLUMNS = ("payload", "body")


def assert_same(df, con, sql, columns=None, json_columns=JSON_COLUMNS):
    """The Spark rows equal the DuckDB rows as a multiset."""
    if columns is not None:
        assert df.columns == columns, df.columns
    got, want = spark_rows(df, json_columns), duck_rows(con, sql, json_columns)
    if got != want:
        got_set, want_set = set(got), set(want)
        missing = [r for r in want if r not in got_set][:5]
        extra = [r for r in got if r not in want_set][:5]
        raise AssertionError(
            f"{len(got)} rows from Spark, {len(want)} expected\n"
            f"missing: {missing}\nextra: {extra}")
