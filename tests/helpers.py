"""Comparison helpers: a Spark result against DuckDB SQL over the same files."""

import datetime
import math

import numpy as np
import pandas as pd

import duckdb


def duck(data_dir: str):
    con = duckdb.connect()
    for name in ("stores", "store_features", "weekly_sales", "sales_to_score", "loan_applications",
                 "student_scores", "movies", "ratings"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _text(v):
    if isinstance(v, (datetime.date, datetime.datetime, pd.Timestamp)):
        return str(pd.Timestamp(v))
    if isinstance(v, (bool, np.bool_)):
        return str(bool(v))
    if isinstance(v, (int, np.integer)):
        return str(int(v))
    return str(v)


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    return v


def assert_matches_sql(df, sql: str, data_dir: str, key: list[str], digits: int = 6, rel: float = 1e-9):
    """Assert ``df`` has the SQL result's rows (by key) and values (floats within tolerance)."""
    expected = duck(data_dir).sql(sql).fetchdf()
    got = df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    got = got.sort_values(key).reset_index(drop=True)
    expected = expected.sort_values(key).reset_index(drop=True)
    for col in got.columns:
        for i, (a, b) in enumerate(zip(got[col].tolist(), expected[col].tolist())):
            if a is None or b is None or (isinstance(a, float) and math.isnan(a)) or (
                    isinstance(b, float) and math.isnan(b)):
                a_missing = a is None or (isinstance(a, float) and math.isnan(a))
                b_missing = b is None or (isinstance(b, float) and math.isnan(b))
                if hasattr(a, "__class__") and str(a) in ("NaT", "<NA>"):
                    a_missing = True
                if hasattr(b, "__class__") and str(b) in ("NaT", "<NA>"):
                    b_missing = True
                assert a_missing == b_missing, (col, i, a, b, got.iloc[i].to_dict())
                continue
            if isinstance(a, float) or isinstance(b, float):
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=10 ** -digits), (
                    col, i, a, b, got.iloc[i].to_dict())
            else:
                assert _text(a) == _text(b), (col, i, a, b, got.iloc[i].to_dict())
