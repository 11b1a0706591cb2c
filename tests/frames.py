"""Order-insensitive comparison of result tables."""

import duckdb
import numpy as np
import pandas as pd

TABLES = ["measurements", "signals", "tag_catalog", "areas", "stations", "points", "exclusions"]


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = pd.to_datetime(out[c]).astype("datetime64[us]")
        elif out[c].dtype == object and len(out) and hasattr(out[c].dropna().iloc[0] if out[c].notna().any() else None, "isoformat"):
            out[c] = pd.to_datetime(out[c]).astype("datetime64[us]")
    return out


def _sort_keys(df: pd.DataFrame) -> list:
    keys = []
    for c in df.columns:
        if pd.api.types.is_float_dtype(df[c]):
            keys.append(df[c].round(6).fillna(-1e300))
        else:
            keys.append(df[c].astype(str))
    return keys


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a, e = _normalise(actual), _normalise(expected)
    a = a.assign(_k=pd.Series(list(zip(*_sort_keys(a))), index=a.index)).sort_values("_k").drop(columns="_k")
    e = e.assign(_k=pd.Series(list(zip(*_sort_keys(e))), index=e.index)).sort_values("_k").drop(columns="_k")
    for c in a.columns:
        x, y = a[c].to_numpy(), e[c].to_numpy()
        if pd.api.types.is_float_dtype(a[c]) or pd.api.types.is_float_dtype(e[c]):
            x, y = x.astype(float), y.astype(float)
            ok = np.isclose(x, y, rtol=rtol, atol=atol) | (np.isnan(x) & np.isnan(y))
        else:
            ok = np.array([(p == q) or (pd.isna(p) and pd.isna(q)) for p, q in zip(x, y)])
        assert ok.all(), f"column {c}: {int((~ok).sum())} mismatches, first {x[~ok][:3]} vs {y[~ok][:3]}"
