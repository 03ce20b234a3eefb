"""Compare a Spark result with the rows of a reference SQL statement."""

from __future__ import annotations

import numpy as np
import pandas as pd


def _canon(s: pd.Series) -> pd.Series:
    """A comparable form of a column: floats stay numeric, everything else becomes text."""
    if pd.api.types.is_bool_dtype(s):
        return s.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else str(bool(v)))
    if pd.api.types.is_numeric_dtype(s):
        return s.astype("float64")

    def one(v):
        if v is None or v is pd.NaT:
            return None
        if isinstance(v, float) and np.isnan(v):
            return None
        if isinstance(v, (list, tuple, np.ndarray)):
            return repr([one(x) for x in v])
        if isinstance(v, (np.bool_, bool)):
            return str(bool(v))
        if isinstance(v, (np.integer, int)) and not isinstance(v, bool):
            return repr(float(v))
        if isinstance(v, (np.floating, float)):
            return repr(round(float(v), 9))
        if hasattr(v, "isoformat"):
            return v.isoformat()
        return str(v)

    return s.map(one)


def _is_dateish(s: pd.Series) -> bool:
    return pd.api.types.is_datetime64_any_dtype(s) or (
        s.dtype == object and s.dropna().map(lambda v: hasattr(v, "isoformat")).all() and len(s.dropna()) > 0)


def _date_text(s: pd.Series) -> pd.Series:
    """Dates and midnight timestamps both compare as ISO text of the same instant."""
    def one(v):
        if v is None or v is pd.NaT or (isinstance(v, float) and np.isnan(v)):
            return None
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    return s.map(one)


def _key_text(frame: pd.DataFrame, key) -> pd.Series:
    """Row keys as text; a null differs from the text 'None'."""
    def one(v):
        if v is None or v is pd.NaT or v is pd.NA or (isinstance(v, float) and np.isnan(v)):
            return "\x00null"
        if isinstance(v, (float, np.floating)) and float(v).is_integer():
            return str(int(v))
        return str(v)
    return frame[key].apply(lambda r: "|".join(one(v) for v in r), axis=1)


def assert_same_rows(spark_df, con, sql: str, key, rel=1e-6, abs_=1e-6, columns=None):
    """Spark result and SQL result hold the same rows, matched by ``key``."""
    cols = list(columns or spark_df.columns)
    got = spark_df.select(*cols).toPandas()
    exp = con.execute(sql).df()
    missing = [c for c in cols if c not in exp.columns]
    assert not missing, f"reference lacks columns {missing}"
    exp = exp[cols]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for frame in (got, exp):
        for c in key:
            if _is_dateish(frame[c]):
                frame[c] = _date_text(frame[c])
    kg = _key_text(got, key)
    assert len(set(kg)) == len(kg), "duplicate keys in result"
    ke = _key_text(exp, key)
    got = got.assign(_k=kg.values).sort_values("_k").reset_index(drop=True)
    exp = exp.assign(_k=ke.values).sort_values("_k").reset_index(drop=True)
    assert (got["_k"].values == exp["_k"].values).all(), "key sets differ: " + str(
        sorted(set(got["_k"]) ^ set(exp["_k"]))[:5])
    for c in cols:
        if c in key:
            continue
        g, e = got[c], exp[c]
        if _is_dateish(g) or _is_dateish(e):
            g, e = _date_text(g), _date_text(e)
        else:
            g, e = _canon(g), _canon(e)
        if pd.api.types.is_float_dtype(g) and pd.api.types.is_float_dtype(e):
            ok = np.isclose(g.values, e.values, rtol=rel, atol=abs_, equal_nan=True)
        else:
            gv = g.astype(object).where(g.notna(), None)
            ev = e.astype(object).where(e.notna(), None)
            ok = np.array([a == b for a, b in zip(gv, ev)])
        if not ok.all():
            idx = np.where(~ok)[0][:5]
            raise AssertionError(
                f"column {c}: {len(np.where(~ok)[0])} mismatches, e.g. "
                + "; ".join(f"key={got['_k'][i]} got={g[i]!r} expected={e[i]!r}" for i in idx))


def assert_same_bag(spark_df, con, sql: str, folder: str):
    """Spark result and SQL result hold the same rows equally often, whether or not the rows have a key."""
    spark_df.write.parquet(folder)
    cols = ", ".join(f'"{c}"' for c in spark_df.columns)
    got, exp = f"SELECT {cols} FROM read_parquet('{folder}/*.parquet')", f"SELECT {cols} FROM ({sql})"
    for name, one, other in (("missing", exp, got), ("unexpected", got, exp)):
        rows = con.execute(f"SELECT * FROM ({one} EXCEPT ALL {other}) LIMIT 3").fetchall()
        assert not rows, f"{name} rows, e.g. {rows}"
