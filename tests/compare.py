"""Order-insensitive comparison of a Spark result with a pandas frame."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(round(x, 6)) if isinstance(x, float) else str(_norm_str(x))) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_pandas(pdf) -> list[tuple]:
    out = []
    for r in pdf.itertuples(index=False):
        vals = []
        for v in r:
            try:
                import pandas as pd
                if v is pd.NaT or (not isinstance(v, (list, tuple, str)) and pd.isna(v)):
                    vals.append(None)
                    continue
            except (TypeError, ValueError):
                pass
            if hasattr(v, "to_pydatetime"):
                v = v.to_pydatetime()
            vals.append(_norm(v))
        out.append(tuple(vals))
    return out


def same_rows(a: list[tuple], b: list[tuple], tol: float = 1e-6) -> tuple[bool, str]:
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    sa, sb = sorted(a, key=_key), sorted(b, key=_key)
    for ra, rb in zip(sa, sb):
        if len(ra) != len(rb):
            return False, f"widths differ: {ra} vs {rb}"
        for x, y in zip(ra, rb):
            if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
                if not math.isclose(float(x), float(y), rel_tol=tol, abs_tol=tol):
                    return False, f"{ra} vs {rb}"
            elif _norm_str(x) != _norm_str(y):
                return False, f"{ra} vs {rb}"
    return True, ""


def _norm_str(x):
    if isinstance(x, str) and "T" in x and x[:4].isdigit():
        x = x.replace("T", " ")
        if x.endswith(" 00:00:00"):
            x = x[:-9]
    return x
