"""Order-free comparison of result rows, with a tolerance for doubles."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLE_NAMES = ["nav_feed_lines", "nav_history", "history_payloads", "scheme_master", "fund_registry",
               "nav_published", "fund_returns", "returns_report_runs", "fund_holdings"]


def duck_rows(table_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_dir}/{name}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _canon(v):
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("n", "nan")
        return ("f", v)
    if v is None:
        return ("0", "")
    if isinstance(v, bool):
        return ("b", int(v))
    if isinstance(v, int):
        return ("i", v)
    return ("s", str(v))


def _sort_key(row):
    out = []
    for tag, val in row:
        if tag == "f":
            out.append((tag, float(f"{val:.9g}")))
        else:
            out.append((tag, val))
    return tuple(out)


def same_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-12) -> tuple[bool, str]:
    """Whether two row lists are equal as multisets; returns a short reason when not."""
    if len(got) != len(want):
        return False, f"row count {len(got)} != {len(want)}"
    g = sorted(([_canon(v) for v in r] for r in got), key=_sort_key)
    w = sorted(([_canon(v) for v in r] for r in want), key=_sort_key)
    for a, b in zip(g, w):
        if len(a) != len(b):
            return False, f"width {len(a)} != {len(b)}"
        for (ta, va), (tb, vb) in zip(a, b):
            if ta == "f" and tb == "f":
                if not math.isclose(va, vb, rel_tol=rel, abs_tol=abs_tol):
                    return False, f"{a} != {b}"
            elif ta == "i" and tb == "f" or ta == "f" and tb == "i":
                if not math.isclose(float(va), float(vb), rel_tol=rel, abs_tol=abs_tol):
                    return False, f"{a} != {b}"
            elif (ta, va) != (tb, vb):
                return False, f"{a} != {b}"
    return True, ""
