"""Return maths on small hand-built series, including the calendar edge cases."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from fundlake.operators import returns as R

D = dt.date


def _history(spark, rows):
    return spark.createDataFrame(
        [(code, d, float(v)) for code, d, v in rows], "scheme_code string, nav_date date, nav double")


def _wide(spark, rows):
    return {r["scheme_code"]: r.asDict() for r in R.scheme_returns(_history(spark, rows)).collect()}


def close(a, b, tol=1e-12):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


REAL = [  # one real-looking series: latest 15.17 on 2025-12-03, eight anchors and three decoys
    ("S", D(2025, 12, 3), 15.17), ("S", D(2025, 12, 2), 15.26), ("S", D(2025, 11, 3), 15.38),
    ("S", D(2025, 9, 3), 14.69), ("S", D(2025, 6, 3), 13.78), ("S", D(2024, 12, 31), 14.22),
    ("S", D(2024, 12, 3), 14.36), ("S", D(2023, 12, 1), 10.44), ("S", D(2023, 11, 15), 10.22),
    ("S", D(2025, 9, 4), 14.64), ("S", D(2025, 6, 6), 14.16), ("S", D(2023, 12, 4), 10.66),
]


def test_real_series(spark):
    w = _wide(spark, REAL)["S"]
    expect = {
        "abs_1d": -0.005897771952817821, "abs_1m": -0.013654096228868706, "abs_3m": 0.032675289312457556,
        "abs_6m": 0.10087082728592178, "abs_ytd": 0.06680731364275672, "abs_1y": 0.05640668523676884,
        "cagr_1y": 0.05644639039848576, "abs_2y": 0.453065134099617, "cagr_2y": 0.20466361394410315,
        "abs_inception": 0.4843444227005871, "cagr_inception": 0.2124083632428697,
    }
    for k, v in expect.items():
        assert close(w[k], v), (k, w[k], v)
    for k in ["abs_3y", "abs_5y", "abs_10y", "cagr_3y", "cagr_5y", "cagr_10y"]:
        assert w[k] is None, k
    assert w["nav_date"] == D(2025, 12, 3) and w["nav"] == 15.17


def test_one_row(spark):
    w = _wide(spark, [("A", D(2025, 1, 15), 10)])["A"]
    assert w["abs_inception"] == 0.0 and w["cagr_inception"] == 0.0
    for k in ["abs_1d", "abs_1m", "abs_3m", "abs_6m", "abs_ytd", "abs_1y", "cagr_1y", "abs_10y"]:
        assert w[k] is None


def test_month_end_clamp(spark):
    w = _wide(spark, [("A", D(2024, 2, 28), 90), ("A", D(2024, 2, 29), 100), ("A", D(2024, 3, 31), 110)])["A"]
    assert close(w["abs_1d"], 0.1) and close(w["abs_1m"], 0.1)
    assert w["abs_3m"] is None and w["abs_ytd"] is None
    assert close(w["abs_inception"], 2 / 9) and close(w["cagr_inception"], 2 / 9)


def test_365_days(spark):
    w = _wide(spark, [("A", D(2022, 6, 1), 100), ("A", D(2023, 6, 1), 110)])["A"]
    assert close(w["abs_1y"], 0.1)
    assert close(w["cagr_1y"], 0.10007181138351062)
    assert close(w["cagr_inception"], 0.1)


def test_leap_day_366_days(spark):
    w = _wide(spark, [("A", D(2023, 2, 28), 100), ("A", D(2023, 3, 1), 105), ("A", D(2024, 2, 29), 120)])["A"]
    assert close(w["abs_1y"], 0.2)
    assert close(w["cagr_1y"], 0.19955175204308273) and close(w["cagr_inception"], 0.19955175204308273)


def test_stale_anchor(spark):
    w = _wide(spark, [("A", D(2015, 1, 1), 50), ("A", D(2025, 6, 30), 100)])["A"]
    for p in ["1d", "1m", "3m", "6m", "ytd", "1y", "2y", "3y", "5y", "10y", "inception"]:
        assert close(w[f"abs_{p}"], 1.0), p
    for p in ["1y", "2y", "3y", "5y", "10y", "inception"]:
        assert close(w[f"cagr_{p}"], 0.06828078694238138), p


def test_zero_anchor_gives_null(spark):
    w = _wide(spark, [("A", D(2025, 1, 1), 0), ("A", D(2025, 1, 2), 10)])["A"]
    assert w["abs_1d"] is None and w["abs_inception"] is None and w["cagr_inception"] is None


def test_period_targets_clamp_and_leap(spark):
    t = {r["period"]: r["target_date"] for r in
         R.period_targets(_history(spark, [("A", D(2020, 1, 1), 1), ("A", D(2024, 2, 29), 1)])).collect()}
    assert t["1D"] == D(2024, 2, 28) and t["1M"] == D(2024, 1, 29) and t["YTD"] == D(2023, 12, 31)
    assert t["1Y"] == D(2023, 2, 28) and t["10Y"] == D(2014, 2, 28) and t["Inception"] == D(2020, 1, 1)
    t2 = {r["period"]: r["target_date"] for r in
          R.period_targets(_history(spark, [("A", D(2024, 3, 31), 1)])).collect()}
    assert t2["1M"] == D(2024, 2, 29) and t2["6M"] == D(2023, 9, 30)


def test_scaling_navs_leaves_metrics_unchanged(spark):
    base = _wide(spark, REAL)["S"]
    scaled = _wide(spark, [(c, d, v * 7.5) for c, d, v in REAL])["S"]
    for k, v in base.items():
        if k.startswith(("abs_", "cagr_")):
            assert close(v, scaled[k], 1e-9), k


def test_row_order_and_partitioning_do_not_matter(spark):
    h = _history(spark, REAL)
    a = sorted(tuple(r) for r in R.scheme_returns(h).collect())
    b = sorted(tuple(r) for r in R.scheme_returns(h.repartition(5).orderBy(F.rand(7))).collect())
    assert a == b


@pytest.mark.parametrize("fn", [R.rolling_returns_1y, R.month_end_nav])
def test_asof_helpers_match_brute_force(spark, fn):
    rows = [("A", D(2023, 1, 31), 10), ("A", D(2023, 3, 1), 11), ("A", D(2024, 2, 29), 12), ("A", D(2024, 3, 1), 13),
            ("B", D(2024, 1, 1), 5), ("B", D(2025, 1, 1), 0), ("B", D(2025, 3, 3), 6)]
    got = {tuple(r)[:2]: tuple(r)[2:] for r in fn(_history(spark, rows)).collect()}
    by_code = {}
    for c, d, v in rows:
        by_code.setdefault(c, []).append((d, float(v)))

    def anchor(code, target):
        cands = [(d, v) for d, v in by_code[code] if d <= target]
        return max(cands) if cands else None

    if fn is R.rolling_returns_1y:
        for c, d, v in rows:
            tgt = d.replace(year=d.year - 1) if not (d.month == 2 and d.day == 29) else D(d.year - 1, 2, 28)
            a = anchor(c, tgt)
            if a is None:
                assert (c, d) not in got
            else:
                exp = None if a[1] == 0 else float(v) / a[1] - 1
                assert got[(c, d)][0] == a[0] and close(got[(c, d)][1], exp)
    else:
        for c, series in by_code.items():
            first, last = min(series)[0], max(series)[0]
            y, m = first.year, first.month
            while (y, m) <= (last.year, last.month):
                nxt = D(y + (m == 12), m % 12 + 1, 1)
                me = nxt - dt.timedelta(days=1)
                a = anchor(c, me)
                assert got[(c, me)] == (a[0], a[1])
                y, m = nxt.year, nxt.month
