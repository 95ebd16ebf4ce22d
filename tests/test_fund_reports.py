"""Fund, risk and gap reports on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from fundlake.operators import funds as FU
from fundlake.operators import history as H
from fundlake.operators import risk as K
from fundlake.operators.publish import nav_load, nav_upsert

D = dt.date


def _history(spark, rows):
    return spark.createDataFrame([(c, d, float(v)) for c, d, v in rows], "scheme_code string, nav_date date, nav double")


def _codes(spark, *codes):
    return spark.createDataFrame([(c,) for c in codes], "scheme_code string")


@pytest.fixture(scope="module")
def registry(spark):
    rows = [("A", "Equity", "Large"), ("B", "Equity", "Large"), ("C", "Equity", "Large"), ("D", "Equity", None), ("E", "Equity", None)]
    return spark.createDataFrame([(i, f"Fund {i}", t, s, "House 1" if i < "D" else "House 2") for i, t, s in rows],
                                 "isin string, scheme_name string, fund_type string, fund_subtype string, amc_name string")


@pytest.fixture(scope="module")
def report(spark):
    rows = [("A", "1", 0.1, 0.5), ("A", "2", 9.0, 9.0), ("B", "3", 0.3, None), ("C", "4", 0.3, None), ("D", "5", None, None),
            ("X", "6", 7.0, 7.0), (None, "7", 7.0, 7.0)]
    return spark.createDataFrame(
        [(i, c, D(2026, 1, 1), 10.0, y1, y3, None, None, None) for i, c, y1, y3 in rows],
        "isin string, scheme_code string, nav_date date, nav double, abs_1y double, abs_3y double, abs_5y double, "
        "cagr_3y double, cagr_5y double")


def test_fund_houses(report, registry):
    got = {r["amc_name"]: tuple(r)[1:] for r in FU.returns_by_fund_house(report, registry).collect()}
    assert got["House 1"] == (3, 3, 0.3, pytest.approx(0.1), 1, 0.5, 0.0)
    assert got["House 2"] == (1, 0, None, None, 0, None, None)


def test_peers_share_ranks(report, registry):
    got = {(r["isin"], r["period"]): (r["rank"], r["peers"]) for r in FU.peer_ranking(report, registry).collect()}
    assert got == {("A", "1Y"): (3, 3), ("B", "1Y"): (1, 3), ("C", "1Y"): (1, 3), ("A", "3Y"): (1, 1)}


def _holdings(spark):
    t = dt.datetime(2026, 1, 1)
    rows = [("A", "I1", "Tech", 5.0, t), ("A", "I1", "Tech", 50.0, None), ("A", "I2", "Tech", 7.0, t), ("A", "I2", "Auto", 7.0, t),
            ("A", "I3", None, 2.0, t), ("A", "I4", "Tech", -1.0, t), ("A", "I5", "Tech", math.nan, t), ("X", "I1", "Tech", 5.0, t),
            ("A", "I6", "Tech", 5.0, t)]
    return spark.createDataFrame(
        [(i, n, "name", "type", "fund", s, "house", w, u) for i, n, s, w, u in rows],
        "isin string, instrument_isin string, instrument_name string, instrument_type string, scheme_name string, "
        "sector string, amc_name string, percentage_to_nav double, last_updated timestamp_ntz")


def test_sector_weights_count_valid_holdings_once(spark, registry):
    got = {tuple(r) for r in FU.holdings_sector_weights(_holdings(spark), registry).collect()}
    assert got == {("A", "Tech", 10.0, 2), ("A", "Auto", 7.0, 1), ("A", None, 2.0, 1)}


def test_factsheet_keeps_funds_without_figures(spark, report, registry):
    risk = spark.createDataFrame([("1", 0.2, -0.1)], "scheme_code string, volatility double, max_drawdown double")
    got = {r["isin"]: r for r in FU.fund_factsheet(report, registry, _holdings(spark), risk).collect()}
    assert set(got) == {"A", "B", "C", "D"}
    assert got["A"]["top_holdings"] == ["I2", "I1", "I6", "I3"] and got["A"]["volatility"] == 0.2 and got["A"]["rank_1y"] == 3
    assert got["D"]["top_holdings"] == [] and got["D"]["volatility"] is None and got["D"]["rank_1y"] is None


def test_risk_fills_months_and_finds_the_worst_fall(spark):
    rows = [("S", D(2025, 1, 31), 100), ("S", D(2025, 2, 10), 120), ("S", D(2025, 2, 11), 120), ("S", D(2025, 2, 28), 90),
            ("S", D(2025, 4, 30), 99), ("S", D(2025, 5, 2), 90), ("S", D(2025, 5, 3), 0), ("T", D(2025, 1, 5), 1), ("U", D(2025, 1, 5), 1)]
    got = {r["scheme_code"]: r for r in K.risk_report(_history(spark, rows), _codes(spark, "S", "T")).collect()}
    changes = [-0.1, 0.0, 0.1]  # February, March without prices, April
    assert got["S"]["months"] == 3 and got["S"]["volatility"] == pytest.approx(math.sqrt(sum(c * c for c in changes) / 2 * 12))
    assert got["S"]["max_drawdown"] == -0.25
    assert (got["S"]["peak_date"], got["S"]["trough_date"]) == (D(2025, 2, 11), D(2025, 2, 28))
    assert tuple(got["T"]) == ("T", 0, None, 0.0, None, None) and "U" not in got


def test_instalments_find_the_growth_rate(spark):
    rate, end = 0.08, D(2026, 3, 31)
    days = [end - dt.timedelta(k) for k in range(0, 3 * 365)]
    rows = [("S", d, 100 * (1 + rate) ** ((d - days[-1]).days / 365.25)) for d in days]
    got = {r["period"]: r for r in K.sip_returns(_history(spark, rows), _codes(spark, "S")).collect()}
    assert set(got) == {"1Y"} and got["1Y"]["instalments"] == 12  # the history starts a day too late for three years
    assert got["1Y"]["sip_return"] == pytest.approx(rate, abs=1e-12)


def test_gaps_count_trading_days_only(spark):
    days = [D(2025, 1, k) for k in range(1, 8)]
    rows = [(c, d, 1) for c in "AB" for d in days if d != D(2025, 1, 4)]
    rows += [("S", D(2025, 1, k), 1) for k in (2, 3, 5)] + [("T", D(2025, 1, k), 1) for k in (1, 6)]
    got = {tuple(r) for r in H.history_gaps(_history(spark, rows), _codes(spark, "S", "T")).collect()}
    assert got == {("T", D(2025, 1, 2), D(2025, 1, 5), 3)}


def test_stale_schemes_count_business_days(spark):
    run = D(2026, 12, 18)
    rows = [("A", D(2026, 12, 14)), ("B", D(2026, 12, 13)), ("C", None), ("D", D(2026, 12, 20))]
    routes = spark.createDataFrame([(c, d, None, "backfill") for c, d in rows],
                                   "scheme_code string, last_date date, quote_date date, route string")
    got = {r["scheme_code"]: r["business_days"] for r in H.stale_schemes(routes, run).collect()}
    assert got == {"B": 5, "C": None}
    assert H.stale_schemes(routes, run, 5).count() == 1


def test_bulk_load_equals_upsert(spark):
    ts, old = dt.datetime(2026, 1, 1), dt.datetime(2020, 1, 1)
    target = spark.createDataFrame(
        [("A", D(2025, 1, 1), 1.0, old, None), ("A", D(2025, 1, 1), 2.0, old, old), ("B", None, 3.0, None, None)],
        "isin string, nav_date date, nav double, created_at timestamp_ntz, updated_at timestamp_ntz")
    rows = spark.createDataFrame(
        [("A", D(2025, 1, 1), 9.0, "accepted"), ("C", D(2025, 1, 1), 4.0, "accepted"), ("D", D(2025, 1, 1), 4.0, "bad_nav")],
        "isin string, nav_date date, nav double, status string")
    loaded, upserted = nav_load(target, rows, ts), nav_upsert(target, rows, ts)
    assert loaded.count() == upserted.count() == 4 and loaded.exceptAll(upserted).isEmpty()
