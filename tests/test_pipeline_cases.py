"""Feed parsing, routing, upserts and job guards on small hand-built inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fundlake.operators import history as H
from fundlake.operators import publish as P
from fundlake.operators import universe as U
from fundlake.operators.common import global_positions
from fundlake.plans import jobs as J
from fundlake.session import new_version, work_dir
from fundlake.sinks import write_master
from fundlake.sources import feed_scan, master_scan, read_master_csv

D = dt.date
RUN = D(2025, 12, 3)

# Made-up feed snapshot for the test: header, blank and section lines, a
# missing-ISIN dash, N.A. NAV, a one-digit day, an impossible date, a short
# line and a repeated code with an extra seventh field.
DIRTY_FEED = [
    "Code;Payout ISIN;Reinvest ISIN;Name;NAV;Date",
    "",
    "Example Fund House",
    "900001;XX0000000001;XX0000000002;Alpha Equity - Growth;10.5;03-Dec-2025",
    "900002;-;XX0000000003;Alphabet Bond - Growth;N.A.;03-Dec-2025",
    "900003;XX0000000004;-;Alpha Equity - DIRECT;11.0;3-Dec-2025",
    "900004;-;-;Alpha Liquid;12.0;31-Feb-2025",
    "900005;XX0000000005;Too short",
    "900001;XX0000000001;-;Beta Equity;10.4;02-Dec-2025;extra",
    " \t900006;XX0000000006;-;Gamma Gilt  ;7.25;04-DEC-2025\t ",
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame([(RUN, i + 1, line) for i, line in enumerate(DIRTY_FEED)],
                                 "feed_date date, line_no bigint, line string")


def test_feed_scan_keeps_quote_lines(spark, lines):
    rows = feed_scan(lines).orderBy("line_no").collect()
    assert [r["scheme_code"] for r in rows] == ["900001", "900002", "900003", "900004", "900001", "900006"]
    assert rows[1]["isin_payout"] is None and rows[3]["isin_reinvest"] is None
    assert rows[5]["scheme_name"] == "Gamma Gilt  " and rows[5]["date_text"] == "04-DEC-2025"


def test_isin_code_map_last_line_wins(spark, lines):
    m = dict(U.isin_code_map(feed_scan(lines)).collect())
    assert m["XX0000000001"] == "900001" and m["XX0000000002"] == "900001"
    assert m["XX0000000003"] == "900002" and m["XX0000000004"] == "900003"


def test_latest_quotes(spark, lines):
    q = {r["scheme_code"]: (r["quote_date"], r["nav"]) for r in U.latest_quotes(feed_scan(lines)).collect()}
    assert q == {"900001": (D(2025, 12, 2), 10.4), "900003": (D(2025, 12, 3), 11.0),
                 "900006": (D(2025, 12, 4), 7.25)}


def test_keyword_selection(spark, lines):
    got = U.generate_master(feed_scan(lines), ["alpha"]).orderBy("pos").collect()
    assert [(r["pos"], r["isin"], r["scheme_code"]) for r in got] == [
        (1, "XX0000000001", "900001"), (2, "XX0000000003", "900002")]
    assert U.keyword_filter(feed_scan(lines), []).count() == 0
    more = U.keyword_filter(feed_scan(lines), ["alpha", "gilt"]).count()
    assert more >= U.keyword_filter(feed_scan(lines), ["alpha"]).count()


def test_refresh_master_and_unmatched(spark, lines):
    registry = spark.createDataFrame([(i,) for i in ["XX0000000001", "XX0000000002", "XX0000000004",
                                                     "XX0000000009"]], "isin string")
    refreshed = U.refresh_master(lines, registry)
    assert sorted(r["isin"] for r in refreshed.collect()) == ["XX0000000001", "XX0000000001", "XX0000000004"]
    assert sorted(r["isin"] for r in U.registry_unmatched(registry, refreshed).collect()) == [
        "XX0000000002", "XX0000000009"]


def test_feed_rejects_reasons(spark, lines):
    got = {r["line_no"]: r["reason"] for r in U.feed_rejects(lines).collect()}
    assert got == {1: "bad_code", 5: "bad_nav", 7: "bad_date", 8: "short"}


@pytest.mark.parametrize("last,quote,route,windows", [
    (None, D(2025, 12, 3), "full",
     [(D(2015, 12, 6), D(2020, 11, 27)), (D(2020, 11, 28), D(2025, 11, 20)), (D(2025, 11, 21), D(2025, 12, 3))]),
    (D(2025, 12, 2), D(2025, 12, 3), "append", []),
    (D(2025, 11, 29), D(2025, 12, 3), "append", []),
    (D(2025, 11, 28), D(2025, 12, 3), "backfill", [(D(2025, 11, 29), D(2025, 12, 3))]),
    (D(2025, 12, 2), D(2025, 12, 2), "backfill", [(D(2025, 12, 3), D(2025, 12, 3))]),
    (D(2025, 12, 2), None, "backfill", [(D(2025, 12, 3), D(2025, 12, 3))]),
    (D(2025, 12, 3), D(2025, 12, 3), "current", []),
])
def test_routing(spark, last, quote, route, windows):
    codes = spark.createDataFrame([("C",)], "scheme_code string")
    bounds = spark.createDataFrame([("C", last)] if last else [], "scheme_code string, last_date date")
    quotes = spark.createDataFrame([("C", quote, 1.0)] if quote else [], "scheme_code string, quote_date date, nav double")
    routes = H.update_route(codes, bounds, quotes, RUN)
    assert routes.collect()[0]["route"] == route
    got = [(r["from_date"], r["to_date"]) for r in H.backfill_windows(routes).orderBy("window_no").collect()]
    assert got == windows


def _validated(spark, rows, registry):
    df = spark.createDataFrame(rows, "isin string, nav_date date, nav double")
    reg = spark.createDataFrame([(i,) for i in registry], "isin string")
    return P.nav_validate(df, reg)


def test_nav_validate_rules(spark):
    rows = [("  XX0000000001 ", D(2025, 1, 1), 1.0), ("XX00001", D(2025, 1, 1), 1.0),
            ("XX0000000009", None, None), ("XX0000000001", None, 1.0), ("XX0000000001", D(2025, 1, 2), float("nan")),
            ("nan", D(2025, 1, 1), 1.0), (None, D(2025, 1, 1), 1.0)]
    got = [r["status"] for r in _validated(spark, rows, ["XX0000000001"]).collect()]
    assert sorted(got) == sorted(["accepted", "bad_isin", "unregistered", "bad_date", "bad_nav", "bad_isin",
                                  "bad_isin"])
    stats = P.nav_import_stats(_validated(spark, rows, ["XX0000000001"])).collect()[0]
    assert (stats["total_rows_processed"], stats["nav_records_upserted"], stats["missing_funds_skipped"]) == (7, 1, 1)


def test_nav_upsert_replaces_only_nav_and_is_idempotent(spark):
    ts_old = dt.datetime(2024, 1, 1, 10, 0)
    target = spark.createDataFrame(
        [("XX0000000001", D(2025, 1, 1), 1.0, ts_old, ts_old), ("XX0000000001", D(2025, 1, 1), 1.5, ts_old, ts_old),
         ("XX0000000002", D(2025, 1, 1), 2.0, ts_old, ts_old)],
        "isin string, nav_date date, nav double, created_at timestamp_ntz, updated_at timestamp_ntz")
    v = _validated(spark, [("XX0000000001", D(2025, 1, 1), 9.0), ("XX0000000001", D(2025, 1, 2), 3.0)],
                   ["XX0000000001"])
    run_ts = dt.datetime(2025, 12, 3, 20, 0)
    once = P.nav_upsert(target, v, run_ts)
    rows = sorted(tuple(r) for r in once.collect())
    assert rows == sorted([("XX0000000001", D(2025, 1, 1), 9.0, ts_old, ts_old),
                           ("XX0000000001", D(2025, 1, 1), 9.0, ts_old, ts_old),
                           ("XX0000000002", D(2025, 1, 1), 2.0, ts_old, ts_old),
                           ("XX0000000001", D(2025, 1, 2), 3.0, run_ts, run_ts)])
    twice = sorted(tuple(r) for r in P.nav_upsert(once, v, run_ts).collect())
    assert twice == rows


def test_full_refresh_guards(spark):
    target = spark.createDataFrame([("XX0000000001", D(2025, 1, 1), 1.0, None, None)],
                                   "isin string, nav_date date, nav double, created_at timestamp_ntz, updated_at timestamp_ntz")
    empty = _validated(spark, [], ["XX0000000001"])
    assert P.nav_full_refresh(target, empty, dt.datetime(2025, 1, 1)).count() == 1
    rejected = _validated(spark, [("bad", D(2025, 1, 1), 1.0)], ["XX0000000001"])
    assert P.nav_full_refresh(target, rejected, dt.datetime(2025, 1, 1)).count() == 0


def test_returns_upsert_nulls_replace_values(spark):
    metrics = P.RETURN_METRICS
    cols = "isin string, " + ", ".join(f"{m} double" for m in metrics) + ", last_updated timestamp_ntz, created_at timestamp_ntz"
    old = dt.datetime(2024, 1, 1)
    target = spark.createDataFrame([("XX0000000001",) + (0.5,) * 12 + (old, old),
                                    ("XX0000000002",) + (0.1,) * 12 + (old, old)], cols)
    incoming = spark.createDataFrame([("XX0000000001",) + (None,) + (0.2,) * 11,
                                      ("XX0000000003",) + (0.3,) * 12], "isin string, " + ", ".join(f"{m} double" for m in metrics))
    run_ts = dt.datetime(2025, 12, 3, 20)
    got = {r["isin"]: r.asDict() for r in P.returns_upsert(target, incoming, run_ts).collect()}
    assert got["XX0000000001"]["return_1m"] is None and got["XX0000000001"]["return_3m"] == 0.2
    assert got["XX0000000001"]["created_at"] == old and got["XX0000000001"]["last_updated"] == run_ts
    assert got["XX0000000002"]["return_1m"] == 0.1 and got["XX0000000002"]["last_updated"] == old
    assert got["XX0000000003"]["created_at"] == run_ts
    replaced = {r["isin"]: r.asDict() for r in P.returns_replace(target, incoming, run_ts).collect()}
    assert replaced["XX0000000001"]["created_at"] == run_ts


def test_master_sink_keeps_old_list_when_empty(spark):
    out = work_dir(spark, "master-sink-test")
    path = f"{out}/master"
    first = spark.createDataFrame([("XX0000000001", None, "Alpha, Growth \"A\""), ("XX0000000002", "7", "  Beta  ")],
                                  "isin string, scheme_code string, scheme_name string")
    assert write_master(first, path)
    assert not write_master(first.limit(0), path)
    back = sorted(tuple(r) for r in read_master_csv(spark, path).collect())
    assert back == [("XX0000000001", None, "Alpha, Growth \"A\""), ("XX0000000002", "7", "  Beta  ")]


def test_refresh_master_fails_on_empty_registry(spark, lines):
    registry = spark.createDataFrame([], "isin string")
    master = spark.createDataFrame([], "isin string, scheme_code string, scheme_name string")
    with pytest.raises(ValueError):
        J.refresh_master(master, lines, registry, RUN, work_dir(spark, "refresh-test"))


def test_failed_write_leaves_the_old_list_readable(spark):
    path = f"{work_dir(spark, 'failed-write')}/master"
    schema = "isin string, scheme_code string, scheme_name string"
    assert write_master(spark.createDataFrame([("XX0000000001", "1", "Alpha")], schema), path)
    spark.createDataFrame([("XX0000000002", "2", "Beta")], schema).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").csv(new_version(path))
    assert [r["isin"] for r in read_master_csv(spark, path).collect()] == ["XX0000000001"]


def test_list_jobs_write_the_list_and_its_counts(spark):
    day_lines = spark.createDataFrame(
        [(RUN, 1, "7;XX0000000001;-;Alpha;1.5;17-Dec-2026"), (RUN, 2, "8;-;XX0000000002;Beta;2.5;17-Dec-2026")],
        "feed_date date, line_no bigint, line string")
    master = spark.createDataFrame([("XX0000000001", None, "Alpha"), ("XX0000000009", None, "Gone")],
                                   "isin string, scheme_code string, scheme_name string")
    registry = spark.createDataFrame([("XX0000000002",), ("XX0000000003",)], "isin string")
    counts = (1, 1, 2, 1, 2, 1)
    out = work_dir(spark, "fill-test")
    J.fill_master(master, day_lines, registry, RUN, out)
    assert {(r["isin"], r["scheme_code"]) for r in read_master_csv(spark, f"{out}/master").collect()} == {
        ("XX0000000001", "7"), ("XX0000000009", None)}
    assert tuple(spark.read.parquet(f"{out}/counts").first()) == counts
    out = work_dir(spark, "refresh-test")
    J.refresh_master(master, day_lines, registry, RUN, out)
    assert [tuple(r) for r in read_master_csv(spark, f"{out}/master").collect()] == [("XX0000000002", "8", "Beta")]
    assert tuple(spark.read.parquet(f"{out}/counts").first()) == counts


def test_global_positions_are_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(7)
    got = global_positions(df, ["k"]).orderBy("pos").collect()
    assert [r["pos"] for r in got] == list(range(1, 5001))
    assert [r["k"] for r in got] == sorted(r["k"] for r in got)


def test_master_scan_codes(spark):
    m = spark.createDataFrame([("A", "2000123.0", "x"), ("B", " ", "y"), ("C", "nan", "z"), ("D", "None", "w"),
                               ("E", None, "v"), ("F", "2000124", "u")], "isin string, scheme_code string, scheme_name string")
    got = dict((r["isin"], r["scheme_code"]) for r in master_scan(m).collect())
    assert got == {"A": "2000123", "B": None, "C": None, "D": None, "E": None, "F": "2000124"}


def test_history_export_replaces_earlier_write(spark):
    from fundlake.sinks import export_history_csv
    from fundlake.sources import read_history_csv

    path = f"{work_dir(spark, 'export-test')}/csv"
    first = spark.createDataFrame([("1", D(2025, 1, 1), 1.5), ("2", D(2025, 1, 1), 2.5)],
                                  "scheme_code string, nav_date date, nav double")
    export_history_csv(first, path)
    second = spark.createDataFrame([("2", D(2025, 1, 2), 3.25), ("2", D(2025, 1, 3), 12345678.125)],
                                   "scheme_code string, nav_date date, nav double")
    export_history_csv(second, path)
    back = sorted(tuple(r) for r in read_history_csv(spark, path).select("scheme_code", "nav_date", "nav").collect())
    assert back == [("2", D(2025, 1, 2), 3.25), ("2", D(2025, 1, 3), 12345678.125)]


def test_report_archive_replaces_only_its_run(spark):
    from fundlake.sinks import read_archive, write_report
    from fundlake.sources.report import REPORT_COLUMNS

    out = work_dir(spark, "archive-test")
    schema = ", ".join(f"{c} {'date' if c == 'nav_date' else 'string' if c in ('isin', 'scheme_name', 'scheme_code') else 'double'}"
                       for c in REPORT_COLUMNS)

    def report(code, n):
        row = {c: None for c in REPORT_COLUMNS}
        row.update(nav_date=D(2025, 1, 1), nav=1.0, isin="XX" + code, scheme_name="n", scheme_code=code)
        return spark.createDataFrame([tuple(row[c] for c in REPORT_COLUMNS)] * n, schema)

    assert write_report(report("1", 2), f"{out}/latest", f"{out}/archive", D(2025, 1, 1))
    assert write_report(report("2", 3), f"{out}/latest", f"{out}/archive", D(2025, 1, 2))
    assert write_report(report("3", 1), f"{out}/latest", f"{out}/archive", D(2025, 1, 2))
    assert not write_report(report("4", 1).where(F.lit(False)), f"{out}/latest", f"{out}/archive", D(2025, 1, 3))
    got = sorted((r["run_date"], r["scheme_code"]) for r in read_archive(spark, f"{out}/archive").collect())
    assert got == [(D(2025, 1, 1), "1"), (D(2025, 1, 1), "1"), (D(2025, 1, 2), "3")]
