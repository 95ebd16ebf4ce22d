"""Jobs and queries without a SQL statement, checked over the sf0.01 tables.

Each is compared with a brute-force or composed version of its definition, an
exact round trip, a stated accuracy bound, or held-out accuracy.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from fundlake import sinks
from fundlake.operators import analytics as A
from fundlake.operators import history as H
from fundlake.operators import publish as P
from fundlake.operators import returns as R
from fundlake.operators import universe as U
from fundlake.plans import entrypoints as ep
from fundlake.plans import jobs as J
from fundlake.session import work_dir
from fundlake.sources import feed_scan, master_scan, read_table, snapshot

KEY = ["scheme_code", "nav_date", "nav"]


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_daily_replay_equals_day_by_day_updates(spark, tables):
    """The replay equals running the full history update once per day on the previous result."""
    lines = read_table(spark, tables, "nav_feed_lines")
    master = read_table(spark, tables, "scheme_master")
    payloads = read_table(spark, tables, "history_payloads")
    history = J.clean_history(read_table(spark, tables, "nav_history")).select(*KEY)
    landed = J.landed_records(payloads)
    days = [r[0] for r in lines.select("feed_date").distinct().orderBy("feed_date").collect()]
    for day in days:
        feed = feed_scan(snapshot(lines, day))
        codes = H.tracked_codes(U.master_fill_codes(master_scan(master), U.isin_code_map(feed)))
        history, _, _ = H.history_update(history, codes, U.latest_quotes(feed), landed, day)
        history = history.checkpoint(eager=True)
    got = ep.daily_replay(spark, tables)
    assert _rows(got, KEY) == _rows(history, KEY)


def test_daily_replay_resumes_and_is_stable(spark, tables):
    lines = read_table(spark, tables, "nav_feed_lines")
    args = [read_table(spark, tables, n) for n in ("scheme_master", "nav_feed_lines", "nav_history", "history_payloads")]
    out = work_dir(spark, "replay-resume")
    days = [r[0] for r in lines.select("feed_date").distinct().orderBy("feed_date").collect()]
    early = lines.where(F.col("feed_date") <= F.lit(days[len(days) // 2]))
    J.daily_replay(args[0], early, args[2], args[3], out)
    resumed = J.daily_replay(args[0], args[1], args[2], args[3], out)
    straight = J.daily_replay(*args, work_dir(spark, "replay-straight"))
    assert _rows(resumed, KEY) == _rows(straight, KEY)


def test_daily_update_equals_report_of_updated_history(spark, tables):
    run_date = ep.RUN_DATE
    args = [read_table(spark, tables, n) for n in ("scheme_master", "nav_feed_lines", "nav_history", "history_payloads")]
    res = J.daily_update(*args, run_date, work_dir(spark, "daily-update-test"))
    feed = feed_scan(snapshot(args[1], run_date))
    filled = U.master_fill_codes(master_scan(args[0]), U.isin_code_map(feed))
    clean = J.clean_history(args[2])
    updated, _, _ = H.history_update(clean, H.tracked_codes(filled), U.latest_quotes(feed),
                                     J.landed_records(args[3]), run_date)
    want = R.returns_report(filled, updated)
    cols = want.columns
    got_rows, want_rows = _rows(res.report, cols), _rows(want, cols)
    assert len(got_rows) == len(want_rows)
    for a, b in zip(got_rows, want_rows):
        for x, y in zip(a, b):
            assert (x is None and y is None) or x == y or math.isclose(x, y, rel_tol=1e-12)
    again = J.daily_update(*args, run_date, work_dir(spark, "daily-update-again"))
    assert _rows(again.report, cols) == got_rows


def test_history_sink_round_trip(spark, tables):
    clean = J.clean_history(read_table(spark, tables, "nav_history"))
    back = ep.history_sink(spark, tables)
    assert _rows(back, KEY) == _rows(clean, KEY)
    assert back.where(F.col("pos") == 1).count() == clean.select("scheme_code").distinct().count()


def test_the_csv_export_reads_the_written_history(spark, monkeypatch):
    read, out = [], work_dir(spark, "history-export")
    monkeypatch.setattr(sinks, "export_history_csv", lambda history, path: read.extend(history.inputFiles()))
    sinks.write_history(spark.createDataFrame([("1", dt.date(2026, 1, 1), 5.0)], "scheme_code string, nav_date date, nav double"), f"{out}/history", f"{out}/csv")
    assert read and all("/history/" in file for file in read)


def test_report_sink_replaces_only_its_partition(spark, tables):
    runs = read_table(spark, tables, "returns_report_runs")
    archive = ep.report_sink(spark, tables)
    run_date = ep.RUN_DATE
    before = runs.where(F.col("run_date") != F.lit(run_date)).count()
    assert archive.where(F.col("run_date") != F.lit(run_date)).count() == before
    report = ep.returns_report(spark, tables)
    assert archive.where(F.col("run_date") == F.lit(run_date)).count() == report.count()


def test_priced_schemes_within_five_percent(spark, tables):
    clean = J.clean_history(read_table(spark, tables, "nav_history"))
    exact = dict(clean.groupBy("nav_date").agg(F.countDistinct("scheme_code")).collect())
    approx = dict(A.priced_schemes_per_day(clean).collect())
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - n) <= 0.05 * n for d, n in exact.items())


def test_return_quartiles_rank_within_one_percent(spark, tables):
    report = ep.returns_report(spark, tables)
    registry = read_table(spark, tables, "fund_registry")
    got = {r["fund_type"]: r for r in A.return_quantiles_by_type(report, registry).collect()}
    values = {}
    per_isin = report.where(F.col("isin").isNotNull()).groupBy("isin").agg(F.max("abs_1y").alias("v"))
    typed = per_isin.where(F.col("v").isNotNull()).join(registry.select("isin", "fund_type"), "isin")
    for r in typed.collect():
        values.setdefault(r["fund_type"], []).append(r["v"])
    assert got.keys() == values.keys()
    for ft, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[ft]["n"] == n
        for q, col in ((25, "p25"), (50, "p50"), (75, "p75")):
            exact_rank = math.ceil(q / 100 * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got[ft][col]]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def test_fund_type_model_beats_majority_on_held_out_funds(spark, tables):
    registry = read_table(spark, tables, "fund_registry").select("isin", "scheme_name", "fund_type")
    train, test = registry.randomSplit([0.7, 0.3], seed=11)
    model, labels = A.train_fund_type_model(train)
    scored = A.predict_fund_type(model, labels, test.select("isin", "scheme_name", "fund_type"))
    n = scored.count()
    correct = scored.where(F.col("predicted_type") == F.col("fund_type")).count()
    majority = test.groupBy("fund_type").count().agg(F.max("count")).collect()[0][0]
    assert n > 0 and correct > majority


def test_fund_type_classifier_covers_unregistered_feed_schemes(spark, tables):
    got = ep.fund_type_classifier(spark, tables)
    registry_types = {r[0] for r in read_table(spark, tables, "fund_registry").select("fund_type").distinct().collect()}
    rows = got.collect()
    assert rows and all(r["predicted_type"] in registry_types for r in rows)
    assert len({r["scheme_code"] for r in rows}) == len(rows)


def test_daily_publish_counts_and_rerun(spark, tables):
    counts = ep.daily_publish(spark, tables).collect()[0]
    nav_stats = ep.nav_import_stats(spark, tables).collect()[0]
    ret_stats = ep.returns_import_stats(spark, tables).collect()[0]
    assert counts["nav_records_upserted"] == nav_stats["nav_records_upserted"]
    assert counts["missing_funds_skipped"] <= nav_stats["missing_funds_skipped"]
    assert counts["total_returns_rows"] == ret_stats["total_rows_processed"]
    assert counts["returns_inserted"] == ret_stats["returns_inserted"]
    assert counts["returns_updated"] == ret_stats["returns_updated"]


def test_report_csv_round_trip(spark, tables):
    from fundlake.sinks import write_report
    from fundlake.sources import read_report_csv
    from fundlake.sources.report import REPORT_COLUMNS

    report = ep.returns_report(spark, tables)
    out = work_dir(spark, "report-csv")
    assert write_report(report, f"{out}/latest", f"{out}/archive", ep.RUN_DATE)
    back = read_report_csv(spark, f"{out}/latest")
    assert back.columns == REPORT_COLUMNS
    got, want = _rows(back, REPORT_COLUMNS), _rows(report, REPORT_COLUMNS)
    assert len(got) == len(want)
    for a, b in zip(got, want):
        for x, y in zip(a, b):
            assert (x is None and y is None) or x == y or math.isclose(x, y, rel_tol=1e-15)


def test_publishing_a_report_twice_changes_nothing(spark, tables):
    names = ("returns_report_runs", "fund_registry", "nav_published", "fund_returns")
    runs, registry, navs, returns = [read_table(spark, tables, n) for n in names]
    first, second = work_dir(spark, "publish-first"), work_dir(spark, "publish-second")
    J.daily_publish(runs, registry, navs, returns, ep.RUN_TS, first)
    J.daily_publish(runs, registry, *[spark.read.parquet(f"{first}/{t}") for t in ("nav_table", "returns_table")], ep.RUN_TS, second)
    for table in ("nav_table", "returns_table"):
        a, b = spark.read.parquet(f"{first}/{table}"), spark.read.parquet(f"{second}/{table}")
        assert a.count() == b.count() and a.exceptAll(b).isEmpty()


def _close(got, want):
    """Equal rows in any order, numbers to 12 digits."""
    got, want = (sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(f"{v:.9g}" if isinstance(v, float) else str(v) for v in r)) for df in (got, want))
    assert len(got) == len(want) > 0
    for a, b in zip(got, want, strict=True):
        assert all(x == y or (isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=1e-12)) for x, y in zip(a, b, strict=True)), (a, b)


def test_bulk_load_equals_upserting_every_price(spark, tables):
    target, registry = read_table(spark, tables, "nav_published"), read_table(spark, tables, "fund_registry")
    prices = P.nav_validate(ep.history_attach_isin(spark, tables), registry)
    _close(ep.historical_load(spark, tables), P.nav_upsert(target, prices, ep.RUN_TS))
    _close(ep.historical_load(spark, tables, clear=True), P.nav_upsert(target.limit(0), prices, ep.RUN_TS))


def test_first_setup_loads_the_updated_histories(spark, tables):
    lines, master = snapshot(read_table(spark, tables, "nav_feed_lines"), ep.RUN_DATE), read_table(spark, tables, "scheme_master")
    feed = feed_scan(lines)
    filled = U.master_fill_codes(master_scan(master), U.isin_code_map(feed))
    history, _, _ = H.history_update(J.clean_history(read_table(spark, tables, "nav_history")), H.tracked_codes(filled), U.latest_quotes(feed),
                                     J.landed_records(read_table(spark, tables, "history_payloads")), ep.RUN_DATE)
    prices = P.nav_validate(P.history_attach_isin(filled, history), read_table(spark, tables, "fund_registry"))
    _close(ep.historical_setup(spark, tables), P.nav_upsert(read_table(spark, tables, "nav_published"), prices, ep.RUN_TS))


def test_daily_sync_publishes_the_updated_report(spark, tables):
    report = P.returns_source(ep.daily_update(spark, tables))
    incoming = P.registry_filter(P.returns_project(report), read_table(spark, tables, "fund_registry"))
    _close(ep.daily_sync(spark, tables), P.returns_upsert(read_table(spark, tables, "fund_returns"), incoming, ep.RUN_TS))


def test_master_list_comes_back_from_its_file(spark, tables):
    filled = U.master_fill_codes(ep.master_scan(spark, tables), ep.isin_code_map(spark, tables))
    assert sorted(map(str, ep.master_sink(spark, tables).collect())) == sorted(map(str, filled.collect()))
