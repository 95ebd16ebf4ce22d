"""Histories and prices that are kept on disk and updated in place of being rewritten."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from fundlake.operators import history as H
from fundlake.operators.publish import nav_upsert, nav_validate, report_latest_nav
from fundlake.operators.returns import returns_report
from fundlake.operators.universe import latest_quotes
from fundlake.plans import entrypoints as ep
from fundlake.plans import jobs as J
from fundlake.session import work_dir
from fundlake.sinks.history_table import HistoryTable
from fundlake.sources import feed_scan, master_scan, read_feed_text, read_table, snapshot

KEY = ["scheme_code", "nav_date", "nav"]
D = dt.date


def _rows(df, cols=KEY):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _files(path):
    return {os.path.join(folder, f): os.stat(os.path.join(folder, f)).st_mtime_ns for folder, _, files in os.walk(path) for f in files if f.endswith(".parquet")}


@pytest.fixture
def table(spark):
    rows = [("1", D(2026, 1, day), float(day)) for day in range(1, 11)] + [("2", D(2026, 1, 5), 7.0)]
    return HistoryTable(spark, f"{work_dir(spark, 'history-table')}/t").write(spark.createDataFrame(rows, "scheme_code string, nav_date date, nav double"), 4)


def test_changes_write_only_what_changed(spark, table):
    before, base = _rows(table.read()), _files(f"{table.path}/base")
    rows = [("1", D(2026, 1, 1), 1.5), ("1", D(2026, 1, 2), 2.0), ("2", D(2026, 1, 1), 6.0), ("3", D(2025, 1, 1), 9.0)]
    changed = table.merge(spark.createDataFrame(rows, "scheme_code string, nav_date date, nav double"))
    assert _rows(changed, [*KEY, "is_new"]) == [("1", D(2026, 1, 1), 1.5, False), ("2", D(2026, 1, 1), 6.0, True), ("3", D(2025, 1, 1), 9.0, True)]
    assert _files(f"{table.path}/base") == base
    quotes = spark.createDataFrame([("1", D(2026, 1, 12), 12.0), ("2", D(2026, 2, 12), 1.0), ("9", D(2026, 1, 1), 1.0)], "scheme_code string, quote_date date, nav double")
    assert _rows(table.append(quotes)) == [("1", D(2026, 1, 12), 12.0)]
    want = sorted({(c, d): (c, d, n) for c, d, n in [*before, *rows, ("1", D(2026, 1, 12), 12.0)]}.values())
    assert _rows(table.read()) == want
    summary = ["scheme_code", "first_date", "first_nav", "last_date", "last_nav", "row_count"]
    assert _rows(table.bounds(), summary) == _rows(H.series_bounds(table.read()), summary)
    assert _rows(table.compact().read()) == want and _rows(table.compact().read()) == want


def test_an_unfinished_change_does_not_count(spark, table):
    before = _rows(table.read())
    half = spark.createDataFrame([("1", D(2026, 1, 1), 99.0, False)], "scheme_code string, nav_date date, nav double, is_new boolean")
    half.write.parquet(f"{table.path}/changes/version={table.version + 1}")
    assert _rows(table.read()) == before
    table.merge(spark.createDataFrame([("1", D(2026, 1, 2), 5.0)], "scheme_code string, nav_date date, nav double"))
    assert [r for r in _rows(table.read()) if r not in before] == [("1", D(2026, 1, 2), 5.0)]


def test_the_report_reads_the_history_without_an_exchange(spark, tables, table):
    master = master_scan(read_table(spark, tables, "scheme_master"))
    table.merge(spark.createDataFrame([("1", D(2026, 1, 1), 5.0)], "scheme_code string, nav_date date, nav double"))

    def exchanges(history):
        plan = returns_report(master, history)._jdf.queryExecution().executedPlan().toString()
        return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]

    assert "REPARTITION_BY_NUM" in exchanges(table.read())[0] and all("REPARTITION_BY_NUM" in e for e in exchanges(table.read()))  # the changes
    assert not exchanges(table.compact().read())


def test_many_changes_leave_the_stored_rows_in_their_buckets(spark, table):
    rows = spark.createDataFrame([("1", D(2026, 1, 1), 5.0), ("3", D(2026, 1, 1), 5.0)], "scheme_code string, nav_date date, nav double")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    try:
        spark.conf.set(limit, "-1")
        assert _rows(table.merge(rows)) == _rows(rows)
        for df in (table.read(), table._changed(rows)):
            plan = df._jdf.queryExecution().executedPlan().toString()
            moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
            assert moved and not [line for line in moved if "nav_date" in line.split("), ")[0]], plan
    finally:
        spark.conf.set(limit, before)


def test_a_kept_history_equals_merging_everything(spark, tables):
    clean = J.clean_history(read_table(spark, tables, "nav_history"))
    quotes = latest_quotes(feed_scan(snapshot(read_table(spark, tables, "nav_feed_lines"), ep.RUN_DATE)))
    want = H.backfill_merge(H.snapshot_append(clean, quotes), J.landed_records(read_table(spark, tables, "history_payloads")))
    assert _rows(ep.history_compaction(spark, tables)) == _rows(want)


def test_the_daily_run_over_a_table_gives_the_same_report(spark, tables):
    got, want = (sorted(map(tuple, query(spark, tables).collect()), key=str) for query in (ep.table_returns_report, ep.daily_update))
    assert len(got) == len(want) > 0
    assert all(x == y or math.isclose(x, y, rel_tol=1e-12) for a, b in zip(got, want, strict=True) for x, y in zip(a, b, strict=True))


def test_publishing_a_day_leaves_other_months_alone(spark, tables):
    target, registry = read_table(spark, tables, "nav_published"), read_table(spark, tables, "fund_registry")
    runs = read_table(spark, tables, "returns_report_runs")
    validated = nav_validate(report_latest_nav(runs), registry)
    path = f"{work_dir(spark, 'price-months')}/prices"
    columns = target.columns
    first = J.publish_prices(validated, target, ep.RUN_TS, path)
    want = nav_upsert(target, validated, ep.RUN_TS)
    assert sorted(map(str, first.select(*columns).collect())) == sorted(map(str, want.select(*columns).collect()))
    before = _files(path)
    price = validated.where("status = 'accepted'").limit(1).withColumns({"nav_date": F.lit(D(2026, 12, 17)), "nav": F.lit(123.25)}).checkpoint()
    second = J.publish_prices(price, target, ep.RUN_TS, path)
    assert sorted(map(str, second.select(*columns).collect())) == sorted(map(str, nav_upsert(want, price, ep.RUN_TS).select(*columns).collect()))
    after = _files(path)
    assert {f for f in before if "month=2026-12" not in f} == {f for f in after if "month=2026-12" not in f}
    assert all(after[f] == before[f] for f in before if f in after) and set(after) != set(before)


def test_large_text_feeds_are_split_over_tasks(spark):
    folder = work_dir(spark, "feed-text")
    lines = [f"{k};line é" if k % 7 else "" for k in range(5000)]
    for name, text in {"2026-01-02": "\n".join(lines) + "\n", "2026-01-03": "a\r\n\r\nb", "2026-01-04": "\n"}.items():
        with open(f"{folder.removeprefix('file:')}/{name}.txt", "w", newline="", encoding="utf-8") as out:
            out.write(text)
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    try:
        spark.conf.set(size, "4k")
        read = read_feed_text(spark, folder)
        found = [tuple(r) for r in read.orderBy("feed_date", "line_no").collect()]
    finally:
        spark.conf.set(size, before)
    assert found == [*[(D(2026, 1, 2), k, line) for k, line in enumerate(lines, 1)],
                     (D(2026, 1, 3), 1, "a"), (D(2026, 1, 3), 2, ""), (D(2026, 1, 3), 3, "b"), (D(2026, 1, 4), 1, "")]
