"""Physical-plan checks: the plans stay JVM-side and shuffle only where needed."""

from __future__ import annotations

import re

import pytest

from fundlake.plans import entrypoints as ep

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PAIR_JOINS = ("BroadcastNestedLoopJoin", "CartesianProduct")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


ALL_BATCH = [
    "feed_scan", "history_scan", "payload_scan", "master_scan", "report_scan", "registry_keys", "keyword_filter",
    "preferred_isin", "isin_code_map", "latest_quotes", "feed_rejects", "quote_corrections", "master_fill_codes",
    "master_code_conflicts", "registry_unmatched", "master_stats", "history_dedup", "series_bounds", "history_sort",
    "history_clean", "payload_rejects", "history_union", "backfill_merge", "snapshot_append", "update_route",
    "backfill_windows", "missing_payload_windows", "period_targets", "trailing_returns", "ytd_return",
    "trailing_cagr", "inception_return", "returns_report", "rolling_returns_1y", "month_end_nav",
    "report_latest_nav", "nav_validate", "nav_import_stats", "nav_upsert", "returns_project", "registry_filter",
    "upsert_classify", "returns_upsert", "returns_replace", "returns_import_stats", "history_attach_isin",
    "publish_reconcile", "nav_constraint_check", "returns_constraint_check", "registry_constraint_check",
    "holdings_constraint_check", "priced_schemes_per_day",
]


@pytest.mark.parametrize("name", ALL_BATCH)
def test_no_python_and_no_pair_joins(spark, tables, name):
    plan = plan_text(getattr(ep, name)(spark, tables))
    assert not any(n in plan for n in PYTHON_NODES), name
    assert not any(n in plan for n in PAIR_JOINS), name


def test_report_shuffles_history_twice_at_most(spark, tables):
    plan = plan_text(ep.returns_report(spark, tables))
    history_exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    on_history = [e for e in history_exchanges if "scheme_code" in e]
    assert len(on_history) <= 2, on_history
    assert "SortAggregate" not in plan
    assert "Window" in plan and "HashAggregate" in plan


def test_dedup_is_a_hash_aggregate(spark, tables):
    plan = plan_text(ep.history_dedup(spark, tables))
    assert "SortAggregate" not in plan and plan.count("HashAggregate") >= 2


def test_dedup_moves_rows_before_it_combines_them(spark, tables):
    plan = plan_text(ep.history_dedup(spark, tables))
    assert plan.rindex("HashAggregate") < plan.index("Exchange hashpartitioning"), plan


def test_snapshot_filter_reaches_the_scan(spark, tables):
    plan = plan_text(ep.latest_quotes(spark, tables))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(feed_date", plan), plan


def test_report_scan_prunes_columns(spark, tables):
    plan = plan_text(ep.returns_report(spark, tables))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    history_schema = [s for s in schemas if "row_seq" in s]
    assert history_schema and all(s == "struct<scheme_code:string,nav_date:date,nav:double,row_seq:bigint>"
                                  for s in history_schema)
