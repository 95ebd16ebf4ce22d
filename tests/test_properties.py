"""Laws of the operators, checked on generated inputs."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fundlake.operators import history as H
from fundlake.operators import universe as U
from fundlake.session import cluster_conf

NAMES = st.text(alphabet="abcdefgLIQUIDGiltQuant -ÉéXYZ", min_size=0, max_size=24)
WORDS = st.lists(st.sampled_from(["liquid", "quant", "gilt", "LIQ", "É", "x"]), max_size=3)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _feed(spark, names):
    rows = [(dt.date(2026, 1, 1), i, str(100 + i), "XX%010d" % i, None, n, "1.0", "01-Jan-2026")
            for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "feed_date date, line_no bigint, scheme_code string, isin_payout string, "
                                       "isin_reinvest string, scheme_name string, nav_text string, date_text string")


@SETTINGS
@given(names=st.lists(NAMES, max_size=12), words=WORDS, extra=st.sampled_from(["liquid", "quant", "gilt"]))
def test_keyword_filter_laws(spark, names, words, extra):
    feed = _feed(spark, names)
    base = {r["line_no"] for r in U.keyword_filter(feed, words).collect()}
    upper = {r["line_no"] for r in U.keyword_filter(feed, [w.upper() for w in words]).collect()}
    wider = {r["line_no"] for r in U.keyword_filter(feed, words + [extra]).collect()}
    assert base == upper
    assert base <= wider
    expect = {i for i, n in enumerate(names)
              if any(w.lower() in n.lower() for w in words)
              and not any(x in n.lower() for x in ["direct", "idcw", "etf", "bonus option"])}
    assert base == expect


STORED = st.lists(st.tuples(st.sampled_from(["1", "2", "2.0", "3"]), st.integers(0, 20), st.floats(-5, 500)),
                  min_size=1, max_size=40)


@SETTINGS
@given(rows=STORED, parts=st.integers(1, 6))
def test_dedup_keeps_last_arrival_whatever_the_partitioning(spark, rows, parts):
    data = [(c, dt.date(2026, 1, 1) + dt.timedelta(days=d), float(v), i) for i, (c, d, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "scheme_code string, nav_date date, nav double, row_seq bigint")
    from fundlake.sources import history_scan

    got = sorted(tuple(r) for r in H.history_dedup(history_scan(df.repartition(parts))).collect())
    last = {}
    for c, d, v, i in data:
        key = (c.replace(".0", ""), d)
        if key not in last or i > last[key][1]:
            last[key] = (v, i)
    assert got == sorted((k[0], k[1], v, i) for k, (v, i) in last.items())


@SETTINGS
@given(rows=STORED)
def test_merge_twice_changes_nothing(spark, rows):
    data = [(c, dt.date(2026, 1, 1) + dt.timedelta(days=d), float(v)) for c, d, v in rows]
    clean = spark.createDataFrame(data, "scheme_code string, nav_date date, nav double").dropDuplicates(
        ["scheme_code", "nav_date"])
    landed = clean.select("scheme_code", "nav_date", (F.col("nav") * 2).alias("nav"),
                          F.lit(dt.datetime(2026, 2, 1)).cast("timestamp_ntz").alias("fetched_at"),
                          F.lit(1).cast("bigint").alias("payload_id"), F.lit(0).alias("record_pos"))
    once = H.backfill_merge(clean, landed)
    twice = H.backfill_merge(once, landed)
    assert sorted(tuple(r) for r in once.collect()) == sorted(tuple(r) for r in twice.collect())


def test_cluster_conf_scales_partitions():
    small = cluster_conf(10 * 1024 ** 2, 8)
    big = cluster_conf(100 * 1024 ** 4, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (256 * 1024 ** 2)
