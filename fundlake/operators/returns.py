"""Trailing returns from clean price histories.

For a scheme with latest date ``L`` and NAV ``N``, the anchor of a look-back
period is the latest observation on or before the period's target date,
however old. Absolute return is ``N / P - 1`` and the annualised form is
``(N / P) ^ (365.25 / days) - 1`` over the actual days between anchor and ``L``.

All fixed periods are answered by one ``groupBy(scheme_code)``: every period
adds a conditional ``max`` / ``max_by`` over the rows on or before its target,
so no row is multiplied and no inequality join is planned. Arbitrary targets
(rolling and month-end lookups) sort targets behind observations inside each
scheme and carry the last observation forward (:func:`asof_backward`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions import annualised, growth, months_back, previous_year_end
from fundlake.sources.report import REPORT_COLUMNS

# Look-back periods: label, kind and size. Months count calendar months with
# the day clamped to a shorter month's end (so years map 29 Feb to 28 Feb).
TRAILING_PERIODS = [
    ("1D", "days", 1),
    ("1M", "months", 1),
    ("3M", "months", 3),
    ("6M", "months", 6),
    ("1Y", "months", 12),
    ("2Y", "months", 24),
    ("3Y", "months", 36),
    ("5Y", "months", 60),
    ("10Y", "months", 120),
]
# Periods that also get an annualised return.
CAGR_PERIODS = ["1Y", "2Y", "3Y", "5Y", "10Y"]
# Span from which the since-inception return is annualised.
INCEPTION_ANNUALISE_DAYS = 366

ALL_TARGETS = ["1D", "1M", "3M", "6M", "YTD", "1Y", "2Y", "3Y", "5Y", "10Y", "Inception"]


def _slug(period: str) -> str:
    return period.lower()


def target_date(period: str, last_date: Column, first_date: Column | None = None) -> Column:
    """The look-back target of ``period`` measured from ``last_date``."""
    if period == "YTD":
        return previous_year_end(last_date)
    if period == "Inception":
        return first_date
    kind, n = {p: (k, n) for p, k, n in TRAILING_PERIODS}[period]
    return F.date_sub(last_date, n) if kind == "days" else months_back(last_date, n)


def with_last_date(clean: DataFrame) -> DataFrame:
    """Attach each scheme's latest date. The per-scheme window shares the
    exchange of the aggregate that follows."""
    w = Window.partitionBy("scheme_code")
    return clean.select("scheme_code", "nav_date", "nav", F.max("nav_date").over(w).alias("_L"))


def anchors(clean: DataFrame) -> DataFrame:
    """One wide row per scheme: latest and first observation and every anchor.

    Columns: ``last_date``, ``last_nav``, ``first_date``, ``first_nav``,
    ``row_count`` and for each target ``t_<p>``, ``d_<p>`` (anchor date) and
    ``v_<p>`` (anchor NAV).
    """
    df = with_last_date(clean)
    L = F.col("_L")
    aggs = [
        F.max("nav_date").alias("last_date"),
        F.max_by("nav", "nav_date").alias("last_nav"),
        F.min("nav_date").alias("first_date"),
        F.min_by("nav", "nav_date").alias("first_nav"),
        F.count(F.lit(1)).alias("row_count"),
    ]
    for p in ALL_TARGETS:
        if p == "Inception":
            continue
        t = target_date(p, L)
        on_or_before = F.when(F.col("nav_date") <= t, F.col("nav_date"))
        aggs += [
            F.max(t).alias(f"t_{_slug(p)}"),
            F.max(on_or_before).alias(f"d_{_slug(p)}"),
            F.max_by("nav", on_or_before).alias(f"v_{_slug(p)}"),
        ]
    wide = df.groupBy("scheme_code").agg(*aggs)
    return wide.select(
        "*",
        F.col("first_date").alias("t_inception"),
        F.col("first_date").alias("d_inception"),
        F.col("first_nav").alias("v_inception"),
    )


def _abs(p: str) -> Column:
    s = _slug(p)
    return F.when(F.col(f"d_{s}").isNotNull(), growth(F.col("last_nav"), F.col(f"v_{s}")))


def _cagr(p: str) -> Column:
    s = _slug(p)
    days = F.datediff("last_date", f"d_{s}")
    return F.when(F.col(f"d_{s}").isNotNull(), annualised(F.col("last_nav"), F.col(f"v_{s}"), days))


def _inception_cagr() -> Column:
    days = F.datediff("last_date", "first_date")
    return F.when(days < INCEPTION_ANNUALISE_DAYS, _abs("Inception")).otherwise(
        annualised(F.col("last_nav"), F.col("first_nav"), days))


def period_targets(clean: DataFrame) -> DataFrame:
    """Eleven look-back dates per scheme from its own latest date."""
    b = clean.groupBy("scheme_code").agg(F.max("nav_date").alias("L"), F.min("nav_date").alias("F"))
    rows = F.array(*[F.struct(F.lit(p).alias("period"), target_date(p, F.col("L"), F.col("F")).alias("target_date"))
                     for p in ALL_TARGETS])
    return b.select("scheme_code", F.inline(rows))


def trailing_returns(clean: DataFrame) -> DataFrame:
    """Absolute returns for 1D..10Y with target, anchor date and anchor NAV (long form)."""
    a = anchors(clean)
    periods = [p for p, _, _ in TRAILING_PERIODS]
    rows = F.array(*[F.struct(
        F.lit(p).alias("period"),
        F.col(f"t_{_slug(p)}").alias("target_date"),
        F.col(f"d_{_slug(p)}").alias("anchor_date"),
        F.col(f"v_{_slug(p)}").alias("anchor_nav"),
        _abs(p).alias("abs_return")) for p in periods])
    return a.select("scheme_code", F.inline(rows))


def ytd_return(clean: DataFrame) -> DataFrame:
    """Return since the last price on or before 31 December of the previous year."""
    a = anchors(clean)
    return a.select("scheme_code", "last_date", F.col("t_ytd").alias("target_date"),
                    F.col("d_ytd").alias("anchor_date"), F.col("v_ytd").alias("anchor_nav"),
                    _abs("YTD").alias("ytd_return"))


def trailing_cagr(clean: DataFrame) -> DataFrame:
    """Annualised returns for 1Y..10Y over the actual days since the anchor (long form)."""
    a = anchors(clean)
    rows = F.array(*[F.struct(
        F.lit(p).alias("period"),
        F.col(f"d_{_slug(p)}").alias("anchor_date"),
        F.col(f"v_{_slug(p)}").alias("anchor_nav"),
        _cagr(p).alias("cagr")) for p in CAGR_PERIODS])
    return a.select("scheme_code", F.inline(rows))


def inception_return(clean: DataFrame) -> DataFrame:
    """Return since the first stored price; annualised only from 366 days."""
    a = anchors(clean)
    return a.select("scheme_code", "first_date",
                    F.datediff("last_date", "first_date").cast("int").alias("days"),
                    _abs("Inception").alias("abs_inception"),
                    _inception_cagr().alias("cagr_inception"))


def scheme_returns(clean: DataFrame) -> DataFrame:
    """Wide metrics per scheme: latest date and NAV plus 11 absolute and 6 annualised returns."""
    a = anchors(clean)
    cols = [F.col("scheme_code"), F.col("last_date").alias("nav_date"), F.col("last_nav").alias("nav")]
    cols += [_abs(p).alias(f"abs_{_slug(p)}") for p in ALL_TARGETS]
    cols += [_cagr(p).alias(f"cagr_{_slug(p)}") for p in CAGR_PERIODS]
    cols += [_inception_cagr().alias("cagr_inception")]
    return a.select(*cols)


def returns_report(master: DataFrame, clean: DataFrame) -> DataFrame:
    """One 22-column row per master row whose code has a history.

    Metrics are computed once per tracked scheme and joined to the master list, so
    rows sharing a code repeat its metrics. ``master`` is ``master_scan`` rows.
    """
    tracked = master.where(F.col("scheme_code").isNotNull()).select("isin", "scheme_name", "scheme_code")
    metrics = scheme_returns(clean.join(tracked.select("scheme_code"), "scheme_code", "left_semi"))
    return tracked.join(metrics, "scheme_code", "inner").select(*REPORT_COLUMNS)


def asof_backward(targets: DataFrame, observations: DataFrame, key: str, target_col: str,
                  carry: list[str]) -> DataFrame:
    """Backward, inclusive as-of lookup within each ``key``.

    ``targets`` rows get ``anchor_date`` and ``anchor_nav``: the observation
    (``nav_date``, ``nav``) with the greatest date on or before ``target_col``.
    Observations sort before targets on the same date. The window is per key,
    and a clean scheme has at most one observation per calendar day.
    """
    obs = observations.select(
        F.col(key), F.col("nav_date").alias("_t"), F.lit(0).alias("_kind"),
        F.struct(F.col("nav_date").alias("d"), F.col("nav").alias("v")).alias("_obs"),
        *[F.lit(None).alias(c) for c in carry])
    tgt = targets.select(
        F.col(key), F.col(target_col).alias("_t"), F.lit(1).alias("_kind"),
        F.lit(None).cast("struct<d:date,v:double>").alias("_obs"),
        *[F.col(c) for c in carry])
    w = (Window.partitionBy(key).orderBy("_t", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    u = obs.unionByName(tgt, allowMissingColumns=False).select(
        "*", F.last("_obs", ignorenulls=True).over(w).alias("_a"))
    return u.where(F.col("_kind") == 1).select(
        F.col(key), *[F.col(c) for c in carry],
        F.col("_a.d").alias("anchor_date"), F.col("_a.v").alias("anchor_nav"))


def rolling_returns_1y(clean: DataFrame) -> DataFrame:
    """One-year trailing return as of every stored date (rows with an anchor only).

    Each stored row emits itself as an observation and its one-year target in
    one pass (``explode``), so the history is read and shuffled once; inside
    each scheme the target picks up the last observation on or before it.
    """
    obs = F.struct(F.col("nav_date").alias("d"), F.col("nav").alias("v"))
    both = F.array(
        F.struct(F.col("nav_date").alias("t"), F.lit(0).alias("kind"), obs.alias("obs"),
                 F.lit(None).cast("date").alias("as_of"), F.lit(None).cast("double").alias("cur")),
        F.struct(months_back("nav_date", 12).alias("t"), F.lit(1).alias("kind"),
                 F.lit(None).cast("struct<d:date,v:double>").alias("obs"),
                 F.col("nav_date").alias("as_of"), F.col("nav").alias("cur")),
    )
    rows = clean.select("scheme_code", F.inline(both))
    w = (Window.partitionBy("scheme_code").orderBy("t", "kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    anchored = rows.select("scheme_code", "kind", "as_of", "cur", F.last("obs", ignorenulls=True).over(w).alias("a"))
    return anchored.where((F.col("kind") == 1) & F.col("a").isNotNull()).select(
        "scheme_code", F.col("as_of").alias("nav_date"), F.col("a.d").alias("anchor_date"),
        growth(F.col("cur"), F.col("a.v")).alias("abs_1y"))


def month_end_nav(clean: DataFrame) -> DataFrame:
    """Each scheme's price at every month end from its first month to its last."""
    b = clean.groupBy("scheme_code").agg(F.min("nav_date").alias("F"), F.max("nav_date").alias("L"))
    months = b.select("scheme_code", F.explode(F.sequence(
        F.trunc("F", "month"), F.trunc("L", "month"), F.expr("INTERVAL 1 MONTH"))).alias("m"))
    targets = months.select("scheme_code", F.last_day("m").alias("month_end"))
    a = asof_backward(targets, clean, "scheme_code", "month_end", ["month_end"])
    return a.select("scheme_code", "month_end", F.col("anchor_date").alias("asof_date"),
                    F.col("anchor_nav").alias("nav"))
