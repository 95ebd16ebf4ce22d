"""Validating and upserting prices and returns into the published tables.

Parquet tables have no MERGE, so every upsert returns the whole new table as a
DataFrame, built from joins on the key; the sinks write it to a new location.
The incoming side of a daily publish is small next to the target, so each
upsert is written as a left join of the target to the incoming rows (which
adaptive execution can turn into a broadcast join at run time) plus an
anti-join of the incoming rows against the matched keys for the inserts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions import is_blank_isin, nan_to_null, strip_ws, wall_clock

# Minimum length of a plausible ISIN in price imports.
MIN_ISIN_LENGTH = 8

NAV_COLUMNS = ["isin", "nav_date", "nav", "created_at", "updated_at"]

# Published returns columns and the report metrics they come from.
RETURNS_MAPPING = [
    ("return_1m", "abs_1m"),
    ("return_3m", "abs_3m"),
    ("return_6m", "abs_6m"),
    ("return_ytd", "abs_ytd"),
    ("return_1y", "abs_1y"),
    ("return_3y", "abs_3y"),
    ("return_5y", "abs_5y"),
    ("return_3y_carg", "cagr_3y"),
    ("return_5y_carg", "cagr_5y"),
    ("return_10y_carg", "cagr_10y"),
    ("return_since_inception", "abs_inception"),
    ("return_since_inception_carg", "cagr_inception"),
]
RETURN_METRICS = [name for name, _ in RETURNS_MAPPING]
RETURNS_COLUMNS = ["isin"] + RETURN_METRICS + ["last_updated", "created_at"]

STATUS_ACCEPTED = "accepted"


def _registered(registry: DataFrame, flag: str = "_reg") -> DataFrame:
    """Distinct registry ISINs with a true flag column, safe for left joins."""
    return registry.select("isin").where(F.col("isin").isNotNull()).distinct().withColumn(flag, F.lit(True))


def report_latest_nav(report: DataFrame) -> DataFrame:
    """``(isin, nav_date, nav)`` of report rows where all three are present (NaN counts as missing)."""
    nav = nan_to_null("nav")
    return (report.select("isin", "nav_date", nav.alias("nav"))
            .where(F.col("isin").isNotNull() & F.col("nav_date").isNotNull() & F.col("nav").isNotNull()))


def nav_validate(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Label each price row ``accepted`` or with the first rule it fails.

    Order: ``bad_isin`` (blank, ``nan`` or shorter than 8 after trimming),
    ``unregistered``, ``bad_date``, ``bad_nav`` (null or NaN).
    """
    trimmed = rows.select(strip_ws("isin").alias("isin"), "nav_date", "nav")
    j = trimmed.join(_registered(registry), "isin", "left")
    isin = F.col("isin")
    status = (F.when(is_blank_isin(isin) | (F.length(isin) < MIN_ISIN_LENGTH), "bad_isin")
              .when(F.col("_reg").isNull(), "unregistered")
              .when(F.col("nav_date").isNull(), "bad_date")
              .when(F.col("nav").isNull() | F.isnan("nav"), "bad_nav")
              .otherwise(STATUS_ACCEPTED))
    return j.select("isin", "nav_date", "nav", status.alias("status"))


def nav_import_stats(validated: DataFrame) -> DataFrame:
    """Rows processed, distinct accepted keys upserted, rows of unregistered funds."""
    acc = F.col("status") == STATUS_ACCEPTED
    return validated.agg(
        F.count(F.lit(1)).alias("total_rows_processed"),
        F.count_distinct(F.when(acc, F.col("isin")), F.col("nav_date")).alias("nav_records_upserted"),
        F.count_if(F.col("status") == "unregistered").alias("missing_funds_skipped"),
    ).select(*[F.col(c).cast("bigint") for c in
               ["total_rows_processed", "nav_records_upserted", "missing_funds_skipped"]])


def accepted_prices(validated: DataFrame) -> DataFrame:
    """One accepted price per ``(isin, nav_date)``; the greatest NAV wins a disagreement."""
    return (validated.where(F.col("status") == STATUS_ACCEPTED)
            .groupBy("isin", "nav_date").agg(F.max("nav").alias("_new")))


def nav_upsert(target: DataFrame, validated: DataFrame, run_ts) -> DataFrame:
    """The price table after upserting accepted rows by ``(isin, nav_date)``.

    Matched target rows (all of them, repeats included) take the new NAV and
    keep their audit times; new keys are inserted with both times ``run_ts``;
    other rows stay as they are.
    """
    inc = accepted_prices(validated)
    ts = wall_clock(run_ts)
    t = target.select(*NAV_COLUMNS)
    updated = t.join(inc, ["isin", "nav_date"], "left").select(
        "isin", "nav_date", F.coalesce("_new", "nav").alias("nav"), "created_at", "updated_at")
    matched = t.select("isin", "nav_date").join(inc.select("isin", "nav_date"), ["isin", "nav_date"], "left_semi")
    inserts = inc.join(matched, ["isin", "nav_date"], "left_anti").select(
        "isin", "nav_date", F.col("_new").alias("nav"), ts.alias("created_at"), ts.alias("updated_at"))
    return updated.unionByName(inserts)


def nav_load(target: DataFrame, validated: DataFrame, run_ts) -> DataFrame:
    """``nav_upsert`` for incoming rows about as many as the table's: one full outer join on the key.

    Incoming keys are unique, so repeated target rows stay repeated.
    """
    inc = accepted_prices(validated).withColumn("_ts", wall_clock(run_ts))
    return target.select(*NAV_COLUMNS).withColumn("_old", F.lit(True)).join(inc, ["isin", "nav_date"], "full_outer").select(
        "isin", "nav_date", F.coalesce("_new", "nav").alias("nav"),
        *[F.when(F.col("_old"), F.col(c)).otherwise(F.col("_ts")).alias(c) for c in ("created_at", "updated_at")])


def nav_full_refresh(target: DataFrame, validated: DataFrame, run_ts) -> DataFrame:
    """Replace the table with the accepted rows, unless the input has no rows at all.

    The guard counts input rows, so input that is entirely rejected empties
    the table.
    """
    if validated.isEmpty():
        return target.select(*NAV_COLUMNS)
    return nav_upsert(target.where(F.lit(False)), validated, run_ts)


def returns_project(report: DataFrame) -> DataFrame:
    """The twelve published metrics of each report row with a usable ISIN."""
    isin = strip_ws("isin")
    rows = report.select(isin.alias("isin"), *[nan_to_null(src).alias(dst) for dst, src in RETURNS_MAPPING])
    return rows.where(~is_blank_isin(F.col("isin")))


def registry_filter(projected: DataFrame, registry: DataFrame) -> DataFrame:
    """Rows whose ISIN is registered; the registry's own repeats never multiply rows."""
    return projected.join(registry.select("isin"), "isin", "left_semi")


def upsert_classify(filtered: DataFrame, target: DataFrame) -> DataFrame:
    """``update`` when the ISIN already has published returns, else ``insert``."""
    existing = target.select("isin").where(F.col("isin").isNotNull()).distinct().withColumn("_t", F.lit(True))
    j = filtered.select("isin").join(existing, "isin", "left")
    return j.select("isin", F.when(F.col("_t"), "update").otherwise("insert").alias("action"))


def _one_per_isin(filtered: DataFrame) -> DataFrame:
    """One incoming metrics row per ISIN (a deterministic pick among differing rows)."""
    packed = F.struct(*[F.col(m) for m in RETURN_METRICS])
    return (filtered.groupBy("isin").agg(F.max(packed).alias("_m"))
            .select("isin", *[F.col(f"_m.{m}").alias(m) for m in RETURN_METRICS]))


def returns_source(report: DataFrame) -> DataFrame:
    """One report row per trimmed ISIN, that of the smallest scheme code."""
    code = F.struct(F.col("scheme_code").isNull(), F.col("scheme_code"))
    return report.groupBy(strip_ws("isin").alias("_isin")).agg(
        F.min_by(F.struct(*report.columns), code).alias("_row")).select("_row.*")


def returns_upsert(target: DataFrame, filtered: DataFrame, run_ts) -> DataFrame:
    """The returns table after upserting registered rows by ISIN.

    Matched rows take all twelve metrics, nulls included, and
    ``last_updated = run_ts``; ``created_at`` is kept. New ISINs are inserted
    with both times ``run_ts``.
    """
    inc = _one_per_isin(filtered)
    ts = wall_clock(run_ts)
    t = target.select(*RETURNS_COLUMNS)
    incoming = inc.select("isin", F.lit(True).alias("_in"), *[F.col(m).alias(f"_n_{m}") for m in RETURN_METRICS])
    j = t.join(incoming, "isin", "left")
    hit = F.col("_in").isNotNull()
    updated = j.select(
        "isin",
        *[F.when(hit, F.col(f"_n_{m}")).otherwise(F.col(m)).alias(m) for m in RETURN_METRICS],
        F.when(hit, ts).otherwise(F.col("last_updated")).alias("last_updated"),
        "created_at")
    matched = t.select("isin").join(inc.select("isin"), "isin", "left_semi")
    inserts = inc.join(matched, "isin", "left_anti").select(
        "isin", *RETURN_METRICS, ts.alias("last_updated"), ts.alias("created_at"))
    return updated.unionByName(inserts)


def returns_replace(target: DataFrame, filtered: DataFrame, run_ts) -> DataFrame:
    """Delete the incoming ISINs' rows, then upsert: every incoming ISIN is a fresh insert."""
    kept = target.join(filtered.select("isin"), "isin", "left_anti")
    return returns_upsert(kept, filtered, run_ts)


def returns_import_stats(report: DataFrame, registry: DataFrame, target: DataFrame) -> DataFrame:
    """Rows processed, funds not found, inserts and updates of a returns import."""
    isin = strip_ws("isin")
    rows = report.select(F.col("isin").alias("_raw"), isin.alias("isin"))
    existing = target.select("isin").where(F.col("isin").isNotNull()).distinct().withColumn("_t", F.lit(True))
    j = rows.join(_registered(registry), "isin", "left").join(existing, "isin", "left")
    usable = ~is_blank_isin(F.col("isin"))
    reg = F.col("_reg").isNotNull()
    return j.agg(
        F.count_if(F.col("_raw").isNotNull()).alias("total_rows_processed"),
        F.count_if(usable & ~reg).alias("funds_not_found"),
        F.count_if(usable & reg & F.col("_t").isNull()).alias("returns_inserted"),
        F.count_if(usable & reg & F.col("_t").isNotNull()).alias("returns_updated"),
    ).select(*[F.col(c).cast("bigint") for c in
               ["total_rows_processed", "funds_not_found", "returns_inserted", "returns_updated"]])


def history_attach_isin(master: DataFrame, clean: DataFrame) -> DataFrame:
    """Every history row of a tracked code once per master row carrying that code."""
    m = master.where(F.col("isin").isNotNull() & F.col("scheme_code").isNotNull()).select("isin", "scheme_code")
    return m.join(clean.select("scheme_code", "nav_date", "nav"), "scheme_code").select(
        "isin", "scheme_code", "nav_date", "nav")


# Relative tolerance below which a published price equals the expected one.
RECONCILE_TOLERANCE = 1e-9


def publish_reconcile(published: DataFrame, attached: DataFrame, registry: DataFrame,
                      from_date, to_date) -> DataFrame:
    """Prices missing from, extra in, or different in the published table.

    ``attached`` is ``history_attach_isin`` output; only registered ISINs and
    dates in ``[from_date, to_date]`` are compared.
    """
    lo, hi = F.lit(from_date).cast("date"), F.lit(to_date).cast("date")
    in_range = F.col("nav_date").between(lo, hi)
    expected = (attached.where(in_range).select("isin", "nav_date", "nav")
                .join(registry.select("isin"), "isin", "left_semi")
                .groupBy("isin", "nav_date").agg(
                    F.max("nav").alias("expected_nav"), F.min("nav").alias("_exp_min")))
    pub = (published.where(in_range).groupBy("isin", "nav_date").agg(
        F.count(F.lit(1)).alias("published_navs"), F.max("nav").alias("max_published_nav"),
        F.min("nav").alias("_pub_min")))
    j = expected.join(pub, ["isin", "nav_date"], "full_outer")
    e = F.col("expected_nav")
    tol = F.lit(RECONCILE_TOLERANCE) * F.abs(e)
    differs = ((F.abs(F.col("max_published_nav") - e) > tol) | (F.abs(F.col("_pub_min") - e) > tol)
               | (F.col("_exp_min") != e))
    status = (F.when(F.col("published_navs").isNull(), "missing")
              .when(e.isNull(), "extra")
              .when(differs, "different"))
    return j.select(
        "isin", "nav_date", status.alias("status"), "expected_nav",
        F.coalesce("published_navs", F.lit(0)).cast("bigint").alias("published_navs"),
        "max_published_nav",
    ).where(F.col("status").isNotNull())


def publish_stats(prices: DataFrame, validated: DataFrame, report: DataFrame, registry: DataFrame,
                  returns_target: DataFrame) -> DataFrame:
    """One row of counts for a daily publish, from a single aggregate over tagged inputs.

    Prices: ``total_nav_rows`` (price rows extracted from the report) and the
    ``nav_import_stats`` counts of their validation. Returns: the
    ``returns_import_stats`` counts.
    """
    none_s, none_d, none_b = F.lit(None).cast("string"), F.lit(None).cast("date"), F.lit(None).cast("boolean")
    p = prices.select(F.lit("price").alias("_src"), none_s.alias("status"), none_s.alias("isin"),
                      none_d.alias("nav_date"), none_b.alias("_raw"), none_b.alias("_usable"),
                      none_b.alias("_reg"), none_b.alias("_t"))
    v = validated.select(F.lit("valid").alias("_src"), "status", "isin", "nav_date", none_b.alias("_raw"),
                         none_b.alias("_usable"), none_b.alias("_reg"), none_b.alias("_t"))
    existing = returns_target.select("isin").where(F.col("isin").isNotNull()).distinct().withColumn("_t", F.lit(True))
    r = (report.select(F.col("isin").isNotNull().alias("_raw"), strip_ws("isin").alias("isin"))
         .join(_registered(registry), "isin", "left").join(existing, "isin", "left")
         .select(F.lit("returns").alias("_src"), none_s.alias("status"), "isin", none_d.alias("nav_date"), "_raw",
                 (~is_blank_isin(F.col("isin"))).alias("_usable"), F.col("_reg").isNotNull().alias("_reg"),
                 F.col("_t").isNotNull().alias("_t")))
    s = F.col("_src")
    acc = (s == "valid") & (F.col("status") == STATUS_ACCEPTED)
    ret = (s == "returns") & F.col("_usable")
    out = p.unionByName(v).unionByName(r).agg(
        F.count_if(s == "price").alias("total_nav_rows"),
        F.count_distinct(F.when(acc, F.col("isin")), F.col("nav_date")).alias("nav_records_upserted"),
        F.count_if((s == "valid") & (F.col("status") == "unregistered")).alias("missing_funds_skipped"),
        F.count_if((s == "returns") & F.col("_raw")).alias("total_returns_rows"),
        F.count_if(ret & ~F.col("_reg")).alias("funds_not_found"),
        F.count_if(ret & F.col("_reg") & ~F.col("_t")).alias("returns_inserted"),
        F.count_if(ret & F.col("_reg") & F.col("_t")).alias("returns_updated"),
    )
    return out.select(*[F.col(c).cast("bigint").alias(c) for c in out.columns])
