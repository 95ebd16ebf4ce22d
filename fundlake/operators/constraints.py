"""Checks of the published tables' declared rules.

The tables live in files, where nothing enforces the rules, so each check lists
violations instead: per-row rules become an array of rule names that is
exploded and counted, key rules are a ``groupBy(key).count() > 1`` and
foreign-key rules an anti-join against the registry. Every count is an
aggregate with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Declared column length limits.
REGISTRY_LENGTHS = {"isin": 12, "scheme_name": 255, "fund_type": 50, "fund_subtype": 100, "amc_name": 100}
REGISTRY_REQUIRED = ["isin", "scheme_name", "fund_type", "amc_name"]

HOLDINGS_REQUIRED = ["isin", "instrument_isin", "instrument_name", "instrument_type", "scheme_name",
                     "percentage_to_nav"]
HOLDINGS_LENGTHS = {"isin": 12, "instrument_isin": 12, "instrument_type": 100, "instrument_name": 255,
                    "scheme_name": 255, "sector": 255, "amc_name": 255}
# Holding weight must lie within these percentages.
WEIGHT_RANGE = (0.0, 100.0)

# Returns columns with a lower bound, and the default bound (percent units).
BOUNDED_RETURNS = ["return_1m", "return_3m", "return_6m", "return_ytd", "return_1y", "return_3y", "return_5y"]
RETURNS_LOWER_BOUND = -100.0

ISIN_LENGTH = 12


def _registry_flag(registry: DataFrame) -> DataFrame:
    return registry.select("isin").where(F.col("isin").isNotNull()).distinct().withColumn("_reg", F.lit(True))


def _row_rules(df: DataFrame, keys: list[str], rules: list[Column]) -> DataFrame:
    """Count per (rule, key) the rows breaking each per-row rule."""
    names = F.filter(F.array(*rules), lambda r: r.isNotNull())
    exploded = df.select(*keys, F.explode(names).alias("rule"))
    return exploded.groupBy("rule", *keys).agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def _unique_rule(df: DataFrame, keys: list[str]) -> DataFrame:
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("n"))
            .where(F.col("n") > 1).select(F.lit("unique_key").alias("rule"), *keys, "n"))


def _null_and_length(required: list[str], lengths: dict[str, int]) -> list[Column]:
    rules = [F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in required]
    rules += [F.when(F.length(c) > n, F.lit(f"length_{c}")) for c, n in lengths.items()]
    return rules


def nav_constraint_check(published: DataFrame, registry: DataFrame) -> DataFrame:
    """Violations of the price table's rules, one row per rule and ``(isin, nav_date)``."""
    keys = ["isin", "nav_date"]
    df = published.join(_registry_flag(registry), "isin", "left")
    rules = [
        F.when(F.col("isin").isNull(), F.lit("isin_null")),
        F.when(F.col("nav_date").isNull(), F.lit("date_null")),
        F.when(F.col("nav").isNull(), F.lit("nav_null")),
        F.when(F.length("isin") > ISIN_LENGTH, F.lit("isin_length")),
        F.when((F.col("nav") < 0) | F.isnan("nav"), F.lit("nav_min")),
        F.when(F.col("isin").isNotNull() & F.col("_reg").isNull(), F.lit("registered")),
    ]
    return _row_rules(df, keys, rules).unionByName(_unique_rule(published, keys)).select("rule", *keys, "n")


def returns_constraint_check(returns: DataFrame, registry: DataFrame,
                             bound: float = RETURNS_LOWER_BOUND) -> DataFrame:
    """Violations of the returns table's rules, one row per rule and ISIN."""
    df = returns.join(_registry_flag(registry), "isin", "left")
    rules = [F.when((F.col(c) < F.lit(bound)) | F.isnan(c), F.lit(f"min_{c}")) for c in BOUNDED_RETURNS]
    rules += [
        F.when(F.length("isin") > ISIN_LENGTH, F.lit("isin_length")),
        F.when(F.col("isin").isNotNull() & F.col("_reg").isNull(), F.lit("registered")),
    ]
    return _row_rules(df, ["isin"], rules).unionByName(_unique_rule(returns, ["isin"])).select("rule", "isin", "n")


def registry_constraint_check(registry: DataFrame) -> DataFrame:
    """Violations of the registry's rules, one row per rule and ISIN."""
    rules = _null_and_length(REGISTRY_REQUIRED, REGISTRY_LENGTHS)
    return (_row_rules(registry, ["isin"], rules)
            .unionByName(_unique_rule(registry, ["isin"])).select("rule", "isin", "n"))


def _holding_rules() -> list[Column]:
    """The per-row rules of a holding; needs the registry flag."""
    w = F.col("percentage_to_nav")
    lo, hi = WEIGHT_RANGE
    return _null_and_length(HOLDINGS_REQUIRED, HOLDINGS_LENGTHS) + [
        F.when((w < lo) | (w > hi) | F.isnan(w), F.lit("weight_range")),
        F.when(F.col("isin").isNotNull() & F.col("_reg").isNull(), F.lit("registered")),
    ]


def holdings_constraint_check(holdings: DataFrame, registry: DataFrame) -> DataFrame:
    """Violations of the holdings rules, one row per rule and ``(isin, instrument_isin)``."""
    keys = ["isin", "instrument_isin"]
    df = holdings.join(_registry_flag(registry), "isin", "left")
    return _row_rules(df, keys, _holding_rules()).unionByName(_unique_rule(holdings, keys)).select("rule", *keys, "n")


def valid_holdings(holdings: DataFrame, registry: DataFrame) -> DataFrame:
    """The holdings that break no per-row rule; a repeated holding still stands on all its rows."""
    df = holdings.join(_registry_flag(registry), "isin", "left")
    return df.where(F.coalesce(*_holding_rules()).isNull()).select(*holdings.columns)
