"""Reports per fund, fund house and category, built on the returns report and the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.operators.constraints import valid_holdings

RANKED_PERIODS = {"1Y": "abs_1y", "3Y": "abs_3y", "5Y": "abs_5y"}
TOP_HOLDINGS = 10

_REPORTED = ["scheme_code", "nav_date", "nav", "abs_1y", "abs_3y", "abs_5y", "cagr_3y", "cagr_5y"]
_REGISTERED = ["scheme_name", "fund_type", "fund_subtype", "amc_name"]


def registered_funds(report: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per registered ISIN of the report, with the registry's facts.

    An ISIN reported under several scheme codes takes the metrics of the smallest code.
    """
    first = report.groupBy("isin").agg(F.min_by(F.struct(*_REPORTED), "scheme_code").alias("_row"))
    return first.join(registry.select("isin", *_REGISTERED), "isin").select("isin", *_REGISTERED, "_row.*")


def returns_by_fund_house(report: DataFrame, registry: DataFrame) -> DataFrame:
    """Number, median and interquartile range of one- and three-year returns per fund house.

    Quartiles are exact and interpolated linearly; they are null for a house without returns.
    """
    quartiles = [F.percentile(c, F.lit([0.25, 0.5, 0.75])).alias(f"_{c}") for c in ("abs_1y", "abs_3y")]
    houses = registered_funds(report, registry).groupBy("amc_name").agg(
        F.count(F.lit(1)).alias("funds"), F.count("abs_1y").alias("n_1y"), F.count("abs_3y").alias("n_3y"), *quartiles)
    cols = []
    for years in ("1y", "3y"):
        q = F.col(f"_abs_{years}")
        cols += [F.col(f"n_{years}"), q[1].alias(f"median_{years}"), (q[2] - q[0]).alias(f"spread_{years}")]
    return houses.select("amc_name", "funds", *cols)


def peer_ranking(report: DataFrame, registry: DataFrame) -> DataFrame:
    """Every fund's rank by return among the funds of its type and subtype, for each period.

    Funds without a subtype are peers of each other within their type. Equal returns share a
    rank, and the ranks after them are skipped.
    """
    periods = F.array(*[F.struct(F.lit(p).alias("period"), F.col(c).alias("abs_return")) for p, c in RANKED_PERIODS.items()])
    rows = registered_funds(report, registry).select("isin", "fund_type", "fund_subtype", F.inline(periods))
    peers = Window.partitionBy("period", "fund_type", "fund_subtype")
    return rows.where(F.col("abs_return").isNotNull()).select(
        "isin", "period", "fund_type", "fund_subtype", "abs_return",
        F.rank().over(peers.orderBy(F.col("abs_return").desc())).cast("bigint").alias("rank"),
        F.count(F.lit(1)).over(peers).alias("peers"))


def counted_holdings(holdings: DataFrame, registry: DataFrame) -> DataFrame:
    """One valid row per fund and instrument: ``isin``, ``instrument_isin``, ``sector``, ``percentage_to_nav``.

    Of repeated holdings the latest counts, then the heaviest, then the first sector by name.
    """
    age = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00' - last_updated")
    first = F.min(F.struct(
        age.isNull().alias("undated"), age.alias("age"), (-F.col("percentage_to_nav")).alias("weight"),
        F.col("sector").isNull().alias("unnamed"), F.col("sector").alias("sector")))
    return (valid_holdings(holdings, registry).groupBy("isin", "instrument_isin").agg(first.alias("_h"))
            .select("isin", "instrument_isin", "_h.sector", (-F.col("_h.weight")).alias("percentage_to_nav")))


def holdings_sector_weights(holdings: DataFrame, registry: DataFrame) -> DataFrame:
    """Total portfolio weight (percent) and number of holdings per fund and sector."""
    return counted_holdings(holdings, registry).groupBy("isin", "sector").agg(
        F.sum("percentage_to_nav").alias("weight"), F.count(F.lit(1)).alias("holdings"))


def top_holdings(holdings: DataFrame, registry: DataFrame, count: int = TOP_HOLDINGS) -> DataFrame:
    """Each fund's largest holdings as an array, largest first, ties by instrument."""
    by_weight = Window.partitionBy("isin").orderBy(F.col("percentage_to_nav").desc(), "instrument_isin")
    largest = counted_holdings(holdings, registry).withColumn("_place", F.row_number().over(by_weight)).where(F.col("_place") <= count)
    in_order = F.sort_array(F.collect_list(F.struct("_place", "instrument_isin")))
    return largest.groupBy("isin").agg(in_order["instrument_isin"].alias("top_holdings"))


def fund_factsheet(report: DataFrame, registry: DataFrame, holdings: DataFrame, risk: DataFrame) -> DataFrame:
    """One row per registered fund of the report: facts, returns, risk, one-year rank and largest holdings.

    ``risk`` is ``risk_report`` output. Figures a fund does not have are null; without holdings
    the list is empty.
    """
    ranks = peer_ranking(report, registry).where(F.col("period") == "1Y").select(
        "isin", F.col("rank").alias("rank_1y"), F.col("peers").alias("peers_1y"))
    return (registered_funds(report, registry)
            .join(risk.select("scheme_code", "volatility", "max_drawdown"), "scheme_code", "left")
            .join(ranks, "isin", "left").join(top_holdings(holdings, registry), "isin", "left")
            .select("isin", *_REGISTERED, "scheme_code", "nav_date", "nav", "abs_1y", "cagr_3y", "cagr_5y", "volatility",
                    "max_drawdown", "rank_1y", "peers_1y",
                    F.coalesce("top_holdings", F.array().cast("array<string>")).alias("top_holdings")))
