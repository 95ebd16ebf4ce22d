"""Risk and instalment returns of tracked schemes, from their positive stored prices.

All windows are per scheme, and a clean scheme holds at most one row per calendar day.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from fundlake.functions import DAYS_PER_YEAR
from fundlake.operators.returns import asof_backward

# Monthly returns that the volatility is taken over.
VOLATILITY_MONTHS = 36
INSTALMENT_YEARS = (1, 3, 5, 10)


def positive_prices(clean: DataFrame, codes: DataFrame) -> DataFrame:
    """The positive prices of the schemes in ``codes``."""
    priced = clean.where((F.col("nav") > 0) & ~F.isnan("nav")).select("scheme_code", "nav_date", "nav")
    return priced.join(codes.select("scheme_code"), "scheme_code", "left_semi")


def monthly_returns(prices: DataFrame) -> DataFrame:
    """Each scheme's month-end returns with ``age``, 1 for the latest.

    A month end takes the latest price on or before it; those after a scheme's last date are left out.
    """
    months = prices.groupBy("scheme_code", F.trunc("nav_date", "month").alias("month")).agg(
        F.max("nav_date").alias("last"), F.max_by("nav", "nav_date").alias("nav"))
    by_month = Window.partitionBy("scheme_code").orderBy("month")
    following = F.lead("month").over(by_month)
    # A price also stands for the months without prices after it.
    until = F.coalesce(F.add_months("following", -1), "month")
    filled = (months.withColumn("following", following)
              .where(F.col("following").isNotNull() | (F.col("last") == F.last_day("month")))
              .select("scheme_code", "nav", F.explode(F.sequence("month", until, F.expr("INTERVAL 1 MONTH"))).alias("month")))
    return filled.select(
        "scheme_code", (F.col("nav") / F.lag("nav").over(by_month) - 1).alias("change"),
        F.row_number().over(Window.partitionBy("scheme_code").orderBy(F.col("month").desc())).alias("age"))


def risk_report(clean: DataFrame, codes: DataFrame) -> DataFrame:
    """Yearly volatility of monthly returns and the worst fall from an earlier high, per tracked scheme.

    The peak is the latest date with that high before the trough, the trough the earliest date of
    the worst fall; a scheme that never fell has neither.
    """
    prices = positive_prices(clean, codes)
    spread = monthly_returns(prices).where(F.col("age") <= VOLATILITY_MONTHS).groupBy("scheme_code").agg(
        F.count("change").cast("int").alias("months"), (F.stddev_samp("change") * F.sqrt(F.lit(12.0))).alias("volatility"))
    so_far = Window.partitionBy("scheme_code").orderBy("nav_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    falls = prices.withColumn("high", F.max(F.struct("nav", "nav_date")).over(so_far))
    fall = F.struct((F.col("nav") / F.col("high.nav") - 1).alias("depth"), F.col("nav_date").alias("trough"),
                    F.col("high.nav_date").alias("peak"))
    worst = falls.groupBy("scheme_code").agg(F.min(fall).alias("w"))
    fell = F.col("w.depth") < 0
    return worst.join(spread, "scheme_code", "left").select(
        "scheme_code", F.coalesce("months", F.lit(0)).alias("months"), "volatility", F.col("w.depth").alias("max_drawdown"),
        F.when(fell, F.col("w.peak")).alias("peak_date"), F.when(fell, F.col("w.trough")).alias("trough_date"))


def yearly_rate(years: np.ndarray, final_value: float) -> float:
    """The rate at which payments of 1, made ``years`` ago, have grown to ``final_value`` together."""
    # The sum is convex in the log rate, and by Jensen's inequality not below the value at this
    # start, so Newton steps fall towards the root without passing it.
    x = np.log(final_value / len(years)) / years.mean()
    for _ in range(100):
        grown = np.exp(x * years)
        step = (grown.sum() - final_value) / (grown @ years)
        x -= step
        if abs(step) < 1e-15:
            break
    return float(np.expm1(x))


@F.pandas_udf(DoubleType())
def _yearly_rates(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for days, values in batches:
        yield pd.Series([yearly_rate(np.asarray(d) / DAYS_PER_YEAR, v) for d, v in zip(days, values, strict=True)], dtype=float)


def sip_returns(clean: DataFrame, codes: DataFrame) -> DataFrame:
    """Annualised return of equal monthly instalments over each tracked scheme's last years.

    An instalment buys at the latest price on or before its day. A period counts only when the
    scheme has a price for its earliest instalment.
    """
    prices = positive_prices(clean, codes)
    last = prices.groupBy("scheme_code").agg(F.max("nav_date").alias("last"), F.max_by("nav", "nav_date").alias("last_nav"))
    targets = last.select("*", F.explode(F.sequence(F.lit(1), F.lit(12 * max(INSTALMENT_YEARS)))).alias("k")).withColumn(
        "target", F.add_months("last", -F.col("k")))
    bought = asof_backward(targets, prices, "scheme_code", "target", ["k", "last", "last_nav"]).where("anchor_nav IS NOT NULL")
    periods = F.filter(F.lit(list(INSTALMENT_YEARS)), lambda y: F.col("k") <= 12 * y)
    plans = bought.withColumn("years", F.explode(periods)).groupBy("scheme_code", "years").agg(
        F.count(F.lit(1)).cast("int").alias("instalments"), F.sum(F.col("last_nav") / F.col("anchor_nav")).alias("final_value"),
        F.collect_list(F.datediff("last", "anchor_date").cast("double")).alias("days"))
    return plans.where(F.col("instalments") == 12 * F.col("years")).select(
        "scheme_code", F.concat(F.col("years").cast("string"), F.lit("Y")).alias("period"), "instalments", "final_value",
        _yearly_rates("days", "final_value").alias("sip_return"))
