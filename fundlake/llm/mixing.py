"""Mixing sources to target token weights by entropy balancing.

Each source has a target number of words. Among all ways to weigh its documents so that they
add up to the target, the one closest to equal weights has rates ``exp(l * size)``, cut off
at the most copies allowed; ``l`` solves the convex dual of the constraint. Newton steps find
it for all sources at once, each step one aggregate over the counts of documents per source
and size, which hold all that the dual depends on. Rates are then rounded to whole copies.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.common import WORD, number_rows, saved

MOST_COPIES = 3
WEIGHTS = (1, 2, 3)


def source_targets(sources: DataFrame) -> DataFrame:
    """Add ``target`` to ``sources`` (``source``, ``source_size``).

    Sources in code-point order, null last, weigh 1, 2, 3 and so on again, and share the sum of
    all sizes. A target stops at ``MOST_COPIES`` times its source's size; what lies above goes
    to the other sources by weight, until none is above.
    """
    numbered = number_rows(sources, [F.col("source").asc_nulls_last()], "_number")
    weight = F.element_at(F.lit(list(WEIGHTS)), (F.col("_number") % len(WEIGHTS) + 1).cast("int")).cast("double")
    limit = (MOST_COPIES * F.col("source_size")).cast("double")
    weighed = saved(numbered.select("source", "source_size", weight.alias("_weight"), limit.alias("_limit")), "source-weights")
    share, full = 0.0, -1
    while True:
        stopped = F.col("_weight") * share >= F.col("_limit")
        sums = weighed.agg(
            F.sum("source_size").alias("all"), F.count_if(stopped).alias("full"),
            F.sum(F.when(stopped, F.col("_limit")).otherwise(0.0)).alias("used"),
            F.sum(F.when(stopped, 0.0).otherwise(F.col("_weight"))).alias("weight")).first()
        if sums["full"] == full or not sums["weight"]:
            break
        full, share = sums["full"], (sums["all"] - sums["used"]) / sums["weight"]
    return weighed.select("source", "source_size", F.least(F.col("_weight") * share, "_limit").alias("target"))


def _tilts(strata: DataFrame, sources: DataFrame, tolerance: float = 1e-4, most_steps: int = 60) -> DataFrame:
    """The dual solution of each source: ``sources`` with ``_tilt``, found by guarded Newton steps."""
    shape = strata.filter("size > 0").groupBy("_key").agg(
        (F.sum(F.col("size") * F.col("_n")) / F.sum("_n")).alias("_mean"), F.min("size").alias("_least"))
    # At the upper end even the shortest text has all its copies; at the lower end next to nothing is left.
    top = F.log(F.lit(float(MOST_COPIES))) * F.col("_mean") / F.col("_least")
    state = saved(sources.join(shape, "_key").select(
        "_key", "target", "_mean", F.lit(0.0).alias("_tilt"), (-100 * top).alias("_lo"), top.alias("_hi")), "tilts")
    for _ in range(most_steps):
        x = F.col("size") / F.col("_mean")
        rate, words = F.exp(F.col("_tilt") * x), F.col("size") * F.col("_n")
        sums = strata.filter("size > 0").join(state, "_key").groupBy("_key").agg(
            F.sum(words * F.least(rate, F.lit(float(MOST_COPIES)))).alias("_words"),
            F.sum(F.when(rate < MOST_COPIES, words * rate * x).otherwise(0.0)).alias("_slope"))
        over = F.col("_words") - F.col("target")
        state = state.join(sums, "_key").withColumns({
            "_off": F.abs(over) / F.col("target"),
            "_lo": F.when(over < 0, F.col("_tilt")).otherwise(F.col("_lo")),
            "_hi": F.when(over > 0, F.col("_tilt")).otherwise(F.col("_hi"))})
        newton = F.col("_tilt") - over / F.col("_slope")
        inside = (F.col("_slope") > 0) & (newton > F.col("_lo")) & (newton < F.col("_hi"))
        step = F.when(F.col("_off") <= tolerance, F.col("_tilt")).when(inside, newton).otherwise((F.col("_lo") + F.col("_hi")) / 2)
        state = saved(state.select("_key", "target", "_mean", step.alias("_tilt"), "_lo", "_hi", "_off"), "tilts")
        if state.filter(F.col("_off") > tolerance).isEmpty():
            break
        state = state.drop("_off")
    # Sums of doubles differ in the last digits from run to run; the rounded solution does not.
    return state.select("_key", "_mean", F.round("_tilt", 9).alias("_tilt"))


def _round_copies(strata: pd.DataFrame) -> pd.DataFrame:
    """Whole copies for each size of one source, from the longest texts to the shortest.

    What rounding leaves over at one size is passed to the next, so the sum misses the target by
    less than a short text.
    """
    strata = strata.sort_values("size", ascending=False)
    left, copies = 0.0, []
    for size, n, rate in zip(strata["size"], strata["_n"], strata["_rate"], strict=True):
        left += size * n * rate
        copies.append(int(min(max(round(left / size), 0), MOST_COPIES * n)) if size else n)
        left -= size * copies[-1]
    return strata.assign(_copies=np.array(copies, np.int64))[["_key", "size", "_n", "_copies"]]


def mix_sources(docs: DataFrame) -> DataFrame:
    """How often the mix takes each document so that sources come near their target words.

    Returns one row per input row: ``doc_id``, ``size`` (words of the text; a null text has
    none), ``source_size``, ``target`` (both of its source), ``taken`` (words the mix takes,
    repeats counted), ``copies`` (0 to 3) and ``_row``. Documents without words are taken once. A null
    source is a source of its own; repeated rows count as often as they occur. An empty table
    gives an empty result. Reruns agree: which documents of equal size get a further copy
    depends on their identifiers only.

    One source's table of sizes is rounded in one task. It has at most ``sqrt(2 * words)``
    rows, as that many different sizes add up to all words of the source.
    """
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    rows = saved(docs.select(
        "doc_id", "source", key.alias("_key"), F.monotonically_increasing_id().alias("_row"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")), "sizes")
    strata = saved(rows.groupBy("_key", "source", "size").agg(F.count(F.lit(1)).alias("_n")), "size-counts")
    totals = strata.groupBy("source").agg(F.sum(F.col("size") * F.col("_n")).alias("source_size"))
    sources = saved(source_targets(totals).withColumn("_key", key), "source-targets")

    rate = F.least(F.exp(F.col("_tilt") * F.col("size") / F.col("_mean")), F.lit(float(MOST_COPIES)))
    rated = strata.join(_tilts(strata, sources.drop("source")), "_key", "left").select(
        "_key", "size", "_n", F.coalesce(rate, F.lit(1.0)).alias("_rate"))
    rounded = rated.groupBy("_key").applyInPandas(_round_copies, "_key string, size bigint, _n bigint, _copies bigint")

    # Documents of one source and size stand in a row; the first of them get the copies left over.
    lined = number_rows(rows, [F.col("_key"), F.col("size"), F.xxhash64("doc_id"), F.col("doc_id"), F.col("_row")], "_place")
    starts = lined.groupBy("_key", "size").agg(F.min("_place").alias("_start"))
    plan = saved(rounded.join(starts, ["_key", "size"]).join(sources.drop("source"), "_key"), "copies")
    further = (F.col("_place") - F.col("_start") < F.col("_copies") % F.col("_n")).cast("bigint")
    copies = F.floor(F.col("_copies") / F.col("_n")) + further
    return lined.join(plan, ["_key", "size"]).select(
        "doc_id", "size", "source_size", "target", (copies * F.col("size")).alias("taken"), copies.alias("copies"), "_row")
