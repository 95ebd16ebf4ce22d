"""Quality rules: robust multivariate outliers among text statistics.

Each document has a vector of rates (word length, symbols, capitals, repeated words and lines).
For every language and source the minimum covariance determinant method finds the mean and
covariance of the most central three quarters of the documents: distances under the present
estimate choose the documents for the next one, which shrinks the determinant until it settles.
Documents far from the centre by Mahalanobis distance are rejected. All steps are aggregates
that Spark combines before the shuffle, so a source may hold any share of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlake.llm.common import saved
from fundlake.llm.words import SPACE, text_bytes, windows, word_hashes

SYMBOLS = b"#*$%&|<>"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "_capitals", "_lines"]

# The least spread that each rate is taken to have, so that a rate which hardly varies among
# ordinary documents does not turn a small difference into a large distance.
LEAST_SPREAD = [0.10, 0.10, 0.03, 0.10, 0.10]
SIZE = len(LEAST_SPREAD)

CENTRAL_SHARE = 0.75
CHI2_MEDIAN = 4.351  # of the chi-squared distribution with five degrees of freedom
FARTHEST = 35.0      # squared distance; five normal rates exceed it once in 600,000 documents

# Groups with fewer documents share one estimate with the other small sources of their language.
LEAST_DOCS = 100
# The group of what is left over from languages with few documents. Other names start with "=" or a space, or are empty.
REST = "rest"

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_IS_CAPITAL = np.isin(np.arange(256), range(65, 91))


def text_counts(text: np.ndarray) -> tuple[int, ...]:
    """The ``COUNTS`` of one text, given as UTF-8 bytes."""
    words = word_hashes(text)
    letters = ~SPACE[text] & (text & 0xC0 != 0x80)
    repeated = np.zeros(len(words) + 1, np.int64)
    runs = windows(words, 3)
    if len(runs):
        _, which, times = np.unique(runs, return_inverse=True, return_counts=True)
        again = np.flatnonzero(times[which] > 1)
        np.add.at(repeated, again, 1)
        np.add.at(repeated, again + 3, -1)
    seen, lines, copies = set(), 0, 0
    for line in text.tobytes().split(b"\n"):
        if line.strip():
            lines += 1
            copies += line in seen
            seen.add(line)
    return (len(words), int(letters.sum()), int(_IS_SYMBOL[text].sum()), copies,
            int((np.cumsum(repeated) > 0).sum()), int(_IS_CAPITAL[text].sum()), lines)


@F.pandas_udf(T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]))
def _count(texts: pd.Series) -> pd.DataFrame:
    counted = [text_counts(t) for t in text_bytes(pa.array(texts, pa.large_string()))]
    return pd.DataFrame(np.array(counted, np.int64).reshape(-1, len(COUNTS)), columns=COUNTS)


# Spark repeats a deterministic function for each filter over its result; this one counts each text once.
_counts = _count.asNondeterministic()


def _rates() -> Column:
    words = F.greatest("n_words", F.lit(1))
    return F.array(
        F.log((F.col("word_chars") + 1) / words), F.sqrt(F.col("n_symbols") / words),
        F.col("_capitals") / F.greatest("word_chars", F.lit(1)), F.col("n_repeat_words") / words,
        F.col("n_dup_lines") / F.greatest("_lines", F.lit(1)))


def _distance() -> Column:
    """Squared Mahalanobis distance of ``_x`` under the estimate ``_mean``, ``_inverse``."""
    off = [F.col("_x")[i] - F.col("_mean")[i] for i in range(SIZE)]
    return sum(off[i] * off[j] * F.col("_inverse")[i * SIZE + j] for i in range(SIZE) for j in range(SIZE))


def _estimates(sums: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Mean, inverse covariance and log determinant from each group's sums."""
    floor = np.diag(np.square(LEAST_SPREAD))
    for batch in sums:
        rows = []
        for group, n, first, second in batch.itertuples(index=False):
            mean = np.asarray(first) / n
            covariance = np.asarray(second).reshape(SIZE, SIZE) / n - np.outer(mean, mean) + floor
            rows.append((group, mean, np.linalg.inv(covariance).ravel(), np.linalg.slogdet(covariance)[1]))
        yield pd.DataFrame(rows, columns=["_group", "_mean", "_inverse", "_det"])


_ESTIMATE = "_group string, _mean array<double>, _inverse array<double>, _det double"


def _groups(counted: DataFrame) -> DataFrame:
    """The ``_group`` of each language and source; small sources of a language are pooled."""
    cells = saved(counted.groupBy("_lang", "_source").agg(F.count(F.lit(1)).alias("_n")), "sources")
    few = F.col("_n") < LEAST_DOCS
    pools = cells.filter(few).groupBy("_lang").agg(F.sum("_n").alias("_pool"))
    group = F.when(~few, F.concat("_lang", F.lit(" "), "_source")).when(F.col("_pool") >= LEAST_DOCS, F.col("_lang")).otherwise(REST)
    return saved(cells.join(pools, "_lang", "left").select("_lang", "_source", group.alias("_group"), "_n"), "groups")


def _judging(vectors: DataFrame, groups: DataFrame) -> DataFrame:
    """The vectors that each ``_group`` is estimated from: its own, or all where the ``REST`` has too few."""
    rows = vectors.join(groups, ["_lang", "_source"]).select("_group", "_x")
    rest = groups.filter(F.col("_group") == REST).agg(F.sum("_n")).first()[0] or 0
    if 0 < rest < LEAST_DOCS:
        rows = rows.filter(F.col("_group") != REST).union(vectors.select(F.lit(REST), "_x"))
    return saved(rows, "rates")


def central_estimates(rows: DataFrame, most_steps: int = 8) -> DataFrame:
    """The MCD estimate of each ``_group`` from its vectors ``_x``, with ``_scale``, its distance unit.

    A group of under ``LEAST_DOCS`` vectors has its median and the least spreads instead.
    """
    spread = rows.groupBy("_group").agg(F.count(F.lit(1)).alias("_n"), *[
        F.percentile_approx(F.col("_x")[i], [0.25, 0.5, 0.75], 1000).alias(f"_q{i}") for i in range(SIZE)])
    few = F.col("_n") < LEAST_DOCS
    variances = [F.when(few, 0.0).otherwise(F.pow((F.col(f"_q{i}")[2] - F.col(f"_q{i}")[0]) / 1.349, 2)) + LEAST_SPREAD[i] ** 2
                 for i in range(SIZE)]
    first = saved(spread.select(
        "_group", F.array(*[F.col(f"_q{i}")[1] for i in range(SIZE)]).alias("_mean"),
        F.array(*[1 / variances[i] if i == j else F.lit(0.0) for i in range(SIZE) for j in range(SIZE)]).alias("_inverse"),
        F.lit(float("inf")).alias("_det"), few.alias("_few")), "estimates")
    estimates = first.filter("NOT _few").drop("_few")
    for _ in range(most_steps):
        measured = rows.join(estimates, "_group").select("_group", "_x", _distance().alias("_d"))
        bounds = saved(measured.groupBy("_group").agg(F.percentile_approx("_d", CENTRAL_SHARE, 1000).alias("_bound")), "bounds")
        central = rows.join(estimates.join(bounds, "_group"), "_group").filter(_distance() <= F.col("_bound"))
        sums = central.groupBy("_group").agg(
            F.count(F.lit(1)).alias("_n"), F.array(*[F.sum(F.col("_x")[i]) for i in range(SIZE)]).alias("_first"),
            F.array(*[F.sum(F.col("_x")[i] * F.col("_x")[j]) for i in range(SIZE) for j in range(SIZE)]).alias("_second"))
        before = estimates.select("_group", F.col("_det").alias("_before"))
        estimates = saved(sums.mapInPandas(_estimates, _ESTIMATE).join(before, "_group"), "estimates")
        settled = estimates.filter(F.col("_before") - F.col("_det") > 0.01).isEmpty()
        estimates = estimates.drop("_before")
        if settled:
            break
    middle = rows.join(estimates, "_group").groupBy("_group").agg(
        F.percentile_approx(_distance(), 0.5, 1000).alias("_middle"))
    scale = F.greatest(F.col("_middle") / CHI2_MEDIAN, F.lit(1.0)).alias("_scale")
    columns = ["_group", "_mean", "_inverse"]
    return saved(estimates.join(middle, "_group").select(*columns, scale).union(
        first.filter("_few").select(*columns, F.lit(1.0))), "estimates")


def quality_verdicts(docs: DataFrame, farthest: float = FARTHEST) -> DataFrame:
    """Judge every document by two plain rules and by its distance from its group's centre.

    Returns one row per input row, with all columns of ``docs`` in the struct ``doc``: the
    counts ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``;
    ``base_failed`` (under 50 words, or more than half of the words in repeated runs of three);
    ``distance`` (squared, null where the base rules already failed); ``kept``. A text that is
    null or has no words fails the base rules. A null language or source is a group of its own.
    Where even the pooled small groups have under 100 documents, they are judged by the estimate over
    all documents, or by the median and the least spreads if those are under 100 as well.
    """
    label = [F.coalesce(F.concat(F.lit("="), F.col(f"doc.{c}")), F.lit("")).alias(f"_{c}") for c in ("lang", "source")]
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = docs.select(F.struct(*docs.columns).alias("doc")).select("doc", *label, _counts(F.coalesce("doc.text", F.lit(""))).alias("_c"))
    counted = counted.select("doc", "_lang", "_source", "_c.*").withColumns({"_x": _rates(), "base_failed": base_failed})

    vectors = saved(counted.filter("NOT base_failed").select("_lang", "_source", "_x"), "rates")
    groups = _groups(vectors)
    estimates = central_estimates(_judging(vectors, groups))
    # One row per language and source.
    judges = saved(groups.join(estimates, "_group"), "judges")
    distance = F.when(~F.col("base_failed"), _distance() / F.col("_scale"))
    return counted.join(judges, ["_lang", "_source"], "left").select(
        "doc", *COUNTS[:5], "base_failed", distance.alias("distance"),
        (~F.col("base_failed") & F.coalesce(distance <= farthest, F.lit(True))).alias("kept"))
