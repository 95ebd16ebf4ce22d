"""Exact deduplication by merging digest runs up a tree.

Every input partition is reduced to a run: one row per distinct text, sorted by digest.
Runs are merged ``2 ** FAN_IN_BITS`` at a time, round after round, until one set of texts
is left; each merge keeps the best identifier seen so far. A round is an aggregate on
(merged run, text), so even the last one is spread over all tasks, and a text repeated in
a third of all rows enters it only once per run. The winners then go back down to the
runs and from there to the rows, so no join meets more than one run's share of a text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.common import lower_ascii, saved

FAN_IN_BITS = 3

# Texts are equal when all three agree: the length and a second hash verify the digest.
TEXT = ["text_sha256", "_length", "_hash"]


def exact_duplicates(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """Groups of documents whose texts are identical once A-Z is lower-cased.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the identifier that stays,
    the ``largest`` or ``smallest`` of the group), ``group_size``, ``kept`` and
    ``text_sha256``. A null text counts as empty. A null identifier ranks below all
    others. Of rows that repeat both identifier and text exactly one is kept. An empty
    table gives an empty result; other columns are not read.
    """
    text = lower_ascii(F.col("text"))
    rows = saved(docs.select("doc_id", text.alias("_text")).select(
        "doc_id",
        F.sha2("_text", 256).alias("text_sha256"),
        F.octet_length("_text").alias("_length"),
        F.xxhash64("_text").alias("_hash"),
        F.spark_partition_id().alias("_run"),
        F.monotonically_increasing_id().alias("_row"),
    ), "digests")

    best = F.max if keep == "largest" else F.min
    runs = saved(rows.groupBy("_run", *TEXT).agg(
        best(F.struct("doc_id", "_row")).alias("_best"), F.count(F.lit(1)).alias("_n")), "runs")
    last_run = rows.agg(F.max("_run")).first()[0] or 0

    merged = runs
    for _ in range(0, max(1, last_run.bit_length()), FAN_IN_BITS):
        merged = merged.groupBy(F.shiftright("_run", FAN_IN_BITS).alias("_run"), *TEXT).agg(
            best("_best").alias("_best"), F.sum("_n").alias("_n"))

    winners = saved(merged.select(*TEXT, F.col("_best").alias("_winner"), F.col("_n").alias("group_size")), "winners")
    by_run = saved(runs.select("_run", *TEXT).join(winners, TEXT), "winners-by-run")
    return rows.join(by_run, ["_run", *TEXT]).select(
        "doc_id",
        F.col("_winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("_row") == F.col("_winner._row")).alias("kept"),
        "text_sha256",
    )
