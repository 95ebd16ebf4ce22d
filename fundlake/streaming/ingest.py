"""Streaming versions of the daily increment.

Sources are folders where snapshot or response files land. Each query runs
with ``trigger(availableNow=True)`` from a checkpoint, so a restarted query
picks up exactly the files it has not committed. Outputs of ``foreachBatch``
are written under a path keyed by the batch id (overwrite), so a replayed
batch rewrites the same rows and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlake.operators import history as H
from fundlake.operators.common import latest_by
from fundlake.operators.universe import latest_quotes_by_day, valid_quotes
from fundlake.session import newest_version, path_exists
from fundlake.sinks import write_table
from fundlake.sources import feed_scan
from fundlake.sources.feed import text_files_to_lines
from fundlake.sources.payloads import parsed_responses, response_records

FEED_LINES_SCHEMA = T.StructType([
    T.StructField("feed_date", T.DateType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Each scheme's last stored date, and the newest snapshot day applied so far.
STATE_SCHEMA = "scheme_code string, last_date date, newest_day date"

# What the snapshots did, see ``fold_quotes``.
CHANGES_SCHEMA = "scheme_code string, nav_date date, nav double, last_date date, gap int, kind string, feed_date date"

PAYLOADS_SCHEMA = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("scheme_code", T.StringType()),
    T.StructField("from_date", T.DateType()),
    T.StructField("to_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])


def _file_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """Files in arrival (modification-time) order, ``files_per_batch`` per micro-batch."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", False)
            .parquet(path))


def feed_lines_stream(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Arriving snapshots as ``(feed_date, line_no, line)``; all waiting files form one micro-batch.

    ``fmt="parquet"``: files in the feed-lines layout. ``fmt="text"``: the raw
    daily text files, each read whole (line numbers follow file order, the day
    comes from the file path).
    """
    if fmt == "text":
        return text_files_to_lines(spark.readStream.option("wholetext", True).text(path))
    return spark.readStream.schema(FEED_LINES_SCHEMA).parquet(path)


def _run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def fold_quotes(state: DataFrame, quotes: DataFrame, max_gap: int = H.MAX_GAP_DAYS) -> DataFrame:
    """What waiting snapshots do to each scheme, folded in day order from its state.

    ``quotes`` hold one row per snapshot and scheme. A quote 1..max_gap days after the scheme's last date is an
    ``append`` and moves that date on; one further ahead is a ``backfill``; any other from a snapshot no newer than
    the newest one applied before is ``late``. The rest are dropped. A scheme has one quote per waiting day.
    """
    step = F.struct("feed_date", "quote_date", "nav")
    waiting = quotes.groupBy("scheme_code").agg(F.sort_array(F.collect_list(step)).alias("_quotes")).join(state, "scheme_code")
    rows = "array<struct<feed_date:date,nav_date:date,nav:double,last_date:date,gap:int,kind:string>>"
    start = F.struct(F.col("last_date").alias("last_date"), F.array().cast(rows).alias("rows"))

    def apply(done: Column, quote: Column) -> Column:
        gap = F.datediff(quote["quote_date"], done["last_date"])
        kind = (F.when(gap > max_gap, "backfill").when(gap >= 1, "append")
                .when(quote["feed_date"] <= F.col("newest_day"), "late"))
        row = F.struct(quote["feed_date"], quote["quote_date"].alias("nav_date"), quote["nav"], done["last_date"], gap.alias("gap"), kind.alias("kind"))
        return F.struct(
            F.when(kind == "append", quote["quote_date"]).otherwise(done["last_date"]).alias("last_date"),
            F.when(kind.isNotNull(), F.concat(done["rows"], F.array(row).cast(rows))).otherwise(done["rows"]).alias("rows"))

    folded = waiting.select("scheme_code", F.aggregate("_quotes", start, apply, lambda done: done["rows"]).alias("_rows"))
    return folded.select("scheme_code", F.inline("_rows"))


def incremental_ingest(spark: SparkSession, feed_dir: str, clean: DataFrame, out: str, checkpoint: str,
                       max_gap: int = H.MAX_GAP_DAYS, fmt: str = "parquet") -> DataFrame:
    """Append each arriving snapshot's fresh quotes to the stored histories.

    All waiting snapshots are applied in one pass, in day order whatever the order or number of their files (see
    ``fold_quotes``). The only state is each scheme's last stored date and the newest day applied. Rows go to
    ``changes/batch_id=N/feed_date=D`` (column ``kind``; ``backfill`` and ``late`` rows are lists for follow-up) and the state
    after each batch to ``state``; a replayed batch writes the same rows again or, once its state is complete, nothing.
    Returns the history after every available snapshot.
    """
    if not newest_version(spark, f"{out}/state"):
        write_table(H.last_dates(clean).withColumn("newest_day", F.lit(None).cast("date")), f"{out}/state/before")

    def apply(batch: DataFrame, batch_id: int) -> None:
        state_path = f"{out}/state/snapshots-{batch_id:08d}"
        if path_exists(spark, f"{state_path}/_SUCCESS"):
            return
        state = spark.read.schema(STATE_SCHEMA).parquet(newest_version(spark, f"{out}/state"))
        quotes = latest_quotes_by_day(feed_scan(batch))
        changes_path = f"{out}/changes/batch_id={batch_id}"
        fold_quotes(state, quotes, max_gap).write.mode("overwrite").partitionBy("feed_date").parquet(changes_path)
        appended = spark.read.schema(CHANGES_SCHEMA).parquet(changes_path).where(F.col("kind") == "append")
        newest = batch.agg(F.max("feed_date")).first()[0]
        moved = state.select("scheme_code", "last_date", "newest_day").unionByName(
            appended.select("scheme_code", F.col("nav_date").alias("last_date"), F.lit(None).cast("date").alias("newest_day")))
        write_table(moved.groupBy("scheme_code").agg(
            F.max("last_date").alias("last_date"), F.greatest(F.max("newest_day"), F.lit(newest)).alias("newest_day")), state_path)

    _run_available(feed_lines_stream(spark, feed_dir, fmt), apply, checkpoint)
    history = clean.select(*H.KEY, "nav")
    if path_exists(spark, f"{out}/changes"):
        appended = spark.read.schema(CHANGES_SCHEMA).parquet(f"{out}/changes").where(F.col("kind") == "append")
        history = history.unionByName(appended.select(*H.KEY, "nav"))
    return history


def kept_current(updates: DataFrame, path: str, keys: list[str], order: Column, values: list[str]) -> DataFrame:
    """The latest row per key of all ``updates`` (rows with a ``batch_id``), kept as a table under ``path``.

    Only batches since the last call are read; the table they are merged with is written anew beside the old one.
    """
    spark = updates.sparkSession
    newest = newest_version(spark, path)
    since = int(newest[-8:]) if newest else -1
    last = updates.agg(F.max("batch_id")).first()[0]
    if last is not None and last > since:
        fresh = updates.where(F.col("batch_id") > since).select(*keys, *values)
        if newest:
            fresh = fresh.unionByName(spark.read.parquet(newest))
        newest = f"{path}/batches-to-{last:08d}"
        write_table(latest_by(fresh, keys, order, values), newest)
    return spark.read.parquet(newest)


def stream_latest_quotes(spark: SparkSession, feed_dir: str, out: str, checkpoint: str,
                         fmt: str = "parquet") -> DataFrame:
    """Keep each scheme's most recent valid quote current as snapshots arrive.

    A streaming aggregation keyed by scheme keeps, in the state store, the
    valid line with the greatest ``(feed_date, line_no)``; each micro-batch
    emits only the schemes it changed (update mode) into ``updates/batch_id=N``.
    Returns the current quote per scheme.
    """
    valid = valid_quotes(feed_scan(feed_lines_stream(spark, feed_dir, fmt)))
    winner = F.max_by(F.struct("feed_date", "line_no", "quote_date", "nav"), F.struct("feed_date", "line_no"))
    current = valid.groupBy("scheme_code").agg(winner.alias("w")).select("scheme_code", "w.*")

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/updates/batch_id={batch_id}")

    query = (current.writeStream.outputMode("update").foreachBatch(apply)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if not path_exists(spark, f"{out}/updates"):
        return spark.createDataFrame([], "scheme_code string, feed_date date, quote_date date, nav double")
    current = kept_current(spark.read.parquet(f"{out}/updates"), f"{out}/current", ["scheme_code"],
                           F.struct("feed_date", "line_no"), ["feed_date", "line_no", "quote_date", "nav"])
    return current.select("scheme_code", "feed_date", "quote_date", "nav")


def stream_payload_merge(spark: SparkSession, payload_dir: str, clean: DataFrame, out: str,
                         checkpoint: str) -> DataFrame:
    """Merge landed history responses into the stored histories as they arrive.

    Each micro-batch parses its responses once (``parsed/batch_id=N``). From these rows come the
    ``rejects`` with their reasons and, per scheme and date, the record with the greatest
    ``(fetched_at, payload_id, record_pos)`` (``landed/batch_id=N``). Because precedence comes from those
    fields and not from arrival order, replays and out-of-order files give the same
    result. Returns the history after every available response.
    """
    values = ["nav", "fetched_at", "payload_id", "record_pos"]

    def apply(batch: DataFrame, batch_id: int) -> None:
        parsed = write_table(parsed_responses(batch), f"{out}/parsed/batch_id={batch_id}")
        write_table(H.response_rejects(parsed), f"{out}/rejects/batch_id={batch_id}")
        winners = latest_by(H.history_clean(response_records(parsed)), H.KEY, H.landed_precedence(), values)
        winners.write.mode("overwrite").parquet(f"{out}/landed/batch_id={batch_id}")

    _run_available(_file_stream(spark, payload_dir, PAYLOADS_SCHEMA), apply, checkpoint)
    if not path_exists(spark, f"{out}/landed"):
        return clean.select(*H.KEY, "nav")
    winners = kept_current(spark.read.parquet(f"{out}/landed"), f"{out}/current", H.KEY, H.landed_precedence(), values)
    return H.overlay(clean, winners)
