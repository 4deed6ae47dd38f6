"""Streaming jobs over the comment feed: per-arrival-second rankings and monitors.

Each job reads the feed as a stream, keeps its result tables with
``FeedStream`` (so counts reset every arrival batch, bad lines are
quarantined, and a restart resumes from the checkpoint), and returns the
published result table. Console heads and viewer frames are side outputs of
the same micro-batch: the ranking is computed once and read by both sinks.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlens.functions.batching import arrival_second, window_start
from reviewlens.functions.brands import (DEFAULT_DICTIONARY, FALLBACK_LABEL, brand_of, brand_of_titles, labels_in,
                                         load_dictionary)
from reviewlens.functions.decode import comment_id_key
from reviewlens.functions.text import CRLF, row_text
from reviewlens.operators.ranking import count_by, first_keys, newest_first_from_counts, rank_order, rank_within, top_n
from reviewlens.operators.snapshot import snapshot_frames
from reviewlens.session import new_work_dir
from reviewlens.sources.collection import brand_aliases
from reviewlens.sources.feed import feed_path, read_feed_stream
from reviewlens.streaming.jobs import FeedStream, MaintainedTable, Span

Console = Callable[[str], None]
Hook = Callable[[FeedStream, int, Span], None]

# Landed files that one micro-batch takes at most; a backlog becomes several micro-batches.
FILES_PER_TRIGGER = 1000

HOUR = 3600

# Batches whose rows are shown from one read.
BATCHES_SHOWN = 10_000


def _print(text: str) -> None:
    sys.stdout.write(text + "\n")


# ---------------------------------------------------------------- maintained tables

def _good(decoded: DataFrame, width: int) -> DataFrame:
    return decoded.where(~F.col("bad")).withColumn("batch_id", arrival_second("received_at", width))


def keyed_counts(key: str, key_of: Callable[[DataFrame], Column], width: int = 1) -> Callable[[DataFrame], DataFrame]:
    """Lines per (arrival batch, key). Bad lines count under ``good = false``, so every batch with any line has a row."""
    def partial(decoded: DataFrame) -> DataFrame:
        rows = decoded.select(arrival_second("received_at", width).alias("batch_id"),
                              F.when(~F.col("bad"), key_of(decoded)).alias(key),
                              (~F.col("bad")).alias("good"))
        return count_by(rows, ["batch_id", key, "good"])
    return partial


def ranked_good(key: str) -> Callable[[DataFrame], DataFrame]:
    """Adds the rank of good counts within their batch; that of bad lines is null."""
    order = Window.partitionBy("batch_id").orderBy(F.desc("good"), *rank_order(key))
    return lambda rows: rows.withColumn("rnk", F.when(F.col("good"), F.row_number().over(order).cast("long")))


def ranking_table(name: str, key: str, key_of: Callable[[DataFrame], Column], width: int = 1, snapshot: bool = False) -> MaintainedTable:
    """Counts of lines per (arrival batch, key), the good ones ranked."""
    frames = lambda rows: snapshot_frames(rows.where("good"), "batch_id", key, batches=rows)
    return MaintainedTable(name, keyed_counts(key, key_of, width), ["batch_id", key, "good"], finish=ranked_good(key), before=width - 1,
                           derived={f"{name}_snapshot": frames} if snapshot else {})


def counts_table(name: str, key: str, key_of: Callable[[DataFrame], Column]) -> MaintainedTable:
    """Counts of good lines per (arrival second, key), unranked."""
    def partial(decoded: DataFrame) -> DataFrame:
        good = _good(decoded, 1)
        return count_by(good.select("batch_id", key_of(good).alias(key)), ["batch_id", key])

    return MaintainedTable(name, partial, ["batch_id", key])


def brand_key(dictionary=DEFAULT_DICTIONARY, fallback: str = FALLBACK_LABEL):
    brand = brand_of("reference_name", dictionary, fallback)
    return lambda df: brand


def product_key(df: DataFrame) -> Column:
    return F.col("reference_name")


def id_key(df: DataFrame) -> Column:
    return comment_id_key("comment_id")


# ---------------------------------------------------------------- side outputs

def show_batches(table: str, key: str, head: int | None, viewer: Callable[[int, str], None] | None = None, console: Console = _print) -> Hook:
    """After each micro-batch, show the batches it touched in time order.

    The first ``head`` rows of each are printed under a header. A viewer gets a text of
    all rows. Both come from one read, of a bounded number of batches at a time.
    """
    def hook(stream: FeedStream, epoch_id: int, span: Span) -> None:
        rows = stream.store.own(epoch_id, table)
        if "rnk" not in rows.columns:
            rows = first_keys(rows, "batch_id", key, head, "rnk")
        # Seconds with bad lines only have a row without a rank, and send an empty text.
        shown = rows if viewer else rows.where(F.col("rnk") <= head)
        shown = shown.select("batch_id", "rnk", F.when(F.col("rnk").isNotNull(), row_text(key, "cnt")).alias("text"))
        for low in range(span[0], span[1] + 1, BATCHES_SHOWN):
            part = shown.where(F.col("batch_id").between(low, low + BATCHES_SHOWN - 1)).collect()
            for batch_id, found in groupby(sorted(part, key=lambda r: (r["batch_id"], r["rnk"] or 0)), key=lambda r: r["batch_id"]):
                lines = [r["text"] for r in found if r["text"] is not None]
                if head and lines:
                    console("\n".join(["-" * 43, f"Batch: {batch_id}", "-" * 43, *lines[:head]]))
                if viewer:
                    viewer(batch_id, "".join(line + CRLF for line in [*lines, ""]))
    return hook


class FrameLog:
    """A viewer that keeps only the latest frame and a count (bounded memory).

    Stands in for a live viewer connection; pass any ``(batch_id, text)``
    callable instead, such as one that writes to a socket.
    """

    def __init__(self) -> None:
        self.count = 0
        self.last: tuple[int, str] | None = None

    def __call__(self, batch_id: int, text: str) -> None:
        self.count += 1
        self.last = (batch_id, text)


# ---------------------------------------------------------------- running a job

def feed_source(spark: SparkSession, tables_dir: str, max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    return read_feed_stream(spark, feed_path(tables_dir), max_files_per_trigger)


def feed_stream(spark: SparkSession, out_dir: str, tables: list[MaintainedTable], hooks: list[Hook] = ()) -> FeedStream:
    stream = FeedStream(spark, out_dir, tables)
    stream.after_batch = [lambda epoch_id, span, hook=hook: hook(stream, epoch_id, span) for hook in hooks]
    return stream


def run_job(spark: SparkSession, job: str, source: DataFrame, tables: list[MaintainedTable],
            hooks: list[Hook] = (), work_dir: str | None = None, stop_after: int | None = None) -> FeedStream:
    """Run ``tables`` over ``source`` until all available input is processed.

    With ``work_dir`` from an earlier run, the job resumes from its
    checkpoint; ``stop_after`` stops it after that many micro-batches.
    """
    work_dir = work_dir or new_work_dir(spark, job)
    stream = feed_stream(spark, f"{work_dir}/out", tables, hooks)
    stream.run(source, f"{work_dir}/checkpoint", stop_after=stop_after)
    return stream


def read_ranking(stream: FeedStream, table: str, key: str) -> DataFrame:
    return stream.result(table).where("good").select("batch_id", key, "cnt", "rnk")


# ---------------------------------------------------------------- brand rankings

def brand_ranking_stream(spark: SparkSession, source: DataFrame, work_dir: str | None = None,
                         dictionary=DEFAULT_DICTIONARY, width: int = 1, head: int | None = 9,
                         viewer: Callable[[int, str], None] | None = None,
                         console: Console = _print, stop_after: int | None = None) -> FeedStream:
    """The flagship job: per arrival batch, rank brands of good lines; publish, print, send frames."""
    hooks = [show_batches("brands", "brand", head, viewer, console)] if head or viewer else []
    return run_job(spark, "stream_brand_ranking", source, [ranking_table("brands", "brand", brand_key(dictionary), width)], hooks, work_dir, stop_after)


def stream_brand_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand ranking of every arrival second, with console head and viewer frames."""
    stream = brand_ranking_stream(spark, feed_source(spark, tables_dir), viewer=FrameLog())
    return read_ranking(stream, "brands", "brand")


def stream_fanout_sinks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ranking per arrival second, written to the result table and printed (top 9)."""
    stream = brand_ranking_stream(spark, feed_source(spark, tables_dir), head=9)
    return read_ranking(stream, "brands", "brand")


def stream_brand_top9(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The console head: the nine leading brands of each arrival second."""
    return top_n(stream_brand_ranking(spark, tables_dir), 9)


def stream_brand_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The viewer frame of every arrival second with any line (a bare CRLF if none were good)."""
    tables = [ranking_table("brands", "brand", brand_key(), snapshot=True)]
    stream = run_job(spark, "stream_brand_snapshot", feed_source(spark, tables_dir), tables, [show_batches("brands", "brand", None, FrameLog())])
    return stream.result("brands_snapshot")


def stream_brand_ranking_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand ranking over one-minute arrival batches."""
    stream = brand_ranking_stream(spark, feed_source(spark, tables_dir), width=60, head=None)
    return read_ranking(stream, "brands", "brand")


def stream_brand_ranking_custom_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-second brand ranking with the caller's dictionary table, loaded once at start."""
    dictionary = load_dictionary(brand_aliases(spark, tables_dir))
    per_title = keyed_counts("reference_name", product_key)

    def partial(decoded: DataFrame) -> DataFrame:
        return brand_of_titles(per_title(decoded), "reference_name", dictionary).select("batch_id", "brand", "good", "cnt")

    table = MaintainedTable("brands", partial, ["batch_id", "brand", "good"], finish=ranked_good("brand"))
    stream = run_job(spark, "stream_brand_ranking_custom_dictionary", feed_source(spark, tables_dir), [table])
    return read_ranking(stream, "brands", "brand")


def stream_brand_ranking_sliding(spark: SparkSession, tables_dir: str, length: int = 10) -> DataFrame:
    """Brand ranking over the last ``length`` arrival seconds, one window per second."""
    def partial(decoded: DataFrame) -> DataFrame:
        good = _good(decoded, 1)
        # Each line counts in the windows starting at its second and the length-1 seconds before.
        starts = good.select(
            F.explode(F.sequence(F.col("batch_id") - (length - 1), F.col("batch_id"))).alias("batch_id"),
            brand_of("reference_name").alias("brand"), F.lit(True).alias("good"))
        return count_by(starts, ["batch_id", "brand", "good"])

    table = MaintainedTable("sliding", partial, ["batch_id", "brand", "good"], finish=ranked_good("brand"), before=length - 1)
    stream = run_job(spark, "stream_brand_ranking_sliding", feed_source(spark, tables_dir), [table])
    return read_ranking(stream, "sliding", "brand")


def running_totals_of(counts: DataFrame, labels: list[str | None], before: DataFrame | None = None) -> DataFrame:
    """Per-brand totals up to each second with any line, ranked within the second.

    ``counts`` has lines per (batch_id, brand, good); ``labels`` are all brands that
    can occur; ``before`` has the total ``cnt`` of each brand before the first second.
    Seconds are summed up within their hour, on top of the totals of all earlier hours,
    so no task walks through a long history.
    """
    hour = window_start(F.col("batch_id"), HOUR)
    seconds = counts.select("batch_id").distinct()
    # Every second with any line, paired with every label the dictionary can give (a fixed list).
    grid = seconds.withColumn("brand", F.explode(F.array(*[F.lit(x).cast("string") for x in labels])))
    own = counts.where(F.col("good")).select(F.col("batch_id").alias("_s"), F.col("brand").alias("_b"), F.col("cnt").alias("_n"))
    joined = (grid.join(own, (F.col("batch_id") == F.col("_s")) & F.col("brand").eqNullSafe(F.col("_b")), "left")
              .select("batch_id", "brand", hour.alias("_hour"), F.coalesce("_n", F.lit(0)).alias("_n")))
    hours = joined.groupBy("_hour", "brand").agg(F.sum("_n").alias("_h"))
    if before is not None:
        hours = hours.unionByName(before.select(F.lit(-2 ** 62).alias("_hour"), "brand", F.col("cnt").alias("_h")))
    earlier = Window.partitionBy("brand").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select(F.col("_hour").alias("_ch"), F.col("brand").alias("_cb"), F.coalesce(F.sum("_h").over(earlier), F.lit(0)).alias("_carry"))
    within = Window.partitionBy("brand", "_hour").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    totals = (joined.withColumn("_upto", F.sum("_n").over(within))
              .join(carried, (F.col("_hour") == F.col("_ch")) & F.col("brand").eqNullSafe(F.col("_cb")))
              .select("batch_id", "brand", (F.col("_carry") + F.col("_upto")).cast("long").alias("cnt")))
    return rank_within(totals.where(F.col("cnt") > 0), "batch_id", "brand")


def keep_leaderboard(stream: FeedStream, epoch_id: int, span: Span) -> None:
    """Write the totals of the seconds from the first touched one on, on top of those before it.

    Nothing earlier is read but the last leaderboard before that second. Lines that
    arrive late for their second, in another receiver's file, raise the later ones too.
    """
    store = stream.store
    high = max(span[1], store.state.get("last_second", span[1]))
    counts = store.around("brands", span[0], high)
    board = running_totals_of(counts, [*labels_in(DEFAULT_DICTIONARY), None], store.last_before("leaderboard", span[0]))
    store.write(epoch_id, "leaderboard", board, (span[0], high))
    store.state["last_second"] = high


def running_totals_stream(spark: SparkSession, source: DataFrame, work_dir: str | None = None, stop_after: int | None = None) -> FeedStream:
    """Counts per second, and a leaderboard of totals that each micro-batch continues."""
    return run_job(spark, "stream_brand_running_totals", source, [ranking_table("brands", "brand", brand_key())], [keep_leaderboard], work_dir, stop_after)


def stream_brand_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live leaderboard: per-brand good lines up to each arrival second with any line."""
    return running_totals_stream(spark, feed_source(spark, tables_dir)).result("leaderboard").select("batch_id", "brand", "cnt", "rnk")


# ---------------------------------------------------------------- messages to a viewer

def messages_of(ranked: DataFrame, sent: int = 0) -> DataFrame:
    """The messages of each arrival second, one for each ranked row and then a bare line end, numbered on from ``sent``."""
    texts = ranked.groupBy("batch_id").agg(F.array_sort(F.collect_list(F.when(F.col("good"), F.struct("rnk", row_text("brand", "cnt").alias("text"))))).alias("_rows"))
    texts = texts.select("batch_id", window_start(F.col("batch_id"), HOUR).alias("_hour"),
                         F.concat(F.transform("_rows", lambda row: F.concat(row["text"], F.lit(CRLF))), F.array(F.lit(CRLF))).alias("_messages"))
    earlier = lambda w, n: F.coalesce(F.sum(n).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row per hour goes through a single task.
    hours = texts.groupBy("_hour").agg(F.sum(F.size("_messages")).alias("_n")).select("_hour", earlier(Window.orderBy("_hour"), "_n").alias("_hours"))
    seconds = texts.withColumn("_seconds", earlier(Window.partitionBy("_hour").orderBy("batch_id"), F.size("_messages"))).join(hours, "_hour")
    return seconds.select("batch_id", (F.col("_hours") + F.col("_seconds") + sent + 1).alias("_first"), F.posexplode("_messages").alias("_at", "message")).select(
        (F.col("_first") + F.col("_at")).cast("long").alias("message_no"), "batch_id", "message")


def append_messages(settle: int) -> Hook:
    """Append the messages of all seconds that are ``settle`` seconds old by the newest arrival.

    A second's messages are sent once, with its whole counts, and keep their numbers.
    Lines that come later than that for their second still count in the rankings, but
    send nothing. The log, its length and the second it reaches are committed together.
    """
    def hook(stream: FeedStream, epoch_id: int, span: Span) -> None:
        store = stream.store
        newest = max(span[1], store.state.get("newest", span[1]))
        done = store.state.get("done", min(span[0], newest - settle) - 1)  # the log holds all seconds up to this one
        ready = store.around("brands", done + 1, newest - settle)
        if ready is not None:
            store.write(epoch_id, "messages", messages_of(ready, store.state.get("sent", 0)))
            store.state["sent"] = store.own(epoch_id, "messages").agg(F.max("message_no")).first()[0] or store.state.get("sent", 0)
        store.state |= {"newest": newest, "done": max(done, newest - settle)}
    return hook


def message_log(stream: FeedStream) -> DataFrame:
    """All messages in order: those sent, then those that the youngest seconds will send if nothing more arrives for them."""
    store = stream.store
    store.refresh()
    if "done" not in store.state:
        return messages_of(store.read("brands"))
    young = store.around("brands", store.state["done"] + 1, store.state["newest"])
    parts = [store.read("messages")] if "messages" in store.tables else []
    parts += [messages_of(young, store.state.get("sent", 0))] if young is not None else []
    return reduce(DataFrame.unionByName, parts)


#: Receivers land a file for each minute of arrivals, so a second is whole after two.
SETTLE = 120


def start_brand_messages(spark: SparkSession, source: DataFrame, work_dir: str, every: str = "1 second",
                         console: Console | None = None, settle: int = SETTLE) -> tuple[FeedStream, StreamingQuery]:
    """Rank brands and append messages in a new micro-batch ``every`` so often, until the query is stopped.

    Started again on the same ``work_dir``, it goes on where it stopped.
    """
    hooks = [append_messages(settle), *([show_batches("brands", "brand", 9, console=console)] if console else [])]
    stream = feed_stream(spark, f"{work_dir}/out", [ranking_table("brands", "brand", brand_key())], hooks)
    return stream, stream.start(source, f"{work_dir}/checkpoint", every)


def live_brand_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message sent to the viewer, in order, by a stream that runs until the whole feed has arrived."""
    stream, query = start_brand_messages(spark, feed_source(spark, tables_dir), new_work_dir(spark, "live_brand_messages"))
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return message_log(stream)


def leader_changes_of(ranked: DataFrame) -> DataFrame:
    """Seconds whose leading brand differs from the previous second with a leader.

    Ordered within hours; the last leader of the previous hour with
    data (one row per hour) seeds each hour, so no window spans all time.
    """
    leaders = (ranked.where(F.col("rnk") == 1).select("batch_id", F.col("brand").alias("leader"))
               .withColumn("_hour", window_start(F.col("batch_id"), HOUR)))
    last = leaders.groupBy("_hour").agg(F.max_by("leader", "batch_id").alias("_last"))
    seeded = last.select("_hour", F.lag("_last").over(Window.orderBy("_hour")).alias("_seed"),
                         (F.row_number().over(Window.orderBy("_hour")) > 1).alias("_has_seed"))
    in_hour = Window.partitionBy("_hour").orderBy("batch_id")
    joined = leaders.join(seeded, "_hour")
    prev = F.lag("leader").over(in_hour)
    first_in_hour = F.row_number().over(in_hour) == 1
    with_prev = joined.select(
        "batch_id", "leader",
        F.when(first_in_hour, F.col("_seed")).otherwise(prev).alias("previous_leader"),
        F.when(first_in_hour, F.col("_has_seed")).otherwise(F.lit(True)).alias("_has_prev"))
    changed = ~F.col("_has_prev") | ~F.col("leader").eqNullSafe(F.col("previous_leader"))
    return with_prev.where(changed).select("batch_id", "leader", "previous_leader")


def stream_brand_leader_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival seconds whose top brand differs from the previous second's top brand."""
    return leader_changes_of(stream_brand_ranking(spark, tables_dir))


# ---------------------------------------------------------------- product and id jobs

def stream_product_ranking(spark: SparkSession, tables_dir: str, head: int = 3) -> DataFrame:
    """Per arrival second, good lines per exact title, ranked; top 3 printed."""
    return _products(spark, tables_dir, "stream_product_ranking", head=head)


def _products(spark: SparkSession, tables_dir: str, job: str, width: int = 1, head: int | None = None) -> DataFrame:
    tables = [ranking_table("products", "reference_name", product_key, width)]
    hooks = [show_batches("products", "reference_name", head)] if head else []
    stream = run_job(spark, job, feed_source(spark, tables_dir), tables, hooks)
    return read_ranking(stream, "products", "reference_name")


def stream_product_top3(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The console head of the product ranking: three titles per arrival second."""
    return top_n(_products(spark, tables_dir, "stream_product_top3", head=3), 3)


def stream_product_ranking_minute_top3(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most commented titles per arrival minute."""
    return top_n(_products(spark, tables_dir, "stream_product_ranking_minute_top3", width=60), 3)


def stream_comment_id_counts(spark: SparkSession, tables_dir: str, head: int = 10) -> DataFrame:
    """Per arrival second, good lines per comment-id key; the first 10 keys printed."""
    stream = run_job(spark, "stream_comment_id_counts", feed_source(spark, tables_dir), [counts_table("ids", "comment_id", id_key)],
                     [show_batches("ids", "comment_id", head)])
    return stream.result("ids").select("batch_id", "comment_id", "cnt")


def stream_comment_id_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten comment-id keys of each arrival second, in code-point order."""
    counts = stream_comment_id_counts(spark, tables_dir)
    return first_keys(counts, "batch_id", "comment_id", 10).select("batch_id", "rn", "comment_id", "cnt")


def stream_timestamps_newest_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival second, every good line's comment time, newest first, nulls last."""
    def partial(decoded: DataFrame) -> DataFrame:
        return count_by(_good(decoded, 1).select("batch_id", "time_stamp"), ["batch_id", "time_stamp"])

    ranked = lambda counts: newest_first_from_counts(counts, "batch_id", "time_stamp", "cnt")
    table = MaintainedTable("times", partial, ["batch_id", "time_stamp"], derived={"times_ranked": ranked})
    stream = run_job(spark, "stream_timestamps_newest_first", feed_source(spark, tables_dir), [table])
    return stream.result("times_ranked").select("batch_id", "time_stamp", "rnk")


def stream_batch_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, good lines and bad lines received in each arrival second."""
    def partial(decoded: DataFrame) -> DataFrame:
        return (decoded.withColumn("batch_id", arrival_second("received_at"))
                .groupBy("batch_id")
                .agg(F.count(F.lit(1)).alias("lines"),
                     F.count(F.when(~F.col("bad"), 1)).alias("good_lines"),
                     F.count(F.when(F.col("bad"), 1)).alias("bad_lines")))

    table = MaintainedTable("sizes", partial, ["batch_id"], ["lines", "good_lines", "bad_lines"])
    stream = run_job(spark, "stream_batch_sizes", feed_source(spark, tables_dir), [table])
    return stream.result("sizes").select("batch_id", "lines", "good_lines", "bad_lines")


def stream_first_seen_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first arrival of every distinct title, and its total good lines."""
    from reviewlens.streaming.titles import FirstSeenTitles

    work = new_work_dir(spark, "stream_first_seen_titles")
    job = FirstSeenTitles(spark, f"{work}/out")
    job.run(feed_source(spark, tables_dir), f"{work}/checkpoint")
    return job.result()
