"""Tokens, hashtags, sliding-window tag counts and per-window top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postwave.functions.text import jvm_trim, space_pieces
from postwave.operators.joins import DEFAULT_BROADCAST_ROWS

MICROS = 1_000_000
# Blocks of window ends per window size in which fine slides are ranked.
BLOCKS_PER_WINDOW = 30


def tokens(df: DataFrame, text: str = "text", carry: Sequence[str] = ("status_id",)) -> DataFrame:
    """One row per piece of the text split at single spaces: ``pos``, ``token``."""
    return df.select(*carry, F.posexplode(space_pieces(text)).alias("pos", "token"))


def hashtags(df: DataFrame, text: str = "text", carry: Sequence[str] = ("status_id",)) -> DataFrame:
    """One row per hashtag occurrence: ``pos`` among all space pieces, ``tag``.

    A piece is a tag when it starts with '#'; the tag is the piece trimmed of
    characters at or below U+0020.  Case and punctuation are kept, a bare '#'
    counts, and repeats count each time.  Texts without '#' are skipped before
    the explode.
    """
    pieces = (df.where(F.col(text).contains("#"))
                .select(*carry, F.posexplode(space_pieces(text)).alias("pos", "_piece")))
    return (pieces.where(F.col("_piece").startswith("#"))
                  .select(*carry, "pos", jvm_trim("_piece").alias("tag")))


def _pane(ts: Column, slide_s: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(slide_s * MICROS)).cast("long")


def window_end(index: Column, slide_s: int) -> Column:
    """The time of a window end given in slides since the epoch."""
    return F.timestamp_micros(index * F.lit(slide_s * MICROS))


def sliding_counts(events: DataFrame, time_col: str, size_s: int, slide_s: int,
                   keys: Sequence[str] = ("tag",), weight: str | None = None) -> DataFrame:
    """Count rows per key in every window ``[E - size, E)`` of ``time_col``,
    for every ``E`` that is a multiple of ``slide`` since the epoch.

    Rows are first counted per pane (one slide wide), which absorbs hot keys
    in the map-side partial aggregate; each pane count is then added to the
    ``size / slide`` windows that contain the pane.  Returns
    ``window_end, *keys, cnt`` for windows with ``cnt >= 1``.
    """
    keys = list(keys)
    w = F.col(weight) if weight else F.lit(1)
    panes = (events.select(_pane(F.col(time_col), slide_s).alias("pane"), *keys, w.alias("_w"))
                   .groupBy("pane", *keys).agg(F.sum("_w").alias("cnt")))
    return sliding_counts_from_panes(panes, size_s, slide_s, keys)


def sliding_counts_from_panes(panes: DataFrame, size_s: int, slide_s: int,
                              keys: Sequence[str] = ("tag",)) -> DataFrame:
    """Window counts from pane counts ``pane, *keys, cnt`` (a pane may appear
    in several rows, which add up)."""
    if size_s % slide_s:
        raise ValueError("window size must be a multiple of the slide")
    span = size_s // slide_s
    keys = list(keys)
    windows = panes.select(
        F.explode(F.sequence(F.col("pane") + 1, F.col("pane") + span)).alias("_end"), *keys, "cnt")
    return (windows.groupBy("_end", *keys).agg(F.sum("cnt").cast("long").alias("cnt"))
                   .select(window_end(F.col("_end"), slide_s).alias("window_end"), *keys, "cnt"))


def bursts(events: DataFrame, time_col: str, factor: float, min_count: int, key: str = "tag") -> DataFrame:
    """``hour_start, <key>, cnt, trailing_mean`` of every hour in which a key
    occurs ``min_count`` times or more and at least ``factor`` times its mean
    over the 24 hours before, in which hours without it count as 0.

    Hourly counts are summed over a range of time, not of rows, so missing
    hours need no rows of their own.
    """
    hours = events.groupBy(F.date_trunc("hour", time_col).alias("hour_start"), key).agg(F.count(F.lit(1)).alias("cnt"))
    day_before = Window.partitionBy(key).orderBy(F.unix_seconds("hour_start")).rangeBetween(-24 * 3600, -1)
    mean = F.coalesce(F.sum("cnt").over(day_before), F.lit(0)) / 24
    return (hours.withColumn("trailing_mean", mean)
                 .where((F.col("cnt") >= min_count) & (F.col("cnt") >= factor * F.col("trailing_mean")))
                 .select("hour_start", key, "cnt", "trailing_mean"))


def top_k(counts: DataFrame, group: Sequence[str], k: int, order: Sequence[Column],
          rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered from 1.

    ``row_number() <= k`` lets Spark insert a partial per-group limit before
    the shuffle, so at most ``k`` rows per group and map task move.
    """
    win = Window.partitionBy(*group).orderBy(*order)
    return (counts.withColumn(rank_col, F.row_number().over(win))
                  .where(F.col(rank_col) <= k))


def ranked(counts: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The global top ``k`` rows by ``order``, numbered from 1.

    The limit runs first (a bounded top-k, not a full sort); only the ``k``
    survivors are numbered.
    """
    top = counts.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def sliding_top_k(events: DataFrame, time_col: str, size_s: int, slide_s: int, k: int,
                  key: str = "tag") -> DataFrame:
    """Top ``k`` keys by count in every window ``[E - size, E)`` that holds a key,
    ``E`` on multiples of ``slide``; ties by key ascending.

    Built for fine slides (an hour sliding by one second), where copying each
    row into every window would multiply it thousands of times.  Counts only
    change where a pane enters or leaves a window, so:

    1. count rows per (pane, key) -- map-side combine absorbs hot keys;
    2. turn pane counts into +cnt / -cnt changes at the window ends where the
       pane enters and leaves, and take a running sum per key: each key's
       count is then constant over intervals of window ends;
    3. in every block of window ends, drop the counts below what ``k`` keys
       always have;
    4. rank the rest only at change points (window ends where one of these
       counts begins or stops), joining intervals to the change points they
       cover through an equi-join on the block number;
    5. a ranking holds until the next change point, so each ranked row is
       expanded over the window ends it stays valid for.

    Returns ``window_end, rank, <key>, cnt``.
    """
    panes = pane_counts(events, time_col, slide_s, key).select(
        "pane", F.col(key).alias("_key"), "cnt")
    return top_k_from_panes(panes, size_s, slide_s, k, key)


def pane_counts(events: DataFrame, time_col: str, slide_s: int, key: str = "tag") -> DataFrame:
    """Rows per (pane, key), a pane being one slide of ``time_col``."""
    return (events.select(_pane(F.col(time_col), slide_s).alias("pane"), key)
                  .groupBy("pane", key).agg(F.count(F.lit(1)).alias("cnt")))


def top_k_from_panes(panes: DataFrame, size_s: int, slide_s: int, k: int, key: str = "tag") -> DataFrame:
    """:func:`sliding_top_k` from pane counts ``pane, _key, cnt``; a pane may
    appear in several rows (for example one per micro-batch), which add up."""
    return each_window_end(rankings_from_panes(panes, size_s, slide_s, k, key), slide_s)


def each_window_end(rankings: DataFrame, slide_s: int) -> DataFrame:
    """Rankings that hold from ``first_end`` to before ``next_end`` as one row per window end."""
    rest = [c for c in rankings.columns if c not in ("first_end", "next_end")]
    return (rankings.select(F.explode(F.sequence(F.col("first_end"), F.col("next_end") - 1)).alias("_end"), *rest)
                    .select(window_end(F.col("_end"), slide_s).alias("window_end"), *rest))


def _counts_over_time(panes: DataFrame, span: int) -> DataFrame:
    """``_key, _start, _stop, _cnt``: a key occurs ``_cnt`` times in the ``span``
    panes before each end from ``_start`` to before ``_stop``.

    Changes at the same end need no grouping: each has their sum, and all but
    the last of them stop where they start, so they are dropped.
    """
    changes = panes.select("_key", F.explode(F.array(
        F.struct((F.col("_pane") + 1).alias("_start"), F.col("_cnt").alias("_d")),
        F.struct((F.col("_pane") + 1 + span).alias("_start"), (-F.col("_cnt")).alias("_d")))).alias("_c")).select("_key", "_c.*")
    per_key = Window.partitionBy("_key").orderBy("_start")
    return (changes.select("_key", "_start", F.lead("_start").over(per_key).alias("_stop"), F.sum("_d").over(per_key).alias("_cnt"))
                   .where("_cnt > 0 AND _start < _stop"))


def _floors(panes: DataFrame, span: int, block: int, k: int) -> DataFrame:
    """``_bucket, _floor``: a count that ``k`` keys have at every end of a block
    of window ends, for the blocks where that many keys occur throughout.

    The windows of a block have most panes in common.  Keys are counted in the
    common panes, and only the number of keys with each count is shuffled.
    """
    common = _counts_over_time(panes.withColumn("_pane", F.floor(F.col("_pane") / block)), (span + 1) // block - 1)
    counts = (common.select(F.explode(F.sequence("_start", F.col("_stop") - 1)).alias("_bucket"), "_cnt")
                    .groupBy("_bucket", "_cnt").agg(F.count(F.lit(1)).alias("_keys")))
    from_top = Window.partitionBy("_bucket").orderBy(F.col("_cnt").desc())
    return (counts.withColumn("_keys", F.sum("_keys").over(from_top)).where(F.col("_keys") >= k)
                  .groupBy("_bucket").agg(F.max("_cnt").alias("_floor")))


def rankings_from_panes(panes: DataFrame, size_s: int, slide_s: int, k: int, key: str = "tag",
                        ends: tuple[int, int] | None = None) -> DataFrame:
    """The top ``k`` of every window as ``first_end, next_end, rank, <key>, cnt``:
    a ranking holds for the window ends, in slides since the epoch, from
    ``first_end`` to before ``next_end``.  Neighbouring rows may hold the same
    ranking.  ``ends`` names the first and last window end to rank; without it
    all are ranked."""
    if size_s % slide_s:
        raise ValueError("window size must be a multiple of the slide")
    span = size_s // slide_s
    # Window ends are ranked in blocks: no ranking is carried from one block
    # into the next, and short blocks spread an hour's tags over many join keys.
    block = max(1, span // BLOCKS_PER_WINDOW)
    # One shuffle by key serves the counts and the floors.
    panes = (panes.where("_key IS NOT NULL").select("_key", F.col("pane").alias("_pane"), F.col("cnt").alias("_cnt"))
                  .repartition("_key"))
    intervals, floors = _counts_over_time(panes, span), _floors(panes, span, block, k)
    if ends is not None:
        first, last = ends
        intervals = (intervals.withColumn("_start", F.greatest("_start", F.lit(first)))
                              .withColumn("_stop", F.least("_stop", F.lit(last + 1))).where("_start < _stop"))
        floors = floors.where(F.col("_bucket").between(first // block, last // block))
        # There is a row per block, so their number follows from the time ranked alone.
        if (last - first) // block < DEFAULT_BROADCAST_ROWS:
            floors = F.broadcast(floors)

    # A count below its block's floor is never ranked.
    begin = F.col("_bucket") * block
    able = (intervals.select("*", F.explode(F.sequence(F.floor(F.col("_start") / block), F.floor((F.col("_stop") - 1) / block))).alias("_bucket"))
                     .join(floors, "_bucket", "left").where("_floor IS NULL OR _cnt >= _floor")
                     .select("_bucket", "_key", "_cnt", F.greatest("_start", begin).alias("_start"), F.least("_stop", begin + block).alias("_stop")))

    # Rankings change only where one of the remaining counts begins or stops.
    points = able.select("_bucket", F.explode(F.array("_start", "_stop")).alias("_idx")).where(F.col("_idx") < begin + block).distinct()
    in_bucket = Window.partitionBy("_bucket").orderBy("_idx")
    points = points.withColumn("_next", F.coalesce(F.lead("_idx").over(in_bucket), begin + block))
    active = able.join(points, "_bucket").where((F.col("_idx") >= F.col("_start")) & (F.col("_idx") < F.col("_stop")))
    # Grouping by the block too lets its rows be ranked where they were joined.
    best = top_k(active, ["_bucket", "_idx"], k, [F.col("_cnt").desc(), F.col("_key").asc()], rank_col="rank")
    return best.select(F.col("_idx").alias("first_end"), F.col("_next").alias("next_end"), F.col("rank").cast("int").alias("rank"),
                       F.col("_key").alias(key), F.col("_cnt").cast("long").alias("cnt"))
