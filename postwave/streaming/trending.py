"""The trending-hashtag stream: the top tags of the trailing hour of arrivals.

Every micro-batch counts its new statuses' tags per pane (one slide of
arrival time) and ranks the window ends it reaches, from the panes of their
windows alone.  Rankings are stored as ranges of window ends over which they
hold, so readers fetch the leaderboard of any refresh, or a tag's time on it,
without ranking again.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postwave.operators.feed import leaderboard_line
from postwave.operators.hashtags import each_window_end, hashtags, pane_counts, rankings_from_panes, window_end
from postwave.operators.joins import join_small
from postwave.operators.statuses import language_filter
from postwave.sources.tables import read_if_written
from postwave.streaming.source import mark_new_statuses, new_statuses, status_stream

HOUR = 3600
# Most batches, counted in every hour they ranked, that are sent to each task that reads rankings.
MAX_BATCHES = 200_000


def _overwrite(df: DataFrame, location: str, batch_id: int) -> None:
    """Write ``df`` as batch ``batch_id``, replacing what the batch wrote there before."""
    df.hint("rebalance").write.mode("overwrite").parquet(f"{location}/batch_id={batch_id}")


class Leaderboard:
    """The stored top ``k`` of every window end, under ``output``.

    ``panes`` counts tags per slide of arrival time and ``rankings`` holds the
    leaderboards, one folder a micro-batch.  ``recent`` has the panes that the
    next refresh still needs, so a refresh costs the same however long the job
    has run.  With ``k`` 0 tags are only counted.
    """

    def __init__(self, spark: SparkSession, output: str, size_s: int = HOUR, slide_s: int = 2, k: int = 10):
        self.spark, self.output, self.size_s, self.slide_s, self.k = spark, output, size_s, slide_s, k
        self._span = size_s // slide_s
        # The last batch with a tag and the window end it reached; None before the first and after a restart.
        self._reached: tuple[int, int] | None = None

    def add(self, statuses: DataFrame, batch_id: int) -> DataFrame | None:
        """Count the tags of a micro-batch's new ``statuses`` and rank the
        window ends from the last refresh to the batch's latest arrival, or
        from its earliest one if that is older.  Returns the leaderboard of the
        latest end, or None if the batch has no tag."""
        tags = hashtags(statuses, carry=["status_id", "received_at"])
        panes = pane_counts(tags, "received_at", self.slide_s).persist()
        low, high = panes.agg(F.min("pane"), F.max("pane")).first()
        if low is None:
            return None
        _overwrite(panes, f"{self.output}/panes", batch_id)
        if not self.k:
            return None
        first, last = low + 1, high + 1
        if (reached := self._reached or self._recall(batch_id)) is not None:
            first, last = min(first, reached[1] + 1), max(last, reached[1])
            panes = panes.union(self._earlier(first, reached, batch_id))
        board = self._rank(panes, first, last, batch_id)
        _overwrite(panes.where(F.col("pane") > last - self._span), f"{self.output}/recent", batch_id)
        self._reached = batch_id, last
        return board.where(F.col("next_end") == last + 1).select("rank", "tag", "cnt")

    def close(self, batch_id: int) -> None:
        """Rank the ends after the last arrival too, until its window is empty."""
        reached = self._recall(batch_id)
        if reached is not None:
            self._rank(self._earlier(reached[1] + 1, reached, batch_id), reached[1] + 1, reached[1] - 1 + self._span, batch_id)

    def _recall(self, batch_id: int) -> tuple[int, int] | None:
        """What earlier batches reached, from the panes they left."""
        panes = read_if_written(self.spark, f"{self.output}/panes")
        if panes is None:
            return None
        batch, pane = panes.where(F.col("batch_id") < batch_id).agg(F.max("batch_id"), F.max("pane")).first()
        return None if batch is None else (batch, pane + 1)

    def _earlier(self, first: int, reached: tuple[int, int], batch_id: int) -> DataFrame:
        """Earlier batches' panes in the windows from ``first`` on; all are
        searched only if ``first`` lies before what they reached."""
        if first > reached[1]:
            return self.spark.read.parquet(f"{self.output}/recent/batch_id={reached[0]}")
        panes = self.spark.read.parquet(f"{self.output}/panes")
        return panes.where((F.col("batch_id") < batch_id) & (F.col("pane") >= first - self._span)).drop("batch_id")

    def _rank(self, panes: DataFrame, first: int, last: int, batch_id: int) -> DataFrame:
        """Store and return the rankings of the ends from ``first`` to ``last``."""
        panes = panes.where(F.col("pane").between(first - self._span, last - 1)).withColumnRenamed("tag", "_key")
        found = rankings_from_panes(panes, self.size_s, self.slide_s, self.k, ends=(first, last)).select(
            F.floor(F.col("first_end") * self.slide_s / HOUR).alias("hour"), "first_end", "next_end", "rank", "tag", "cnt",
            F.lit(first).cast("long").alias("since"))
        _overwrite(found, f"{self.output}/rankings", batch_id)
        return self.spark.read.parquet(f"{self.output}/rankings/batch_id={batch_id}")

    def rankings(self, hour: int | None = None) -> DataFrame:
        """``hour, first_end, next_end, rank, tag, cnt``, each window end as the
        last batch that ranked it left it; of one ``hour`` since the epoch if given."""
        stored = self.spark.read.parquet(f"{self.output}/rankings")
        if hour is not None:
            stored = stored.where(F.col("hour") == hour)
        later = Window.partitionBy("hour").orderBy("batch_id").rowsBetween(1, Window.unboundedFollowing)
        batches = (stored.groupBy("hour", "batch_id").agg(F.min("since").alias("since"))
                         .select("hour", "batch_id", F.min("since").over(later).alias("_until")))
        # A row per batch and hour, however many tags were ranked: rankings are shuffled only if these are many.
        return (join_small(stored, batches, ["hour", "batch_id"], max_rows=MAX_BATCHES)
                .withColumn("next_end", F.least("next_end", "_until"))
                .where("first_end < next_end").select("hour", "first_end", "next_end", "rank", "tag", "cnt"))

    def refreshes(self) -> DataFrame:
        """``window_end, rank, tag, cnt`` of every stored refresh."""
        return each_window_end(self.rankings().drop("hour"), self.slide_s)

    def at(self, moment: datetime) -> DataFrame:
        """``rank, tag, cnt`` of the refresh at or last before ``moment`` (UTC if it has no zone)."""
        if moment.tzinfo is None:
            moment = moment.replace(tzinfo=timezone.utc)
        end = int(moment.timestamp() // self.slide_s)
        found = self.rankings(hour=end * self.slide_s // HOUR)
        return found.where((F.col("first_end") <= end) & (F.col("next_end") > end)).select("rank", "tag", "cnt")

    def stints(self) -> DataFrame:
        """Every unbroken stay of a tag: ``tag, entered_at, left_at, best_rank, peak_cnt, peak_at``.

        Stays are joined within each hour first, so a tag that never leaves is
        a row an hour when its hours are joined.
        """
        stays = self.rankings().select("hour", "tag", "first_end", "next_end", F.col("rank").alias("best_rank"),
                                       F.struct("cnt", (-F.col("first_end")).alias("before")).alias("peak"))
        stays = _joined(_joined(stays, ["tag", "hour"]), ["tag"])
        return stays.select(
            "tag", window_end(F.col("first_end"), self.slide_s).alias("entered_at"),
            window_end(F.col("next_end") - 1, self.slide_s).alias("left_at"), "best_rank", F.col("peak.cnt").alias("peak_cnt"),
            window_end(-F.col("peak.before"), self.slide_s).alias("peak_at"))


def _joined(stays: DataFrame, keys: list[str]) -> DataFrame:
    """Join stays of the same ``keys`` that follow each other without a gap."""
    in_order = Window.partitionBy(*keys).orderBy("first_end")
    opens = F.coalesce(F.col("first_end") > F.lag("next_end").over(in_order), F.lit(True))
    return (stays.withColumn("_opens", opens.cast("int")).withColumn("_stay", F.sum("_opens").over(in_order))
                 .groupBy(*keys, "_stay").agg(F.min("first_end").alias("first_end"), F.max("next_end").alias("next_end"),
                                              F.min("best_rank").alias("best_rank"), F.max("peak").alias("peak"))
                 .drop("_stay"))


def start(spark: SparkSession, source: str, output: str, checkpoint: str, *, code: str | None = "en",
          size_s: int = HOUR, slide_s: int = 2, k: int = 10, glob: str | None = None,
          fmt: str = "parquet", available_now: bool = False, print_lines: bool = True,
          query_name: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the trending job: ``source`` holds landed status files, the
    :class:`Leaderboard` goes to ``output`` and progress to ``checkpoint``.
    With ``available_now`` the job processes what has landed and stops;
    otherwise it refreshes every ``slide_s`` seconds until stopped."""
    cols = ["status_id", "received_at", "text"] + (["lang", "user_lang"] if code is not None else [])
    leaderboard = Leaderboard(spark, output, size_s, slide_s, k)

    def process(batch: DataFrame, batch_id: int) -> None:
        board = leaderboard.add(language_filter(new_statuses(batch, cols), code), batch_id)
        if print_lines and board is not None:
            for row in board.orderBy("rank").select(leaderboard_line().alias("line")).collect():
                print(row["line"])

    stream = status_stream(spark, source, fmt=fmt, glob=glob, columns=cols, max_files_per_trigger=max_files_per_trigger)
    writer = mark_new_statuses(stream).writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=f"{slide_s} seconds")
    return writer.start()
