"""The streaming jobs run over a data folder's landed status files.

Each function starts its job with an ``availableNow`` trigger in a fresh
folder under the checkpoint root, waits until every landed file is
processed, and returns the job's output as a DataFrame.  Long-running
deployments call the ``start`` functions of :mod:`postwave.streaming`
directly (see :mod:`postwave.cli`).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.plans.common import lexicon
from postwave.session import run_folder
from postwave.streaming import posts as post_streams
from postwave.streaming import publish
from postwave.streaming import trending as trending_stream


def status_source(data_dir: str) -> tuple[str, str | None]:
    """The folder to watch and the file-name filter for a data folder's
    statuses: the dataset folder itself, or the data folder filtered to the
    single ``statuses.parquet`` file."""
    path = f"{data_dir.rstrip('/')}/statuses.parquet"
    if "://" not in path and os.path.isfile(path):
        return data_dir.rstrip("/"), "statuses.parquet"
    return path, None


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _closed_leaderboard(spark: SparkSession, output: str, slide_s: int) -> trending_stream.Leaderboard:
    """The leaderboard of a job whose source is exhausted, ranked to its last window."""
    leaderboard = trending_stream.Leaderboard(spark, output, slide_s=slide_s)
    last = spark.read.parquet(f"{output}/panes").agg(F.max("batch_id")).first()[0]
    leaderboard.close((last or 0) + 1)
    return leaderboard


def trending_hashtags_stream(spark: SparkSession, data_dir: str, code: str | None = "en",
                             slide_s: int = 2) -> DataFrame:
    """The standalone trending job over all landed statuses: the top ten tags
    of English statuses in every trailing hour of arrivals, every two seconds."""
    work = run_folder(spark, "trending")
    source, glob = status_source(data_dir)
    _run(trending_stream.start(spark, source, f"{work}/out", f"{work}/checkpoint", code=code,
                               slide_s=slide_s, glob=glob, available_now=True))
    return _closed_leaderboard(spark, f"{work}/out", slide_s).refreshes()


def geo_sentiment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The geo job over all landed statuses; returns the store's final posts."""
    work = run_folder(spark, "geo")
    source, glob = status_source(data_dir)
    _run(post_streams.start_geo(spark, source, f"{work}/out", f"{work}/checkpoint",
                                lexicon(spark, data_dir), glob=glob, available_now=True))
    return post_streams.read_store_posts(spark, f"{work}/out")


def combined_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main job: one status source feeding the geo branch and a one-second
    trending leaderboard of all statuses, with separate checkpoints.
    Returns the leaderboard."""
    work = run_folder(spark, "combined")
    source, glob = status_source(data_dir)
    geo = post_streams.start_geo(spark, source, f"{work}/geo", f"{work}/checkpoint/geo",
                                 lexicon(spark, data_dir), glob=glob, available_now=True)
    trend = trending_stream.start(spark, source, f"{work}/trending", f"{work}/checkpoint/trending",
                                  code=None, slide_s=1, glob=glob, available_now=True, print_lines=False)
    _run(geo)
    _run(trend)
    return _closed_leaderboard(spark, f"{work}/trending", slide_s=1).refreshes()


def leaderboard_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each tag entered, led and left the leaderboard that the main job
    stores every second, over all landed statuses of any language."""
    work = run_folder(spark, "stints")
    source, glob = status_source(data_dir)
    _run(trending_stream.start(spark, source, f"{work}/out", f"{work}/checkpoint", code=None, slide_s=1, glob=glob,
                               available_now=True, print_lines=False))
    return _closed_leaderboard(spark, f"{work}/out", slide_s=1).stints()


def scored_text_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every status's raw text with its sentiment score as a double."""
    work = run_folder(spark, "scored_text")
    source, glob = status_source(data_dir)
    _run(post_streams.start_scored_text(spark, source, f"{work}/out", f"{work}/checkpoint",
                                        lexicon(spark, data_dir), glob=glob, available_now=True))
    return spark.read.parquet(f"{work}/out/scored").drop("batch_id")


def sentiment_hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly sentiment of event time with late arrivals counted apart."""
    work = run_folder(spark, "hourly")
    source, glob = status_source(data_dir)
    _run(post_streams.start_hourly(spark, source, f"{work}/out", f"{work}/checkpoint",
                                   lexicon(spark, data_dir), glob=glob, available_now=True))
    # The landed files are exhausted: close the hours still open.
    last = spark.read.parquet(f"{work}/out/partials").agg(F.max("batch_id")).first()[0]
    post_streams.emit_closed_hours(spark, f"{work}/out", (last or 0) + 1, flush=True)
    return post_streams.read_hourly(spark, f"{work}/out")


def status_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed statuses as the typed, flattened raw table, one row per delivery."""
    work = run_folder(spark, "ingest")
    source, glob = status_source(data_dir)
    _run(post_streams.start_ingest(spark, source, f"{work}/out", f"{work}/checkpoint",
                                   glob=glob, available_now=True))
    return spark.read.parquet(f"{work}/out/raw").drop("batch_id")


def stream_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the first ten rows of each micro-batch; returns the printed rows."""
    work = run_folder(spark, "preview")
    source, glob = status_source(data_dir)
    _run(post_streams.start_preview(spark, source, work, f"{work}/checkpoint", glob=glob, available_now=True))
    return spark.read.parquet(f"{work}/preview").drop("batch_id")


def feed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send every located status to a client that records it; returns the record."""
    work = run_folder(spark, "feed_publish")
    source, glob = status_source(data_dir)
    _run(publish.start(spark, source, f"{work}/delivered", f"{work}/checkpoint", lexicon(spark, data_dir),
                       publish.RecordingPublisher(f"{work}/sent"), glob=glob, available_now=True))
    return spark.read.schema("channel string, payload string").json(f"{work}/sent")


def hashtag_short_window(spark: SparkSession, data_dir: str, size_s: int = 10, slide_s: int = 2) -> DataFrame:
    """Tag counts of English statuses over 10-second windows of arrival
    sliding by 2 seconds, counted from the trending job's pane table."""
    work = run_folder(spark, "short_window")
    source, glob = status_source(data_dir)
    _run(trending_stream.start(spark, source, f"{work}/out", f"{work}/checkpoint", code="en",
                               size_s=size_s, slide_s=slide_s, k=0, glob=glob, available_now=True,
                               print_lines=False))
    from postwave.operators.hashtags import sliding_counts_from_panes
    panes = spark.read.parquet(f"{work}/out/panes").select("pane", "tag", "cnt")
    return sliding_counts_from_panes(panes, size_s, slide_s)

