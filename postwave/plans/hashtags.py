"""Hashtag jobs: windowed counts, trending rankings, reach and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.operators.feed import leaderboard_line
from postwave.operators.hashtags import ranked, sliding_counts, sliding_top_k, top_k
from postwave.operators.statuses import language_filter
from postwave.plans.common import posts, status_tags
from postwave.operators import hashtags as tag_ops
from postwave.sources import read_statuses


def tag_order():
    """Most occurrences first, ties by tag in code-point order."""
    return [F.col("cnt").desc(), F.col("tag").asc()]


def english_tags(spark: SparkSession, data_dir: str, time_col: str, code: str | None = "en") -> DataFrame:
    """Hashtag occurrences of the statuses passing the language test."""
    cols = ["status_id", "text", time_col] + (["lang", "user_lang"] if code is not None else [])
    base = language_filter(posts(spark, data_dir, list(dict.fromkeys(cols))), code)
    return tag_ops.hashtags(base, carry=["status_id", time_col])


def hashtag_window_counts(spark: SparkSession, data_dir: str, size_s: int = 3600,
                          slide_s: int = 600) -> DataFrame:
    """Occurrences of each tag per sliding event-time window of ``ts``."""
    tags = status_tags(spark, data_dir, carry=["status_id", "ts"])
    return sliding_counts(tags, "ts", size_s, slide_s)


def top_hashtags(spark: SparkSession, data_dir: str, k: int = 10, size_s: int = 3600,
                 slide_s: int = 600) -> DataFrame:
    """The ``k`` hottest tags of English statuses in every trailing hour of
    event time, every ten minutes; ties by tag."""
    counts = sliding_counts(english_tags(spark, data_dir, "ts"), "ts", size_s, slide_s)
    best = top_k(counts, ["window_end"], k, tag_order())
    return best.select("window_end", F.col("rank").cast("int"), "tag", "cnt")


def trending(spark: SparkSession, data_dir: str, code: str | None = "en", size_s: int = 3600,
             slide_s: int = 2, k: int = 10) -> DataFrame:
    """The leaderboard of the trending stream, computed in one batch: the
    ``k`` most frequent tags in every window of arrival time."""
    tags = english_tags(spark, data_dir, "received_at", code)
    return sliding_top_k(tags, "received_at", size_s, slide_s, k)


def latest_leaderboard(spark: SparkSession, data_dir: str, code: str | None = "en", size_s: int = 3600,
                       slide_s: int = 2, k: int = 10) -> DataFrame:
    """The ``k`` most frequent tags of the window that ends with the last tag's
    slide.  Only that window is counted; ``trending`` has all of them."""
    tags = english_tags(spark, data_dir, "received_at", code)
    pane = F.floor(F.unix_micros("received_at") / F.lit(slide_s * 1_000_000))
    end = tags.agg(F.timestamp_micros((F.max(pane) + 1) * F.lit(slide_s * 1_000_000)).alias("window_end"))
    # One row: the end of the last window.
    inside = tags.join(F.broadcast(end), F.col("received_at") >= F.col("window_end") - F.make_dt_interval(secs=F.lit(size_s)))
    counts = inside.groupBy("window_end", "tag").agg(F.count(F.lit(1)).alias("cnt"))
    return top_k(counts, ["window_end"], k, tag_order()).select("window_end", F.col("rank").cast("int"), "tag", "cnt")


def leaderboard_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each leaderboard entry as its printed line ``#tag, (N tweets)``."""
    return trending(spark, data_dir).select("window_end", "rank", leaderboard_line().alias("line"))


def hashtag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag over the whole stream: occurrences, statuses, distinct authors,
    first and last use."""
    tags = status_tags(spark, data_dir, carry=["status_id", "ts", "user_id"])
    per_status = tags.groupBy("tag", "status_id").agg(
        F.count(F.lit(1)).alias("_n"), F.first("ts").alias("ts"), F.first("user_id").alias("user_id"))
    # Distinct authors by collapsing (tag, author) first: the partial
    # aggregate keeps a hot tag from landing whole in one task's hash set.
    per_author = per_status.groupBy("tag", "user_id").agg(
        F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_s"),
        F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    return per_author.groupBy("tag").agg(
        F.sum("_n").alias("occurrences"), F.sum("_s").alias("statuses"),
        F.count("user_id").alias("authors"),
        F.min("_first").alias("first_seen"), F.max("_last").alias("last_seen"))


def hashtag_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (UTC day of ts, tag): occurrences, statuses and distinct authors."""
    tags = status_tags(spark, data_dir, carry=["status_id", "ts", "user_id"])
    per_status = tags.groupBy(F.to_date("ts").alias("day"), "tag", "status_id").agg(
        F.count(F.lit(1)).alias("_n"), F.first("user_id").alias("user_id"))
    per_author = per_status.groupBy("day", "tag", "user_id").agg(
        F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_s"))
    return per_author.groupBy("day", "tag").agg(
        F.sum("_n").alias("occurrences"), F.sum("_s").alias("statuses"),
        F.count("user_id").alias("authors"))


def trending_by_language(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most used tags per (post language, UTC day of ts)."""
    tags = status_tags(spark, data_dir, carry=["status_id", "ts", "lang"])
    counts = (tags.groupBy("lang", F.to_date("ts").alias("day"), "tag")
                  .agg(F.count(F.lit(1)).alias("cnt")))
    best = top_k(counts, ["lang", "day"], k, tag_order())
    return best.select("lang", "day", F.col("rank").cast("int"), "tag", "cnt")


def hashtag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of distinct tags used together, with how many statuses share them.

    Pairs are formed per status from its own tag set (never across
    statuses), then counted with a map-side partial aggregate.
    """
    tags = status_tags(spark, data_dir)
    sets = (tags.groupBy("status_id").agg(F.array_sort(F.collect_set("tag")).alias("_tags"))
                .where(F.size("_tags") >= 2))
    t = F.col("_tags")
    pair_list = F.flatten(F.transform(
        F.sequence(F.lit(0), F.size(t) - 2),
        lambda i: F.transform(F.sequence(i + 1, F.size(t) - 1),
                              lambda j: F.struct(F.get(t, i).alias("tag_a"), F.get(t, j).alias("tag_b")))))
    pairs = sets.select(F.explode(pair_list).alias("_p")).select("_p.tag_a", "_p.tag_b")
    return pairs.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("statuses"))


def hashtag_bursts(spark: SparkSession, data_dir: str, factor: float = 5, min_count: int = 5) -> DataFrame:
    """Hours in which a tag is used ``factor`` times as often as in the mean
    hour of the day before, and ``min_count`` times at least.

    Hours that start less than a day after the stream's first arrival have no
    whole day before them and are left out.
    """
    tags = status_tags(spark, data_dir, carry=["status_id", "ts"])
    first = read_statuses(spark, data_dir).agg(F.min("received_at").alias("first"))
    bursts = tag_ops.bursts(tags, "ts", factor, min_count)
    # One row: the earliest arrival.
    return bursts.join(F.broadcast(first), F.col("hour_start") >= F.col("first") + F.expr("INTERVAL 24 HOURS")).drop("first")


def approx_distinct_hashtags(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct tags per UTC day of ts (HyperLogLog++, relative
    standard deviation ``rsd``; the sketch is fixed-size per day)."""
    tags = status_tags(spark, data_dir, carry=["status_id", "ts"])
    return (tags.groupBy(F.to_date("ts").alias("day"))
                .agg(F.approx_count_distinct("tag", rsd).alias("distinct_tags")))


def approx_hashtag_reach(spark: SparkSession, data_dir: str, sketch_bits: int = 13) -> DataFrame:
    """Estimated distinct authors per tag, within about one percent; a rare
    tag's sketch holds little more than its authors."""
    tags = status_tags(spark, data_dir, carry=["status_id", "user_id"])
    return tags.groupBy("tag").agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(sketch_bits))).alias("authors"))


def hashtag_heavy_hitters(spark: SparkSession, data_dir: str, support: float = 0.005,
                          max_tags: int = 200) -> DataFrame:
    """The most frequent tags: every tag holding at least ``support`` of all
    occurrences, with counts, at most ``max_tags`` rows.

    Counts are aggregated with a map-side partial count, so each task ships
    one row per distinct tag it saw and a hot tag costs one row per task;
    the counts are exact, which meets any error bound.  At most
    ``1 / support`` tags can pass the threshold, so the result is bounded.
    """
    tags = status_tags(spark, data_dir)
    counts = tags.groupBy("tag").agg(F.count(F.lit(1)).alias("est_cnt")).persist()
    total = counts.agg(F.sum("est_cnt")).first()[0] or 0
    kept = counts.where(F.col("est_cnt") >= F.lit(support * total))
    return ranked(kept, max_tags, [F.col("est_cnt").desc(), F.col("tag").asc()]).select("tag", "est_cnt")
