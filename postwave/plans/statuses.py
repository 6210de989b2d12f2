"""Jobs over the raw status stream: cleaning, filters, records and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postwave.functions.text import bare_text
from postwave.functions.text import strip_newlines as strip_lf
from postwave.operators import hashtags as tag_ops
from postwave.operators.hashtags import ranked
from postwave.operators.sentiment import with_score
from postwave.operators.statuses import first_deliveries, flatten, language_filter, located_filter
from postwave.plans.common import lexicon, posts
from postwave.session import run_folder
from postwave.sources import read_statuses

LATE_AFTER_SECONDS = 600


def _lag_seconds(later: str, earlier: str):
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def status_dedup(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """One row per status from its earliest delivery, with the number of
    deliveries and the last arrival; written as a Parquet table (to
    ``output``, or a fresh folder under the checkpoint root) and read back."""
    cols = ["status_id", "ts", "received_at", "text", "lang", "source", "user_id", "latitude", "longitude"]
    dedup = first_deliveries(read_statuses(spark, data_dir), cols, with_delivery_stats=True).select(
        "status_id", "ts", "received_at", "last_received_at", "text", "lang", "source",
        "user_id", "latitude", "longitude", "deliveries")
    output = output or run_folder(spark, "status_dedup") + "/statuses"
    dedup.write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def english_statuses(spark: SparkSession, data_dir: str, code: str | None = "en") -> DataFrame:
    """Deliveries whose post and author language both equal ``code`` exactly
    (every delivery when ``code`` is None); repeats are kept."""
    flat = flatten(read_statuses(spark, data_dir), ["status_id", "received_at", "lang", "user_lang", "text"])
    return language_filter(flat, code)


def located_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries that carry a location, with no range check."""
    flat = flatten(read_statuses(spark, data_dir), ["status_id", "received_at", "latitude", "longitude", "located"])
    return located_filter(flat).drop("located")


RECORD_SOURCE = ["status_id", "user_id", "user_name", "screen_name", "profile_image_url", "text",
                 "latitude", "longitude", "lang", "source", "received_at", "located"]


def records_from(scored: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Scored flat statuses as stored post records; line feeds leave the text
    after scoring, and ``date`` is the arrival truncated to the millisecond.
    ``carry`` names extra columns kept at the end."""
    return scored.select(
        "status_id", F.col("user_id").alias("id"), F.col("user_name").alias("user"), "screen_name",
        "profile_image_url", strip_lf("text").alias("text"), "latitude", "longitude",
        F.col("lang").alias("language"), F.col("source").alias("device"), "score",
        F.date_trunc("millisecond", "received_at").alias("date"), *carry)


def post_record_frame(spark: SparkSession, data_dir: str, located_only: bool = False,
                      lexicon_path: str | None = None) -> DataFrame:
    base = posts(spark, data_dir, RECORD_SOURCE)
    if located_only:
        base = located_filter(base)
    return records_from(with_score(base, lexicon(spark, data_dir, lexicon_path)))


def post_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every status as the stored post record, scored on its original text."""
    return post_record_frame(spark, data_dir)


def strip_newlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status text with every line feed deleted."""
    return posts(spark, data_dir, ["status_id", "text"]).select("status_id", strip_lf("text").alias("text"))


def status_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of each status text split at single spaces."""
    return tag_ops.tokens(posts(spark, data_dir, ["status_id", "text"]))


def status_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hashtag occurrence of each status."""
    return tag_ops.hashtags(posts(spark, data_dir, ["status_id", "text"]))


def language_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statuses per (post language, author language) as sent."""
    return (posts(spark, data_dir, ["status_id", "lang", "user_lang"])
            .groupBy("lang", "user_lang").agg(F.count(F.lit(1)).alias("statuses")))


def device_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each posting client's share of the statuses of each post language."""
    counts = (posts(spark, data_dir, ["status_id", "lang", "source"])
              .groupBy("lang", F.col("source").alias("device")).agg(F.count(F.lit(1)).alias("statuses")))
    return counts.withColumn("share", F.col("statuses") / F.sum("statuses").over(Window.partitionBy("lang")))


def author_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors who post in several languages: their statuses per language as
    sent, and how many the filter on author language would keep.

    Variants such as ``en`` and ``en-GB`` are one language, ``und`` is none.
    """
    counts = (posts(spark, data_dir, ["status_id", "lang", "user_id", "user_lang"])
              .groupBy(F.col("user_id").alias("author_id"), "lang")
              .agg(F.count(F.lit(1)).alias("statuses"), F.count_if(F.col("lang") == F.col("user_lang")).alias("kept")))
    language = F.nullif(F.lower(F.substring_index("lang", "-", 1)), F.lit("und"))
    author = Window.partitionBy("author_id")
    return (counts.withColumns({"_least": F.min(language).over(author), "_greatest": F.max(language).over(author)})
                  .where("_least <> _greatest").drop("_least", "_greatest"))


def copied_texts(spark: SparkSession, data_dir: str, min_authors: int = 2) -> DataFrame:
    """Texts that at least ``min_authors`` accounts post alike, links,
    mentions, case and white space apart; retweets do not count.

    Statuses are added up per text and author first, so a text that very many
    accounts post reaches its group as one row per author at most.
    """
    base = posts(spark, data_dir, ["status_id", "ts", "text", "user_id"]).where(~F.col("text").startswith("RT @"))
    alike = base.withColumn("text", bare_text("text")).where("text <> ''")
    first = F.struct("ts", "status_id")
    per_author = alike.groupBy("text", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.min(first).alias("first"), F.max("ts").alias("last_ts"))
    return (per_author.groupBy("text").agg(
                F.sum("n").alias("statuses"), F.count("user_id").alias("authors"), F.min("first.ts").alias("first_ts"),
                F.max("last_ts").alias("last_ts"), F.min("first")["status_id"].alias("first_status_id"))
            .where(F.col("authors") >= min_authors))


def top_authors(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` authors with most statuses, their latest handle and how many
    of their statuses are located."""
    base = posts(spark, data_dir, ["status_id", "ts", "user_id", "screen_name", "located"])
    per_author = base.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("statuses"),
        F.count_if("located").alias("located"),
        F.max_by("screen_name", F.struct("ts", "status_id")).alias("screen_name"))
    top = ranked(per_author, k, [F.col("statuses").desc(), F.col("user_id").asc()])
    return top.select(F.col("rank").cast("int"), "user_id", "screen_name", "statuses", "located")


def active_time_windows(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` busiest (author time zone, UTC day of ts) pairs."""
    base = posts(spark, data_dir, ["status_id", "ts", "user_time_zone"])
    counts = (base.where(F.col("user_time_zone").isNotNull())
                  .groupBy(F.col("user_time_zone").alias("time_zone"), F.to_date("ts").alias("day"))
                  .agg(F.count(F.lit(1)).alias("total_count")))
    top = ranked(counts, k, [F.col("total_count").desc(), F.col("time_zone").asc(), F.col("day").asc()])
    return top.select(F.col("rank").cast("int"), "time_zone", "day", "total_count")


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of arrival: deliveries, statuses first delivered that day,
    their repeats, late and early statuses and the largest lag."""
    flat = flatten(read_statuses(spark, data_dir), ["status_id", "ts", "received_at"])
    per_day = (flat.groupBy(F.to_date("received_at").alias("day"))
                   .agg(F.count(F.lit(1)).alias("deliveries")))
    first = first_deliveries(read_statuses(spark, data_dir), ["ts"], with_delivery_stats=True)
    lag = _lag_seconds("received_at", "ts")
    firsts = (first.groupBy(F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("statuses"),
        F.sum(F.col("deliveries") - 1).alias("repeats"),
        F.count_if(lag > LATE_AFTER_SECONDS).alias("late"),
        F.count_if(F.col("ts") > F.col("received_at")).alias("ahead"),
        F.max(lag).alias("max_lag_seconds")))
    return (per_day.join(firsts, "day", "left").select(
        "day", "deliveries",
        F.coalesce("statuses", F.lit(0)).alias("statuses"),
        F.coalesce("repeats", F.lit(0)).cast("long").alias("repeats"),
        F.coalesce("late", F.lit(0)).alias("late"),
        F.coalesce("ahead", F.lit(0)).alias("ahead"),
        "max_lag_seconds"))


def approx_arrival_lag_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of arrival lag per UTC day
    of the earliest delivery.  ``percentile_approx`` keeps a bounded sketch
    per day, so a heavy day costs no more memory than a light one; its rank
    error is at most ``n / accuracy``."""
    base = posts(spark, data_dir, ["status_id", "ts", "received_at"])
    lag = _lag_seconds("received_at", "ts")
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    return (base.groupBy(F.to_date("received_at").alias("day"))
                .agg(F.count(F.lit(1)).alias("statuses"), q.alias("_q"))
                .select("day", "statuses", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                        F.col("_q")[2].alias("p99")))
