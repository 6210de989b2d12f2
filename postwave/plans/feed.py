"""Feed jobs: encode located posts, decode the archive, quality and markers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.operators import feed as feed_ops
from postwave.plans.statuses import post_record_frame
from postwave.session import run_folder
from postwave.sources import read_feed_messages

DEFAULT_SITE_ROOT = "https://twitter.com/"


def located_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct located statuses as scored post records."""
    return post_record_frame(spark, data_dir, located_only=True)


def feed_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live-feed message of every located post."""
    return feed_ops.encode_messages(located_records(spark, data_dir))


def decoded_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post-channel messages of the archive, decoded, with ``received_at`` and
    the raw ``payload`` kept for the reject table."""
    msgs = read_feed_messages(spark, data_dir).where(F.col("channel") == feed_ops.POST_CHANNEL)
    return feed_ops.decode_messages(msgs, keep=("msg_id", "received_at"))


def feed_decode(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Typed rows of the archived post messages, malformed ones flagged.

    Valid rows go to ``<output>/posts`` and invalid ones, with their raw
    payload, to ``<output>/rejects``; the result reads both back.
    """
    output = output or run_folder(spark, "feed_decode")
    decoded = decoded_feed(spark, data_dir).persist()
    decoded.where("valid").drop("payload").write.mode("overwrite").parquet(f"{output}/posts")
    decoded.where(~F.col("valid")).select("msg_id", "received_at", "payload") \
        .write.mode("overwrite").parquet(f"{output}/rejects")
    decoded.unpersist()
    cols = ["msg_id", "valid", "id", "user", "profile_image_url", "text", "latitude", "longitude",
            "score", "date"]
    good = spark.read.parquet(f"{output}/posts").select(*cols)
    bad = spark.read.parquet(f"{output}/rejects").select(
        "msg_id", F.lit(False).alias("valid"),
        *[F.lit(None).cast(t).alias(c) for c, t in [
            ("id", "bigint"), ("user", "string"), ("profile_image_url", "string"), ("text", "string"),
            ("latitude", "double"), ("longitude", "double"), ("score", "int"), ("date", "timestamp")]])
    return good.unionByName(bad)


def feed_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (UTC day of arrival, channel): messages, valid posts, invalid posts."""
    msgs = read_feed_messages(spark, data_dir)
    decoded = feed_ops.decode_messages(msgs, keep=("msg_id", "channel", "received_at"))
    is_post = F.col("channel") == feed_ops.POST_CHANNEL
    return (decoded.groupBy(F.to_date("received_at").alias("day"), "channel").agg(
                F.count(F.lit(1)).alias("messages"),
                F.count_if(is_post & F.col("valid")).alias("valid"),
                F.count_if(is_post & ~F.col("valid")).alias("invalid")))


def feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of arrival: valid messages and their mean and largest lag
    from post processing to archive, in seconds."""
    valid = decoded_feed(spark, data_dir).where("valid")
    lag = (F.unix_micros("received_at") - F.unix_micros("date")) / F.lit(1_000_000.0)
    return valid.groupBy(F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"), F.avg(lag).alias("mean_lag_seconds"),
        F.max(lag).alias("max_lag_seconds"))


def map_markers(spark: SparkSession, data_dir: str, site_root: str = DEFAULT_SITE_ROOT) -> DataFrame:
    """The map marker of every located post."""
    return feed_ops.map_markers(located_records(spark, data_dir), site_root)
