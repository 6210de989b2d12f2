"""Streams equal their batch counterparts, also across a restart."""

import shutil

from pyspark.sql import functions as F

from postwave.operators.statuses import flatten
from postwave.plans import hashtags, statuses
from postwave.sources import read_lexicon, read_statuses
from postwave.streaming import posts, trending


def _land_in_parts(spark, data_root, folder, parts=3):
    """Land the sf0.001 statuses as several files ordered by arrival."""
    raw = read_statuses(spark, f"{data_root}/sf0.001")
    bounds = raw.approxQuantile("status_id", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for i in range(parts):
        part = raw
        if edges[i] is not None:
            part = part.where(F.col("status_id") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("status_id") <= edges[i + 1])
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/landing-{i}")
    return [f"{folder}/landing-{i}" for i in range(parts)]


def _copy_parts(parts, source):
    import glob
    import os
    os.makedirs(source, exist_ok=True)
    for part in parts:
        name = os.path.basename(part)
        for j, f in enumerate(sorted(glob.glob(f"{part}/*.parquet"))):
            shutil.copy(f, f"{source}/{name}-{j}.parquet")


def test_trending_stream_equals_batch_across_restart(spark, data_root, workdir):
    parts = _land_in_parts(spark, data_root, workdir)
    source, out, ckpt = f"{workdir}/source", f"{workdir}/out", f"{workdir}/ckpt"
    _copy_parts(parts[:2], source)
    trending.start(spark, source, out, ckpt, available_now=True, print_lines=False).awaitTermination()
    _copy_parts(parts[2:], source)
    # Restart on the same checkpoint: only the new file is read.
    trending.start(spark, source, out, ckpt, available_now=True, print_lines=False).awaitTermination()
    trending.Leaderboard(spark, out).close(2)
    streamed = trending.Leaderboard(spark, out).refreshes()
    batch = hashtags.trending(spark, f"{data_root}/sf0.001")
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_geo_stream_equals_batch_records(spark, data_root, workdir):
    source = f"{workdir}/source"
    _copy_parts(_land_in_parts(spark, data_root, workdir), source)
    lexicon = read_lexicon(spark, f"{data_root}/sf0.001")
    posts.start_geo(spark, source, f"{workdir}/out", f"{workdir}/ckpt", lexicon,
                    available_now=True).awaitTermination()
    streamed = posts.read_store_posts(spark, f"{workdir}/out")
    batch = statuses.post_record_frame(spark, f"{data_root}/sf0.001", located_only=True)
    assert streamed.count() == streamed.select("date", "user").distinct().count()
    assert streamed.exceptAll(batch).count() == 0
    feed = spark.read.parquet(f"{workdir}/out/feed")
    assert feed.count() == batch.count()
