"""Post store jobs: setup, current versions, upserts, compaction and reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.functions.text import is_blank
from postwave.operators import store as st
from postwave.operators.hashtags import ranked
from postwave.operators.sentiment import with_score
from postwave.plans.common import lexicon
from postwave.plans.statuses import post_record_frame
from postwave.schemas import POST_STORE_COLUMNS
from postwave.session import run_folder
from postwave.sources import read_post_store, table_path
from postwave.sources.tables import read_if_written

REPORT_SIZE = 25
SAMPLE_SIZE = 10


def store_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_post_store(spark, table_path(data_dir, "post_store"))


def post_store_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per (date, user)."""
    return st.current_versions(store_rows(spark, data_dir))


def nonblank_posts(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Current posts whose text is not null or blank (all columns, or the key,
    ``text`` and ``columns``)."""
    if columns:
        columns = list(dict.fromkeys(["date", "user", "text", *columns]))
    return st.cleaned_current(store_rows(spark, data_dir), columns)


def undated_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank current posts with their date erased."""
    return st.undated(nonblank_posts(spark, data_dir))


def post_sample(spark: SparkSession, data_dir: str, n: int = SAMPLE_SIZE) -> DataFrame:
    """Any ``n`` non-blank current posts with all their columns."""
    return nonblank_posts(spark, data_dir).limit(n)


def time_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest processing time of the non-blank current posts."""
    return nonblank_posts(spark, data_dir, ["date"]).agg(
        F.min("date").alias("start_time"), F.max("date").alias("end_time"),
        F.count(F.lit(1)).alias("posts"))


def _top_values(posts: DataFrame, column: str, k: int = REPORT_SIZE) -> DataFrame:
    counts = posts.groupBy(column).agg(F.count(F.lit(1)).alias("cnt"))
    top = ranked(counts, k, [F.col("cnt").desc(), F.col(column).asc_nulls_last()])
    return top.select(F.col("rank").cast("int"), column, "cnt")


def top_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 languages with most non-blank current posts."""
    return _top_values(nonblank_posts(spark, data_dir, ["language"]), "language")


def top_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 raw device strings with most non-blank current posts."""
    return _top_values(nonblank_posts(spark, data_dir, ["device"]), "device")


def report_rankings(posts: DataFrame) -> DataFrame:
    """Both rankings of the batch report as ``report, rank, value, cnt``."""
    langs = _top_values(posts, "language").select(
        F.lit("language").alias("report"), "rank", F.col("language").alias("value"), "cnt")
    devices = _top_values(posts, "device").select(
        F.lit("device").alias("report"), "rank", F.col("device").alias("value"), "cnt")
    return langs.unionByName(devices)


def windowed_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per (UTC hour of processing time, dimension, value) for the
    language and device dimensions."""
    posts = nonblank_posts(spark, data_dir, ["language", "device"])
    dims = F.explode(F.array(
        F.struct(F.lit("language").alias("dimension"), F.col("language").alias("value")),
        F.struct(F.lit("device").alias("dimension"), F.col("device").alias("value"))))
    return (posts.select(F.date_trunc("hour", "date").alias("window_start"), dims.alias("_d"))
                 .groupBy("window_start", "_d.dimension", "_d.value")
                 .agg(F.count(F.lit(1)).alias("cnt")))


def post_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store keys shared by different posts."""
    return st.key_collisions(store_rows(spark, data_dir))


def store_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored day of the current store: posts, authors, blank, unknown and
    invalid scores, and the mean of valid scores."""
    cur = st.current_versions(store_rows(spark, data_dir),
                              columns=["date", "user", "day", "id", "text", "score"])
    valid = F.col("score").between(0, 4)
    return cur.groupBy("day").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_distinct("id").alias("authors"),
        F.count_if(is_blank("text")).alias("blank"),
        F.count_if(F.col("score") == -999).alias("unknown"),
        F.count_if(~valid & (F.col("score") != -999)).alias("invalid"),
        F.avg(F.when(valid, F.col("score"))).alias("mean_score"))


def next_batch_id(spark: SparkSession, *locations: str) -> int:
    """One more than the highest ``batch_id`` stored at any of ``locations``."""
    latest = None
    for location in locations:
        if read_if_written(spark, location) is None:
            continue
        value = read_post_store(spark, location).agg(F.max("batch_id")).first()[0]
        if value is not None and (latest is None or value > latest):
            latest = value
    return 0 if latest is None else latest + 1


def upsert(spark: SparkSession, batches_location: str, records: DataFrame, batch_id: int) -> None:
    """Append post ``records`` to the store as micro-batch ``batch_id``.

    Only this batch's ``day=…/batch_id=…`` partitions are written (dynamic
    overwrite), so re-running the same batch leaves the store unchanged.
    """
    st.write_store(st.as_store_rows(records, batch_id), batches_location)


def compact(spark: SparkSession, locations: list[str], target: str) -> str:
    """Rewrite only the current version of every key found at ``locations``
    into ``target``, partitioned by day, and return ``target``.

    The target is a new location: the old files stay readable until readers
    switch, which they do by reading the returned location once this
    function has returned (the write has committed by then).
    """
    versions = None
    for location in locations:
        part = read_post_store(spark, location)
        versions = part if versions is None else versions.unionByName(part)
    st.write_store(st.current_versions(versions), target, partitions=("day",))
    return target


def post_upsert(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Merge the located statuses into the post store as one new micro-batch
    and return the resolved store.

    The new batch is written under its own partitions next to the given
    store; the merged current versions are compacted into a new location
    partitioned by day, which is what the result reads.
    """
    work = output or run_folder(spark, "post_upsert")
    store = table_path(data_dir, "post_store")
    batches = f"{work}/batches"
    batch_id = next_batch_id(spark, store, batches)
    upsert(spark, batches, post_record_frame(spark, data_dir, located_only=True), batch_id)
    merged = compact(spark, [store, batches], f"{work}/merged")
    return read_post_store(spark, merged).select(*[c for c in POST_STORE_COLUMNS if c != "batch_id"])


def erase(spark: SparkSession, location: str, author: int) -> int:
    """Erase every stored version of the posts of ``author`` (an author id)
    from the store at ``location``; returns how many folders were rewritten.

    Only folders with a file that holds the author are read in full and
    written again, without the author's rows, so no old file keeps them.  The
    rows to keep are first written aside under the checkpoint folder, where
    they stay, so a job that dies half-way can be repeated without loss.
    """
    store = spark.read.parquet(location)
    some_file = store.select("_metadata.file_path").first()
    if some_file is None:
        return 0
    parts = [c for c in ("day", "batch_id") if f"/{c}=" in some_file[0]]
    kept_at = f"{run_folder(spark, 'erase')}/kept"
    # A cached table would be read again once the store has changed.
    held = store.where(F.col("id") == author).select(*parts).distinct().checkpoint()
    store.where(F.col("id") != author).join(F.broadcast(held), parts, "left_semi").write.partitionBy(*parts).parquet(kept_at)
    kept = read_if_written(spark, kept_at)
    emptied = held
    if kept is not None:
        kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(location)
        emptied = held.join(kept.select(*parts).distinct(), parts, "left_anti")
    # Nothing replaces a folder that held this author alone: write it without rows.
    for row in emptied.toLocalIterator():
        folder = "/".join(f"{c}={row[c]}" for c in parts)
        store.drop(*parts).limit(0).write.mode("overwrite").parquet(f"{location}/{folder}")
    return held.count()


def erase_author(spark: SparkSession, data_dir: str, author: int = 1001) -> DataFrame:
    """Erase one author from a copy of the post store and return its current posts."""
    location = f"{run_folder(spark, 'erase_author')}/store"
    st.write_store(store_rows(spark, data_dir), location, ("day",))
    erase(spark, location, author)
    return st.current_versions(read_post_store(spark, location))


def rescore(spark: SparkSession, locations: list[str], lexicon: DataFrame) -> DataFrame:
    """Score the current posts of a store kept at ``locations`` again and write
    those whose score changed to the last location, as one new batch later
    than all others.  Returns ``date, user, status_id, old_score, new_score``;
    a second run finds nothing to change."""
    versions = [read_post_store(spark, location) for location in locations if read_if_written(spark, location) is not None]
    current = st.current_versions(reduce(DataFrame.unionByName, versions))
    keyed = current.withColumn("_key", F.struct(*st.STORE_KEY)).withColumnRenamed("score", "_old")
    changed = with_score(keyed, lexicon, key="_key").where(~F.col("score").eqNullSafe(F.col("_old")))
    batch_id = next_batch_id(spark, *locations)
    changes = f"{run_folder(spark, 'rescore')}/changes"
    changed.drop("_key").write.parquet(changes)
    changed = spark.read.parquet(changes)
    st.write_store(changed.withColumn("batch_id", F.lit(batch_id).cast("long")).select(*POST_STORE_COLUMNS), locations[-1])
    return changed.select(*st.STORE_KEY, "status_id", F.col("_old").alias("old_score"), F.col("score").alias("new_score"))


def store_rescore(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Score the stored posts with the present word list; changed ones are
    written next to the given store as a new batch."""
    batches = f"{output or run_folder(spark, 'store_rescore')}/batches"
    return rescore(spark, [table_path(data_dir, "post_store"), batches], lexicon(spark, data_dir))


def store_compaction(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Compact the post store into a new location and read it back."""
    target = (output or run_folder(spark, "store_compaction")) + "/compacted"
    return read_post_store(spark, compact(spark, [table_path(data_dir, "post_store")], target)) \
        .select(*POST_STORE_COLUMNS)
