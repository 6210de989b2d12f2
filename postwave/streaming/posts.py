"""Streams of scored posts: the geo feed and store, scored texts, hourly
sentiment, raw ingestion and a console preview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from postwave.functions.text import jvm_trim
from postwave.operators import store as st
from postwave.operators.feed import feed_messages
from postwave.operators.sentiment import UNKNOWN_SCORE, with_score
from postwave.operators.statuses import FLAT_COLUMNS, flatten, located_filter
from postwave.plans.statuses import RECORD_SOURCE, records_from
from postwave.schemas import POST_RECORD, STATUS
from postwave.sources.tables import read_if_written
from postwave.streaming.source import CORRUPT_COLUMN, mark_new_statuses, new_statuses, status_stream


def _start(stream: DataFrame, process, checkpoint: str, available_now: bool, interval: str,
           query_name: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def _overwrite_batch(df: DataFrame, location: str, batch_id: int, *partitions: str) -> None:
    """Write ``df`` as batch ``batch_id``, replacing only that batch's files."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("batch_id", *partitions).parquet(location))


# --- geo feed and post store ------------------------------------------------

def resolve_batch_keys(records: DataFrame) -> DataFrame:
    """Within one micro-batch keep one record per (date, user): the later
    arrival wins, then the higher status id."""
    win = Window.partitionBy("date", "user").orderBy(F.col("received_at").desc(), F.col("status_id").desc())
    return (records.withColumn("_n", F.row_number().over(win)).where("_n = 1").drop("_n"))


def located_records(batch: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The scored post records of a marked micro-batch's new located statuses."""
    located = located_filter(new_statuses(batch, ["received_at", "located", *RECORD_SOURCE]))
    return records_from(with_score(located, lexicon), carry=("received_at",))


def geo_batch(batch: DataFrame, batch_id: int, lexicon: DataFrame, feed_location: str, store_location: str) -> None:
    """Score the batch's new located posts once, publish each as a feed
    message and upsert them into the store partitioned by day."""
    records = located_records(batch, lexicon).persist()
    _overwrite_batch(feed_messages(records), feed_location, batch_id)
    stored = st.as_store_rows(resolve_batch_keys(records).drop("received_at"), batch_id)
    st.write_store(stored, store_location)
    records.unpersist()


def start_geo(spark: SparkSession, source: str, output: str, checkpoint: str, lexicon: DataFrame, *,
              glob: str | None = None, fmt: str = "parquet", available_now: bool = False,
              interval: str = "1 second", query_name: str | None = None) -> StreamingQuery:
    """Start the geo job: feed messages go to ``<output>/feed`` (channel,
    status_id, payload) and store versions to ``<output>/store``."""
    lexicon = lexicon.persist()

    def process(batch: DataFrame, batch_id: int) -> None:
        geo_batch(batch, batch_id, lexicon, f"{output}/feed", f"{output}/store")

    return _start(mark_new_statuses(status_stream(spark, source, fmt=fmt, glob=glob)), process, checkpoint,
                  available_now, interval, query_name)


def read_store_posts(spark: SparkSession, output: str) -> DataFrame:
    """The store written by the geo job, one current record per (date, user)."""
    from postwave.sources import read_post_store
    current = st.current_versions(read_post_store(spark, f"{output}/store"))
    return current.select(*[f.name for f in POST_RECORD.fields])


# --- scored texts ---------------------------------------------------------------

def start_scored_text(spark: SparkSession, source: str, output: str, checkpoint: str,
                      lexicon: DataFrame, *, glob: str | None = None, fmt: str = "parquet",
                      available_now: bool = False, interval: str = "2 seconds",
                      preview_rows: int = 10) -> StreamingQuery:
    """Pair every new status's raw text with its score as a double, write the
    pairs to ``<output>/scored`` and print the first rows of each batch."""
    lexicon = lexicon.persist()

    def process(batch: DataFrame, batch_id: int) -> None:
        new = new_statuses(batch, ["text"])
        scored = with_score(new, lexicon).select("status_id", "text", F.col("score").cast("double")).persist()
        _overwrite_batch(scored, f"{output}/scored", batch_id)
        scored.show(preview_rows, truncate=False)
        scored.unpersist()

    return _start(mark_new_statuses(status_stream(spark, source, fmt=fmt, glob=glob, columns=["text"])), process, checkpoint,
                  available_now, interval)


# --- hourly sentiment ---------------------------------------------------------

LATE_GRACE_SECONDS = 600


def start_hourly(spark: SparkSession, source: str, output: str, checkpoint: str, lexicon: DataFrame,
                 *, glob: str | None = None, fmt: str = "parquet", available_now: bool = False,
                 interval: str = "1 minute") -> StreamingQuery:
    """Hourly sentiment of event time.  Each batch scores its new statuses
    and writes per-hour partial sums (on time and late apart) as its own
    partition; an hour is emitted to ``<output>/closed`` once the arrival
    clock passes its end plus the grace period."""
    lexicon = lexicon.persist()

    def process(batch: DataFrame, batch_id: int) -> None:
        scored = with_score(new_statuses(batch, ["ts", "text"]), lexicon)
        hour = F.date_trunc("hour", "ts")
        deadline = hour + F.expr(f"INTERVAL {3600 + LATE_GRACE_SECONDS} SECONDS")
        on_time = F.col("received_at") < deadline
        ok = F.col("score") != UNKNOWN_SCORE
        partial = scored.groupBy(hour.alias("hour_start")).agg(
            F.count_if(on_time).alias("statuses"),
            F.count_if(on_time & ok).alias("scored"),
            F.sum(F.when(on_time & ok, F.col("score"))).alias("score_sum"),
            F.count_if(~on_time).alias("late"),
            F.max("received_at").alias("clock"))
        _overwrite_batch(partial, f"{output}/partials", batch_id)
        emit_closed_hours(spark, output, batch_id)

    return _start(mark_new_statuses(status_stream(spark, source, fmt=fmt, glob=glob, columns=["ts", "text"])), process, checkpoint,
                  available_now, interval)


def hourly_totals(partials: DataFrame) -> DataFrame:
    sums = partials.groupBy("hour_start").agg(
        F.sum("statuses").alias("statuses"), F.sum("scored").alias("scored"),
        F.sum("score_sum").alias("_sum"), F.sum("late").alias("late"))
    return sums.select("hour_start", "statuses", "scored",
                       F.try_divide(F.col("_sum"), F.col("scored")).cast("double").alias("mean_score"),
                       "late")


def _latest_closed(closed: DataFrame) -> DataFrame:
    """The last emission of every hour."""
    values = [c for c in closed.columns if c not in ("hour_start", "batch_id")]
    return (closed.groupBy("hour_start").agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
                  .select("hour_start", *[F.col(f"_v.{c}").alias(c) for c in values]))


def emit_closed_hours(spark: SparkSession, output: str, batch_id: int, flush: bool = False) -> None:
    """Append, as batch ``batch_id``, the on-time totals of every hour whose
    end plus grace the arrival clock has passed (every hour with ``flush``)
    and that no earlier batch emitted alike: an hour whose on-time statuses
    landed late is corrected by a further row."""
    partials = spark.read.parquet(f"{output}/partials").where(F.col("batch_id") <= batch_id)
    clock = partials.agg(F.max("clock")).first()[0]
    totals = hourly_totals(partials).drop("late")
    if not flush:
        limit = F.lit(clock) - F.expr(f"INTERVAL {3600 + LATE_GRACE_SECONDS} SECONDS")
        totals = totals.where(F.col("hour_start") < limit)
    closed = read_if_written(spark, f"{output}/closed")
    if closed is not None:
        emitted = _latest_closed(closed.where(F.col("batch_id") < batch_id)).alias("e")
        same = [F.col(f"t.{c}").eqNullSafe(F.col(f"e.{c}")) for c in totals.columns]
        totals = totals.alias("t").join(emitted, same, "left_anti")
    _overwrite_batch(totals, f"{output}/closed", batch_id)


def read_hourly(spark: SparkSession, output: str) -> DataFrame:
    """Per hour: the totals last emitted for it, with late arrivals counted
    up to now."""
    closed = _latest_closed(spark.read.parquet(f"{output}/closed"))
    late = spark.read.parquet(f"{output}/partials").groupBy("hour_start").agg(F.sum("late").alias("late"))
    return closed.join(late, "hour_start", "left").select(
        "hour_start", "statuses", "scored", "mean_score", F.coalesce("late", F.lit(0)).alias("late"))


# --- raw ingestion and preview ---------------------------------------------------

def start_ingest(spark: SparkSession, source: str, output: str, checkpoint: str, *,
                 glob: str | None = None, fmt: str = "parquet", available_now: bool = False,
                 interval: str = "10 seconds") -> StreamingQuery:
    """Land status files as flat delivery rows appended to ``<output>/raw``;
    records that do not parse under the schema, or lack the key fields, go
    with their raw text to ``<output>/quarantine``."""
    stream = status_stream(spark, source, fmt=fmt, glob=glob)
    has_corrupt = CORRUPT_COLUMN in stream.columns

    def process(batch: DataFrame, batch_id: int) -> None:
        bad = (F.col("status_id").isNull() | F.col("received_at").isNull() | F.col("ts").isNull()
               | F.col("user").isNull())
        if has_corrupt:
            bad = bad | F.col(CORRUPT_COLUMN).isNotNull()
        batch = batch.withColumn("_bad", F.coalesce(bad, F.lit(True)))
        if has_corrupt:  # read for fewer columns, a JSON line that is bad in another would pass
            batch = batch.persist()
        good = flatten(batch.where(~F.col("_bad")), list(FLAT_COLUMNS))
        _overwrite_batch(good, f"{output}/raw", batch_id)
        raw_text = F.col(CORRUPT_COLUMN) if has_corrupt else F.to_json(F.struct(*[
            F.col(c) for c in batch.columns if c != "_bad"]))
        _overwrite_batch(batch.where("_bad").select(raw_text.alias("record")), f"{output}/quarantine", batch_id)
        if has_corrupt:
            batch.unpersist()

    return _start(stream, process, checkpoint, available_now, interval)


def start_preview(spark: SparkSession, source: str, output: str, checkpoint: str, *, glob: str | None = None,
                  fmt: str = "parquet", rows: int = 10, available_now: bool = False,
                  interval: str = "2 seconds", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Print the first ``rows`` rows of each micro-batch to the console and
    keep what was printed, by batch, in ``<output>/preview``."""
    stream = flatten(status_stream(spark, source, fmt=fmt, glob=glob, max_files_per_trigger=max_files_per_trigger),
                     ["status_id", "received_at", "lang", "user_name", "text"])

    def process(batch: DataFrame, batch_id: int) -> None:
        shown = batch.limit(rows).persist()
        shown.show(rows, truncate=False)
        _overwrite_batch(shown, f"{output}/preview", batch_id)
        shown.unpersist()

    return _start(stream, process, checkpoint, available_now, interval)


# --- messages of a topic ------------------------------------------------------------

def parse_messages(messages: DataFrame) -> DataFrame:
    """``value`` and ``status`` of JSON messages under the declared status schema.

    ``status`` is null where the value is no complete JSON object or a field
    does not fit its type.  Missing fields are null.
    """
    schema = StructType([*STATUS.fields, StructField(CORRUPT_COLUMN, StringType())])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN, "timeZone": "UTC"}
    value = F.col("value").cast("string")
    parsed = messages.select(value.alias("value"), F.from_json(value, schema, options).alias("status"))
    bad = ~jvm_trim("value").startswith("{") | F.col(f"status.{CORRUPT_COLUMN}").isNotNull()
    return parsed.select("value", F.when(~bad, F.col("status")).alias("status"))


def start_topic_ingest(messages: DataFrame, output: str, checkpoint: str, *, available_now: bool = False,
                       interval: str = "10 seconds") -> StreamingQuery:
    """Append the statuses of a stream of messages, whose ``value`` is a status
    as JSON, to ``<output>/raw`` and bad messages unchanged to ``<output>/quarantine``.

    ``messages`` may come from any source, such as
    ``spark.readStream.format("kafka")``.  Every message gives one row; a batch
    that runs again replaces its own.  Each of the two tables reads the batch
    for itself, as cached messages take many times the room of compressed ones.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_messages(batch)
        good = parsed.where(F.col("status").isNotNull()).select("status.*")
        _overwrite_batch(flatten(good), f"{output}/raw", batch_id)
        _overwrite_batch(parsed.where(F.col("status").isNull()).select("value"), f"{output}/quarantine", batch_id)

    return _start(messages.select("value"), process, checkpoint, available_now, interval)
