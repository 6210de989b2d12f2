"""The post store: version resolution, cleaning, upserts and compaction.

Parquet has no MERGE, so the store is append-only: each micro-batch writes
its rows under ``day=…/batch_id=…`` and readers resolve the current version
of every ``(date, user)`` key -- the highest ``batch_id``, then the highest
``status_id``.  Compaction rewrites only current versions into a new
location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwave.functions.text import is_blank
from postwave.schemas import POST_STORE_COLUMNS

STORE_KEY = ("date", "user")


def current_versions(store: DataFrame, key: tuple[str, ...] = STORE_KEY,
                     columns: list[str] | None = None) -> DataFrame:
    """One row per key: the version with the highest ``batch_id``, then the
    highest ``status_id``, then the greatest in the other columns in table
    order.  Exact copies collapse into one.

    One shuffle on the key; the partial aggregate keeps one row per key and
    map task, so a key written many times costs no more than once per task.
    ``columns`` names the columns to return; those after the last of them, in
    table order, decide nothing about it and are not read.
    """
    names = list(columns) if columns else store.columns
    others = [c for c in store.columns if c not in key and c not in ("batch_id", "status_id")]
    others = others[:1 + max((others.index(c) for c in names if c in others), default=-1)]
    resolved = store.groupBy(*key).agg(F.max(F.struct("batch_id", "status_id", *others)).alias("_v"))
    return resolved.select(*[F.col(c) if c in key else F.col(f"_v.{c}").alias(c) for c in names])


def nonblank(posts: DataFrame, text: str = "text") -> DataFrame:
    """Drop posts whose text is null or empty after trimming U+0000 to U+0020."""
    return posts.where(~is_blank(text))


def cleaned_current(store: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The report population: current versions with non-blank text.
    ``columns`` (which must include ``text``) limits the carried columns."""
    return nonblank(current_versions(store, columns=columns))


def undated(posts: DataFrame) -> DataFrame:
    """Copies with ``date`` erased, every other column unchanged."""
    return posts.withColumn("date", F.lit(None).cast("timestamp")).select(*posts.columns)


def as_store_rows(records: DataFrame, batch_id: int) -> DataFrame:
    """Post records as store rows of one micro-batch: adds ``batch_id`` and
    ``day`` (the UTC date of ``date``) in store column order."""
    return (records.withColumn("batch_id", F.lit(batch_id).cast("long"))
                   .withColumn("day", F.to_date("date"))
                   .select(*POST_STORE_COLUMNS))


def key_collisions(store: DataFrame) -> DataFrame:
    """Keys written by more than one distinct post: how many posts and
    versions share the key, and which status the store keeps."""
    return (store.groupBy(*STORE_KEY).agg(
                F.count_distinct("status_id").alias("posts"),
                F.count(F.lit(1)).alias("versions"),
                F.max_by(F.col("status_id"), F.struct("batch_id", "status_id")).alias("kept_status_id"))
            .where(F.col("posts") > 1))


def write_store(rows: DataFrame, location: str, partitions: tuple[str, ...] = ("day", "batch_id"),
                mode: str = "overwrite") -> None:
    """Write store rows partitioned by ``partitions``.

    Micro-batches write under ``day=…/batch_id=…``: with dynamic partition
    overwrite only the partitions present in ``rows`` are replaced, so
    re-running a batch rewrites exactly its own files.  Compacted stores,
    one version per key, are partitioned by ``day`` alone.  Rebalancing by day
    keeps files few and splits large days.
    """
    (rows.hint("rebalance", "day").write.mode(mode)
         .option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", 5_000_000)
         .partitionBy(*partitions).parquet(location))
