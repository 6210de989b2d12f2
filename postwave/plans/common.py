"""Inputs shared by the jobs: de-duplicated statuses, the lexicon, tags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from postwave.operators import hashtags as tags_ops
from postwave.operators.statuses import statuses
from postwave.sources import read_lexicon, read_statuses


def posts(spark: SparkSession, data_dir: str, columns: Sequence[str]) -> DataFrame:
    """Statuses flattened to ``columns``, one row per status (earliest delivery)."""
    return statuses(read_statuses(spark, data_dir), columns)


def lexicon(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    return read_lexicon(spark, path or data_dir)


def status_tags(spark: SparkSession, data_dir: str, carry: Sequence[str] = ("status_id",),
                extra: Sequence[str] = ()) -> DataFrame:
    """Hashtag occurrences of the de-duplicated statuses with ``carry`` columns."""
    base = posts(spark, data_dir, list(dict.fromkeys(["status_id", "text", *carry, *extra])))
    return tags_ops.hashtags(base, carry=list(dict.fromkeys(["status_id", *carry])))
