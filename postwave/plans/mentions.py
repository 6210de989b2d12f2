"""Mention jobs: the mention graph, influential handles and influence rank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.operators import mentions as m
from postwave.operators.hashtags import ranked
from postwave.plans.common import posts


def mention_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.mention_rows(posts(spark, data_dir, ["status_id", "text", "user_id", "screen_name"]))


def mention_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (author, mentioned handle): mentions and statuses."""
    return m.mention_edges(mention_rows(spark, data_dir))


def influential_users(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` handles mentioned by the most distinct other authors."""
    scores = m.influence(mention_rows(spark, data_dir))
    top = ranked(scores, k, [F.col("mentioners").desc(), F.col("mentions").desc(), F.col("handle").asc()])
    return top.select(F.col("rank").cast("int"), "handle", "mentioners", "mentions")


def influence_rank(spark: SparkSession, data_dir: str, damping: float = 0.85) -> DataFrame:
    """PageRank of every handle over distinct (mentioner, mentioned) edges."""
    rows = mention_rows(spark, data_dir).where(F.col("author_handle").isNotNull())
    edges = rows.select(F.col("author_handle").alias("src"), F.col("handle").alias("dst")).distinct()
    return m.pagerank(spark, edges, damping).select(F.col("node").alias("handle"), "score")
