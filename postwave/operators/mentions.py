"""The mention graph: who mentions whom, and influence over it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.functions.text import mentions as mention_array
from postwave.session import checkpoint_root


def mention_rows(posts: DataFrame, text: str = "text") -> DataFrame:
    """One row per mention occurrence: ``status_id, author_id, author_handle,
    handle``, self-mentions excluded.  Texts without '@' are skipped early."""
    exploded = (posts.where(F.col(text).contains("@"))
                     .select("status_id", F.col("user_id").alias("author_id"),
                             F.lower("screen_name").alias("author_handle"),
                             F.explode(mention_array(text)).alias("handle")))
    return exploded.where(F.col("author_handle").isNull() | (F.col("handle") != F.col("author_handle")))


def mention_edges(mentions: DataFrame) -> DataFrame:
    """Per (author, handle): occurrences and statuses with at least one."""
    return mentions.groupBy("author_id", "handle").agg(
        F.count(F.lit(1)).alias("mentions"), F.count_distinct("status_id").alias("statuses"))


def influence(mentions: DataFrame) -> DataFrame:
    """Per mentioned handle: distinct mentioning authors and occurrences.

    Distinct authors are counted by first collapsing (handle, author) pairs,
    an aggregate whose partial step absorbs a handle mentioned by a third of
    all posts.
    """
    pairs = mentions.groupBy("handle", "author_id").agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy("handle").agg(
        F.count("author_id").alias("mentioners"), F.sum("_n").alias("mentions"))


def _partitioned(df: DataFrame, key: str) -> DataFrame:
    """``df`` kept sorted and partitioned by ``key``, as joins on it need it."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts, key).sortWithinPartitions(key).persist()


def spread(weighted: DataFrame, nodes: DataFrame, y: DataFrame) -> DataFrame:
    """One step of :func:`pagerank`: what every node receives over the edges, plus 1."""
    received = (weighted.join(y.select(F.col("node").alias("src"), "y"), "src")
                        .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("_w") * F.col("y")).alias("_in")))
    return nodes.join(received, "node", "left").select("node", (F.lit(1.0) + F.coalesce("_in", F.lit(0.0))).alias("y"))


def pagerank(spark: SparkSession, edges: DataFrame, damping: float = 0.85,
             tol: float = 1e-13, max_iter: int = 500, check_every: int = 5) -> DataFrame:
    """PageRank of every node of a directed graph ``edges(src, dst)``.

    Nodes without out-edges spread their score evenly over all nodes and
    teleports are uniform, so the PageRank vector is proportional to the
    solution ``y`` of ``y = damping * M y + 1`` (``M`` the column-stochastic
    link matrix with empty dangling columns); the dangling mass only rescales
    it.  Iterating that equation needs no global scalar per step.  Edges are
    partitioned by source and nodes by name once, with as many partitions as
    shuffles have, so an iteration moves nothing but the partial sums by
    destination.  Every ``check_every`` iterations
    lineage is cut with ``checkpoint()`` and the relative L1 change is
    measured; iteration stops below ``tol``.  The result is ``y`` normalised
    to sum to 1.
    """
    checkpoint_root(spark)
    edges = edges.select("src", "dst").distinct().checkpoint()
    outdeg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_deg"))
    nodes = _partitioned(edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct(), "node")
    weighted = _partitioned(edges.join(outdeg, "src").select("src", "dst", (F.lit(damping) / F.col("_deg")).alias("_w")), "src")
    y = nodes.select("node", F.lit(1.0).alias("y"))
    previous = y
    for i in range(1, max_iter + 1):
        y = spread(weighted, nodes, y)
        if i % check_every and i != max_iter:
            continue
        y = y.checkpoint()
        change = (y.join(previous.withColumnRenamed("y", "_old"), "node")
                   .agg(F.sum(F.abs(F.col("y") - F.col("_old"))).alias("d"), F.sum("y").alias("t"))
                   .first())
        previous = y
        if not change["t"] or change["d"] / change["t"] < tol:
            break
    else:
        raise RuntimeError(f"PageRank did not converge within {max_iter} iterations")
    weighted.unpersist()
    nodes.unpersist()
    total = y.agg(F.sum("y")).first()[0] or 1.0
    return y.select("node", (F.col("y") / F.lit(total)).alias("score"))
