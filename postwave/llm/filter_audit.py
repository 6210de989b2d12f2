"""How a corpus's text filters interact: what each removes in every order they could run in.

Each document is reduced to the set of filters it fails.  A filter removes it
at the step where the first of them comes, which is a min-plus product: a
matrix of failure sets (0 where a filter is failed, infinite elsewhere) with
the position of each filter in each order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwave.llm.words import text_slices
from postwave.operators.joins import join_small
from postwave.session import checkpoint_root

#: The filters: few words, few different words, capitals, markup characters, copied text.
FILTERS = "ABCDE"
LEAST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_CAPITALS_PERCENT = 5
MARKUP = b"#$%&*|"

_COPIED = 1 << FILTERS.index("E")
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_ORDERS = [*permutations(range(len(FILTERS)))]
_SETS = np.arange(1 << len(FILTERS))
_FAILED = (_SETS[:, None] >> np.arange(len(FILTERS)) & 1).astype(bool)
# The inverse of each order: the step, from 1, at which a filter runs.
_POSITION = np.argsort(_ORDERS, axis=1) + 1
# Step at which each set of failures is removed in each order; infinite for none.
_REMOVED_AT = (np.where(_FAILED, 0.0, np.inf)[:, None, :] + _POSITION[None, :, :]).min(axis=2)
_AUDIT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def _failures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``failed``: one bit per filter that judges a text by itself."""
    for part in text_slices(batches):
        found = []
        for text in part.column("text").to_pylist():
            raw = text.encode()
            words = raw.split()
            capitals = len(raw) - len(raw.translate(None, _CAPITALS))
            found.append((len(words) < LEAST_WORDS) | (100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words)) << 1
                         | (100 * capitals > MOST_CAPITALS_PERCENT * len(text)) << 2
                         | (len(raw.translate(None, MARKUP)) < len(raw)) << 3)
        yield part.drop_columns("text").append_column("failed", pa.array(found, pa.int32()))


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id, part, failed`` of ``docs(doc_id, text, source)``: the document's
    source and the set of :data:`FILTERS` it fails, one bit each.

    A null text is empty and a null source the empty string.  A text is copied
    if a smaller id has it too; rows without id neither are copies nor have any.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("digest", F.unhex(F.md5("text")))
    schema = rows.drop("text").withColumn("failed", F.lit(0)).schema
    first = (rows.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
             .where("first < last").select("digest", "first").checkpoint())
    judged = join_small(rows.mapInArrow(_failures, schema), first, "digest", "left")
    copied = F.when(F.col("doc_id") > F.col("first"), _COPIED).otherwise(0)
    return judged.select("doc_id", "part", F.col("failed").bitwiseOR(copied).alias("failed"))


def _audit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All orders and steps of each part, from its documents counted by set of failures."""
    steps = np.arange(1, len(FILTERS) + 1)
    running = np.array(_ORDERS)  # the filter of each order and step
    names = ["".join(FILTERS[f] for f in order) for order in _ORDERS]
    # For each set, order and step: removed here; failing the step's filter but removed before.
    here = _REMOVED_AT[:, :, None] == steps
    late = _FAILED[:, running] & (_REMOVED_AT[:, :, None] < steps)
    for batch in batches:
        for row in batch.to_pylist():
            documents, good, toxic = np.zeros((3, len(_SETS)), dtype=np.int64)
            for c in row["counts"]:
                documents[c["failed"]], good[c["failed"]], toxic[c["failed"]] = c["documents"], c["good"], c["toxic"]
            removed, redundant, good_lost, toxic_lost = (
                np.tensordot(weight, where, 1) for weight, where in ((documents, here), (documents, late), (good, here), (toxic, here)))
            shapley = np.bincount(running.ravel(), removed.ravel(), len(FILTERS)).astype(np.int64)
            columns = [documents.sum() - removed.cumsum(axis=1), removed, redundant, documents[1 << running], good_lost, toxic_lost,
                       shapley[running]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["part"]] * running.size), pa.array(np.repeat(names, len(steps)).tolist()),
                 pa.array(np.tile(steps, len(names)).astype(np.int32)), *(pa.array(c.ravel()) for c in columns)],
                ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For every source, order of :data:`FILTERS` and step: documents kept after
    the step, removed by it, failing its filter but removed earlier
    (``redundant``), failing its filter alone (``unique_fails``), removed though
    good or as toxic by ``labels(doc_id, quality, toxic)``, and removed by the
    filter over all orders together (``shapley``).

    A document counts as good or toxic if any of its labels says so.  An empty
    table has no parts and gives no rows.
    """
    known = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    counts = join_small(failed_filters(docs), known, "doc_id", "left").groupBy("part", "failed").agg(
        F.count("*").alias("documents"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
    return (counts.groupBy("part").agg(F.collect_list(F.struct("failed", "documents", "good", "toxic")).alias("counts"))
            .mapInArrow(_audit, _AUDIT))
