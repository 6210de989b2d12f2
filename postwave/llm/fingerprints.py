"""Document fingerprints: bottom-k sketches of five-word shingle hashes.

A sketch keeps the k smallest hashes of a document's shingles.  Sketches of
parts merge into the sketch of the whole, and two of them estimate how alike
their documents are, how much of one the other contains, and how many distinct
shingles each has.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwave.llm.words import shingle_sets

SKETCH_SIZE = 128
_BATCH_CHARS = 1 << 20


def sketches(texts: pa.Array, k: int = SKETCH_SIZE) -> list[np.ndarray]:
    """The sketch of each text, sorted; a text without words has an empty one."""
    return [shingles[:k].copy() for shingles in shingle_sets(texts)]


def merge(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> np.ndarray:
    """The sketch of the two shingle sets together."""
    return np.union1d(a, b)[:k]


def distinct_shingles(sketch: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated number of distinct shingles; exact below k."""
    return float(len(sketch)) if len(sketch) < k else (k - 1) / (float(sketch[-1]) / 2.0**64)


def resemblance(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated share of all their shingles that two documents have in common; 1 if both are empty."""
    both = np.concatenate([a, b])
    both.sort()
    repeated = both[1:] == both[:-1]
    union = len(both) - int(np.count_nonzero(repeated))
    if union <= k:
        return (len(both) - union) / union if union else 1.0
    # the k smallest of the union: drop each repeated hash's second copy
    place = np.cumsum(np.append(True, ~repeated))
    return int(np.count_nonzero(repeated & (place[1:] <= k))) / k


def containment(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated share of the first document's shingles that the second has too."""
    if not len(a):
        return 1.0
    shared = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return min(1.0, shared / distinct_shingles(a, k))


def _range_number(value: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` lie below ``value``, found in two short scans."""
    if not bounds:
        return F.lit(0)
    width = int(len(bounds) ** 0.5) + 1
    groups = [bounds[i:i + width] for i in range(0, len(bounds), width)]
    below = lambda array: F.size(F.filter(array, lambda bound: bound < value))
    group = F.greatest(below(F.array(*[F.lit(g[0]) for g in groups])), F.lit(1))
    return (group - 1) * width + below(F.element_at(F.array(*[F.array(*map(F.lit, g)) for g in groups]), group))


def neighbour_ranges(docs: DataFrame, parts: int) -> DataFrame:
    """``docs(doc_id, text)`` in ranges of descending id, each followed by the row after it.

    Every partition holds one range in order; rows with ``_after`` belong to
    the next range, or after the last one to the first, and come behind.
    """
    ids = docs.select("doc_id")
    cuts = ids.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [0.5], 10_000)).first()[0] or []
    number = F.when(F.col("doc_id").isNull(), -1).otherwise(_range_number(F.col("doc_id"), sorted(set(cuts))))
    heads = ids.select(number.alias("_range"), "doc_id").groupBy("_range").agg(F.max("doc_id").alias("_head")).collect()
    heads = sorted(heads, key=lambda row: -row["_range"])
    place = {row["_range"]: i for i, row in enumerate(heads)}
    if not place:
        return docs.select("doc_id", "text", F.lit(0).alias("_part"), F.lit(False).alias("_after"))
    lookup = F.create_map(*[F.lit(x) for pair in place.items() for x in pair])
    first = F.create_map(*[F.lit(x) for row in heads for x in (row["_range"], row["_head"])])
    part = F.element_at(lookup, F.col("_range"))
    before = F.pmod(part - 1, F.lit(len(heads)))
    here = F.struct(part.alias("_part"), F.lit(False).alias("_after"))
    there = F.struct(before.alias("_part"), F.lit(True).alias("_after"))
    is_head = F.col("doc_id").eqNullSafe(F.element_at(first, F.col("_range")))
    return (docs.select("doc_id", "text", number.alias("_range"))
                .select("doc_id", "text", F.explode(F.when(is_head, F.array(here, there)).otherwise(F.array(here))).alias("_to"))
                .select("doc_id", "text", "_to.*")
                .repartitionById(len(heads), F.col("_part"))
                .sortWithinPartitions("_after", F.desc_nulls_last("doc_id"), "text"))


def compare_with_edits(docs: DataFrame, k: int = SKETCH_SIZE) -> DataFrame:
    """Fingerprint every whole text of ``docs(doc_id, text)`` and an edited copy of it.

    The edit replaces the text's last third by the beginning of the next
    document in descending id order; the first follows the last.  Returns
    ``doc_id, n_chars, edited, fingerprint, edited_fingerprint, near_edited,
    near_next``: the edited text's SHA-256, both sketches as packed
    little-endian numbers, and how the fingerprint resembles the edited text's
    and the next document's.  A null text is empty; rows of one id are ordered
    by text, rows without id come last, and a lone document is its own next.
    """
    def compare(rows: list[tuple], following: str) -> pa.RecordBatch:
        ids, texts = zip(*rows)
        after = [*texts[1:], following]
        edited = [t[:len(t) - len(t) // 3] + n[:len(t) // 3] for t, n in zip(texts, after)]
        own = sketches(pa.array([*texts, following], pa.large_string()), k)
        changed = sketches(pa.array(edited, pa.large_string()), k)
        return pa.RecordBatch.from_arrays([
            pa.array(ids, id_type), pa.array([len(t) for t in texts], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
            pa.array([s.tobytes() for s in own[:-1]], pa.binary()), pa.array([s.tobytes() for s in changed], pa.binary()),
            pa.array([resemblance(a, b, k) for a, b in zip(own, changed)], pa.float64()),
            pa.array([resemblance(a, b, k) for a, b in zip(own, own[1:])], pa.float64()),
        ], names=names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, chars = [], 0
        for batch in batches:
            for doc_id, text, after in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "_after"))):
                text = text or ""
                if held and (after or chars > _BATCH_CHARS):
                    yield compare(held, text)
                    held, chars = [], 0
                if after:
                    return
                held.append((doc_id, text))
                chars += len(text)

    names = ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    id_type = pa.int32() if kind == "int" else pa.int64()
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return neighbour_ranges(docs.select("doc_id", "text"), parts).mapInArrow(
        run, f"doc_id {kind}, n_chars long, edited string, fingerprint binary, edited_fingerprint binary, "
             "near_edited double, near_next double")
