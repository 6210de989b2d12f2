"""Document quality by co-training on two views: the text and the metadata.

One classifier sees only what a text is made of, the other only the page's
metadata.  Starting from a few labelled documents, each round both label the
unlabelled documents they are sure of, and each learns from the other's labels
too.  At the end each view is calibrated on labels it has not learned from, and
all documents are scored by the two together.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwave.llm.words import text_buffer, text_slices, words_of
from postwave.operators.joins import join_small

ROUNDS = 4
#: How sure a view must be, either way, to label a document for the other.
SURE = 0.95
_METADATA_CELLS = 256


class Classifier(NamedTuple):
    """Logistic regression over standardised features, with a calibrated output."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    calibration: tuple[float, float] = (0.0, 1.0)

    def logit(self, features: np.ndarray) -> np.ndarray:
        raw = (features - self.centre) / self.scale @ self.weights[1:] + self.weights[0]
        return self.calibration[0] + self.calibration[1] * np.clip(raw, -30, 30)


def text_features(texts: pa.Array) -> np.ndarray:
    """Per text: the share of each byte, and how far words and lines repeat."""
    raw, ends = text_buffer(texts)
    sizes = np.diff(ends)
    owner = np.repeat(np.arange(len(sizes), dtype=np.int64), sizes)
    shares = np.bincount(owner * 256 + raw, minlength=256 * len(sizes)).reshape(-1, 256) / np.maximum(sizes, 1)[:, None]
    words = words_of(texts)
    counts = np.diff(words.begins)
    whose = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((words.hashes, whose))
    kinds = np.bincount(whose[order][np.append(True, (np.diff(whose[order]) != 0) | (np.diff(words.hashes[order]) != 0))[:len(order)]],
                        minlength=len(counts))
    again = np.bincount(whose[1:][(words.hashes[1:] == words.hashes[:-1]) & (whose[1:] == whose[:-1])], minlength=len(counts))
    full = np.maximum(counts, 1)
    return np.column_stack([np.sqrt(shares), np.log1p(counts), kinds / full, again / full, sizes / full]).astype(np.float32)


def metadata_features(rows: Iterable[tuple], sizes: np.ndarray) -> np.ndarray:
    """Hashed source and language, and the length of the text by order of magnitude."""
    out = np.zeros((len(sizes), _METADATA_CELLS + 24), dtype=np.float32)
    for i, values in enumerate(rows):
        for k, value in enumerate(values):
            out[i, zlib.crc32(f"{k}={value}".encode()) % _METADATA_CELLS] = 1
    out[np.arange(len(sizes)), _METADATA_CELLS + np.minimum(np.log2(sizes + 1).astype(int), 23)] = 1
    return out


def fit(features: np.ndarray, labels: np.ndarray, weight: np.ndarray | None = None, ridge: float = 1.0) -> Classifier:
    """Newton's method on the penalised likelihood."""
    centre, scale = features.mean(axis=0), features.std(axis=0) + 1e-3
    design = np.column_stack([np.ones(len(features)), (features - centre) / scale])
    weight = np.ones(len(features)) if weight is None else weight
    penalty = np.full(design.shape[1], ridge)
    penalty[0] = 1e-6
    weights = np.zeros(design.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (weight * (labels - p)) - penalty * weights
        curve = (design * (weight * (p * (1 - p) + 1e-6))[:, None]).T @ design
        step = np.linalg.solve(curve + np.diag(penalty), slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return Classifier(centre, scale, weights)


def calibrated(model: Classifier, features: np.ndarray, labels: np.ndarray) -> Classifier:
    """The model with its output fitted to labels that it has not seen; a view
    that tells nothing is flattened to the share of good documents."""
    curve = fit(model.logit(features)[:, None], labels)
    slope = max(0.0, curve.weights[1] / curve.scale[0])
    return model._replace(calibration=(float(curve.weights[0] - slope * curve.centre[0]), float(slope)))


def co_train(views: tuple[np.ndarray, np.ndarray], labels: np.ndarray, rounds: int = ROUNDS,
             sure: float = SURE) -> tuple[Classifier, Classifier, float]:
    """Classifiers of both views and the log odds of a good document.

    ``labels`` are 1, 0 or, for documents without one, -1.  A fifth of the
    labelled documents calibrates the views.
    """
    known = np.flatnonzero(labels >= 0)
    odds = float(np.log((np.count_nonzero(labels == 1) + 0.5) / (np.count_nonzero(labels == 0) + 0.5)))
    held = np.zeros(len(labels), dtype=bool)
    held[known[::5]] = True
    taught = [np.where(held, -1, labels), np.where(held, -1, labels)]
    edge = np.log(sure / (1 - sure))
    models = []
    for _ in range(rounds):
        models = [fit(view[own >= 0], own[own >= 0]) for view, own in zip(views, taught)]
        logits = [calibrated(m, v[held], labels[held]).logit(v) for m, v in zip(models, views)]
        told = [np.where(x > edge, 1, np.where(x < -edge, 0, -1)) for x in logits]
        new = [np.where((labels < 0) & (mine < 0), theirs, mine) for mine, theirs in zip(taught, reversed(told))]
        if all(np.array_equal(a, b) for a, b in zip(new, taught)):
            break
        taught = new
    text, metadata = (calibrated(m, v[held], labels[held]) for m, v in zip(models, views))
    return text, metadata, odds


def quality(docs: DataFrame, labels: DataFrame, most_labelled: int = 8_000, most_unlabelled: int = 8_000) -> DataFrame:
    """Score every whole text of ``docs(doc_id, text, lang, source)`` by what ``labels(doc_id, quality)`` marks.

    Returns ``doc_id, text_score, metadata_score, score``, probabilities of
    good quality.  The classifiers learn from about ``most_labelled`` labelled
    and ``most_unlabelled`` other documents, picked by the hash of their ids.
    Labels without id or value are ignored and an id labelled both ways counts
    as poor.  Null metadata is a value of its own and a null text is empty;
    rows repeat as in ``docs``.  Without labels of both kinds all scores are
    the share of good ones.
    """
    docs = docs.select("doc_id", "text", "lang", "source")
    marks = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id")
                   .agg(F.min(F.col("quality").cast("int")).alias("quality")))
    picks = docs.select("doc_id").join(marks, "doc_id", "left").select("doc_id", F.coalesce("quality", F.lit(-1)).alias("quality"))
    counts = {r["known"]: r["count"] for r in picks.groupBy((F.col("quality") >= 0).alias("known")).count().collect()}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    share = F.when(F.col("quality") >= 0, most_labelled / max(counts.get(True, 0), 1)).otherwise(most_unlabelled / max(counts.get(False, 0), 1))
    sample = join_small(docs, picks.where(place < share).distinct(), "doc_id")

    def features(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.diff(text_buffer(part.column("text"))[1])
        return text_features(part.column("text")), metadata_features(
            zip(part.column("lang").to_pylist(), part.column("source").to_pylist()), sizes)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            text, metadata = features(part)
            yield pa.RecordBatch.from_arrays([part.column("quality"), *(pa.array([r.tobytes() for r in v], pa.binary()) for v in (text, metadata))],
                                             names=["quality", "text", "metadata"])

    table = sample.mapInArrow(measure, "quality int, text binary, metadata binary").toArrow()
    marked = table.column("quality").to_numpy()
    good, poor = np.count_nonzero(marked == 1), np.count_nonzero(marked == 0)
    models = None
    if min(good, poor) >= 5:
        views = tuple(np.frombuffer(b"".join(table.column(c).to_pylist()), np.float32).reshape(len(marked), -1) for c in ("text", "metadata"))
        models = co_train(views, marked)
    flat = (good + 0.5) / (good + poor + 1)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            if models is None:
                columns = [np.full(part.num_rows, flat)] * 3
            else:
                text, metadata = (m.logit(v) for m, v in zip(models[:2], features(part)))
                # both logits contain the prior odds, which count once
                columns = [1 / (1 + np.exp(-x)) for x in (text, metadata, text + metadata - models[2])]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, columns)],
                                             names=["doc_id", "text_score", "metadata_score", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(score, f"doc_id {kind}, text_score double, metadata_score double, score double")
