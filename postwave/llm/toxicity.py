"""Toxicity scores from two class-conditional Kneser-Ney letter models.

One model learns how toxic documents spell their words, the other how ordinary
documents do.  Both give a letter a probability after the letters before it in
its word and share one set of backoff counts, so an expression that neither
class shows often is judged alike by both and only the classes' own habits
tell them apart.  A document is as toxic as its worst word: the highest
difference of log-likelihood per letter.

Letters rather than words carry the models because insults are inflected and
misspelt.  A model of proven size goes to every task.  A larger one stays a
table, which the corpus's distinct words are joined with; both ways give the
same scores.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postwave.llm.words import PUNCTUATION, Words, text_buffer, text_slices, words_of
from postwave.operators.joins import join_small
from postwave.session import checkpoint_root

#: Letters (UTF-8 bytes) of a run; more do not fit a packed number.
ORDER = 8
DISCOUNT = 0.75
_WORD_START, _WORD_END = 1, 2
#: Parts into which the documents that hold one word are dealt, as some words stand in most.
_SALTS = 32


class LetterModel(NamedTuple):
    """Log-likelihood ratio (toxic over ordinary) of the last letter of every run
    seen in training, given those before it."""

    grams: np.ndarray
    ratios: np.ndarray


def toxicity(docs: DataFrame, labels: DataFrame, min_count: int = 2, most_sent: int = 2_000_000,
             key: str = "doc_id") -> DataFrame:
    """Score every whole text of ``docs(doc_id, text)`` by what ``labels(doc_id, toxic)`` marks.

    Returns ``doc_id, evidence, score``: the evidence of the worst word and
    the probability of being toxic.  Another column of ``docs`` named by ``key``
    stands in the result instead of ``doc_id``, where ids do not tell rows apart.  Two thirds of the labelled documents
    train the models and the others calibrate the score.  Labels without id or
    value are ignored, an id labelled both ways counts as toxic, and a text
    that is null or has no words has evidence 0.  Rows repeat as in ``docs``;
    without labels of both kinds every score is the share of toxic labels.
    Letter runs seen fewer than ``min_count`` times are left out.  A model of
    more than ``most_sent`` runs is joined instead of sent to every task.
    """
    checkpoint_root(docs.sparkSession)
    every = docs.select(F.col(key).alias("doc_id"), "text", F.lit(0).alias("toxic"))
    docs = docs.select("doc_id", "text")
    marks = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id")
                   .agg(F.max(F.col("toxic").cast("int")).alias("toxic")))
    marked = join_small(docs, marks, "doc_id")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(3))
    counts = count_runs(marked.where(part != 0), min_count)
    if counts.limit(most_sent + 1).count() <= most_sent:
        table = counts.toArrow()
        model, score = letter_model(*(table.column(c).to_numpy() for c in ("gram", "toxic", "ordinary"))), score_evidence
    else:
        model, score = ratio_table(counts), join_evidence
    intercept, slope = calibrate(score(marked.where(part == 0), model))
    return score(every, model).select(
        F.col("doc_id").alias(key), "evidence", (1 / (1 + F.exp(-(F.lit(intercept) + F.lit(slope) * F.col("evidence"))))).alias("score"))


def letter_grams(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The last ``ORDER`` letters up to each letter of the given words, packed
    into a number, and the word each belongs to.  A word's end counts as a letter."""
    sizes = ends - starts + 2
    begins = np.concatenate([[0], np.cumsum(sizes)])
    word = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(begins[-1]) - begins[word]
    letters = np.zeros(len(word), dtype=np.uint64)
    inner = (place > 0) & (place < sizes[word] - 1)
    letters[inner] = raw[(starts[word] + place - 1)[inner]]
    letters[(letters >= 65) & (letters <= 90)] += np.uint64(32)
    letters[place == 0] = _WORD_START
    letters[begins[1:] - 1] = _WORD_END
    grams = letters.copy()
    for back in range(1, ORDER):
        earlier = np.zeros_like(letters)
        earlier[back:] = letters[:-back]
        earlier[place < back] = 0
        grams |= earlier << np.uint64(8 * back)
    return grams[place > 0], word[place > 0]


def _count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Letter runs of each document's distinct words, added up by class."""
    for part in text_slices(batches):
        words, raw = words_of(part.column("text"), PUNCTUATION), text_buffer(part.column("text"))[0]
        if not len(words.hashes):
            continue
        _, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        doc = np.repeat(np.arange(part.num_rows), np.diff(words.begins))
        doc, which = np.divmod(np.unique(doc * len(first) + which), len(first))
        toxic = part.column("toxic").to_numpy(zero_copy_only=False)[doc] > 0
        grams, word = letter_grams(raw, words.starts[first], words.ends[first])
        grams, at = np.unique(grams, return_inverse=True)
        counts = [np.bincount(at, np.bincount(which[c], minlength=len(first))[word]).astype(np.int64)
                  for c in (toxic, ~toxic)]
        yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), *map(pa.array, counts)],
                                         names=["gram", "toxic", "ordinary"])


def count_runs(marked: DataFrame, min_count: int) -> DataFrame:
    """``gram, toxic, ordinary``: in how many words of each class a letter run stands."""
    return (marked.select("text", "toxic")
                  .mapInArrow(_count_grams, "gram long, toxic long, ordinary long")
                  .groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
                  .where(F.col("toxic") + F.col("ordinary") >= min_count).checkpoint())


def letter_model(grams: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> LetterModel:
    """Interpolated Kneser-Ney estimates of both classes, as their log ratios.

    A run that neither class shows has no entry and speaks for neither: both
    would fall back on the shared estimate, and how far each backs off tells
    only how much text it was learned from.
    """
    grams = grams.view(np.uint64)
    order = np.argsort(grams)
    grams, toxic, ordinary = grams[order], toxic[order], ordinary[order]
    contexts, at = np.unique(grams >> np.uint64(8), return_inverse=True)
    shared = _shared_estimate(grams)
    estimates = []
    for count in (toxic, ordinary):
        total, kinds = np.bincount(at, count, len(contexts)), np.bincount(at, count > 0, len(contexts))
        weight = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        own = np.maximum(count - DISCOUNT, 0) / np.maximum(total[at], 1)
        estimates.append(own + weight[at] * shared)
    return LetterModel(grams, np.log(estimates[0] / estimates[1]))


def _shared_estimate(grams: np.ndarray) -> np.ndarray:
    """Of each run's last letter after one letter less of context, from how
    many different letters precede the shorter run in either class."""
    levels = []
    longer = grams
    for length in range(ORDER - 1, 0, -1):
        shorter, counts = np.unique(longer & np.uint64((1 << 8 * length) - 1), return_counts=True)
        levels.append((length, shorter, counts))
        longer = shorter
    estimate = np.full(len(grams), 1 / 256)
    for length, runs, counts in reversed(levels):
        _, at, kinds = np.unique(runs >> np.uint64(8), return_inverse=True, return_counts=True)
        total = np.bincount(at, counts)
        mine = np.searchsorted(runs, grams & np.uint64((1 << 8 * length) - 1))
        estimate = (counts[mine] - DISCOUNT + DISCOUNT * kinds[at][mine] * estimate) / total[at][mine]
    return estimate


def letter_ratios(model: LetterModel, wanted: np.ndarray) -> np.ndarray:
    if not len(model.grams):
        return np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(model.grams, wanted), len(model.grams) - 1)
    return np.where(model.grams[at] == wanted, model.ratios[at], 0.0)


def ratio_table(counts: DataFrame) -> DataFrame:
    """``gram, ratio``: what ``letter_model`` estimates, for any number of runs.

    Runs that differ in their last letter alone are at most 256, so the sums
    over them are small windows.
    """
    def last(run: str, length: int) -> Column:
        return F.col(run).bitwiseAND(F.lit((1 << 8 * length) - 1))

    levels = [counts.select(F.col("gram").alias("run"))]
    for length in range(ORDER - 1, 0, -1):
        levels.append(levels[-1].groupBy(last("run", length).alias("run")).agg(F.count("*").alias("count")).checkpoint())
    alike = Window.partitionBy(F.shiftrightunsigned("run", 8))
    shared = None
    for length, level in enumerate(reversed(levels[1:]), start=1):
        level = level.select("run", "count", F.sum("count").over(alike).alias("total"), F.count("*").over(alike).alias("kinds"))
        level = (level.withColumn("lower", F.lit(1 / 256)) if shared is None else
                 level.withColumn("short", last("run", length - 1)).join(shared, "short"))
        shared = level.select(F.col("run").alias("short"), (
            (F.col("count") - DISCOUNT + DISCOUNT * F.col("kinds") * F.col("lower")) / F.col("total")).alias("lower")).checkpoint()

    alike = Window.partitionBy(F.shiftrightunsigned("gram", 8))

    def estimate(count: str) -> Column:
        total, kinds = F.sum(count).over(alike), F.sum((F.col(count) > 0).cast("int")).over(alike)
        weight = F.when(total > 0, DISCOUNT * kinds / F.greatest(total, F.lit(1))).otherwise(1.0)
        return F.greatest(F.col(count) - DISCOUNT, F.lit(0.0)) / F.greatest(total, F.lit(1)) + weight * F.col("lower")

    return (counts.withColumn("short", last("gram", ORDER - 1)).join(shared, "short")
                  .select("gram", F.log(estimate("toxic") / estimate("ordinary")).alias("ratio")).checkpoint())


def worst_words(raw: np.ndarray, words: Words, model: LetterModel) -> np.ndarray:
    """Per text, the highest log-likelihood ratio per letter of any word."""
    out = np.zeros(len(words.begins) - 1)
    if not len(words.hashes):
        return out
    _, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    grams, word = letter_grams(raw, words.starts[first], words.ends[first])
    evidence = (np.bincount(word, letter_ratios(model, grams)) / np.bincount(word))[which]
    full = np.flatnonzero(np.diff(words.begins))
    out[full] = np.maximum.reduceat(evidence, words.begins[:-1][full])
    return out


def score_evidence(docs: DataFrame, model: LetterModel) -> DataFrame:
    """``doc_id, toxic, evidence`` of every row."""
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 1 << 18):
            texts = part.column("text")
            evidence = worst_words(text_buffer(texts)[0], words_of(texts, PUNCTUATION), model)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("toxic"), pa.array(evidence)],
                                             names=["doc_id", "toxic", "evidence"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", "toxic").mapInArrow(score, f"doc_id {kind}, toxic int, evidence double")


def _distinct_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word of a batch once, with its letter runs."""
    for part in text_slices(batches):
        words, raw = words_of(part.column("text"), PUNCTUATION), text_buffer(part.column("text"))[0]
        hashes, first = np.unique(words.hashes, return_index=True)
        if len(hashes):
            grams, word = letter_grams(raw, words.starts[first], words.ends[first])
            ends = np.append(0, np.cumsum(np.bincount(word))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.ListArray.from_arrays(ends, grams.view(np.int64))],
                                             names=["word", "grams"])


def _words_by_text(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct words."""
    for part in text_slices(batches):
        words = words_of(part.column("text"), PUNCTUATION)
        found = pa.table({"at": np.repeat(np.arange(part.num_rows), np.diff(words.begins)), "word": words.hashes.view(np.int64)})
        found = found.group_by(["at", "word"]).aggregate([]).combine_chunks()
        yield from found.select(["word"]).append_column("content", part.column("content").take(found["at"].combine_chunks())).to_batches()


def join_evidence(docs: DataFrame, ratios: DataFrame) -> DataFrame:
    """As ``score_evidence``, with a model that stays a table.

    Every distinct word of the corpus is scored once.  Equal texts are alike,
    so two hashes of the text stand for its rows.
    """
    words = docs.select("text").mapInArrow(_distinct_words, "word long, grams array<long>").dropDuplicates(["word"])
    scores = (words.select("word", F.explode("grams").alias("gram")).join(ratios, "gram", "left")
                   .groupBy("word").agg(F.avg(F.coalesce("ratio", F.lit(0.0))).alias("evidence"))
                   .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1)))))
    content = F.struct(F.xxhash64("text").alias("a"), F.hash("text").alias("b"))
    docs = docs.withColumn("content", content)
    worst = (docs.select("text", "content").mapInArrow(_words_by_text, "word long, content struct<a: long, b: int>")
                 .withColumn("salt", F.pmod("content.a", F.lit(_SALTS)).cast("int")).join(scores, ["word", "salt"])
                 .groupBy("content").agg(F.max("evidence").alias("evidence")))
    return docs.join(worst, "content", "left").select("doc_id", "toxic", F.coalesce("evidence", F.lit(0.0)).alias("evidence"))


def calibrate(scored: DataFrame) -> tuple[float, float]:
    """Intercept and slope of a logistic curve from evidence to probability,
    fitted to counts per hundredth of evidence."""
    bins = (scored.groupBy(F.round(F.least(F.greatest("evidence", F.lit(-20.0)), F.lit(20.0)), 2).alias("x"))
                  .agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).toPandas())
    x, n, toxic = (bins[c].to_numpy(dtype=float) for c in ("x", "n", "toxic"))
    share = (toxic.sum() + 0.5) / (n.sum() + 1)
    weights = np.array([np.log(share / (1 - share)), 0.0])
    if not 0 < toxic.sum() < n.sum():
        return float(weights[0]), 0.0
    design = np.stack([np.ones_like(x), x], axis=1)
    ridge = np.diag([1e-6, 1e-2])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (toxic - n * p) - ridge @ weights
        step = np.linalg.solve((design * (n * p * (1 - p))[:, None]).T @ design + ridge, slope)
        weights += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0]), float(weights[1])
