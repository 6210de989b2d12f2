"""Language identification by rank-order profiles of letter n-grams.

A language's profile is the list of its most frequent n-grams in order.  A
document's own list is compared with each: every n-gram costs the distance
between its two ranks, or the profile's length if the language lacks it, and
the language with the least total wins.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postwave.llm.words import text_slices

PROFILE_SIZE = 300
LONGEST = 3
UNDETERMINED = "und"

#: Bits of a letter in a packed n-gram; letters beyond the basic plane share codes.
_LETTER_BITS = 16
_GRAM_BITS = LONGEST * _LETTER_BITS
_SPACE = 0x20
#: Bytes of text whose n-grams are held at a time; each takes some hundred bytes of memory.
_SLICE = 1 << 18


@functools.cache
def _letter_table() -> np.ndarray:
    """For each character: its lower-case letter, or a space if it is no letter."""
    def code(c: str) -> int:
        low = ord(c.lower()[0]) & 0xFFFF
        return _SPACE if not c.isalpha() else low if low != _SPACE else _SPACE + 1  # no letter has that code
    return np.fromiter(map(code, map(chr, range(0x110000))), dtype=np.int64, count=0x110000)


def text_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-grams of every text with their counts: owner, n-gram, count.

    N-grams have one to ``LONGEST`` letters; a space stands for whatever parts
    words and occurs only at an n-gram's ends.  Sorted by owner and n-gram.
    """
    found = [(np.empty(0, np.int64),) * 3]
    first, lead = 0, np.empty(0, np.int64)
    for part in text_slices([pa.RecordBatch.from_arrays([texts], names=["text"])], _SLICE):
        owner, grams, counts, lead = _grams_after(lead, part.column("text"))
        found.append((owner + first, grams, counts))
        first += part.num_rows
    owner, grams, counts = map(np.concatenate, zip(*found))
    return owner, grams, counts


def _grams_after(lead: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``text_grams`` of texts that follow others, whose last space is ``lead``, and their own last space."""
    texts = [f" {t} " if t else " " for t in texts.to_pylist()]
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letters = _letter_table()[points]
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    keep = letters != _SPACE
    keep[1:] |= keep[:-1]  # one space is left of several
    letters, owner = np.append(lead, letters[keep]), np.append(np.zeros_like(lead), owner[keep])
    gap = letters == _SPACE
    # texts that begin with a letter right after another text's end are parted by that end's space
    found = [((owner << _GRAM_BITS) | letters)[~gap]]
    for length in range(2, LONGEST + 1):
        n = len(letters) - length + 1
        if n <= 0:
            break
        gram = owner[length - 1:] << _GRAM_BITS
        whole = ~gap[length - 1:] | ~gap[:n]
        for k in range(length):
            gram |= letters[k:k + n] << (_LETTER_BITS * (length - 1 - k))
        for inner in range(1, length - 1):
            whole &= ~gap[inner:inner + n]
        found.append(gram[whole])
    grams = np.sort(np.concatenate(found))
    first = np.flatnonzero(np.diff(grams, prepend=-1))
    counts = np.diff(np.append(first, len(grams)))
    grams = grams[first]
    return grams >> _GRAM_BITS, grams & ((1 << _GRAM_BITS) - 1), counts, letters[-1:]


def top_ranks(owner: np.ndarray, grams: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Keep each text's ``size`` most frequent n-grams with their ranks; ties go by n-gram."""
    order = np.argsort((owner << 40) - counts, kind="stable")
    owner, grams = owner[order], grams[order]
    rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
    keep = rank < size
    return owner[keep], grams[keep], rank[keep]


def language_profiles(docs: DataFrame, size: int = PROFILE_SIZE, docs_per_language: int = 10_000) -> dict[str, np.ndarray]:
    """Each language's n-grams in order of frequency, from ``docs(doc_id, text, lang)``.

    Rows without text or language teach nothing.  A language with more than
    ``docs_per_language`` documents is learned from about that many, which the
    hash of their ids picks.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for part in text_slices(batches, 1 << 20):
            langs = np.array(part.column("lang").to_pylist(), dtype=object)
            owner, grams, counts = text_grams(part.column("text"))
            for lang in set(langs):
                mine = (langs == lang)[owner]
                known = total.get(lang, (grams[:0], counts[:0]))
                kinds, at = np.unique(np.append(known[0], grams[mine]), return_inverse=True)
                total[lang] = kinds, np.bincount(at, np.append(known[1], counts[mine])).astype(np.int64)
        for lang, (grams, counts) in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)],
                                             names=["lang", "gram", "n"])

    docs = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    share = docs.groupBy("lang").agg((F.lit(docs_per_language) / F.count("*")).alias("_share"))
    picked = docs.join(F.broadcast(share), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.col("_share") * (1 << 20))
    counts = (picked.select("text", "lang")
                  .mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = counts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= size).orderBy("lang", "rank").collect()
    profiles: dict[str, list[int]] = {}
    for row in rows:
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return {lang: np.array(grams, dtype=np.int64) for lang, grams in profiles.items()}


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], size: int = PROFILE_SIZE) -> DataFrame:
    """Predict the language of every whole text of ``docs(doc_id, text)``.

    Returns ``doc_id, lang_pred, score``.  The score is the margin by which the
    nearest profile beats the mean distance, from 0 to 1.  A text that is null
    or has no letter, and any text where there is no profile, is ``und`` with
    score 0.  Equal distances go to the language first in the alphabet; rows
    repeat as in ``docs``.
    """
    langs = sorted(profiles)
    known = np.unique(np.concatenate([profiles[x] for x in langs])) if langs else np.empty(0, np.int64)
    ranks = np.full((len(known) + 1, len(langs)), -1, dtype=np.int64)
    for k, lang in enumerate(langs):
        ranks[np.searchsorted(known, profiles[lang]), k] = np.arange(len(profiles[lang]))

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 1 << 20):
            owner, grams, rank = top_ranks(*text_grams(part.column("text")), size)
            names, scores = np.full(part.num_rows, UNDETERMINED, dtype=object), np.zeros(part.num_rows)
            if len(owner) and langs:
                at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
                theirs = ranks[np.where(known[at] == grams, at, len(known))]
                cost = np.where(theirs < 0, size, np.abs(theirs - rank[:, None]))
                starts = np.flatnonzero(np.diff(owner, prepend=-1))
                total = np.add.reduceat(cost, starts, axis=0)
                share = total / (size * np.diff(np.append(starts, len(owner))))[:, None]
                names[owner[starts]] = np.array(langs, dtype=object)[share.argmin(axis=1)]
                scores[owner[starts]] = np.clip(1 - share.min(axis=1), 0, 1)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names.tolist(), pa.string()), pa.array(scores)],
                                             names=["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")
