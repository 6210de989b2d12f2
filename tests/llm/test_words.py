"""Word and shingle hashes of long columns take little memory beside the text."""

import tracemalloc

import numpy as np
import pyarrow as pa

from postwave.llm import language
from postwave.llm.language import text_grams
from postwave.llm.similarity_join import often_used
from postwave.llm.words import shingle_sets, words_of


def test_hashing_words_takes_bounded_temporary_memory():
    texts = pa.array(["some made-up words " * 50] * 1100)  # about 1 MB
    words_of(texts.slice(0, 1))
    tracemalloc.start()
    try:
        found = words_of(texts)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(found.hashes) == 1100 * 150 and len(set(found.hashes.tolist())) == 3
    assert most < 20e6, most


def test_counting_shared_shingles_takes_the_same_memory_for_any_number():
    shared = "these made-up words stand in many texts"
    texts = pa.array([" ".join(map(str, range(k * 10_000, (k + 1) * 10_000))) + (f" {shared}" if k % 30 == 0 else "") for k in range(300)])
    batch = pa.RecordBatch.from_arrays([texts], names=["text"])
    list(often_used([batch.slice(0, 1)]))
    tracemalloc.start()
    try:
        found = [place for part in often_used([batch]) for place in part.column("place").to_pylist()]
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    wanted = next(shingle_sets(pa.array([shared]))) >> np.uint64(40)
    assert set(wanted.tolist()) <= set(found) and len(found) < 10
    assert most < 40e6, most  # three million hashes alone take 24 MB, and joining them as much again


def test_letter_grams_do_not_depend_on_how_many_texts_are_held(monkeypatch):
    texts = pa.array(["made-up words", None, "12 !", "", " of ß and É", "some", "texts "] * 3)
    whole = text_grams(texts)
    monkeypatch.setattr(language, "_SLICE", 10)
    assert all(map(np.array_equal, whole, text_grams(texts)))


def test_letter_grams_take_bounded_temporary_memory():
    texts = pa.array(["some made-up words " * 50] * 1100)  # about 1 MB
    text_grams(texts.slice(0, 1))
    tracemalloc.start()
    try:
        text_grams(texts)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 60e6, most
