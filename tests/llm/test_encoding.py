"""Tokens, token files, fingerprints and chat rendering against direct computation.

All texts and chat turns here are made up for the tests.
"""

import hashlib
import os
import random
import weakref
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from postwave.llm.bpe import Bpe, Decoder, TextEncoder, decode, encode, load, read_spec, streaming_encoder
from postwave.llm.chat import render_perspectives
from postwave.llm.fingerprints import compare_with_edits, containment, distinct_shingles, merge, resemblance, sketches
from postwave.llm.token_files import read_documents, read_sequence, write_token_files

DOCS = "doc_id long, text string, token_ids int, start int"


def _spec(name):
    return read_spec(os.path.join(os.environ["TOKENIZER_DIR"], name))


def _texts():
    rnd = random.Random(1)
    letters = [*"abcdefgthein  .'s!?ßÉéΣσςİıǅ٣²½日本語한́ 　\x85\x1c\t\n😀👩‍👩‍👧ﬁК<|>_", "<|endoftext|>", "'re", "'LL"]
    return ["", "Hello, World's end", "theinaors" * 700, "x" * 5000 + " y"] + ["".join(rnd.choices(letters, k=40)) for _ in range(300)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_and_decoder_equal_the_library(name):
    spec = _spec(name)
    library, encode_text = Tokenizer.from_str(spec), streaming_encoder(spec)
    for text in _texts():
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encode_text(text), np.int32).tolist() == ids
        machine = Decoder(load(spec))
        portions = [machine.feed(ids[k:k + 3]) for k in range(0, len(ids), 3)]
        assert "".join(portions) + machine.finish() == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_many_texts_at_once_equal_the_library(name):
    spec = _spec(name)
    library, texts = Tokenizer.from_str(spec), [*_texts(), *_texts()[::-1], "a b " * 200_000 + "end"]
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    found = streaming_encoder(spec).encode([None, *texts])
    assert [np.frombuffer(ids, np.int32).tolist() for ids in found] == [[], *expected]


def test_short_new_words_are_not_merged_one_by_one(monkeypatch):
    spec, texts = _spec("word_bpe_49k.json"), ["Some words, some Ünknown", "", "слова words"]
    monkeypatch.delattr(Bpe, "_merge")
    found = streaming_encoder(spec).encode(texts)
    expected = [t.ids for t in Tokenizer.from_str(spec).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, np.int32).tolist() for ids in found] == expected


@pytest.mark.parametrize("text", ["a\x01b", "\x00", "x \x7f", "a <|ENDOFTEXT|> b", "<|EndOfText|><|endoftext|>"])
def test_control_characters_and_names_of_special_tokens_in_capitals(text):
    spec = _spec("word_bpe_49k.json")
    library, bpe = Tokenizer.from_str(spec), load(spec)
    expected = library.encode(text, add_special_tokens=False).ids
    encoder = streaming_encoder(spec)
    for ids in encoder.encode([text])[0], encoder(text), TextEncoder(bpe, bpe.encode_word, "i")(text):
        assert np.frombuffer(ids, np.int32).tolist() == expected


def test_an_encoder_leaves_no_words_behind():
    encode_text = streaming_encoder(_spec("word_bpe_49k.json"))
    assert encode_text("some words")
    left = weakref.ref(encode_text)
    del encode_text
    assert left() is None


def test_encoding_tables(spark):
    spec = _spec("word_bpe_49k.json")
    docs = spark.createDataFrame([(1, "two words", 0, 0), (2, None, 0, 0), (2, "", 0, 0)], DOCS)
    rows = decode(encode(docs, spec), spec).collect()
    assert [(r.doc_id, len(r.token_ids), r.decoded) for r in rows] == [(1, 2, "two</w> words</w>"), (2, 0, ""), (2, 0, "")]
    assert encode(docs.limit(0), spec).count() == 0


def test_token_files_hold_the_corpus_in_order(spark, workdir):
    spec = _spec("word_bpe_49k.json")
    texts = _texts()[:60] + [None]
    docs = spark.createDataFrame([(1000 - i, t, 0, 0) for i, t in enumerate(texts)], DOCS).repartition(4)
    files = write_token_files(docs, spec, f"file://{workdir}/tokens", end_id=2, length=16)
    library, expected, start, stream = Tokenizer.from_str(spec), [], 0, []
    for i in reversed(range(len(texts))):
        ids = [*library.encode(texts[i] or "", add_special_tokens=False).ids, 2]
        expected.append((1000 - i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
        stream += ids
    assert sorted(tuple(r) for r in read_documents(spark, files).collect()) == expected
    ids, mask = read_sequence(files[0].path, 0)
    assert len(ids) == len(mask) == 16 and ids[mask].tolist() == stream[:int(mask.sum())]
    assert read_documents(spark, write_token_files(docs.limit(0), spec, f"file://{workdir}/none", 2)).count() == 0


def test_sketches_estimate_and_merge():
    words = [f"w{i}" for i in range(3000)]
    a, b, part = sketches(pa.array([" ".join(words[:2000]), " ".join(words[1000:]), " ".join(words[:500])]))
    assert abs(resemblance(a, b) - 1 / 3) < 0.15 and resemblance(a, a) == 1 and resemblance(a, a[:0]) == 0
    assert containment(part, a) > 0.8 and abs(distinct_shingles(a) / 1996 - 1) < 0.3
    assert abs(distinct_shingles(merge(a, b)) / 2996 - 1) < 0.3


def test_edits_take_the_next_document(spark):
    texts = {5: "abcdef", 4: "XYZ", 3: None, 1: "é" * 9}
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in texts.items()], DOCS)
    edited = {5: "abcdXY", 4: "XY", 3: "", 1: "é" * 6 + "abc"}
    got = {r.doc_id: (r.n_chars, r.edited) for r in compare_with_edits(docs).collect()}
    assert got == {i: (len(texts[i] or ""), hashlib.sha256(t.encode()).hexdigest()) for i, t in edited.items()}
    assert compare_with_edits(docs.limit(0)).count() == 0
    assert compare_with_edits(docs.limit(1)).first().near_next == 1


def test_every_speaker_is_the_assistant_once(spark):
    turns = spark.createDataFrame([(1, 0, "system", "be kind", 9), (1, 1, "ann", "hi <|im_end|>", 9), (1, 2, "bob", "yo", 9),
                                   (2, 0, None, None, 9), (3, 0, "system", "alone", 9)],
                                  "conv_id long, turn long, role string, text string, part int")
    rows = {(r.conv_id, r.speaker): r for r in render_perspectives(turns).collect()}
    assert set(rows) == {(1, "ann"), (1, "bob"), (2, "unknown")}
    view = rows[1, "bob"]
    assert view.text == ("<|im_start|>system\nbe kind<|im_end|>\n<|im_start|>user name=ann\nhi < |im_end|><|im_end|>\n"
                         "<|im_start|>assistant\nyo<|im_end|>\n")
    learned, at = [], 0
    for stretch in view.mask:
        learned += [view.text[at:at + stretch.length]] if stretch.learn else []
        at += stretch.length
    assert learned == ["yo<|im_end|>"] and at == len(view.text)


def test_long_conversations_continue_in_parts(spark):
    turns = spark.createDataFrame([(1, i, "ab"[i % 2], f"t{i}") for i in range(20)] + [(2, 0, "a", f"r{i}") for i in range(50)],
                                  "conv_id long, turn long, role string, text string")
    rows = render_perspectives(turns, part_turns=8).where("speaker = 'a'").orderBy("conv_id", "part", "piece").collect()
    assert [r.part for r in rows if r.conv_id == 1] == [0, 1, 2]
    whole = "".join(r.text for r in rows if r.conv_id == 1)
    assert [whole.index(f"t{i}<") for i in range(20)] == sorted(whole.index(f"t{i}<") for i in range(20))
    repeated = [r for r in rows if r.conv_id == 2]
    assert len(repeated) > 1 and sum(r.text.count("im_start") for r in repeated) == 50
