"""Sharding, toxicity, language, quality, near duplicates and leaks on small tables.

All texts, insults and questions here are made up for the tests.
"""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from postwave.llm import similarity_join, stages
from postwave.llm.decontamination import find_leaks
from postwave.llm.language import identify, language_profiles, text_grams
from postwave.llm.quality import quality
from postwave.llm.sharding import shard_rows
from postwave.llm.similarity_join import near_duplicates
from postwave.llm.toxicity import toxicity
from postwave.llm.words import shingle_sets, words_of

DOCS = "doc_id long, text string, lang string, source string, shard int, n int"
ENGLISH = "the river runs through old green valleys where many people walk every quiet morning".split()
GERMAN = "der fluss zieht durch alte grüne täler wo viele menschen jeden ruhigen morgen spazieren".split()


def _docs(spark, texts, lang="en"):
    """Rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, "s", 7, 7) for i, t in enumerate(texts)], DOCS)


def _prose(rnd, words, n):
    return " ".join(rnd.choices(words, k=n))


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "word"), (4, "word"), (None, "no id"), (5, "x" * 200_000), (6, "12 34 !!")]
    return spark.createDataFrame([(i, t, None, None, 1, 1) for i, t in rows], DOCS)


def test_word_hashes_follow_texts():
    texts = ["a b", None, "A  b\tc", "", "b" * 3_000_000 + " a", "a"]
    words = words_of(pa.array(texts))
    assert words.begins.tolist() == [0, 2, 2, 5, 5, 7, 8]
    h = words.hashes.tolist()
    assert h[0] == h[2] == h[6] == h[7] and h[1] == h[3] and len(set(h)) == 4


def test_shards_are_balanced_gapless_and_stable(spark, odd):
    docs = _docs(spark, ["t"] * 1003)
    rows = shard_rows(docs, 8).collect()
    counts = Counter(r.shard for r in rows)
    assert len(counts) == 8 and max(counts.values()) - min(counts.values()) == 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in counts.items())
    loose = [{r.doc_id: r.shard for r in shard_rows(docs, n, load_factor=1.25).collect()} for n in (8, 9)]
    assert max(Counter(loose[0].values()).values()) <= 157
    assert sum(loose[0][i] != loose[1][i] for i in loose[0]) < 400  # rehashing would move about 890
    assert shard_rows(odd, 3).count() == 8 and shard_rows(odd.limit(0), 3).count() == 0


def test_toxicity_finds_inflected_insults(spark, odd):
    rnd = random.Random(5)
    texts = [_prose(rnd, ENGLISH, 60) + (f" grumblo{rnd.choice(['st', 'rd', 'x'])} " if i % 4 == 0 else " ") + _prose(rnd, ENGLISH, 60) for i in range(240)]
    docs = _docs(spark, [*texts, "a fine day", "you grumblozz"])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(240)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity(docs, labels).collect()}
    assert scores[241] > 0.3 > scores[240] and all((scores[i] > 0.3) == (i % 4 == 0) for i in range(240))
    assert all(0 <= r.score <= 1 for r in toxicity(odd, labels).collect())
    assert {r.score for r in toxicity(docs, labels.limit(0)).collect()} == {0.5}


def test_toxicity_is_the_same_with_a_joined_model(spark, odd):
    rnd = random.Random(8)
    texts = [_prose(rnd, ENGLISH, 30) + (f" Zürnblo{rnd.choice(['st', 'rd', 'x'])}!" if i % 3 == 0 else "") for i in range(90)]
    docs = _docs(spark, [*texts, texts[0], None, "", "...", "qqq"])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(90)], "doc_id long, toxic int")
    for table in (docs, odd, odd.limit(0)):
        sent, joined = (sorted(toxicity(table, labels, most_sent=n).collect(), key=repr) for n in (1_000_000, -1))
        assert [r.doc_id for r in sent] == [r.doc_id for r in joined]
        assert [(r.evidence, r.score) for r in joined] == [pytest.approx((r.evidence, r.score)) for r in sent]


def test_languages_and_texts_without_letters(spark, odd):
    rnd = random.Random(6)
    english, german = ([_prose(rnd, words, 40) for _ in range(20)] for words in (ENGLISH, GERMAN))
    known = _docs(spark, english, "en").union(_docs(spark, german, "de"))
    profiles = language_profiles(known)
    got = [r.lang_pred for r in identify(_docs(spark, ["people walk in the valleys", "viele menschen spazieren", "12 !", None]), profiles).collect()]
    assert got == ["en", "de", "und", "und"]
    assert Counter(r.lang_pred for r in identify(odd, profiles).collect())["und"] == 4
    assert {r.lang_pred for r in identify(known, language_profiles(known.limit(0))).collect()} == {"und"}


def test_quality_learns_from_text_and_survives_odd_rows(spark, odd):
    rnd = random.Random(7)
    texts = [_prose(rnd, ENGLISH, 50) if i % 3 else "%%% " * 40 + "spam spam" for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 300, 2)], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in quality(_docs(spark, texts), labels).collect()}
    assert all((got[i] > 0.5) == (i % 3 > 0) for i in range(300))
    assert quality(odd, labels).count() == 8


def _components_by_hand(texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 75 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    return [(i, len(s), r) for i, (s, r) in enumerate(zip(sets, root))]


@pytest.mark.parametrize("tile", [1000, 3])
def test_near_duplicates_equal_brute_force(spark, odd, tile, monkeypatch):
    monkeypatch.setattr(similarity_join, "_TILE", tile)
    rnd = random.Random(8)
    words = [f"w{i}" for i in range(400)]
    passage = rnd.choices(words, k=40)
    texts = [None, "", "Two words", "two WORDS", "two  words x"]
    for _ in range(6):
        base = rnd.choices(words, k=60) + passage
        for _ in range(8):  # a chain of growing edits, linked step by step
            base = base[:]
            base[rnd.randrange(len(base))] = rnd.choice(words)
            texts.append(" ".join(base))
    texts += [" ".join(passage + rnd.choices(words, k=n)) for n in range(0, 24, 2)] + texts[-2:]
    got = sorted(tuple(r) for r in near_duplicates(_docs(spark, texts)).collect())
    assert got == _components_by_hand(texts)


def test_texts_are_compared_only_where_a_link_is_possible(spark, monkeypatch):
    compared = []

    def links(docs, sets, pairs, percent, exact=similarity_join._links):
        compared.append(pairs.count())
        return exact(docs, sets, pairs, percent)

    monkeypatch.setattr(similarity_join, "_links", links)
    rnd = random.Random(9)
    passage = " ".join(f"p{i}" for i in range(40))
    texts = [f"{passage} " + " ".join(f"w{rnd.randrange(10**6)}" for _ in range(120)) for _ in range(30)]
    texts.append(texts[0] + " end")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(_docs(spark, texts)).collect()}
    assert got == {i: i % 30 for i in range(31)}
    assert sum(compared) <= 1


def test_near_duplicates_of_odd_rows(spark, odd):
    got = Counter(tuple(r) for r in near_duplicates(odd).collect())
    assert got == Counter([(1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (4, 1, 4), (None, 1, None), (5, 1, 5), (6, 1, 6)])
    assert near_duplicates(odd.limit(0)).count() == 0


def test_leaks_with_other_numbers_and_names(spark, odd):
    question = "A farmer named Alice has 12 apples and gives 5 of them to her friend Bob, so how many apples does Alice keep?"
    items = spark.createDataFrame([(1, question), (2, None), (3, ""), (None, question)], "item_id long, text string")
    other = question.replace("Alice", "Carol").replace("Bob", "Dan").replace("12", "31")
    mixed = question.replace("Alice has", "Carol has").replace("12", "Erin").replace("named Carol", "named Eve")
    texts = [f"Some text before. {question} And after.", f"Once more: {other}", "A farmer has many apples and keeps them.", None, mixed]
    got = {(r.doc_id, r.item_id) for r in find_leaks(_docs(spark, texts), items).collect()}
    assert {(0, 1), (1, 1)} <= got and not {d for d, _ in got} & {2, 3}
    assert find_leaks(odd, items).count() == 0 and find_leaks(odd, items.limit(0)).count() == 0


def test_leaks_in_other_case(spark):
    question = "On Monday Alice and Bob drive 12 km from Gießen to Marburg with Carol, then Dan and Erin take the same straße back, so how far is it?"
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    texts = [f"before {question.lower()} after", f"BEFORE {question.upper()} AFTER", question.title(), "On Monday we drive from Marburg to the sea."]
    got = {r.doc_id: (r.coverage, r.consistency) for r in find_leaks(_docs(spark, texts), items).collect()}
    assert got == {i: (1.0, 1.0) for i in range(3)}


def test_each_copy_of_a_question_is_judged_for_itself(spark):
    question = ("On Monday Alice had 12 red apples and 7 pears in her basket, then Bob took 5 apples and 3 pears away "
                "to Carol, so how many pieces of fruit were left for Alice to eat on Tuesday?")
    other = question.replace("Alice", "Erin").replace("Bob", "Finn").replace("12", "40").replace("7", "19").replace("5", "8")
    short = "how deep is lake Bonzo now"
    items = spark.createDataFrame([(1, question), (2, short), (3, "why not")], "item_id long, text string")
    texts = [" ".join(question.split()[:16]) + f" ... {other}", f"Some ask {short} and why not.", "how deep is that lake now", "why not"]
    got = {(r.doc_id, r.item_id) for r in find_leaks(_docs(spark, texts), items).collect()}
    assert got == {(0, 1), (1, 2), (3, 3)}


def test_letters_beyond_the_basic_plane_are_letters(spark):
    assert len(text_grams(pa.array(["\U00020020"]))[1]) == len(text_grams(pa.array(["a"]))[1]) > 0


def test_stages_tell_documents_apart_by_id_and_text(spark, workdir):
    rnd = random.Random(9)
    clean = [_prose(rnd, ENGLISH, 60) for _ in range(240)]
    toxic = [f"{text} grumblost" for text in clean]
    labelled = [(i, toxic[i] if i % 4 == 0 else clean[i]) for i in range(240)]
    question = "how many of the nine wooden boats on the lake did the old ferryman paint before the winter came"
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(240)], "doc_id long, toxic int").write.parquet(f"{workdir}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")

    def kept(stage, rows):
        docs = spark.createDataFrame([(i, t, "en", "s", 7, 7) for i, t in rows], DOCS)
        out = stage(spark, docs, workdir)
        assert out.columns == docs.columns
        return Counter((r.doc_id, r.text) for r in out.collect())

    a, b, c, d = (_prose(rnd, ENGLISH, 50) for _ in range(4))
    bad = f"{b} grumblost"
    got = kept(stages.drop_toxic, [*labelled, (None, a), (None, bad), (900, c), (900, bad)])
    assert got[None, a] == got[900, c] == 1 and not got[None, bad] and not got[900, bad]
    assert kept(stages.drop_unknown_language, [(1, a), (1, "12 !"), (None, b), (None, None)]) == Counter([(1, a), (None, b)])
    # copies with one id, without id, and of another text's id
    rows = [(5, a), (5, a), (6, a), (6, b), (None, a), (None, c), (None, c), (7, d), (8, None), (8, None), (8, "")]
    assert kept(stages.drop_near_duplicates, rows) == Counter([(5, a), (6, b), (None, c), (7, d), (8, None), (8, "")])
    leak = f"{a} {question} {b}"
    assert kept(stages.drop_benchmark_leaks, [(1, a), (1, leak), (None, b), (None, leak)]) == Counter([(1, a), (None, b)])
