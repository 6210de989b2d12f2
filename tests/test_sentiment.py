import pytest
from pyspark.sql import functions as F

from postwave.operators.sentiment import post_sentiment, sentence_classes, sentence_table, summarize_classes

ARITHMETIC = [
    ([], -1.0, -1.0, -1, -999),
    ([(0, 10)], 0.0, 0.0, 0, -999),
    ([(0, 10), (1, 10)], 0.5, 0.5, 0, 0),
    ([(1, 5)], 1.0, 1.0, 1, 1),
    ([(2, 99), (1, 1)], 1.99, 1.5, 2, 1),
    ([(1, 10), (3, 30)], 2.5, 2.0, 3, 2),
    ([(4, 10), (0, 10)], 2.0, 2.0, 4, 2),
    ([(3, 8)], 3.0, 3.0, 3, 3),
    ([(4, 7)], 4.0, 4.0, 4, 4),
]


def test_weighted_mean_main_score(spark):
    rows = []
    for key, (sentences, *_rest) in enumerate(ARITHMETIC):
        if not sentences:
            rows.append((key, None, None, None))
        for pos, (klass, length) in enumerate(sentences):
            rows.append((key, pos, length, klass))
    df = spark.createDataFrame(rows, "status_id long, pos int, length int, class int")
    got = {r.status_id: r for r in summarize_classes(df).collect()}
    for key, (_s, weighted, mean, main, score) in enumerate(ARITHMETIC):
        r = got[key]
        assert r.weighted == pytest.approx(weighted)
        assert r.mean == pytest.approx(mean)
        assert (r.main, r.score) == (main, score)


def _lexicon(spark):
    # Made-up word list for the tests.
    return spark.createDataFrame([("awful", -3), ("terrible", -3), ("bad", -3), ("crash", -2),
                                  ("good", 3), ("great", 3), ("love", 3), ("not good", -4)],
                                 "word string, valence int")


def test_sentences_and_lengths(spark):
    df = spark.createDataFrame([(1, "..Hi there!! ok? a.b\U0001F600 "), (2, None), (3, " \t")],
                               "status_id long, text string")
    rows = [(r.status_id, r.pos, r.sentence, r.length) for r in sentence_table(df).orderBy("status_id", "pos").collect()]
    assert rows == [(1, 0, "Hi there!!", 10), (1, 1, "ok?", 3), (1, 2, "a.", 2), (1, 3, "b\U0001F600", 3)]


def test_classes_use_words_and_pairs(spark):
    df = spark.createDataFrame([(1, "Great, LOVE it! Not good. Awful terrible crash. Meh")],
                               "status_id long, text string")
    got = [(r.pos, r.valence, r["class"]) for r in sentence_classes(df, _lexicon(spark)).orderBy("pos").collect()]
    # "not good" matches the pair (-4) and "good" alone (+3).
    assert got == [(0, 6, 4), (1, -1, 1), (2, -8, 0), (3, 0, 2)]


def test_post_scores_cover_blank_posts(spark):
    df = spark.createDataFrame([(1, "Good start."), (2, " \t\n"), (3, None), (4, "Awful terrible crash!")],
                               "status_id long, text string")
    got = {r.status_id: (r.weighted, r.score) for r in post_sentiment(df, _lexicon(spark)).collect()}
    assert got == {1: (3.0, 3), 2: (-1.0, -999), 3: (-1.0, -999), 4: (0.0, -999)}
