"""Sentence-level sentiment: sentences, lexicon valence, classes and the
per-post score.

Sentences are classed by the summed valence of their lexicon words and
two-word phrases; a post's score is the length-weighted mean class, floored
into 0 to 4, with -999 for unknown.  Everything after the per-status
de-duplication stays partitioned by ``status_id``: explodes are narrow, the
lexicon is broadcast, and the per-sentence and per-status aggregates need no
further exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwave.functions.text import sentences as sentence_array
from postwave.functions.text import terms_of_words, utf16_length, words
from postwave.operators.joins import join_small

UNKNOWN_SCORE = -999


def sentence_table(posts: DataFrame, text: str = "text", key: str = "status_id") -> DataFrame:
    """One row per kept sentence: ``key, pos, sentence, length`` (UTF-16 units)."""
    return (posts.select(key, F.posexplode(sentence_array(text)).alias("pos", "sentence"))
                 .select(key, F.col("pos").cast("int").alias("pos"), "sentence",
                         utf16_length("sentence").alias("length")))


def valence_class(v: Column) -> Column:
    """Class 0 (very negative) to 4 (very positive) of a valence sum."""
    return (F.when(v <= -4, 0).when(v < 0, 1).when(v == 0, 2).when(v < 4, 3).otherwise(4)
             .cast("int"))


def _terms(df: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """One row per word or word pair of ``text`` (a null row when none)."""
    with_words = df.select(*keep, words(text).alias("_words"))
    return with_words.select(*keep, F.explode_outer(terms_of_words(F.col("_words"))).alias("word"))


def term_valence(units: DataFrame, text: str, keys: list[str], lexicon: DataFrame) -> DataFrame:
    """Sum of lexicon valences over the words and word pairs of ``text`` per
    unit (``keys``), with ``matched`` occurrences.  Units without a match get
    0 and 0, and units with null text are kept."""
    joined = join_small(_terms(units, text, keys), lexicon, "word", "left")
    return joined.groupBy(*keys).agg(
        F.coalesce(F.sum("valence"), F.lit(0)).cast("int").alias("valence"),
        F.count("valence").cast("int").alias("matched"))


def sentence_classes(posts: DataFrame, lexicon: DataFrame, text: str = "text",
                     key: str = "status_id", keep_empty: bool = False) -> DataFrame:
    """Classed sentences: ``key, pos, sentence, length, valence, class``.

    With ``keep_empty`` a post without sentences keeps one row whose
    sentence columns are null, so that per-post results can cover it
    without a join back to the posts.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    sents = (posts.select(key, explode(sentence_array(text)).alias("pos", "sentence"))
                  .select(key, F.col("pos").cast("int").alias("pos"), "sentence",
                          utf16_length("sentence").alias("length")))
    terms = _terms(sents, "sentence", [key, "pos", "sentence", "length"])
    joined = join_small(terms, lexicon, "word", "left")
    scored = joined.groupBy(key, "pos", "sentence", "length").agg(
        F.coalesce(F.sum("valence"), F.lit(0)).cast("int").alias("valence"))
    klass = F.when(F.col("sentence").isNotNull(), valence_class(F.col("valence")))
    return scored.select(key, "pos", "sentence", "length",
                         F.when(F.col("sentence").isNotNull(), F.col("valence")).alias("valence"),
                         klass.alias("class"))


def score_from_weighted(w: Column) -> Column:
    """Bucket the weighted class: floor(w) when 0 < w < 5, otherwise -999."""
    return F.when((w > 0) & (w < 5), F.floor(w)).otherwise(F.lit(UNKNOWN_SCORE)).cast("int")


def post_sentiment(posts: DataFrame, lexicon: DataFrame, text: str = "text",
                   key: str = "status_id") -> DataFrame:
    """Per post: ``weighted``, ``mean``, ``main`` and ``score``.

    weighted = sum(class * length) / sum(length), mean = average class,
    main = class of the longest sentence (the first on a tie); each is -1 for
    a post without sentences.  score buckets weighted.
    """
    return summarize_classes(sentence_classes(posts, lexicon, text, key, keep_empty=True), key)


def summarize_classes(classes: DataFrame, key: str = "status_id") -> DataFrame:
    """Per-post results from classed sentences ``key, pos, length, class``;
    a row with null ``class`` stands for a post without sentences."""
    has = F.col("class").isNotNull()
    stats = classes.groupBy(key).agg(
        F.try_divide(F.sum(F.when(has, F.col("class") * F.col("length"))),
                     F.sum(F.when(has, F.col("length")))).alias("_w"),
        F.avg("class").alias("_m"),
        F.max_by(F.col("class"), F.when(has, F.struct(F.col("length"), -F.col("pos")))).alias("_main"))
    weighted = F.coalesce(F.col("_w").cast("double"), F.lit(-1.0))
    return stats.select(
        key,
        weighted.alias("weighted"),
        F.coalesce(F.col("_m"), F.lit(-1.0)).alias("mean"),
        F.coalesce(F.col("_main"), F.lit(-1)).cast("int").alias("main"),
        score_from_weighted(weighted).alias("score"))


def with_score(posts: DataFrame, lexicon: DataFrame, text: str = "text",
               key: str = "status_id") -> DataFrame:
    """``posts`` with its sentiment ``score`` column added (one row per key)."""
    scores = post_sentiment(posts.select(key, text), lexicon, text, key).select(key, "score")
    return posts.join(scores, key)
