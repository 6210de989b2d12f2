"""Sentiment jobs: sentences, classes, per-post scores and their summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postwave.operators import sentiment as sent
from postwave.operators.hashtags import hashtags
from postwave.operators.statuses import valid_coordinates
from postwave.plans.common import lexicon, posts
from postwave.session import run_folder
from postwave.sources import read_training_texts



def _is_scored():
    return F.col("score") != sent.UNKNOWN_SCORE


def _scored_summary(df: DataFrame, *group) -> DataFrame:
    """statuses, scored (score other than -999) and the mean of scored ones."""
    scored = _is_scored()
    return df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("statuses"),
        F.count_if(scored).alias("scored"),
        F.avg(F.when(scored, F.col("score"))).alias("mean_score"))


def sentence_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered sentences of each status with their UTF-16 lengths."""
    return sent.sentence_table(posts(spark, data_dir, ["status_id", "text"]))


def sentence_class(spark: SparkSession, data_dir: str, lexicon_path: str | None = None) -> DataFrame:
    """Valence and class of every sentence."""
    classes = sent.sentence_classes(posts(spark, data_dir, ["status_id", "text"]),
                                    lexicon(spark, data_dir, lexicon_path))
    return classes.select("status_id", "pos", "valence", "class")


def post_sentiment(spark: SparkSession, data_dir: str, lexicon_path: str | None = None) -> DataFrame:
    """weighted, mean, main and score of every status."""
    return sent.post_sentiment(posts(spark, data_dir, ["status_id", "text"]),
                               lexicon(spark, data_dir, lexicon_path))


def sentiment_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    return post_sentiment(spark, data_dir).select("status_id", "weighted")


def sentiment_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return post_sentiment(spark, data_dir).select("status_id", "mean")


def sentiment_main(spark: SparkSession, data_dir: str) -> DataFrame:
    return post_sentiment(spark, data_dir).select("status_id", "main")


def sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return post_sentiment(spark, data_dir).select("status_id", "weighted", "score")


def lexicon_valence(spark: SparkSession, data_dir: str, lexicon_path: str | None = None) -> DataFrame:
    """Summed valence and number of matched words and pairs over each whole text.

    ``lexicon_path`` may name a tab-separated word list.
    """
    base = posts(spark, data_dir, ["status_id", "text"])
    return sent.term_valence(base, "text", ["status_id"], lexicon(spark, data_dir, lexicon_path))


def lexicon_valence_from_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`lexicon_valence` with the word list in its published form, a
    tab-separated list in the shared run folder."""
    path = run_folder(spark, "lexicon") + "/lexicon.tsv"
    lexicon(spark, data_dir).select("word", "valence").write.option("sep", "\t").csv(path)
    return lexicon_valence(spark, data_dir, lexicon_path=path)


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post language: statuses, those with a lexicon match, and the share."""
    base = posts(spark, data_dir, ["status_id", "text", "lang"])
    valence = sent.term_valence(base, "text", ["status_id"], lexicon(spark, data_dir))
    per_status = base.join(valence, "status_id")
    return (per_status.groupBy("lang").agg(F.count(F.lit(1)).alias("statuses"),
                                           F.count_if(F.col("matched") > 0).alias("matched"))
            .withColumn("share", F.col("matched") / F.col("statuses")))


def scored_posts(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """De-duplicated statuses with ``columns`` and their sentiment score."""
    base = posts(spark, data_dir, list(dict.fromkeys(["status_id", "text", *columns])))
    return sent.with_score(base, lexicon(spark, data_dir))


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statuses per score value and their share of all statuses."""
    counts = scored_posts(spark, data_dir, []).groupBy("score").agg(F.count(F.lit(1)).alias("statuses"))
    # one row per score value, so a window over all of them is small
    return counts.withColumn("share", F.col("statuses") / F.sum("statuses").over(Window.partitionBy()))


def sentiment_by_language_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (post language, UTC day of ts): statuses, scored ones, mean score."""
    df = scored_posts(spark, data_dir, ["lang", "ts"])
    return _scored_summary(df, "lang", F.to_date("ts").alias("day"))


def sentiment_by_hashtag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag: statuses using it, scored ones and their mean score."""
    df = scored_posts(spark, data_dir, [])
    tagged = hashtags(df, carry=["status_id", "score"]).select("tag", "status_id", "score").distinct()
    return _scored_summary(tagged, "tag")


def geo_grid_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per one-degree cell of valid coordinates: statuses, scored, mean score."""
    df = valid_coordinates(scored_posts(spark, data_dir, ["latitude", "longitude", "located"])
                           .where(F.col("located")))
    cells = df.select(F.floor("latitude").cast("int").alias("lat_cell"),
                      F.floor("longitude").cast("int").alias("lon_cell"), "score")
    return _scored_summary(cells, "lat_cell", "lon_cell")


def sentiment_score_eval(spark: SparkSession, data_dir: str, lexicon_path: str | None = None) -> DataFrame:
    """How the word-list score spreads over the texts of each label, to choose
    between it and the naive Bayes classifier."""
    texts = read_training_texts(spark, data_dir).where("label IS NOT NULL").select("doc_id", "label", "text")
    scored = sent.with_score(texts, lexicon(spark, data_dir, lexicon_path), key="doc_id")
    counts = scored.groupBy("label", "score").agg(F.count(F.lit(1)).alias("docs"))
    return counts.withColumn("share", F.col("docs") / F.sum("docs").over(Window.partitionBy("label")))
