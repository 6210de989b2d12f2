"""Steps of a corpus pipeline: each takes documents and returns those it keeps.

A step reads what else it needs, such as labels, from the folder of input
tables.  All but the last return the columns they were given.  Documents are
told apart by id and text together, so rows without ``doc_id`` and different
texts of one id are each judged for themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.llm.bpe import encode
from postwave.llm.decontamination import find_leaks
from postwave.llm.language import identify, language_profiles
from postwave.llm.queries import TOXIC_SCORE, tokenizer_file
from postwave.llm.similarity_join import near_duplicates
from postwave.llm.toxicity import toxicity
from postwave.operators.joins import join_small
from postwave.session import checkpoint_root

#: Similarity to the nearest language profile below which a text is no known language.
LEAST_LANGUAGE_SCORE = 0.2


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_key``, which is never null and orders by id, rows without one last."""
    return docs.withColumn("_key", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text"),
                                            F.col("text").isNull().alias("no_text")))


def _by_key(docs: DataFrame) -> DataFrame:
    """``docs`` with the key in place of the id, for operators that answer by id."""
    return _keyed(docs).withColumn("doc_id", F.col("_key")).drop("_key")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for those whose key is a ``doc_id`` of ``rejected``."""
    keys = rejected.select(F.col("doc_id").alias("_key")).distinct().checkpoint()
    return join_small(_keyed(docs), keys, "_key", "left_anti").select(*docs.columns)


def _once(docs: DataFrame) -> DataFrame:
    """One row of each id and text; only the rows that repeat are moved."""
    keyed = _keyed(docs)
    repeated = keyed.groupBy("_key").count().where("count > 1").select("_key").checkpoint()
    return (join_small(keyed, repeated, "_key", "left_anti")
            .unionByName(join_small(keyed, repeated, "_key").dropDuplicates(["_key"])).select(*docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that score as toxic by the corpus's labels."""
    checkpoint_root(spark)
    scores = toxicity(_keyed(docs), spark.read.parquet(f"{data_dir}/labels.parquet"), key="_key")
    return _without(docs, scores.where(F.col("score") >= TOXIC_SCORE).select(F.col("_key").alias("doc_id")))


def drop_unknown_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters or unlike every language of the corpus."""
    checkpoint_root(spark)
    found = identify(_by_key(docs), language_profiles(docs))
    return _without(docs, found.where((F.col("lang_pred") == "und") | (F.col("score") < LEAST_LANGUAGE_SCORE)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep of each group of near duplicates the document with the least id, once."""
    return _once(_without(docs, near_duplicates(_by_key(docs)).where("component_id <> doc_id")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark question."""
    return _without(docs, find_leaks(_by_key(docs), spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document."""
    return encode(docs, tokenizer_file())
