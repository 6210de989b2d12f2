"""Each operator of the package applied to whole tables, as ``job(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.llm.bpe import decode, encode, read_spec
from postwave.llm.chat import render_perspectives
from postwave.llm.decontamination import find_leaks
from postwave.llm.filter_audit import audit_filters
from postwave.llm.fingerprints import compare_with_edits
from postwave.llm.language import identify, language_profiles
from postwave.llm.quality import quality
from postwave.llm.repeats import remove_repeats
from postwave.llm.sharding import shard_rows
from postwave.llm.similarity_join import near_duplicates
from postwave.llm.token_files import read_documents, write_token_files
from postwave.llm.toxicity import toxicity
from postwave.session import run_folder

#: Score from which a document counts as toxic.
TOXIC_SCORE = 0.3
#: The token that ends a document in token files.
END_ID = 2


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A fixed part of the documents, from 0 to ``folds - 1``, that their ids alone decide."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards whose row counts differ by one at most."""
    return shard_rows(_table(spark, data_dir, "documents"), shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out of the learning."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    return toxicity(docs, labels.where(_fold(4) != 2)).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; profiles come from four fifths of them."""
    docs = _table(spark, data_dir, "documents")
    return identify(docs, language_profiles(docs.where(_fold(5) != 0))).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def tokenizer_file() -> str:
    """The text of the word-level BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return read_spec(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens and the text they decode to, as digests."""
    spec = tokenizer_file()
    return decode(encode(_table(spark, data_dir, "documents"), spec), spec).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, against an edited copy and the next document."""
    found = compare_with_edits(_table(spark, data_dir, "documents")).withColumnRenamed("edited", "edited_sha256")
    return found.withColumns({c: F.hex(c) for c in ("fingerprint", "edited_fingerprint")})


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus as token files in a fresh shared folder, read back document by document."""
    docs = _table(spark, data_dir, "documents")
    return read_documents(spark, write_token_files(docs, tokenizer_file(), run_folder(spark, "token_files"), END_ID))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates, by word shingles."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation, rendered from the view of each of its speakers."""
    return render_perspectives(_table(spark, data_dir, "conversations"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by its text and its metadata; a quarter of the labels is held out."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    return quality(docs, labels.where(_fold(4) != 2)).withColumn("held_out", _fold(4) == 2)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark questions, and which."""
    return find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each text filter removes from every source, in all orders."""
    return audit_filters(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the long strings that an earlier one has too, as a digest."""
    return remove_repeats(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
