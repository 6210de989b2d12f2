"""Cleans a corpus for language-model training and encodes what is left.

``STAGES`` are applied in order.  Each takes the session, the documents that
the stage before it kept and the folder of the input tables; its result is
written as Parquet and read back before the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postwave.llm import stages
from postwave.session import run_folder

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("language", stages.drop_unknown_language),
    ("near duplicates", stages.drop_near_duplicates),
    ("decontamination", stages.drop_benchmark_leaks),
    ("encoding", stages.encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of every document that passes all stages."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
