"""Batch readers.  Every table is read under its declared schema.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of files).  Column pruning and filters reach the scan,
because callers select and filter after reading.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from postwave import schemas


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw status deliveries, nested as received."""
    return spark.read.schema(schemas.STATUS).parquet(table_path(data_dir, "statuses"))


def read_post_store(spark: SparkSession, path: str) -> DataFrame:
    """Every stored post version at the store location ``path``, in store
    column order whatever the folder layout (partition columns come last
    when read from ``day=…/batch_id=…`` folders)."""
    return spark.read.schema(schemas.POST_STORE).parquet(path).select(*schemas.POST_STORE_COLUMNS)


def read_feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.FEED_MESSAGE).parquet(table_path(data_dir, "feed_messages"))


def read_training_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.TRAINING_TEXT).parquet(table_path(data_dir, "training_texts"))


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet table, or None if nothing has been written there yet.  Any
    other failure to read it is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """The sentiment word list: ``word`` and integer ``valence`` from -5 to 5.

    A path ending in ``.tsv`` or ``.txt`` is read as tab-separated word and
    valence without a header, the list's usual published form; a data folder
    or ``.parquet`` path as Parquet.  Words are lower-cased so that matching
    ignores case.
    """
    from pyspark.sql import functions as F

    stripped = path.rstrip("/")
    if stripped.endswith((".tsv", ".txt")):
        df = (spark.read.schema(schemas.LEXICON)
              .option("sep", "\t").option("header", "false").option("mode", "FAILFAST")
              .csv(stripped))
    else:
        if not stripped.endswith(".parquet"):
            stripped = table_path(stripped, "lexicon")
        df = spark.read.schema(schemas.LEXICON).parquet(stripped)
    return (df.where(F.col("word").isNotNull() & F.col("valence").isNotNull())
              .select(F.lower("word").alias("word"), "valence"))
