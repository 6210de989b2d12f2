"""Operational jobs: store setup, the runnable report, model inference and
publishing results for a dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.operators import naive_bayes as nb
from postwave.operators.inference import NaiveBayesFileModel, apply_sentence_model
from postwave.operators.sentiment import sentence_table
from postwave.operators.store import cleaned_current, write_store
from postwave.plans.common import posts
from postwave.plans.hashtags import latest_leaderboard
from postwave.plans.store import REPORT_SIZE, SAMPLE_SIZE, report_rankings, store_rows
from postwave.schemas import POST_STORE
from postwave.session import run_folder
from postwave.sources import read_post_store, read_training_texts, table_path

STORE_NAMESPACE = "postwave"
STORE_TABLE = "post_store"


def setup_post_store(spark: SparkSession, location: str, namespace: str = STORE_NAMESPACE,
                     table: str = STORE_TABLE, partitions: tuple[str, ...] = ("day", "batch_id")) -> str:
    """Create the store namespace and table over ``location`` if they do not
    exist; an existing table is left unchanged.  Returns the table name."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in POST_STORE.fields)
    name = f"`{namespace}`.`{table}`"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
              f"PARTITIONED BY ({', '.join(partitions)}) LOCATION '{location}'")
    return name


def post_store_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a store table in a namespace of its own, fill it from the stored
    posts and return its content."""
    folder = run_folder(spark, "store_setup")
    location = f"{folder}/store"
    write_store(store_rows(spark, data_dir), location, ("day",))
    name = setup_post_store(spark, location, f"{STORE_NAMESPACE}_{folder.rsplit('/', 1)[-1]}", partitions=("day",))
    spark.catalog.recoverPartitions(name)
    return spark.table(name).select(*POST_STORE.fieldNames())


def run_report(spark: SparkSession, store_location: str, view: str = "posts") -> DataFrame:
    """The periodic report: cache the cleaned current posts as a view, print
    its schema, show a ten-post sample and print both rankings.  Returns the
    rankings."""
    cleaned = cleaned_current(read_post_store(spark, store_location))
    cleaned.createOrReplaceTempView(view)
    spark.catalog.cacheTable(view)
    spark.table(view).printSchema()
    spark.table(view).show(SAMPLE_SIZE, truncate=False)
    rankings = report_rankings(spark.table(view))
    for report in ("language", "device"):
        print(f"Top {REPORT_SIZE} by {report}:")
        for row in rankings.where(F.col("report") == report).orderBy("rank").collect():
            print(f"{row['rank']:>3}  {row['value']}  {row['cnt']}")
    return rankings


def batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`run_report` over a data folder's post store."""
    return run_report(spark, table_path(data_dir, "post_store"))


def model_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class every sentence with a saved model loaded once per worker.

    The model here is the naive Bayes table trained on the labelled texts
    and saved as Parquet; any loader returning a texts -> classes function
    can take its place.
    """
    location = run_folder(spark, "model") + "/naive_bayes"
    nb.train(nb.training_rows(read_training_texts(spark, data_dir))).write.mode("overwrite").parquet(location)
    sentences = sentence_table(posts(spark, data_dir, ["status_id", "text"]))
    return apply_sentence_model(sentences, NaiveBayesFileModel(location)).select(
        "status_id", "pos", "sentence", "class")


def results_publish(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Publish the latest leaderboard and both report rankings as a snapshot
    a dashboard reads: ``kind, rank, value, cnt, as_of`` rows overwrite
    ``<target>/snapshot``; each row is also kept as a JSON message on the
    leaderboard channel in ``<target>/messages``."""
    target = target or run_folder(spark, "publish")
    leaderboard = latest_leaderboard(spark, data_dir).select(
        F.lit("leaderboard").alias("kind"), "rank", F.col("tag").alias("value"), "cnt",
        F.col("window_end").alias("as_of"))
    reports = report_rankings(cleaned_current(store_rows(spark, data_dir))).select(
        "report", "rank", "value", "cnt").withColumnRenamed("report", "kind") \
        .withColumn("as_of", F.current_timestamp())
    snapshot = leaderboard.unionByName(reports)
    snapshot.write.mode("overwrite").parquet(f"{target}/snapshot")
    published = spark.read.parquet(f"{target}/snapshot")
    published.select(F.lit("HotHashTag").alias("channel"), F.to_json(F.struct("*")).alias("payload")) \
        .write.mode("overwrite").parquet(f"{target}/messages")
    return published
