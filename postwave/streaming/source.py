"""The status stream and its exact per-status de-duplication."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from postwave import schemas
from postwave.operators.statuses import FLAT_COLUMNS, first_deliveries

CORRUPT_COLUMN = "_corrupt_record"
NEW = "is_new"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DEFAULT_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _compared(columns: list[str]) -> list[str]:
    """The raw columns that decide which delivery of a status counts, for jobs
    that use the flat ``columns``: all up to the last one used."""
    used = {re.match(r"\w+", FLAT_COLUMNS[c])[0] for c in columns}
    names = schemas.STATUS.fieldNames()
    return names[:1 + max(names.index(c) for c in used)]


def status_stream(spark: SparkSession, source: str, fmt: str = "parquet", glob: str | None = None,
                  max_files_per_trigger: int | None = None, columns: list[str] | None = None) -> DataFrame:
    """Landed status files as a stream, read under the declared schema.

    ``fmt`` is ``parquet`` or ``json``; JSON lines that do not parse keep
    their raw text in ``_corrupt_record`` so that ingestion can quarantine
    them.  ``glob`` restricts the file names read from ``source``.
    ``columns`` names the flat columns a job uses, so that a micro-batch does
    not read the rest.
    """
    reader = spark.readStream.format(fmt)
    schema = schemas.STATUS
    if fmt == "json":
        schema = StructType([*schema.fields, StructField(CORRUPT_COLUMN, StringType())])
        reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.schema(schema).load(source)
    return stream.select(*_compared(["received_at", *columns])) if columns else stream


def keep_state_on_disk(spark: SparkSession) -> None:
    """Let streams started from now on keep their state in RocksDB rather than
    in executors' memory, unless the session names another store."""
    if spark.conf.get(STATE_STORE, DEFAULT_STATE_STORE) == DEFAULT_STATE_STORE:
        spark.conf.set(STATE_STORE, ROCKSDB_STATE_STORE)


def mark_new_statuses(raw: DataFrame) -> DataFrame:
    """Add a marker row for every ``status_id`` that no earlier micro-batch held.

    Spark's state store remembers the ids, however old, and a micro-batch
    costs what its own rows cost.  Markers have ``is_new`` set and no other
    column than the id.  :func:`new_statuses` reads them.
    """
    keep_state_on_disk(raw.sparkSession)
    markers = raw.select("status_id").dropDuplicates(["status_id"]).withColumn(NEW, F.lit(True))
    return raw.withColumn(NEW, F.lit(None).cast("boolean")).unionByName(markers, allowMissingColumns=True)


def new_statuses(batch: DataFrame, columns: list[str]) -> DataFrame:
    """The flat ``columns`` of each status that a marked micro-batch is the
    first to hold, in its earliest delivery there.  A repeated batch gives the
    same rows."""
    return first_deliveries(batch, columns, extra={NEW: F.max(NEW)}).where(NEW).drop(NEW)
