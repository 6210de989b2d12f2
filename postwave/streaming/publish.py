"""Sends scored located posts to the live feed's subscribers as they arrive."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import Protocol

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postwave.operators.feed import feed_messages
from postwave.streaming.posts import located_records
from postwave.streaming.source import mark_new_statuses, status_stream

#: Parts in which a micro-batch is sent, each over a connection of its own.
PARTS = 8


class Publisher(Protocol):
    """What a caller supplies to send messages.  It is copied to every task."""

    def connect(self) -> AbstractContextManager[Callable[[str, str], None]]:
        """Open a client; calling it sends a payload on a channel."""


def shared_file(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and name of a path or URI that all executors share."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = path.replace("file:", "file://", 1)
    return fs.FileSystem.from_uri(path)


class RecordingPublisher:
    """Keeps what it is sent as JSON lines in ``folder``, one file per client
    that closed without an error."""

    def __init__(self, folder: str):
        self.folder = folder

    @contextmanager
    def connect(self) -> Iterator[Callable[[str, str], None]]:
        system, name = shared_file(f"{self.folder}/{uuid.uuid4().hex}.json")
        system.create_dir(name.rsplit("/", 1)[0])
        sent = []
        yield lambda channel, payload: sent.append(json.dumps({"channel": channel, "payload": payload}))
        with system.open_output_stream(name) as out:
            out.write("".join(f"{line}\n" for line in sent).encode())


def send(messages: DataFrame, publisher: Publisher, record: str, batch_id: int, parts: int = PARTS) -> None:
    """Send ``messages(status_id, channel, payload)`` over one client per part.

    Each part leaves a file in ``record`` once its client has closed and is
    skipped when the batch runs again.  Messages are dealt by status, so a
    repeated batch has the same parts.  Only a part that broke off while it was
    sending is sent again.
    """
    def publish(rows: Iterator[Row]) -> None:
        system, done = shared_file(f"{record}/{batch_id}/{TaskContext.get().partitionId()}")
        if system.get_file_info(done).type != fs.FileType.NotFound:
            return
        with publisher.connect() as client:
            for row in rows:
                client(row["channel"], row["payload"])
        system.create_dir(done.rsplit("/", 1)[0])
        system.open_output_stream(done).close()

    messages.repartition(parts, "status_id").foreachPartition(publish)


def start(spark: SparkSession, source: str, record: str, checkpoint: str, lexicon: DataFrame, publisher: Publisher, *,
          glob: str | None = None, fmt: str = "parquet", available_now: bool = False, interval: str = "1 second") -> StreamingQuery:
    """Send a feed message for every located status to ``publisher`` when it
    first arrives; ``record`` keeps which parts of which batch are delivered."""
    lexicon = lexicon.persist()

    def process(batch: DataFrame, batch_id: int) -> None:
        send(feed_messages(located_records(batch, lexicon)), publisher, record, batch_id)

    writer = (mark_new_statuses(status_stream(spark, source, fmt=fmt, glob=glob)).writeStream
              .foreachBatch(process).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
