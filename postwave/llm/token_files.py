"""Tokenised corpora as Arrow files of equal-length sequences with masks.

Documents are encoded in id order, each followed by an end token, and packed
into sequences of one length.  Record batches hold them as fixed-size lists, so
a trainer maps a file into memory and reads any sequence without a copy.  Each
sequence also names the documents that end in it and where, which makes the
files readable document by document without any other index.
"""

from __future__ import annotations

import functools
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postwave.llm.bpe import TextEncoder, load
from postwave.llm.words import text_slices

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 256


class TokenFile(NamedTuple):
    """One written file: its place in the corpus order, and its tokens and documents."""

    position: int
    path: str
    tokens: int
    documents: int


@functools.lru_cache(maxsize=2)
def _library_encoder(spec: str, kind: str) -> TextEncoder:
    """Whole texts to packed ids; the tokenizers library encodes each word once per worker."""
    model = Tokenizer.from_str(spec).model
    return TextEncoder(load(spec), lambda word: [t.id for t in model.tokenize(word)], kind)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:/") and not path.startswith("file://"):
        path = path.replace("file:", "file://", 1)
    return fs.FileSystem.from_uri(path)


def _schema(numbers: pa.DataType, id_type: pa.DataType, length: int) -> pa.Schema:
    return pa.schema([("input_ids", pa.list_(numbers, length)), ("mask", pa.list_(pa.bool_(), length)),
                      ("ended_ids", pa.list_(id_type)), ("ends", pa.list_(pa.int32()))])


class _SequenceWriter:
    """Packs documents into sequences and writes them a batch at a time."""

    def __init__(self, sink: pa.NativeFile, numbers: np.dtype, id_type: pa.DataType, length: int):
        self._schema, self._length = _schema(pa.from_numpy_dtype(numbers), id_type, length), length
        self._writer = pa.ipc.new_file(sink, self._schema)
        self._numbers, self._parts, self._waiting = numbers, [], 0
        self._ended: list[tuple[object, int]] = []
        self.tokens = self.documents = 0

    def add(self, doc_id: object, tokens: np.ndarray) -> None:
        full = self._length * SEQUENCES_PER_BATCH
        while self._waiting + len(tokens) > full:
            taken = full - self._waiting
            self._hold(tokens[:taken])
            self._write(full)
            tokens = tokens[taken:]
        self._hold(tokens)
        self._ended.append((doc_id, self._waiting - 1))
        self.documents += 1

    def _hold(self, tokens: np.ndarray) -> None:
        self._parts.append(tokens)
        self._waiting += len(tokens)
        self.tokens += len(tokens)

    def _write(self, size: int) -> None:
        rows, length = size // self._length, self._length
        ids = np.zeros(size, self._numbers)
        ids[:self._waiting] = np.concatenate(self._parts)
        ends = np.array([at for _, at in self._ended], dtype=np.int64)
        offsets = pa.array(np.searchsorted(ends, np.arange(rows + 1) * length), pa.int32())
        self._writer.write_batch(pa.RecordBatch.from_arrays([
            pa.FixedSizeListArray.from_arrays(pa.array(ids), length),
            pa.FixedSizeListArray.from_arrays(pa.array(np.arange(size) < self._waiting), length),
            pa.ListArray.from_arrays(offsets, pa.array([i for i, _ in self._ended], self._schema.field("ended_ids").type.value_type)),
            pa.ListArray.from_arrays(offsets, pa.array(ends % length, pa.int32())),
        ], schema=self._schema))
        self._parts, self._waiting, self._ended = [], 0, []

    def close(self) -> None:
        if self._waiting:
            self._write(-(-self._waiting // self._length) * self._length)
        self._writer.close()


def write_token_files(docs: DataFrame, spec: str, folder: str, end_id: int,
                      length: int = SEQUENCE_LENGTH) -> list[TokenFile]:
    """Encode every whole text of ``docs(doc_id, text)`` and write one file per range of ids.

    ``spec`` is a tokenizer file's text and ``folder`` one that all executors
    share.  Ids are stored in two bytes where the vocabulary allows.  A null
    text is empty and has its end token alone; rows without id come first and
    rows of one id follow their text.  A task that runs twice writes two
    files, of which the returned list names one.
    """
    spark = docs.sparkSession
    numbers = np.dtype("uint16" if max(load(spec).tokens) < 1 << 16 and end_id < 1 << 16 else "uint32")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text, end = _library_encoder(spec, "H" if numbers.itemsize == 2 else "I"), np.array([end_id], numbers)
        writer = None
        for part in text_slices(batches, 1 << 20):
            if writer is None:
                position = TaskContext.get().partitionId()
                path = f"{folder}/tokens-{position:05d}-{uuid.uuid4().hex}.arrow"
                system, name = _open(path)
                system.create_dir(name.rsplit("/", 1)[0])
                sink = system.open_output_stream(name)
                writer = _SequenceWriter(sink, numbers, part.column("doc_id").type, length)
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                writer.add(doc_id, np.append(np.frombuffer(encode_text(text), numbers), end))
        if writer is not None:
            writer.close()
            sink.close()
            yield pa.RecordBatch.from_pylist([{"position": position, "path": path, "tokens": writer.tokens,
                                               "documents": writer.documents}])

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = (docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
                .mapInArrow(write, "position long, path string, tokens long, documents long").collect())
    return [TokenFile(*row) for row in sorted(rows)]


def read_sequence(path: str, index: int) -> tuple[np.ndarray, np.ndarray]:
    """Token ids, without a copy, and mask of one sequence of a file."""
    system, name = _open(path)
    source = pa.memory_map(name) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(name)
    batch = pa.ipc.open_file(source).get_batch(index // SEQUENCES_PER_BATCH)
    row = index % SEQUENCES_PER_BATCH
    return (batch.column("input_ids")[row].values.to_numpy(),
            batch.column("mask")[row].values.to_numpy(zero_copy_only=False))


def _documents(path: str) -> Iterator[tuple[object, int, int]]:
    """``(doc_id, tokens, checksum)`` of a file's documents, in order."""
    system, name = _open(path)
    with system.open_input_file(name) as source:
        reader = pa.ipc.open_file(source)
        size = check = 0
        for k in range(reader.num_record_batches):
            batch = reader.get_batch(k)
            ids = batch.column("input_ids").flatten().to_numpy().astype("<u4")
            ids = ids[:np.count_nonzero(batch.column("mask").flatten())]
            length = len(batch.column("input_ids")[0].values)
            rows = np.repeat(np.arange(batch.num_rows), np.diff(batch.column("ends").offsets.to_numpy()))
            stops = rows * length + batch.column("ends").flatten().to_numpy() + 1
            start = 0
            for doc_id, stop in zip(batch.column("ended_ids").flatten().to_pylist(), stops.tolist()):
                yield doc_id, size + stop - start, zlib.crc32(ids[start:stop], check)
                start, size, check = stop, 0, 0
            size, check = size + len(ids) - start, zlib.crc32(ids[start:], check)


def read_documents(spark: SparkSession, files: list[TokenFile], id_type: str = "long") -> DataFrame:
    """What the files hold, one row per document: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the tokens of all documents before it in the corpus and
    the checksum is over the ids as little-endian unsigned 32-bit numbers.
    """
    starts = np.cumsum([0] + [f.tokens for f in files]).tolist()
    schema = f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long"

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                start, found = row["start"], []
                for doc_id, size, check in _documents(row["path"]):
                    found.append({"doc_id": doc_id, "start": start, "n_tokens": size, "ids_crc32": check})
                    start += size
                    if len(found) == 10_000:
                        yield pa.RecordBatch.from_pylist(found, schema=arrow)
                        found = []
                yield pa.RecordBatch.from_pylist(found, schema=arrow)

    arrow = pa.schema([("doc_id", {"long": pa.int64(), "bigint": pa.int64(), "int": pa.int32()}.get(id_type, pa.string())),
                       ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])
    rows = [(f.path, start) for f, start in zip(files, starts)]
    listed = spark.createDataFrame(rows, "path string, start long")
    return listed.repartition(max(len(rows), 1), F.col("start")).mapInArrow(read, schema)
