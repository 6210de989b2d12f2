"""Removal of long byte strings that repeat anywhere in a corpus, by prefix-free parsing.

A rolling hash puts a trigger into every string of the least length that
counts as a repeat, at the same place wherever that string occurs.  Triggers
cut the texts into phrases, which overlap by that length so that no string is
cut.  Texts that repeat much have few different phrases, so only this
dictionary is sorted as a suffix array; the parse, the order of phrases in the
corpus, tells which occurrence of a suffix comes first.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwave.llm.words import _powers, mix, text_buffer, text_slices
from postwave.operators.joins import join_small
from postwave.session import run_folder

#: Bytes from which an equal string counts as a repeat.
REPEAT_BYTES = 100
#: Bytes of the rolling hash.
TRIGGER_BYTES = 24
#: Different phrases of one trigger up to which one task sorts their suffixes.
MOST_PHRASES = 5_000
#: Rows of lists or of several columns up to which a table is sent whole to every task.
MOST_BROADCAST = 300_000

_BLOCK = 1 << 20
_SORTED_AT_ONCE = 1 << 19
_PHRASE = "trigger long, phrase long, doc long, place long, starts int"
_SPAN = "doc long, place long, size int"
_BASES = [np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))]
_CODES = np.random.default_rng(3).integers(1, 1 << 63, 256, dtype=np.uint64)
# A place is the text's checksum, then the byte's position in 31 bits.
_POSITION_BITS = 31


def _first_least(values: np.ndarray, window: int) -> np.ndarray:
    """The position of the first least value in every window of that many values."""
    at, reach = np.arange(len(values), dtype=np.int32), 1
    while reach < window:
        step = min(reach, window - reach)
        left = values[:-step] <= values[step:]
        at = np.where(left, at[:-step], at[step:])
        values = np.where(left, values[:-step], values[step:])
        reach += step
    return at


def _phrases(raw: np.ndarray, inside: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``trigger, phrase, begin, starts`` of the phrases of ``raw``; strings of ``length`` start where ``inside`` is set."""
    up, down = (_powers(b, min(len(raw), _BLOCK + length) + 1) for b in _BASES)
    for low in range(0, len(raw) - length + 1, _BLOCK):
        part = raw[low:low + _BLOCK + length - 1]
        total = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_CODES[part] * up[:len(part)], out=total[1:])
        rolling = mix((total[TRIGGER_BYTES:] - total[:-TRIGGER_BYTES]) * down[:len(total) - TRIGGER_BYTES])
        trigger = _first_least(rolling, length - TRIGGER_BYTES + 1)
        starts = np.flatnonzero(inside[low:low + len(trigger)])
        if not len(starts):
            continue
        trigger = trigger[starts]
        new = np.append(True, (np.diff(trigger) != 0) | (np.diff(starts) != 1))
        first = np.flatnonzero(new)
        size = np.diff(np.append(first, len(starts)))
        begin, trigger = starts[first], trigger[first]
        whole = (total[begin + size - 1 + length] - total[begin]) * down[begin]
        shape = ((trigger - begin) * (2 * length) + size).astype(np.uint64)
        yield rolling[trigger], mix(whole + mix(shape)), begin + low, size


def _parse(length: int):
    """Texts to phrases: the trigger's hash, the phrase's, where it lies and how many strings start in it."""
    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, _BLOCK):
            raw, ends = text_buffer(part.column("text"))
            doc, version = (part.column(c).to_numpy(zero_copy_only=False) for c in ("doc", "version"))
            last = np.maximum(ends[1:] - length + 1, ends[:-1])
            edges = np.zeros(len(raw) + 1, dtype=np.int32)
            np.add.at(edges, ends[:-1], 1)
            np.add.at(edges, last, -1)
            for trigger, phrase, begin, starts in _phrases(raw, np.cumsum(edges[:-1]) > 0, length):
                row = np.searchsorted(ends, begin, side="right") - 1
                yield pa.RecordBatch.from_arrays([
                    pa.array(trigger.view(np.int64)), pa.array(phrase.view(np.int64)), pa.array(doc[row]),
                    pa.array((version[row] << _POSITION_BITS) + begin - ends[row]), pa.array(starts.astype(np.int32)),
                ], ["trigger", "phrase", "doc", "place", "starts"])
    return parse


def _contents(length: int):
    """The bytes of the phrases that ``wanted`` lists for each text."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, _BLOCK):
            raw, ends = text_buffer(part.column("text"))
            raw = raw.tobytes()
            wanted = part.column("wanted")
            rows = np.repeat(np.arange(part.num_rows), np.diff(wanted.offsets.to_numpy()))
            fields = dict(zip(("trigger", "place", "starts", "phrases"), wanted.flatten().flatten()))
            place, starts = (fields[c].to_numpy() for c in ("place", "starts"))
            begin = ends[rows] + (place & ((1 << _POSITION_BITS) - 1))
            found = [raw[a:b] for a, b in zip(begin.tolist(), (begin + starts + length - 1).tolist())]
            yield pa.RecordBatch.from_arrays(
                [fields["trigger"], fields["phrases"], part.column("doc").take(pa.array(rows)), fields["place"],
                 fields["starts"], pa.array(found, pa.binary())],
                ["trigger", "phrases", "doc", "place", "starts", "bytes"])
    return cut


def _repeated_suffixes(part: pa.Table, length: int) -> pa.RecordBatch:
    """Sort the suffixes of the phrases by their first ``length`` bytes and
    return, as spans, those that an earlier phrase of the corpus also has."""
    doc, place, starts = (part.column(c).to_numpy() for c in ("doc", "place", "starts"))
    order = np.lexsort((place, doc))
    order = order[np.append(True, (np.diff(doc[order]) != 0) | (np.diff(place[order]) != 0))]  # rows of one document may repeat
    raw, ends = text_buffer(part.column("bytes").combine_chunks())
    doc, place, starts, begin = doc[order], place[order], starts[order], ends[:-1][order]
    row = np.repeat(np.arange(len(order)), starts)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(starts) - starts, starts)
    suffix = begin[row] + nth
    eight = np.lib.stride_tricks.sliding_window_view(raw, 8)
    words = [eight[suffix + at].copy().view(">u8").ravel().astype(np.uint64) for at in [*range(0, length - 8, 8), length - 8]]
    array = np.lexsort(words[::-1])  # stable: equal suffixes stay in corpus order
    same = np.ones(max(len(array) - 1, 0), dtype=bool)
    for word in words:
        same &= word[array[1:]] == word[array[:-1]]
    repeated = np.zeros(len(array), dtype=bool)
    repeated[array[1:][same]] = True
    at = np.flatnonzero(repeated)
    new = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (np.diff(row[at]) != 0))) if len(at) else at
    size = np.diff(np.append(new, len(at))) + length - 1
    at = at[new]
    return pa.RecordBatch.from_arrays(
        [pa.array(doc[row[at]]), pa.array(place[row[at]] + nth[at]), pa.array(size.astype(np.int32))], ["doc", "place", "size"])


def _compare(length: int):
    """Apply :func:`_repeated_suffixes` to some triggers at a time; rows come sorted by trigger."""
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            trigger = batch.column("trigger").to_numpy()
            if waiting and size > _SORTED_AT_ONCE:
                stop = int(np.searchsorted(trigger, waiting[-1].column("trigger")[-1].as_py(), side="right"))
                if stop < len(trigger):
                    yield _repeated_suffixes(pa.Table.from_batches([*waiting, batch.slice(0, stop)]), length)
                    waiting, size, batch = [], 0, batch.slice(stop)
            waiting.append(batch)
            size += int(batch.column("starts").to_numpy().sum())
        if waiting:
            yield _repeated_suffixes(pa.Table.from_batches(waiting), length)
    return compare


def _crowded(phrases: DataFrame, length: int) -> DataFrame:
    """The same spans for triggers with very many phrases, one string of ``length`` a row, so that no task holds a trigger."""
    strings = (phrases.select("trigger", "doc", "place", "bytes", F.explode(F.sequence(F.lit(0), F.col("starts") - 1)).alias("nth"))
               .select("trigger", "doc", (F.col("place") + F.col("nth")).alias("place"),
                       F.xxhash64(F.expr(f"substring(bytes, nth + 1, {length})")).alias("string")))
    first = strings.groupBy("trigger", "string").agg(F.min(F.struct("doc", "place")).alias("first"), F.count("*").alias("n")).where("n > 1")
    return strings.join(first, ["trigger", "string"]).where("struct(doc, place) > first").select("doc", "place", F.lit(length).alias("size"))


def repeated_spans(texts: DataFrame, folder: str, length: int = REPEAT_BYTES) -> DataFrame:
    """``doc, place, size`` of spans of ``texts(doc, version, text)`` that together
    cover every string of ``length`` bytes which also starts earlier."""
    spark = texts.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    phrases = stored(texts.mapInArrow(_parse(length), _PHRASE), "parse")
    again = stored(phrases.groupBy("trigger").count().where("count > 1").select("trigger"), "triggers")
    shared = join_small(phrases, again, "trigger")
    dictionary = stored(shared.groupBy("trigger", "phrase", "starts").agg(
        F.min(F.struct("doc", "place")).alias("first"), F.count("*").alias("copies")), "dictionary")
    copies = join_small(shared, dictionary.where("copies > 1").select("trigger", "phrase", "first"), ["trigger", "phrase"], max_rows=MOST_BROADCAST)
    whole = copies.where("struct(doc, place) > first").select("doc", "place", (F.col("starts") + length - 1).alias("size"))

    # Phrases that differ but share a trigger may still have strings in common.
    alike = stored(dictionary.groupBy("trigger").agg(F.count("*").alias("phrases")).where("phrases > 1"), "alike")
    wanted = stored(join_small(dictionary, alike, "trigger")
                    .groupBy(F.col("first.doc").alias("doc"), F.shiftright("first.place", _POSITION_BITS).alias("version"))
                    .agg(F.collect_list(F.struct("trigger", "first.place", "starts", "phrases")).alias("wanted")), "wanted")
    contents = stored(join_small(texts, wanted, ["doc", "version"], max_rows=MOST_BROADCAST).mapInArrow(
        _contents(length), "trigger long, phrases long, doc long, place long, starts int, bytes binary"), "phrases")
    partly = (contents.where(F.col("phrases") <= MOST_PHRASES).repartition("trigger").sortWithinPartitions("trigger")
              .mapInArrow(_compare(length), _SPAN))
    return whole.union(partly).union(_crowded(contents.where(F.col("phrases") > MOST_PHRASES), length))


def _remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut each text's spans out and count what went."""
    for part in text_slices(batches, _BLOCK):
        raw, ends = text_buffer(part.column("text"))
        spans = part.column("spans")
        rows = np.repeat(np.arange(part.num_rows), np.diff(spans.offsets.to_numpy()))
        begin, size = (c.to_numpy() for c in spans.flatten().flatten())
        begin = begin + ends[rows]
        edges = np.zeros(len(raw) + 1, dtype=np.int32)
        np.add.at(edges, begin, 1)
        np.add.at(edges, begin + size, -1)
        gone = np.cumsum(edges[:-1]) > 0
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        borders = ends[:-1][ends[:-1] < len(raw)]
        opens[borders] = gone[borders]
        before = np.append(0, np.cumsum(~gone))[ends]
        kept = pa.Array.from_buffers(pa.binary(), part.num_rows, [
            None, pa.py_buffer(before.astype(np.int32)), pa.py_buffer(raw[~gone])])
        length = np.diff(ends)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(length), pa.array(length - np.diff(before)),
             pa.array(np.diff(np.append(0, np.cumsum(opens))[ends])), kept],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """Every text of ``docs(doc_id long, text)`` without the bytes that a string
    of ``length`` bytes covers which also starts earlier: in a text of smaller
    id, or earlier in the same one.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept``; ``kept`` is binary,
    as a cut may split a character.  A null text is empty.  Texts shorter than
    ``length`` stay whole.  Rows without id come last; texts of one id come in
    the order of their checksums, and rows equal in id and text count as one
    document, so neither is a repeat of the other.
    """
    folder = run_folder(docs.sparkSession, "repeats")
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc"), F.crc32(text).alias("version"), text.alias("text"))
    position = F.col("place").bitwiseAND((1 << _POSITION_BITS) - 1)
    repeated_spans(texts.drop("doc_id"), folder, length).groupBy("doc", F.shiftright("place", _POSITION_BITS).alias("version")).agg(
        F.collect_list(F.struct(position.alias("begin"), "size")).alias("spans")).write.parquet(f"{folder}/spans")
    spans = docs.sparkSession.read.parquet(f"{folder}/spans")
    none = F.array().cast("array<struct<begin:bigint,size:int>>")
    return (join_small(texts, spans, ["doc", "version"], "left", MOST_BROADCAST).select("doc_id", "text", F.coalesce("spans", none).alias("spans"))
            .mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
