"""Exact near-duplicate join on the Jaccard similarity of five-word shingle sets.

1. Two sets this alike share one of their first shingles in any common order
   (the first quarter, for a similarity of 0.75), so only sets that meet at
   such a shingle are compared.  Shingles that many documents share come last
   in the order, which keeps the meetings small.
2. Where sets meet, all are first compared with one of them, the hub.  This
   joins large groups of copies without comparing all their pairs.  Texts are
   sent only for pairs whose hashed bitmaps allow the similarity.
3. Sets that meet but are still in different groups are laid out in tiles by
   size.  Within a tile, bitmaps bound each pair's overlap from above,
   and pairs that pass are intersected exactly.  Sets that meet at many
   shingles are compared at the first of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwave.llm.components import connected_components
from postwave.llm.words import shingle_sets, text_slices
from postwave.operators.joins import join_small
from postwave.session import checkpoint_root, run_folder

PERCENT = 75
#: Shingles found in this many documents among some millions count as shared by many.
_OFTEN, _COUNTED = 6, 1 << 23
_BITMAP_BITS = 24
#: Sets that one task compares with a hub or with each other at a time.
_TILE = 1000
#: Smallest meetings that a set carries along, to tell where it has met another before.
_REMEMBERED = 16
_TILE_KEYS = ("shingle", "band", "row", "column")


def alike(a: np.ndarray, b: np.ndarray, percent: int = PERCENT) -> bool:
    """Whether two sorted arrays without repeats reach the similarity."""
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= percent * (len(both) - shared)


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit number for a whole set."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """One bit per shingle hash.

    Short sets get eight to sixteen times as many bits as shingles, long ones
    down to twice as many: chance evens out over more bits.
    """
    length = int(len(shingles)).bit_length()
    bits = np.zeros(max(64, min(8 << length, 1024), 2 << length), dtype=bool)
    bits[shingles & np.uint64(len(bits) - 1)] = True
    return np.packbits(bits, bitorder="little")


def most_overlap(sizes: np.ndarray, bits: list[np.ndarray]) -> np.ndarray:
    """An upper bound of every pair's overlap: each bit that only one of two
    bitmaps has stands for a shingle that only one of the sets has."""
    width = min(map(len, bits))
    rows = np.stack([np.bitwise_or.reduce(b.reshape(-1, width), axis=0) for b in bits]).view(np.uint64)
    differ = np.zeros((len(rows), len(rows)), dtype=np.int64)
    for column in rows.T:
        differ += np.bitwise_count(column[:, None] ^ column[None, :])
    return (sizes[:, None] + sizes[None, :] - differ) // 2


def possible_pairs(sizes: np.ndarray, bits: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs, both ways round, whose sizes and bitmaps allow the similarity.

    Two bitmaps are compared at the width of the narrower one, so a short text
    does not blur the bound between two long ones.
    """
    widths = np.array(list(map(len, bits)))
    left, right = [], []
    for width in np.unique(widths):
        near = np.flatnonzero((widths >= width) & (percent * sizes <= 100 * sizes[widths == width].max()))
        size, wide = sizes[near], widths[near] > width
        bound = most_overlap(size, [bits[i] for i in near])
        a, b = np.nonzero((100 * bound >= percent * (size[:, None] + size - bound)) & ~(wide[:, None] & wide)
                          & (100 * np.minimum(size[:, None], size) >= percent * np.maximum(size[:, None], size)))
        left.append(near[a])
        right.append(near[b])
    return np.concatenate(left), np.concatenate(right)


def often_used(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of shingle hashes, by their first ``_BITMAP_BITS`` bits, that many documents have shingles in.

    Ranges are so narrow that shingles of few documents hardly ever fill one.
    Counting takes a byte for each range, however many shingles there are.
    """
    counts, counted = np.zeros(1 << _BITMAP_BITS, dtype=np.uint8), 0

    def found() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(counts == _OFTEN))], names=["place"])

    for part in text_slices(batches):
        for shingles in shingle_sets(part.column("text")):
            places = shingles >> np.uint64(64 - _BITMAP_BITS)
            counts[places] += counts[places] < _OFTEN
            counted += len(shingles)
        if counted > _COUNTED:
            yield found()
            counts[:], counted = 0, 0
    if counted:
        yield found()


def _frequent_bitmap(docs: DataFrame) -> np.ndarray:
    """A bit per range of shingle hashes that many documents have shingles in.

    It only steers the order of shingles, so its fixed size costs no result.
    """
    place = F.col("place") + 1
    rows = (docs.select("text").mapInArrow(often_used, "place long")
                .groupBy(F.bitmap_bucket_number(place).alias("bucket"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    size = len(rows[0]["bits"]) if rows else 1
    out = np.zeros((1 << _BITMAP_BITS) // 8, dtype=np.uint8)
    for row in rows:
        start = (row["bucket"] - 1) * size
        out[start:start + size] = np.frombuffer(row["bits"], np.uint8)
    return out


def _first_shingles(docs: DataFrame, percent: int) -> DataFrame:
    """``shingle, set_id, n``: the shingles at which a set can meet those like it."""
    frequent = _frequent_bitmap(docs)

    def first(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for part in text_slices(batches):
            keys, sizes, found = [], [], []
            for shingles in shingle_sets(part.column("text")):
                if not len(shingles) or (key := set_key(shingles)) in seen:
                    continue  # a copy meets nothing that the first did not
                if len(seen) > 1_000_000:
                    seen.clear()
                seen.add(key)
                count = len(shingles) - -(-len(shingles) * percent // 100) + 1
                place = (shingles >> np.uint64(64 - _BITMAP_BITS)).astype(np.int64)
                shared = (frequent[place >> 3] >> (place & 7).astype(np.uint8)) & 1
                rare = shingles[shared == 0]
                found.append(rare[:count] if len(rare) >= count else
                             np.concatenate([rare, shingles[shared == 1][:count - len(rare)]]))
                keys.append(key)
                sizes.append(len(shingles))
            if found:
                counts = list(map(len, found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found).view(np.int64)), pa.array(np.repeat(np.array(keys, np.int64), counts)),
                     pa.array(np.repeat(np.array(sizes, np.int32), counts))], names=["shingle", "set_id", "n"])

    return docs.select("text").mapInArrow(first, "shingle long, set_id long, n int")


def _meetings(firsts: DataFrame) -> DataFrame:
    """``shingle, set_id, n, hub, hub_n`` of sets that share a first shingle;
    the hub is the least of them."""
    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            shingle, key, n = (batch.column(c).to_numpy() for c in ("shingle", "set_id", "n"))
            if last is not None:  # the open run's hub and last row come again
                shingle, key, n = (np.concatenate([old, new]) for old, new in zip(last, (shingle, key, n)))
            starts = np.flatnonzero(np.append(True, shingle[1:] != shingle[:-1]))
            hub = np.repeat(starts, np.diff(np.append(starts, len(shingle))))
            more = (key != key[hub]) & np.append(True, (key[1:] != key[:-1]) | (shingle[1:] != shingle[:-1]))
            if last is not None:
                more[:2] = False
            at = starts[-1]
            last = tuple(x[[at, -1]] for x in (shingle, key, n))
            yield pa.RecordBatch.from_arrays(
                list(map(pa.array, (shingle[more], key[more], n[more], key[hub][more], n[hub][more]))),
                names=["shingle", "set_id", "n", "hub", "hub_n"])

    return (firsts.repartition("shingle").sortWithinPartitions("shingle", "set_id")
                  .mapInArrow(meet, "shingle long, set_id long, n int, hub long, hub_n int"))


def _places(pairs: DataFrame) -> DataFrame:
    """``a, tile, set_id``: where the sets of ``pairs(a, b)`` are compared.

    Every ``a`` goes with up to a tile of its partners to one place, so only
    sets in question are sent and a popular ``a`` is spread over many tasks.
    """
    spread = pairs.groupBy("a").agg((1 + F.floor(F.count("*") / _TILE)).cast("int").alias("tiles"))
    partners = pairs.join(spread, "a").select("a", F.pmod(F.xxhash64("b"), "tiles").cast("int").alias("tile"), F.col("b").alias("set_id"))
    hubs = spread.select("a", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"), F.col("a").alias("set_id"))
    return partners.union(hubs)


def _possible_links(sketches: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The ``pairs(a, b)`` of set ids whose sizes and bitmaps allow the similarity."""
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub_n, hub_bits = 0, b""
        for batch in batches:
            left, right = [], []
            for a, key, n, bits in zip(*(batch.column(c).to_pylist() for c in ("a", "set_id", "n", "bits"))):
                if a == key:
                    hub_n, hub_bits = n, bits
                    continue
                shared = most_overlap(np.array([hub_n, n]), [np.frombuffer(b, np.uint8) for b in (hub_bits, bits)])[0, 1]
                if 100 * shared >= percent * (hub_n + n - shared):
                    left.append(a)
                    right.append(key)
            yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], names=["a", "b"])

    return (_places(pairs).join(sketches, "set_id").select("a", "tile", "set_id", "n", "bits")
            .repartition("a", "tile").sortWithinPartitions("a", "tile", F.col("a") != F.col("set_id"))
            .mapInArrow(compare, "a long, b long"))


def _links(docs: DataFrame, sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The ``pairs(a, b)`` of set ids that are alike, by exact intersection."""
    routes = _places(pairs).join(sets.groupBy("set_id").agg(F.min("doc_id").alias("doc_id")), "set_id").checkpoint()

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, held = None, np.empty(0, np.uint64)
        for part in text_slices(batches, 1 << 20):
            left, right = [], []
            for a, key, shingles in zip(part.column("a").to_pylist(), part.column("set_id").to_pylist(), shingle_sets(part.column("text"))):
                if a != key and a != hub or set_key(shingles) != key:
                    continue  # another text of the same id
                if a == key:
                    hub, held = a, shingles
                elif alike(held, shingles, percent):
                    left.append(a)
                    right.append(key)
            yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], names=["a", "b"])

    # Texts are sent, not their shingles: they take half the room.
    return (join_small(docs.select("doc_id", "text"), routes, "doc_id").select("a", "tile", "set_id", "text")
            .repartition("a", "tile").sortWithinPartitions("a", "tile", F.col("a") != F.col("set_id"))
            .mapInArrow(compare, "a long, b long"))


def _size_band(percent: int) -> Column:
    """Sizes that allow the similarity lie in one band or in two that follow each other."""
    return F.floor(F.log("n") / F.log(F.lit(100 / percent))).cast("int")


def _open_meetings(meetings: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """``shingle, set_id, n, component, count`` of the sets that meet others of their size in different groups.

    Hubs are left out, as they have been compared with all that they meet.
    """
    size = _size_band(percent)
    # dealt by shingle once, for both the counts and the join below
    members = (meetings.where("shingle IS NOT NULL").join(groups, F.col("set_id") == F.col("node"), "left")
                       .select("shingle", "set_id", "n", F.coalesce("component", "set_id").alias("component")).repartition("shingle"))
    bands = (members.withColumn("band", F.explode(F.array(size, size + 1))).groupBy("shingle", "band").agg(
                 F.count("*").alias("count"), F.sum(F.xxhash64("set_id", "band").cast("decimal(38,0)")).alias("who"),
                 F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high"))
    # many shingles bring the same sets together: one of them is enough
    open_ones = (bands.groupBy("shingle").agg(F.sum("count").alias("count"), F.sum("who").alias("who"), F.collect_list("band").alias("bands"))
                      .groupBy("who", "count").agg(F.min_by(F.struct("shingle", "bands"), "shingle").alias("first")))
    return (members.join(open_ones.select("first.*", F.ceil(F.col("count") / 2).alias("count")), "shingle")
                   .where(F.array_contains("bands", size) | F.array_contains("bands", size + 1)).drop("bands").checkpoint())


def _in_size(a: str, b: str, percent: int) -> Column:
    """Whether two sizes of sets allow the similarity."""
    return F.lit(100) * F.least(a, b) >= F.lit(percent) * F.greatest(a, b)


def _met_before(shingle: int, found: list[np.ndarray]) -> np.ndarray:
    """Whether each pair of sets shares a smaller shingle of those that ``found`` lists for each set.

    As only each set's smallest are listed, some pairs are compared again later, but none is missed.
    """
    counts = [int(np.searchsorted(f, shingle)) for f in found]
    values, column = np.unique(np.concatenate([f[:c] for f, c in zip(found, counts)]), return_inverse=True)
    row = np.repeat(np.arange(len(found)), counts)
    held = np.zeros((len(found), len(values)), dtype=np.float32)
    held[row, column] = 1
    return held @ held.T > 0


def _candidates_between(sketches: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of sets that meet in different groups and whose sizes and bitmaps allow a link."""
    # what fits one tile needs no bands
    size = _size_band(percent)
    band = F.when(F.col("count") > _TILE, F.array(size, size + 1)).otherwise(F.array(F.lit(0)))
    blocks = (1 + F.floor(F.col("count") / _TILE)).cast("int")
    block = F.pmod(F.xxhash64("set_id"), blocks).cast("int")
    tiles = (members.withColumn("block", block).withColumn("blocks", blocks)
                    .withColumn("band", F.explode(band))
                    .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                    .select("shingle", "band", F.least("block", "other").alias("row"), F.greatest("block", "other").alias("column"),
                            "set_id", "n", "component"))

    wanted = members.groupBy("set_id").agg(F.slice(F.array_sort(F.collect_list("shingle")), 1, _REMEMBERED).alias("met"))

    bitmaps = sketches.select("set_id", "bits").join(wanted, "set_id")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _whole_tiles(batches):
            key, n, group = (part.column(c).to_numpy() for c in ("set_id", "n", "component"))
            bits = [np.frombuffer(b, np.uint8) for b in part.column("bits").to_pylist()]
            met = part.column("met").combine_chunks()
            met = np.split(met.flatten().to_numpy(), (met.offsets.to_numpy() - met.offsets[0].as_py())[1:-1])
            shingle = part.column("shingle").to_numpy()
            edges = _tile_starts(part)
            left, right = [], []
            for start, stop in zip(edges, edges[1:]):
                if stop - start < 2:
                    continue
                a, b = possible_pairs(n[start:stop].astype(np.int64), bits[start:stop], percent)
                new = (key[start + a] < key[start + b]) & (group[start + a] != group[start + b])
                if new.any():
                    new &= ~_met_before(shingle[start], met[start:stop])[a, b]
                a, b = a + start, b + start
                left.append(key[a[new]])
                right.append(key[b[new]])
            if left:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], names=["a", "b"])

    return (tiles.join(bitmaps, "set_id").repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS)
                 .mapInArrow(compare, "a long, b long").distinct())


def _tile_starts(part: pa.Table) -> list[int]:
    """Where each tile's rows begin, and the end of the last."""
    new = np.zeros(max(part.num_rows - 1, 0), dtype=bool)
    for name in _TILE_KEYS:
        column = part.column(name).to_numpy()
        new |= column[1:] != column[:-1]
    return [0, *(np.flatnonzero(new) + 1).tolist(), part.num_rows]


def _whole_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables that end where a tile ends; rows come sorted by tile."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        last = _tile_starts(held)[-2]
        if last:
            yield held.slice(0, last)
            held = held.slice(last)
    if held is not None and held.num_rows:
        yield held


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Group ``docs(doc_id, text)`` by shingle sets that share ``percent`` of their union.

    Returns ``doc_id, n_shingles, component_id``: the size of the document's
    set and the least id reachable over links, its own included.  Words are
    parted by ASCII white space and A-Z is folded; a text of fewer than five
    words is one shingle.  A text that is null or has no words has an empty
    set and no links.  Rows repeat as in ``docs``; rows without id link
    nothing and have no component.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = list(shingle_sets(part.column("text")))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([set_key(s) if len(s) else None for s in found], pa.int64()),
                 pa.array(list(map(len, found)), pa.int64()), pa.array([bitmap(s).tobytes() if len(s) else None for s in found], pa.binary())],
                names=["doc_id", "set_id", "n_shingles", "bits"])

    folder = run_folder(spark, "near_duplicates")
    docs.mapInArrow(measure, f"doc_id {kind}, set_id long, n_shingles long, bits binary").write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    known = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    _meetings(_first_shingles(known, percent)).write.parquet(f"{folder}/meetings")
    meetings = spark.read.parquet(f"{folder}/meetings")

    named = sets.where("set_id IS NOT NULL AND doc_id IS NOT NULL")
    sketches = named.select("set_id", F.col("n_shingles").alias("n"), "bits").dropDuplicates(["set_id"])
    to_hubs = meetings.where(_in_size("n", "hub_n", percent)).select(F.col("hub").alias("a"), F.col("set_id").alias("b")).distinct()
    possible = _possible_links(sketches, to_hubs, percent).checkpoint()
    groups = connected_components(_links(known, named, possible, percent))
    members = _open_meetings(meetings, groups, percent)
    if not members.isEmpty():
        between = _candidates_between(sketches, members, percent).checkpoint()
        groups = connected_components(_links(known, named, between, percent).union(groups.select("node", "component")))

    group = F.coalesce("component", "set_id")
    least = named.groupBy("set_id").agg(F.min("doc_id").alias("least")).join(groups, F.col("set_id") == F.col("node"), "left")
    least = least.select("set_id", group.alias("group"), "least")
    names = least.groupBy("group").agg(F.min("least").alias("component_id"))
    by_set = least.join(names, "group").select("set_id", "component_id")
    return sets.join(by_set, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
