"""Repair of conversations whose turns are broken or out of order, at the least cost.

A repaired conversation is an optional system turn and then pairs of a user's
and an assistant's turn.  Turns are kept, given the other role, deleted or
inserted.  Each turn acts on the cost of what follows as a small min-plus
matrix that depends on its role and fault alone, so a run of equal turns is
one power of that matrix, put together from cached squares.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwave.llm.words import WHITE_SPACE

#: Costs of the edits, and of a truncated turn that stays.
RELABEL, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

_NONE, _CUT, _GONE = 0, 1, 2
# What a repaired conversation has so far: nothing, a system turn, or a last turn by user or assistant.
_EMPTY, _SYSTEM, _USER, _ASSISTANT = range(4)
_KEEP = {"s": {_EMPTY: _SYSTEM}, "u": {_EMPTY: _USER, _SYSTEM: _USER, _ASSISTANT: _USER}, "a": {_USER: _ASSISTANT}}
_NEXT = {_EMPTY: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_ROLE = {_USER: "user", _ASSISTANT: "assistant"}
_LEGAL = {"su", "ua", "au"}
_PIECE = 256

_SPACE = "".join(map(chr, WHITE_SPACE))
_PLAN = ("conv_id {0}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")
_TURN = "conv_id {0}, position long, role string, text string"


def _choices(symbol: tuple[str, int]) -> list[tuple[str, int, dict[int, int]]]:
    """The edits of a turn, in the order of their initials: initial, cost and next state by state."""
    initial, fault = symbol
    choices = [("D", DELETE, {q: q for q in _NEXT})]
    if fault != _GONE:
        stays = TRUNCATED * (fault == _CUT)
        choices += [("K", stays, _KEEP.get(initial, {})), ("R", RELABEL + stays, _NEXT)]
    return choices


def _times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Min-plus product."""
    return (a[:, :, None] + b[None, :, :]).min(axis=1)


def _inserts() -> np.ndarray:
    """Least cost from state to state by insertions alone."""
    one = np.full((4, 4), np.inf)
    np.fill_diagonal(one, 0)
    for state, after in _NEXT.items():
        one[state, after] = INSERT
    return _times(_times(one, one), one)


_INSERTS = _inserts()
_END = _INSERTS[:, [_EMPTY, _ASSISTANT]].min(axis=1)


@lru_cache(maxsize=None)
def _power(symbol: tuple[str, int], exponent: int) -> np.ndarray:
    """The transition of ``2 ** exponent`` equal turns."""
    if exponent:
        half = _power(symbol, exponent - 1)
        return _times(half, half)
    turn = np.full((4, 4), np.inf)
    for _, cost, move in _choices(symbol):
        for state, after in move.items():
            turn[state, after] = min(turn[state, after], cost)
    return _times(_INSERTS, turn)


def _before(symbol: tuple[str, int], turns: int, costs: np.ndarray) -> np.ndarray:
    """Cost of the rest by state before so many equal turns, from that after them."""
    for exponent in range(turns.bit_length()):
        if turns >> exponent & 1:
            costs = (_power(symbol, exponent) + costs).min(axis=1)
    return costs


@lru_cache(maxsize=1 << 16)
def _unroll(symbol: tuple[str, int], turns: int, state: int, after: tuple[float, ...]) -> tuple[str, int]:
    """The first cheapest edits, by initials, of a few equal turns, and the state they lead to."""
    costs = [np.array(after)]
    for _ in range(turns):
        costs.append(_before(symbol, 1, costs[-1]))
    edits = []
    while len(costs) > 1:
        left, rest = costs[-1][state], costs[-2]
        options = [(edit, cost, move[state]) for edit, cost, move in _choices(symbol) if state in move]
        options.insert(1, ("I", INSERT, _NEXT[state]))
        for edit, cost, to in options:
            if cost + (costs[-1] if edit == "I" else rest)[to] == left:
                break
        edits.append(edit)
        state = to
        if edit != "I":
            costs.pop()
    return "".join(edits), state


def cheapest_edits(runs: Iterable[tuple[tuple[str, int], int]]) -> tuple[int, str]:
    """Cost and edits that repair runs of equal turns, each given as role
    initial and fault; of equally cheap edits, those whose initials come first
    in ASCII order."""
    pieces = []
    for symbol, size in runs:
        pieces += [(symbol, _PIECE)] * (size // _PIECE) + [(symbol, size % _PIECE)] * (size % _PIECE > 0)
    after = [_END]
    for symbol, size in reversed(pieces):
        after.append(_before(symbol, size, after[-1]))
    total, state, edits = int(after[-1][_EMPTY]), _EMPTY, []
    for symbol, size in pieces:
        after.pop()
        least = after[-1].min()  # only differences matter, so that equal runs share what is cached
        found, state = _unroll(symbol, size, state, tuple((after[-1] - least).tolist()))
        edits.append(found)
    while state not in (_EMPTY, _ASSISTANT):
        edits.append("I")
        state = _NEXT[state]
    return total, "".join(edits)


def _conversations(batches: Iterable[pa.RecordBatch]) -> tuple[pa.DataType, Iterator[tuple[object, Iterator[dict]]]]:
    """The type of ``conv_id``, and rows that come sorted by it, one conversation at a time."""
    batches = iter(batches)
    first = next(batches, None)
    if first is None:
        return pa.null(), iter(())
    rows = (row for batch in chain([first], batches) for row in batch.to_pylist())
    return first.schema.field("conv_id").type, groupby(rows, key=lambda row: row["conv_id"])


def _batches(rows: Iterable[dict], schema: list[tuple[str, pa.DataType]], text: str) -> Iterator[pa.RecordBatch]:
    """Rows in batches whose ``text`` column stays small."""
    waiting, size = [], 0
    for row in rows:
        waiting.append(row)
        size += 100 + len(row[text])
        if size > 1 << 20:
            yield pa.RecordBatch.from_pylist(waiting, schema=pa.schema(schema))
            waiting, size = [], 0
    if waiting:
        yield pa.RecordBatch.from_pylist(waiting, schema=pa.schema(schema))


def _plan(rows: Iterator[dict]) -> dict:
    """Counts of faults and the cheapest edits of one conversation."""
    runs, numbers, illegal = [], 0, 0
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    low = last = before = None
    for row in rows:
        initial, turn, fault = row["role"][:1], row["turn"], row["fault"]
        if before is not None:
            illegal += before["role"][:1] + initial not in _LEGAL
            if fault != "blank" and all(row[c] == before[c] for c in ("turn", "digest")):
                fault = "duplicate"
        if fault:
            faults[fault] += 1
        if turn is not None and turn != last:
            low, last, numbers = turn if low is None else low, turn, numbers + 1
        symbol = ("", _GONE) if fault in ("blank", "duplicate") else (initial, _CUT if fault else _NONE)
        if runs and runs[-1][0] == symbol:
            runs[-1][1] += 1
        else:
            runs.append([symbol, 1])
        before = row
    cost, audit = cheapest_edits(runs)
    return {"gaps": last - low + 1 - numbers if numbers else 0, **faults, "illegal": illegal, "cost": cost, "audit": audit}


def _plans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind, conversations = _conversations(batches)
    schema = [("conv_id", kind), *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())]
    yield from _batches(({"conv_id": conv_id, **_plan(rows)} for conv_id, rows in conversations), schema, "audit")


def _in_order(rows: DataFrame, *first: str) -> DataFrame:
    """Each conversation in one task, sorted on disk where it must be, so that tasks only stream through it."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *first, F.col("turn").asc_nulls_first(), "role", "text")


def _turns(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation of ``turns(conv_id, turn, role, text)``.

    Returns ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``:
    missing turn numbers, turns by their first fault, neighbours whose roles do
    not follow each other, and the cost and initials of the edits (Keep,
    Relabel, Delete, Insert).  A turn is blank without a character other than
    white space, a duplicate if role and text came before, and truncated if
    its last character does not end a sentence.  Blank and duplicate turns are
    deleted.

    Turns are taken by number, those without one first, then by role and text.
    A null role or text counts as a space, and rows without ``conv_id`` as one
    conversation.  An empty table gives no rows.
    """
    rows = _turns(turns).withColumn("digest", F.unhex(F.md5(F.concat_ws("\\0", "role", "text")))).withColumn("key", F.struct("conv_id", "digest"))
    first = rows.groupBy("key").agg(F.min(F.struct("turn")).alias("first"), F.max(F.struct("turn")).alias("last")).where("first < last")
    end = F.right(F.rtrim("text", F.lit(_SPACE)), F.lit(1))
    fault = (F.when(end == "", "blank").when(F.struct("turn") > F.col("first"), "duplicate")
             .when(~end.isin(".", "!", "?"), "truncated"))
    judged = rows.join(first.drop("last"), "key", "left").withColumn("fault", fault)
    return _in_order(judged.select("conv_id", "turn", "role", "text", "digest", "fault")).drop("text").mapInArrow(
        _plans, _PLAN.format(turns.schema["conv_id"].dataType.simpleString()))


def _edited(conv_id: object, rows: Iterator[dict]) -> Iterator[dict]:
    """A conversation's turns after the edits that its first row holds."""
    state, position = _EMPTY, 0
    for edit in next(rows)["text"]:
        row = {"role": "", "text": ""} if edit == "I" else next(rows)
        if edit == "D":
            continue
        state = _KEEP[row["role"][:1]][state] if edit == "K" else _NEXT[state]
        yield {"conv_id": conv_id, "position": position, "role": row["role"] if edit == "K" else _ROLE[state], "text": row["text"]}
        position += 1


def _apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind, conversations = _conversations(batches)
    schema = [("conv_id", kind), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())]
    yield from _batches((row for conv_id, rows in conversations for row in _edited(conv_id, rows)), schema, "text")


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns ``conv_id, position, role, text`` that the edits of
    :func:`plan_repairs` make of ``turns``; each conversation comes in order and
    from one task.  Inserted turns have an empty text."""
    edits = plans.select("conv_id", F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), F.lit("").alias("role"),
                         F.col("audit").alias("text"), F.lit(0).alias("kind"))
    return _in_order(edits.unionByName(_turns(turns).withColumn("kind", F.lit(1))), "kind").mapInArrow(
        _apply, _TURN.format(turns.schema["conv_id"].dataType.simpleString()))


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digest(rows: Iterator[dict]) -> str:
        found = sha256()
        for row in rows:
            found.update(f"{chr(10) * (row['position'] > 0)}{row['role']}:{row['text']}".encode())
        return found.hexdigest()

    kind, conversations = _conversations(batches)
    yield from _batches(({"conv_id": conv_id, "repaired_sha256": digest(rows)} for conv_id, rows in conversations),
                        [("conv_id", kind), ("repaired_sha256", pa.string())], "repaired_sha256")


def repair_summary(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """:func:`plan_repairs` of every ``conv_id`` of ``conversations``, with the
    SHA-256 of the repaired turns as lines ``role:text``.

    A conversation of which ``turns`` has nothing needs no repair: zeros, no
    edits and the digest of the empty string.
    """
    plans = plan_repairs(turns)
    digests = apply_repairs(turns, plans).mapInArrow(_digests, plans.select("conv_id", F.lit("").alias("repaired_sha256")).schema)
    key = F.struct("conv_id").alias("key")
    known = conversations.select("conv_id", key).distinct()
    joined = known.join(plans.select(key, *plans.columns[1:]), "key", "left").join(digests.select(key, "repaired_sha256"), "key", "left")
    return joined.select("conv_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in plans.columns[1:-1]),
                         F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
