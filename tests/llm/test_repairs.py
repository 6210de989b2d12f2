"""Filter interactions, conversation repair and removal of repeats against plain versions.

All texts and turns here, faulty ones too, are made up for the tests.
"""

import hashlib
import heapq
import random
import re
from collections import defaultdict
from itertools import groupby, permutations

import pytest

from postwave.llm import repair, repeats
from postwave.llm.filter_audit import audit_filters
from postwave.llm.repair import apply_repairs, cheapest_edits, plan_repairs, repair_summary
from postwave.llm.repeats import remove_repeats

WORDS = "alpha beta gamma délta of the river stone größe b".split()


def _prose(rnd, n):
    return " ".join(rnd.choices(WORDS, k=n))


# --- filter interactions ------------------------------------------------------

def _plain_audit(docs, labels):
    """Run the five filters over the documents in every order."""
    def fails(doc):
        i, text, _ = doc
        text = text or ""
        words = [w for w in re.split("[ \t-\r]+", text) if w]
        return {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                "E": i is not None and any(j is not None and j < i and (t or "") == text for j, t, _ in docs)}

    parts = defaultdict(list)
    for doc in docs:
        parts[doc[2] or ""].append((doc[0], fails(doc)))
    found, shapley = {}, defaultdict(int)
    for part, rows in parts.items():
        for order in map("".join, permutations("ABCDE")):
            left = rows
            for step, f in enumerate(order, 1):
                gone = [r for r in left if r[1][f]]
                left = [r for r in left if not r[1][f]]
                failing = [r for r in rows if r[1][f]]
                shapley[part, f] += len(gone)
                found[part, order, step] = [
                    len(left), len(gone), sum(r not in gone and r not in left for r in failing),
                    sum(sum(r[1].values()) == 1 for r in failing),
                    sum((r[0], 1) in {(i, q) for i, q, _ in labels if i is not None} for r in gone),
                    sum((r[0], 1) in {(i, t) for i, _, t in labels if i is not None} for r in gone)]
    return {k: [*v, shapley[k[0], k[1][k[2] - 1]]] for k, v in found.items()}


def test_audit_equals_running_the_filters_in_every_order(spark):
    rnd = random.Random(3)
    texts = [rnd.choice(["", "SHOUT ", "50 % "]) + " ".join(f"w{rnd.randint(0, rnd.choice([20, 300]))}" for _ in range(rnd.choice([20, 70])))
             for _ in range(25)]
    docs = [(i, rnd.choice(texts), rnd.choice(["web", "book", None, ""])) for i in range(60)]
    docs += [(60, None, "web"), (61, "", "web"), (None, texts[0], "web"), (62, "x" * 300_000, "long")]
    labels = [(i, rnd.choice([0, 1, None]), rnd.choice([0, 1])) for i in range(0, 60, 2)] + [(None, 1, 1)]
    table = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, source string, failed int, part int")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    rows = audit_filters(table, known).collect()
    assert {(r.part, r.filter_order, r.step): list(r)[3:] for r in rows} == _plain_audit(docs, labels)
    assert len(rows) == 4 * 600
    assert audit_filters(table.limit(0), known).count() == 0


# --- conversation repair ------------------------------------------------------

def _plain_repair(turns):
    """Cheapest edits by trying them in order of cost, then of initials; turns are (role initial, fault)."""
    waiting, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, i, last = heapq.heappop(waiting)
        if (i, last) in seen:
            continue
        seen.add((i, last))
        if i == len(turns) and last in ("", "a"):
            return cost, edits
        other = "a" if last == "u" else "u"
        heapq.heappush(waiting, (cost + 2, edits + "I", i, other))
        if i < len(turns):
            role, fault = turns[i]
            heapq.heappush(waiting, (cost + 3, edits + "D", i + 1, last))
            if fault < 2:
                heapq.heappush(waiting, (cost + fault + 2, edits + "R", i + 1, other))
                if role == other or (role == "s" and not last):
                    heapq.heappush(waiting, (cost + fault, edits + "K", i + 1, role))


@pytest.mark.parametrize("piece", [1, 3, 256])
def test_edits_are_the_cheapest_and_first(monkeypatch, piece):
    monkeypatch.setattr(repair, "_PIECE", piece)
    rnd = random.Random(piece)
    kinds = [("s", 0), ("u", 0), ("a", 0), ("u", 0), ("a", 0), ("u", 1), ("a", 1), ("s", 1), (" ", 0), ("", 2)]
    for _ in range(1500):
        turns = [rnd.choice(kinds) for _ in range(rnd.randint(0, 10))]
        assert cheapest_edits([(k, len(list(g))) for k, g in groupby(turns)]) == _plain_repair(turns)


def test_repair_counts_faults_and_mends_roles(spark):
    turns = [
        (1, 1, "system", "Be kind."), (1, 2, "user", "Hello there."), (1, 3, "user", "Hello there."), (1, 5, "assistant", "Hi"),
        (1, None, None, "No number."), (2, 1, "assistant", None), (2, 2, "assistant", " \t"), (3, 1, "user", "Why?"), (3, 1, "user", "Why?"),
        (None, 4, "user", "Lost."), (4, 7, "user", "x" * 300_000 + "!"), (4, 9, "assistant", "Fine.")]
    table = spark.createDataFrame([(*t, 0) for t in turns], "conv_id long, turn long, role string, text string, position int")
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, None)], "conv_id long")
    got = {r.conv_id: r for r in repair_summary(table, ids).collect()}
    # By number, none first: " " role, system, user, its copy, a cut-off answer.
    assert list(got[1])[1:8] == [1, 0, 1, 1, 2, 7, "DKKDK"]
    assert list(got[2])[1:8] == [0, 2, 0, 0, 1, 6, "DD"]
    assert list(got[3])[1:8] == [0, 0, 1, 0, 1, 5, "KDI"]  # as cheap as KID, and first
    assert list(got[None])[1:8] == [0, 0, 0, 0, 0, 2, "KI"]
    assert list(got[4])[1:8] == [1, 0, 0, 0, 0, 0, "KK"]
    assert list(got[5])[1:8] == [0, 0, 0, 0, 0, 0, ""]
    text = {1: "system:Be kind.\nuser:Hello there.\nassistant:Hi", 2: "", 3: "user:Why?\nassistant:", None: "user:Lost.\nassistant:", 5: ""}
    assert all(got[i].repaired_sha256 == hashlib.sha256(t.encode()).hexdigest() for i, t in text.items())
    assert plan_repairs(table.limit(0)).count() == 0
    mended = apply_repairs(table, plan_repairs(table)).where("conv_id = 3").orderBy("position").collect()
    assert [(r.role, r.text) for r in mended] == [("user", "Why?"), ("assistant", "")]


# --- repeats ------------------------------------------------------------------

def _without_repeats(docs, length):
    seen, found = set(), {}
    for i, text in docs:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for p in range(len(raw) - length + 1):
            if raw[p:p + length] in seen:
                gone[p:p + length] = b"1" * length
            seen.add(raw[p:p + length])
        found[i] = (len(raw), gone.count(b"1"), len([s for s in bytes(gone).split(b"\0") if s]), bytes(b for b, g in zip(raw, gone) if not g))
    return found


@pytest.mark.parametrize("most_phrases", [5_000, 1])
def test_exactly_the_repeated_bytes_go(spark, monkeypatch, most_phrases):
    monkeypatch.setattr(repeats, "MOST_PHRASES", most_phrases)
    rnd = random.Random(most_phrases)
    passages = [_prose(rnd, rnd.randint(15, 60)) for _ in range(6)]
    texts = []
    for _ in range(120):
        parts = [_prose(rnd, rnd.randint(0, 40))]
        for _ in range(rnd.randint(0, 3)):
            parts += [rnd.choice(passages)[rnd.randint(0, 30):], _prose(rnd, rnd.randint(0, 20))]
        texts.append(rnd.choice([" ", ""]).join(parts))
    texts += ["a" * 300, "ab" * 120, None, "", texts[0], "x" * 99, "x" * 100, "x" * 101, "word " * 3_000]
    docs = [*enumerate(texts), (1 << 62, texts[5])]
    table = spark.createDataFrame([(*d, 0, b"") for d in docs], "doc_id long, text string, place int, kept binary")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(table).collect()}
    assert got == _without_repeats(docs, 100)


def test_repeats_in_odd_rows(spark):
    long = "".join(chr(97 + i * i % 23) + str(i) for i in range(200))
    rows = [(None, long), (1, long), (1, long), (1, "other"), (2, long[:150])]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 9, r.n_bytes, r.n_removed) for r in found) == [
        (1, 5, 0), (1, len(long), 0), (1, len(long), 0), (2, 150, 150), (9, len(long), len(long))]
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
