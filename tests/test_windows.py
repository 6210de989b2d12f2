import random
import re
from collections import Counter
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from postwave.operators.hashtags import rankings_from_panes, sliding_counts, sliding_top_k

EPOCH = datetime(1970, 1, 1)


def _events(spark, n=400, seed=7):
    rnd = random.Random(seed)
    start = datetime(2026, 3, 1)
    rows = [(start + timedelta(seconds=rnd.randint(0, 300), microseconds=rnd.randint(0, 999999)),
             rnd.choice(["#a", "#b", "#c", "#d", "#A", "#", "#é"])) for _ in range(n)]
    return rows, spark.createDataFrame(rows, "t timestamp, tag string")


def _brute(rows, size, slide):
    counts = Counter()
    for t, tag in rows:
        micros = (t - EPOCH) // timedelta(microseconds=1)
        pane = micros // (slide * 1_000_000)
        for end in range(pane + 1, pane + 1 + size // slide):
            counts[(end, tag)] += 1
    return counts


def test_pane_counts_equal_brute_force(spark):
    rows, df = _events(spark)
    got = {((r.window_end - EPOCH) // timedelta(seconds=10), r.tag): r.cnt
           for r in sliding_counts(df, "t", 60, 10).collect()}
    assert got == dict(_brute(rows, 60, 10))


def test_fine_slide_top_k_equals_brute_force(spark):
    rows, df = _events(spark, n=150)
    size, slide, k = 40, 2, 3
    counts = _brute(rows, size, slide)
    by_end = {}
    for (end, tag), c in counts.items():
        by_end.setdefault(end, []).append((-c, tag.encode("utf-8"), tag))
    expected = set()
    for end, items in by_end.items():
        for rank, (neg, _b, tag) in enumerate(sorted(items)[:k], start=1):
            expected.add((end, rank, tag, -neg))
    got = {((r.window_end - EPOCH) // timedelta(seconds=slide), r.rank, r.tag, r.cnt)
           for r in sliding_top_k(df, "t", size, slide, k).collect()}
    assert got == expected


def _ranked_by_hand(rows, size, slide, k):
    by_end = {}
    for (end, tag), count in _brute(rows, size, slide).items():
        by_end.setdefault(end, []).append((-count, tag))
    return {(end, rank, tag, -neg) for end, items in by_end.items()
            for rank, (neg, tag) in enumerate(sorted(items)[:k], start=1)}


def _ranked(spark, rows, size, slide, k):
    df = spark.createDataFrame(rows, "t timestamp, tag string")
    return {((r.window_end - EPOCH) // timedelta(seconds=slide), r.rank, r.tag, r.cnt)
            for r in sliding_top_k(df, "t", size, slide, k).collect()}


def test_count_that_stays_constant_keeps_every_window_end(spark):
    # one leaves the window just as the next enters
    rows = [(datetime(2026, 3, 1) + timedelta(seconds=40 * i), "#steady") for i in range(6)]
    got = _ranked(spark, rows, 40, 2, 3)
    assert len(got) == 120
    assert got == _ranked_by_hand(rows, 40, 2, 3)


def test_sparse_and_periodic_tags_equal_brute_force(spark):
    rnd = random.Random(3)
    start = datetime(2026, 3, 1)
    rows = [(start + timedelta(seconds=period * i + shift), tag)
            for tag, period, shift in (("#a", 60, 0), ("#b", 30, 7), ("#c", 20, 1)) for i in range(600 // period)]
    rows += [(start + timedelta(seconds=rnd.randint(0, 5000)), f"#{rnd.randint(0, 4)}") for _ in range(60)]
    assert _ranked(spark, rows, 60, 1, 2) == _ranked_by_hand(rows, 60, 1, 2)


def test_missing_keys_are_not_ranked(spark):
    start = datetime(2026, 3, 1)
    rows = [(start + timedelta(seconds=i % 50), tag) for i in range(100) for tag in ("#a", "#b", "#c")[:1 + i % 3]]
    assert _ranked(spark, rows + [(t, None) for t, _ in rows], 60, 1, 3) == _ranked_by_hand(rows, 60, 1, 3)


def test_only_the_named_window_ends_are_ranked(spark):
    rows, df = _events(spark, n=150)
    panes = df.selectExpr("floor(unix_micros(t) / 1000000) AS pane", "tag AS _key").groupBy("pane", "_key").agg(F.count("*").alias("cnt"))
    first = (datetime(2026, 3, 1) - EPOCH) // timedelta(seconds=1) + 70
    found = rankings_from_panes(panes, 60, 1, 3, ends=(first, first + 20)).collect()
    got = {(end, r.rank, r.tag, r.cnt) for r in found for end in range(r.first_end, r.next_end)}
    assert got == {r for r in _ranked_by_hand(rows, 60, 1, 3) if first <= r[0] <= first + 20}


def test_ranking_shuffles_counts_only_where_they_can_rank(spark):
    panes = spark.range(5000).selectExpr("id AS pane", "concat('#', id % 40) AS _key", "1L AS cnt")
    ranked = rankings_from_panes(panes, 3600, 1, 10, ends=(1, 8600))
    ranked.collect()
    plan = ranked._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    shuffles = [re.sub(r"#\d+L?", "", keys) for line in plan.splitlines() if "ReusedExchange" not in line
                for keys in re.findall(r"Exchange hashpartitioning\((.*), \d+\)", line)]
    assert sorted(shuffles) == ["_bucket", "_bucket", "_bucket", "_bucket, _cnt", "_bucket, _idx", "_key"]
