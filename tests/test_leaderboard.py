"""The stored leaderboard and its stints against plain counting.

All statuses here are made up for the tests.
"""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from postwave.schemas import STATUS
from postwave.streaming import trending

START = datetime(2026, 3, 1, 0, 59, 40)
SIZE = 60


def _status(status_id, second, text):
    user = {"id": 1, "name": "n", "screen_name": "s", "mini_profile_image_url": None, "lang": "de", "time_zone": None}
    at = START + timedelta(seconds=second)
    return {"status_id": status_id, "ts": at, "received_at": at, "text": text, "lang": "en", "source": "web", "user": user, "geo_location": None}


def _boards(statuses, k):
    """The top ``k`` of every second whose trailing minute holds a tag."""
    found = {}
    for end in range(1, max(s for s, _ in statuses) + SIZE + 1):
        counts = Counter(tag for second, tags in statuses if end - SIZE <= second < end for tag in tags)
        if counts:
            found[START + timedelta(seconds=end)] = sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:k]
    return found


def _stints(boards):
    found, open_ = [], {}
    for end in sorted(boards):
        ranks = {tag: (rank, cnt) for rank, (tag, cnt) in enumerate(boards[end], 1)}
        for tag, (rank, cnt) in ranks.items():
            stint = open_.get(tag)
            if stint is None or stint[2] != end - timedelta(seconds=1):
                open_[tag] = stint = [tag, end, end, rank, cnt, end]
                found.append(stint)
            stint[2], stint[3] = end, min(stint[3], rank)
            if cnt > stint[4]:
                stint[4:] = cnt, end
    return sorted(map(tuple, found))


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 0, 1]])
def test_refreshes_and_stints_equal_counting(spark, workdir, order):
    """Three files arrive one by one, also with an old one last, and the job restarts between them."""
    rnd = random.Random(8)
    tags = [f"#t{min(rnd.randint(0, 14), rnd.randint(0, 14))}" for _ in range(200)]
    statuses = [(second, rnd.sample(tags, rnd.randint(0, 2))) for second in sorted(rnd.choices([*range(150), *range(400, 460)], k=150))]
    rows = [_status(i, second, " ".join(found)) for i, (second, found) in enumerate(statuses)]
    for batch, part in enumerate(order):
        spark.createDataFrame(rows[part * 50:part * 50 + 50], STATUS).coalesce(1).write.mode("append").parquet(f"{workdir}/in")
        trending.start(spark, f"{workdir}/in", f"{workdir}/out", f"{workdir}/checkpoint", code=None, size_s=SIZE, slide_s=1, k=3,
                       available_now=True, print_lines=batch == 0).awaitTermination()
    board = trending.Leaderboard(spark, f"{workdir}/out", size_s=SIZE, slide_s=1, k=3)
    board.close(3)
    want = _boards(statuses, 3)
    got = {}
    for row in board.refreshes().orderBy("window_end", "rank").collect():
        got.setdefault(row.window_end, []).append((row.tag, row.cnt))
    assert got == want
    assert sorted(map(tuple, board.stints().collect())) == _stints(want)
    moment = START + timedelta(seconds=100)
    assert [(r.tag, r.cnt) for r in board.at(moment).orderBy("rank").collect()] == want[moment]


def test_reading_refreshes_does_not_shuffle_rankings(spark, workdir):
    board = trending.Leaderboard(spark, workdir, size_s=SIZE, slide_s=1, k=3)
    for batch in range(2):
        rows = [(i, START + timedelta(seconds=30 * batch + i), f"#a #b{i % 3}") for i in range(30)]
        board.add(spark.createDataFrame(rows, "status_id long, received_at timestamp, text string"), batch)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with rankings too large to send
    try:
        plan = board.refreshes()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
