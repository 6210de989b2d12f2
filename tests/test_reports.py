"""Reports and stream jobs over a small data folder, against rows worked out by hand.

All statuses, posts and texts here are made up for the tests.
"""

import json
from datetime import datetime, timedelta

import pytest

from postwave.plans import hashtags, publish, sentiment, store, streams
from postwave.schemas import LEXICON, POST_STORE, STATUS, TRAINING_TEXT
from postwave.streaming import posts

START = datetime(2026, 3, 1, 12)


def _status(status_id, minutes, text, lang="en", user_id=1, location=None):
    at = START + timedelta(minutes=minutes)
    user = {"id": user_id, "name": f"n{user_id}", "screen_name": f"s{user_id}", "mini_profile_image_url": None, "lang": "en", "time_zone": None}
    return {"status_id": status_id, "ts": at, "received_at": at, "text": text, "lang": lang, "source": "web", "user": user,
            "geo_location": location}


STATUSES = [
    _status(1, 0, "#old #old good"), _status(2, 30, "#b awful"), _status(3, 50, "#b #a"), _status(4, 89, "#c"),
    _status(5, 89.5, "#foreign", lang="de"), _status(4, 89.9, "#again"), _status(6, 20, None),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("reports"))
    post = dict.fromkeys(POST_STORE.fieldNames()) | {"date": START, "status_id": 1, "batch_id": 1, "score": 2}
    stored = [post | {"user": f"u{i}", "text": text, "language": language, "device": "web"}
              for i, (text, language) in enumerate([("a", "en"), ("b", "en"), ("c", "de"), (" ", "fr")])]
    texts = [(1, "A GOOD day", "en", 4), (2, "a good day", "en", 4), (3, "an awful day", "en", 4), (4, None, "en", 0), (5, " ", "en", 0),
             (6, "good", "en", None)]
    for name, rows, schema in (("statuses", STATUSES, STATUS), ("post_store", stored, POST_STORE), ("training_texts", texts, TRAINING_TEXT),
                               ("lexicon", [("good", 3), ("awful", -3)], LEXICON)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_latest_leaderboard_counts_the_last_hour_only(spark, folder):
    end = START + timedelta(minutes=89, seconds=2)
    expected = [(end, 1, "#b", 2), (end, 2, "#a", 1), (end, 3, "#c", 1)]
    assert sorted(map(tuple, hashtags.latest_leaderboard(spark, folder).collect())) == expected
    every = hashtags.trending(spark, folder).where(f"window_end = timestamp'{end}'")
    assert sorted(map(tuple, every.collect())) == expected


def test_published_snapshot_and_messages_agree(spark, folder, workdir):
    found = publish.results_publish(spark, folder, workdir).collect()
    assert sorted((r.kind, r["rank"], r.value, r.cnt) for r in found) == [
        ("device", 1, "web", 3), ("language", 1, "en", 2), ("language", 2, "de", 1),
        ("leaderboard", 1, "#b", 2), ("leaderboard", 2, "#a", 1), ("leaderboard", 3, "#c", 1)]
    messages = [json.loads(r.payload) for r in spark.read.parquet(f"{workdir}/messages").collect()]
    assert sorted((m["kind"], m["value"]) for m in messages) == sorted((r.kind, r.value) for r in found)


def test_scores_are_spread_over_labels(spark, folder):
    found = {(r.label, r.score): (r.docs, r.share) for r in sentiment.sentiment_score_eval(spark, folder).collect()}
    good, awful, unknown = (4, 3), (4, 1), (0, -999)
    assert found[unknown] == (2, 1.0)
    assert sum(docs for docs, _ in found.values()) == 5
    assert found[good] == (2, pytest.approx(2 / 3)) and found[awful] == (1, pytest.approx(1 / 3))


def test_estimated_reach_is_close_for_rare_and_common_tags(spark, workdir):
    rows = [_status(i, 0, "#common #rare" if i < 3 else "#common", user_id=i % 4000) for i in range(5000)]
    spark.createDataFrame(rows, STATUS).write.parquet(f"{workdir}/statuses.parquet")
    found = {r.tag: r.authors for r in hashtags.approx_hashtag_reach(spark, workdir).collect()}
    assert found == {"#common": pytest.approx(4000, rel=0.05), "#rare": 3}


def test_ingest_keeps_deliveries_and_quarantines_the_rest(spark, workdir):
    rows = [*STATUSES, _status(None, 5, "no id")]
    spark.createDataFrame(rows, STATUS).write.parquet(f"{workdir}/in")
    posts.start_ingest(spark, f"{workdir}/in", f"{workdir}/out", f"{workdir}/checkpoint", available_now=True).awaitTermination()
    raw = spark.read.parquet(f"{workdir}/out/raw")
    assert sorted((r.status_id, r.received_at, r.text, r.screen_name) for r in raw.collect()) == sorted(
        (r["status_id"], r["received_at"], r["text"], "s1") for r in STATUSES)
    bad = [json.loads(r.record) for r in spark.read.parquet(f"{workdir}/out/quarantine").collect()]
    assert [(b.get("status_id"), b["text"]) for b in bad] == [(None, "no id")]


def test_stream_pairs_texts_with_scores(spark, folder):
    found = streams.scored_text_stream(spark, folder)
    assert dict(found.dtypes)["score"] == "double"
    scores = {r.text: r.score for r in found.collect()}
    assert len(scores) == found.count() == 6
    assert scores[None] == -999 and scores["#old #old good"] > scores["#b awful"]


def test_main_job_ranks_statuses_of_all_languages_every_second(spark, folder):
    found = streams.combined_stream(spark, folder).where("tag = '#foreign'")
    assert found.count() == 3600 and {r.cnt for r in found.select("cnt").distinct().collect()} == {1}


def test_undated_posts_and_sample(spark, folder):
    undated, sample = store.undated_posts(spark, folder).collect(), store.post_sample(spark, folder, 2).collect()
    assert sorted((r.user, r.date) for r in undated) == [("u0", None), ("u1", None), ("u2", None)]
    assert len(sample) == 2 and {r.user for r in sample} < {"u0", "u1", "u2"}
