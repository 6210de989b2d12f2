"""What streams deliver: feed messages, previews and statuses from a topic.

All statuses and messages here, broken ones too, are made up for the tests.
"""

import json
import shutil
from contextlib import contextmanager
from datetime import datetime, timedelta

import pytest

from postwave.schemas import STATUS
from postwave.sources import read_lexicon
from postwave.streaming import posts, publish

START = datetime(2026, 3, 1)


def _status(status_id, text="made up", geo=None):
    user = {"id": 1, "name": "n|m", "screen_name": "s", "mini_profile_image_url": None, "lang": "en", "time_zone": None}
    return {"status_id": status_id, "ts": START, "received_at": START + timedelta(seconds=status_id), "text": text, "lang": "en",
            "source": "web", "user": user, "geo_location": geo}


def _land(spark, folder, rows):
    spark.createDataFrame(rows, STATUS).coalesce(1).write.mode("append").parquet(folder)


def _sent(spark, folder):
    return sorted(r.payload for r in spark.read.schema("channel string, payload string").json(folder).collect())


def test_every_located_post_is_sent_once_across_restarts(spark, data_root, workdir):
    words = read_lexicon(spark, f"{data_root}/sf0.001")
    publisher = publish.RecordingPublisher(f"{workdir}/sent")

    def run(checkpoint="checkpoint"):
        publish.start(spark, f"{workdir}/in", f"{workdir}/delivered", f"{workdir}/{checkpoint}", words, publisher,
                      available_now=True).awaitTermination()

    place = {"latitude": None, "longitude": 99.5}
    _land(spark, f"{workdir}/in", [_status(i, geo=place if i % 2 else None) for i in range(120)])
    run()
    _land(spark, f"{workdir}/in", [_status(i, geo=place) for i in range(101, 141)])  # some were delivered before
    run()
    located = [*range(1, 120, 2), *range(120, 141)]
    want = sorted(f"1|n|m|null|made up|null|99.5|2|Sun Mar 01 00:0{i // 60}:{i % 60:02d} UTC 2026" for i in located)
    assert _sent(spark, f"{workdir}/sent") == want
    # The job died after it had sent the last batch, before Spark noted that: the batch runs again.
    shutil.copytree(f"{workdir}/checkpoint", f"{workdir}/older", ignore=_without_last_commit)
    run("older")
    assert _sent(spark, f"{workdir}/sent") == want


def _without_last_commit(folder, names):
    return [n for n in names if folder.endswith("/commits") and n.strip(".").split(".")[0] == "1"]


def test_a_part_that_breaks_off_is_sent_again(spark, workdir):
    class Failing(publish.RecordingPublisher):
        @contextmanager
        def connect(self):
            with super().connect() as client:
                def send(channel, payload):
                    if payload == "7" and fail:
                        raise ConnectionError("made up")
                    client(channel, payload)
                yield send

    messages = spark.range(40).selectExpr("id as status_id", "'c' as channel", "string(id) as payload")
    fail = True
    with pytest.raises(Exception, match="made up"):
        publish.send(messages, Failing(f"{workdir}/sent"), f"{workdir}/delivered", 0)
    fail = False
    for _ in range(2):
        publish.send(messages, Failing(f"{workdir}/sent"), f"{workdir}/delivered", 0)
        assert _sent(spark, f"{workdir}/sent") == sorted(map(str, range(40)))


def test_preview_keeps_the_first_rows_of_each_batch(spark, workdir):
    for low in (0, 50):
        _land(spark, f"{workdir}/in", [_status(i) for i in range(low, low + 30)])
        posts.start_preview(spark, f"{workdir}/in", workdir, f"{workdir}/checkpoint", available_now=True).awaitTermination()
    shown = spark.read.parquet(f"{workdir}/preview").collect()
    assert {(r.batch_id, r.status_id) for r in shown} == {(0, i) for i in range(10)} | {(1, i) for i in range(50, 60)}


def test_bad_messages_are_quarantined_unchanged(spark, workdir):
    good = {"status_id": 1, "ts": "2026-03-01T00:00:00.000001Z", "received_at": "2026-03-01T00:00:05.5Z", "text": "a\nb", "source": "web",
            "user": {"id": 5, "name": "n"}, "geo_location": {}}
    bad = ['{"status_id":1500000', "", "  ", "null", "[]", "5", json.dumps(good)[:-1], json.dumps(good | {"ts": "unknown"}),
           json.dumps(good | {"user": {"id": "x"}}), json.dumps(good | {"status_id": 1.5}), json.dumps([good]), None]
    for values in ([json.dumps(good), *bad], [json.dumps(good), '{"status_id": 2}']):
        spark.createDataFrame([(v,) for v in values], "value string").coalesce(1).write.mode("append").parquet(f"{workdir}/topic")
        posts.start_topic_ingest(spark.readStream.schema("value string").parquet(f"{workdir}/topic"), workdir, f"{workdir}/checkpoint",
                                 available_now=True).awaitTermination()
    rows = spark.read.parquet(f"{workdir}/raw").orderBy("status_id").collect()
    assert [r.status_id for r in rows] == [1, 1, 2]
    first = rows[0]
    assert (first.ts, first.received_at) == (START + timedelta(microseconds=1), START + timedelta(seconds=5.5))
    assert (first.text, first.user_id, first.user_name, first.lang, first.located, first.latitude) == ("a\nb", 5, "n", None, True, None)
    assert rows[2].located is False and rows[2].ts is None
    kept = [r.value for r in spark.read.parquet(f"{workdir}/quarantine").collect()]
    assert sorted(kept, key=str) == sorted(bad, key=str)


def test_messages_are_ingested_without_caching_them(spark, workdir, monkeypatch):
    values = [json.dumps({"status_id": 1}), "cut short"]  # made up for the test
    spark.createDataFrame([(v,) for v in values], "value string").write.parquet(f"{workdir}/topic")
    cached, frame = [], type(spark.range(0))
    for name in ("cache", "persist"):
        monkeypatch.setattr(frame, name, lambda self, *a, f=getattr(frame, name): cached.append(self) or f(self, *a))
    posts.start_topic_ingest(spark.readStream.schema("value string").parquet(f"{workdir}/topic"), workdir, f"{workdir}/checkpoint",
                             available_now=True).awaitTermination()
    assert [r.status_id for r in spark.read.parquet(f"{workdir}/raw").collect()] == [1]
    assert [r.value for r in spark.read.parquet(f"{workdir}/quarantine").collect()] == ["cut short"]
    assert not cached
