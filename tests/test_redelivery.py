"""Statuses delivered again, in other files and with other content.

All statuses here are made up for the tests.
"""

from datetime import datetime, timedelta

from postwave.operators.statuses import first_deliveries
from postwave.operators.store import current_versions
from postwave.schemas import POST_STORE, STATUS
from postwave.streaming import posts
from postwave.streaming.source import mark_new_statuses, new_statuses, status_stream

START = datetime(2026, 3, 1)


def _status(status_id, received_at, text="made up #tag", ts=START):
    user = {"id": 1, "name": "n", "screen_name": "s", "mini_profile_image_url": None, "lang": "en", "time_zone": None}
    return {"status_id": status_id, "ts": ts, "received_at": received_at, "text": text, "lang": "en", "source": "web",
            "user": user, "geo_location": None}


def test_status_redelivered_after_ten_days_counts_once(spark, workdir):
    later = START + timedelta(days=10)
    found = []
    for rows in ([_status(1, START), _status(2, START + timedelta(1)), _status(2, START)], [_status(1, later), _status(3, later)]):
        spark.createDataFrame(rows, STATUS).coalesce(1).write.mode("append").parquet(f"{workdir}/in")
        stream = mark_new_statuses(status_stream(spark, f"{workdir}/in", columns=["text"]))
        # A batch that runs twice finds the same statuses.
        stream.writeStream.foreachBatch(lambda batch, _: found.extend(
            sorted((r.status_id, r.received_at) for r in new_statuses(batch, ["text"]).collect()) for _ in range(2))).option(
            "checkpointLocation", f"{workdir}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    assert found == [[(1, START), (2, START)]] * 2 + [[(3, later)]] * 2


def test_greatest_of_equally_early_deliveries_wins(spark):
    rows = [_status(1, START, "b"), _status(1, START, None), _status(1, START, "a"), _status(1, START + timedelta(1), "z")]
    for order in (rows, rows[::-1]):
        df = spark.createDataFrame(order, STATUS).repartition(3)
        assert [tuple(r) for r in first_deliveries(df, ["text"]).collect()] == [(1, START, "b")]


def test_greatest_of_equal_store_versions_wins(spark):
    row = dict.fromkeys(POST_STORE.fieldNames()) | {"date": START, "user": "u", "status_id": 1, "batch_id": 1}
    rows = [row | {"text": "b", "score": 1}, row | {"text": "a", "score": 3}]
    for order in (rows, rows[::-1]):
        got = current_versions(spark.createDataFrame(order, POST_STORE), columns=["date", "user", "text", "score"])
        assert [tuple(r) for r in got.collect()] == [(START, "u", "b", 1)]


def test_emitted_hour_is_corrected_when_its_statuses_land_late(spark, workdir):
    schema = "hour_start timestamp, statuses long, scored long, score_sum long, late long, clock timestamp, batch_id long"
    for batch, row in enumerate([(START, 2, 2, 4, 0, START + timedelta(hours=5)), (START, 1, 1, 4, 3, START + timedelta(hours=5))]):
        spark.createDataFrame([(*row, batch)], schema).write.mode("append").partitionBy("batch_id").parquet(f"{workdir}/partials")
        posts.emit_closed_hours(spark, workdir, batch)
    assert [tuple(r) for r in posts.read_hourly(spark, workdir).collect()] == [(START, 3, 3, 8 / 3, 3)]
