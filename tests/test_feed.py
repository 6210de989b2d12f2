from datetime import datetime, timezone

from pyspark.sql import functions as F

from postwave.operators.feed import decode_messages, encode_messages, leaderboard_line, map_markers


def _records(spark):
    # Made-up post records for the tests.
    rows = [
        (1, 10, "Ann|B", None, "hi there", 35.630029, 1e-4, 3,
         datetime(2024, 1, 1, 0, 0, 7, 179000, tzinfo=timezone.utc), "ann"),
        (2, 11, "Bo", "http://i/2.jpg", "plain", None, -0.5, -999,
         datetime(2026, 3, 1, 0, 0, 7, tzinfo=timezone.utc), "bo"),
    ]
    return spark.createDataFrame(rows, "status_id long, id long, user string, profile_image_url string, "
                                       "text string, latitude double, longitude double, score int, "
                                       "date timestamp, screen_name string")


def test_encode_prints_nulls_jvm_doubles_and_dates(spark):
    got = {r.status_id: r.message for r in encode_messages(_records(spark)).collect()}
    assert got[1] == "10|Ann|B|null|hi there|35.630029|1.0E-4|3|Mon Jan 01 00:00:07 UTC 2024"
    assert got[2] == "11|Bo|http://i/2.jpg|plain|null|-0.5|-999|Sun Mar 01 00:00:07 UTC 2026"


def test_decode_round_trip_and_rejects(spark):
    msgs = spark.createDataFrame([
        (1, "11|Bo|http://i/2.jpg|plain|null|-0.5|-999|Sun Mar 01 00:00:07 UTC 2026"),
        (2, "11|Bo|null|pl|ain|1.0|2.0|1|Sun Mar 01 00:00:07 UTC 2026"),
        (3, "11|Bo"),
        (4, ""),
        (5, "x|Bo|null|t|1.0|2.0|1|Sun Mar 01 00:00:07 UTC 2026"),
        (6, "12|C|null|t|1.0E-4|2|4|Sat Feb 28 16:00:07 PST 2026"),
        (7, "12|C|null||null|null|4|Sun Mar 01 00:00:07 CET 2026"),
    ], "msg_id long, payload string")
    got = {r.msg_id: r for r in decode_messages(msgs).collect()}
    assert got[1].valid and got[1].id == 11 and got[1].profile_image_url == "http://i/2.jpg"
    assert got[1].latitude is None and got[1].longitude == -0.5 and got[1].score == -999
    assert got[1].date == datetime(2026, 3, 1, 0, 0, 7)
    for bad in (2, 3, 4, 5, 7):
        assert not got[bad].valid and got[bad].id is None and got[bad].text is None
    assert got[6].valid and got[6].latitude == 1e-4
    assert got[6].date == datetime(2026, 3, 1, 0, 0, 7)


def test_markers_and_leaderboard_lines(spark):
    recs = _records(spark)
    got = {r.status_id: r for r in map_markers(recs, "https://site.example").collect()}
    assert (got[1].sentiment, got[1].label, got[1].colour, got[1].emoji) == (1, "Positive", "green", "\U0001F44D")
    assert (got[2].sentiment, got[2].label, got[2].colour, got[2].emoji) == (None, "Unknown", "#E5DBD2", None)
    assert got[1].title == "@Ann|B" and got[1].link == "https://site.example/ann/status/1"
    df = spark.createDataFrame([("#abc", 12)], "tag string, cnt long")
    assert df.select(leaderboard_line().alias("l")).first().l == "#abc, (12 tweets)"
