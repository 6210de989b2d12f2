from datetime import date, datetime, timezone
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from postwave.operators.store import current_versions, key_collisions, nonblank, write_store
from postwave.plans.store import compact, erase, rescore, upsert
from postwave.schemas import POST_STORE
from postwave.sources import read_post_store

T = datetime(2026, 2, 1, 10, 0, 0, 123000, tzinfo=timezone.utc)


def _row(status_id, batch_id, user, text, score, ts=T):
    return (status_id, batch_id, date(2026, 2, 1), ts, user, 1, "h", None, text, None, None, "en", "web", score)


def _store(spark, rows):
    return spark.createDataFrame(rows, POST_STORE)


def test_last_write_wins_per_date_and_user(spark):
    store = _store(spark, [
        _row(1, 0, "Ann", "first", 2), _row(1, 0, "Ann", "first", 2),
        _row(1, 1, "Ann", "rescored", 3), _row(2, 1, "Ann", "other post", 4),
        _row(3, 0, "ann", " \t", -1), _row(4, 5, "Bo", None, 1, ts=T.replace(hour=11)),
    ])
    got = {(r.user, r.date.hour): (r.status_id, r.text, r.score) for r in current_versions(store).collect()}
    assert got == {("Ann", 10): (2, "other post", 4), ("ann", 10): (3, " \t", -1), ("Bo", 11): (4, None, 1)}
    assert [r.user for r in nonblank(current_versions(store)).collect()] == ["Ann"]
    col = key_collisions(store).collect()
    assert [(r.user, r.posts, r.versions, r.kept_status_id) for r in col] == [("Ann", 2, 4, 2)]


def test_upsert_rerun_is_idempotent_and_compaction_round_trips(spark, workdir):
    base = f"{workdir}/batches"
    first = _store(spark, [_row(1, 0, "Ann", "one", 1)]).drop("batch_id", "day")
    second = _store(spark, [_row(1, 1, "Ann", "one again", 2), _row(5, 1, "Cy", "new", 3)]).drop("batch_id", "day")
    upsert(spark, base, first, 0)
    upsert(spark, base, second, 1)
    upsert(spark, base, second, 1)
    assert read_post_store(spark, base).count() == 3
    target = compact(spark, [base], f"{workdir}/compacted")
    got = {r.user: (r.batch_id, r.text) for r in read_post_store(spark, target).collect()}
    assert got == {"Ann": (1, "one again"), "Cy": (1, "new")}
    assert sorted(current_versions(read_post_store(spark, base)).collect()) == \
        sorted(read_post_store(spark, target).select(*POST_STORE.fieldNames()).collect())


def _versions(spark, location):
    return {(r.user, r.status_id, r.id, r.text, r.score) for r in read_post_store(spark, location).collect()}


def test_erased_author_leaves_no_file_and_gives_way_to_others(spark, workdir):
    rows = [_row(1, 0, "Ann", "other author", 2), _row(2, 1, "Ann", "overwrites it", 3)[:5] + (7,) + _row(2, 1, "Ann", "overwrites it", 3)[6:],
            _row(3, 2, "Bo", "mentions @7", 2), _row(4, 2, "Bo", "of the author", 2)[:5] + (7,) + _row(4, 2, "Bo", "of the author", 2)[6:]]
    write_store(_store(spark, rows), workdir)
    untouched = {p for p in Path(workdir).rglob("batch_id=0/*.parquet")}
    assert erase(spark, workdir, 99) == 0
    assert erase(spark, workdir, 7) == 2
    assert _versions(spark, workdir) == {("Ann", 1, 1, "other author", 2), ("Bo", 3, 1, "mentions @7", 2)}
    assert untouched < {*Path(workdir).rglob("*.parquet")}
    assert all(7 not in pq.read_table(p, columns=["id"], partitioning=None)["id"].to_pylist() for p in Path(workdir).rglob("*.parquet"))
    assert {r.text for r in current_versions(read_post_store(spark, workdir)).collect()} == {"other author", "mentions @7"}
    assert erase(spark, workdir, 7) == 0


def test_rescoring_writes_changed_posts_once(spark, workdir):
    words = spark.createDataFrame([("good", 3), ("awful", -5)], "word string, valence int")
    rows = [_row(1, 0, "Ann", "good day.", 0), _row(2, 4, "Bo", "awful day. good.", -1), _row(3, 1, "Cy", "a day", 2), _row(4, 1, "Di", " ", 2),
            _row(5, 1, "Ed", None, -999), _row(6, 0, "Bo", "good", 0)]
    write_store(_store(spark, rows), f"{workdir}/old")
    places = [f"{workdir}/old", f"{workdir}/new"]
    found = {(r.user, r.status_id, r.old_score, r.new_score) for r in rescore(spark, places, words).collect()}
    assert found == {("Ann", 1, 0, 3), ("Bo", 2, -1, 1), ("Di", 4, 2, -999)}
    assert {r.batch_id for r in read_post_store(spark, places[1]).collect()} == {5}
    assert _versions(spark, places[1]) == {("Ann", 1, 1, "good day.", 3), ("Bo", 2, 1, "awful day. good.", 1), ("Di", 4, 1, " ", -999)}
    assert rescore(spark, places, words).count() == 0
