import pytest
from pyspark.sql import functions as F

from postwave.functions.text import is_blank, jvm_trim, mentions, space_pieces, strip_newlines, utf16_length
from postwave.operators.hashtags import hashtags, tokens


def _tags(spark, text):
    df = spark.createDataFrame([(1, text)], "status_id long, text string")
    return [r.tag for r in hashtags(df).orderBy("pos").collect()]


@pytest.mark.parametrize("text, expected", [
    ("#a #a #A", ["#a", "#a", "#A"]),
    ("#a, # x#b", ["#a,", "#"]),
    ("x\n#a", []),
    ("#a\n#b", ["#a\n#b"]),
    ("#a\t  #b\n", ["#a", "#b"]),
    ("\t#a", []),
    ("#a\xa0", ["#a\xa0"]),
    ("", []),
    (None, []),
])
def test_hashtag_rules(spark, text, expected):
    assert _tags(spark, text) == expected


def test_hashtag_positions_count_every_piece(spark):
    df = spark.createDataFrame([(7, "a  #b c #d")], "status_id long, text string")
    assert [(r.pos, r.tag) for r in hashtags(df).orderBy("pos").collect()] == [(2, "#b"), (4, "#d")]


@pytest.mark.parametrize("text, pieces", [
    ("a b", ["a", "b"]),
    ("a  b", ["a", "", "b"]),
    ("a b  ", ["a", "b"]),
    ("   ", []),
    ("", [""]),
    (" a", ["", "a"]),
    ("a\tb\nc\xa0d", ["a\tb\nc\xa0d"]),
    ("x \n", ["x", "\n"]),
])
def test_space_pieces_follow_jvm_split(spark, text, pieces):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(space_pieces("t").alias("p")).first().p == pieces


def test_tokens_of_null_text_are_none(spark):
    df = spark.createDataFrame([(1, None)], "status_id long, text string")
    assert tokens(df).count() == 0


def test_trim_blank_newlines_length(spark):
    rows = [("\x00 \t a \n",), ("\xa0",), (" \t\n",), (None,), ("a\nb\r\nc",), ("a\U0001F600",)]
    df = spark.createDataFrame(rows, "t string")
    out = df.select(jvm_trim("t").alias("trim"), is_blank("t").alias("blank"),
                    strip_newlines("t").alias("lf"), utf16_length("t").alias("n")).collect()
    assert out[0].trim == "a" and not out[0].blank
    assert out[1].trim == "\xa0" and not out[1].blank
    assert out[2].blank and out[3].blank
    assert out[4].lf == "ab\rc"
    assert out[5].n == 3


def test_mentions_are_lower_cased_ascii_runs(spark):
    df = spark.createDataFrame([("RT @Ab_1: hi @x-y @ @Zé mail a@b",)], "t string")
    assert df.select(mentions("t").alias("m")).first().m == ["ab_1", "x", "z", "b"]
