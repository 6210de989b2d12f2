"""The live feed: post records <-> pipe-joined messages, and map markers.

A message is eight fields joined by '|' with no escaping: author id,
display name, avatar URL, text, latitude, longitude, score, date.  Nulls
print as ``null``; doubles print as the JVM prints them; the date reads
``EEE MMM dd HH:mm:ss zzz yyyy`` without milliseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POST_CHANNEL = "StreamingTweet"
LEADERBOARD_CHANNEL = "HotHashTag"
FEED_DATE_FORMAT = "EEE MMM dd HH:mm:ss zzz yyyy"

MESSAGE_FIELDS = ["id", "user", "profile_image_url", "text", "latitude", "longitude", "score", "date"]

# English day and month abbreviations of the message date.
WEEKDAYS = "Mon|Tue|Wed|Thu|Fri|Sat|Sun"
MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
# Zone abbreviations a message date may carry, with their offsets in hours.
ZONE_OFFSETS = {"UTC": 0, "GMT": 0, "PST": -8, "PDT": -7}

_DATE_RE = (rf"^(?:{WEEKDAYS}) ({MONTHS}) (\d{{2}}) (\d{{2}}:\d{{2}}:\d{{2}}) "
            rf"({'|'.join(ZONE_OFFSETS)}) (\d{{4}})\z")
_INT_RE = r"^[-+]?\d+\z"
_DOUBLE_RE = r"^[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\z"


def encode_messages(records: DataFrame, key: str = "status_id") -> DataFrame:
    """``key, message`` for post records; the message is built JVM-side."""
    def field(name):
        c = F.col(name)
        if name == "date":
            c = F.date_format(c, FEED_DATE_FORMAT)
        return F.coalesce(c.cast("string"), F.lit("null"))

    return records.select(key, F.concat_ws("|", *[field(n) for n in MESSAGE_FIELDS]).alias("message"))


def feed_messages(records: DataFrame) -> DataFrame:
    """``channel, status_id, payload`` of post records for the live feed."""
    return encode_messages(records).select(F.lit(POST_CHANNEL).alias("channel"), "status_id", F.col("message").alias("payload"))


def _parse_date(text):
    parts = F.regexp_extract_all(text, F.lit(_DATE_RE), 0)
    matched = F.size(parts) == 1
    # Groups: 1 month, 2 day, 3 time, 4 zone, 5 year.
    local = F.concat_ws(" ", F.regexp_extract(text, _DATE_RE, 5), F.regexp_extract(text, _DATE_RE, 1),
                        F.regexp_extract(text, _DATE_RE, 2), F.regexp_extract(text, _DATE_RE, 3))
    zone = F.regexp_extract(text, _DATE_RE, 4)
    offset = F.lit(0)
    for name, hours in ZONE_OFFSETS.items():
        offset = F.when(zone == name, F.lit(hours)).otherwise(offset)
    parsed = F.try_to_timestamp(local, F.lit("yyyy MMM dd HH:mm:ss"))
    return F.when(matched, parsed - F.make_interval(hours=offset))


def decode_messages(messages: DataFrame, payload: str = "payload",
                    keep: tuple[str, ...] = ("msg_id",)) -> DataFrame:
    """Split messages into typed post fields and flag malformed ones.

    ``valid`` needs exactly 8 pieces, an integer id and score, numeric or
    ``null`` coordinates and a readable date; for invalid rows every decoded
    column is null.  Nothing raises on bad input.
    """
    parts = F.split(F.col(payload), r"\|", -1)

    def piece(i):
        return F.get(F.col("_p"), i)

    def null_or(i, c):
        return F.when(piece(i) == "null", F.lit(None)).otherwise(c)

    staged = messages.select(*keep, payload, parts.alias("_p"))
    id_ = F.when(piece(0).rlike(_INT_RE), piece(0).try_cast("long"))
    lat_ok = (piece(4) == "null") | piece(4).rlike(_DOUBLE_RE)
    lon_ok = (piece(5) == "null") | piece(5).rlike(_DOUBLE_RE)
    score = F.when(piece(6).rlike(_INT_RE), piece(6).try_cast("int"))
    date = _parse_date(piece(7))
    typed = staged.select(
        *keep, payload,
        (F.size("_p") == 8).alias("_n8"),
        id_.alias("_id"), null_or(1, piece(1)).alias("_user"),
        null_or(2, piece(2)).alias("_img"), piece(3).alias("_text"),
        lat_ok.alias("_lat_ok"), lon_ok.alias("_lon_ok"),
        null_or(4, piece(4).try_cast("double")).alias("_lat"),
        null_or(5, piece(5).try_cast("double")).alias("_lon"),
        score.alias("_score"), date.alias("_date"))
    valid = (F.col("_n8") & F.col("_id").isNotNull() & F.col("_lat_ok") & F.col("_lon_ok")
             & F.col("_score").isNotNull() & F.col("_date").isNotNull())
    typed = typed.withColumn("valid", F.coalesce(valid, F.lit(False)))

    def out(c, name):
        return F.when(F.col("valid"), F.col(c)).alias(name)

    return typed.select(*keep, "valid", out("_id", "id"), out("_user", "user"),
                        out("_img", "profile_image_url"), out("_text", "text"),
                        out("_lat", "latitude"), out("_lon", "longitude"),
                        out("_score", "score"), out("_date", "date"), payload)


# Marker legend by shifted score s = score - 2.
SENTIMENT_LABELS = {-2: "Very Negative", -1: "Negative", 0: "Neutral", 1: "Positive", 2: "Very Positive"}
UNKNOWN_LABEL = "Unknown"
NEGATIVE_COLOUR, NEUTRAL_COLOUR, POSITIVE_COLOUR, UNKNOWN_COLOUR = "red", "blue", "green", "#E5DBD2"
THUMBS_DOWN, OK_HAND, THUMBS_UP = "\U0001F44E", "\U0001F44C", "\U0001F44D"


def map_markers(records: DataFrame, site_root: str) -> DataFrame:
    """Marker of each located post: sentiment label, colour, emoji, title, link."""
    s = F.when(F.col("score") != -999, F.col("score") - 2).cast("int")
    label = F.lit(UNKNOWN_LABEL)
    for value, name in SENTIMENT_LABELS.items():
        label = F.when(s == value, F.lit(name)).otherwise(label)
    colour = (F.when(s < 0, NEGATIVE_COLOUR).when(s == 0, NEUTRAL_COLOUR)
               .when(s > 0, POSITIVE_COLOUR).otherwise(UNKNOWN_COLOUR))
    emoji = F.when(s < 0, THUMBS_DOWN).when(s == 0, OK_HAND).when(s > 0, THUMBS_UP)
    base = site_root if site_root.endswith("/") else site_root + "/"
    return records.select(
        "status_id", "latitude", "longitude", s.alias("sentiment"), label.alias("label"),
        colour.alias("colour"), emoji.alias("emoji"),
        F.concat(F.lit("@"), F.col("user")).alias("title"),
        F.concat(F.lit(base), F.col("screen_name"), F.lit("/status/"),
                 F.col("status_id").cast("string")).alias("link"))


def leaderboard_line(tag: str = "tag", cnt: str = "cnt"):
    """``#tag, (N tweets)`` as printed for each leaderboard entry."""
    return F.format_string("%s, (%d tweets)", F.col(tag), F.col(cnt))
