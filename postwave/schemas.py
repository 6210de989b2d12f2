"""Declared schemas of the inputs and stored tables.

Sources read with these schemas instead of inferring one, so that a changed
or broken file fails loudly or is quarantined rather than silently re-typed.
"""

from pyspark.sql.types import (
    BooleanType, DateType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampType,
)

USER = StructType([
    StructField("id", LongType()),
    StructField("name", StringType()),
    StructField("screen_name", StringType()),
    StructField("mini_profile_image_url", StringType()),
    StructField("lang", StringType()),
    StructField("time_zone", StringType()),
])

GEO_LOCATION = StructType([
    StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()),
])

# A raw status as delivered: one row per delivery, repeats included.
STATUS = StructType([
    StructField("status_id", LongType()),
    StructField("ts", TimestampType()),
    StructField("received_at", TimestampType()),
    StructField("text", StringType()),
    StructField("lang", StringType()),
    StructField("source", StringType()),
    StructField("user", USER),
    StructField("geo_location", GEO_LOCATION),
])

# A raw status flattened into one level of columns.
FLAT_STATUS = StructType([
    StructField("status_id", LongType()),
    StructField("ts", TimestampType()),
    StructField("received_at", TimestampType()),
    StructField("text", StringType()),
    StructField("lang", StringType()),
    StructField("source", StringType()),
    StructField("user_id", LongType()),
    StructField("user_name", StringType()),
    StructField("screen_name", StringType()),
    StructField("profile_image_url", StringType()),
    StructField("user_lang", StringType()),
    StructField("user_time_zone", StringType()),
    StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()),
    StructField("located", BooleanType()),
])

# The stored post record, as published on the feed and kept in the store.
POST_RECORD_FIELDS = [
    StructField("status_id", LongType()),
    StructField("id", LongType()),
    StructField("user", StringType()),
    StructField("screen_name", StringType()),
    StructField("profile_image_url", StringType()),
    StructField("text", StringType()),
    StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()),
    StructField("language", StringType()),
    StructField("device", StringType()),
    StructField("score", IntegerType()),
    StructField("date", TimestampType()),
]
POST_RECORD = StructType(POST_RECORD_FIELDS)

# One stored post version: the store keeps every write; readers resolve the
# current version per (date, user).
POST_STORE = StructType([
    StructField("status_id", LongType()),
    StructField("batch_id", LongType()),
    StructField("day", DateType()),
    StructField("date", TimestampType()),
    StructField("user", StringType()),
    StructField("id", LongType()),
    StructField("screen_name", StringType()),
    StructField("profile_image_url", StringType()),
    StructField("text", StringType()),
    StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()),
    StructField("language", StringType()),
    StructField("device", StringType()),
    StructField("score", IntegerType()),
])
POST_STORE_COLUMNS = [f.name for f in POST_STORE.fields]

FEED_MESSAGE = StructType([
    StructField("msg_id", LongType()),
    StructField("channel", StringType()),
    StructField("received_at", TimestampType()),
    StructField("payload", StringType()),
])

LEXICON = StructType([
    StructField("word", StringType()),
    StructField("valence", IntegerType()),
])

TRAINING_TEXT = StructType([
    StructField("doc_id", LongType()),
    StructField("text", StringType()),
    StructField("lang", StringType()),
    StructField("label", IntegerType()),
])
