"""Flattening, de-duplication and filters of the raw status stream."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Flat column -> SQL expression over the nested raw status.
FLAT_COLUMNS = {
    "status_id": "status_id",
    "ts": "ts",
    "received_at": "received_at",
    "text": "text",
    "lang": "lang",
    "source": "source",
    "user_id": "user.id",
    "user_name": "user.name",
    "screen_name": "user.screen_name",
    "profile_image_url": "user.mini_profile_image_url",
    "user_lang": "user.lang",
    "user_time_zone": "user.time_zone",
    "latitude": "geo_location.latitude",
    "longitude": "geo_location.longitude",
    "located": "geo_location IS NOT NULL",
}
# The order in which deliveries of one instant are compared: by the table's
# columns, where a missing location comes before any other.
TIE_ORDER = ["ts", "text", "lang", "source", "user_id", "user_name", "screen_name", "profile_image_url", "user_lang",
             "user_time_zone", "located", "latitude", "longitude"]


def flatten(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Flatten raw statuses to the named flat columns (all by default).

    Selecting only what a job needs lets the Parquet scan prune nested fields.
    """
    names = list(columns) if columns else list(FLAT_COLUMNS)
    return raw.select(*[F.expr(FLAT_COLUMNS[n]).alias(n) for n in names])


def first_deliveries(raw: DataFrame, columns: Sequence[str], with_delivery_stats: bool = False,
                     extra: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per ``status_id`` of raw statuses: the flat ``columns`` of its
    earliest delivery.  Among deliveries of one instant the row greatest in
    the other columns, in table order, counts, so every job sees the same one.

    Rows are compared column by column, so the greatest row also has the
    greatest first few columns: only columns up to the last one needed are
    read and moved.

    One shuffle on ``status_id`` with a map-side partial aggregate, so that
    repeated deliveries collapse before they cross the network.  Downstream
    aggregations keyed by ``status_id`` (sentences, tags) reuse this
    partitioning without another exchange.  ``with_delivery_stats`` adds
    ``deliveries`` (all rows, copies included) and ``last_received_at``;
    ``extra`` adds aggregates over a status's deliveries by name.
    """
    compared = TIE_ORDER[:1 + max((TIE_ORDER.index(c) for c in columns if c in TIE_ORDER), default=-1)]
    stats = dict(extra or {})
    if with_delivery_stats:
        stats |= {"deliveries": F.count(F.lit(1)), "last_received_at": F.max("received_at")}
    row = F.struct((-F.unix_micros("received_at")).alias("_before"), *[F.expr(FLAT_COLUMNS[c]).alias(c) for c in compared])
    first = raw.groupBy("status_id").agg(F.max(row).alias("_first"), *[c.alias(name) for name, c in stats.items()])
    names = dict.fromkeys(["status_id", "received_at", *columns])
    found = {"status_id": F.col("status_id"), "received_at": F.timestamp_micros(-F.col("_first._before"))}
    return first.select(*[found.get(c, F.col(f"_first.{c}")).alias(c) for c in names], *stats)


def statuses(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Flatten to ``columns`` and keep each status's earliest delivery."""
    needed = list(dict.fromkeys(["status_id", "received_at", *columns]))
    return first_deliveries(raw, needed).select(*columns)


def language_filter(df: DataFrame, code: str | None = "en",
                    lang: str = "lang", user_lang: str = "user_lang") -> DataFrame:
    """Keep rows whose post and author language both equal ``code`` exactly.

    Null fails the test; ``code=None`` keeps every row.
    """
    if code is None:
        return df
    return df.where((F.col(lang) == F.lit(code)) & (F.col(user_lang) == F.lit(code)))


def located_filter(df: DataFrame) -> DataFrame:
    """Keep statuses that carry a location, with no range check."""
    return df.where(F.col("located"))


def valid_coordinates(df: DataFrame) -> DataFrame:
    """Keep rows whose coordinates are both present and on the globe."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return df.where(lat.isNotNull() & lon.isNotNull() & lat.between(-90.0, 90.0)
                    & lon.between(-180.0, 180.0))
