"""Distinct songs over any span of days, from one small saved sketch per day.

A theta sketch keeps a bounded sample of hashes. Sketches can be united and intersected, so a day is read
once, when it arrives, and late or repeated deliveries are simply united with what is there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cantus.functions.text import display_label
from cantus.operators.requests import utc_date

#: Two to this power hashes are kept per sketch. Up to so many songs counts are exact; beyond that the
#: standard error of a count is about 0.8 %.
LOG_ENTRIES = 14


def requested_label(channel: str = "channel") -> F.Column:
    """What a request names, as a display label: the label of page rows, artist and song of api rows."""
    by_key = F.when(F.col(channel) == "api", display_label(F.col("artist"), F.col("song")))
    return F.when(F.col(channel) == "page", F.col("label")).otherwise(by_key)


def sketch_requests(requests: DataFrame) -> DataFrame:
    """``day, sketch``: the songs named on each UTC day of ``requested_at``; requests without either are left out."""
    named = requests.select(utc_date(F.col("requested_at")).alias("day"), requested_label().alias("label")).dropna()
    return named.groupBy("day").agg(F.theta_sketch_agg("label", LOG_ENTRIES).alias("sketch"))


def sketch_catalog(songs: DataFrame) -> DataFrame:
    """One row, ``catalog``: the display labels of ``songs``."""
    return songs.agg(F.theta_sketch_agg(display_label(F.col("artist"), F.col("song")), LOG_ENTRIES).alias("catalog"))


def song_reach(days: DataFrame, catalog: DataFrame) -> DataFrame:
    """``day, songs, new_songs, songs_so_far, catalog_share`` from saved sketches.

    Only songs of the catalog count: those asked for that day, those never asked for before, all so far,
    and their share of the catalog (null for an empty one). ``days`` may hold several sketches of a day.
    """
    united = days.groupBy("day").agg(F.theta_union_agg("sketch", LOG_ENTRIES).alias("sketch"))
    known = united.join(F.broadcast(catalog)).select("day", "catalog", F.theta_intersection("sketch", "catalog").alias("sketch"))  # one row
    # One row per day, so a single task can go through them in order.
    until = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    grown = known.withColumn("so_far", F.theta_union_agg("sketch", LOG_ENTRIES).over(until))
    total = F.theta_sketch_estimate("so_far")
    before = F.coalesce(F.lag(total).over(Window.orderBy("day")), F.lit(0))
    all_songs = F.theta_sketch_estimate("catalog")
    return grown.select(
        "day",
        F.theta_sketch_estimate("sketch").alias("songs"),
        F.greatest(total - before, F.lit(0)).alias("new_songs"),
        total.alias("songs_so_far"),
        F.when(all_songs > 0, total / all_songs).alias("catalog_share"),
    )
