"""Plays whose song is missing from the catalog, and the songs that their names point to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.catalog_rules import fill_name
from .joins import join_spread

# The characters with Unicode's White_Space property.
WHITE_SPACE = "".join(map(chr, [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def name_key(name: Column) -> Column:
    """A name in lower case without white space at its ends; null for a blank one."""
    return F.nullif(F.lower(F.btrim(name, F.lit(WHITE_SPACE))), F.lit(""))


def orphan_plays(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays without a song id, or with one that is no song number of the catalog."""
    known = catalog.select(F.col("nbr").alias("songid")).distinct()
    unknown = join_spread(plays.where("songid IS NOT NULL"), known, "songid", "left_anti")
    return plays.where("songid IS NULL").unionByName(unknown.select(*plays.columns))


def match_orphan_plays(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every orphan play with `nbr`, the one catalog song of its name; null if none or several have it."""
    named = catalog.select(name_key(fill_name()).alias("key"), "nbr").where("key IS NOT NULL")
    songs = named.groupBy("key").agg(F.min("nbr").alias("nbr"), F.max("nbr").alias("last")).where("nbr = last").drop("last")
    orphans = orphan_plays(plays, catalog).withColumn("key", name_key(F.col("songname")))
    return join_spread(orphans, songs, "key", "left").select(*plays.columns, "nbr")
