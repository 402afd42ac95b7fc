"""Songs that are sung in the same sessions.

Songs are numbered in text order and cut into blocks. A session becomes one row per block that it has
songs of, and meets itself once per pair of blocks, not per pair of songs, so a session with very many
songs stays small. Each pair of blocks is counted in a table with a cell per pair of songs, which takes
in the sessions as they stream by; only pairs that reach the wanted number leave the task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ranks import number_rows

BLOCK_SONGS = 1024


def count_pairs(batches: Iterable[pa.RecordBatch], least: int, size: int) -> Iterator[pa.RecordBatch]:
    """Pairs in at least `least` sessions, from rows (`low`, `high`, `first`, `second`, `times`) sorted by
    block pair: the songs of two blocks that `times` sessions have in common."""
    at, counts = None, np.zeros((size, size), np.int64)

    def reached() -> pa.RecordBatch:
        # Within one block every pair is counted in both orders.
        cells = np.triu(counts, 1) if at[0] == at[1] else counts
        a, b = np.nonzero(cells >= least)
        return pa.RecordBatch.from_arrays([pa.array(a + at[0] * size), pa.array(b + at[1] * size), pa.array(cells[a, b])], names=["a", "b", "sessions"])

    for batch in batches:
        low, high, times = (batch.column(name).to_numpy() for name in ("low", "high", "times"))
        songs = [batch.column(name) for name in ("first", "second")]
        values = [column.flatten().to_numpy() for column in songs]
        bounds = [np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())]) for column in songs]
        changes = np.flatnonzero((np.diff(low) != 0) | (np.diff(high) != 0)) + 1
        for start, stop in zip([0, *changes], [*changes, len(low)]):
            if start == stop:
                continue
            if at != (low[start], high[start]):
                if at is not None:
                    yield reached()
                at = (low[start], high[start])
                counts[:] = 0
            single = np.flatnonzero((np.diff(bounds[0])[start:stop] == 1) & (np.diff(bounds[1])[start:stop] == 1)) + start
            np.add.at(counts, (values[0][bounds[0][single]], values[1][bounds[1][single]]), times[single])
            for row in np.setdiff1d(np.arange(start, stop), single, assume_unique=True).tolist():
                a, b = (values[i][bounds[i][row] : bounds[i][row + 1]] for i in (0, 1))
                counts[np.ix_(a, b)] += times[row]
    if at is not None:
        yield reached()


def co_sung_pairs(plays: DataFrame, least_sessions: int, block_songs: int = BLOCK_SONGS) -> DataFrame:
    """Pairs of songs found together in at least `least_sessions` sessions, each session counted in full.

    Returns song_a < song_b and the number of `sessions` that hold both.
    """
    if least_sessions < 2:
        raise ValueError("pairs of a single session are not counted")
    sung = plays.where("session_id IS NOT NULL AND songid IS NOT NULL").select("session_id", "songid").distinct()
    usual = sung.groupBy("songid").agg(F.count(F.lit(1)).alias("held")).where(F.col("held") >= least_sessions)
    songs = number_rows(usual.select("songid", F.lit(0).alias("all")), "all", [F.col("songid")], "number")
    songs = songs.select("songid", (F.col("number") - 1).alias("number"))

    places = sung.join(songs, "songid").select("session_id", (F.col("number") / block_songs).cast("int").alias("block"), (F.col("number") % block_songs).cast("int").alias("place"))
    held = places.groupBy("session_id", "block").agg(F.sort_array(F.collect_list("place")).alias("songs"))
    others = held.select("session_id", F.col("block").alias("high"), F.col("songs").alias("second"))
    met = held.select("session_id", F.col("block").alias("low"), F.col("songs").alias("first")).join(others, "session_id")
    met = met.where((F.col("low") < F.col("high")) | ((F.col("low") == F.col("high")) & (F.size("first") > 1)))
    # Sessions with the same songs in a pair of blocks are added up before they are sent on.
    counted = met.groupBy("low", "high", "first", "second").agg(F.count(F.lit(1)).alias("times"))

    def pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return count_pairs(batches, least_sessions, block_songs)

    dealt = counted.repartition("low", "high").sortWithinPartitions("low", "high")
    found = dealt.mapInArrow(pairs, "a bigint, b bigint, sessions bigint")
    names = found.join(songs.select(F.col("number").alias("a"), F.col("songid").alias("song_a")), "a")
    return names.join(songs.select(F.col("number").alias("b"), F.col("songid").alias("song_b")), "b").select("song_a", "song_b", "sessions")
