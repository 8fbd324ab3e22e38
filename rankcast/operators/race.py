"""Chances in a running season: who may finish top, and who in the bottom three.

A club's remaining games are independent draws from its own record so far, so
its final points have a distribution that can be written out. The chances of
all clubs of a table follow from these distributions without drawing seasons.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Executors run place_chances without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORD = ("points", "win", "draw", "lose")
TABLE = ("fetch_id", "received_at", "league_id", "season")


def place_chances(points, win, draw, lose, games_left) -> tuple[np.ndarray, np.ndarray]:
    """For each club of one table, the chance that no other club ends with
    more points, and the chance that fewer than three others end with fewer."""
    points, games_left = np.asarray(points, np.int64), np.asarray(games_left, np.int64)
    record = np.stack([win, draw, lose], axis=1).astype(float) + 1
    won, drawn, lost = (record / record.sum(axis=1, keepdims=True)).T[:, :, None]
    clubs, most = len(points), 3 * int(games_left.max(initial=0))
    gained = np.zeros((clubs, most + 4))
    gained[:, 0] = 1
    for game in range(most // 3):
        after = gained * lost
        after[:, 1:] += gained[:, :-1] * drawn
        after[:, 3:] += gained[:, :-3] * won
        gained = np.where((game < games_left)[:, None], after, gained)
    # Only totals that some club can reach matter, however far apart the clubs are.
    reachable = points[:, None] + np.arange(most + 1)
    totals = np.unique(reachable)
    exactly = np.zeros((clubs, len(totals)))
    np.put_along_axis(exactly, np.searchsorted(totals, reachable), gained[:, : most + 1], axis=1)
    at_most = np.minimum(np.cumsum(exactly, axis=1), 1)
    fewer = at_most - exactly

    # What holds for all clubs before one and all after it holds for all others.
    def others(start, add, join):
        before, after = [start], [start]
        for k in range(clubs - 1):
            before.append(add(before[-1], k))
            after.append(add(after[-1], clubs - 1 - k))
        return [join(before[k], after[clubs - 1 - k]) for k in range(clubs)]

    none_above = others(np.ones(len(totals)), lambda so_far, k: so_far * at_most[k], np.multiply)

    def one_more(counts, k):
        """Chances of 0, 1 and 2 clubs with fewer points, with club k added."""
        grown = counts * (1 - fewer[k])
        grown[1:] += counts[:-1] * fewer[k]
        return grown

    nobody = np.zeros((3, len(totals)))
    nobody[0] = 1
    below = others(nobody, one_more, lambda a, b: a[0] * b.sum(axis=0) + a[1] * (b[0] + b[1]) + a[2] * b[0])
    return (exactly * np.array(none_above)).sum(axis=1), (exactly * np.array(below)).sum(axis=1)


def running_tables(rows: DataFrame, leagues: DataFrame) -> DataFrame:
    """One row per landed first-group table of a known league, with its
    ``clubs``, whether it is ``usable`` and whether it is still ``running``.

    A table is usable if every club has points and a record without negative
    counts. A document that landed twice under one id gives two tables.
    """
    games = leagues.select("league_id", "games_per_club")
    counted = F.lit(True)
    for c in RECORD:
        counted = counted & F.col(c).isNotNull()
    for c in RECORD[1:]:
        counted = counted & (F.col(c) >= 0)
    left = F.greatest(F.col("games_per_club") - F.col("win") - F.col("draw") - F.col("lose"), F.lit(0))
    copies = rows.filter("group_no = 1").groupBy(*TABLE, "position", "name", *RECORD).agg(F.count(F.lit(1)).alias("copies"))
    club = F.struct("position", "name", *RECORD, left.cast("int").alias("games_left"))
    return (copies.join(games, "league_id").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .groupBy(*TABLE, "copy")
            .agg(F.sort_array(F.collect_list(club)).alias("clubs"), F.min(F.coalesce(counted, F.lit(False))).alias("usable"),
                 (F.max(left) > 0).alias("running")))


def title_race(tables: DataFrame) -> DataFrame:
    """Each club of each usable table of :func:`running_tables` that is still
    running, with its mean final points and its chances.

    A remaining game is won, drawn or lost with chances in proportion to the
    club's games of that kind so far plus one. Clubs level on points share a
    place.
    """
    @F.pandas_udf("array<struct<top:double,bottom:double>>")
    def chances(points: pd.Series, win: pd.Series, draw: pd.Series, lose: pd.Series, left: pd.Series) -> pd.Series:
        found = [place_chances(*table) for table in zip(points, win, draw, lose, left, strict=True)]
        return pd.Series([[{"top": float(t), "bottom": float(b)} for t, b in zip(*both, strict=True)] for both in found], dtype=object)

    fields = [F.col(f"clubs.{c}") for c in (*RECORD, "games_left")]
    clubs = (tables.filter("usable and running").withColumn("chances", chances(*fields))
             .select(*TABLE, F.inline(F.arrays_zip("clubs", "chances"))))
    mean = (3 * (F.col("clubs.win") + 1) + F.col("clubs.draw") + 1) / (F.col("clubs.win") + F.col("clubs.draw") + F.col("clubs.lose") + 3)
    return clubs.select("fetch_id", "clubs.position", "received_at", "league_id", "season", "clubs.name", "clubs.games_left",
                        (F.col("clubs.points") + F.col("clubs.games_left") * mean).alias("expected_points"),
                        F.col("chances.top").alias("top_chance"), F.col("chances.bottom").alias("bottom_three_chance"))
