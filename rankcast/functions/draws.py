"""Repeatable random season statistics.

A random stat line is a pure function of a seed and row keys: one MD5 of
``seed:key...`` gives 128 bits, of which hex digits 1-15 (60 bits) draw the
results and digits 16-23 and 24-31 (32 bits each) the goals for and against.
The same seed gives the same rows on any partitioning and in batch or
streaming alike (``rand`` is neither). The modulo bias is below 1e-15 for the
results and below 3e-8 for the goals.

Results are drawn uniformly over all ``(win, draw, lose)`` triples of
non-negative integers totalling ``games``, as redrawing three values until they
total ``games`` does. The triples are numbered in (win, draw) order,
``index = (2g+3)w/2 - w^2/2 + draw``, and the draw is inverted in closed form:
``w = floor(((2g+3) - sqrt((2g+3)^2 - 8 index)) / 2)``, exact in doubles because
the square root is of an integer that is a perfect square at every boundary.
Goals for and against are uniform on ``0..goal_bound-1``, independent of
everything else.
"""

from __future__ import annotations

import sys
from hashlib import md5

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Executors run draw_lines without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def line_hash(seed: int, keys: list[Column]) -> Column:
    """MD5 hex digest of ``seed:key...``: the randomness of one stat line."""
    return F.md5(F.concat_ws(":", F.lit(seed).cast("string"), *[k.cast("string") for k in keys]))


def hex_int(digest: Column, start: int, length: int) -> Column:
    """Hex digits ``start..start+length-1`` (1-based) of a digest as a number."""
    return F.conv(F.substring(digest, start, length), 16, 10).cast("bigint")


def triple_count(games: int) -> int:
    return (games + 1) * (games + 2) // 2


def results_from_index(index: Column, games: int = 38) -> dict[str, Column]:
    """The ``index``-th (win, draw, lose) triple totalling ``games``."""
    b = 2 * games + 3
    win = F.floor((F.lit(float(b)) - F.sqrt(F.lit(float(b * b)) - F.lit(8.0) * index)) / 2).cast("int")
    start = (F.lit(b) * win - win * win) / 2
    draw = (index - start).cast("int")
    lose = (F.lit(games) - win - draw).cast("int")
    return {"win": win, "draw": draw, "lose": lose}


def draw_line(seed: int, keys: list[Column], games: int = 38,
              goal_bound: int = 100) -> dict[str, Column]:
    """``win``, ``draw``, ``lose`` uniform over triples totalling ``games``,
    and ``goals_for``, ``goals_against`` uniform on ``0..goal_bound-1``."""
    digest = line_hash(seed, keys)
    index = F.pmod(hex_int(digest, 1, 15), F.lit(triple_count(games)))
    line = results_from_index(index, games)
    line["goals_for"] = F.pmod(hex_int(digest, 16, 8), F.lit(goal_bound)).cast("int")
    line["goals_against"] = F.pmod(hex_int(digest, 24, 8), F.lit(goal_bound)).cast("int")
    return line


def draw_lines(keys: list[bytes], games: int = 38, goal_bound: int = 100) -> dict[str, np.ndarray]:
    """The lines that :func:`draw_line` draws, inside a task: one for each
    ``seed:key...``, as arrays."""
    high, low = np.frombuffer(b"".join([md5(key).digest() for key in keys]), ">u8").astype(np.uint64).reshape(-1, 2).T
    index = (high >> np.uint64(4)) % np.uint64(triple_count(games))
    b = 2 * games + 3
    win = np.floor((b - np.sqrt(b * b - 8.0 * index)) / 2).astype(np.int64)
    draw = index.astype(np.int64) - (b * win - win * win) // 2
    goals_for = (high & np.uint64(15)) << np.uint64(28) | low >> np.uint64(36)
    goals_against = low >> np.uint64(4) & np.uint64(2**32 - 1)
    return {"win": win, "draw": draw, "lose": games - win - draw,
            "goals_for": (goals_for % np.uint64(goal_bound)).astype(np.int64),
            "goals_against": (goals_against % np.uint64(goal_bound)).astype(np.int64)}
