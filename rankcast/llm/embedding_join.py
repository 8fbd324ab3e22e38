"""Exact cosine range join of embeddings, by pivots.

For unit vectors, a cosine of at least t is a distance of at most
sqrt(2 - 2t). Each vector belongs to the cell of its nearest pivot. By the
triangle inequality, a vector is copied to every other cell that may hold a
partner: those whose pivot is within the cell's radius and that distance, and
whose border with its own cell is no further than that distance. A cell's own
vectors are then joined with all that it holds, as products of small matrices.
Both sides are dealt into parts of bounded size, and each pair of parts is one
task, so that a cell may hold any share of the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankcast.llm.components import connected_components
from rankcast.llm.hashing import mix
from rankcast.llm.workers import prepare

#: Distinct vectors that belong to one cell on average.
CELL_VECTORS = 4000
#: Numbers in the vectors that one task of a cell holds on either side, on average.
PART_NUMBERS = 1 << 20
BLOCK = 1000


def near_vectors(vectors: DataFrame, min_cosine: float = 0.9) -> DataFrame:
    """Link vectors whose cosine, in double precision, is min_cosine or more.

    vectors has vec_id and embedding (an array of numbers); other columns are
    ignored. Returns vec_id, n_links (other vectors linked directly) and
    component_id (the smallest vec_id reachable by links), one row for each
    input row. Null, empty and zero vectors and those with null or non-finite
    numbers link with nothing, and so do vectors of different lengths and
    vectors with a null vec_id. Equal vectors are compared once for all.
    """
    spark = vectors.sparkSession
    prepare(spark)
    numbers = F.col("embedding").cast("array<double>")
    usable = F.expr("vec_id is not null and size(v) > 0 and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
                    " and exists(v, x -> x != 0)")
    rows = (vectors.select(F.col("vec_id").cast("long"), numbers.alias("v"))
            .withColumn("key", F.when(usable, F.sha2(F.array_join(F.transform("v", lambda x: (x + 0.0).cast("string")), ","), 256))))
    classes = (rows.where("key is not null").groupBy("key")
               .agg(F.min("vec_id").alias("a"), F.count("*").alias("copies"), F.first("v").alias("v"))
               .withColumn("width", F.size("v")).checkpoint())
    found = None
    for width in sorted(r.width for r in classes.select("width").distinct().collect()):
        part = _join_cells(classes.where(F.col("width") == width), min_cosine)
        found = part if found is None else found.union(part)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    found = found.checkpoint()
    groups = connected_components(found.select("a", "b"))
    links = found.groupBy("a").agg(F.sum("n_links").alias("others"))
    held = (classes.join(links, "a", "left").join(groups, F.col("a") == F.col("node"), "left")
            .select("key", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                    F.coalesce("component", "a").alias("component_id")))
    return (rows.join(held, "key", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id")))


def deal_cells(classes: DataFrame, min_cosine: float) -> DataFrame:
    """task, own, a, copies, unit: the vectors of each task; those that are its own are to be compared with its others."""
    reach = sqrt(max(0.0, 2 - 2 * min_cosine)) + 1e-9
    cells = ceil(classes.count() / CELL_VECTORS)
    chosen = classes.orderBy(F.xxhash64("key")).limit(cells).select("v").collect()
    pivots = np.array([r.v for r in chosen])
    pivots /= np.abs(pivots).max(axis=1, keepdims=True)
    pivots /= np.linalg.norm(pivots, axis=1, keepdims=True)
    apart = np.sqrt(np.maximum([((pivots - pivot) ** 2).sum(axis=1) for pivot in pivots], 1e-18))

    def distances(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        unit = np.array(batch.v.tolist())
        unit /= np.abs(unit).max(axis=1, keepdims=True)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        return unit, np.sqrt(np.maximum(2 - 2 * unit @ pivots.T, 0))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            _, far = distances(batch)
            yield pd.DataFrame({"cell": far.argmin(axis=1), "radius": far.min(axis=1)})

    radius, homes = np.zeros(len(pivots)), np.zeros(len(pivots), np.int64)
    for row in (classes.select("v").mapInPandas(measure, "cell int, radius double").groupBy("cell")
                .agg(F.max("radius").alias("r"), F.count("*").alias("n")).collect()):
        radius[row.cell], homes[row.cell] = row.r, row.n

    def members(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Unit vectors, the cell of each, and whether it goes to each cell."""
        unit, far = distances(batch)
        home = far.argmin(axis=1)
        near = far[np.arange(len(far)), home][:, None]
        to_border = (far**2 - near**2) / (2 * apart[home])
        sent = (far <= radius[None] + reach + 1e-7) & (to_border <= reach + 1e-7)
        sent[np.arange(len(far)), home] = True
        return unit, home, sent

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(pivots), np.int64)
        for batch in batches:
            total += members(batch)[2].sum(axis=0)
        yield pd.DataFrame({"cell": np.flatnonzero(total), "n": total[total > 0]})

    held = np.zeros(len(pivots), np.int64)
    for row in classes.select("v").mapInPandas(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        held[row.cell] = row.n
    part = max(1, PART_NUMBERS // pivots.shape[1])
    rows_of, columns_of = -(-homes // part), -(-held // part)
    first_task = np.cumsum(rows_of * columns_of) - rows_of * columns_of

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            unit, home, sent = members(batch)
            ids, copies = batch.a.to_numpy(), batch.copies.to_numpy()
            spread = mix(ids.astype(np.uint64)) >> np.uint64(1)
            row, column = (spread >> np.uint64(31)).astype(np.int64), (spread & np.uint64(0x7FFFFFFF)).astype(np.int64)
            at, cell = np.nonzero(sent)
            for own, at, cell, times in ((True, np.arange(len(home)), home, columns_of), (False, at, cell, rows_of)):
                for k in range(0, len(at), 10_000):
                    who, to = at[k: k + 10_000], cell[k: k + 10_000]
                    for other in range(times[to].max()):
                        who, to = who[times[to] > other], to[times[to] > other]
                        place = row[who] % rows_of[to] * columns_of[to] + other if own else other * columns_of[to] + column[who] % columns_of[to]
                        yield pd.DataFrame({"task": first_task[to] + place, "own": own, "a": ids[who], "copies": copies[who], "unit": list(unit[who])})

    return classes.select("a", "copies", "v").mapInPandas(deal, "task long, own boolean, a long, copies long, unit array<double>")


def _join_cells(classes: DataFrame, min_cosine: float) -> DataFrame:
    """a, b, n_links: edges that connect what is linked, and how many vectors of a part link with a."""

    def join(task: pd.DataFrame) -> pd.DataFrame:
        task = task.sort_values(["own", "a"], ascending=[False, True])
        ids, copies, own = task.a.to_numpy(), task.copies.to_numpy(), int(task.own.sum())
        exact = np.array(task.unit.tolist())
        rough, group, links = exact.astype(np.float32), np.arange(len(ids)), np.zeros(len(ids), np.int64)
        for i in range(0, own, BLOCK):
            mine = slice(i, min(i + BLOCK, own))
            for j in range(own, len(ids), BLOCK):
                x, y = np.nonzero(rough[mine] @ rough[j: j + BLOCK].T >= min_cosine - 1e-5)
                x, y = x + i, y + j
                linked = (ids[x] != ids[y]) & (np.einsum("ij,ij->i", exact[x], exact[y]) >= min_cosine)
                x, y = x[linked], y[linked]
                np.add.at(links, x, copies[y])
                while (group[x] != group[y]).any():  # point both ends, and what they stood for, at the smaller
                    least = np.minimum(group[x], group[y])
                    top = np.maximum(group[x], group[y])
                    np.minimum.at(group, top, least)
                    np.minimum.at(group, x, least)
                    np.minimum.at(group, y, least)
                    group = group[group]
        while (group != group[group]).any():
            group = group[group]
        return pd.DataFrame({"a": ids, "b": ids[group], "n_links": links})[(links > 0) | (group != np.arange(len(ids)))]

    return deal_cells(classes, min_cosine).groupBy("task").applyInPandas(join, "a long, b long, n_links long")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings grouped by near copies; the one with the smallest id of each group is kept."""
    return (near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
