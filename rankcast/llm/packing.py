"""Pack tokenized documents into as few fixed-length training sequences as possible.

Documents longer than a sequence are cut so that only their first piece is
short. Short pieces are packed by best-fit decreasing, partition by partition.
Lower bounds from dual-feasible functions certify a partition's number of
sequences; partitions that use more exchange the pieces of their unfilled
sequences and are packed again.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankcast.llm.words import library_encoder, ship_file, shipped, texts_of
from rankcast.llm.workers import prepare

#: Pieces that one task packs.
PARTITION_PIECES = 200_000
ROUNDS = 8
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Cut documents into pieces and give each its place in a sequence.

    docs has doc_id and text; other columns are ignored. A document's ids are
    its text's, then end_id; a null text counts as empty, so its only id is
    end_id. Returns one row for each piece: doc_id, piece (from 0), start (ids
    of the document before it), length, ids_crc32 (of its ids as little-endian
    unsigned 32-bit integers), sequence_id and offset. Pieces fill a sequence
    from 0 without gaps. Repeated rows are packed once each.
    """
    spark = docs.sparkSession
    prepare(spark)
    name = ship_file(spark, tokenizer_file)
    pieces = docs.select("doc_id", "text").mapInArrow(
        lambda batches: _cut(batches, name, capacity, end_id), PIECES).checkpoint()
    number = F.monotonically_increasing_id()
    whole = pieces.where(F.col("length") == capacity).select(
        "*", (2 * number).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    packed, waiting = [], pieces.where(F.col("length") < capacity).withColumn("slot", number)
    schema = f"{PIECES}, slot long, sequence_id long, offset long, done boolean"
    for turn in range(ROUNDS):
        count = waiting.count()
        parts = ceil(count / PARTITION_PIECES)
        if not parts:
            break
        last = parts == 1 or turn == ROUNDS - 1
        placed = (waiting.withColumn("part", F.pmod(F.xxhash64("slot", F.lit(turn)), F.lit(parts)))
                  .groupBy("part").applyInPandas(_packer(capacity, turn, last), schema).checkpoint())
        packed.append(placed.where("done"))
        if last:
            break
        waiting = placed.where("not done").drop("sequence_id", "offset", "done")
    for part in packed:
        whole = whole.unionByName(part.drop("slot", "done"))
    return whole


def _cut(batches: Iterator[pa.RecordBatch], name: str, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder, end = library_encoder(shipped(name)), np.array([end_id], "<u4").tobytes()
    for batch in batches:
        rows = []
        for doc_id, ids in zip(batch.column(0).to_pylist(), encoder(texts_of(batch.column(1))), strict=True):
            ids += end
            n = len(ids) // 4
            starts = [0, *range((n - 1) % capacity + 1, n, capacity)]
            for k, (a, b) in enumerate(zip(starts, [*starts[1:], n], strict=True)):
                rows.append((doc_id, k, a, b - a, zlib.crc32(memoryview(ids)[4 * a: 4 * b])))
        columns = zip(*rows, strict=True) if rows else [[]] * 5
        types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                         ["doc_id", "piece", "start", "length", "ids_crc32"])


def _packer(capacity: int, turn: int, last: bool):
    """Pack one partition. Unless it is certified or last, unfilled sequences are given up for the next turn."""

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        key = int(part.pop("part").iloc[0])
        part = part.sort_values(["length", "slot"], ascending=[False, True])
        lengths = part.length.to_numpy()
        bins, offsets = best_fit(lengths, capacity)
        filled = np.bincount(bins, weights=lengths)
        done = np.ones(len(part), bool)
        if not last and len(filled) > bin_lower_bound(lengths, capacity):
            done = filled[bins] == capacity
        return part.assign(sequence_id=((bins * 2**24 + key) * ROUNDS + turn) * 2 + 1, offset=offsets, done=done)

    return pack


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bins and offsets of lengths in falling order, each put where the least room is left."""
    bins, offsets, count = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin has room r
    for k, length in enumerate(lengths.tolist()):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            own = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, own, count = capacity, count, count + 1
        bins[k], offsets[k] = own, capacity - room
        by_room[room - length].append(own)
        rooms |= 1 << (room - length)
        if room == length:
            rooms &= ~1
            by_room[0].clear()
    return bins, offsets


def bin_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Bins that any packing needs, by two families of dual-feasible functions.

    A function is dual feasible if it maps any lengths that fit in a bin to
    numbers that sum to at most one; the sum over all lengths is then a bound.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)[: capacity + 1]
    size = np.arange(capacity + 1)
    best = float((counts * size).sum() / capacity)
    for small in range(1, capacity // 2 + 1):
        value = np.where(size > capacity - small, capacity, np.where(size < small, 0, size))
        best = max(best, float((counts * value).sum() / capacity))
    for k in range(1, 101):
        steps = size * (k + 1)
        value = np.where(steps % capacity == 0, size / capacity, steps // capacity / k)
        best = max(best, float((counts * value).sum()))
    return ceil(best - 1e-6)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in training sequences of at most 1024 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
