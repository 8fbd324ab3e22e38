"""Which hashes of a document occur anywhere else in the corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text bytes for each hash range, so that the hashes of one range fit in a task.
RANGE_BYTES = 64 << 20


def repeated_hashes(docs: DataFrame, read: Callable[[pa.RecordBatch], tuple[list[np.ndarray], pa.RecordBatch]],
                    schema: str, below: int = 1 << 64) -> DataFrame:
    """Columns of each document, and `repeated`: those of its hashes that occur more than once in all documents.

    docs has a text column, whose size settles the number of hash ranges. read
    gives the hashes of each row of a batch, all below `below`, and a batch of
    what else is to be returned for the rows, with the columns of schema.

    Hashes of a whole batch go to each range together, a few large rows rather
    than one for each hash, and come back the same way. Copies of a hash within
    a batch are sent twice at most, so a hash that a large part of the corpus
    shares takes no more room in its range than others.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(12, ceil(size / RANGE_BYTES))
    bounds = np.array([below * r // ranges for r in range(1, ranges)], np.uint64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for k, batch in enumerate(batches):
            hashes, rest = read(batch)
            owner = np.repeat(np.arange(len(hashes), dtype=np.uint32), [len(h) for h in hashes])
            flat = np.concatenate([*hashes, np.empty(0, np.uint64)]).astype(np.uint64)
            order = np.argsort(flat, kind="stable")
            flat, owner = flat[order], owner[order]
            again = np.zeros(len(flat), bool)
            again[1:] = flat[1:] == flat[:-1]
            known = again.copy()
            known[:-1] |= again[1:]
            count = np.flatnonzero(~again)
            cuts, firsts = np.searchsorted(flat, bounds), np.searchsorted(flat[count], bounds)
            with pa.BufferOutputStream() as sink:
                with pa.ipc.new_stream(sink, rest.schema) as writer:
                    writer.write_batch(rest)
                header = sink.getvalue().to_pybytes()
            yield pa.RecordBatch.from_pydict({
                "batch": pa.array([task << 32 | k] * ranges, pa.int64()), "part": pa.array(range(ranges), pa.int32()),
                "hashes": pa.array([x.tobytes() for x in np.split(flat[count], firsts)], pa.binary()),
                "twice": pa.array([np.packbits(x).tobytes() for x in np.split(known[count], firsts)], pa.binary()),
                "copies": pa.array([np.diff(np.append(np.flatnonzero(~x), len(x))).astype(np.uint32).tobytes() for x in np.split(again, cuts)], pa.binary()),
                "owners": pa.array([x.tobytes() for x in np.split(owner, cuts)], pa.binary()),
                "header": pa.array([header if r == (task + k) % ranges else None for r in range(ranges)], pa.binary())})

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        parts = [np.frombuffer(h, np.uint64) for h in part.hashes]
        flat = np.concatenate(parts)
        order = np.argsort(flat, kind="stable")
        same = flat[order][1:] == flat[order][:-1]
        shared = np.zeros(len(flat), bool)
        shared[order[1:]] |= same
        shared[order[:-1]] |= same
        held, owners, at = [], [], 0
        for hashes, twice, copies, owner in zip(parts, part.twice, part.copies, part.owners, strict=True):
            own = shared[at: at + len(hashes)] | np.unpackbits(np.frombuffer(twice, np.uint8), count=len(hashes)).astype(bool)
            at += len(hashes)
            copies = np.frombuffer(copies, np.uint32)
            each = np.repeat(own, copies)
            held.append(np.repeat(hashes, copies)[each].tobytes())
            owners.append(np.frombuffer(owner, np.uint32)[each].tobytes())
        return pd.DataFrame({"batch": part.batch, "hashes": held, "owners": owners, "header": part.header})

    def collect(key: tuple, batch: pa.Table) -> pa.Table:
        header = next(h for h in batch["header"].to_pylist() if h is not None)
        with pa.ipc.open_stream(header) as reader:
            out = reader.read_all()
        hashes = np.frombuffer(b"".join(batch["hashes"].to_pylist()), np.uint64)
        owners = np.frombuffer(b"".join(batch["owners"].to_pylist()), np.uint32)
        order = np.argsort(owners, kind="stable")
        ends = np.cumsum(np.bincount(owners, minlength=out.num_rows))[:-1] if out.num_rows else []
        own = [h.tobytes() for h in np.split(hashes[order], ends)][: out.num_rows]
        return out.append_column("repeated", pa.array(own, pa.binary()))

    rows = docs.mapInArrow(send, "batch long, part int, hashes binary, twice binary, copies binary, owners binary, header binary")
    return (rows.groupBy("part").applyInPandas(compare, "batch long, hashes binary, owners binary, header binary")
            .groupBy("batch").applyInArrow(collect, f"{schema}, repeated binary"))
