"""Bottom-k fingerprints of texts: the smallest hashes of their word shingles.

The smallest hashes of a set are a fair sample of it. Those of a union follow
from those of its parts, so fingerprints of parts merge into the whole's. Two
fingerprints estimate how alike their texts are, and one alone how many
distinct shingles a text has.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankcast.llm.hashing import shingle_hashes
from rankcast.llm.workers import prepare

HASHES = 128
SHINGLE_WORDS = 5
#: Hashes are kept to 48 bits, six bytes each.
SPAN = 1 << 48


def bottom(hashes: np.ndarray) -> np.ndarray:
    return np.unique(hashes)[:HASHES]


def encode(sketch: np.ndarray) -> str:
    return base64.b64encode(sketch.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def decode(fingerprint: str) -> np.ndarray:
    held = np.frombuffer(base64.b64decode(fingerprint), np.uint8).reshape(-1, 6)
    return np.pad(held, ((0, 0), (2, 0))).copy().view(">u8").ravel().astype(np.uint64)


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Fingerprint of two texts' shingles together."""
    return np.union1d(a, b)[:HASHES]


def resemblance(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated shared part of all shingles of two texts; 1 if neither has any."""
    both = merge(a, b)
    return float(np.isin(both, np.intersect1d(a, b, assume_unique=True)).mean()) if len(both) else 1.0


def distinct_shingles(a: np.ndarray) -> float:
    """Estimated number of distinct shingles, exact if there are fewer than HASHES."""
    return float(len(a)) if len(a) < HASHES else (HASHES - 1) * SPAN / (float(a[-1]) + 1)


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated part of a's shingles that b has too; 1 if a has none."""
    own = distinct_shingles(a)
    return min(1.0, resemblance(a, b) * distinct_shingles(merge(a, b)) / own) if own else 1.0


def add_fingerprints(docs: DataFrame, columns: dict[str, str], likeness: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Replace text columns by their fingerprints, and compare fingerprints of a row.

    columns maps text columns to names for their fingerprints, and likeness
    names of new columns to pairs of those whose resemblance they hold. Other
    columns are kept; one whose name a new column takes is replaced. Whole
    texts are used. Null, empty and blank texts have the empty fingerprint.
    Equal texts have equal fingerprints.
    """
    prepare(docs.sparkSession)
    likeness = likeness or {}
    kept = [c for c in docs.columns if c not in {*columns, *columns.values(), *likeness}]
    docs = docs.select(*kept, *(F.col(c).alias(f"text {k}") for k, c in enumerate(columns)))
    schema = docs.select(*kept).schema
    for name in columns.values():
        schema = schema.add(name, "string")
    for name in likeness:
        schema = schema.add(name, "double")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = {name: [bottom(h >> np.uint64(16)) for h in shingle_hashes(batch.column(len(kept) + k), SHINGLE_WORDS)]
                        for k, name in enumerate(columns.values())}
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(kept)], *(pa.array(map(encode, s), pa.string()) for s in sketches.values()),
                 *(pa.array(map(resemblance, sketches[a], sketches[b]), pa.float64()) for a, b in likeness.values())],
                [*kept, *columns.values(), *likeness])

    return docs.mapInArrow(read, schema)


def merge_fingerprints(parts: DataFrame, key: str, fingerprint: str = "fingerprint") -> DataFrame:
    """One fingerprint for each key, of all its rows' shingles together.

    A key with many rows is merged in shares first. Null fingerprints count as
    empty; rows with a null key merge with each other.
    """
    prepare(parts.sparkSession)

    def join(group: pd.DataFrame) -> pd.DataFrame:
        total = np.unique(np.concatenate([decode(f or "") for f in group[fingerprint]]))[:HASHES]
        return group.iloc[:1].assign(**{fingerprint: encode(total)})

    shares = parts.select(key, F.coalesce(fingerprint, F.lit("")).alias(fingerprint)).withColumn(
        "share", F.pmod(F.xxhash64(fingerprint), F.lit(256)))
    return (shares.groupBy(key, "share").applyInPandas(join, shares.schema)
            .drop("share").groupBy(key).applyInPandas(join, shares.drop("share").schema))
