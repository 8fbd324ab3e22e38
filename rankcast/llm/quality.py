"""Text quality from learned vectors of hashed words and character n-grams.

A document is the mean of the vectors of its words, word pairs and character
n-grams; a softmax over it gives the probability of good quality. Vectors and
output are trained together by stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankcast.llm.hashing import byte_slices, mix, powers, prefix_hashes, word_hashes
from rankcast.llm.workers import prepare

BUCKETS = 1 << 17
GRAMS = (2, 3, 4)
VECTOR = 8


def feature_buckets(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Hashed features of runs of texts: first row, rows, bucket of each feature, and its row in the run.

    A word that repeats the one before it makes the same pair whatever the word.
    """
    for start, data, offsets in byte_slices(texts):
        rows = len(offsets) - 1
        buckets, owners = [], []
        sums, down = prefix_hashes(data, fold_case=False), powers(len(data))[1]
        owner = np.repeat(np.arange(rows, dtype=np.int32), np.diff(offsets))
        for n in GRAMS:
            if len(data) >= n:
                inside = owner[n - 1:] == owner[: len(data) - n + 1]
                grams = ((sums[n:] - sums[:-n]) * down[: len(data) - n + 1])[inside]
                buckets.append((grams * np.uint64(0x9E3779B97F4A7C15 + 2 * n)) >> np.uint64(47))
                owners.append(owner[: len(data) - n + 1][inside])
        words, bounds = word_hashes(data, offsets)
        word_owner = np.repeat(np.arange(rows, dtype=np.int32), np.diff(bounds))
        pairs = np.where(words[1:] == words[:-1], np.uint64(1), words[1:] + np.uint64(3) * words[:-1])
        inside = word_owner[1:] == word_owner[:-1]
        buckets += [words >> np.uint64(47), mix(pairs[inside]) >> np.uint64(47)]
        owners += [word_owner, word_owner[1:][inside]]
        yield start, rows, np.concatenate(buckets).astype(np.int64), np.concatenate(owners)


def training_rows(labelled: DataFrame, max_rows: int) -> DataFrame:
    """text and label of about max_rows labelled rows, picked by a hash of doc_id and text, so that copies are picked no more than others."""
    rows = labelled.where("label is not null")
    share = min(1.0, max_rows / max(rows.count(), 1))
    key = F.xxhash64(*(c for c in ("doc_id", "text") if c in labelled.columns))
    return rows.where(F.pmod(key, F.lit(1_000_003)) <= int(share * 1_000_003)).select("text", "label")


def train_quality(labelled: DataFrame, max_rows: int = 12_000, passes: int = 4, rate: float = 40.0) -> tuple[np.ndarray, float]:
    """Learn from text and label (0 or 1); returns each bucket's weight and the bias of the log-odds.

    About max_rows rows are used, which bounds what the training holds in
    memory: their texts, and the features of a few at a time. labelled should also have doc_id, which tells copies of a text apart.
    """
    texts = training_rows(labelled, max_rows).toArrow()
    labels = np.array(texts["label"].to_pylist(), np.int64)
    rng = np.random.default_rng(11)
    vectors, output, bias = rng.normal(0, 0.1, (BUCKETS, VECTOR)).astype(np.float32), np.zeros((VECTOR, 2), np.float32), np.zeros(2, np.float32)
    steps, done = max(len(labels) * passes, 1), 0
    for _ in range(passes):
        for k, buckets, shares in _bags(texts["text"], rng.permutation(len(labels))):
            own = vectors[buckets]
            mean = shares @ own
            logits = mean @ output + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[k]] -= 1
            step = (1 - done / steps)
            vectors[buckets] = own - step * rate * shares[:, None] * (output @ error)
            output -= step * 0.5 * np.outer(mean, error)
            bias -= step * 0.05 * error
            done += 1
    return (vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0])


def _bags(texts: pa.ChunkedArray, order: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The features of texts taken in order: which text, its distinct buckets, and each one's share of its features."""
    for start in range(0, len(order), 100):
        chosen = order[start: start + 100]
        for first, rows, buckets, owners in feature_buckets(texts.take(pa.array(chosen))):
            by_row = np.argsort(owners, kind="stable")
            for k, own in enumerate(np.split(buckets[by_row], np.cumsum(np.bincount(owners, minlength=rows))[:-1])):
                distinct, counts = np.unique(own, return_counts=True)
                yield int(chosen[first + k]), distinct, (counts / max(len(own), 1)).astype(np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray, bias: float) -> DataFrame:
    """Add score, the probability of good quality, replacing a column of that name.

    Only text is read; all other columns are kept. Null and empty texts get
    the probability that holds without any feature.
    """
    prepare(docs.sparkSession)
    kept = [c for c in docs.columns if c != "score"]
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = np.full(len(batch), bias)
            for start, rows, buckets, owners in feature_buckets(batch.column(kept.index("text"))):
                total = np.bincount(owners, weights=shared.value[buckets], minlength=rows)
                odds[start: start + rows] += total / np.maximum(np.bincount(owners, minlength=rows), 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-odds.clip(-30, 30))))], [*kept, "score"])

    return docs.select(*kept).mapInArrow(score, docs.select(*kept).schema.add("score", "double"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    prepare(spark)
    docs = (spark.read.parquet(f"{data_dir}/documents.parquet")
            .withColumn("held_out", F.expr("coalesce(crc32(cast(doc_id as string)) % 5 = 0, true)")))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    weights, bias = train_quality(docs.where("not held_out").join(labels, "doc_id"))
    scored = score_quality(docs.select("doc_id", "held_out", "text"), weights, bias).drop("text")
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.3, 1).otherwise(0))
