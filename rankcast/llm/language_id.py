"""Language identification with high-dimensional random vectors.

Every letter has a random vector of signs. A run of letters is the product of
its letters' vectors, each rotated by its place in the run; a text is the sum
of its runs, and a language the sum of its texts. A text's language is the one
whose sum points in the most similar direction.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankcast.llm.workers import prepare

DIMENSIONS = 1024
#: 0 stands for anything between words, 1 to 26 for a to z. Runs of these alone have their vectors in a table.
CODES = 27
#: Runs whose vectors are made at a time.
CHUNK = 4096


@lru_cache(maxsize=1 << 14)
def letter_vector(code: int) -> np.ndarray:
    """The signs of a letter, the same in every task."""
    return np.random.default_rng([7, code]).choice(np.array([-1, 1], np.int8), DIMENSIONS)


def run_vectors() -> np.ndarray:
    """The vector of every run of three codes below CODES."""
    letters = np.stack([letter_vector(k) for k in range(CODES)])
    a, b, c = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1), letters
    return (a[:, None, None] * b[None, :, None] * c[None, None, :]).reshape(-1, DIMENSIONS)


def letter_codes() -> np.ndarray:
    """The code of each character up to U+FFFF. Letters beyond a to z have their own number."""
    codes = np.array([k if chr(k).isalpha() else 0 for k in range(1 << 16)], np.int64)
    codes[97:123] = np.arange(1, 27)
    return codes


def count_runs(text: str | None, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The runs of three letters or word ends in a text; none without letters.

    Returns how often each run of codes below CODES occurs (an empty array if
    none does), and the other runs, a row of three codes each, with their counts.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    code = codes[np.minimum(points, 0xFFFF)]
    for point in np.unique(points[points > 0xFFFF]).tolist():
        code[points == point] = point if chr(point).isalpha() else 0
    code = np.concatenate([[0], code, [0]])
    code = code[(code > 0) | np.concatenate([[True], code[:-1] > 0])]
    none = np.empty(0, np.int64)
    if len(code) < 3:
        return none, none.reshape(0, 3), none
    plain = code < CODES
    plain = plain[:-2] & plain[1:-1] & plain[2:]
    known = (code[:-2] * CODES + code[1:-1]) * CODES + code[2:]
    if plain.all():
        return np.bincount(known), none.reshape(0, 3), none
    other, counts = np.unique(((code[:-2] << 42) | (code[1:-1] << 21) | code[2:])[~plain], return_counts=True)
    return np.bincount(known[plain]), np.stack([other >> 42, (other >> 21) & 0x1FFFFF, other & 0x1FFFFF], axis=1), counts


def bundle(known: np.ndarray, other: np.ndarray, counts: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The sum of the vectors of a text's runs, as count_runs returns them."""
    total = np.zeros(DIMENSIONS, np.float32)
    runs = np.flatnonzero(known)
    for start in range(0, len(runs), CHUNK):
        part = runs[start: start + CHUNK]
        total += known[part].astype(np.float32) @ vectors[part].astype(np.float32)
    for start in range(0, len(other), CHUNK):
        letters, at = np.unique(other[start: start + CHUNK], return_inverse=True)
        signs, at = np.stack([letter_vector(k) for k in letters.tolist()]), at.reshape(-1, 3)
        made = np.roll(signs, 2, axis=1)[at[:, 0]] * np.roll(signs, 1, axis=1)[at[:, 1]] * signs[at[:, 2]]
        total += counts[start: start + CHUNK].astype(np.float32) @ made.astype(np.float32)
    return total


def train_prototypes(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their unit vectors.

    labelled has text and lang. All of its rows count, so that a language with
    few texts is learned however many others there are. Every text has the same
    weight. Tasks add up their texts, so that the driver gets one vector for
    each language.
    """
    prepare(labelled.sparkSession)
    rows = labelled.where("lang is not null and text is not null").select("text", "lang")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, vectors, known_runs, sums = letter_codes(), run_vectors(), {}, {}
        for batch in batches:
            for text, lang in zip(*batch.columns, strict=True):
                lang, (known, other, counts) = lang.as_py(), count_runs(text.as_py(), codes)
                size = max(known.sum() + counts.sum(), 1)
                known_runs.setdefault(lang, np.zeros(CODES**3))[: len(known)] += known / size
                total = sums.setdefault(lang, np.zeros(DIMENSIONS))
                if len(other):
                    total += bundle(known[:0], other, counts, vectors) / size
        for lang, total in sums.items():
            total += bundle(known_runs[lang], np.empty((0, 3), np.int64), np.empty(0), vectors)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * DIMENSIONS, "place": np.arange(DIMENSIONS), "weight": total})

    found = (rows.mapInArrow(add_up, "lang string, place long, weight double")
             .groupBy("lang", "place").agg(F.sum("weight").alias("weight")).toPandas())
    languages = sorted(found.lang.unique())
    sums = np.zeros((len(languages), DIMENSIONS), np.float32)
    sums[found.lang.map({lang: k for k, lang in enumerate(languages)}).to_numpy(int), found.place.to_numpy(int)] = found.weight
    return languages, _unit(sums)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def identify_language(docs: DataFrame, languages: list[str], prototypes: np.ndarray) -> DataFrame:
    """Add lang_pred and score, replacing columns of those names.

    Every other column of docs is kept, also a lang column, which is never
    read. score is the cosine with the best prototype, 0 to 1. Null texts and
    texts without a letter get `und` and 0, as all texts do if no language was
    learned.
    """
    prepare(docs.sparkSession)
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    schema = docs.select(*kept).schema.add("lang_pred", "string").add("score", "double")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, vectors = letter_codes(), run_vectors()
        for batch in batches:
            names, scores = [], []
            for value in batch.column(kept.index("text")):
                runs = count_runs(value.as_py(), codes)
                if not len(runs[0]) + len(runs[1]) or not languages:
                    names.append("und")
                    scores.append(0.0)
                    continue
                likeness = prototypes @ _unit(bundle(*runs, vectors))
                names.append(languages[int(likeness.argmax())])
                scores.append(float(np.clip(likeness.max(), 0, 1)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             [*kept, "lang_pred", "score"])

    return docs.select(*kept).mapInArrow(compare, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = (spark.read.parquet(f"{data_dir}/documents.parquet")
            .withColumn("held_out", F.expr("coalesce(crc32(cast(doc_id as string)) % 3 = 1, true)")))
    languages, prototypes = train_prototypes(docs.where("not held_out"))
    return identify_language(docs.select("doc_id", "held_out", "text"), languages, prototypes).drop("text")
