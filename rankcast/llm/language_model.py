"""Word-pair language model in sharded tries, for scoring texts.

A trie's first level holds words, its second the words seen after them. Both
are Elias-Fano sequences, as are the pointers from one to the other, and a
word's successors are told apart only within its own range. Each pair has a
smoothed probability in one byte. A shard is mapped from a file while a task
asks it, so its pages need not stay in memory.

Texts ask in batches. A batch sends each distinct word and pair once to its
shard, and gets one number back for each. Only shards that a batch has words
for get a row, so rows never outnumber words and pairs.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankcast.llm.elias_fano import EliasFano
from rankcast.llm.hashing import byte_slices, mix, word_hashes
from rankcast.llm.workers import prepare
from rankcast.session import new_work_dir

#: Text bytes for each shard.
SHARD_BYTES = 64 << 20
#: Text bytes whose words and pairs are sent together.
BATCH_BYTES = 8 << 20
#: Words with more than this share of a shard's pairs have their successors dealt to all shards. It bounds how many there are.
MOST_COMMON = 1 << 17
DISCOUNT = 0.7
BEGIN, END = np.uint64(0x5BE6), np.uint64(0xE7D0)
_CELL = "shard int, batch long, words binary, n_words binary, first binary, runs binary, after binary, n_after binary, texts binary"


@dataclass(frozen=True)
class LanguageModel:
    """Where the shards are, and what holds for all of them."""

    path: str
    shards: int
    tokens: int
    types: int
    #: Common words and how many different words follow each.
    common: dict[int, int]


def _tokens(texts: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Runs of texts as words between BEGIN and END: first row, and an array for each text."""
    held, start, size = [], 0, 0
    for _, data, offsets in byte_slices(texts):
        words, bounds = word_hashes(data, offsets)
        held += [np.concatenate([[BEGIN], own, [END]]) for own in np.split(words, bounds[1:-1])]
        size += len(data)
        if size >= BATCH_BYTES:
            yield start, held
            held, start, size = [], start + len(held), 0
    if held:
        yield start, held


def _shard(first: np.ndarray, after: np.ndarray, shards: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each pair's first word is common, and the pair's shard: that of its first word, unless it is common."""
    spread = np.isin(first, common)
    return spread, (np.where(spread, mix(first + np.uint64(3) * after), first) % np.uint64(shards)).astype(np.int64)


def _key(word: np.ndarray) -> np.ndarray:
    return word >> np.uint64(8)


def _short(word: np.ndarray) -> np.ndarray:
    """A word as known among the successors of another."""
    return (word >> np.uint64(32)).astype(np.uint32)


def _narrow(numbers: np.ndarray) -> bytes:
    """Whole numbers in little room: all first bytes, then all second bytes and so on, compressed."""
    size = np.min_scalar_type(int(numbers.max(initial=0))).itemsize if not len(numbers) or numbers.min() >= 0 else 8
    planes = np.ascontiguousarray(numbers.astype("<i8" if size == 8 else f"<u{size}").view(np.uint8).reshape(-1, size).T)
    return len(numbers).to_bytes(8, "little") + bytes([size]) + pa.compress(memoryview(planes).cast("B") if planes.size else b"", "zstd", asbytes=True)


def _wide(data: bytes) -> np.ndarray:
    count, size = int.from_bytes(data[:8], "little"), data[8]
    planes = np.frombuffer(pa.decompress(data[9:], count * size, "zstd", asbytes=True), np.uint8).reshape(size, count)
    return np.ascontiguousarray(planes.T).view("<i8" if size == 8 else f"<u{size}").reshape(count).astype(np.int64)


def _cells(texts: list[np.ndarray], shards: int, common: np.ndarray, batch: int, header: pa.RecordBatch | None) -> pa.RecordBatch:
    """One row for each shard that knows a word or pair of the texts.

    Pairs are in order of their first words: those in words, each with its number
    in runs, then the common ones in first. With a header, what is needed to put
    the answers together goes along in one row: for each pair in the order
    sent its words and the texts it is in.
    """
    sizes = np.array([len(t) - 1 for t in texts])
    joined = np.concatenate(texts)
    starts = np.ones(len(joined), bool)
    starts[np.cumsum(sizes + 1) - 1] = False
    at = np.flatnonzero(starts)
    words, n_words = np.unique(joined, return_counts=True)
    home = (words % np.uint64(shards)).astype(np.int64)
    order = np.argsort(home, kind="stable")
    words, n_words, home = words[order], n_words[order], home[order]

    first, after = joined[at], joined[at + 1]
    order = np.lexsort((after, first))
    first, after, owner = first[order], after[order], np.repeat(np.arange(len(texts), dtype=np.int32), sizes)[order]
    del joined, starts, at, order  # A batch has millions of tokens, and each of these an entry for every one.
    new = np.ones(len(first), bool)
    new[1:] = (first[1:] != first[:-1]) | (after[1:] != after[:-1])
    pair = np.cumsum(new, dtype=np.int32) - 1
    n_pairs = np.bincount(pair)
    first, after = first[new], after[new]
    spread, shard = _shard(first, after, shards, common)
    order = np.lexsort((spread, shard))
    first, after, shard, spread = first[order], after[order], shard[order], spread[order]

    rows, opened, lengths = [], [], []
    for s in np.union1d(home, shard).tolist():
        a, b = np.searchsorted(home, [s, s + 1])
        c, d = np.searchsorted(shard, [s, s + 1])
        middle = c + int(np.searchsorted(spread[c:d], True))
        more, n_more = np.unique(first[middle:d], return_counts=True)
        runs = np.concatenate([np.bincount(np.searchsorted(words[a:b], first[c:middle]), minlength=b - a), n_more])
        opened += [words[a:b], more]
        lengths.append(runs)
        rows.append([s, batch, words[a:b].tobytes(), _narrow(n_words[a:b]), more.tobytes(), _narrow(runs),
                     _short(after[c:d]).tobytes(), _narrow(n_pairs[order[c:d]]), None])
    if header is not None:
        by_word = np.argsort(words)
        place = lambda w: by_word[np.searchsorted(words, w, sorter=by_word)]
        rank = np.empty(len(order), np.int32)
        rank[order] = np.arange(len(order), dtype=np.int32)
        owner = owner[np.argsort(rank[pair], kind="stable")]
        extra = [np.diff(place(np.concatenate(opened)), prepend=0), np.concatenate(lengths), place(after), n_pairs[order], owner]
        table = pa.table({"header": pa.array([_narrow(x) for x in extra], pa.binary())})
        # Each batch picks another shard for it, so that none gets them all.
        rows[(batch + (batch >> 32)) % len(rows)][-1] = _packed(pa.table(header)) + _packed(table)
    types = [pa.int32(), pa.int64(), *[pa.binary()] * 7]
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], [f.split()[0] for f in _CELL.split(", ")])


def _packed(table: pa.Table) -> bytes:
    with pa.BufferOutputStream() as sink:
        with pa.ipc.new_stream(sink, table.schema) as writer:
            writer.write_table(table)
        return sink.getvalue().to_pybytes()


def _common_words(texts: DataFrame, shards: int) -> tuple[int, np.ndarray]:
    """The number of tokens, and all words with at least half the share of one shard.

    A word with a whole shard's share has half of it at least in batches where
    it is that common, so batches send only such words.
    """
    share = min(2 * shards, MOST_COMMON)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, held in _tokens(batch.column(0)):
                words, n = np.unique(np.concatenate(held), return_counts=True)
                total = int(n.sum()) - len(held)
                often = n * share >= total
                yield pa.RecordBatch.from_pydict({"word": pa.array([None, *words[often].view(np.int64).tolist()], pa.int64()),
                                                  "n": pa.array([total, *n[often].tolist()], pa.int64())})

    found = texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    total = found.where("word is null").first()
    total = total.n if total else 0
    return total, np.array([r.word for r in found.where((F.col("n") * share >= total) & F.col("word").isNotNull()).collect()], np.int64).view(np.uint64)


def train_language_model(docs: DataFrame, path: str | None = None) -> LanguageModel:
    """Learn from the whole text of every row of docs; null counts as empty.

    Words are runs between ASCII white space, ASCII letters folded. The shards
    are written to path, a new folder that all executors can read, by default
    under the checkpoint folder. Everything that is counted grows with docs.
    """
    spark = docs.sparkSession
    prepare(spark)
    path, texts = path or new_work_dir(spark, "language-model"), docs.select("text")
    shards = max(12, ceil((texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / SHARD_BYTES))
    tokens, common = _common_words(texts, shards)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, held in _tokens(batch.column(0)):
                yield _cells(held, shards, common, 0, None)

    def build(cells: pa.Table) -> pa.Table:
        trie, types, spread = _build(cells, tokens, common)
        return pa.table({"shard": pa.array([cells["shard"][0].as_py()], pa.int32()), "trie": pa.array([trie], pa.binary()),
                         "types": pa.array([types], pa.int64()), "spread": pa.array([spread], pa.binary())})

    (texts.mapInArrow(count, _CELL).groupBy("shard").applyInArrow(build, "shard int, trie binary, types long, spread binary")
     .write.parquet(path))
    model = spark.read.parquet(path)
    followers = np.zeros(len(common), np.int64)
    for row in model.select("spread").toLocalIterator():
        followers += np.frombuffer(row.spread, np.int64)
    types = model.agg(F.sum("types")).first()[0] or 0
    return LanguageModel(path, shards, tokens, types, dict(zip(common.tolist(), followers.tolist(), strict=True)))


def _summed(keys: np.ndarray, n: np.ndarray, parts: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in rising order, each with the sum of its numbers; sorted part by part, which takes less memory."""
    bounds = np.quantile(keys[:: max(1, len(keys) >> 12)], np.arange(1, parts) / parts, method="lower") if len(keys) else keys
    part = np.searchsorted(bounds, keys, "right").astype(np.uint8)
    found, sums = [keys[:0]], [n[:0]]
    for k in range(parts):
        at = np.flatnonzero(part == k)
        at = at[np.argsort(keys[at])]
        if len(at):
            own = keys[at]
            starts = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
            found.append(own[starts])
            sums.append(np.add.reduceat(n[at], starts))
    return np.concatenate(found), np.concatenate(sums)


def _build(cells: pa.Table, tokens: int, common: np.ndarray) -> tuple[bytes, int, bytes]:
    """A shard's trie, its number of different tokens, and how many followers it has for each common word."""
    def each(name: str, kind: type) -> list[np.ndarray]:
        return [np.frombuffer(v.as_buffer(), kind) for chunk in cells[name].chunks for v in chunk]

    def numbers(name: str) -> Iterator[np.ndarray]:
        return (_wide(v.as_py()) for chunk in cells[name].chunks for v in chunk)

    own, more, after = each("words", np.uint64), each("first", np.uint64), each("after", np.uint32)
    words, n_words = _summed(np.concatenate(own), np.concatenate([*numbers("n_words")]))
    roots = np.union1d(words, np.concatenate(more))
    n_roots = np.zeros(len(roots), np.int64)
    n_roots[np.searchsorted(roots, words)] = n_words
    pairs, n, end = np.empty(sum(map(len, after)), np.uint64), np.empty(sum(map(len, after)), np.int64), 0
    for w, f, runs, a, n_a in zip(own, more, numbers("runs"), after, numbers("n_after"), strict=True):
        start, end = end, end + len(a)
        pairs[start:end] = np.repeat(np.searchsorted(roots, np.concatenate([w, f])).astype(np.uint64) << np.uint64(32), runs) | a
        n[start:end] = n_a
    pairs, n = _summed(pairs, n)
    pointers = np.searchsorted(pairs, np.arange(len(roots) + 1, dtype=np.uint64) << np.uint64(32))
    logs = np.log((np.maximum(n, 1) - DISCOUNT) / max(tokens, 1))
    del n
    low, high = (float(logs.min()), float(logs.max())) if len(logs) else (0.0, 0.0)
    codes = np.rint((logs - low) / max(high - low, 1e-9) * 254 + 1).astype(np.uint8)
    del logs
    levels = [EliasFano.pack(x) for x in (_key(roots), pointers, pairs)]
    head = np.array([len(x) for x in levels] + [len(roots), len(pairs)], np.int64).tobytes() + np.array([low, high]).tobytes()
    followers = np.zeros(len(common), np.int64)
    place = np.minimum(np.searchsorted(roots, common), len(roots) - 1)
    held = roots[place] == common
    followers[held] = (pointers[1:] - pointers[:-1])[place[held]]
    types = int(((n_words > 0) & (words != BEGIN)).sum())
    return b"".join([head, *levels, n_roots.tobytes(), codes.tobytes()]), types, followers.tobytes()


class Trie:
    """One shard, read where it lies."""

    def __init__(self, data: np.ndarray):
        sizes, (low, high) = data[:40].view(np.int64), data[40:56].view(np.float64)
        at, levels = 56, []
        for size in sizes[:3].tolist():
            levels.append(EliasFano(data[at: at + size]))
            at += size
        self.roots, self.pointers, self.pairs = levels
        self.counts = data[at: at + 8 * int(sizes[3])].view(np.int64)
        self.codes = data[at + 8 * int(sizes[3]):]
        #: The probability that each code stands for.
        self.values = np.concatenate([[0], np.exp(low + (high - low) * np.arange(255) / 254)]).astype(np.float32)

    def words(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each word was seen, and how many different words followed."""
        at = self.roots.find(_key(words))
        known = np.flatnonzero(at >= 0)
        counts, followers = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        counts[known] = self.counts[at[known]]
        followers[known] = (self.pointers[at[known] + 1] - self.pointers[at[known]]).astype(np.int64)
        return counts, followers

    def after(self, first: np.ndarray, runs: np.ndarray, after: np.ndarray) -> np.ndarray:
        """The code of each pair's smoothed probability, 0 if it was never seen; first has one word for each run of pairs."""
        root = np.repeat(self.roots.find(_key(first)), runs)
        out = np.zeros(len(after), np.uint8)
        known = np.flatnonzero(root >= 0)
        at = self.pairs.find(root[known].astype(np.uint64) << np.uint64(32) | after[known])
        out[known[at >= 0]] = self.codes[at[at >= 0]]
        return out


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The log10 probability of each whole text, its end included.

    docs has doc_id and text; other columns are ignored. Returns doc_id,
    n_tokens (words and the end), n_known (tokens seen in training), base_score
    (by single words alone) and score, one row for each input row. A null text
    counts as empty: its only token is the end.
    """
    spark = docs.sparkSession
    prepare(spark)
    common, followers = np.array(list(model.common), np.uint64), np.array(list(model.common.values()), np.int64)
    shards = model.shards

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, held in _tokens(batch.column(1)):
                number += 1
                head = pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(held)), pa.array([len(t) - 1 for t in held], pa.int64())],
                                                  ["doc_id", "n_tokens"])
                yield _cells(held, shards, common, number, head)

    def answer(key: tuple, cells: pa.Table, stored: pa.Table) -> pa.Table:
        trie, rows = None, []
        with tempfile.TemporaryFile() as file:
            if stored.num_rows:
                file.write(memoryview(stored["trie"][0].as_buffer()))
                file.flush()
                trie = Trie(np.memmap(file, np.uint8, "r"))
            for cell in cells.to_pylist():
                words, first = (np.frombuffer(cell[c], np.uint64) for c in ("words", "first"))
                after = np.frombuffer(cell["after"], np.uint32)
                counts, follow = trie.words(words) if trie else (np.zeros(len(words), np.int64),) * 2
                found = trie.after(np.concatenate([words, first]), _wide(cell["runs"]), after) if trie else np.zeros(len(after), np.uint8)
                values = trie.values if trie else np.zeros(256, np.float32)
                for k in np.flatnonzero(np.isin(words, common)):
                    follow[k] = followers[common == words[k]][0]
                rows.append((cell["shard"], cell["batch"], _narrow(counts), _narrow(follow), values.tobytes() + found.tobytes(), cell["texts"]))
        types = [pa.int32(), pa.int64(), *[pa.binary()] * 4]
        return pa.table([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)],
                        ["shard", "batch", "counts", "follow", "found", "texts"])

    def add_up(answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("shard")
        texts = pa.BufferReader(next(t for t in answers["texts"].to_pylist() if t is not None))
        head, extra = (pa.ipc.open_stream(texts).read_all() for _ in range(2))
        steps, runs, after, n_pairs, owner = map(_wide, extra["header"].to_pylist())
        counts, follow = (np.concatenate([_wide(v) for v in answers[c].to_pylist()]) for c in ("counts", "follow"))
        found = np.concatenate([np.frombuffer(v[:1024], np.float32)[np.frombuffer(v, np.uint8, offset=1024)] for v in answers["found"].to_pylist()]).astype(float)
        first = np.repeat(np.cumsum(steps), runs)
        alone = (counts[after] + 0.1) / (model.tokens + 0.1 * (model.types + 1))
        seen = np.maximum(counts[first], 1)
        paired = np.where(counts[first] > 0, found * model.tokens / seen + DISCOUNT * follow[first] / seen * alone, alone)
        sums = [np.bincount(owner, np.repeat(x, n_pairs), head.num_rows) for x in (counts[after] > 0, np.log10(alone), np.log10(paired))]
        return pa.table({"doc_id": head["doc_id"].cast(pa.int64()), "n_tokens": head["n_tokens"], "n_known": pa.array(sums[0].astype(np.int64)),
                         "base_score": pa.array(sums[1]), "score": pa.array(sums[2])})

    stored = spark.read.parquet(model.path).select(F.col("shard").alias("of"), "trie")
    return (docs.select("doc_id", "text").mapInArrow(ask, _CELL).drop("n_words", "n_after").groupBy("shard").cogroup(stored.groupBy("of"))
            .applyInArrow(answer, "shard int, batch long, counts binary, follow binary, found binary, texts binary")
            .groupBy("batch").applyInArrow(add_up, "doc_id long, n_tokens long, n_known long, base_score double, score double"))


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document scored by a model of nine tenths of them."""
    docs = (spark.read.parquet(f"{data_dir}/documents.parquet")
            .withColumn("held_out", F.expr("coalesce(crc32(cast(doc_id as string)) % 10 = 0, true)")))
    model = train_language_model(docs.where("not held_out"))
    return (score_texts(docs, model).withColumn("held_out", F.expr("coalesce(crc32(cast(doc_id as string)) % 10 = 0, true)"))
            .withColumn("train_tokens", F.lit(model.tokens).cast("long"))
            .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"))
