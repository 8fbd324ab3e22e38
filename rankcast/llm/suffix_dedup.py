"""Remove long passages that occur earlier in the corpus, by sorting suffixes.

A passage counts from min_bytes bytes on. Of all its occurrences the first, by
doc_id and place, stays. The work is exact and is dealt out in three steps:

1. Every window of min_bytes bytes is named after the smallest hash of the
   short grams inside it, its anchor. Equal windows have equal anchors, so only
   windows whose anchor occurs more than once in the corpus go on.
2. These go to shards by anchor. Each shard sorts the suffixes of its text by
   induced sorting: the order of a few suffixes induces that of all others,
   letter by letter, through queues that move to disk when they grow large.
   Suffixes that share min_bytes bytes are then neighbours. Around an anchor
   that very many documents have, too much different text would meet in one
   shard; its windows are dealt one by one instead, by a hash of all their bytes.
3. All but the first of each such run are cut out of their documents.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankcast.llm.census import repeated_hashes
from rankcast.llm.hashing import SLICE_BYTES, byte_slices, mix, powers, prefix_hashes
from rankcast.llm.workers import prepare

GRAM = 24
#: Text that is sorted at once. A shard has several such pieces, so that few rows carry them to it.
PIECE_BYTES = 1 << 20
PIECES = 8
DEALT_BYTES = 32 << 20
#: Anchors that occur more often than this count as common. How often is estimated from one in SAMPLED occurrences.
COMMON = 4000
SAMPLED = 50
#: Bytes of single windows for each shard.
WINDOW_BYTES = 48 << 20
QUEUE_BYTES = 64 << 20
_CODE = np.random.default_rng(20240302).integers(1, 2**63, 258, dtype=np.uint64)


def remove_repeats(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Cut every byte that lies in a string of min_bytes bytes which also starts earlier.

    docs has doc_id and text. Returns its columns and, in place of columns of
    those names, kept (the remaining bytes; a cut may fall within a character),
    n_removed and n_spans (unbroken removed runs). Strings never cross
    documents and are judged on the input as it was. A null text counts as
    empty. A smaller doc_id is earlier and a null one is last; rows that share
    a doc_id are one document, so that repeated rows do not remove each other.
    """
    spark = docs.sparkSession
    prepare(spark)
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    texts = docs.select(order.alias("doc"), "text", F.md5(F.coalesce("text", F.lit(""))).alias("digest"))

    def read(batch: pa.RecordBatch) -> tuple[list[np.ndarray], pa.RecordBatch]:
        found = []
        for _, data, offsets in byte_slices(batch.column(1)):
            _, _, name, owner, times = anchored_windows(data, offsets, min_bytes)
            name, owner = np.repeat(name, times), np.repeat(owner, times)
            found += np.split(name, np.searchsorted(owner, np.arange(1, len(offsets) - 1)))
        return found, pa.RecordBatch.from_pydict({"doc": batch.column(0), "digest": batch.column(2)})

    profiles = repeated_hashes(texts, read, "doc long, digest string").checkpoint()
    firsts = profiles.groupBy("digest").agg(F.min("doc").alias("first"))
    suspects = (profiles.where("octet_length(repeated) > 0").join(firsts, "digest").where("doc = first")
                .select("doc", "digest", "repeated").dropDuplicates(["doc", "digest"]))
    anchors = suspects.agg(F.sum(F.octet_length("repeated"))).first()[0] or 0
    common, times = _common_anchors(suspects)
    shards = 1 + max(anchors // 8 * (min_bytes + GRAM) // (PIECES * PIECE_BYTES), times * min_bytes * 24 // WINDOW_BYTES)
    cut = (texts.join(suspects, ["doc", "digest"]).select("doc", "text", "repeated")
           .mapInArrow(lambda batches: _deal(batches, min_bytes, shards, common),
                       "shard int, pieces binary, docs binary, starts binary, counts binary, bodies binary, copied binary, windows binary")
           .groupBy("shard").applyInArrow(lambda part: _sort_shard(part, min_bytes), "doc long, ranges binary")
           .groupBy("doc").agg(F.collect_list("ranges").alias("ranges")))
    kept = [c for c in docs.columns if c not in ("kept", "n_removed", "n_spans")]
    schema = docs.select(*kept).schema.add("kept", "binary").add("n_removed", "long").add("n_spans", "long")
    copies = (profiles.join(firsts, "digest").where("doc > first").groupBy("doc").agg(F.collect_set("digest").alias("copies")))
    marks = cut.join(copies, "doc", "full").withColumnRenamed("doc", "own order")
    copy = F.coalesce(F.array_contains("copies", F.md5(F.coalesce("text", F.lit("")))), F.lit(False))
    return (docs.select(*kept, order.alias("own order")).join(marks, "own order", "left").select(*kept, "ranges", copy.alias("copy"))
            .mapInArrow(lambda batches: _cut(batches, kept, min_bytes), schema))


def _common_anchors(suspects: DataFrame) -> tuple[np.ndarray, int]:
    """Anchor hashes that occur more than about COMMON times, in order, and how often they occur together."""
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draw = np.random.default_rng(TaskContext.get().partitionId())
        for batch in batches:
            names = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int64)
            yield pa.RecordBatch.from_pydict({"name": pa.array(names[draw.random(len(names)) * SAMPLED < 1], pa.int64())})

    found = (suspects.select("repeated").mapInArrow(sample, "name long").groupBy("name").agg(F.count("*").alias("n"))
             .where(F.col("n") * SAMPLED > COMMON).toArrow())
    return np.sort(found["name"].to_numpy().view(np.uint64)), SAMPLED * int(found["n"].to_numpy().sum())


def anchored_windows(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor hash: first start, number of starts, hash, row, and how often it occurs (2: more than once)."""
    n = len(data) - size + 1
    if n < 1:
        none = np.empty(0, np.int64)
        return none, none, none.astype(np.uint64), none, none
    gram = min(GRAM, size)
    sums = prefix_hashes(data, fold_case=False)
    name = mix((sums[gram:] - sums[:-gram]) * powers(len(data))[1][: len(data) - gram + 1])
    low = np.uint64((1 << int(len(data)).bit_length()) - 1)
    least = (name & ~low) | np.arange(len(name), dtype=np.uint64)
    span, width = size - gram + 1, 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < span:
        least = np.minimum(least[: len(least) - span + width], least[span - width:])
    anchor = (least[:n] & low).astype(np.int64)
    # The smallest hashes are all low; mixed again, they spread over all ranges. In a text that repeats itself, many anchors in turn have one.
    place, anchor = anchor, mix(name[anchor])
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = owner[:n] == owner[size - 1:]
    new = whole.copy()
    new[1:] &= ~whole[:-1] | (anchor[1:] != anchor[:-1]) | (owner[1:n] != owner[: n - 1])
    start = np.flatnonzero(new)
    last = whole.copy()
    last[:-1] &= ~whole[1:] | new[1:]
    end = np.flatnonzero(last)
    return start, end - start + 1, anchor[start], owner[start], 1 + (place[end] != place[start])


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each run, one run after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def _deal(batches: Iterator[pa.RecordBatch], size: int, shards: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs, marks, held, weight = batch.column(0).to_numpy(), batch.column(2), [], 0
        for row, data, offsets in byte_slices(batch.column(1)):
            start, count, name, owner, _ = anchored_windows(data, offsets, size)
            known = np.zeros(len(start), bool)
            for k, own in enumerate(np.split(np.arange(len(start)), np.searchsorted(owner, np.arange(1, len(offsets) - 1)))):
                known[own] = np.isin(name[own], np.frombuffer(marks[row + k].as_py(), np.uint64))
            start, count, name, owner = start[known], count[known], name[known], owner[known]
            held.append((name, docs[row + owner], start - offsets[owner], count, data[_ragged(start, count + size - 1)]))
            weight += len(held[-1][-1]) + 24 * int(count[np.isin(name, common)].sum())
            if weight > DEALT_BYTES:
                yield _parcels(held, size, shards, common)
                held, weight = [], 0
        if held:
            yield _parcels(held, size, shards, common)


def _parcels(held: list[tuple[np.ndarray, ...]], size: int, shards: int, common: np.ndarray) -> pa.RecordBatch:
    """One or two rows for each shard. Copies of a stretch found here are settled here and do not go to its shard."""
    name, docs, starts, counts, bodies = map(np.concatenate, zip(*held, strict=True))
    once, copied = _first_of_equals(docs, starts, counts + size - 1, bodies)
    lengths = counts + size - 1
    begins = np.cumsum(lengths) - lengths
    alone = np.isin(name[once], common)
    single, once = once[alone], once[~alone]
    text = bodies[_ragged(begins[single], lengths[single])]
    windows, later = _first_windows(_single_windows(docs[single], starts[single], counts[single], text, size), size)
    copied = np.concatenate([copied, later])
    part = (name[once] % np.uint64(shards * PIECES)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    once, part = once[order], part[order]
    present, heads = np.unique(part // PIECES, return_index=True)
    bodies = bodies[_ragged(begins[once], lengths[once])]
    ends = np.concatenate([[0], np.cumsum(lengths[once])])

    def parts(values: np.ndarray, cuts: np.ndarray) -> list[bytes]:
        return [x.tobytes() for x in np.split(values, cuts[1:])][: len(cuts)]

    columns = [parts(values, heads) for values in ((part % PIECES).astype(np.uint8), docs[once], starts[once], counts[once])]
    columns += [parts(bodies, ends[heads]), [b""] * len(present), [b""] * len(present)]

    def add(shard: np.ndarray, column: int, values: list[bytes]) -> np.ndarray:
        for k, own in enumerate(columns):
            own += values if k == column else [b""] * len(values)
        return np.append(present, shard)

    if len(copied):  # any shard can pass these on
        present = add(int(copied[0].sum()) % shards, 5, [copied.tobytes()])
    if len(windows):
        shard = (windows[:, 0].view(np.uint64) % np.uint64(shards)).astype(np.int64)
        order = np.argsort(shard, kind="stable")
        own, heads = np.unique(shard[order], return_index=True)
        present = add(own, 6, parts(windows[order], heads))
    return pa.RecordBatch.from_arrays([pa.array(present, pa.int32()), *(pa.array(c, pa.binary()) for c in columns)],
                                      ["shard", "pieces", "docs", "starts", "counts", "bodies", "copied", "windows"])


def _single_windows(docs: np.ndarray, starts: np.ndarray, counts: np.ndarray, bodies: np.ndarray, size: int) -> np.ndarray:
    """Hash, doc and start of every window of some stretches."""
    names = [np.empty(0, np.uint64)]
    for own, begins, sums, down in _hashed_slices(bodies, counts + size - 1):
        at = _ragged(begins, counts[own])
        names.append(mix((sums[at + size] - sums[at]) * down[at]))
    return np.stack([np.concatenate(names).view(np.int64), np.repeat(docs, counts), _ragged(starts, counts)], axis=1)


def _first_windows(windows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first of all windows with equal hashes, and doc, start and end of the bytes in the others."""
    windows = windows[np.lexsort((windows[:, 2], windows[:, 1], windows[:, 0]))]
    new = np.concatenate([[True], windows[1:, 0] != windows[:-1, 0]])[: len(windows)]
    later = windows[~new, 1:]
    later = later[np.lexsort((later[:, 1], later[:, 0]))]
    apart = np.concatenate([[True], (later[1:, 0] != later[:-1, 0]) | (later[1:, 1] > later[:-1, 1] + size)])[: len(later)]
    heads = np.flatnonzero(apart)
    last = np.append(heads[1:], len(later))[: len(heads)] - 1
    return windows[new], np.stack([later[heads, 0], later[heads, 1], later[last, 1] + size], axis=1)


def _hashed_slices(bodies: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of stretches of about SLICE_BYTES, where each begins in its run, and the run's prefix hashes with their inverse powers."""
    ends, at = np.cumsum(lengths), 0
    while at < len(lengths):
        start = ends[at] - lengths[at]
        stop = max(at + 1, int(np.searchsorted(ends, start + SLICE_BYTES - 1, "right")))
        text = bodies[start: ends[stop - 1]]
        yield slice(at, stop), ends[at:stop] - lengths[at:stop] - start, prefix_hashes(text, fold_case=False), powers(len(text))[1]
        at = stop


def _first_of_equals(docs: np.ndarray, starts: np.ndarray, lengths: np.ndarray, bodies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first of all stretches with equal bytes, and doc, start and end of the others: every window of theirs starts later."""
    names = [np.empty(0, np.uint64)]
    for own, begins, sums, down in _hashed_slices(bodies, lengths):
        names.append(mix((sums[begins + lengths[own]] - sums[begins]) * down[begins] + lengths[own].astype(np.uint64)))
    body = np.concatenate(names)
    order = np.lexsort((starts, docs, body))
    new = np.concatenate([[True], body[order][1:] != body[order][:-1]])[: len(order)]
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    copies = order[(docs[order] != docs[first]) | (starts[order] != starts[first])]
    return np.sort(order[new]), np.stack([docs[copies], starts[copies], starts[copies] + lengths[copies]], axis=1)


def _sort_shard(part: pa.Table, size: int) -> pa.Table:
    def column(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(part[name].to_pylist()), kind)

    pieces, docs, starts, counts = column("pieces", np.uint8), column("docs", np.int64), column("starts", np.int64), column("counts", np.int64)
    bodies, lengths = column("bodies", np.uint8), counts + size - 1
    begins, found = np.cumsum(lengths) - lengths, [column("copied", np.int64).reshape(-1, 3)]
    for piece in np.unique(pieces):
        own = np.flatnonzero(pieces == piece)
        text = bodies[_ragged(begins[own], lengths[own])]
        once, copied = _first_of_equals(docs[own], starts[own], lengths[own], text)
        text = text[_ragged((np.cumsum(lengths[own]) - lengths[own])[once], lengths[own][once])]
        found += [copied, _later_windows(docs[own][once], starts[own][once], counts[own][once], text, size)]
    found.append(_first_windows(column("windows", np.int64).reshape(-1, 3), size)[1])
    found = np.concatenate(found)
    found = found[np.argsort(found[:, 0], kind="stable")]
    heads = np.flatnonzero(np.concatenate([[True], found[1:, 0] != found[:-1, 0]])[: len(found)])
    return pa.table({"doc": pa.array(found[heads, 0], pa.int64()),
                     "ranges": pa.array([x.tobytes() for x in np.split(found[:, 1:], heads[1:])][: len(heads)], pa.binary())})


def _later_windows(docs: np.ndarray, starts: np.ndarray, counts: np.ndarray, bodies: np.ndarray, size: int) -> np.ndarray:
    """doc, start and end of the bytes in windows that also start earlier, by sorting the suffixes of all stretches."""
    lengths = counts + size - 1
    at = np.cumsum(lengths + 1) - lengths - 1
    codes = np.ones(len(bodies) + len(docs) + 1, np.uint16)
    codes[-1] = 0
    codes[_ragged(at, lengths)] = bodies + np.uint16(2)
    windows = _ragged(at, counts)
    names, ids = np.unique(docs, return_inverse=True)
    place = np.full(len(codes), -1)
    place[windows] = np.repeat(ids << 32, counts) + _ragged(starts, counts)
    order = sort_suffixes(codes, size)
    order = order[place[order] >= 0]
    sums, down = _code_sums(codes)
    name = (sums[order + size] - sums[order]) * down[order]
    heads = np.flatnonzero(np.concatenate([[True], name[1:] != name[:-1]]))
    key = place[order]
    first = np.repeat(np.minimum.reduceat(key, heads), np.diff(np.append(heads, len(key))))
    later = np.unique(key[key > first])
    new = np.flatnonzero(np.concatenate([[True], later[1:] > later[:-1] + size])) if len(later) else np.empty(0, np.int64)
    end = np.append(new[1:], len(later)) - 1 if len(new) else new
    return np.stack([names[later[new] >> 32], later[new] & 0xFFFFFFFF, (later[end] & 0xFFFFFFFF) + size], axis=1)


def _code_sums(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    up, down = powers(len(codes))
    return np.concatenate([[np.uint64(0)], np.cumsum(_CODE[codes] * up[: len(codes)])]), down


class LetterQueues:
    """Suffixes waiting for their letter's turn, in order of arrival; on disk beyond QUEUE_BYTES."""

    def __init__(self):
        self.held: dict[int, list] = {}
        self.bytes = 0
        self.file = None

    def push(self, letter: int, suffixes: np.ndarray) -> None:
        if self.bytes + suffixes.nbytes > QUEUE_BYTES:
            self.file = self.file or tempfile.TemporaryFile()
            place = self.file.seek(0, 2)
            self.file.write(suffixes.tobytes())
            self.held.setdefault(letter, []).append((place, len(suffixes)))
        else:
            self.bytes += suffixes.nbytes
            self.held.setdefault(letter, []).append(suffixes)

    def pop(self, letter: int) -> np.ndarray:
        out = []
        for item in self.held.pop(letter, []):
            if isinstance(item, tuple):
                self.file.seek(item[0])
                item = np.frombuffer(self.file.read(8 * item[1]), np.int64)
            else:
                self.bytes -= item.nbytes
            out.append(item)
        return np.concatenate(out) if out else np.empty(0, np.int64)


def sort_suffixes(codes: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, in order of their first `depth` codes at least. The last code is 0 and the only one."""
    n = len(codes)
    change = np.append(np.flatnonzero(codes[1:] != codes[:-1]), n - 1)
    rising = np.repeat(np.append(codes[change[:-1]] < codes[change[:-1] + 1], True), np.diff(change, prepend=-1))
    valleys = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    by_letter = valleys[np.argsort(codes[valleys], kind="stable")]
    order = _induce(codes, rising, by_letter)
    is_valley = np.zeros(n, bool)
    is_valley[valleys] = True
    order = order[is_valley[order]]
    # Name the stretches between valleys by rank; suffixes of the string of names are in the order of the valleys' suffixes.
    sums, down = _code_sums(codes)
    stop = np.minimum(np.append(valleys[1:], n - 1) + 1, n)
    stretch = np.zeros(n, np.uint64)
    stretch[valleys] = (sums[stop] - sums[valleys]) * down[valleys]
    rank = np.zeros(n, np.int64)
    rank[order] = np.cumsum(np.concatenate([[True], stretch[order][1:] != stretch[order][:-1]]))
    rank, reach = rank[valleys], 1
    while reach * 2 < depth and rank.max() < len(rank):
        key = rank << 32
        key[:-reach] |= rank[reach:]
        sort = np.argsort(key)
        rank[sort] = np.cumsum(np.concatenate([[True], key[sort][1:] != key[sort][:-1]]))
        reach *= 2
    return _induce(codes, rising, valleys[np.argsort(rank)])


def _induce(codes: np.ndarray, rising: np.ndarray, valleys: np.ndarray) -> np.ndarray:
    """Order of all suffixes from that of those that start in a valley."""
    letters = np.unique(codes).tolist()
    seeds = dict(zip(letters, np.split(valleys, np.searchsorted(codes[valleys], letters[1:])), strict=True))
    falling: dict[int, np.ndarray] = {}

    def spread(queues: LetterQueues, suffixes: np.ndarray, letter: int, up: bool) -> np.ndarray:
        """Queue the suffixes one code longer that are settled by these; return those of the same letter."""
        longer = suffixes[suffixes > 0] - 1
        longer = longer[rising[longer] == up]
        code = codes[longer]
        sort = np.argsort(code, kind="stable")
        longer, code = longer[sort], code[sort]
        heads = np.flatnonzero(np.diff(code.astype(np.int32), prepend=-1))
        same = longer[:0]
        for own, part in zip(code[heads].tolist(), np.split(longer, heads[1:]), strict=False):
            if own == letter:
                same = part
            else:
                queues.push(own, part)
        return same

    queues = LetterQueues()
    for letter in letters:
        layers, layer = [], queues.pop(letter)
        while len(layer):
            layers.append(layer)
            layer = spread(queues, layer, letter, up=False)
        falling[letter] = np.concatenate(layers) if layers else layer
        spread(queues, seeds[letter], letter, up=False)
    queues, out = LetterQueues(), []
    for letter in reversed(letters):
        layers, layer = [], queues.pop(letter)
        while len(layer):
            layers.append(layer)
            layer = spread(queues, layer, letter, up=True)
        spread(queues, falling[letter][::-1], letter, up=True)
        out += [*layers, falling[letter][::-1]]
    return np.concatenate([*out, [len(codes) - 1]])[::-1]


def _cut(batches: Iterator[pa.RecordBatch], kept: list[str], size: int) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for start in range(0, max(len(whole), 1), 1000):
            batch = whole.slice(start, 1000)
            left, removed, spans = [], [], []
            for text, ranges, copy in zip(batch.column(kept.index("text")), batch.column(len(kept)), batch.column(len(kept) + 1), strict=True):
                data = (text.as_py() or "").encode()
                if copy.as_py() and len(data) >= size:
                    found = [(0, len(data))]
                else:
                    found = sorted(tuple(r) for part in ranges.as_py() or [] for r in np.frombuffer(part, np.int64).reshape(-1, 2).tolist())
                pieces, at, runs, gone = [], 0, 0, 0
                for a, b in found:
                    if a > at or not runs:
                        pieces.append(data[at:a])
                        runs += 1
                        gone += b - a
                        at = b
                    elif b > at:
                        gone += b - at
                        at = b
                left.append(b"".join([*pieces, data[at:]]))
                removed.append(gone)
                spans.append(runs)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(kept)], pa.array(left, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
                [*kept, "kept", "n_removed", "n_spans"])


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of 100 bytes that occur earlier are cut."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                                       "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
