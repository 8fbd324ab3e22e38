"""Which tokens of two tokenizers cover the same stretches of text.

The byte offsets at which tokens of both end cut a text into groups. A byte
range of a text gives a fragment: tokens up to the first such offset, whole
groups, and tokens after the last. Two neighbouring fragments join into one,
and it doesn't matter in which order many are joined. So a very long text is
read in ranges by different tasks and put together by a tree of joins; any
other text is one fragment.

A pair of tokens that end together is a link. Links are counted over all texts,
each batch of texts sending a pair once, and the counts go back to the batches.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankcast.llm.words import byte_letters, library_encoder, ship_file, shipped
from rankcast.llm.workers import prepare

#: Bytes of text in one fragment.
RANGE_BYTES = 1 << 16
#: Bytes of text whose links are counted together before they are sent.
BATCH_BYTES = 8 << 20
#: Fragments joined by one task.
FAN_IN = 16
CACHED_WORDS = 150_000
#: Neither tokenizer joins bytes across a single space between two words.
_BETWEEN = re.compile(r"(?<=\S) (?=\S)")
_PART = "row long, doc_id long, part long, parts long, skip long, size long, text string"
_FRAGMENT = ["closed", "head_a", "head_b", "body", "tail_a", "tail_b"]
_UNIT = ("row long, doc_id long, part long, parts long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
         "closed boolean, head_a string, head_b string, body string, tail_a string, tail_b string")


class Aligner:
    """Words with their tokens under two tokenizers, worked out once each."""

    def __init__(self, a_file: str, b_file: str):
        import sentencepiece

        with open(a_file, encoding="utf-8") as file:
            vocab, letters = json.load(file)["model"]["vocab"], byte_letters()
        self.size_a = np.zeros(max(vocab.values()) + 1, np.int64)
        self.size_a[list(vocab.values())] = [len(text) for text in vocab]
        self.encode_a = library_encoder(a_file, special=False)
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_file)
        pieces = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        self.size_b = np.array([1 if self.b.is_byte(k) else len(p.replace("▁", " ").encode()) for k, p in enumerate(pieces)])
        self.by_word = not any("▁" in p.lstrip("▁") for p in pieces)
        # A model that changes no character on its own changes no text.
        letters = "".join(map(chr, [*range(33, 0x2581), *range(0x2582, 0xD800), *range(0xE000, 0x11000)]))
        self.changes = self.b.normalize(letters) != "▁" + letters
        # Each id as text with what can follow it: another id, the other tokenizer's ids, a group, a word.
        self.spelled = [f"{k}{mark}" for mark in ",|;\n" for k in range(max(len(self.size_a), len(pieces)))]
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.unlike: set[int] = set()
        #: For each word its number of tokens of either kind and of links, and where its links begin.
        self.counts, self.starts, self.links = np.zeros((0, 3), np.int64), np.zeros(1, np.int64), np.zeros(0, np.int64)

    def alike(self, text: str) -> bool:
        """Whether the second tokenizer's pieces give back the text."""
        return "▁" not in text and not (self.changes and self.b.normalize(text).replace("▁", " ") != " " + text)

    def words(self, text: str) -> list[str]:
        return _BETWEEN.split(text) if self.by_word else [text]

    def tokens(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the first tokenizer for texts in a row, each after a space, and the bytes where they end; then those of the second."""
        a = np.frombuffer(b"".join(self.encode_a(" " + t for t in texts)), "<u4").astype(np.int64)
        b = np.concatenate([np.array(ids, np.int64) for ids in self.b.encode(texts, num_threads=1)])
        return a, np.cumsum(self.size_a[a]), b, np.cumsum(self.size_b[b])

    def learn(self, words: list[str]) -> None:
        """Work out the words that aren't known yet, all those without outer white space as one text."""
        new = set(words).difference(self.known)
        plain = [w for w in new if self.by_word and w and not w[0].isspace() and not w[-1].isspace()]
        if not self.alike(" ".join(plain)):
            plain = [w for w in plain if self.alike(w)]
        for group in (plain, *([w] for w in new.difference(plain))):
            if not group:
                continue
            if not self.alike(" ".join(group)) or group == [""]:
                self.unlike.add(len(self.groups))
                self.add([""], np.zeros((1, 3), np.int64), np.zeros(0, np.int64))
            else:
                texts = [" ".join(group[k: k + 500]) for k in range(0, len(group), 500)]
                self.add(*self._aligned(texts, np.cumsum([len(w.encode()) + 1 for w in group])))
            self.known.update(zip(group, range(len(self.groups) - len(group), len(self.groups)), strict=True))

    def add(self, groups: list[str], counts: np.ndarray, links: np.ndarray) -> None:
        self.groups += groups
        self.counts = np.concatenate([self.counts, counts])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts[:, 2])])
        self.links = np.concatenate([self.links, links])

    def _aligned(self, texts: list[str], stops: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Groups, counts and links of each word of texts in a row; the words end at stops."""
        a, ends_a, b, ends_b = self.tokens(texts)
        common, links = linked(a, ends_a, b, ends_b)
        counts = np.diff([np.searchsorted(ends, stops, "right") for ends in (ends_a, ends_b, common)], prepend=0, axis=1).T
        return self.spell(a, ends_a, b, ends_b, common, stops).split("\n")[:-1], counts, links

    def spell(self, a: np.ndarray, ends_a: np.ndarray, b: np.ndarray, ends_b: np.ndarray, common: np.ndarray, stops: np.ndarray) -> str:
        """The groups that end at common, in turn; those that end at stops are followed by a line break."""
        group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
        width, last_b = len(self.spelled) // 4, np.isin(ends_b, common)
        codes = np.concatenate([a + width * np.isin(ends_a, common), b + width * (2 * last_b + np.isin(ends_b, stops))])
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        return "".join(map(self.spelled.__getitem__, codes[order].tolist()))


def linked(a: np.ndarray, ends_a: np.ndarray, b: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places where tokens of both kinds end, and the pair that ends at each."""
    common, at_a, at_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
    return common, a[at_a] << 32 | b[at_b]


def _ids(ids: np.ndarray) -> str:
    return ",".join(map(str, ids.tolist()))


def join_fragments(left: tuple, right: tuple) -> tuple:
    """The fragment of two neighbouring ranges. Each is closed, head_a, head_b, body, tail_a, tail_b."""
    if not left[0]:
        return (right[0], _list(left[1], right[1]), _list(left[2], right[2]), *right[3:])
    if not right[0]:
        return (*left[:4], _list(left[4], right[1]), _list(left[5], right[2]))
    middle = f"{_list(left[4], right[1])}|{_list(left[5], right[2])}"
    return (True, left[1], left[2], ";".join(filter(None, (left[3], middle, right[3]))), right[4], right[5])


def _list(left: str, right: str) -> str:
    return f"{left},{right}" if left and right else left or right


@lru_cache(maxsize=1)
def _aligner(a_name: str, b_name: str) -> Aligner:
    return Aligner(shipped(a_name), shipped(b_name))


def align_tokenizers(docs: DataFrame, a_file: str, b_file: str, digests: bool = False) -> DataFrame:
    """Group the tokens that two tokenizers give for each text.

    docs has doc_id and text; other columns are ignored. a_file is a byte-level
    vocabulary in the tokenizers library's JSON format and reads a space and the
    text; b_file is a sentencepiece model, which adds that space itself. Strings
    of special tokens are plain text. Returns, one row for each input row:

    doc_id, n_a, n_b: tokens of each
    n_groups, n_links: groups, and pairs of tokens that end together
    n_best: links whose pair is the commonest in all texts for its second token, ties included
    count_sum: the number of links in all texts that have the same pair, summed over the links
    groups: ids of each group, as in 5,6|7;8|9,10; with digests its SHA-256 instead, made where the groups are

    A text that is null or empty, or that the second tokenizer changes, has no
    tokens: zeros and an empty string, which is not hashed.
    """
    spark = docs.sparkSession
    prepare(spark)
    names = ship_file(spark, a_file), ship_file(spark, b_file)
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    long = docs.where(F.octet_length("text") > RANGE_BYTES).mapInArrow(lambda batches: _ranges(batches, names), _PART)
    zero, one = (F.lit(k).cast("long") for k in (0, 1))
    short = docs.where(F.octet_length("text") <= RANGE_BYTES).select(
        zero.alias("row"), "doc_id", zero.alias("part"), one.alias("parts"), zero.alias("skip"), zero.alias("size"), "text")
    sent = (short.union(long.repartition("row", "part"))
            .mapInArrow(lambda batches: _send(batches, names, digests), "batch long, a long, b long, n long, units binary, links binary").checkpoint())
    pairs = sent.where("units is null").select("batch", "a", "b", "n")
    counts = pairs.groupBy("a", "b").agg(F.sum("n").alias("count"))
    best = counts.groupBy("b").agg(F.max("count").alias("most"))
    counts = counts.join(best, "b").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))
    told = pairs.select(F.col("batch").alias("to"), "a", "b").join(counts, ["a", "b"])
    units = (sent.where("units is not null").select("batch", "units", "links").groupBy("batch")
             .cogroup(told.groupBy("to")).applyInArrow(_resolve, _UNIT))
    units = units.checkpoint()
    whole = units.where("parts = 1").select("doc_id", *_COUNTS, F.col("body").alias("groups"))
    return whole.union(_put_together(units.where("parts > 1"), digests)).withColumnRenamed("groups", "groups_sha256" if digests else "groups")


_COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def _ranges(batches: Iterator[pa.RecordBatch], names: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    """Long texts as byte ranges, each with the whole words that it touches.

    skip is how far the range begins into them, and size is its length. No range
    ends inside a word longer than a range, so a word is read twice at most. A text
    that has no tokens becomes one empty range.
    """
    aligner, row = _aligner(*names), TaskContext.get().partitionId() << 32
    for batch in batches:
        for doc_id, value in zip(batch.column(0), batch.column(1), strict=True):
            row, text, doc_id = row + 1, value.as_py(), doc_id.as_py()
            if not aligner.alike(text):
                yield _record([(row, doc_id, 0, 1, 0, 0, "")], _PART)
                continue
            words = aligner.words(text)
            starts = np.cumsum([0, *(len(w.encode()) + 1 for w in words)])
            total = int(starts[-1])
            edges = np.arange(RANGE_BYTES, total, RANGE_BYTES)
            inside = np.searchsorted(starts, edges, "right") - 1
            edges = [0, *edges[np.diff(starts)[inside] <= RANGE_BYTES].tolist(), total]
            for k, (start, end) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                first, last = int(np.searchsorted(starts, start, "right")) - 1, int(np.searchsorted(starts, end))
                yield _record([(row, doc_id, k, len(edges) - 1, start - int(starts[first]), end - start, " ".join(words[first:last]))], _PART)


def _record(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], types[t]) for k, (_, t) in enumerate(fields)], [n for n, _ in fields])


def _slices(batch: pa.RecordBatch) -> Iterator[list[tuple]]:
    rows, size = [], 0
    for row in zip(*(c for c in batch.columns), strict=True):
        rows.append(tuple(v.as_py() for v in row))
        size += len(rows[-1][-1])
        if size >= BATCH_BYTES:
            yield rows
            rows, size = [], 0
    if rows:
        yield rows


def _send(batches: Iterator[pa.RecordBatch], names: tuple[str, str], digests: bool) -> Iterator[pa.RecordBatch]:
    """Align the texts of a batch; then a row for each distinct link with its count, and one with all that the batch needs later."""
    aligner, number, schema = _aligner(*names), TaskContext.get().partitionId() << 32, "batch long, a long, b long, n long, units binary, links binary"
    for batch in batches:
        for rows in _slices(batch):
            if len(aligner.known) > CACHED_WORDS:
                aligner.forget()
            number += 1
            texts = [aligner.words(text) if parts == 1 and text else [] for _, _, _, parts, _, _, text in rows]
            aligner.learn([w for words in texts for w in words])
            units, held = [], []
            for (row, doc_id, part, parts, skip, size, text), words in zip(rows, texts, strict=True):
                own, fragment = _whole(aligner, words, digests) if parts == 1 else _fragment(aligner, text, skip, skip + size)
                held.append(own)
                units.append([row, doc_id, part, parts, *fragment])
            sizes = np.array([len(h) for h in held])
            words, at = np.unique(np.concatenate([np.array(h, np.int64) for h in held]), return_inverse=True)
            total = np.concatenate([np.zeros((1, 3), np.int64), np.cumsum(aligner.counts[words][at], axis=0)])
            ends = np.cumsum(sizes)
            for unit, counts in zip(units, (total[ends] - total[ends - sizes]).tolist(), strict=True):
                unit[4:4] = counts
            starts = np.concatenate([[0], np.cumsum(aligner.counts[words, 2])])
            own = np.repeat(aligner.starts[words] - starts[:-1], np.diff(starts)) + np.arange(starts[-1])
            keys, pair = np.unique(aligner.links[own], return_inverse=True)
            often = np.bincount(at, minlength=len(words))
            n = np.bincount(pair, np.repeat(often, np.diff(starts)), len(keys)).astype(np.int64)
            table = pa.table([*_record(units, _SENT).columns, pa.array([p.astype(np.uint32).tobytes() for p in np.split(at, ends[:-1])], pa.binary())],
                             [*(f.split()[0] for f in _SENT.split(", ")), "words"])
            with pa.BufferOutputStream() as sink:
                with pa.ipc.new_stream(sink, table.schema) as writer:
                    writer.write_table(table)
                packed = sink.getvalue().to_pybytes()
            shape = np.concatenate([[len(words)], starts, pair]).astype(np.uint32).tobytes()
            yield _record([(number, None, None, None, packed, shape)], schema)
            if len(keys):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), number)), pa.array(keys >> 32), pa.array(keys & 0xFFFFFFFF), pa.array(n),
                     pa.nulls(len(keys), pa.binary()), pa.nulls(len(keys), pa.binary())], [f.split()[0] for f in schema.split(", ")])


_SENT = ("row long, doc_id long, part long, parts long, n_a long, n_b long, n_groups long, "
         "closed boolean, head_a string, head_b string, body string, tail_a string, tail_b string")


def _whole(aligner: Aligner, words: list[str], digests: bool) -> tuple[list[int], tuple]:
    """The numbers of a whole text's words, and its groups as the body of a fragment."""
    own = [aligner.known[w] for w in words]
    if not own or not aligner.unlike.isdisjoint(own):
        return [], (True, "", "", "", "", "")
    groups = ";".join(filter(None, map(aligner.groups.__getitem__, own)))
    return own, (True, "", "", hashlib.sha256(groups.encode()).hexdigest() if digests else groups, "", "")


def _fragment(aligner: Aligner, text: str, start: int, end: int) -> tuple[list[int], tuple]:
    """The tokens of a text that end after start and not after end, as a word of their own and as a fragment."""
    a, ends_a, b, ends_b = aligner.tokens([text])
    inside_a, inside_b = (ends_a > start) & (ends_a <= end), (ends_b > start) & (ends_b <= end)
    a, ends_a, b, ends_b = a[inside_a], ends_a[inside_a], b[inside_b], ends_b[inside_b]
    common, links = linked(a, ends_a, b, ends_b)
    aligner.add([""], np.array([[len(a), len(b), len(links)]]), links)
    own = [len(aligner.groups) - 1]
    if not len(common):
        return own, (False, _ids(a), _ids(b), "", "", "")
    head_a, head_b, tail_a, tail_b = ends_a <= common[0], ends_b <= common[0], ends_a > common[-1], ends_b > common[-1]
    middle_a, middle_b = ~head_a & ~tail_a, ~head_b & ~tail_b
    body = aligner.spell(a[middle_a], ends_a[middle_a], b[middle_b], ends_b[middle_b], common[1:], common[:0]).rstrip(";")
    return own, (True, _ids(a[head_a]), _ids(b[head_b]), body, _ids(a[tail_a]), _ids(b[tail_b]))


def _resolve(key: tuple, sent: pa.Table, told: pa.Table) -> pa.Table:
    """Add up the counts of every link of a batch's texts."""
    shape = np.frombuffer(sent["links"][0].as_py(), np.uint32)
    n = int(shape[0])
    starts, pair = shape[1: n + 2].astype(np.int64), shape[n + 2:]
    order = np.argsort(told["a"].to_numpy() << 32 | told["b"].to_numpy())
    with pa.ipc.open_stream(sent["units"][0].as_py()) as reader:
        units = reader.read_all()
    sums = []
    for name in ("best", "count"):
        each = np.concatenate([[0], np.cumsum(told[name].to_numpy()[order].astype(np.int64)[pair])])
        each = each[starts[1:]] - each[starts[:-1]]
        sums.append(pa.array([int(each[np.frombuffer(w, np.uint32)].sum()) for w in units["words"].to_pylist()], pa.int64()))
    columns = {**{name: units[name] for name in units.column_names}, "n_links": units["n_groups"], "n_best": sums[0], "count_sum": sums[1]}
    return pa.table({f.split()[0]: columns[f.split()[0]] for f in _UNIT.split(", ")})


def _put_together(parts: DataFrame, digests: bool) -> DataFrame:
    """Join the fragments of each long text, some neighbours at a time, until one is left."""
    def join(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("part")
        out = group.iloc[:1].copy()
        out[_COUNTS] = group[_COUNTS].sum().to_numpy()
        out[_FRAGMENT] = [reduce(join_fragments, group[_FRAGMENT].itertuples(index=False, name=None))]
        return out.assign(part=out["part"] // FAN_IN)

    left = (parts.agg(F.max("parts")).first()[0] or 1)
    while left > 1:
        parts = parts.groupBy("row", F.expr(f"part div {FAN_IN}")).applyInPandas(join, _UNIT)
        left = -(-left // FAN_IN)
    groups = F.concat_ws(";", F.concat_ws("|", "head_a", "head_b"), F.when(F.col("body") != "", F.col("body")))
    # Both tokenizers end where the text does, so nothing is left after the last group.
    return parts.select("doc_id", *_COUNTS, (F.sha2(groups, 256) if digests else groups).alias("groups"))


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token groups of every document under a byte-level and a sentencepiece vocabulary."""
    import os

    folder = os.environ["TOKENIZER_DIR"]
    return align_tokenizers(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(folder, "byte_bpe_50k.json"),
                            os.path.join(folder, "piece_bpe_32k.model"), digests=True)
