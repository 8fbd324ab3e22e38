"""Byte-pair encoding by dynamic programming over prefixes.

Each prefix of a piece has exactly one last token in the encoding of that
prefix. It is the longest vocabulary token that ends there and whose pairing
with the last token before it is stable: merging the bytes of both by rank
gives back the same two tokens. Storing that token for every prefix and
following it back from the end yields the ids that merging by rank would give,
in time that grows with the length alone. Many pieces of similar length advance
together, one byte at a time; a few long ones are encoded one by one.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from rankcast.llm.words import WordEncoder, byte_letters, ship_file, shipped, texts_of
from rankcast.llm.workers import prepare

#: From so many pieces of similar length on, advancing them together is faster.
TOGETHER = 64
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


class PairEncoding:
    """A byte-level pair vocabulary, as numpy tables."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            kind = json.load(file)
        letters, vocab = byte_letters(), kind["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in kind["added_tokens"]}
        self.bytes: list[bytes] = [b""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for text, k in vocab.items():
            self.bytes[k] = bytes(map(letters.__getitem__, text))
        n = len(self.bytes)
        self.length = np.array([len(b) for b in self.bytes], np.int32)
        self.rank, self.left, self.right = np.full(n, -1), np.zeros(n, np.int64), np.zeros(n, np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in kind["model"]["merges"]]
        pairs = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int64).reshape(-1, 3)
        self.left[pairs[:, 2]], self.right[pairs[:, 2]] = pairs[:, 0], pairs[:, 1]
        self.rank[pairs[:, 2]] = np.arange(len(pairs))
        key = pairs[:, 0] * n + pairs[:, 1]
        order = np.argsort(key)
        self.pair_key, self.pair_rank = np.append(key[order], np.iinfo(np.int64).max), np.append(order, 0)
        self._build_automaton([k for k in vocab.values() if self.length[k] == 1 or self.rank[k] >= 0])
        for text, k in self.special.items():
            self.bytes[k] = text.encode()

    def _build_automaton(self, tokens: list[int]) -> None:
        """States for all token prefixes; from each, the longest token that its text ends with."""
        children, ends, depth = [{}], [-1], [0]
        for k in tokens:
            state = 0
            for b in self.bytes[k]:
                to = children[state].get(b)
                if to is None:
                    to = children[state][b] = len(children)
                    children.append({})
                    ends.append(-1)
                    depth.append(depth[state] + 1)
                state = to
            ends[state] = k
        n = len(children)
        self.next, self.longest = np.zeros((n, 256), np.int32), np.array(ends, np.int64)
        self.shorter = np.full(len(self.bytes), -1, np.int64)
        fall, depth = np.zeros(n, np.int64), np.array(depth)
        edges = np.array([(s, b, to) for s, c in enumerate(children) for b, to in c.items()], np.int64)
        for level in range(depth.max() + 1):
            own = np.flatnonzero(depth == level)
            if level:
                self.next[own] = self.next[fall[own]]
            states, letters, to = edges[depth[edges[:, 0]] == level].T
            fall[to] = self.next[states, letters]
            self.next[states, letters] = to
            token, below = self.longest[to], self.longest[fall[to]]
            self.shorter[token[token >= 0]] = below[token >= 0]
            self.longest[to] = np.where(token >= 0, token, below)

    def stable(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the bytes of tokens a and b by rank gives back a and b.

        Merges are undone from the last to the first. If the tokens that then
        meet had a merge that ranks before one just undone, it would have been
        made first. Of two equal merges the one further left is made first.
        """
        out, at, limit = np.ones(len(a), bool), np.arange(len(a)), np.full(len(a), np.iinfo(np.int64).max)
        while len(at):
            key = a * len(self.bytes) + b
            found = np.searchsorted(self.pair_key, key)
            broken = (self.pair_key[found] == key) & (self.pair_rank[found] < limit)
            out[at[broken]] = False
            rank_a, rank_b = self.rank[a], self.rank[b]
            go = ~broken & ((rank_a >= 0) | (rank_b >= 0))
            undo_a = rank_a > rank_b
            limit = np.where(undo_a, rank_a, rank_b + 1)[go]
            a, b, at = np.where(undo_a, self.right[a], a)[go], np.where(undo_a, b, self.left[b])[go], at[go]
        return out

    @cached_property
    def _tables(self) -> tuple:
        """The tables for one piece at a time, as lists, and a memory of pairs found stable or not."""
        n = len(self.bytes)
        rank, left, right = self.rank.tolist(), self.left.tolist(), self.right.tolist()
        ranks = dict(zip(self.pair_key[:-1].tolist(), self.pair_rank[:-1].tolist(), strict=True))

        @lru_cache(maxsize=1 << 18)
        def stable(a: int, b: int) -> bool:
            limit = len(ranks)
            while True:
                if ranks.get(a * n + b, limit) < limit:
                    return False
                if rank[a] < 0 and rank[b] < 0:
                    return True
                if rank[a] > rank[b]:
                    limit, a = rank[a], right[a]
                else:
                    limit, b = rank[b] + 1, left[b]

        return (memoryview(self.next).cast("B").cast("i"), self.longest.tolist(), self.shorter.tolist(), self.length.tolist(), stable)

    def _encode_one(self, piece: bytes) -> bytes:
        step, longest, shorter, length, stable = self._tables
        last, state = array("I", bytes(4 * (len(piece) + 1))), 0
        for end, letter in enumerate(piece, 1):
            state = step[state * 256 + letter]
            token = longest[state]
            while (start := end - length[token]) and not stable(last[start], token):
                token = shorter[token]
            last[end] = token
        found, end = array("I"), len(piece)
        while end:
            found.append(last[end])
            end -= length[last[end]]
        return np.array(found[::-1], "<u4").tobytes()

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece as little-endian 32-bit integers."""
        out: list[bytes] = [b""] * len(pieces)
        sizes = np.array([len(p) for p in pieces], np.int64)
        order = np.argsort(-sizes, kind="stable")
        start = 0
        while start < len(order) and sizes[order[start]]:
            width = int(sizes[order[start]])
            rows = order[start: start + max(1, (8 << 20) // width)]
            rows = rows[(sizes[rows] > 0) & (sizes[rows] * 2 >= min(width, 2 * sizes[rows].max()) - 8)]
            own = [pieces[k] for k in rows]
            for k, ids in zip(rows.tolist(), map(self._encode_one, own) if len(own) < TOGETHER else self._encode_rows(own, sizes[rows]),
                              strict=True):
                out[k] = ids
            start += len(rows)
        return out

    def _encode_rows(self, pieces: list[bytes], sizes: np.ndarray) -> Iterator[bytes]:
        width, n = int(sizes[0]), len(pieces)
        data = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(n, width).T.copy()
        last = np.zeros((width + 1, n), np.int64)
        state = np.zeros(n, np.int64)
        live = np.searchsorted(-sizes, -np.arange(1, width + 1), "right")
        for end in range(1, width + 1):
            state = self.next[state[: live[end - 1]], data[end - 1, : live[end - 1]]]
            at, token = np.arange(len(state)), self.longest[state]
            while len(at):
                start = end - self.length[token]
                good = start == 0
                rest = np.flatnonzero(~good)
                good[rest] = self.stable(last[start[rest], at[rest]], token[rest])
                last[end, at[good]] = token[good]
                at, token = at[~good], self.shorter[token[~good]]
        ends, rows, found, order = sizes.copy(), np.arange(n), [], []
        while len(rows):
            token = last[ends[rows], rows]
            found.append(token)
            order.append(rows)
            ends[rows] -= self.length[token]
            rows = rows[ends[rows] > 0]
        back = np.concatenate(order)[::-1]
        by_piece = np.argsort(back, kind="stable")
        ids = np.concatenate(found)[::-1][by_piece].astype("<u4").tobytes()
        stops = 4 * np.cumsum(np.bincount(back, minlength=n))
        start = 0
        for stop in stops.tolist():
            yield ids[start:stop]
            start = stop

    def encode_many(self, texts: list[str]) -> list[bytes]:
        pieces = [_pieces(text) for text in texts]
        distinct = sorted({p for own in pieces for p in own})
        ids = dict(zip(distinct, self.encode_pieces([p.encode() for p in distinct]), strict=True))
        return [ids[own[0]] if len(own) == 1 else b"".join(map(ids.__getitem__, own)) for own in pieces]

    def decode(self, ids: bytes) -> str:
        """Text of the ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.bytes.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")


def _pieces(text: str) -> list[str]:
    """PIECES.findall, without the pattern for plain words and words before a full stop or comma."""
    word = text[1:] if text[0] == " " else text
    if word.isalpha():
        return [text]
    if word[-1:] in (".", ",") and word[:-1].isalpha():
        return [text[:-1], text[-1]]
    return PIECES.findall(text)


@lru_cache(maxsize=1)
def load(path: str) -> tuple[PairEncoding, WordEncoder]:
    model = PairEncoding(path)
    return model, WordEncoder(model.encode_many, model.special)


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode whole texts and decode the ids again.

    docs has doc_id and text; other columns are ignored. tokenizer_file is a
    byte-level pair vocabulary in the tokenizers library's JSON format. Returns
    doc_id, ids (little-endian unsigned 32-bit integers in a binary) and
    decoded, one row for each input row. A null text counts as empty and has
    no ids. Strings of special tokens inside a text become those tokens.
    """
    prepare(docs.sparkSession)
    name = ship_file(docs.sparkSession, tokenizer_file)
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _coded(batches, name, digests=False), "doc_id long, ids binary, decoded string")


def coding_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Digests of what encode_and_decode returns, made where the ids are, so that ids need not leave a worker.

    Returns doc_id, n_tokens, ids_sha256 and decoded_sha256, in lowercase hex.
    """
    prepare(docs.sparkSession)
    name = ship_file(docs.sparkSession, tokenizer_file)
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _coded(batches, name, digests=True),
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _coded(batches: Iterator[pa.RecordBatch], name: str, digests: bool) -> Iterator[pa.RecordBatch]:
    model, words = load(shipped(name))
    for whole in batches:
        for start in range(0, max(len(whole), 1), 500):
            batch = whole.slice(start, 500)
            ids, decoded = [], []
            for coded in words.encode_batch(texts_of(batch.column(1))):
                text = model.decode(coded)
                ids.append((len(coded) // 4, hashlib.sha256(coded).hexdigest()) if digests else coded)
                decoded.append(hashlib.sha256(text.encode()).hexdigest() if digests else text)
            first = ({"n_tokens": pa.array([n for n, _ in ids], pa.int64()), "ids_sha256": pa.array([h for _, h in ids], pa.string())}
                     if digests else {"ids": pa.array(ids, pa.binary())})
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0).cast(pa.int64()), **first,
                                              "decoded_sha256" if digests else "decoded": pa.array(decoded, pa.string())})


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    return coding_digests(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
