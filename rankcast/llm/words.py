"""Encode texts word by word, with a bounded cache of words already encoded.

A byte-level pair encoding never joins bytes across the pieces of its split
pattern, and no piece holds a space anywhere but at its start, save in runs of
white space. So a text's ids are its words' ids one after another, and most
words of a corpus have been met before.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles

#: How a byte-level tokenizer splits a text into pieces.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CACHED_WORDS = 400_000
BATCH_CHARS = 1 << 20
_SPACE = "\t-\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: A space inside a run of white space belongs to the run, not to the next word.
_RUN = re.compile(r"\s (?:\s|\Z)")
_WORDS = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


class WordEncoder:
    """Texts to little-endian 32-bit ids, through an encoder of many short strings at once."""

    def __init__(self, encode_many: Callable[[list[str]], Iterable[bytes]], special: dict[str, int]):
        self.encode_many = encode_many
        self.special = {text: int(k).to_bytes(4, "little") for text, k in special.items()}
        self._split = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.spaced: dict[str, bytes] = {}
        self.plain: dict[str, bytes] = {}

    def encode_batch(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text in turn. Memory follows a few texts, not the batch."""
        waiting, chars = [], 0
        for text in texts:
            waiting.append(text)
            chars += len(text)
            if chars >= BATCH_CHARS:
                yield from self._encode(waiting)
                waiting, chars = [], 0
        yield from self._encode(waiting)

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        parts = [self._parts(text) for text in texts]
        for cache, which, lead in ((self.plain, 0, ""), (self.spaced, 1, " ")):
            new = set()
            for part in parts:
                for words in part[which::2]:
                    new.update(words)
            if len(cache) > CACHED_WORDS:
                cache.clear()
            new = sorted(new.difference(cache))
            cache.update(zip(new, self.encode_many([lead + w for w in new]), strict=True))
        caches = (self.plain.__getitem__, self.spaced.__getitem__)
        for part in parts:
            yield b"".join(b"".join(map(caches[k & 1], words)) for k, words in enumerate(part))

    def _parts(self, text: str) -> list[list[str]]:
        """Words in turn as they stand and without a space that led them: plain, spaced, plain, ..."""
        out: list[list[str]] = []
        for segment in self._split.split(text) if self._split else [text]:
            if segment in self.special:
                self.plain[segment] = self.special[segment]
                out += [[segment], []]
            elif _RUN.search(segment):
                for word in _WORDS.findall(segment):
                    out += [[], [word[1:]]] if word[0] == " " and word.strip() else [[word], []]
            elif segment:
                first, *rest = segment.split(" ")
                out += [[first] if first else [], rest]
        return out


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def library_encoder(path: str, special: bool = True) -> Callable[[Iterable[str]], Iterator[bytes]]:
    """Texts to the ids that the tokenizers library gives for a .json file, sentencepiece for a .model file.

    Special tokens are not added; their strings in a text are handled as the
    library's default is, or as plain text without special. Truncation and padding are off. One encoder serves
    all tasks of a worker.
    """
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: (np.array(model.encode(t), "<u4").tobytes() for t in texts)
    with open(path, encoding="utf-8") as file:
        kind = json.load(file)
    if ranks := _plain_byte_pairs(kind):
        # The same merges in a library that takes a third of the time.
        import tiktoken

        model = tiktoken.Encoding("byte pairs", pat_str=SPLIT, mergeable_ranks=ranks,
                                  special_tokens={t["content"]: t["id"] for t in kind["added_tokens"]})
        return lambda texts: (model.encode_to_numpy(t, allowed_special="all" if special else set(), disallowed_special=())
                              .astype("<u4").tobytes() for t in texts)
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = not special
    return lambda texts: (np.array(tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts)


def _plain_byte_pairs(kind: dict) -> dict[bytes, int] | None:
    """Token bytes with their ids, if these alone settle how texts are encoded."""
    model, split = kind["model"], kind["pre_tokenizer"] or {}
    if (kind["normalizer"] or kind["post_processor"] or split.get("type") != "ByteLevel" or not split["use_regex"]
            or split["add_prefix_space"] or model["type"] != "BPE" or model.get("ignore_merges") or model["dropout"]
            or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in kind["added_tokens"])):
        return None
    made = [model["vocab"]["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["merges"]]
    if made != sorted(made) or len(model["vocab"]) != len(made) + 256:
        return None
    letters = byte_letters()
    return {bytes(map(letters.__getitem__, text)): k for text, k in model["vocab"].items()}


def ship_file(spark, path: str) -> str:
    """Send a tokenizer file to the workers, each of which then has it under this name."""
    spark.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


def shipped(name: str) -> str:
    return SparkFiles.get(name)


def texts_of(column: pa.Array) -> Iterator[str]:
    """The texts of a column one by one; null counts as empty."""
    return (value.as_py() or "" for value in column)
