"""Token groups against both libraries run on whole texts. All texts are made up."""

import json
import os
import random
from bisect import bisect_left
from collections import Counter, defaultdict

import pytest

from rankcast.llm.token_alignment import RANGE_BYTES, align_tokenizers, join_fragments
from rankcast.llm.words import byte_letters

FOLDER = os.environ["TOKENIZER_DIR"]
A, B = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
ODD = [None, "", " ", "a", "a  b ", "\n a\t b\n\n", "é👍🏽 ﬁ\x00 <s> <|endoftext|> </s>", "with▁mark", "x y " * 3, "日本語、テキスト。", "\xa0x y　z"]


def whole_texts(texts):
    """Each text's tokens of both libraries with the bytes they stand for."""
    tokenizers, sentencepiece = pytest.importorskip("tokenizers"), pytest.importorskip("sentencepiece")
    a, b, letters = tokenizers.Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B), byte_letters()
    a.encode_special_tokens = True
    with open(A, encoding="utf-8") as file:
        entries = {k: bytes(map(letters.get, t)) for t, k in json.load(file)["model"]["vocab"].items() if t != "<|endoftext|>"}

    def piece(k):
        return bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode()

    for text in texts:
        left = [(k, entries[k]) for k in a.encode(" " + (text or ""), add_special_tokens=False).ids]
        right = [(k, piece(k)) for k in b.encode(text or "")]
        same = text and b"".join(x for _, x in left) == b"".join(x for _, x in right) == (" " + text).encode()
        yield (left, right) if same else ([], [])


def brute_force(texts):
    rows, links = [], []
    for sides in whole_texts(texts):
        groups, ends = [defaultdict(list), defaultdict(list)], []
        for side in sides:
            at, own = 0, {}
            for k, data in side:
                at += len(data)
                own[at] = k
            ends.append(own)
        common = sorted(ends[0].keys() & ends[1].keys())
        for own, held in zip(ends, groups, strict=True):
            for end, k in own.items():
                held[common[bisect_left(common, end)]].append(k)
        rows.append((len(sides[0]), len(sides[1]), ";".join("|".join(",".join(map(str, g[c])) for g in groups) for c in common)))
        links.append([(ends[0][c], ends[1][c]) for c in common])
    count = Counter(pair for own in links for pair in own)
    most = Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    return [(n_a, n_b, len(own), len(own), sum(count[p] == most[p[1]] for p in own), sum(count[p] for p in own), groups)
            for (n_a, n_b, groups), own in zip(rows, links, strict=True)]


def test_alignment_matches_both_libraries(spark):
    r = random.Random(8)
    letters = ["a", "b", "th", "é", " ", "  ", "\n", "1", ".", "’", "ing", "日"]
    texts = ODD + ["".join(r.choice(letters) for _ in range(r.randrange(60))) for _ in range(200)]
    texts += [" ".join("".join(r.choice(letters[:4] + letters[7:]) for _ in range(r.randrange(1, 12))) for _ in range(3 * RANGE_BYTES // 7)),
              "q" * (RANGE_BYTES + 9) + " ab" * RANGE_BYTES, "▁" + "ab " * RANGE_BYTES]
    want = brute_force(texts)
    docs = spark.createDataFrame([(k, t, -1.0) for k, t in enumerate(texts)], "doc_id long, text string, n_a double").repartition(3)
    got = {row[0]: tuple(row[1:]) for row in align_tokenizers(docs, A, B).collect()}
    assert len(got) == len(texts)
    for k, row in enumerate(want):
        assert got[k] == row, (k, (texts[k] or "")[:60])


def test_fragments_join_in_any_order():
    r = random.Random(9)
    for _ in range(200):
        parts = [(False, r.choice(["", "1", "1,2"]), r.choice(["", "7"]), "", "", "") if r.random() < 0.5 else
                 (True, "1", r.choice(["8", "8,9"]), r.choice(["", "4|5"]), r.choice(["", "3"]), r.choice(["", "6"])) for _ in range(3)]
        left = join_fragments(join_fragments(*parts[:2]), parts[2])
        assert left == join_fragments(parts[0], join_fragments(*parts[1:]))


def test_no_texts(spark):
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), A, B).collect() == []
