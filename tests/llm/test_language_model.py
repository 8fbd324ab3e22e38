"""The language model against counts in plain dictionaries. All texts are made up."""

import random
from collections import Counter
from math import log10

import numpy as np
import pytest

from rankcast.llm.elias_fano import EliasFano
from rankcast.llm.language_model import DISCOUNT, score_texts, train_language_model

SCHEMA = "doc_id long, text string, score string"


def brute_force(train, texts):
    def tokens(text):
        return [*(text or "").encode().lower().split(), "end"]

    single, pairs, first = Counter(), Counter(), Counter()
    for text in train:
        own = tokens(text)
        single.update(own)
        pairs.update(zip(["begin", *own], own))
        first.update(["begin", *own[:-1]])
    follow = Counter(a for a, _ in pairs)
    total = sum(single.values())
    for text in texts:
        own = tokens(text)
        alone = [(single[w] + 0.1) / (total + 0.1 * (len(single) + 1)) for w in own]
        joint = [(max(pairs[a, b] - DISCOUNT, 0) + DISCOUNT * follow[a] * p) / first[a] if first[a] else p
                 for a, b, p in zip(["begin", *own], own, alone)]
        yield len(own), sum(single[w] > 0 for w in own), sum(map(log10, alone)), sum(map(log10, joint))


def test_scores_match_plain_counts(spark):
    r = random.Random(4)
    words = [f"w{int(r.expovariate(0.1))}" for _ in range(400)] + ["Ünder", "THE", "the\xa0x"]
    train = [None, "", " \n", "the the the", "word " * 3000] + [" ".join(r.choice(words) for _ in range(r.randrange(40))) for _ in range(300)]
    texts = train[:40] + ["new words only", "the new", "w1\tw2\x0bw3"]
    frame = lambda rows: spark.createDataFrame([(k, t, "own") for k, t in enumerate(rows)], SCHEMA).repartition(3)
    model = train_language_model(frame(train))
    got = {row[0]: tuple(row[1:]) for row in score_texts(frame(texts), model).collect()}
    assert len(got) == len(texts) and model.common
    for k, (n, known, base, score) in enumerate(brute_force(train, texts)):
        assert got[k][:2] == (n, known)
        assert got[k][2] == pytest.approx(base)
        assert got[k][3] == pytest.approx(score, abs=0.02 * n)


def test_nothing_to_learn_or_score(spark):
    none = spark.createDataFrame([], SCHEMA)
    model = train_language_model(none)
    assert score_texts(none, model).collect() == []
    row = score_texts(spark.createDataFrame([(1, "a b", "")], SCHEMA), model).first()
    assert (row.n_tokens, row.n_known) == (3, 0) and row.score == pytest.approx(row.base_score)


def test_packed_sequences_find_successors():
    r = np.random.default_rng(1)
    for size, top in ((0, 1), (1, 2**62), (5, 3), (1000, 2**56), (20_000, 2**40), (3000, 100)):
        values = np.sort(r.integers(0, top, size)).astype(np.uint64)
        packed = EliasFano(np.frombuffer(EliasFano.pack(values), np.uint8))
        asked = np.concatenate([values, values + np.uint64(1), r.integers(0, top + 5, 500).astype(np.uint64)])
        assert (packed[np.arange(size)] == values).all()
        assert (packed.successor(asked) == np.searchsorted(values, asked)).all()
        assert ((packed.find(asked) >= 0) == np.isin(asked, values)).all()
