"""The prefix trie against a plain dictionary of prefixes. All turns are made up."""

import hashlib
import random

from rankcast.llm.prefix_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def brute_force(turns, ids):
    talks = {c: [] for c in ids}
    for c, turn, role, text, _ in sorted(turns, key=lambda r: (r[0], r[1] is not None, r[1])):
        talks[c].append((role or "", text or ""))
    nodes = {}
    for c, talk in talks.items():
        for d in range(len(talk) + 1):
            nodes.setdefault(tuple(talk[:d]), []).append(c)
    out = {}
    for path, members in nodes.items():
        below = [p for p in nodes if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:-1] == p for q in below)]
        ends = sorted(c for c in members if len(talks[c]) == len(path))
        saved = sum((len(nodes[p]) - 1) * len(p[-1][1]) for p in below if p)
        out[min(members), len(path)] = (
            min(nodes[path[:-1]]) if path else None, len(members), len(children), len(leaves), saved,
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest())
    return out


def test_trie_matches_brute_force(spark):
    r = random.Random(5)
    talks = [[(r.choice("ab"), r.choice(["x", "yy", "é👍", None])) for _ in range(r.randrange(14))] for _ in range(12)]
    turns, ids = [], []
    for c in r.sample(range(-50, 200_000), 90):
        talk = list(r.choice(talks))
        if r.random() < 0.5:
            talk = talk[: r.randrange(len(talk) + 1)] + [("b", r.choice("xyz"))] * r.randrange(3)
        ids.append(c)
        turns += [(c, None if k == 0 else 3 * k, role, text, "own") for k, (role, text) in enumerate(talk)]
    got = conversation_trie(spark.createDataFrame(turns + [(None, 1, "a", "b", "own")], SCHEMA).repartition(3),
                            spark.createDataFrame([(c,) for c in ids], "conv_id long")).collect()
    assert {(n[0], n[1]): tuple(n[2:]) for n in got} == brute_force(turns, ids)
    assert len(got) == len({(n[0], n[1]) for n in got})


def test_trie_without_turns_or_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_trie(none).collect() == []
    silent = conversation_trie(none, spark.createDataFrame([(7,), (12,)], "conv_id long")).collect()
    assert [tuple(n) for n in silent] == [(7, 0, None, 2, 0, 1, 0, hashlib.sha256(b"7,12").hexdigest())]
