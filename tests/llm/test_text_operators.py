"""Corpus operators against brute force, library results and exact round trips.

All texts, numbers and addresses are made up for these tests.
"""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from rankcast.llm import (embedding_join, fingerprints, jaccard_join, language_id, packing, pair_encoding,
                          personal_data, quality, suffix_dedup, token_cache)
from rankcast.llm.components import connected_components

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [None, "", " \n", "a", "a  b   c", "don't\n \nstop <|endoftext|> 12 é👍🏽 ", "x" * 3000, "ab " * 900, "A b c d e", "A b c d e"]


def table(spark, texts, ids=None):
    """Texts with columns whose names clash with those that operators add."""
    rows = [(k if ids is None else ids[k], t, "own", -1.0) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, score double").repartition(3)


def smallest_reachable(ids, links):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if (label[a], label[b]) != (low, low):
                label[a] = label[b] = low
                changed = True
    return label


def test_components(spark):
    r = random.Random(1)
    links = [(r.randrange(300), r.randrange(300)) for _ in range(200)] + [(k, k + 1) for k in range(400, 430)]
    want = smallest_reachable({x for link in links for x in link}, links)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: v for k, v in want.items() if k in got}
    assert {a for a, b in links if a != b} <= set(got)


def test_near_copies_match_brute_force(spark):
    r = random.Random(2)
    words = [f"w{k}" for k in range(50)]
    texts = list(ODD)
    for _ in range(40):
        base = [r.choice(words) for _ in range(r.choice([1, 3, 5, 20, 60, 150]))]
        for _ in range(r.choice([1, 2, 5])):
            copy = list(base)
            for _ in range(r.choice([0, 1, 2])):
                copy[r.randrange(len(copy))] = r.choice(words)
            texts.append(" ".join(copy))

    def shingles(text):
        own = (text or "").encode().lower().split()
        return {tuple(own[k: k + 4]) for k in range(max(len(own) - 3, 1))} if own else set()

    sets = list(map(shingles, texts))
    links = [(a, b) for b in range(len(sets)) for a in range(b) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    label = smallest_reachable(range(len(sets)), links)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.jaccard_components(table(spark, texts), 4, 85).collect()}
    assert got == {k: (len(s), label[k]) for k, s in enumerate(sets)}


def test_a_few_common_shingles_do_not_join_blocks(spark):
    # Each set shares a tenth of its tokens with the next one, far too little for a link.
    chain = [(k, list(range(90 * k, 90 * k + 100))) for k in range(200)]
    copies = [(1000 + k, [*tokens[4:], -k - 1]) for k, tokens in chain[:20]]
    edges = jaccard_join._shared_parts(spark.createDataFrame(chain + copies, "doc_id long, tokens array<long>"), 85)
    found, linked = {(r.a, r.b) for r in edges.collect()}, {(1000 + k, k) for k in range(20)}
    # A part of one or two tokens may be equal by chance, which costs a comparison and no more.
    assert linked <= found and len(found - linked) < 10


def test_a_passage_that_many_quote_does_not_join_blocks(spark):
    # A third of each set's tokens is the same passage; only the copies are near enough to link.
    quoting = [(k, [*range(60), *range(1000 * k + 1000, 1000 * k + 1120)]) for k in range(300)]
    copies = [(1000 + k, [*tokens[:-6], -k - 1]) for k, tokens in quoting[:20]]
    edges = jaccard_join._shared_parts(spark.createDataFrame(quoting + copies, "doc_id long, tokens array<long>"), 80)
    found, linked = {(r.a, r.b) for r in edges.collect()}, {(1000 + k, k) for k in range(20)}
    assert linked <= found and len(found - linked) < 10


def test_linked_sets_have_an_equal_part():
    r = np.random.default_rng(5)
    for size in (1, 2, 6, 7, 12, 13, 20, 41, 100, 700):
        for percent in (50, 85, 100):
            for cut in range(0, size // 2 + 1, max(size // 20, 1)):
                own = r.integers(0, 2**63, size + cut // 2 + 1).astype(np.uint64)
                a, b = own[:size], own[cut: size + int(r.integers(0, cut // 2 + 1))]
                if len(b) and (100 + percent) * (size - cut) >= percent * (len(a) + len(b)):
                    held = [set(), set()]
                    for later in (0, 1):
                        owner, part, spare = jaccard_join.part_hashes(np.array([len(a), len(b)]), np.concatenate([a, b]), percent, later)
                        # Each set gives up the last parts that it can spare, here in order of their hashes.
                        held = [held[k] | set(np.sort(part[owner == k])[: max((owner == k).sum() - spare[k], 0)].tolist()) for k in (0, 1)]
                    assert held[0] & held[1], (size, percent, cut)


def test_encoding_matches_the_library_and_decodes(spark):
    tokenizers = pytest.importorskip("tokenizers")
    r = random.Random(3)
    texts = ODD + ["".join(r.choice("ab  \n\t'sé1.\x1c") for _ in range(r.randrange(40))) for _ in range(400)]
    library = tokenizers.Tokenizer.from_file(TOKENIZER)
    want = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    for row in pair_encoding.encode_and_decode(table(spark, texts), TOKENIZER).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == want[row.doc_id]
        assert row.decoded == library.decode(want[row.doc_id], skip_special_tokens=False)


def test_counts_come_from_the_cache_on_a_second_run(spark, tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(TOKENIZER)
    want = {k: len(library.encode(t or "", add_special_tokens=False).ids) for k, t in enumerate(ODD)}
    for _ in range(2):
        counts = token_cache.count_tokens(table(spark, ODD), TOKENIZER, f"{tmp_path}/cache")
        assert {r.doc_id: r.n_tokens for r in counts.collect()} == want
        assert spark.read.parquet(f"{tmp_path}/cache").count() == len({t or "" for t in ODD})


def test_packing_is_gapless_and_tight(spark):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(TOKENIZER)
    r = random.Random(4)
    texts = ODD + [" ".join(r.choice("abcdefgh") for _ in range(r.randrange(2500))) for _ in range(60)]
    rows = packing.pack_documents(table(spark, texts), TOKENIZER).collect()
    held, ids = {}, {k: [*library.encode(t or "", add_special_tokens=False).ids, 2] for k, t in enumerate(texts)}
    for row in sorted(rows, key=lambda row: (row.doc_id, row.piece)):
        own = ids[row.doc_id][row.start: row.start + row.length]
        assert len(own) == row.length and zlib.crc32(np.array(own, "<u4").tobytes()) == row.ids_crc32
        assert row.length == 1024 or row.piece == 0
        held.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert sum(row.length for row in rows) == sum(map(len, ids.values()))
    for places in held.values():
        places.sort()
        assert [a for a, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 1024
    short = np.array([row.length for row in rows if row.length < 1024])
    assert len(held) - sum(row.length == 1024 for row in rows) <= packing.bin_lower_bound(short, 1024) + 1


def repeats(texts, size):
    seen, out = set(), {}
    for k, text in enumerate((t or "").encode() for t in texts):
        gone = bytearray(len(text))
        for a in range(len(text) - size + 1):
            if text[a: a + size] in seen:
                gone[a: a + size] = b"\1" * size
            seen.add(text[a: a + size])
        runs = sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))
        out[k] = (bytes(x for x, g in zip(text, gone) if not g), sum(gone), runs)
    return out


def test_repeated_passages_match_brute_force(spark):
    r = random.Random(5)
    passages = ["".join(r.choice("abcdé ") for _ in range(r.choice([60, 110, 300]))) for _ in range(9)]
    texts = ODD + ["".join(r.choice(passages) if r.random() < 0.5 else "".join(r.choice("abcdefgh ") for _ in range(r.randrange(150)))
                           for _ in range(r.randrange(6))) for _ in range(80)]
    got = suffix_dedup.remove_repeats(table(spark, texts)).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in got} == repeats(texts, 100)


def test_repeated_rows_do_not_remove_each_other(spark):
    r = random.Random(8)
    passage, *rest = ("".join(r.choice("abcdefgh ") for _ in range(300)) for _ in range(5))
    texts = [rest[0] + passage, passage + rest[1], rest[2], rest[3] + passage[:150]]
    docs = table(spark, texts)
    got = suffix_dedup.remove_repeats(docs.union(docs).union(docs)).collect()
    assert len(got) == 12
    assert {(r.doc_id, bytes(r.kept), r.n_removed, r.n_spans) for r in got} == {(k, *v) for k, v in repeats(texts, 100).items()}


def around_one_passage():
    r = random.Random(13)
    passage, *rest = ("".join(r.choice("abcdefgh ") for _ in range(n)) for n in (250, *[150] * 600))
    return [a + passage + b for a, b in zip(rest[::2], rest[1::2])] + [rest[0] + "x", "y" + passage[20:140], passage * 2]


def test_common_passages_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "COMMON", 100)
    monkeypatch.setattr(suffix_dedup, "SAMPLED", 2)
    texts = around_one_passage()
    got = suffix_dedup.remove_repeats(table(spark, texts)).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in got} == repeats(texts, 100)


def test_text_around_a_common_passage_is_not_sorted_in_one_piece(monkeypatch):
    texts, sort, sorted_bytes = around_one_passage(), suffix_dedup._later_windows, []
    monkeypatch.setattr(suffix_dedup, "_later_windows", lambda *args: sorted_bytes.append(len(args[3])) or sort(*args))
    anchors = [suffix_dedup.anchored_windows(np.frombuffer(t.encode(), np.uint8), np.array([0, len(t)]), 100)[2] for t in texts]
    names, times = np.unique(np.concatenate(anchors), return_counts=True)
    batch = pa.RecordBatch.from_pydict({"doc": range(len(texts)), "text": texts, "repeated": [names[times > 1].tobytes()] * len(texts)})
    longest = []
    for common in (names[:0], names[times > 100]):
        sorted_bytes.clear()
        suffix_dedup._sort_shard(pa.Table.from_batches(suffix_dedup._deal(iter([batch]), 100, 1, common)), 100)
        longest.append(max(sorted_bytes, default=0))
    assert longest[0] > 30_000 and longest[1] < 5000


def test_suffix_order_with_queues_on_disk(monkeypatch):
    monkeypatch.setattr(suffix_dedup, "QUEUE_BYTES", 64)
    r = random.Random(6)
    for _ in range(100):
        codes = np.array([r.choice([1, 2, 3, 3]) for _ in range(r.randrange(1, 150))] + [0], np.uint16)
        assert suffix_dedup.sort_suffixes(codes, 1000).tolist() == sorted(range(len(codes)), key=lambda k: codes[k:].tolist())


def test_personal_data_matches_plain_patterns(spark):
    forms = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")
    r = random.Random(7)
    parts = ["a@b.c", "x.y@z", "@", ".", "1", "333", "4111111111111111", "4111 1111-1111 1111", "+1 (234) 555-1234", " ", "-", "é", "👍", "_", "1.2.3.4", "300.1.1.1"]
    texts = ODD + ["".join(r.choice(parts) for _ in range(r.randrange(12))) for _ in range(500)]

    def spans(text):
        for kind, form in enumerate(forms):
            for m in re.finditer(form, text or ""):
                digits = re.sub("[^0-9]", "", m[0])
                total = sum(int(d) * 2 - 9 * (d > "4") if k % 2 else int(d) for k, d in enumerate(reversed(digits)))
                if (kind == 0 or kind == 1 and max(map(int, m[0].split("."))) < 256
                        or kind == 2 and 12 <= len(digits) <= 19 and total % 10 == 0 or kind == 3 and 9 <= len(digits) <= 15):
                    yield m.start(), kind, m.end()

    for row in personal_data.find_personal_data(table(spark, texts)).collect():
        assert [tuple(s) for s in row.base] == sorted(spans(texts[row.doc_id]))


def test_patterns_find_identifiers_without_a_fixed_form(spark):
    texts = [f"please write to member {name}{k}@mail.example.com today" for k, name in enumerate(["ann", "bob", "cleo", "dora", "emil", "finn"])]
    texts += ["please write to member gus77@localhost today", "a release version 12.345678 came out", None]
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(table(spark, texts)).collect()}
    assert masked[0] == "please write to member <email> today"
    assert masked[6] == "please write to member <context> today"
    assert masked[7] == texts[7] and masked[8] is None


def test_every_kind_of_seed_and_found_values_teach_their_context(spark):
    # All numbers and addresses are made up.
    texts = ["call 555-123-4567 now"] + [f"call +1555123456{k} now" for k in range(5)]
    texts += ["mail joe7@localhost now"] + [f"mail {name}.doe@example.com now" for name in ["ann", "bob", "cleo", "dora", "emil"]]
    texts += [f"call 555-200-300{k} or dial 555-200-300{k} now" for k in range(8)] + ["dial 555-999-8888 now", "built 555-999-7777 now"]
    texts += [f"call +16661234{k} now" for k in range(100, 120)]
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(table(spark, texts)).collect()}
    assert masked[0] == "call <context> now" and masked[6] == "mail <context> now"
    assert masked[12] == "call <context> or dial <context> now"
    assert masked[20] == "dial <context> now" and masked[21] == texts[21]


def test_overlapping_personal_data_is_masked_to_its_end(spark):
    # The number and addresses are made up.
    texts = ["call +15551234567 42bob@example.com now", "x@example.com, +15551234567 4.3.2.1 and 5.6.7.8"]
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(table(spark, texts)).collect()}
    assert masked == {0: "call <phone> now", 1: "<email>, <phone> and <ip>"}


def test_language_and_quality_on_held_out_texts(spark):
    r = random.Random(8)
    words = {"xx": ["tok", "kat", "tak", "kot"], "yy": ["lulea", "mola", "alum", "emol"]}
    texts = [(lang, " ".join(r.choice(words[lang]) for _ in range(30))) for lang in words for _ in range(40)]
    labelled = spark.createDataFrame(texts, "lang string, text string")
    found = language_id.identify_language(table(spark, ["kat kot tak", "mola alum lulea", "123", None]), *language_id.train_prototypes(labelled))
    assert {r.doc_id: r.lang_pred for r in found.collect()} == {0: "xx", 1: "yy", 2: "und", 3: "und"}
    weights, bias = quality.train_quality(labelled.selectExpr("text", "int(lang = 'xx') label"))
    scores = {r.doc_id: r.score for r in quality.score_quality(table(spark, ["kat kot tak", "mola alum lulea", None, ""]), weights, bias).collect()}
    assert scores[0] > 0.8 > 0.2 > scores[1] and scores[2] == scores[3]


def test_languages_of_one_script_differ_by_their_letters(spark):
    r = random.Random(13)
    words = {"xx": ["кит", "ток", "рак"], "yy": ["дуб", "нос", "час"], "zz": ["𐐨𐐩𐐪", "𐐫𐐬"]}
    texts = [(lang, " ".join(r.choices(own, k=20))) for lang, own in words.items() for _ in range(20)]
    learned = language_id.train_prototypes(spark.createDataFrame(texts, "lang string, text string"))
    found = language_id.identify_language(table(spark, ["Рак кит", "нос, дуб!", "𐐫𐐬 𐐨𐐩𐐪", "12 👍"]), *learned)
    assert {r.doc_id: r.lang_pred for r in found.collect()} == {0: "xx", 1: "yy", 2: "zz", 3: "und"}


def test_fingerprints_estimate_and_merge(spark):
    r = random.Random(9)
    words = [str(r.random()) for _ in range(3000)]
    texts = [" ".join(words[:2000]), " ".join(words[1000:]), " ".join(words[:2000]), None]
    rows = {row.doc_id: row.fingerprint for row in fingerprints.add_fingerprints(table(spark, texts), {"text": "fingerprint"}).collect()}
    a, b = map(fingerprints.decode, (rows[0], rows[1]))
    assert rows[0] == rows[2] and rows[3] == ""
    assert abs(fingerprints.resemblance(a, b) - 1 / 3) < 0.15 and abs(fingerprints.containment(a, b) - 0.5) < 0.2
    assert abs(fingerprints.distinct_shingles(a) / 1996 - 1) < 0.3
    parts = spark.createDataFrame([("k", f) for f in rows.values()], "key string, fingerprint string")
    assert fingerprints.merge_fingerprints(parts, "key").first().fingerprint == fingerprints.encode(fingerprints.merge(a, b))


def test_embedding_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_join, "CELL_VECTORS", 20)
    rng = np.random.default_rng(10)
    centres = rng.normal(size=(30, 8))
    vectors = (centres[rng.integers(0, 30, 150)] + rng.normal(size=(150, 8)) * 0.25).tolist()
    vectors += [vectors[0], vectors[0], None, [0.0] * 8, [float("nan")] * 8, [], [None] * 8]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    unit = np.array([v / np.linalg.norm(v) for v in vectors[:152]])
    near = unit @ unit.T >= 0.9
    label = smallest_reachable(range(len(vectors)), [(int(a), int(b)) for a, b in zip(*np.nonzero(near))])
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_join.near_vectors(rows).collect()}
    assert got == {k: (int(near[k].sum()) - 1 if k < 152 else 0, label[k]) for k in range(len(vectors))}


def test_no_task_holds_a_whole_cell_of_embeddings(spark, monkeypatch):
    monkeypatch.setattr(embedding_join, "CELL_VECTORS", 300)
    monkeypatch.setattr(embedding_join, "PART_NUMBERS", 8 * 50)
    rng = np.random.default_rng(11)
    vectors = np.concatenate([rng.normal(size=8) + rng.normal(size=(200, 8)) * 0.1, rng.normal(size=(400, 8))])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    label = smallest_reachable(range(600), [(int(a), int(b)) for a, b in zip(*np.nonzero(near))])
    rows = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_join.near_vectors(rows).collect()}
    assert got == {k: (int(near[k].sum()) - 1, label[k]) for k in range(600)}
    dealt = embedding_join.deal_cells(rows.selectExpr("vec_id a", "1L copies", "embedding v", "string(vec_id) key"), 0.9)
    assert max(r["count"] for r in dealt.groupBy("task", "own").count().collect()) < 100


def test_texts_stay_when_no_language_is_known(spark):
    docs = table(spark, ["kat kot", "12 !", None, "", "é"]).selectExpr("doc_id", "text", "string(null) lang")
    assert {(r.doc_id, r.lang) for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {(0, None), (4, None)}


def test_near_copies_go_whatever_their_ids(spark):
    r = random.Random(12)
    a, b, c, d = (" ".join(str(r.random()) for _ in range(60)) for _ in range(4))
    texts = [(3, a), (3, a), (7, a + " more"), (7, b), (None, b + " more"), (None, c), (None, c), (9, d), (2, d + " more")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    got = sorted(map(tuple, corpus_pipeline.drop_near_copies(spark, docs, "").collect()), key=str)
    assert got == sorted([(3, a), (7, b), (None, c), (2, d + " more")], key=str)


def test_rare_languages_are_learned_from_large_tables(spark):
    common = spark.range(60_000).selectExpr("concat('tok kat ', id) text", "'xx' lang")
    rare = spark.range(12).selectExpr("concat('lulea mola ', id) text", "concat('y', id) lang")
    assert language_id.train_prototypes(common.union(rare))[0] == sorted(["xx", *(f"y{k}" for k in range(12))])


def test_copies_and_null_texts_do_not_crowd_the_training_rows(spark):
    rows = spark.range(30_000).selectExpr("id doc_id", "case id % 3 when 0 then null when 1 then 'same' else string(id) end text", "1 label")
    picked = [r.text for r in quality.training_rows(rows, 3000).collect()]
    assert all(800 < n < 1200 for n in (picked.count(None), picked.count("same"), len(set(picked)) - 2))


def test_empty_tables(spark):
    docs = table(spark, ["x"]).where("doc_id < 0")
    assert jaccard_join.jaccard_components(docs).count() == 0
    assert suffix_dedup.remove_repeats(docs).count() == 0
    assert packing.pack_documents(docs, TOKENIZER).count() == 0
    assert personal_data.mask_personal_data(docs).count() == 0
    languages, prototypes = language_id.train_prototypes(docs.selectExpr("text", "text lang"))
    assert language_id.identify_language(docs, languages, prototypes).count() == 0
    assert quality.score_quality(docs, *quality.train_quality(docs.selectExpr("text", "1 label"))).count() == 0
    assert embedding_join.near_vectors(docs.selectExpr("doc_id vec_id", "array(1.0) embedding")).count() == 0
