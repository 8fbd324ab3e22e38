"""Very long texts. All words, numbers and addresses are made up."""

import os
import random
import re
import time
import weakref

import numpy as np
from tokenizers import Tokenizer

from rankcast.llm import pair_encoding
from rankcast.llm.hashing import SLICE_BYTES, powers, prefix_hashes
from rankcast.llm.personal_data import find_personal_data, mask_personal_data

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_thousands_of_addresses_in_one_text(spark):
    r = random.Random(6)
    address = lambda: ".".join(str(r.randrange(300)) for _ in range(4))
    texts = [" ".join(address() for _ in range(20_000)), " ".join(r.choice([address(), "word", "a@b.example", "+"]) for _ in range(20_000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.base for r in find_personal_data(docs).collect()}
    masked = {r.doc_id: r.text for r in mask_personal_data(docs).collect()}
    for k, text in enumerate(texts):
        want = [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) < 256]
        assert [(s.start, s.end) for s in found[k] if s.kind == 1] == want
        assert masked[k].count("<ip>") == len(want) and masked[k].count("<email>") == text.count("@")


def test_a_word_of_a_million_letters():
    r = random.Random(7)
    model = pair_encoding.PairEncoding(TOKENIZER)
    library = Tokenizer.from_file(TOKENIZER)
    for letters in ("abcdefghijklmnopqrstuvwxyz", "ab", "aäé漢𝒳"):
        word = "".join(r.choices(letters, k=1_000_000 if letters == "ab" else 100_000))
        started = time.perf_counter()
        ids = np.frombuffer(model.encode_many([word])[0], "<u4")
        assert time.perf_counter() - started < 30
        assert ids.tolist() == library.encode(word, add_special_tokens=False).ids


def test_pieces_alone_and_together_have_the_same_ids():
    r = random.Random(8)
    model = pair_encoding.PairEncoding(TOKENIZER)
    pieces = ["".join(r.choices("aeinrst ", k=r.randrange(40, 60))).encode() for _ in range(2 * pair_encoding.TOGETHER)]
    assert model.encode_pieces(pieces) == [model.encode_pieces([piece])[0] for piece in pieces]


def test_tables_for_a_long_text_are_not_kept():
    tables = [weakref.ref(table) for table in powers(4 * SLICE_BYTES)]
    assert [table() for table in tables] == [None, None]


def test_a_string_has_one_hash_in_long_and_short_texts():
    data = np.frombuffer(random.Random(9).randbytes(3 * SLICE_BYTES), np.uint8)
    whole, part = prefix_hashes(data), prefix_hashes(data[SLICE_BYTES:][:100])
    start = np.array([SLICE_BYTES])
    assert (whole[start + 100] - whole[start]) * powers(len(data))[1][start] == part[100]
