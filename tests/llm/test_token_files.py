import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from larkspur.llm import token_files as tf

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made up for the test: control strings, odd white space, combining marks, symbols, empty texts.
TEXTS = ["", None, "Hello, world. it's IT'S don't,", "a.b,c.. x., y", "<|endoftext|> <|ENDOFTEXT|>, <|startoftext|>a",
         "nbsp here and\x1cthere\x85x", "é ́x ÉTÉ, İstanbul. ΣΣ.", "12345, 3.14 \U0001f600.,",
         "tab\tline\nfeed\x0b\x0c\r ", "x" * 3000 + ".", "“quote”. 'tis 's. ''s,"]


@pytest.mark.parametrize("name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_words_encode_like_whole_texts(monkeypatch, name, by_word):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    rng = random.Random(1)
    pieces = [*"aZé.,'’<|> \n7_-", "'s", "'re", "<|endoftext|>", "the ", "́", " "]
    texts = [(t or "").encode() for t in TEXTS] + ["".join(rng.choices(pieces, k=30)).encode() for _ in range(3000)]
    monkeypatch.setattr(tf, "CACHED_WORDS", 5000)  # the memory is cleared on the way
    encoder = tf.WordEncoder(tokenizer.to_str())
    assert encoder.by_word == by_word
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text.decode(), add_special_tokens=False).ids, text


@pytest.mark.parametrize("most", [200, 60_000, 2**32])
def test_any_range_of_a_file(most):
    rng = np.random.default_rng(most)
    ids = rng.integers(0, most, 5000).astype(np.uint32)
    data = tf.TokenFile(tf.encode_file([7, None, -3], np.array([0, 4000, 5000]), ids))
    assert data.size == 5000
    assert [(d, i.tolist()) for d, i in data.documents()] == [(7, []), (None, ids[:4000].tolist()), (-3, ids[4000:].tolist())]
    for start, end in [*rng.integers(0, 5001, (300, 2)), (511, 513), (4999, 5000), (5000, 5000)]:
        assert data.tokens(start, end).tolist() == ids[start:end].tolist()


def test_documents_come_back_in_order(spark, tmp_path, monkeypatch):
    rows = [(i * 7 % 11 if i else None, t, "x") for i, t in enumerate(TEXTS)] + [(3, "again", "y")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    files = tf.write_token_files(docs, TOKENIZER, str(tmp_path / "out"))
    got = [tuple(r) for r in tf.read_token_files(files).orderBy("start").collect()]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    ids = [(d, np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], "<u4")) for d, t, _ in rows]
    assert sorted(map(str, ((d, len(i), zlib.crc32(i.tobytes())) for d, i in ids))) == sorted(str((d, n, c)) for d, _, n, c in got)
    assert [d for d, *_ in got] == sorted((d for d, *_ in rows), key=lambda d: (d is not None, d))
    assert [s for _, s, _, _ in got] == [sum(n for _, _, n, _ in got[:i]) for i in range(len(got))]


def test_empty_table(spark, tmp_path):
    files = tf.write_token_files(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER, str(tmp_path / "out"))
    assert tf.read_token_files(files).count() == 0
