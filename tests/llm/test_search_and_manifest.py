"""Ranked search, byte-level tokens and dataset manifests against plain Python versions."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import pytest
import tiktoken

from larkspur.llm import byte_tokens, manifest, ranked_search
from larkspur.sources.tables import read_table

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def ranked_in_python(docs, items, k):
    counts = [(doc_id, Counter(TERM.findall((text or "").translate(UPPER)))) for doc_id, text in docs]
    counts = [(doc_id, c) for doc_id, c in counts if c]
    total, holding = sum(c.total() for _, c in counts), Counter(t for _, c in counts for t in c)
    found = []
    for item_id, text in items:
        query = set(TERM.findall((text or "").translate(UPPER)))
        scores = []
        for doc_id, c in counts:
            m = 10 + 90 * c.total() * len(counts) // total
            score = sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in query & set(c))
            if score > 0:
                scores.append((-score, doc_id is not None, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize("queries", [500, 7])
def test_search_equals_scoring_everything(spark, mid_dir, monkeypatch, queries):
    monkeypatch.setattr(ranked_search, "QUERIES", queries)
    monkeypatch.setattr(ranked_search, "CELLS", 100_000)
    docs, items = (read_table(spark, mid_dir, name) for name in ("documents", "benchmark"))
    got = sorted(map(tuple, ranked_search.ranked_documents(docs, items).collect()), key=str)
    assert got == ranked_in_python(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect(), 10)


def test_search_of_odd_rows(spark):
    docs = [(3, "Heron lake"), (1, "heron LAKE"), (None, "heron, lake!"), (2, None), (4, ""), (5, "..."), (6, "heron " * 5000), (7, "É é"), (1, "heron lake")]
    items = [(1, "the heron?"), (1, "the heron?"), (2, None), (3, "!"), (4, "é"), (None, "lake"), (5, "unknown")]
    frame = spark.createDataFrame([(d, t, "x", 1) for d, t in docs], "doc_id long, text string, item_id string, score int")
    queries = spark.createDataFrame([(t, i, 0) for i, t in items], "text string, item_id long, doc_id int")
    got = sorted(map(tuple, ranked_search.ranked_documents(frame, queries, 3).collect()), key=str)
    assert got == ranked_in_python(docs, dict.fromkeys(items), 3)
    assert [row[2] for row in got if row[0] is None] == [None, 1, 1]
    assert ranked_search.ranked_documents(frame.limit(0), queries).count() == 0
    assert ranked_search.ranked_documents(frame, queries.limit(0)).count() == 0


def test_shared_sets_add_up_to_the_queries():
    rng = random.Random(4)
    templates = [rng.sample(range(200), 30) for _ in range(5)]
    queries = [set(rng.sample(rng.choice(templates), 20)) | set(rng.sample(range(200), 6)) for _ in range(60)] + [set(), {3}]
    nodes, sums = ranked_search.sharing_graph(queries, 200)
    value = [1 << i for i in range(200)]
    for parts in nodes:
        value.append(sum(value[i] for i in parts))
    assert [sum(value[i] for i in parts) for parts in sums] == [sum(1 << t for t in query) for query in queries]
    assert sum(map(len, nodes + sums)) < 0.8 * sum(map(len, queries))
    assert ranked_search.sharing_graph([{0}], 1) == ([], [[0]])


@pytest.fixture(scope="module")
def ranks_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_ids_equal_those_of_whole_texts(spark, mid_dir, ranks_file, monkeypatch):
    encoder = byte_tokens.ByteEncoder(open(ranks_file, "rb").read(), byte_tokens.SPLIT_PATTERN)
    monkeypatch.setattr(byte_tokens, "PART", 40)
    monkeypatch.setattr(byte_tokens, "_LONG_SPACE", re.compile(byte_tokens._LONG_SPACE.pattern.replace("100000", "40")))
    rng = random.Random(1)
    texts = [r.text for r in read_table(spark, mid_dir, "documents").select("text").limit(200).collect()]
    pieces = [" ", "  ", "\n", "\t", "　", "\x1c", "a", "don't", "'s", "é", "漢字", "12", "!?", "😀", " " * 45, "\n" * 50 + " ", "x" * 60]
    texts += ["".join(rng.choices(pieces, k=rng.randrange(60))) for _ in range(400)]
    for text in texts:
        ids = encoder.encode((text or "").encode())
        assert ids.tolist() == encoder.split.encode_ordinary(text or "")
        assert encoder.decode(ids).decode() == (text or "")


def test_encoded_tables_decode_to_their_texts(spark, ranks_file):
    texts = [None, "", " " * 1_200_000 + "end", "<|endoftext|> is text", "a" * 300_000, "word " * 60_000, "naïve\x00 漢字 😀\n", "tail  "]
    docs = spark.createDataFrame([(t, i, 7) for i, t in enumerate([*texts, "tail  "])], "text string, doc_id long, ids int")
    rows = byte_tokens.decoded(byte_tokens.encoded(docs, ranks_file), ranks_file).collect()
    assert [bytes(r.data).decode() for r in sorted(rows, key=lambda r: r.doc_id)] == [t or "" for t in [*texts, "tail  "]]
    broken = spark.sql("select 1L as doc_id, cast(x'61ff62' as string) as text")  # not valid UTF-8
    assert bytes(byte_tokens.decoded(byte_tokens.encoded(broken, ranks_file), ranks_file).first().data).decode() == "a�b"
    assert byte_tokens.encoded(docs.limit(0), ranks_file).count() == 0


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes):
    """All levels of a tree over ``nodes``."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i:i + 8])) for i in range(0, len(levels[-1]), 8)])
    return levels


def siblings(levels, i):
    """What stands before and after the node's place on each level."""
    for level in levels[:-1]:
        run = i // 8 * 8
        yield "".join(level[run:i]), "".join(level[i + 1:run + 8])
        i //= 8


def audited_in_python(rows):
    def leaf(row, text):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)))

    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append((row[0] is not None, row[0], leaf(row, row[4]), leaf(row, row[5])))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {name: climb([r[2] for r in sorted(groups[name])]) for name in names}
    top = climb([trees[name][-1][0] for name in names])
    found = []
    for place, name in enumerate(names):
        for i, (_, doc_id, original, received) in enumerate(sorted(groups[name])):
            steps = [*siblings(trees[name], i), *siblings(top, place)]
            folded = received
            for left, right in steps:
                folded = sha(left + folded + right)
            found.append((doc_id, original, trees[name][-1][0], top[-1][0], sha("".join(a + b for a, b in steps)), folded, folded == top[-1][0]))
    return sorted(found, key=str)


DOCUMENT = "doc_id long, source string, lang string, n_chars long, text string, received string, leaf int, tree string"


@pytest.mark.parametrize("levels", [4, 1])
def test_proofs_equal_a_plain_tree(spark, levels):  # one level makes several rounds of appends
    sizes = {"en": 700, "de": 64, "fr": 65, "é": 9, None: 8, "": 1, "EN": 2}
    rows = [(i, "s" if i % 7 else None, lang, i % 5 or None, f"Text {i % 50}" if i % 11 else None, f"{'Text' if i % 3 else 'text'} {i % 50}" if i % 11 else None)
            for lang, n in sizes.items() for i in random.Random(n).sample(range(5000), n)]
    rows += [(None, None, "en", None, None, None), (None, None, "en", None, "", "x"), rows[0], rows[0]]  # odd and repeated rows
    docs = spark.createDataFrame([(*row, 0, "x") for row in rows], DOCUMENT)
    got = sorted(map(tuple, manifest.audited(docs, levels).collect()), key=str)
    assert got == audited_in_python(rows)
    assert {row[-1] for row in got} == {True, False}


def test_manifest_of_one_and_no_row(spark):
    row = (1, "s", "en", 3, "abc", "abc")
    docs = spark.createDataFrame([(*row, 0, "x")], DOCUMENT)
    assert list(map(tuple, manifest.audited(docs).collect())) == audited_in_python([row])
    assert manifest.audited(docs.limit(0)).count() == 0
