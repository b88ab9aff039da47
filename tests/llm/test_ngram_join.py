import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from larkspur.llm import ngram_join
from larkspur.llm.components import connected_components


def brute_force(docs, width, percent):
    """doc_id -> (set size, smallest linked id, number of linked sets), by comparing all pairs."""
    sets = {}
    for doc_id, text in docs:
        words = (text or "").lower().split()
        step = min(width, len(words))
        sets[doc_id] = frozenset(tuple(words[i:i + step]) for i in range(len(words) - step + 1)) if words else frozenset()
    label = {d: d for d in sets}

    def root(d):
        while label[d] != d:
            d = label[d]
        return d

    links = {d: set() for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                if sets[a] != sets[b]:
                    links[a].add(sets[b])
                    links[b].add(sets[a])
                x, y = root(a), root(b)
                label[max(x, y)] = min(x, y)
    return {d: (len(sets[d]), root(d), len(links[d])) for d in sets}


def made_up_texts(seed, n=260):
    """Texts made up for the test: families of edited copies around the threshold, a passage that
    many share, short and empty ones."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(900)]
    common = [rng.choice(words) for _ in range(40)]
    texts = []
    while len(texts) < n:
        base = [rng.choice(words) for _ in range(rng.choice([1, 3, 4, 6, 12, 30, 90, 300]))]
        if rng.random() < .3:
            base[len(base) // 2:len(base) // 2] = common
        for _ in range(rng.choice([1, 2, 9])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, len(base) // 40])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy) if rng.random() < .8 else "\n".join(copy).upper())
    return list(enumerate(texts + ["", None, "  \t\n", texts[0], "é É"]))


@pytest.mark.parametrize("width, percent, cell", [(4, 85, 4_000_000), (5, 80, 4_000_000), (4, 85, 9_000)])
def test_groups_equal_all_pairs(spark, monkeypatch, width, percent, cell):
    monkeypatch.setattr(ngram_join, "CELL_WEIGHT", cell)  # a small one cuts gatherings into parts
    docs = made_up_texts(width + cell)
    frame = spark.createDataFrame([(d, t, "x", 7) for d, t in docs], "doc_id long, text string, key string, root int")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links)
           for r in ngram_join.ngram_groups(frame, width, percent).collect()}
    assert got == brute_force(docs, width, percent)
    assert len({c for _, c, _ in got.values()}) < len(docs) - 50


def most_in_a_class(keys, others):
    return np.bincount(np.intersect1d(keys, others) & 6).max(initial=0)


def test_similar_sets_always_share_a_block():
    rng = np.random.default_rng(5)
    for percent in (80, 85):
        for _ in range(1500):
            n = int(rng.integers(4, 400))
            base = rng.integers(0, 2**64, n, np.uint64)
            gone = int(rng.integers(0, ngram_join._most_different(n, percent) + 1))
            other = np.concatenate([base[gone:], rng.integers(0, 2**64, int(rng.integers(0, gone + 1)), np.uint64)])
            both = len(base) - gone
            if 100 * both >= percent * (len(base) + len(other) - both) and (gone or len(other) > both):
                (keys, needed), (others, also) = (ngram_join.block_keys(np.sort(s), percent) for s in (base, other))
                assert most_in_a_class(keys, others) >= max(needed, also) > 0


@pytest.mark.parametrize("percent", [80, 85])
def test_small_similar_sets_share_enough_blocks(percent):
    rng = np.random.default_rng(percent)
    for _ in range(5_000):
        n = int(rng.integers(4, 41))
        base = rng.integers(0, 2**64, n, np.uint64)
        more = int(rng.integers(1, ngram_join._most_different(n, percent) + 1)) if n * (100 - percent) >= percent else 0
        if more:  # n of n + more are in both
            other = np.append(base, rng.integers(0, 2**64, more, np.uint64))
            (keys, needed), (others, also) = (ngram_join.block_keys(np.sort(s), percent) for s in (base, other))
            assert most_in_a_class(keys, others) >= max(needed, also) > 0


def test_short_texts_with_appended_words_link(spark):
    rng = random.Random(3)
    docs = []
    for i in range(0, 1600, 2):  # texts made up for the test: 16 n-grams, and the same with two more
        words = [f"w{rng.randrange(10**9)}" for _ in range(22)]
        docs += [(i, " ".join(words[:20])), (i + 1, " ".join(words))]
    groups = ngram_join.ngram_groups(spark.createDataFrame(docs, "doc_id long, text string"), 5, 80).collect()
    assert [r.doc_id for r in groups if r.component_id != r.doc_id - r.doc_id % 2 or r.n_links != 1] == []


def test_one_of_each_group_stays(spark, tmp_path):
    docs = spark.createDataFrame([(3, "a b c d e f g", 1), (1, "a b c d e f g", 2), (2, None, 3), (4, "", 4), (None, "x", 5)],
                                 "doc_id long, text string, component_id int")
    kept = ngram_join.one_of_each_group(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert {r.component_id for r in kept.collect()} == {2, 3, 4, 5}


def test_repeated_and_missing_ids(spark):
    """Texts made up for the test: a and its copies, b only under the id of a copy, c twice without an id."""
    a, b, c = "a b c d e f g", "h i j k l m n", "o p q r s t u"
    rows = [(1, a, 1), (5, a, 2), (5, b, 3), (None, c, 4), (None, c + " ", 5), (None, a, 6), (7, b, 7), (8, "x", 8), (8, "x", 9)]
    kept = ngram_join.one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string, root int"), "")
    rows = sorted(r.root for r in kept.collect())
    assert rows[:2] == [1, 3] and rows[2] in (4, 5) and rows[3:] == [8, 9]


def test_a_common_passage_gathers_nothing(spark):
    """Texts made up for the test: a fifth of each is the same passage."""
    rng = random.Random(6)
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(i, f"{' '.join(f'w{rng.randrange(10**9)}' for _ in range(240))} {passage}") for i in range(300)]
    texts = spark.createDataFrame(rows, "doc_id long, text string").select(
        "doc_id", F.lit(0).cast("bigint").alias("text_hash"), F.col("text").cast("binary").alias("text"))
    profile = texts.mapInArrow(ngram_join._profile(5, 80), "doc_id bigint, text_hash bigint, n_shingles bigint, set_id bigint, "
                                                           "keys array<bigint>, needed bigint")
    assert ngram_join._sharing_blocks(profile, profile, 80).count() == 0


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_join.ngram_groups(empty).count() == 0


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (101, 100), (5, 5)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {(r.node, r.root) for r in found} == {(i, 0) for i in range(1, 61)} | {(101, 100)}
