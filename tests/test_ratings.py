import duckdb
import pytest

from larkspur.operators.similarity import co_rated_pairs, item_similarities, similarities_to
from larkspur.sources.dictionaries import decode_item_catalog

ROWS = [(1, 10, 3.0), (1, 20, 4.0), (2, 10, 4.0), (2, 20, 3.0), (3, 10, 5.0), (4, 30, 0.0),
        (4, 40, 2.0)]


@pytest.fixture
def small_ratings(spark):
    return spark.createDataFrame(ROWS, "user_id bigint, item_id bigint, rating double")


def test_cosine_examples(small_ratings):
    got = {(r.item_a, r.item_b): (r.score, r.strength)
           for r in item_similarities(small_ratings).collect()}
    assert got[(10, 20)][1] == 2 and abs(got[(10, 20)][0] - 0.96) < 1e-12
    assert got[(30, 40)] == (0.0, 1)


def test_single_item_path_equals_all_pairs(small_ratings):
    all_pairs = {(r.item_a, r.item_b): (r.score, r.strength)
                 for r in item_similarities(small_ratings).collect()}
    one = {r.item_id: (r.score, r.strength) for r in similarities_to(small_ratings, 10).collect()}
    assert one == {b: v for (a, b), v in all_pairs.items() if a == 10}


def test_repeated_ratings_multiply_pairs(spark):
    df = spark.createDataFrame([(1, 1, 1.0), (1, 1, 2.0), (1, 2, 3.0), (1, 2, 3.0)],
                               "user_id bigint, item_id bigint, rating double")
    assert co_rated_pairs(df).count() == 4


def test_catalog_decoding(spark):
    # Made-up catalog lines: a Latin-1 title byte, a repeated id, an id-only line.
    raw = [(1, b"1|Caf\xe9 (1990)|x"), (2, b"2|Old"), (3, b"2|New"), (4, b"3"), (5, b"4|")]
    df = spark.createDataFrame(raw, "line_no bigint, raw binary")
    got = dict(decode_item_catalog(df).collect())
    assert got == {1: "Caf\ufffd (1990)", 2: "New"}


def test_blocks_of_a_busy_user_change_no_similarity(spark):
    rows = [(1, i, float(1 + i % 5)) for i in range(40)] + [(1, 3, 5.0), (2, 3, 4.0), (2, 4, 1.5), (None, 3, 2.0)]
    ratings = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double")
    whole = sorted(item_similarities(ratings).collect())
    assert len(whole) == 40 * 39 // 2
    assert sorted(item_similarities(ratings, block_items=7).collect()) == whole
    with_3 = {(a if b == 3 else b): (score, n) for a, b, score, n in whole if 3 in (a, b)}
    assert {i: (score, n) for i, score, n in similarities_to(ratings, 3).collect()} == with_3
