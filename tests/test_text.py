import time

from collections import Counter

import pyarrow.parquet as pq
import re
from pyspark.sql import functions as F

from larkspur.functions.text import space_tokens, strip_invisible, word_tokens
from larkspur.plans import books


def _tokens(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_word_tokens_edge_cases(spark):
    got = _tokens(spark, word_tokens, ["a b. ", "", "...", "-a b", "café don't", "Foo_Bar9"])
    assert got == [["a", "b"], [""], [], ["", "a", "b"], ["caf", "don", "t"], ["foo_bar9"]]


def test_space_tokens_edge_cases(spark):
    got = _tokens(spark, space_tokens, ["a  b ", "", "   ", " a\tb", "x y z"])
    assert got == [["a", "", "b"], [""], [], ["", "a\tb"], ["x y", "z"]]


def test_lowercase_after_split(spark):
    # U+0130 lower-cases to 'i' plus a combining dot; it must still act as a separator.
    assert _tokens(spark, word_tokens, ["AİB"]) == [["a", "b"]]


def test_strip_invisible(spark):
    text = "a\n\t\u200b\u00a0\ufeffb\r\x0c c"
    got = _tokens(spark, strip_invisible, [text, "plain text"])
    assert got == ["a\u00a0b c", "plain text"]


def _java_split(s, sep):
    if s == "":
        return [""]
    parts = re.split(sep, s)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_word_counts_match_brute_force(spark, data_root):
    for folder in ("sf0.001", "odd"):
        path = f"{data_root}/{folder}"
        lines = [r["value"] for r in pq.read_table(f"{path}/book_text.parquet").to_pylist()]
        words = Counter(t.lower() for v in lines for t in _java_split(v, r"[^A-Za-z0-9_]+"))
        raw = Counter(t for v in lines for t in _java_split(v, " "))
        assert dict(books.word_counts(spark, path).collect()) == dict(words)
        assert dict(books.word_counts_raw(spark, path).collect()) == dict(raw)
        ranked = sorted(words.items(), key=lambda kv: (kv[1], kv[0].encode()))
        got = sorted((r.position, r.word, r.n) for r in books.word_counts_sorted(spark, path).collect())
        assert got == [(i + 1, w, n) for i, (w, n) in enumerate(ranked)]


def test_word_stats_lengths(spark, small_dir):
    for r in books.word_stats(spark, small_dir).collect():
        assert r.length == len(r.word)
        assert re.fullmatch("[a-z0-9_]*", r.word)


def test_strip_invisible_table_is_idempotent(spark, small_dir):
    once = books.strip_invisible_text(spark, small_dir)
    twice = once.select("line_no", "book_id", strip_invisible(F.col("value")).alias("value"))
    assert Counter(map(tuple, once.collect())) == Counter(map(tuple, twice.collect()))
    assert once.where(F.col("value").rlike(r"\p{C}")).count() == 0


def test_tokenize_modes(spark):
    from larkspur.functions.text import tokenize
    df = spark.createDataFrame([("-A b",), ("",)], "value string")
    assert sorted(r.word for r in tokenize(df).collect()) == ["", "", "a", "b"]
    assert sorted(r.word for r in tokenize(df, drop_empty=True).collect()) == ["a", "b"]
    assert sorted(r.word for r in tokenize(df, mode="spaces").collect()) == ["", "-A", "b"]


def test_long_runs_of_separators_cost_linear_time(spark):
    start = time.monotonic()
    # Made-up lines: 100,000 separators between two letters.
    assert _tokens(spark, word_tokens, ["a" + "-" * 100_000 + "b"]) == [["a", "b"]]
    assert len(_tokens(spark, space_tokens, ["a" + " " * 100_000 + "b"])[0]) == 100_001
    assert time.monotonic() - start < 20
