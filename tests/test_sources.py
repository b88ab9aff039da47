"""File sources: write a table in the format under test, read it back, compare."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.sources.text import decode_envelopes, read_delimited, read_lines
from larkspur.sources.xml import read_xml_files


def test_lines_round_trip(spark, small_dir, tmp_path):
    lines = spark.read.parquet(f"{small_dir}/book_text.parquet").select(
        F.regexp_replace("value", "[\\r\\n]", " ").alias("value"))
    lines.write.text(str(tmp_path / "text"))
    back = read_lines(spark, str(tmp_path / "text"))
    assert Counter(r.value for r in back.collect()) == Counter(r.value for r in lines.collect())


def test_delimited_round_trip(spark, small_dir, tmp_path):
    people = spark.read.parquet(f"{small_dir}/friends.parquet")
    text = people.select(F.concat_ws(",", F.col("id"), F.coalesce("name", F.lit("")),
                                     F.coalesce(F.col("age").cast("string"), F.lit("x")),
                                     F.coalesce(F.col("num_friends").cast("string"), F.lit("")),
                                     F.lit("extra")).alias("value"))
    text.write.text(str(tmp_path / "csv"))
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                           T.StructField("age", T.IntegerType()),
                           T.StructField("num_friends", T.IntegerType())])
    back = read_delimited(spark, str(tmp_path / "csv"), schema, strict=False)
    expected = people.select("id", F.coalesce("name", F.lit("")).alias("name"), "age",
                             "num_friends")
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, expected.collect()))


def test_xml_files_match_document_parsing(spark, small_dir, tmp_path):
    docs = spark.read.parquet(f"{small_dir}/book_xml.parquet")
    for r in docs.collect():
        (tmp_path / f"doc{r.doc_id}.xml").write_text(r.xml, encoding="utf-8")
    books = read_xml_files(spark, str(tmp_path / "*.xml"))
    from larkspur.sources.xml import books_from_xml
    parsed = books_from_xml(docs)
    assert books.count() == parsed.count()
    assert Counter(r._id for r in books.collect()) == Counter(r.id for r in parsed.collect())


def test_envelopes_decode(spark):
    df = spark.createDataFrame([(1, bytearray("café".encode())), (2, bytearray(b""))],
                               "line_id bigint, body binary")
    got = dict(decode_envelopes(df, keep=("line_id",)).collect())
    assert got == {1: "café", 2: ""}


def test_delimited_strict_fails_on_bad_rows(spark, tmp_path):
    import pytest
    from pyspark.errors import PySparkException
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("age", T.IntegerType())])
    (tmp_path / "ok").mkdir()
    (tmp_path / "ok" / "a.csv").write_text("1,30,extra\n2,40\n")
    assert [tuple(r) for r in read_delimited(spark, str(tmp_path / "ok"), schema).collect()] == \
        [(1, 30), (2, 40)]
    for name, text in [("bad", "1,x\n"), ("short", "1\n")]:
        (tmp_path / name).mkdir()
        (tmp_path / name / "a.csv").write_text(text)
        with pytest.raises(PySparkException):
            read_delimited(spark, str(tmp_path / name), schema).collect()
        loose = read_delimited(spark, str(tmp_path / name), schema, strict=False).collect()
        assert [tuple(r) for r in loose] == [(1, None)]


def test_invalid_bytes_do_not_stop_decoding(spark):
    from larkspur.sources.text import decode_envelopes
    from larkspur.streaming.weblogs import messages_to_lines

    # Made up for the test: one byte is not valid UTF-8.
    bodies = spark.createDataFrame([(bytearray(b"caf\xc3\xa9 \xff ok"), None)], "value binary, timestamp timestamp")
    assert decode_envelopes(bodies, "value").first().value == "café \ufffd ok"
    assert messages_to_lines(bodies).first().value == "café \ufffd ok"


@pytest.mark.parametrize("sep", ["|", ".", "\t", "||", "\\"])
def test_any_separator_is_taken_literally(spark, tmp_path, sep):
    (tmp_path / "rows.txt").write_text(f"12{sep}34\n5{sep}6\n")
    rows = read_delimited(spark, str(tmp_path), T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.IntegerType())]), sep)
    assert sorted(map(tuple, rows.collect())) == [(5, 6), (12, 34)]
