import datetime as dt

from pyspark.sql import functions as F

from larkspur.functions.geo import haversine_m
from larkspur.functions.posts import post_digest
from larkspur.plans import books, posts
from larkspur.sources.xml import book_records, books_from_xml

# A made-up catalog: a missing author, an entity, an empty price, an impossible date.
DOC = """<?xml version="1.0"?>
<catalog>
   <book id="bk1">
      <author>Ray &amp; Lee</author>
      <title>  First </title>
      <price></price>
      <publish_date>2003-02-31</publish_date>
      <description>
         two
         lines
      </description>
   </book>
   <book id="bk2"><title>Second</title><price>4.5</price><publish_date>2001-12-16</publish_date></book>
</catalog>"""


def test_xml_records_and_inferred(spark):
    docs = spark.createDataFrame([(1, DOC)], "doc_id bigint, xml string")
    rec = {r.id: r for r in book_records(docs).collect()}
    assert rec["bk1"].author == "Ray & Lee" and rec["bk1"].title == "  First "
    assert rec["bk1"].price is None and rec["bk1"].publish_date is None
    assert rec["bk1"].description.startswith("\n") and "two\n" in rec["bk1"].description
    assert rec["bk2"].author == "" and rec["bk2"].price == 4.5
    assert rec["bk2"].publish_date == dt.date(2001, 12, 16)
    inf = {r.id: r for r in books_from_xml(docs).collect()}
    assert inf["bk1"].title == "First" and inf["bk2"].author is None
    assert inf["bk1"].description == "two\n         lines"


def test_works_per_author_counts_every_record(spark, mid_dir):
    works = books.works_per_author(spark, mid_dir)
    assert works.agg(F.sum("works")).first()[0] == books.xml_book_records(spark, mid_dir).count()


def test_digest(spark):
    df = spark.createDataFrame([("hi", ["x", "y"]), ("0123456789abcdefXYZ", ["t"]),
                                ("😀" * 20, ["e"])], "text string, tags array<string>")
    got = [r[0] for r in df.select(post_digest(F.col("text"), F.col("tags"))).collect()]
    assert got == ["hi... : x, y", "0123456789abcdef... : t", "😀" * 16 + "... : e"]


def test_haversine_boundary(spark):
    df = spark.createDataFrame([(1.0, 0.0), (None, 0.0), (1.0, None)], "lat double, lon double")
    d = [r[0] for r in df.select(haversine_m(F.col("lat"), F.col("lon"), 0.0, 0.0)).collect()]
    assert abs(d[0] - 111_194.93) < 0.01 and d[1] is None and d[2] is None
    geo = spark.createDataFrame([(1, (1.0, 0.0)), (2, None), (3, (1.0, None))],
                                "post_id bigint, geo struct<lat: double, lon: double>")
    assert [r.post_id for r in posts.within_radius(geo, 0.0, 0.0, 111_195).collect()] == [1]
    assert posts.within_radius(geo, 0.0, 0.0, 111_194).count() == 0


def test_post_jobs(spark, mid_dir):
    raw = spark.read.parquet(f"{mid_dir}/posts.parquet")
    tagged = posts.tagged_posts(spark, mid_dir)
    assert tagged.count() == raw.where(F.size("hashtags") > 0).count()
    mentions = posts.hashtag_mentions(spark, mid_dir)
    assert mentions.count() == raw.select(F.sum(F.size("hashtags"))).first()[0]
