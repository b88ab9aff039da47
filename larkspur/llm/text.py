"""Column expressions over whole texts, shared by the jobs that stay in Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"

RUN = 256  # spans that are looked at together, so that texts with very many stay fast


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; an empty array for null."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return (F.when(F.length(trimmed) > 0, F.split(trimmed, r"[ \t-\r]+"))
            .otherwise(F.array().cast("array<string>")))


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]++")), F.lit(0)).cast("bigint")


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, also where ``use`` needs it for every element of an array."""
    return F.transform(F.array(value), use)[0]


def _runs(items: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of every run of up to RUN items."""
    starts = F.when(F.size(items) > 0, F.sequence(F.lit(1), F.size(items), F.lit(RUN))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda start: _bound(F.slice(items, start, F.lit(RUN)), use))


def find_spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches of a pattern that never matches the empty string, as
    array<struct<start, end, match, before>> with offsets in code points, end exclusive; ``before``
    holds up to 30 characters between the match and the previous one.

    Spark returns matches without their places, so these are summed up from the lengths of the
    matches and of the pieces of text between them."""
    pieces = F.arrays_zip(F.split(text, pattern).alias("gap"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    empty = F.struct(F.lit(0).alias("at"),
                     F.array().cast("array<struct<start:int,end:int,match:string,before:string>>").alias("spans"))

    def add(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["gap"])
        end = start + F.length(piece["match"])
        span = F.struct(start.alias("start"), end.alias("end"), piece["match"].alias("match"),
                        F.right(piece["gap"], F.lit(30)).alias("before"))
        return F.when(piece["match"].isNull(), done).otherwise(
            F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans")))

    def join(done: Column, run: Column) -> Column:
        moved = F.transform(run["spans"], lambda s: F.struct(
            (s["start"] + done["at"]).alias("start"), (s["end"] + done["at"]).alias("end"),
            s["match"].alias("match"), s["before"].alias("before")))
        return F.struct((done["at"] + run["at"]).alias("at"), F.concat(done["spans"], moved).alias("spans"))

    return _bound(pieces, lambda all_pieces: F.when(
        F.size(all_pieces) <= RUN, F.aggregate(all_pieces, empty, add, lambda done: done["spans"])).otherwise(
        F.aggregate(_runs(all_pieces, lambda run: F.aggregate(run, empty, add)), empty, join, lambda done: done["spans"])))


def join_intervals(others: Column, use: Callable[[Callable[..., Column]], Column]) -> Column:
    """``use(meets)``, where ``meets(low, high, test)`` tells if one of the spans ``others`` overlaps the places from
    ``low`` to ``high`` (exclusive) and passes the test, if one is given.

    The spans are ordered by place and cut into runs; only runs that reach into the interval are searched."""
    places = F.sort_array(F.transform(others, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))

    def overlap(s: Column, low: Column, high: Column) -> Column:
        return (s["start"] < high) & (low < s["end"])

    def meets(runs: Column) -> Callable[..., Column]:
        return lambda low, high, test=lambda s: F.lit(True): F.exists(runs, lambda run: overlap(run, low, high) & F.exists(
            run["spans"], lambda s: overlap(s, low, high) & test(s)))

    runs = _bound(places, lambda ordered: _runs(ordered, lambda run: F.struct(
        run[0]["start"].alias("start"), F.array_max(run["end"]).alias("end"), run.alias("spans"))))
    return _bound(runs, lambda found: use(meets(found)))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of array<struct<start, rank, kind, end>>, by start, then rank."""
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
