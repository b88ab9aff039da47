from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from larkspur.plans import people, purchases, weather
from larkspur.sources.delimited import validate_purchase_lines, validate_weather_lines


def _duck(sql, data_dir, *tables):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return Counter(map(tuple, con.execute(sql).fetchall()))


@pytest.mark.parametrize("job,sql", [
    (people.friends_by_age, people.FRIENDS_BY_AGE_SQL),
    (people.friends_by_name, people.FRIENDS_BY_NAME_SQL),
    (people.teenagers_sql, people.TEENAGERS_SQL),
    (people.friends_under_21, people.FRIENDS_UNDER_21_SQL),
    (people.friends_age_shift, people.FRIENDS_AGE_SHIFT_SQL),
    (people.friends_age_counts, people.FRIENDS_AGE_COUNTS_SQL),
])
def test_people_jobs_match_sql(spark, data_root, job, sql):
    for folder in ("sf0.01", "odd"):
        path = f"{data_root}/{folder}"
        assert Counter(map(tuple, job(spark, path).collect())) == _duck(sql, path, "friends")


def test_truncated_mean(spark):
    df = spark.createDataFrame([(1, "a", 18, 1), (2, "a", 18, 2), (3, "b", 19, 7),
                                (4, "b", 19, 0), (5, None, None, 3)],
                               "id bigint, name string, age int, num_friends int")
    from larkspur.operators.aggregates import truncated_mean_by
    got = dict(truncated_mean_by(df, "age", "num_friends").collect())
    assert got == {18: 1, 19: 3}


def _lines(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "line_no bigint, value string")


def test_weather_validation_and_extremes(spark):
    lines = _lines(spark, ["S1,20250101,TMIN,-148,,,E,", "S1,20250102,TMIN,-20,,,E,",
                           "S1,20250103,TMAX,35,,,E,", "S1,20250104,PRCP,-999,,,E,",
                           "S1,20250105,TMIN,-9999,,,E,", "S1,20250230,TMIN,5,,,E,",
                           "S1,20250106,tmin,-500", "S1,20250107,TMIN,1.5", "S1,20250108,TMIN",
                           "S1,2025011,TMIN,3"])
    valid, rejects = validate_weather_lines(lines)
    got = {r.line_no: (r.entry_type, r.tenths) for r in valid.collect()}
    assert got == {0: ("TMIN", -148), 1: ("TMIN", -20), 2: ("TMAX", 35), 3: ("PRCP", -999),
                   4: ("TMIN", None), 6: ("tmin", -500)}
    assert sorted(r.line_no for r in rejects.collect()) == [5, 7, 8, 9]


def test_purchase_validation_sums_exactly(spark):
    lines = _lines(spark, ["1,9,0.10"] * 10 + ["2,9,-5.00", "2,9, 7.5 ", "2,9,$1.00",
                                               "2;9;1.00", "2,9,", "3,x,1.00", "2,9,1.234"])
    valid, rejects = validate_purchase_lines(lines)
    totals = dict(valid.groupBy("customer_id").sum("amount").collect())
    assert totals == {1: Decimal("1.00"), 2: Decimal("2.50")}
    assert rejects.count() == 5


def test_temperature_jobs_against_readings(spark, mid_dir):
    readings = weather.weather_readings(spark, mid_dir).collect()
    lows, highs = {}, {}
    for r in readings:
        if r.tenths is None:
            continue
        if r.entry_type == "TMIN":
            lows[r.station_id] = min(lows.get(r.station_id, r.tenths), r.tenths)
        if r.entry_type == "TMAX":
            highs[r.station_id] = max(highs.get(r.station_id, r.tenths), r.tenths)
    assert dict(weather.min_temperature_by_station(spark, mid_dir).collect()) == {
        k: v / 10 for k, v in lows.items()}
    assert dict(weather.max_temperature_by_station(spark, mid_dir).collect()) == {
        k: v / 10 for k, v in highs.items()}


def test_validate_jobs_write_tables(spark, small_dir, tmp_path):
    out = str(tmp_path / "weather")
    valid = weather.weather_lines_validate(spark, small_dir, out)
    quarantine = spark.read.parquet(f"{out}/quarantine")
    total = spark.read.parquet(f"{small_dir}/weather_lines.parquet").count()
    assert valid.count() + quarantine.count() == total
    out = str(tmp_path / "purchases")
    valid = purchases.purchase_lines_validate(spark, small_dir, out)
    assert valid.count() + spark.read.parquet(f"{out}/quarantine").count() == \
        spark.read.parquet(f"{small_dir}/purchase_lines.parquet").count()


def test_customer_spend_ranked_matches_sql(spark, data_root):
    for folder in ("sf0.01", "odd"):
        path = f"{data_root}/{folder}"
        valid, _ = validate_purchase_lines(spark.read.parquet(f"{path}/purchase_lines.parquet"))
        con = duckdb.connect()
        con.register("purchases", valid.toPandas())
        expected = Counter(map(tuple, con.execute(purchases.CUSTOMER_SPEND_RANKED_SQL).fetchall()))
        got = Counter(map(tuple, purchases.customer_spend_ranked(spark, path).collect()))
        assert got == expected
