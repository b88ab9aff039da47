"""Jobs over daily weather observation lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.sources.delimited import validate_weather_lines
from larkspur.sources.sinks import output_path, write_table
from larkspur.sources.tables import read_table


def weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid typed observations (not materialised)."""
    valid, _ = validate_weather_lines(read_table(spark, data_dir, "weather_lines"))
    return valid


def weather_lines_validate(spark: SparkSession, data_dir: str, out: str | None = None
                           ) -> DataFrame:
    """Write valid observations to ``out/valid`` and rejected lines with a reason to
    ``out/quarantine``; return the valid table."""
    base = output_path(spark, "weather_lines_validate", out)
    valid, rejects = validate_weather_lines(read_table(spark, data_dir, "weather_lines"))
    write_table(rejects, f"{base}/quarantine")
    return write_table(valid, f"{base}/valid")


def station_readings_celsius(spark: SparkSession, data_dir: str, entry_type: str = "TMIN",
                             divisor: int = 10) -> DataFrame:
    """Readings of one entry type (exact, case-sensitive) converted from tenths."""
    return (weather_readings(spark, data_dir)
            .where((F.col("entry_type") == entry_type) & F.col("tenths").isNotNull())
            .select("line_no", "station_id", "obs_date",
                    (F.col("tenths").cast("double") / divisor).alias("value")))


def _extreme_by_station(spark, data_dir, entry_type, agg):
    readings = weather_readings(spark, data_dir)
    return (readings.where((F.col("entry_type") == entry_type) & F.col("tenths").isNotNull())
            .groupBy("station_id")
            .agg(agg("tenths").alias("_t"))
            .select("station_id", (F.col("_t").cast("double") / 10).alias("temperature")))


def min_temperature_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest TMIN per station, in degrees."""
    return _extreme_by_station(spark, data_dir, "TMIN", F.min)


def max_temperature_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest TMAX per station, in degrees."""
    return _extreme_by_station(spark, data_dir, "TMAX", F.max)


def station_climate_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily high and low and total precipitation of every station and month, with the number of days behind each.

    The last line counts when a station has several readings of one type for a day; missing values replace nothing."""
    readings = (weather_readings(spark, data_dir)
                .where(F.col("entry_type").isin("TMAX", "TMIN", "PRCP") & F.col("tenths").isNotNull())
                .groupBy("station_id", "obs_date", "entry_type").agg(F.max_by("tenths", "line_no").alias("tenths")))

    def of(entry_type):
        return F.when(F.col("entry_type") == entry_type, F.col("tenths"))

    return (readings.groupBy("station_id", F.trunc("obs_date", "month").alias("month"))
            .agg((F.avg(of("TMAX")) / 10).alias("mean_high"), (F.avg(of("TMIN")) / 10).alias("mean_low"),
                 (F.sum(of("PRCP")) / 10).alias("precipitation"), F.count(of("TMAX")).alias("high_days"),
                 F.count(of("TMIN")).alias("low_days"), F.count(of("PRCP")).alias("precipitation_days")))
