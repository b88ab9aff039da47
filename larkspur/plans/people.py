"""Jobs over the people table (id, name, age, num_friends)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.operators.aggregates import truncated_mean_by, value_counts
from larkspur.operators.sql import sql_over
from larkspur.sources.tables import read_table

# DuckDB statements over a view named ``friends`` stating what the jobs return.
FRIENDS_BY_AGE_SQL = """
SELECT age, CAST(sum(num_friends) // count(*) AS BIGINT) AS avg_friends
FROM friends WHERE age IS NOT NULL AND num_friends IS NOT NULL GROUP BY age"""
FRIENDS_BY_NAME_SQL = """
SELECT name, CAST(sum(num_friends) // count(*) AS BIGINT) AS avg_friends
FROM friends WHERE name IS NOT NULL AND num_friends IS NOT NULL GROUP BY name"""
TEENAGERS_SQL = "SELECT id, name, age, num_friends FROM friends WHERE age >= 13 AND age <= 19"
FRIENDS_UNDER_21_SQL = "SELECT id, name, age, num_friends FROM friends WHERE age < 21"
FRIENDS_AGE_SHIFT_SQL = "SELECT id, name, age + 10 AS age_shifted FROM friends"
FRIENDS_AGE_COUNTS_SQL = "SELECT age, count(*) AS n FROM friends GROUP BY age"


def people(spark: SparkSession, data_dir: str) -> DataFrame:
    """The people table with its declared schema."""
    return read_table(spark, data_dir, "friends")


def friends_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncated mean friend count per age."""
    return truncated_mean_by(people(spark, data_dir), "age", "num_friends")


def friends_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncated mean friend count per name, names compared exactly as stored."""
    return truncated_mean_by(people(spark, data_dir), "name", "num_friends")


def teenagers_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """People aged 13 to 19 inclusive, selected by SQL over the table registered as the
    view ``people``."""
    return sql_over(spark, "SELECT id, name, age, num_friends FROM people "
                           "WHERE age >= 13 AND age <= 19", people=people(spark, data_dir))


def friends_under_21(spark: SparkSession, data_dir: str, bound: int = 21) -> DataFrame:
    """People strictly younger than ``bound`` (a null age never qualifies)."""
    return people(spark, data_dir).where(F.col("age") < bound)


def friends_age_shift(spark: SparkSession, data_dir: str, by: int = 10) -> DataFrame:
    """Each person's id and name with the age shifted by ``by``."""
    return people(spark, data_dir).select("id", "name",
                                          (F.col("age") + by).cast("int").alias("age_shifted"))


def friends_age_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """People per age; null ages form their own group."""
    return value_counts(people(spark, data_dir), "age")
