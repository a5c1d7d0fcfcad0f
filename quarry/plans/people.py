"""Jobs over the person records and the given-name register.

Names are compared exactly: case, surrounding spaces and code points all
count, so no normalisation is applied before a join or a distinct.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.scalar import round_mean
from quarry.operators.relational import common_values
from quarry.session import in_utc
from quarry.sources import catalog
from quarry.sources.files import read_table, table_path

PEOPLE = "people"
NAMES = "name_counts"
PERSON_COLUMNS = ["id", "first_name", "middle_name", "last_name", "birth_date", "gender"]


def _people(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, data_dir, PEOPLE, list(cols) if cols else None)


PEOPLE_SALARY_BY_BIRTH_YEAR_SQL = """
SELECT CAST(year(birth_date AT TIME ZONE 'UTC') AS INT) AS birth_year,
       CAST(ROUND(CAST(AVG(salary) AS DECIMAL(38,12)), 2) AS DOUBLE) AS avg_salary
FROM people GROUP BY 1 ORDER BY avg_salary DESC NULLS LAST
"""


@in_utc
def people_salary_by_birth_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean salary per birth year (UTC; NULL birth date is one group),
    rounded half up to cents, highest first."""
    return (_people(spark, data_dir, "birth_date", "salary")
            .groupBy(F.year("birth_date").alias("birth_year"))
            .agg(round_mean("salary", 2).alias("avg_salary"))
            .orderBy(F.desc_nulls_last("avg_salary"), F.asc_nulls_last("birth_year")))


PEOPLE_SALARY_BY_GENDER_SQL = """
SELECT gender, CAST(ROUND(CAST(AVG(salary) AS DECIMAL(38,12)), 2) AS DOUBLE) AS avg_salary,
       COUNT(*) AS cnt
FROM people GROUP BY gender ORDER BY avg_salary DESC NULLS LAST
"""


def people_salary_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean salary (rounded to cents) and head count per gender text."""
    return (_people(spark, data_dir, "gender", "salary").groupBy("gender")
            .agg(round_mean("salary", 2).alias("avg_salary"),
                 F.count(F.lit(1)).alias("cnt"))
            .orderBy(F.desc_nulls_last("avg_salary"), F.asc_nulls_last("gender")))


FEMALE_PEOPLE_SQL = """
SELECT id, first_name, middle_name, last_name, birth_date, gender
FROM people WHERE gender = 'F'
"""


def female_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """People whose gender is exactly 'F' (pushed into the scan)."""
    return _people(spark, data_dir, *PERSON_COLUMNS).where(F.col("gender") == "F")


FEMALE_PEOPLE_BORN_AFTER_1990_SQL = """
SELECT id, first_name, middle_name, last_name, birth_date, gender
FROM people WHERE gender = 'F' AND year(birth_date AT TIME ZONE 'UTC') > 1990
"""


@in_utc
def female_people_born_after_1990(spark: SparkSession, data_dir: str,
                                  after_year: int = 1990) -> DataFrame:
    """People recorded as 'F' born in a UTC calendar year after ``after_year``.

    The year test is written as a timestamp bound so that it, too, is
    pushed into the Parquet scan.
    """
    start = F.make_timestamp(F.lit(after_year + 1), F.lit(1), F.lit(1),
                             F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    return (_people(spark, data_dir, *PERSON_COLUMNS)
            .where((F.col("gender") == "F") & (F.col("birth_date") >= start)))


PEOPLE_SAVINGS_SQL = """
SELECT *, CAST(salary * 0.2 AS DECIMAL(12,1)) AS savings FROM people
"""


def people_savings(spark: SparkSession, data_dir: str, rate: str = "0.2") -> DataFrame:
    """Every person plus savings = salary x rate as an exact decimal."""
    people = _people(spark, data_dir)
    return people.withColumn(
        "savings", (F.col("salary") * F.lit(Decimal(rate))).cast("decimal(12,1)"))


COMMON_FIRST_NAMES_SQL = """
SELECT DISTINCT p.first_name FROM people p
WHERE p.first_name IS NOT NULL AND p.first_name IN (SELECT name FROM name_counts)
"""


def common_first_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct first names that also appear in the name register, exactly."""
    return common_values(_people(spark, data_dir, "first_name"), "first_name",
                         read_table(spark, data_dir, NAMES, ["name"]), "name")


COMMON_FIRST_NAME_COUNT_SQL = """
SELECT COUNT(DISTINCT p.first_name) AS common_name_count FROM people p
WHERE p.first_name IN (SELECT name FROM name_counts)
"""


def common_first_name_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many distinct given names the two tables share."""
    return common_first_names(spark, data_dir).agg(
        F.count(F.lit(1)).alias("common_name_count"))


PEOPLE_NAME_POPULARITY_SQL = """
SELECT p.id, p.first_name, n.year_of_birth, n.sex, n.total
FROM people p JOIN name_counts n ON p.first_name = n.name
"""


def people_name_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person paired with every register row for their first name.

    Spark broadcasts the register while its files are small, and splits a
    very common name's partition once they are not.
    """
    names = read_table(spark, data_dir, NAMES, ["name", "year_of_birth", "sex", "total"])
    people = _people(spark, data_dir, "id", "first_name")
    joined = people.join(names, people["first_name"] == names["name"], "inner")
    return joined.select("id", "first_name", "year_of_birth", "sex", "total")


PEOPLE_TABLE_ROW_COUNT_SQL = "SELECT COUNT(*) AS row_count FROM people"


def people_table_row_count(spark: SparkSession, data_dir: str,
                           name: str = "people_ext") -> DataFrame:
    """Drop and re-create a table over the people Parquet files, count its rows."""
    table = catalog.create_parquet_table(spark, name, table_path(data_dir, PEOPLE), replace=True)
    return table.agg(F.count(F.lit(1)).alias("row_count"))
