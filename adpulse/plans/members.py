"""Member records from 'name, age' text lines, and a SQL query over them.

Lines are split at every comma and trimmed; good lines become typed rows and
the rest go to a quarantine output with their count, instead of failing the
whole job on one bad line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.columns import java_trim
from adpulse.sources.tables import load

INT_TEXT = r"^[+-]?[0-9]+$"


def parse_members_typed(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(members ``name string, age int``, quarantine).

    Good lines have exactly two fields, a non-empty trimmed name and a
    trimmed age of optional sign and digits within the int range.
    """
    parts = F.split(F.col("value"), ",", -1)
    name, age = java_trim(F.get(parts, 0)), java_trim(F.get(parts, 1))
    staged = lines.select("value", F.size(parts).alias("__n"), name.alias("name"), age.alias("__age"))
    good = (
        (F.col("__n") == 2)
        & (F.col("name") != "")
        & F.col("__age").rlike(INT_TEXT)
        & F.col("__age").try_cast("int").isNotNull()
    )
    good = F.coalesce(good, F.lit(False))
    members = staged.where(good).select("name", F.col("__age").cast("int").alias("age"))
    return members, staged.where(~good).select("value")


def parse_members_schema(lines: DataFrame, names: Sequence[str] = ("name", "age")) -> tuple[DataFrame, DataFrame]:
    """Comma-split lines under an all-string schema built from ``names``.

    The first field is kept as written, later fields are trimmed, extra
    fields are ignored; lines with fewer fields than names are quarantined.
    """
    parts = F.split(F.col("value"), ",", -1)
    enough = F.size(parts) >= len(names)
    cols = [F.get(parts, 0).alias(names[0])] + [java_trim(F.get(parts, i)).alias(n) for i, n in enumerate(names) if i]
    return lines.where(enough).select(*cols), lines.where(~enough).select("value")


def read_member_lines_typed(spark: SparkSession, base: str) -> DataFrame:
    return parse_members_typed(load(spark, base, "member_lines"))[0]


def read_member_lines_schema(spark: SparkSession, base: str) -> DataFrame:
    return parse_members_schema(load(spark, base, "member_lines"))[0]


def member_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Lines that are not good typed member lines, and how many (``count()``)."""
    return parse_members_typed(load(spark, base, "member_lines"))[1]


TEENAGERS_SQL = "SELECT name, age, concat('Name: ', name) AS label FROM members WHERE age >= 13 AND age <= 19"


def teenagers(members: DataFrame) -> DataFrame:
    """The same query as ``TEENAGERS_SQL`` in DataFrame form."""
    return members.where((F.col("age") >= 13) & (F.col("age") <= 19)).select(
        "name", "age", F.concat(F.lit("Name: "), F.col("name")).alias("label")
    )


def teenagers_sql(spark: SparkSession, base: str) -> DataFrame:
    """Members named as the view ``members`` and queried with SQL."""
    read_member_lines_typed(spark, base).createOrReplaceTempView("members")
    return spark.sql(TEENAGERS_SQL)


# ---------------------------------------------------------------- reference SQL

_PARTS_SQL = "SELECT value, string_split(value, ',') AS p FROM member_lines"
_TRIM_SQL = "regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"

READ_MEMBER_LINES_TYPED_SQL = f"""
SELECT name, CAST(age AS INTEGER) AS age FROM (
  SELECT {_TRIM_SQL.format(x='p[1]')} AS name, {_TRIM_SQL.format(x='p[2]')} AS age, len(p) AS n FROM ({_PARTS_SQL}))
WHERE n = 2 AND name <> '' AND regexp_full_match(age, '[+-]?[0-9]+') AND TRY_CAST(age AS INTEGER) IS NOT NULL
"""

READ_MEMBER_LINES_SCHEMA_SQL = f"""
SELECT p[1] AS name, {_TRIM_SQL.format(x='p[2]')} AS age FROM ({_PARTS_SQL}) WHERE len(p) >= 2
"""

TEENAGERS_REFERENCE_SQL = f"""
SELECT name, age, 'Name: ' || name AS label FROM ({READ_MEMBER_LINES_TYPED_SQL}) WHERE age >= 13 AND age <= 19
"""
