"""Relational queries over the order tables, in DataFrame form with an
equivalent SQL form.

Each ``*_SQL`` constant is the same query written in SQL over tables named
``customer``, ``orders``, ``supplier``, ``part``, ``nation`` and ``region``;
it runs unchanged on Spark (over temp views) and on DuckDB, and the tests
check that both forms return the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.operators.position import with_global_position
from adpulse.sources.tables import load

# ---------------------------------------------------------------- projections and filters


def select_columns(customer: DataFrame, columns: Sequence[str] = ("c_name", "c_nationkey")) -> DataFrame:
    """The named columns in the given order; ``['*']`` keeps every column."""
    if list(columns) == ["*"]:
        return customer.select("*")
    return customer.select(*columns)


def derive_column(customer: DataFrame) -> DataFrame:
    """Add ``next_nation = c_nationkey + 1`` and a NULL string ``note``; drop the rest.

    Under ANSI arithmetic an int overflow raises instead of wrapping.
    """
    return (
        customer.withColumn("next_nation", F.col("c_nationkey") + F.lit(1))
        .withColumn("note", F.lit(None).cast("string"))
        .drop("c_name", "c_acctbal", "c_mktsegment")
    )


def filter_equal(customer: DataFrame, segment: str = "BUILDING") -> DataFrame:
    """Customers of exactly this market segment (NULL never matches)."""
    return customer.where(F.col("c_mktsegment") == segment)


def filter_compare(customer: DataFrame, op: str = "<", value: int = 5) -> DataFrame:
    """Customers whose nation key compares with ``value`` by ``op`` (<, >, <=, >=)."""
    c = F.col("c_nationkey")
    conds = {"<": c < value, ">": c > value, "<=": c <= value, ">=": c >= value}
    return customer.where(conds[op])


def filter_not_equal(customer: DataFrame, segment: str = "BUILDING") -> DataFrame:
    """Rows whose segment differs; NULL segments drop out under three-valued logic."""
    return customer.where(F.col("c_mktsegment") != segment)


def filter_between(customer: DataFrame, low: int = 1, high: int = 4) -> DataFrame:
    """Customers with ``low <= c_custkey <= high``."""
    return customer.where(F.col("c_custkey").between(low, high))


def filter_like(part: DataFrame, pattern: str = "%an%") -> DataFrame:
    """Each named part with ``matches``: the LIKE result (case-sensitive)."""
    return part.where(F.col("p_name").isNotNull()).select(
        "p_partkey", "p_name", F.col("p_name").like(pattern).alias("matches")
    )


def filter_in(supplier: DataFrame, values: Sequence[int] = (3, 7, 24)) -> DataFrame:
    """Suppliers whose nation key is in ``values``."""
    return supplier.where(F.col("s_nationkey").isin(list(values)))


def filter_and_or(customer: DataFrame) -> DataFrame:
    """Building-segment customers with balance over 1000, or any customer of nation 7."""
    cond = ((F.col("c_mktsegment") == "BUILDING") & (F.col("c_acctbal") > 1000)) | (F.col("c_nationkey") == 7)
    return customer.where(cond)


def filter_null(orders: DataFrame) -> DataFrame:
    """Every order with ``is_missing``: whether its priority IS NULL."""
    return orders.select("o_orderkey", "o_orderpriority", F.col("o_orderpriority").isNull().alias("is_missing"))


def rename_columns(customer: DataFrame) -> DataFrame:
    """Customers under readable column names, one of them with a space."""
    return customer.select(F.col("c_custkey").alias("id"), F.col("c_name").alias("full name"), F.col("c_acctbal").alias("balance"))


# ---------------------------------------------------------------- joins


def join_inner(orders: DataFrame, customer: DataFrame) -> DataFrame:
    """Each order with its customer's name; orders of unknown customers drop out."""
    j = orders.join(customer, orders["o_custkey"] == customer["c_custkey"], "inner")
    return j.select("o_orderkey", "o_custkey", "c_name", "o_orderdate")


def join_left(customer: DataFrame, orders: DataFrame) -> DataFrame:
    """Every customer with each of its orders, or one row with NULL order."""
    j = customer.join(orders, customer["c_custkey"] == orders["o_custkey"], "left")
    return j.select("c_custkey", "c_name", "o_orderkey")


def join_right(supplier: DataFrame, nation: DataFrame) -> DataFrame:
    """Every nation with each of its suppliers, or one row with NULL supplier."""
    j = supplier.join(nation, supplier["s_nationkey"] == nation["n_nationkey"], "right")
    return j.select("s_suppkey", "n_nationkey", "n_name")


def join_full(customer: DataFrame, orders: DataFrame) -> DataFrame:
    """Matched pairs plus unmatched customers and unmatched orders."""
    j = customer.join(orders, customer["c_custkey"] == orders["o_custkey"], "full")
    return j.select("c_custkey", "o_orderkey", "o_custkey")


def join_anti(customer: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers with no order; a NULL order customer key excludes nobody."""
    return customer.join(orders, customer["c_custkey"] == orders["o_custkey"], "left_anti")


def join_semi(customer: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers with at least one order, each once."""
    return customer.join(orders, customer["c_custkey"] == orders["o_custkey"], "left_semi")


# ---------------------------------------------------------------- sets


def union_all(customer: DataFrame, supplier: DataFrame) -> DataFrame:
    """Nation keys of customers then suppliers, by position, duplicates kept."""
    return customer.select(F.col("c_nationkey").alias("nationkey")).union(supplier.select("s_nationkey"))


def union_distinct(customer: DataFrame, supplier: DataFrame) -> DataFrame:
    """Distinct nation keys of customers and suppliers; NULL appears once."""
    return union_all(customer, supplier).distinct()


def distinct_rows(customer: DataFrame) -> DataFrame:
    """Distinct market segments; NULL is one value."""
    return customer.select("c_mktsegment").distinct()


# ---------------------------------------------------------------- order and limits


def order_by(customer: DataFrame) -> DataFrame:
    """Customers with their 1-based position under (nation asc, balance desc, key asc).

    NULLs sort first ascending and last descending.  The position comes from
    a distributed sort, not a one-partition window.
    """
    order = [F.col("c_nationkey").asc_nulls_first(), F.col("c_acctbal").desc_nulls_last(), F.col("c_custkey").asc()]
    out = with_global_position(customer.select("c_custkey", "c_nationkey", "c_acctbal"), order)
    return out.select("pos", "c_custkey", "c_nationkey", "c_acctbal")


def limit_rows(orders: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows of the table."""
    return orders.limit(n)


def top_k(customer: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest balance (NULL last, ties by key)."""
    order = [F.col("c_acctbal").desc_nulls_last(), F.col("c_custkey").asc()]
    top = customer.orderBy(*order).limit(k)
    # At most k rows reach this window.
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), "c_custkey", "c_name", "c_acctbal")


# ---------------------------------------------------------------- jobs over a table folder


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return load(spark, base, name)


def select_columns_job(spark: SparkSession, base: str) -> DataFrame:
    return select_columns(_t(spark, base, "customer"))


def derive_column_job(spark: SparkSession, base: str) -> DataFrame:
    return derive_column(_t(spark, base, "customer"))


def filter_equal_job(spark: SparkSession, base: str) -> DataFrame:
    return filter_equal(_t(spark, base, "customer"))


def filter_compare_job(spark: SparkSession, base: str) -> DataFrame:
    return filter_compare(_t(spark, base, "customer"))


def filter_not_equal_job(spark: SparkSession, base: str) -> DataFrame:
    return filter_not_equal(_t(spark, base, "customer"))


def filter_between_job(spark: SparkSession, base: str) -> DataFrame:
    return filter_between(_t(spark, base, "customer"))


def filter_like_job(spark: SparkSession, base: str) -> DataFrame:
    return filter_like(_t(spark, base, "part"))


def filter_in_job(spark: SparkSession, base: str) -> DataFrame:
    return filter_in(_t(spark, base, "supplier"))


def filter_and_or_job(spark: SparkSession, base: str) -> DataFrame:
    return filter_and_or(_t(spark, base, "customer"))


def filter_null_job(spark: SparkSession, base: str) -> DataFrame:
    return filter_null(_t(spark, base, "orders"))


def rename_columns_job(spark: SparkSession, base: str) -> DataFrame:
    return rename_columns(_t(spark, base, "customer"))


def join_inner_job(spark: SparkSession, base: str) -> DataFrame:
    return join_inner(_t(spark, base, "orders"), _t(spark, base, "customer"))


def join_right_job(spark: SparkSession, base: str) -> DataFrame:
    return join_right(_t(spark, base, "supplier"), _t(spark, base, "nation"))


def union_all_job(spark: SparkSession, base: str) -> DataFrame:
    return union_all(_t(spark, base, "customer"), _t(spark, base, "supplier"))


def union_distinct_job(spark: SparkSession, base: str) -> DataFrame:
    return union_distinct(_t(spark, base, "customer"), _t(spark, base, "supplier"))


def distinct_rows_job(spark: SparkSession, base: str) -> DataFrame:
    return distinct_rows(_t(spark, base, "customer"))


def order_by_job(spark: SparkSession, base: str) -> DataFrame:
    return order_by(_t(spark, base, "customer"))


def limit_rows_job(spark: SparkSession, base: str) -> DataFrame:
    return limit_rows(_t(spark, base, "orders"))


def top_k_job(spark: SparkSession, base: str) -> DataFrame:
    return top_k(_t(spark, base, "customer"))


# ---------------------------------------------------------------- SQL forms
# Each runs on Spark over temp views and on DuckDB over the same tables.

SELECT_COLUMNS_SQL = "SELECT c_name, c_nationkey FROM customer"
DERIVE_COLUMN_SQL = (
    "SELECT c_custkey, c_nationkey, c_nationkey + 1 AS next_nation, CAST(NULL AS STRING) AS note FROM customer"
)
FILTER_EQUAL_SQL = "SELECT * FROM customer WHERE c_mktsegment = 'BUILDING'"
FILTER_COMPARE_SQL = "SELECT * FROM customer WHERE c_nationkey < 5"
FILTER_NOT_EQUAL_SQL = "SELECT * FROM customer WHERE c_mktsegment <> 'BUILDING'"
FILTER_BETWEEN_SQL = "SELECT * FROM customer WHERE c_custkey BETWEEN 1 AND 4"
FILTER_LIKE_SQL = (
    "SELECT p_partkey, p_name, true AS matches FROM part WHERE p_name LIKE '%an%'"
    " UNION ALL SELECT p_partkey, p_name, false AS matches FROM part WHERE p_name NOT LIKE '%an%'"
)
FILTER_IN_SQL = "SELECT * FROM supplier WHERE s_nationkey IN (3, 7, 24)"
FILTER_AND_OR_SQL = (
    "SELECT * FROM customer WHERE (c_mktsegment = 'BUILDING' AND c_acctbal > 1000) OR c_nationkey = 7"
)
FILTER_NULL_SQL = (
    "SELECT o_orderkey, o_orderpriority, true AS is_missing FROM orders WHERE o_orderpriority IS NULL"
    " UNION ALL SELECT o_orderkey, o_orderpriority, false AS is_missing FROM orders WHERE o_orderpriority IS NOT NULL"
)
JOIN_INNER_SQL = (
    "SELECT o_orderkey, o_custkey, c_name, o_orderdate FROM orders JOIN customer ON o_custkey = c_custkey"
)
JOIN_RIGHT_SQL = (
    "SELECT s_suppkey, n_nationkey, n_name FROM supplier RIGHT JOIN nation ON s_nationkey = n_nationkey"
)
UNION_ALL_SQL = "SELECT c_nationkey AS nationkey FROM customer UNION ALL SELECT s_nationkey FROM supplier"
UNION_DISTINCT_SQL = "SELECT c_nationkey AS nationkey FROM customer UNION SELECT s_nationkey FROM supplier"
DISTINCT_ROWS_SQL = "SELECT DISTINCT c_mktsegment FROM customer"
ORDER_BY_SQL = (
    "SELECT row_number() OVER (ORDER BY c_nationkey ASC NULLS FIRST, c_acctbal DESC NULLS LAST, c_custkey ASC)"
    " AS pos, c_custkey, c_nationkey, c_acctbal FROM customer"
)
TOP_K_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY c_acctbal DESC NULLS LAST, c_custkey ASC) AS INTEGER) AS rank,"
    " c_custkey, c_name, c_acctbal FROM customer ORDER BY c_acctbal DESC NULLS LAST, c_custkey ASC LIMIT 10"
)

RENAME_COLUMNS_SQL = "SELECT c_custkey AS id, c_name AS full_name, c_acctbal AS balance FROM customer"
