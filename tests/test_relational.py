from __future__ import annotations

import pytest
from duck import duck_rows
from pyspark.sql import functions as F

from adpulse.operators import folds
from adpulse.plans import aggregates as ag
from adpulse.plans import relational as rel
from adpulse.testing import frame_rows, same_multiset

TABLES = ["customer", "orders", "supplier", "part", "nation", "region"]

CASES = [
    (rel.select_columns_job, rel.SELECT_COLUMNS_SQL),
    (rel.derive_column_job, rel.DERIVE_COLUMN_SQL),
    (rel.filter_equal_job, rel.FILTER_EQUAL_SQL),
    (rel.filter_compare_job, rel.FILTER_COMPARE_SQL),
    (rel.filter_not_equal_job, rel.FILTER_NOT_EQUAL_SQL),
    (rel.filter_between_job, rel.FILTER_BETWEEN_SQL),
    (rel.filter_like_job, rel.FILTER_LIKE_SQL),
    (rel.filter_in_job, rel.FILTER_IN_SQL),
    (rel.filter_and_or_job, rel.FILTER_AND_OR_SQL),
    (rel.filter_null_job, rel.FILTER_NULL_SQL),
    (rel.join_inner_job, rel.JOIN_INNER_SQL),
    (rel.join_right_job, rel.JOIN_RIGHT_SQL),
    (rel.rename_columns_job, rel.RENAME_COLUMNS_SQL),
    (rel.union_all_job, rel.UNION_ALL_SQL),
    (rel.union_distinct_job, rel.UNION_DISTINCT_SQL),
    (rel.distinct_rows_job, rel.DISTINCT_ROWS_SQL),
    (rel.order_by_job, rel.ORDER_BY_SQL),
    (rel.top_k_job, rel.TOP_K_SQL),
]


def register(spark, base):
    for t in TABLES:
        spark.read.parquet(f"{base}/{t}.parquet").createOrReplaceTempView(t)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dataframe_sql_and_reference_agree(spark, sf001, odd, job, sql, folder):
    base = sf001 if folder == "sf0.01" else odd
    df_rows = frame_rows(job(spark, base))
    register(spark, base)
    ok, diff = same_multiset(df_rows, frame_rows(spark.sql(sql)))
    assert ok, f"SQL form: {diff}"
    ok, diff = same_multiset(df_rows, duck_rows(base, sql))
    assert ok, f"reference: {diff}"


def test_joins_with_unmatched_rows(spark, sf001):
    c = spark.read.parquet(f"{sf001}/customer.parquet")
    o = spark.read.parquet(f"{sf001}/orders.parquet").where(F.col("o_orderkey") % 20 == 0)
    anti, semi = rel.join_anti(c, o).count(), rel.join_semi(c, o).count()
    assert anti + semi == c.count() and anti > 0 and semi > 0
    left = rel.join_left(c, o)
    assert left.where(F.col("o_orderkey").isNull()).count() == anti
    full = rel.join_full(c, o)
    assert full.count() >= left.count()


def test_select_star(spark, sf001):
    c = spark.read.parquet(f"{sf001}/customer.parquet")
    assert rel.select_columns(c, ["*"]).columns == c.columns


def test_limit_rows(spark, sf001):
    o = spark.read.parquet(f"{sf001}/orders.parquet")
    rows = rel.limit_rows(o, 5).collect()
    assert len(rows) == 5 and len({r["o_orderkey"] for r in rows}) == 5


def test_order_by_positions_are_dense(spark, sf001):
    out = rel.order_by_job(spark, sf001)
    pos = sorted(r[0] for r in out.select("pos").collect())
    assert pos == list(range(1, len(pos) + 1))


def _buckets(spark, groups, cols="b int, p int, v int"):
    rows = [(b, p, v) for b, vals in enumerate(groups) for p, v in enumerate(vals)]
    return spark.createDataFrame(rows, cols)


def test_bucket_max_sum_hand_case(spark):
    df = _buckets(spark, [[1, 2, 3], [4, 5, 6]])
    got = dict(folds.bucket_max_sum(df, F.col("b"), "v", 2, [0, 5]).collect())
    assert got == {0: 9, 5: 16}


def test_keyed_bucket_max_sum_hand_case(spark):
    rows = [(0, "cat", 2), (0, "cat", 5), (0, "mouse", 4), (1, "cat", 12), (1, "dog", 12), (1, "mouse", 2)]
    df = spark.createDataFrame(rows, "b int, k string, v int")
    got = {(r[0], r[1]): r[2] for r in folds.keyed_bucket_max_sum(df, F.col("b"), "k", "v", [0, 100]).collect()}
    assert got == {(0, "cat"): 17, (0, "mouse"): 6, (0, "dog"): 12, (100, "cat"): 200, (100, "mouse"): 200, (100, "dog"): 100}


def test_bucket_sums_and_expand_hand_cases(spark):
    df = _buckets(spark, [[1, 2, 3], [4, 5, 6], [7, 8, 9]])
    assert sorted(r[1] for r in folds.bucket_sums(df, F.col("b"), "v").collect()) == [6, 15, 24]
    six = spark.createDataFrame([(i,) for i in range(1, 7)] + [(0,), (None,)], "n int")
    assert folds.expand_range(six, "n").count() == 21


def test_fold_sum_empty(spark):
    empty = spark.createDataFrame([], "q double")
    assert folds.fold_sum(empty, "q").first()[0] == 0.0


AGG_CASES = [
    (ag.fold_sum, ag.FOLD_SUM_SQL),
    (ag.bucket_max_sum, ag.BUCKET_MAX_SUM_SQL),
    (ag.keyed_bucket_max_sum, ag.KEYED_BUCKET_MAX_SUM_SQL),
    (ag.bucket_sums, ag.BUCKET_SUMS_SQL),
    (ag.bucket_arrays, ag.BUCKET_ARRAYS_SQL),
    (ag.expand_range, ag.EXPAND_RANGE_SQL),
]


@pytest.mark.parametrize("job,sql", AGG_CASES, ids=[c[0].__name__ for c in AGG_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_aggregates_match_reference(spark, sf001, odd, job, sql, folder):
    base = sf001 if folder == "sf0.01" else odd
    ok, diff = same_multiset(frame_rows(job(spark, base)), duck_rows(base, sql))
    assert ok, diff
