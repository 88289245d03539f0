from __future__ import annotations

import random

import pytest
from duck import duck_rows
from pyspark.sql import functions as F

from adpulse.operators.cooldown import cooldown
from adpulse.plans import interactions as ia
from adpulse.testing import frame_rows, same_multiset


def check(df, base, sql):
    ok, diff = same_multiset(frame_rows(df), duck_rows(base, sql))
    assert ok, diff


CASES = [
    (ia.split_clicks, ia.SPLIT_CLICKS_SQL),
    (ia.bot_ip_list, ia.BOT_IP_LIST_SQL),
    (ia.is_valid_ip_job, ia.IS_VALID_IP_SQL),
    (ia.drop_bot_clicks, ia.DROP_BOT_CLICKS_SQL),
    (ia.keep_singleton_clicks, ia.KEEP_SINGLETON_CLICKS_SQL),
    (ia.click_cooldown, ia.CLICK_COOLDOWN_SQL),
    (ia.click_cleaning_by_widget, ia.CLICK_CLEANING_BY_WIDGET_SQL),
    (ia.hourly_click_report, ia.HOURLY_CLICK_REPORT_SQL),
    (ia.cleaning_funnel_by_day, ia.CLEANING_FUNNEL_BY_DAY_SQL),
    (ia.bot_traffic_share, ia.BOT_TRAFFIC_SHARE_SQL),
    (ia.forwarded_bot_share, ia.FORWARDED_BOT_SHARE_SQL),
    (ia.interaction_time_window, ia.INTERACTION_TIME_WINDOW_SQL),
    (ia.clickthrough_flag_filter, ia.CLICKTHROUGH_FLAG_FILTER_SQL),
    (ia.widget_in_list, ia.WIDGET_IN_LIST_SQL),
    (ia.interaction_set_fields, ia.INTERACTION_SET_FIELDS_SQL),
    (ia.group_count, ia.GROUP_COUNT_SQL),
    (ia.interaction_counts, ia.INTERACTION_COUNTS_SQL),
    (ia.interaction_counts_by_adunit, ia.INTERACTION_COUNTS_BY_ADUNIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, sf001, job, sql):
    check(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES[:8], ids=[c[0].__name__ for c in CASES[:8]])
def test_odd_rows_match_reference(spark, odd, job, sql):
    check(job(spark, odd), odd, sql)


def test_cleaning_and_funnel(spark, sf001, tmp_path):
    out = str(tmp_path / "clean")
    cleaned, funnel = ia.run_click_cleaning(
        spark, spark.read.parquet(f"{sf001}/interactions.parquet"), spark.read.parquet(f"{sf001}/crawler_ips.parquet"), out
    )
    check(cleaned, sf001, ia.CLICK_CLEANING_SQL)
    check(funnel, sf001, ia.CLEANING_FUNNEL_SQL)
    stages = [r[0] for r in funnel.collect()]
    assert stages == ia.FUNNEL_STAGES


def test_cleaning_on_odd_rows(spark, odd, tmp_path):
    out = str(tmp_path / "clean")
    cleaned, funnel = ia.run_click_cleaning(
        spark, spark.read.parquet(f"{odd}/interactions.parquet"), spark.read.parquet(f"{odd}/crawler_ips.parquet"), out
    )
    check(cleaned, odd, ia.CLICK_CLEANING_SQL)
    check(funnel, odd, ia.CLEANING_FUNNEL_SQL)


def _sequential(rows, gap):
    """Plain loop: per (addr, uid) in (time, widget, id) order, NULL first."""
    groups = {}
    for r in rows:
        groups.setdefault((r[3], r[2]), []).append(r)
    kept = []
    for g in groups.values():
        g.sort(key=lambda r: ((r[4] is not None, r[4] or 0), (r[1] is not None, r[1] or ""), r[0]))
        last, any_kept = None, False
        for i, r in enumerate(g):
            t = r[4]
            if t is None:
                if i == 0:
                    kept.append(r)
                    any_kept = True
                continue
            if last is None or t - last > gap:
                kept.append(r)
                last = t
            any_kept = True
    return kept


SCHEMA = "kinesisId string, widgetId string, uid string, remoteAddr string, time bigint"


def test_cooldown_hand_cases(spark):
    # Made-up clicks and addresses for the test.
    rows = [
        ("a", "w", "u", "1.1.1.1", 0),
        ("b", "w", "u", "1.1.1.1", 600),
        ("c", "w", "u", "1.1.1.1", 1200),
        ("d", "w", "v", "1.1.1.1", 0),
        ("e", "w", "v", "1.1.1.1", 1000),
        ("f", "w", "v", "1.1.1.1", 1001),
    ]
    out = cooldown(spark.createDataFrame(rows, SCHEMA)).select("kinesisId").collect()
    assert sorted(r[0] for r in out) == ["a", "c", "d", "f"]


@pytest.mark.parametrize("batch", [3, 10000])
def test_cooldown_equals_sequential_loop(spark, batch):
    rng = random.Random(7)
    rows = []
    # Made-up users and addresses for the test, one of them hot.
    users = [("10.0.0.1", "hot"), (None, "u1"), ("10.0.0.2", None), (None, None), ("10.0.0.3", "u3")]
    for i in range(1500):
        addr, uid = users[0] if rng.random() < 0.4 else rng.choice(users)
        t = None if rng.random() < 0.02 else rng.randrange(0, 40000) - 2000
        w = rng.choice(["w1", "w2", None])
        rows.append((f"k{i:05d}", w, uid, addr, t))
    # Exact repeats of a stored row (a replay) and two clicks in the same second.
    rows += [rows[10], rows[10], ("k99998", "w1", "u1", None, 500), ("k99999", "w2", "u1", None, 500)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    try:
        df = spark.createDataFrame(rows, SCHEMA).repartition(5)
        got = frame_rows(cooldown(df))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = [tuple(r) for r in _sequential(rows, 1000)]
    ok, diff = same_multiset(got, want)
    assert ok, diff


def test_singletons_drop_every_copy(spark):
    # Made-up clicks for the test.
    rows = [("a", "w", "u", "x", 1), ("b", "w", "u", "x", 1), ("c", "w", None, "x", 1), ("d", "w", None, "x", 2)]
    df = spark.createDataFrame(rows, SCHEMA)
    out = ia.keep_singletons(df).select("kinesisId").collect()
    assert sorted(r[0] for r in out) == ["c", "d"]


def test_bot_chain_and_null_address(spark):
    # Made-up addresses for the test, one of them after a tab.
    bots = spark.createDataFrame([("10.0.0.7",)], "ip string")
    rows = [("a", "w", "u", "10.0.0.7", 1), ("b", "w", "u", "1.2.3.4,\t10.0.0.7", 2), ("c", "w", "u", None, 3),
            ("d", "w", "u", "10.0.0.70", 4), ("e", "w", "u", "10.0.0.7", 5)]
    df = spark.createDataFrame(rows, SCHEMA)
    out = ia.drop_bots(df, bots).select("kinesisId").collect()
    assert sorted(r[0] for r in out) == ["c", "d"]
    flags = dict(ia.flag_bots(df, bots).select("kinesisId", "is_bot").collect())
    assert flags == {"a": True, "b": True, "c": False, "d": False, "e": True}


def test_valid_ip_examples(spark):
    from adpulse.functions.columns import is_valid_ip

    # Made-up address strings for the test, valid and invalid.
    vals = ["10.0.0.249", "10.0.0.256", "10.0.0.01", "::1", "0.0.0.0", "10.0.0.249\n",
            "fd00:929e:0ff1:5925:e10d:3d00:2033:42ae", "FD00:929E:0FF1:5925:E10D:3D00:2033:42AE"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = dict(df.select("v", is_valid_ip("v")).collect())
    assert got == {vals[0]: True, vals[1]: False, vals[2]: False, vals[3]: False, vals[4]: True, vals[5]: False,
                   vals[6]: True, vals[7]: False}


def test_placeholders(spark, sf001):
    out = ia.interaction_placeholders(spark, sf001)
    n_ids = spark.read.parquet(f"{sf001}/interactions.parquet").select("kinesisId").distinct().count()
    assert out.count() == n_ids + 1
    assert out.where(F.col("kinesisId") == "-1").count() == 1
    row = out.first()
    assert row["extras"]["clickthrough"] is False and row["extras"]["adunit"] == ""
    assert row["time"] is None and row["widgetId"] is None
    assert [f.name for f in out.schema.fields] == [f.name for f in spark.read.parquet(f"{sf001}/interactions.parquet").schema.fields]


def test_one_cleaning_job_leaves_the_other_result_readable(spark, sf0001):
    cleaned = ia.click_cleaning(spark, sf0001)
    ia.cleaning_funnel(spark, sf0001).collect()
    assert cleaned.count() > 0


def test_a_burst_without_end_folds_one_row_a_second(spark):
    # 40,000 clicks of one user without a pause, twenty in every second.
    rows = spark.range(40_000).selectExpr("'a' AS remoteAddr", "'u' AS uid", "1000 + id div 20 AS time", "'w' AS widgetId", "lpad(id, 6, '0') AS kinesisId")
    kept = sorted((r["time"], r["kinesisId"]) for r in cooldown(rows).collect())
    assert kept == [(1000, "000000"), (2001, "020020")]
    plan = cooldown(rows)._jdf.queryExecution().optimizedPlan().toString()
    fold = plan[plan.index("MapInArrow") :].split("\n\n")[0]
    assert "kinesisId" not in fold.split("Aggregate")[0]
