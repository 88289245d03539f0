from __future__ import annotations

import pytest
from duck import duck_rows
from pyspark.sql import functions as F

from adpulse.plans import audience as au
from adpulse.testing import frame_rows, same_multiset

CASES = [
    (au.widget_daily_views, au.WIDGET_DAILY_VIEWS_SQL),
    (au.unknown_widget_report, au.UNKNOWN_WIDGET_REPORT_SQL),
    (au.defined_clickthroughs, au.DEFINED_CLICKTHROUGHS_SQL),
    (au.widget_engagement, au.WIDGET_ENGAGEMENT_SQL),
    (au.viewer_retention, au.VIEWER_RETENTION_SQL),
    (au.interaction_sessions, au.INTERACTION_SESSIONS_SQL),
    (au.sales_report, au.SALES_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, sf001, job, sql):
    ok, diff = same_multiset(frame_rows(job(spark, sf001), 4), [tuple(round(v, 4) if isinstance(v, float) else v for v in r) for r in duck_rows(sf001, sql)])
    assert ok, diff


def test_joins_keep_null_and_unmatched_keys(spark, tmp_path):
    # Made-up logs for the test: NULL ids on both sides, and ids that one side lacks.
    views = [("a", "w"), ("b", None), ("b", None), ("c", "only-viewed")]
    acts = [("1", "w", "click", True), ("2", None, "click", False), ("3", "only-acted", "x", None)]
    spark.createDataFrame(views, "_id string, widgetId string").write.parquet(str(tmp_path / "page_views.parquet"))
    i = spark.createDataFrame(acts, "kinesisId string, widgetId string, trigger string, c boolean")
    i.select("kinesisId", "widgetId", "trigger", F.struct(F.col("c").alias("clickthrough")).alias("extras")).write.parquet(str(tmp_path / "interactions.parquet"))
    got = {r[0]: tuple(r)[1:] for r in au.widget_engagement(spark, str(tmp_path)).collect()}
    assert got == {"w": (1, 1, 1, 1.0), None: (1, 1, 0, 0.0), "only-viewed": (1, 0, 0, 0.0), "only-acted": (0, 1, 0, None)}


def test_site_of_addresses(spark):
    # Made-up addresses for the test.
    cases = {"http://LOCALHOST:80/a": "localhost", "https://u:p@Ex.org?x": "ex.org", "file:///x": None, "none": None, "x://a.b#c": "a.b", "": None}
    df = spark.createDataFrame([(k,) for k in cases], "a string")
    assert dict(df.select("a", au.site_of("a")).collect()) == cases
    assert df.where(F.col("a") == "none").select(au.site_of("a").isNull()).first()[0]


def test_sessions_of_odd_rows(spark, tmp_path):
    # Made-up interactions for the test: (id, address, user, second, widget, trigger, click-through flag).
    rows = [
        ("1", "a", "u", 0, "w", "view", None), ("2", "a", "u", 1800, "w", "click", True), ("3", "a", "u", 1800, None, "view", True),
        ("4", "a", "u", 3601, "v", "click", True), ("4", "a", "u", 3601, "v", "click", True), ("5", "a", "u", 3600, "v", "Click", True),
        ("6", "a", "u", 9000, None, "click", None), ("7", "a", "u", None, "w", "click", True), ("8", None, "u", -5, "w", "click", False),
        ("9", None, "u", 5, "x", "click", True), ("10", None, None, 7, "", None, True), ("11", "a", None, 7, "w", "click", True),
        ("12", None, None, 7, "w", "view", False), ("12", None, None, 9, "w", "view", False), (None, "b", "", 1, "w", "click", True),
    ]
    i = spark.createDataFrame(rows, "kinesisId string, remoteAddr string, uid string, time long, widgetId string, trigger string, c boolean")
    flagged = F.when(F.col("kinesisId") != "6", F.struct(F.col("c").alias("clickthrough"))).alias("extras")
    i.select("*", flagged).drop("c").write.parquet(str(tmp_path / "interactions.parquet"))
    got = frame_rows(au.interaction_sessions(spark, str(tmp_path)))
    ok, diff = same_multiset(got, duck_rows(str(tmp_path), au.INTERACTION_SESSIONS_SQL))
    assert ok, diff
    assert ("a", "u", 0, 3601, 5, 2, 2, 1) in got


def test_interactions_meet_their_session_in_one_join(spark, sf001):
    plan = au.interaction_sessions(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert sum("Join [" in line for line in plan.splitlines()) == 1
