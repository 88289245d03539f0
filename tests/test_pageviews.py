from __future__ import annotations

import pytest
from duck import duck_rows
from pyspark.sql import Observation
from pyspark.sql import functions as F

from adpulse.plans import pageviews as pv
from adpulse.testing import frame_rows, same_multiset

CASES = [
    (pv.valid_traffic_views, pv.VALID_TRAFFIC_VIEWS_SQL),
    (pv.widget_allow_list_views, pv.WIDGET_ALLOW_LIST_VIEWS_SQL),
    (pv.count_rows, pv.COUNT_ROWS_SQL),
    (pv.hourly_view_counts, pv.HOURLY_VIEW_COUNTS_SQL),
    (pv.group_sum, pv.GROUP_SUM_SQL),
    (pv.top_widgets_by_views, pv.TOP_WIDGETS_BY_VIEWS_SQL),
    (pv.late_view_share, pv.LATE_VIEW_SHARE_SQL),
    (pv.observed_total, pv.OBSERVED_TOTAL_SQL),
    (pv.sql_on_parquet_path, pv.SQL_ON_PARQUET_PATH_SQL),
    (pv.time_partition_names, pv.TIME_PARTITION_NAMES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference(spark, sf001, odd, job, sql, folder):
    base = sf001 if folder == "sf0.01" else odd
    ok, diff = same_multiset(frame_rows(job(spark, base)), duck_rows(base, sql))
    assert ok, diff


def test_local_window(spark, sf001):
    out = pv.local_time_window_views(spark, sf001, "2016-04-29 08:00:00", "2016-05-01 20:00:00", "Asia/Singapore")
    ok, diff = same_multiset(frame_rows(out), duck_rows(sf001, pv.LOCAL_TIME_WINDOW_VIEWS_SQL))
    assert ok, diff


def test_unique_viewers_within_error(spark, sf001):
    est = {(r[0], r[1]): (r[2], r[3]) for r in pv.unique_viewers_hourly(spark, sf001).collect()}
    exact = duck_rows(
        sf001,
        "SELECT widgetId, time - time % 3600, count(DISTINCT uid), count(DISTINCT _id) FROM page_views"
        " WHERE delayed = 0 GROUP BY ALL",
    )
    assert len(est) == len(exact)
    for w, h, users, views in exact:
        got_users, got_views = est[(w, h)]
        assert got_views == views
        assert abs(got_users - users) <= 0.05 * users + 1


def test_daily_unique_viewers_within_error(spark, sf001):
    est = {(r[0], r[1]): (r[2], r[3]) for r in pv.daily_unique_viewers(spark, sf001).collect()}
    exact = duck_rows(
        sf001,
        "SELECT widgetId, strftime(make_timestamp(time * 1000000), '%Y-%m-%d'), count(DISTINCT uid),"
        " count(DISTINCT _id) FROM page_views WHERE delayed = 0 GROUP BY ALL",
    )
    assert len(est) == len(exact)
    for w, day, users, views in exact:
        got_users, got_views = est[(w, day)]
        assert got_views == views
        assert abs(got_users - users) <= 0.05 * users + 1


def test_viewer_sketch_table_merges_over_days(spark, sf001, tmp_path):
    path = str(tmp_path / "sketches")
    n = pv.viewer_sketch_table(spark, sf001, path).count()
    assert n == pv.unique_viewers_hourly(spark, sf001).count()
    # A rerun replaces the same days with the same sketches.
    assert pv.viewer_sketch_table(spark, sf001, path).count() == n
    stored = spark.read.parquet(path)
    days = sorted(r[0] for r in stored.select("day").distinct().collect())
    span = {r[0]: (r[1], r[2]) for r in pv.unique_viewers_between(stored, days[0], days[-1]).collect()}
    exact = duck_rows(
        sf001,
        "SELECT widgetId, count(DISTINCT uid), count(DISTINCT _id) FROM page_views WHERE delayed = 0 GROUP BY ALL",
    )
    assert len(span) == len(exact)
    for w, users, views in exact:
        got_users, got_views = span[w]
        assert got_views == views
        assert abs(got_users - users) <= 0.05 * users + 1


def test_observed_total_is_collected_in_the_same_run(spark, sf001):
    obs = Observation("views_total")
    out = pv.observed_total(spark, sf001, obs)
    rows = out.collect()
    assert obs.get["total"] == sum(r["views"] for r in rows) == spark.read.parquet(f"{sf001}/page_views.parquet").count()


def test_ingest_is_idempotent_and_prunes(spark, sf001, tmp_path):
    log = str(tmp_path / "log")
    first = pv.pageview_hour_ingest(spark, sf001, log)
    n = first.count()
    ok, diff = same_multiset(frame_rows(first), duck_rows(sf001, pv.PAGEVIEW_HOUR_INGEST_SQL))
    assert ok, diff
    assert pv.pageview_hour_ingest(spark, sf001, log).count() == n
    quarantine = spark.read.parquet(log + "_quarantine")
    assert quarantine.where(F.col("time").isNotNull()).count() == 0
    scan = pv.hour_range_scan(spark, sf001, 1461888000, 1461974400, log)
    ok, diff = same_multiset(frame_rows(scan), duck_rows(sf001, pv.HOUR_RANGE_SCAN_SQL))
    assert ok, diff
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "hour" in plan
    assert pv.hour_range_scan(spark, sf001, 1461974400, 1461888000, log).count() == 0
    with pytest.raises(ValueError):
        pv.hour_range_scan(spark, sf001, 1461888001, 1461974400, log)


@pytest.mark.parametrize("fmt", ["json", "parquet"])
def test_export_round_trip(spark, odd, tmp_path, fmt):
    path = str(tmp_path / f"export_{fmt}")
    src = spark.read.parquet(f"{odd}/page_views.parquet")
    pv.pageview_export(spark, odd, path, fmt)
    back = pv.pageview_export(spark, odd, path, fmt)
    ok, diff = same_multiset(frame_rows(back), frame_rows(src))
    assert ok, diff


def test_hour_bucket_and_partition_names_hand_cases(spark, tmp_path):
    from adpulse.functions.columns import hour_bucket
    from adpulse.sources.tables import PAGE_VIEW_SCHEMA

    df = spark.createDataFrame([(1460163599,), (-1,), (-3601,), (None,)], "t bigint")
    assert [r[0] for r in df.select(hour_bucket("t")).collect()] == [1460160000, 0, -3600, None]
    # A made-up page view at 2016-04-09 01:00 UTC, stored as a one-row table folder.
    base = str(tmp_path / "tables")
    row = [("id1", "w", None, None, None, 1460163599, None, None, 0, None, None, None, None)]
    spark.createDataFrame(row, PAGE_VIEW_SCHEMA).write.parquet(f"{base}/page_views.parquet")
    names = pv.time_partition_names(spark, base).collect()
    assert [tuple(r) for r in names] == [(1460160000, "analytics_04_2016", "pageview_09_1460160000", "brand_display_04_2016")]


def test_log_and_quarantine_take_views_that_arrive_later(spark, sf0001, tmp_path):
    raw = spark.read.parquet(f"{sf0001}/page_views.parquet").where(F.col("_id").isNotNull()).dropDuplicates(["_id"])
    early, late = raw.where(F.crc32("_id") % 2 == 0), raw.where(F.crc32("_id") % 2 == 1)
    # Some times are removed for the test, to fill the quarantine.
    untimed = F.when(F.crc32("_id") % 7 > 0, F.col("time"))
    log, bad = str(tmp_path / "log"), str(tmp_path / "bad")
    for part in (early, late, late):
        stored, held = pv.ingest_pageviews(spark, part.withColumn("time", untimed), log, bad)
    want = raw.select(untimed.isNull().alias("bad")).groupBy("bad").count().collect()
    assert {r["bad"]: r["count"] for r in want} == {False: stored.count(), True: held.count()}


def test_a_second_ingest_reads_only_new_files(spark, sf0001, tmp_path, monkeypatch):
    views = spark.read.parquet(f"{sf0001}/page_views.parquet")
    folder, log, seen = tmp_path / "tables", str(tmp_path / "log"), []
    ingest = pv.ingest_pageviews

    def counted(spark, batch, *paths):
        seen.append(batch.count())
        return ingest(spark, batch, *paths)

    monkeypatch.setattr(pv, "ingest_pageviews", counted)
    first, later = views.where("time % 2 = 0"), views.where("time % 2 = 1").limit(50)
    first.write.parquet(str(folder / "page_views.parquet"))
    n = pv.pageview_hour_ingest(spark, str(folder), log).count()
    assert n == first.distinct().count() and sum(seen) == first.count()
    seen.clear()
    assert pv.pageview_hour_ingest(spark, str(folder), log).count() == n and not seen
    later.write.mode("append").parquet(str(folder / "page_views.parquet"))
    assert pv.pageview_hour_ingest(spark, str(folder), log).count() == n + later.distinct().count()
    assert sum(seen) == later.count()


def test_repeated_views_without_a_time_are_held_once(spark, sf0001, tmp_path):
    one = spark.read.parquet(f"{sf0001}/page_views.parquet").limit(1).withColumn("time", F.lit(None).cast("long"))
    _, held = pv.ingest_pageviews(spark, one.union(one), str(tmp_path / "log"), str(tmp_path / "held"))
    assert held.count() == 1


def test_filing_moves_documents_once(spark, tmp_path):
    """Made-up documents in two hours, some stored twice."""
    rows = [(f"d{i}", 1462057200 + 3600 * (i % 2), "u" * i) for i in [*range(20), *range(5)]]
    views = spark.createDataFrame(rows, "_id string, time long, url string")
    for name in set(pv.PAGE_VIEW_COLUMNS) - set(views.columns):
        views = views.withColumn(name, F.lit(None).cast(pv.LOG_SCHEMA[name].dataType))
    filed = views.select("*", F.lit("2016-04").alias("month"), F.col("time").alias("hour"))
    dealt = pv.documents_by_hour(filed)
    assert dealt._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    log = str(tmp_path / "log")
    for _ in range(2):
        stored, _ = pv.ingest_pageviews(spark, views, log, log + "_quarantine")
        assert sorted((r["_id"], r["time"], r["url"]) for r in stored.collect()) == sorted(set(rows))
