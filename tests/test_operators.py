from __future__ import annotations

import random

from pyspark.sql import functions as F

from adpulse.operators.cooldown import with_bursts
from adpulse.session import source_tag


def test_source_tags_differ_per_folder():
    assert source_tag("/data/a/sf0.01") != source_tag("/data/b/sf0.01")
    assert source_tag("/data/a/sf0.01/") == source_tag("/data/a/sf0.01")


def test_bursts_split_a_hot_user_at_pauses(spark):
    rng = random.Random(3)
    rows, t = [], 0
    # Made-up clicks for the test: one hot user (a third of the rows) whose clicks pause now and then, plus others.
    for i in range(3000):
        t += rng.choice([10, 200, 900, 1000, 1001, 5000]) if i % 3 == 0 else 0
        user = ("10.0.0.1", "hot") if i % 3 == 0 else (f"10.0.1.{i % 7}", f"u{i % 11}")
        rows.append((f"k{i}", "w", user[1], user[0], t + (i % 3) * rng.randrange(0, 50000)))
    df = spark.createDataFrame(rows, "kinesisId string, widgetId string, uid string, remoteAddr string, time bigint")
    got = {r["kinesisId"]: r["__burst"] for r in with_bursts(df).collect()}
    # Brute force: per user in time order, a burst starts when the previous click is over 1000 s back.
    by_user = {}
    for r in rows:
        by_user.setdefault((r[3], r[2]), []).append(r)
    want = {}
    for clicks in by_user.values():
        clicks.sort(key=lambda r: r[4])
        start, prev = None, None
        for r in clicks:
            if prev is None or r[4] - prev > 1000:
                start = r[4]
            want[r[0]] = start
            prev = r[4]
    assert got == want
    hot_bursts = {got[r[0]] for r in rows if r[2] == "hot"}
    assert len(hot_bursts) > 100
    assert df.where(F.col("uid") == "hot").count() == 1000


def test_bursts_carry_the_time_of_their_first_flagged_row(spark):
    # Made-up rows for the test: two bursts over several buckets, one without a flagged row, and a user without id.
    rows = [("a", 0, False), ("a", 900, None), ("a", 1800, True), ("a", 1900, True), ("a", 5000, False), (None, 3, True)]
    df = spark.createDataFrame(rows, "uid string, time bigint, sold boolean")
    got = {(r["uid"], r["time"]): (r["__burst"], r["__flagged"]) for r in with_bursts(df, user=["uid"], flag="sold").collect()}
    assert got == {**{("a", t): (0, 1800) for t in (0, 900, 1800, 1900)}, ("a", 5000): (5000, None), (None, 3): (3, 3)}


def test_command_line_runner_writes_a_job_result(spark, sf001, tmp_path):
    from adpulse.__main__ import main

    out = str(tmp_path / "out")
    main(["plans.pageviews.local_time_window_views", sf001, "--out", out, "--format", "json",
          "--param", "start=2016-04-29 08:00:00", "--param", "end=2016-05-01 20:00:00", "--param", "zone=Asia/Singapore"])
    written = spark.read.json(out)
    assert set(written.columns) == {"window_start", "window_end", "hour", "views"}
    assert written.count() > 0
    assert written.select("window_start").distinct().first()[0] == 1461888000


def test_upsert_matches_null_and_struct_keys(spark, tmp_path):
    from adpulse.operators.upsert import upsert_partitions

    schema = "hour bigint, w string, os struct<family:string>, n bigint"
    path = str(tmp_path / "t")
    first = [(1, "a", None, 1), (1, None, ("x",), 2), (1, "b", (None,), 3), (2, "a", None, 4)]
    upsert_partitions(spark, spark.createDataFrame(first, schema), path, ["hour", "w", "os"], ["hour"])
    # Same keys with new counts in hour 1, one new key; hour 2 is not touched.
    second = [(1, "a", None, 10), (1, None, ("x",), 20), (1, "c", None, 30)]
    upsert_partitions(spark, spark.createDataFrame(second, schema), path, ["hour", "w", "os"], ["hour"])
    got = sorted(
        ((r["hour"], r["w"], None if r["os"] is None else tuple(r["os"]), r["n"])
         for r in spark.read.schema(schema).parquet(path).collect()),
        key=repr,
    )
    want = sorted(
        [(1, "a", None, 10), (1, None, ("x",), 20), (1, "b", (None,), 3), (1, "c", None, 30), (2, "a", None, 4)],
        key=repr,
    )
    assert got == want
