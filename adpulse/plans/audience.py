"""Reports that join whole logs: engagement and coverage of widgets, referrals,
retention and sessions of users, declared click-throughs, and sales.

Logs are reduced to one row a key before they are joined, so a widget or user
with a large share of all rows brings a single row into the join.  Left, full,
anti and semi joins keep what the other side lacks, and no side is marked for
broadcast: adaptive execution decides from measured sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.columns import utc_day_string
from adpulse.operators.cooldown import with_bursts
from adpulse.plans.interactions import is_click_through
from adpulse.plans.pageviews import distinct_documents
from adpulse.sources.tables import load

SESSION_PAUSE = 1800


def _codes(spark: SparkSession, base: str) -> DataFrame:
    """Every widget code of either catalog once."""
    both = load(spark, base, "ad_widgets").select("code").union(load(spark, base, "display_widgets").select("code"))
    return both.where(F.col("code").isNotNull()).distinct()


def widget_daily_views(spark: SparkSession, base: str) -> DataFrame:
    """On-time views of every catalogued widget on every day of the log, 0 where there are none."""
    on_time = load(spark, base, "page_views").where((F.col("delayed") == 0) & F.col("time").isNotNull())
    views = distinct_documents(on_time.select("_id", "widgetId", utc_day_string("time").alias("day")))
    counts = views.groupBy("widgetId", "day").agg(F.count(F.lit(1)).alias("views"))
    # One array with a date for each day of the log, met by every widget.
    days = counts.agg(F.array_sort(F.collect_set("day")).alias("days"))
    grid = _codes(spark, base).join(F.broadcast(days)).select(F.col("code").alias("widgetId"), F.explode("days").alias("day"))
    return grid.join(counts, ["widgetId", "day"], "left").fillna({"views": 0}).select("widgetId", "day", "views")


def unknown_widget_report(spark: SparkSession, base: str) -> DataFrame:
    """Views of widget ids that no catalog lists, with the code each id probably means."""
    views = distinct_documents(load(spark, base, "page_views").select("_id", "widgetId", "time"))
    seen = views.groupBy("widgetId").agg(F.count(F.lit(1)).alias("views"), F.min("time").alias("first_seen"), F.max("time").alias("last_seen"))
    codes = _codes(spark, base)
    unknown = seen.join(codes, seen["widgetId"] == codes["code"], "left_anti")

    def folded(c: str) -> Column:
        return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))

    likely = codes.groupBy(folded("code").alias("folded")).agg(F.min("code").alias("likely_code"))
    return unknown.join(likely, folded("widgetId") == F.col("folded"), "left").drop("folded")


def defined_clickthroughs(spark: SparkSession, base: str) -> DataFrame:
    """Interactions that a definition declares to be click-throughs, whatever their own flag says."""
    i = load(spark, base, "interactions").select(
        "kinesisId", "widgetId", "trigger", "object", "response", "uid", "time", F.col("extras.clickthrough").alias("flagged")
    )
    d = load(spark, base, "interaction_defs").where("clickthrough")
    same = (F.col("widgetId") == d["code"]) & (i["trigger"] == d["trigger"]) & (i["object"] == d["object"]) & (i["response"] == d["response"])
    return i.distinct().join(d, same, "left_semi").select("kinesisId", "widgetId", "trigger", "uid", "time", "flagged")


def site_of(address: str) -> Column:
    """The lower-case host of an address, without login and port; NULL if it has none."""
    host = F.regexp_extract(address, r"^(?s:.*?)://([^/?#]*)", 1)
    host = F.regexp_replace(F.regexp_replace(host, r"^(?s:.*)@", ""), r":[0-9]+$", "")
    return F.when(host != "", F.lower(host))


def site_referrals(spark: SparkSession, base: str) -> DataFrame:
    """Where the views of each site come from, and the share of each source."""
    views = distinct_documents(load(spark, base, "page_views").select("_id", "uid", site_of("url").alias("site"), site_of("referer").alias("from_site")))
    pairs = views.groupBy("site", "from_site").agg(F.count(F.lit(1)).alias("views"), F.countDistinct("uid").alias("viewers"))
    totals = pairs.groupBy(F.col("site").alias("of")).agg(F.sum("views").alias("all"))
    return pairs.join(totals, F.col("site").eqNullSafe(F.col("of"))).select("site", "from_site", "views", "viewers", (F.col("views") / F.col("all")).alias("share"))


def viewer_retention(spark: SparkSession, base: str) -> DataFrame:
    """For users first seen on a day, how many came back on each later day."""
    day = F.date_from_unix_date(F.floor(F.col("time") / 86400).cast("int"))
    views = load(spark, base, "page_views").where(F.col("uid").isNotNull() & F.col("time").isNotNull())
    # At most one entry a user for each day of the log.
    users = views.groupBy("uid").agg(F.collect_set(day).alias("days")).select(F.array_min("days").alias("first"), F.explode("days").alias("day"))
    counts = users.groupBy("first", F.datediff("day", "first").alias("day_number")).agg(F.count(F.lit(1)).alias("users"))
    sizes = counts.where("day_number = 0").select("first", F.col("users").alias("cohort_users"))
    return counts.join(sizes, "first").select(
        F.date_format("first", "yyyy-MM-dd").alias("cohort"), "day_number", "users", "cohort_users", (F.col("users") / F.col("cohort_users")).alias("retention")
    )


def widget_engagement(spark: SparkSession, base: str) -> DataFrame:
    """Views, interactions and click rate of every widget that either log knows."""
    views = distinct_documents(load(spark, base, "page_views").select("_id", "widgetId")).groupBy("widgetId").agg(F.count(F.lit(1)).alias("views"))
    acts = load(spark, base, "interactions").select("kinesisId", F.col("widgetId").alias("acted"), F.coalesce(is_click_through(), F.lit(False)).alias("click"))
    acts = acts.distinct().groupBy("acted").agg(F.count(F.lit(1)).alias("interactions"), F.count_if("click").alias("clicks"))
    # NULL is one id: a flag tells which side has a row.
    joined = views.withColumn("__v", F.lit(True)).join(acts, F.col("widgetId").eqNullSafe(F.col("acted")), "full")
    joined = joined.withColumn("widgetId", F.when(F.col("__v"), F.col("widgetId")).otherwise(F.col("acted"))).fillna(0, ["views", "interactions", "clicks"])
    return joined.select("widgetId", "views", "interactions", "clicks", F.when(F.col("views") > 0, F.col("clicks") / F.col("views")).alias("click_rate"))


def interaction_sessions(spark: SparkSession, base: str, pause: int = SESSION_PAUSE) -> DataFrame:
    """Each user's interactions in sessions that a pause over ``pause`` seconds ends."""
    rows = load(spark, base, "interactions").select("kinesisId", "remoteAddr", "uid", "time", "widgetId", F.coalesce(is_click_through(), F.lit(False)).alias("click"))
    held = with_bursts(rows.distinct(), pause, flag="click")
    before = F.count_if(F.col("time") < F.col("__flagged"))
    sessions = held.groupBy("__user", "__burst").agg(
        F.max("time").alias("session_end"),
        F.count(F.lit(1)).alias("interactions"),
        F.countDistinct("widgetId").alias("widgets"),
        F.count_if("click").alias("clicks"),
        F.when(F.min("__flagged").isNotNull(), before).alias("before_click"),
    )
    return sessions.select("__user.remoteAddr", "__user.uid", F.col("__burst").alias("session_start"), "session_end", "interactions", "widgets", "clicks", "before_click")


def sales_report(spark: SparkSession, base: str) -> DataFrame:
    """Sales per customer nation, product type and year; sales whose order, customer or product is missing stay."""

    def one(table: str, key: str, *columns: str) -> DataFrame:
        """One row a key, so that a repeated row never repeats a sale."""
        rows = load(spark, base, table).where(F.col(key).isNotNull())
        least = F.min(F.struct(*columns)).alias("__row")
        return rows.groupBy(key).agg(least).select(key, *(F.col(f"__row.{c}").alias(c) for c in columns))

    lines = load(spark, base, "lineitem").select("l_orderkey", "l_partkey", "l_extendedprice")
    sold = (
        lines.join(one("orders", "o_orderkey", "o_custkey", "o_orderdate"), F.col("l_orderkey") == F.col("o_orderkey"), "left")
        .join(one("customer", "c_custkey", "c_nationkey"), F.col("o_custkey") == F.col("c_custkey"), "left")
        .join(one("nation", "n_nationkey", "n_name"), F.col("c_nationkey") == F.col("n_nationkey"), "left")
        .join(one("part", "p_partkey", "p_type"), F.col("l_partkey") == F.col("p_partkey"), "left")
    )
    return sold.groupBy(F.col("n_name").alias("nation"), F.col("p_type").alias("product_type"), F.year("o_orderdate").alias("year")).agg(
        F.countDistinct("l_orderkey").alias("orders"), F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("l_extendedprice"), F.lit(0.0)).cast("double").alias("sales")
    )


# ---------------------------------------------------------------- reference SQL

_CODES = "(SELECT code FROM ad_widgets WHERE code IS NOT NULL UNION SELECT code FROM display_widgets WHERE code IS NOT NULL)"

WIDGET_DAILY_VIEWS_SQL = f"""
WITH v AS (SELECT DISTINCT _id, widgetId, strftime(make_timestamp(time * 1000000), '%Y-%m-%d') AS day
           FROM page_views WHERE delayed = 0 AND time IS NOT NULL)
SELECT c.code, d.day, (SELECT count(*) FROM v WHERE v.widgetId = c.code AND v.day = d.day)
FROM {_CODES} c, (SELECT DISTINCT day FROM v) d
"""

UNKNOWN_WIDGET_REPORT_SQL = rf"""
WITH v AS (SELECT DISTINCT _id, widgetId, time FROM page_views), c AS {_CODES}
SELECT widgetId, count(*), min(time), max(time),
       (SELECT min(code) FROM c WHERE lower(regexp_replace(code, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(widgetId, '^\s+|\s+$', '', 'g')))
FROM v WHERE widgetId IS NULL OR widgetId NOT IN (SELECT code FROM c) GROUP BY widgetId
"""

DEFINED_CLICKTHROUGHS_SQL = """
SELECT DISTINCT kinesisId, widgetId, trigger, uid, time, extras.clickthrough FROM interactions i
WHERE EXISTS (SELECT 1 FROM interaction_defs d WHERE d.clickthrough AND d.code = i.widgetId AND d.trigger = i.trigger
              AND d.object = i.object AND d.response = i.response)
"""

WIDGET_ENGAGEMENT_SQL = """
WITH v AS (SELECT widgetId, count(DISTINCT _id) AS views FROM page_views GROUP BY widgetId),
i AS (SELECT widgetId, count(DISTINCT kinesisId) AS n,
             count(DISTINCT CASE WHEN trigger = 'click' AND extras.clickthrough THEN kinesisId END) AS clicks
      FROM interactions GROUP BY widgetId),
ids AS (SELECT widgetId FROM v UNION SELECT widgetId FROM i)
SELECT ids.widgetId, coalesce(views, 0), coalesce(n, 0), coalesce(clicks, 0), coalesce(clicks, 0) / nullif(views, 0)
FROM ids LEFT JOIN v ON ids.widgetId IS NOT DISTINCT FROM v.widgetId LEFT JOIN i ON ids.widgetId IS NOT DISTINCT FROM i.widgetId
"""

VIEWER_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT uid, time // 86400 AS day FROM page_views WHERE uid IS NOT NULL AND time IS NOT NULL),
f AS (SELECT uid, min(day) AS first FROM d GROUP BY uid),
n AS (SELECT first, count(*) AS size FROM f GROUP BY first)
SELECT strftime(make_timestamp(first * 86400000000), '%Y-%m-%d'), day - first, count(*), any_value(size), count(*) / any_value(size)
FROM d JOIN f USING (uid) JOIN n USING (first) GROUP BY first, day
"""

INTERACTION_SESSIONS_SQL = f"""
WITH r AS (SELECT DISTINCT kinesisId, remoteAddr, uid, time, widgetId, coalesce(trigger = 'click' AND extras.clickthrough, false) AS click
           FROM interactions WHERE time IS NOT NULL),
g AS (SELECT *, time - lag(time) OVER (PARTITION BY remoteAddr, uid ORDER BY time) > {SESSION_PAUSE} AS gap FROM r),
s AS (SELECT *, count(*) FILTER (gap) OVER (PARTITION BY remoteAddr, uid ORDER BY time) AS session FROM g),
c AS (SELECT *, min(CASE WHEN click THEN time END) OVER (PARTITION BY remoteAddr, uid, session) AS first_click FROM s)
SELECT remoteAddr, uid, min(time), max(time), count(*), count(DISTINCT widgetId), count(*) FILTER (click),
       CASE WHEN any_value(first_click) IS NOT NULL THEN count(*) FILTER (time < first_click) END
FROM c GROUP BY remoteAddr, uid, session
"""

SALES_REPORT_SQL = """
WITH o AS (SELECT DISTINCT o_orderkey, o_custkey, o_orderdate FROM orders), c AS (SELECT DISTINCT c_custkey, c_nationkey FROM customer),
n AS (SELECT DISTINCT n_nationkey, n_name FROM nation), p AS (SELECT DISTINCT p_partkey, p_type FROM part)
SELECT n_name, p_type, year(o_orderdate), count(DISTINCT l_orderkey), count(*), coalesce(sum(l_extendedprice), 0)
FROM lineitem LEFT JOIN o ON l_orderkey = o_orderkey LEFT JOIN c ON o_custkey = c_custkey
LEFT JOIN n ON c_nationkey = n_nationkey LEFT JOIN p ON l_partkey = p_partkey GROUP BY 1, 2, 3
"""
