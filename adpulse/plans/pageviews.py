"""Jobs over the raw page-view log: filters, hourly counts, the hour-partitioned
log, exports and small reports.

The log is one table partitioned by UTC ``month`` and ``hour`` instead of a
database per month and a collection per hour; reading a range of hours is a
partition filter that Spark prunes at planning time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.functions.columns import (
    SECONDS_PER_HOUR,
    epoch_day,
    hour_bucket,
    is_valid_traffic,
    local_time_to_epoch,
    utc_day_string,
)
from adpulse.operators.joins import null_safe_anti_join
from adpulse.operators.upsert import read_if_exists
from adpulse.session import source_path
from adpulse.sources.streams import file_stream, run_available
from adpulse.sources.tables import LOG_SCHEMA, PAGE_VIEW_COLUMNS, PAGE_VIEW_SCHEMA, load, table_path

EXAMPLE_WIDGETS = ("bd_000_000000", "ad_000_000001")


def _views(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "page_views")


def distinct_documents(views: DataFrame) -> DataFrame:
    """One row per document ``_id``.

    Stored copies of a document are identical rows, so a hash ``distinct``
    over the selected columns (which must include ``_id``) keeps one copy and
    combines copies map-side before the shuffle.
    """
    return views.distinct()


# ---------------------------------------------------------------- filters


def valid_traffic_views(spark: SparkSession, base: str) -> DataFrame:
    """Page views with known os and device and a url that is not local or localhost."""
    return _views(spark, base).where(is_valid_traffic())


def widget_allow_list_views(spark: SparkSession, base: str, allow: Sequence[str] = EXAMPLE_WIDGETS) -> DataFrame:
    """Page views of the listed widget ids (exact match); an empty list keeps all."""
    views = _views(spark, base).select("_id", "widgetId", "time", "delayed")
    if not allow:
        return views
    return views.where(F.col("widgetId").isin(list(allow)))


# ---------------------------------------------------------------- counts


def count_rows(spark: SparkSession, base: str) -> DataFrame:
    """Number of page-view rows, repeats included."""
    return _views(spark, base).agg(F.count(F.lit(1)).alias("rows"))


def hourly_view_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per hour bucket (truncated toward zero); NULL time is one bucket."""
    return _views(spark, base).groupBy(hour_bucket("time").alias("hour")).agg(F.count(F.lit(1)).alias("views"))


def group_sum(spark: SparkSession, base: str) -> DataFrame:
    """Counts per (widget, hour, section) summed up to (widget, hour).

    ``sections`` is the number of distinct sections in the group, NULL
    counting as one value.
    """
    fine = (
        _views(spark, base)
        .groupBy("widgetId", hour_bucket("time").alias("hour"), "section")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return fine.groupBy("widgetId", "hour").agg(
        F.sum("n").alias("views"), F.count(F.lit(1)).alias("sections")
    )


def viewer_sketches(views: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per widget and hour: an HLL sketch of the users and the exact view count.

    Sketches (Apache DataSketches HLL, about 0.8% error at ``lg_k`` 14) stay
    small for small groups, merge map-side, and can be stored and merged
    again later (``hll_union_agg``) for days or weeks without rereading views.
    """
    return views.groupBy("widgetId", hour_bucket("time").alias("hour")).agg(
        F.hll_sketch_agg("uid", lg_k).alias("users"),
        F.count(F.lit(1)).alias("views"),
    )


def daily_viewers_from_sketches(sketches: DataFrame) -> DataFrame:
    """Merge hourly viewer sketches into UTC days: distinct users and views per widget and day.

    Works on the small table of hourly sketches, so a month of days costs a
    pass over sketches, not over views.
    """
    by_day = sketches.groupBy("widgetId", utc_day_string("hour").alias("day")).agg(
        F.hll_union_agg("users").alias("users"), F.sum("views").alias("views")
    )
    return by_day.select("widgetId", "day", F.hll_sketch_estimate("users").alias("viewers"), "views")


def daily_unique_viewers(spark: SparkSession, base: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct users per widget and UTC day from merged hourly sketches."""
    views = distinct_documents(_views(spark, base).where(F.col("delayed") == 0).select("_id", "widgetId", "time", "uid"))
    return daily_viewers_from_sketches(viewer_sketches(views, lg_k))


def write_viewer_sketches(spark: SparkSession, views: DataFrame, path: str, lg_k: int = 14) -> DataFrame:
    """Store hourly viewer sketches in a table partitioned by UTC ``day``.

    Days present in ``views`` are replaced as whole partitions (dynamic
    overwrite), other days stay; rerunning for the same views rewrites the
    same sketches.  Returns the stored table.
    """
    sketches = viewer_sketches(distinct_documents(views), lg_k).withColumn("day", utc_day_string("hour"))
    (
        sketches.hint("rebalance", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )
    return spark.read.schema(sketches.schema).parquet(path)


def unique_viewers_between(sketches: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Distinct users per widget over the days ``first_day..last_day`` from stored sketches.

    Reads only the partitions of those days and merges their sketches.
    """
    days = sketches.where((F.col("day") >= first_day) & (F.col("day") <= last_day))
    merged = days.groupBy("widgetId").agg(F.hll_union_agg("users").alias("users"), F.sum("views").alias("views"))
    return merged.select("widgetId", F.hll_sketch_estimate("users").alias("viewers"), "views")


def viewer_sketch_table(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Store the hourly viewer sketches of on-time views; return each hour's estimate."""
    path = path or source_path(spark, base, "viewer_sketches")
    views = _views(spark, base).where(F.col("delayed") == 0).select("_id", "widgetId", "time", "uid")
    stored = write_viewer_sketches(spark, views, path)
    return stored.select("widgetId", "day", "hour", F.hll_sketch_estimate("users").alias("viewers"), "views")


def unique_viewers_hourly(spark: SparkSession, base: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct users per widget and hour, with exact view counts."""
    views = distinct_documents(_views(spark, base).where(F.col("delayed") == 0).select("_id", "widgetId", "time", "uid"))
    sketches = viewer_sketches(views, lg_k)
    return sketches.select("widgetId", "hour", F.hll_sketch_estimate("users").alias("viewers"), "views")


def top_widgets_by_views(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` widget ids with most on-time views; ties by id in binary order."""
    views = distinct_documents(
        _views(spark, base).where((F.col("delayed") == 0) & F.col("widgetId").isNotNull()).select("_id", "widgetId")
    )
    counts = views.groupBy("widgetId").agg(F.count(F.lit(1)).alias("views"))
    top = counts.orderBy(F.desc("views"), F.asc("widgetId")).limit(k)
    # At most k rows reach this window.
    rank = F.row_number().over(Window.orderBy(F.desc("views"), F.asc("widgetId")))
    return top.select(rank.cast("int").alias("rank"), "widgetId", "views")


def late_view_share(spark: SparkSession, base: str) -> DataFrame:
    """Per hour: documents, late ones, ones of unknown delay, and the late share."""
    views = distinct_documents(_views(spark, base).where(F.col("time").isNotNull()).select("_id", "time", "delayed"))
    out = views.groupBy(hour_bucket("time").alias("hour")).agg(
        F.count(F.lit(1)).alias("views"),
        F.count_if(F.col("delayed") == 1).alias("late"),
        F.count_if(F.col("delayed").isNull()).alias("unknown"),
    )
    return out.withColumn("late_share", F.col("late") / F.col("views"))


def views_per_widget(views: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Rows per widget; with an ``Observation`` the grand total is collected too.

    The total is summed from the result's own rows while the same job runs, so it
    needs no second pass, and work repeated before the shuffle is not counted twice.
    """
    counts = views.groupBy("widgetId").agg(F.count(F.lit(1)).alias("views"))
    return counts if observation is None else counts.observe(observation, F.coalesce(F.sum("views"), F.lit(0)).alias("total"))


def observed_total(spark: SparkSession, base: str, observation: Observation | None = None) -> DataFrame:
    """Views per widget; pass an ``Observation`` to read the total afterwards."""
    return views_per_widget(_views(spark, base), observation or Observation("page_view_total"))


def sql_on_parquet_path(spark: SparkSession, base: str) -> DataFrame:
    """Rows per widget, querying the Parquet file by path inside SQL."""
    path = table_path(base, "page_views").replace("`", "``")
    return spark.sql(f"SELECT widgetId, count(*) AS views FROM parquet.`{path}` GROUP BY widgetId")


# ---------------------------------------------------------------- names and windows


DEFAULT_PREFIXES = {"raw_db": "analytics", "raw_collection": "pageview", "out_table": "brand_display"}


def time_partition_names(
    spark: SparkSession,
    base: str,
    raw_db: str = DEFAULT_PREFIXES["raw_db"],
    raw_collection: str = DEFAULT_PREFIXES["raw_collection"],
    out_table: str = DEFAULT_PREFIXES["out_table"],
) -> DataFrame:
    """Per hour present in the log: raw month database, raw hour collection, output table."""
    hours = _views(spark, base).where(F.col("time").isNotNull()).select(hour_bucket("time").alias("hour")).distinct()
    day = epoch_day("hour")
    return hours.select(
        "hour",
        F.concat_ws("_", F.lit(raw_db), F.date_format(day, "MM"), F.date_format(day, "yyyy")).alias("raw_db"),
        F.concat_ws("_", F.lit(raw_collection), F.date_format(day, "dd"), F.col("hour").cast("string")).alias(
            "raw_collection"
        ),
        F.concat_ws("_", F.lit(out_table), F.date_format(day, "MM"), F.date_format(day, "yyyy")).alias("out_table"),
    )


def local_time_window_views(
    spark: SparkSession,
    base: str,
    start: str,
    end: str,
    zone: str = "UTC",
) -> DataFrame:
    """On-time documents per hour inside a window given as local wall-clock times."""
    s, e = local_time_to_epoch(start, zone), local_time_to_epoch(end, zone)
    views = distinct_documents(
        _views(spark, base)
        .where((F.col("delayed") == 0) & (F.col("time") >= s) & (F.col("time") < e))
        .select("_id", "time")
    )
    return views.groupBy(hour_bucket("time").alias("hour")).agg(F.count(F.lit(1)).alias("views")).select(
        F.lit(s).cast("long").alias("window_start"), F.lit(e).cast("long").alias("window_end"), "hour", "views"
    )


# ---------------------------------------------------------------- the hour-partitioned log


def read_log(spark: SparkSession, log_path: str) -> DataFrame | None:
    """The hour-partitioned log under its declared schema, or None if absent."""
    return read_if_exists(spark, log_path, schema=LOG_SCHEMA)


def pageview_log_path(spark: SparkSession, base: str) -> str:
    return source_path(spark, base, "pageview_log")


def documents_by_hour(filed: DataFrame) -> DataFrame:
    """One row per document, each hour in few tasks.

    Copies of a document share its hour, so they meet where the hour is written:
    whole documents, which can be several KB, cross the network once.
    """
    dealt = filed.withColumn("id_hash", F.xxhash64("_id")).repartitionByRange("hour", "id_hash")
    return distinct_documents(dealt).drop("id_hash")


def ingest_pageviews(
    spark: SparkSession, raw: DataFrame, log_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """File raw documents into the log partitioned by ``month`` ('yyyy-MM') and ``hour``.

    Each document is stored once: documents already in the touched hours of
    the log are skipped, so a rerun adds nothing.  Rows without a time go to
    the quarantine table.  Returns (stored log rows, quarantined rows).
    """
    raw = raw.select(*PAGE_VIEW_COLUMNS)
    timed = raw.where(F.col("time").isNotNull())
    filed = timed.select(
        *PAGE_VIEW_COLUMNS,
        F.date_format(epoch_day(hour_bucket("time")), "yyyy-MM").alias("month"),
        hour_bucket("time").alias("hour"),
    )
    existing = read_log(spark, log_path)
    if existing is not None:
        # A document keeps its own time, so a copy already stored sits in the
        # same hour partition.  Only the hours this batch touches are read
        # (one row per hour, so the broadcast is bounded).  Appending while
        # reading is safe: new files become visible only when the job commits.
        touched = F.broadcast(filed.select("month", "hour").distinct())
        stored = existing.select("_id", "month", "hour").join(touched, ["month", "hour"], "left_semi")
        filed = filed.join(stored, ["_id", "month", "hour"], "left_anti")
    documents_by_hour(filed).write.mode("append").partitionBy("month", "hour").parquet(log_path)
    untimed = distinct_documents(raw.where(F.col("time").isNull()))
    held = read_if_exists(spark, quarantine_path, schema=PAGE_VIEW_SCHEMA)
    if held is not None:
        untimed = null_safe_anti_join(untimed, held, ["_id"])
    untimed.write.mode("append").parquet(quarantine_path)
    return read_log(spark, log_path), spark.read.schema(PAGE_VIEW_SCHEMA).parquet(quarantine_path)


def ingest_new_files(spark: SparkSession, base: str, log_path: str) -> None:
    """File the page views of files under ``base`` that arrived since the last call into the log.

    A checkpoint beside the log remembers the files.  If a run stops half-way, the next
    one takes the same files again, and documents that are already stored are skipped.
    """

    def file(batch: DataFrame, batch_id: int) -> None:
        ingest_pageviews(spark, batch, log_path, log_path + "_quarantine")

    views = file_stream(spark, base, PAGE_VIEW_SCHEMA, "page_views.parquet")
    run_available(views.writeStream.foreachBatch(file), log_path + "_progress")


def pageview_hour_ingest(spark: SparkSession, base: str, log_path: str | None = None) -> DataFrame:
    """File new raw page views into the hour-partitioned log; return all stored rows."""
    log_path = log_path or pageview_log_path(spark, base)
    ingest_new_files(spark, base, log_path)
    stored = read_log(spark, log_path)
    return spark.createDataFrame([], LOG_SCHEMA) if stored is None else stored.select(*PAGE_VIEW_COLUMNS, "month", "hour")


def ensure_log(spark: SparkSession, base: str) -> str:
    """The default hour-partitioned log of ``base``, with raw views that arrived since filed first."""
    log_path = pageview_log_path(spark, base)
    ingest_new_files(spark, base, log_path)
    return log_path


def hour_range(log: DataFrame, start: int, end: int) -> DataFrame:
    """Rows of the log with ``start <= time < end``.

    The filter on ``hour`` prunes partitions; the filter on ``time`` decides
    for the rows inside them.
    """
    if start % SECONDS_PER_HOUR or end % SECONDS_PER_HOUR:
        raise ValueError("start and end must be whole hours")
    return log.where(
        (F.col("hour") >= start) & (F.col("hour") < end) & (F.col("time") >= start) & (F.col("time") < end)
    )


def hour_range_scan(spark: SparkSession, base: str, start: int, end: int, log_path: str | None = None) -> DataFrame:
    """Read ``[start, end)`` from the hour-partitioned log, filing new raw views first."""
    log_path = log_path or pageview_log_path(spark, base)
    return hour_range(pageview_hour_ingest(spark, base, log_path), start, end).select("_id", "widgetId", "time", "delayed", "section")


# ---------------------------------------------------------------- export


def export_collection(spark: SparkSession, df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Copy ``df`` to ``path`` in ``fmt`` ('json' or 'parquet'), replacing the folder.

    Returns the rows read back under the source schema.
    """
    if fmt not in ("json", "parquet"):
        raise ValueError(f"unsupported export format {fmt!r}")
    df.write.mode("overwrite").format(fmt).save(path)
    return spark.read.schema(df.schema).format(fmt).load(path)


def pageview_export(spark: SparkSession, base: str, path: str | None = None, fmt: str = "json") -> DataFrame:
    """Export the whole page-view collection and return it read back."""
    path = path or source_path(spark, base, f"pageview_export_{fmt}")
    return export_collection(spark, _views(spark, base), path, fmt)



# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the raw tables, used by the tests.

VALID_TRAFFIC_VIEWS_SQL = """
SELECT * FROM page_views
WHERE os IS NOT NULL AND device IS NOT NULL AND url IS NOT NULL
  AND NOT starts_with(url, 'file') AND NOT starts_with(url, 'http://localhost')
  AND NOT starts_with(url, 'https://localhost')
"""

WIDGET_ALLOW_LIST_VIEWS_SQL = """
SELECT _id, widgetId, time, delayed FROM page_views WHERE widgetId IN ('bd_000_000000', 'ad_000_000001')
"""

COUNT_ROWS_SQL = "SELECT count(*) AS rows FROM page_views"

HOURLY_VIEW_COUNTS_SQL = "SELECT time - time % 3600 AS hour, count(*) AS views FROM page_views GROUP BY 1"

GROUP_SUM_SQL = """
SELECT widgetId, hour, sum(n) AS views, count(*) AS sections
FROM (SELECT widgetId, time - time % 3600 AS hour, section, count(*) AS n FROM page_views GROUP BY ALL)
GROUP BY ALL
"""

TOP_WIDGETS_BY_VIEWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY views DESC, widgetId ASC) AS INTEGER) AS rank, widgetId, views
FROM (SELECT widgetId, count(DISTINCT _id) AS views FROM page_views
      WHERE delayed = 0 AND widgetId IS NOT NULL GROUP BY widgetId)
ORDER BY views DESC, widgetId ASC LIMIT 10
"""

LATE_VIEW_SHARE_SQL = """
SELECT time - time % 3600 AS hour, count(*) AS views,
       count(*) FILTER (WHERE delayed = 1) AS late,
       count(*) FILTER (WHERE delayed IS NULL) AS unknown,
       (count(*) FILTER (WHERE delayed = 1))::DOUBLE / count(*) AS late_share
FROM (SELECT DISTINCT * FROM page_views WHERE time IS NOT NULL)
GROUP BY 1
"""

OBSERVED_TOTAL_SQL = "SELECT widgetId, count(*) AS views FROM page_views GROUP BY 1"

SQL_ON_PARQUET_PATH_SQL = OBSERVED_TOTAL_SQL

TIME_PARTITION_NAMES_SQL = """
SELECT hour,
       'analytics_' || strftime(make_timestamp(hour * 1000000), '%m_%Y') AS raw_db,
       'pageview_' || strftime(make_timestamp(hour * 1000000), '%d') || '_' || CAST(hour AS VARCHAR) AS raw_collection,
       'brand_display_' || strftime(make_timestamp(hour * 1000000), '%m_%Y') AS out_table
FROM (SELECT DISTINCT time - time % 3600 AS hour FROM page_views WHERE time IS NOT NULL)
"""

LOCAL_TIME_WINDOW_VIEWS_SQL = """
SELECT 1461888000::BIGINT AS window_start, 1462104000::BIGINT AS window_end,
       time - time % 3600 AS hour, count(DISTINCT _id) AS views
FROM page_views
WHERE delayed = 0 AND time >= 1461888000 AND time < 1462104000
GROUP BY 3
"""

PAGEVIEW_HOUR_INGEST_SQL = """
SELECT *, strftime(make_timestamp((time - time % 3600) * 1000000), '%Y-%m') AS month, time - time % 3600 AS hour
FROM (SELECT DISTINCT * FROM page_views WHERE time IS NOT NULL)
"""

HOUR_RANGE_SCAN_SQL = """
SELECT DISTINCT _id, widgetId, time, delayed, section FROM page_views
WHERE time >= 1461888000 AND time < 1461974400
"""

PAGEVIEW_EXPORT_SQL = "SELECT * FROM page_views"
