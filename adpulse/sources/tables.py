"""Declared schemas of the raw inputs and a loader for named Parquet tables.

Raw page views and interactions come from a document store.  Jobs read them
under these declared schemas rather than inferring one on every run, so a
missing field is a NULL column instead of a changed table shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()

OS_TYPE = T.StructType([T.StructField(n, S) for n in ("family", "major", "minor", "patch", "patch_minor")])
BROWSER_TYPE = T.StructType([T.StructField(n, S) for n in ("family", "major", "minor", "patch")])
DEVICE_TYPE = T.StructType([T.StructField("family", S)])
VIEW_EXTRAS_TYPE = T.StructType([T.StructField(n, S) for n in ("adunit", "guid", "others")])

PAGE_VIEW_SCHEMA = T.StructType(
    [
        T.StructField("_id", S),
        T.StructField("widgetId", S),
        T.StructField("url", S),
        T.StructField("referer", S),
        T.StructField("section", S),
        T.StructField("time", T.LongType()),
        T.StructField("uid", S),
        T.StructField("remoteAddr", S),
        T.StructField("delayed", T.IntegerType()),
        T.StructField("extras", VIEW_EXTRAS_TYPE),
        T.StructField("os", OS_TYPE),
        T.StructField("browser", BROWSER_TYPE),
        T.StructField("device", DEVICE_TYPE),
    ]
)

INTERACTION_EXTRAS_TYPE = T.StructType(
    [
        T.StructField("mobile", S),
        T.StructField("adunit", S),
        T.StructField("userAgent", S),
        T.StructField("guid", S),
        T.StructField("device", S),
        T.StructField("clickthrough", T.BooleanType()),
        T.StructField("others", S),
    ]
)

INTERACTION_SCHEMA = T.StructType(
    [
        T.StructField("kinesisId", S),
        T.StructField("widgetId", S),
        T.StructField("url", S),
        T.StructField("referer", S),
        T.StructField("trigger", S),
        T.StructField("object", S),
        T.StructField("response", S),
        T.StructField("extra", S),
        T.StructField("agent", S),
        T.StructField("time", T.LongType()),
        T.StructField("uid", S),
        T.StructField("extras", INTERACTION_EXTRAS_TYPE),
        T.StructField("remoteAddr", S),
        T.StructField("os", S),
        T.StructField("device", S),
        T.StructField("section", S),
        T.StructField("browser", S),
        T.StructField("interactionTime", T.IntegerType()),
    ]
)

INTERACTION_COLUMNS = [f.name for f in INTERACTION_SCHEMA.fields]

# The hour-partitioned page-view log: the raw columns plus its folder partitions.
LOG_SCHEMA = T.StructType(
    [*PAGE_VIEW_SCHEMA.fields, T.StructField("month", T.StringType()), T.StructField("hour", T.LongType())]
)
PAGE_VIEW_COLUMNS = [f.name for f in PAGE_VIEW_SCHEMA.fields]

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("_id", S),
        T.StructField("code", S),
        T.StructField("publisher", S),
        T.StructField("ref_id", S),
        T.StructField("name", S),
        T.StructField("created", T.LongType()),
    ]
)

INTERACTION_DEF_SCHEMA = T.StructType(
    [
        T.StructField("_id", S),
        T.StructField("code", S),
        T.StructField("trigger", S),
        T.StructField("object", S),
        T.StructField("response", S),
        T.StructField("clickthrough", T.BooleanType()),
    ]
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", S),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", S),
        T.StructField("value", S),
    ]
)

LINE_SCHEMA = T.StructType([T.StructField("value", S)])

DECLARED = {
    "page_views": PAGE_VIEW_SCHEMA,
    "interactions": INTERACTION_SCHEMA,
    "ad_widgets": CATALOG_SCHEMA,
    "display_widgets": CATALOG_SCHEMA,
    "interaction_defs": INTERACTION_DEF_SCHEMA,
    "messages": MESSAGE_SCHEMA,
    "crawler_ips": LINE_SCHEMA,
    "posts_xml": LINE_SCHEMA,
    "profile_docs": LINE_SCHEMA,
    "member_lines": LINE_SCHEMA,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under folder ``base``.

    Tables with a declared schema are read under it; the others keep the
    schema stored in the Parquet footer.
    """
    reader = spark.read
    schema = DECLARED.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))
