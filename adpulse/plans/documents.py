"""Documents of a schemaless collection, parsed once and stored as variants.

New files of JSON lines are parsed as they arrive.  Later queries read single
fields from the stored binary form instead of parsing all text again, and need no
declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.session import source_path
from adpulse.sources.streams import file_stream, run_available
from adpulse.sources.tables import load

#: Kinds of JSON values by the type that Spark names for them; all others are numbers.
KINDS = {"STRING": "text", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}


def parse_documents(lines: DataFrame) -> DataFrame:
    """Rows ``(document variant, unread string)``: lines that aren't one JSON object keep their text in ``unread``."""
    parsed = F.try_parse_json("value")
    whole = F.coalesce(F.startswith(F.schema_of_variant(parsed), F.lit("OBJECT<")), F.lit(False))
    return lines.select(F.when(whole, parsed).alias("document"), F.when(~whole, F.col("value")).alias("unread"))


def store_new_documents(spark: SparkSession, base: str, path: str, table: str = "profile_docs") -> DataFrame:
    """Parse the files of ``table`` that arrived since the last call into the store at ``path``; return the whole store.

    The stream's file sink commits each batch once, so a run that stops half-way
    leaves neither gaps nor repeats.
    """
    lines = file_stream(spark, base, load(spark, base, table).select("value").schema, f"{table}.parquet")
    run_available(parse_documents(lines).writeStream.format("parquet").option("path", path), path + "_progress")
    return spark.read.schema("document variant, unread string").parquet(path)


def _stored(spark: SparkSession, base: str, path: str | None) -> DataFrame:
    return store_new_documents(spark, base, path or source_path(spark, base, "profile_store")).where("document IS NOT NULL")


def field_kinds(documents: DataFrame) -> DataFrame:
    """Rows ``(field, kind, documents)``: in how many documents each top-level field holds which kind of value.

    Shows what a collection without a schema really holds, such as ages written as text.
    """
    each = documents.lateralJoin(documents.sparkSession.tvf.variant_explode(F.col("document").outer()))
    named = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    kind = F.coalesce(F.create_map(*(F.lit(x) for pair in KINDS.items() for x in pair))[named], F.lit("number"))
    return each.groupBy(F.col("key").alias("field"), kind.alias("kind")).agg(F.count(F.lit(1)).alias("documents"))


def document_field_kinds(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Fields of all stored profile documents and the kinds of their values."""
    return field_kinds(_stored(spark, base, path))


def profiles_by_state(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Profiles and their favourite colours in each home state, from two nested fields of the stored documents.

    A profile that is stored in several versions counts once for each state that they
    name.  Profiles without a state form a row of their own.
    """

    def field(name: str):
        return F.try_variant_get("document", f"$.{name}", "string")

    rows = _stored(spark, base, path).select(field("_id").alias("_id"), field("address.state").alias("state"), F.lower(field("favorite_color")).alias("color"))
    return rows.groupBy("state").agg(F.countDistinct("_id").alias("profiles"), F.countDistinct("color").alias("colors"))


# ---------------------------------------------------------------- reference SQL

_OBJECTS_SQL = "SELECT value FROM profile_docs WHERE json_valid(value) AND json_type(value) = 'OBJECT'"

DOCUMENT_FIELD_KINDS_SQL = f"""
SELECT e.key AS field,
       CASE e.type WHEN 'VARCHAR' THEN 'text' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                   WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS kind,
       count(*) AS documents
FROM ({_OBJECTS_SQL}) d, json_each(d.value) e GROUP BY ALL
"""

PROFILES_BY_STATE_SQL = f"""
SELECT value->>'$.address.state' AS state, count(DISTINCT value->>'$._id') AS profiles,
       count(DISTINCT lower(value->>'$.favorite_color')) AS colors
FROM ({_OBJECTS_SQL}) GROUP BY 1
"""
