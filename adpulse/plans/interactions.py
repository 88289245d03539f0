"""Interaction jobs: definition counts and click cleaning.

Click cleaning keeps the click-throughs that look like real users: it drops
clicks from listed crawler addresses (also behind a forwarding chain), drops
every copy of a click stored more than once under (widget, user, address,
second), and applies a per-user cooldown across widgets.  Non-click
interactions pass through.  The stage counts are collected with
``DataFrame.observe`` while the cleaned table is written, so the funnel costs
no extra pass over the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.columns import address_parts, hour_bucket, is_valid_ip, trim_blanks, utc_day_string
from adpulse.operators.cooldown import cooldown
from adpulse.session import checkpoint_root, source_path
from adpulse.sources.tables import INTERACTION_COLUMNS, INTERACTION_SCHEMA, load

# The four cleaning days of November 2016: [2016-11-01, 2016-11-05) UTC.
CLEANING_START = 1477958400
CLEANING_END = 1478304000
COOLDOWN_SECONDS = 1000
DUPLICATE_KEY = ["widgetId", "uid", "remoteAddr", "time"]
EXAMPLE_WIDGETS = ("bd_000_000000", "ad_000_000001")

FUNNEL_STAGES = [
    "interaction_before",
    "clickthrough_before",
    "clickthrough_after_bots",
    "deduplicate_1",
    "deduplicate_2",
    "joined",
    "interaction_after",
]


def _interactions(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "interactions")


# ---------------------------------------------------------------- row predicates


def is_click_through() -> Column:
    """``trigger = 'click'`` exactly and the nested click-through flag is true."""
    return (F.col("trigger") == "click") & F.coalesce(F.col("extras.clickthrough"), F.lit(False))


def is_non_click() -> Column:
    """A known trigger other than exactly 'click' ('Click' and ' click' count here)."""
    return F.col("trigger").isNotNull() & (F.col("trigger") != "click")


def in_time_range(start: int, end: int, col: str = "time") -> Column:
    return (F.col(col) >= start) & (F.col(col) < end)


# ---------------------------------------------------------------- bots


def bot_addresses(lines: DataFrame) -> DataFrame:
    """Distinct valid addresses of a crawler list: trimmed, non-empty, IPv4 or full IPv6."""
    ip = trim_blanks("value")
    return lines.select(ip.alias("ip")).where((F.col("ip") != "") & is_valid_ip("ip")).distinct()


def bot_remote_addrs(rows: DataFrame, bots: DataFrame) -> DataFrame:
    """The distinct ``remoteAddr`` values of ``rows`` holding a listed address.

    Works on distinct address chains, so the explode and the join see each
    chain once however many rows share it.
    """
    chains = rows.select("remoteAddr").where(F.col("remoteAddr").isNotNull()).distinct()
    parts = chains.select("remoteAddr", F.explode(address_parts("remoteAddr")).alias("ip"))
    return parts.join(bots, "ip", "left_semi").select("remoteAddr").distinct()


def drop_bots(rows: DataFrame, bots: DataFrame) -> DataFrame:
    """Rows whose address chain holds no listed address; NULL is no bot."""
    return rows.join(bot_remote_addrs(rows, bots), "remoteAddr", "left_anti").select(*rows.columns)


def flag_bots(rows: DataFrame, bots: DataFrame, name: str = "is_bot") -> DataFrame:
    """Add a boolean column telling whether the row's address chain is listed."""
    flagged = bot_remote_addrs(rows, bots).withColumn(name, F.lit(True))
    joined = rows.join(flagged, "remoteAddr", "left")
    return joined.select(*rows.columns, F.coalesce(F.col(name), F.lit(False)).alias(name))


# ---------------------------------------------------------------- duplicates


def keep_singletons(rows: DataFrame, keys: Sequence[str] = DUPLICATE_KEY) -> DataFrame:
    """Rows whose key (NULL equal to NULL) occurs exactly once; all copies of others go.

    One aggregation carries the count and one sample row per key, combined
    map-side, so a key repeated millions of times costs one row in the
    shuffle and no join back is needed.
    """
    cols = rows.columns
    grouped = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__n"), F.any_value(F.struct(*[F.col(c) for c in cols])).alias("__row")
    )
    return grouped.where(F.col("__n") == 1).select("__row.*")


# ---------------------------------------------------------------- cleaning


def cleaning_stages(
    interactions: DataFrame,
    bots: DataFrame,
    start: int = CLEANING_START,
    end: int = CLEANING_END,
    gap: int = COOLDOWN_SECONDS,
    observations: dict[str, Observation] | None = None,
) -> dict[str, DataFrame]:
    """The stages of cleaning ``[start, end)`` as DataFrames.

    Keys: ``in_range`` (all in-range rows), ``human`` (click-throughs from no
    listed address), ``single`` (those whose duplicate key occurs once),
    ``kept`` (those the cooldown keeps) and ``non_clicks``.  With
    ``observations`` the stage counts are collected while the stages are
    computed; see ``funnel_rows``.
    """
    obs = observations or {}
    checkpoint_root(interactions.sparkSession)
    in_range = interactions.where(in_time_range(start, end)).select(*INTERACTION_COLUMNS)
    clicks = in_range.where(is_click_through())
    human = drop_bots(clicks, bots)
    observed_human = human
    if "human" in obs:
        observed_human = human.observe(obs["human"], F.count(F.lit(1)).alias("clickthrough_after_bots"))
    single = keep_singletons(observed_human)
    if "single" in obs:
        single = single.observe(obs["single"], F.count(F.lit(1)).alias("deduplicate_1"))
    # The de-duplicated clicks feed several branches of the cooldown; a
    # checkpoint in the shared folder computes them once (firing the counters
    # above exactly once) and cuts the lineage of the bot and duplicate stages.
    single = single.checkpoint(eager=True)
    kept = cooldown(single, gap=gap)
    if "kept" in obs:
        kept = kept.observe(obs["kept"], F.count(F.lit(1)).alias("deduplicate_2"))
    # The range counts ride on the non-click branch, which reads every in-range row once.
    observed_range = in_range
    if "range" in obs:
        observed_range = in_range.observe(
            obs["range"],
            F.count(F.lit(1)).alias("interaction_before"),
            F.count_if(is_click_through()).alias("clickthrough_before"),
            F.count_if(is_non_click()).alias("non_clicks"),
        )
    non_clicks = observed_range.where(is_non_click())
    return {"in_range": in_range, "human": human, "single": single, "kept": kept, "non_clicks": non_clicks}


def clean_clicks(
    interactions: DataFrame,
    bots: DataFrame,
    start: int = CLEANING_START,
    end: int = CLEANING_END,
    gap: int = COOLDOWN_SECONDS,
    observations: dict[str, Observation] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Clean the interactions of ``[start, end)``: (cleaned rows, kept click-throughs)."""
    stages = cleaning_stages(interactions, bots, start, end, gap, observations)
    return stages["kept"].unionByName(stages["non_clicks"]), stages["kept"]


def funnel_by_day(stages: dict[str, DataFrame]) -> DataFrame:
    """The seven stage counts per UTC day of the interaction time.

    One small aggregation per stage (one row per day each), joined on the day
    and unpivoted to ``(day, stage, rows)``.
    """
    day = utc_day_string("time").alias("day")
    base = stages["in_range"].groupBy(day).agg(
        F.count(F.lit(1)).alias("interaction_before"),
        F.count_if(is_click_through()).alias("clickthrough_before"),
        F.count_if(is_non_click()).alias("__non_clicks"),
    )
    for key, stage in (("human", "clickthrough_after_bots"), ("single", "deduplicate_1"), ("kept", "deduplicate_2")):
        counts = stages[key].groupBy(day).agg(F.count(F.lit(1)).alias(stage))
        base = base.join(counts, "day", "left").fillna({stage: 0})
    wide = base.withColumn("joined", F.col("deduplicate_2")).withColumn(
        "interaction_after", F.col("deduplicate_2") + F.col("__non_clicks")
    )
    return wide.unpivot("day", FUNNEL_STAGES, "stage", "rows")


def cleaning_funnel_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Cleaning stage counts per UTC day of the four cleaning days."""
    stages = cleaning_stages(_interactions(spark, base), bot_addresses(load(spark, base, "crawler_ips")))
    return funnel_by_day(stages)


def new_funnel_observations() -> dict[str, Observation]:
    return {name: Observation(f"cleaning_{name}") for name in ("range", "human", "single", "kept")}


def funnel_rows(observations: dict[str, Observation]) -> list[tuple[str, int]]:
    """The seven stage counts from observations filled by a finished run."""
    r = observations["range"].get
    after_bots = observations["human"].get["clickthrough_after_bots"]
    dedupe_1 = observations["single"].get["deduplicate_1"]
    dedupe_2 = observations["kept"].get["deduplicate_2"]
    return [
        ("interaction_before", r["interaction_before"]),
        ("clickthrough_before", r["clickthrough_before"]),
        ("clickthrough_after_bots", after_bots),
        ("deduplicate_1", dedupe_1),
        ("deduplicate_2", dedupe_2),
        ("joined", dedupe_2),
        ("interaction_after", dedupe_2 + r["non_clicks"]),
    ]


def run_click_cleaning(
    spark: SparkSession,
    interactions: DataFrame,
    crawler_lines: DataFrame,
    out_path: str,
    start: int = CLEANING_START,
    end: int = CLEANING_END,
    gap: int = COOLDOWN_SECONDS,
) -> tuple[DataFrame, DataFrame]:
    """Write the cleaned interactions and the stage funnel; return both read back.

    The funnel is written beside the table as ``<out_path>_funnel``.
    """
    obs = new_funnel_observations()
    cleaned, _ = clean_clicks(interactions, bot_addresses(crawler_lines), start, end, gap, obs)
    cleaned.write.mode("overwrite").parquet(out_path)
    funnel = spark.createDataFrame(funnel_rows(obs), "stage string, rows bigint")
    funnel.coalesce(1).write.mode("overwrite").parquet(out_path + "_funnel")
    return spark.read.parquet(out_path), spark.read.parquet(out_path + "_funnel")


def click_cleaning(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    """Clean the four cleaning days and write the result; returns the cleaned rows."""
    out_path = out_path or source_path(spark, base, "clean_interactions")
    cleaned, _ = run_click_cleaning(
        spark, _interactions(spark, base), load(spark, base, "crawler_ips"), out_path
    )
    return cleaned


def cleaning_funnel(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    """Row counts after each of the seven cleaning stages."""
    out_path = out_path or source_path(spark, base, "cleaning_funnel")
    _, funnel = run_click_cleaning(spark, _interactions(spark, base), load(spark, base, "crawler_ips"), out_path)
    return funnel


CLICK_REPORT_KEY = ["widgetId", "hour", "section", "os", "device", "browser"]


def click_report(kept_clicks: DataFrame) -> DataFrame:
    """Cleaned click-throughs per widget, hour, section and user agent."""
    return kept_clicks.groupBy(
        "widgetId", hour_bucket("time").alias("hour"), "section", "os", "device", "browser"
    ).agg(F.count(F.lit(1)).alias("clicks"))


def hourly_click_report(spark: SparkSession, base: str) -> DataFrame:
    """Hourly report of the click-throughs that survive cleaning, NULL a value of its own."""
    interactions = _interactions(spark, base)
    _, kept = clean_clicks(interactions, bot_addresses(load(spark, base, "crawler_ips")))
    return click_report(kept)


def click_cleaning_by_widget(spark: SparkSession, base: str) -> DataFrame:
    """Per widget: in-range click-throughs, those left after bots, and those kept."""
    interactions = _interactions(spark, base)
    bots = bot_addresses(load(spark, base, "crawler_ips"))
    clicks = interactions.where(in_time_range(CLEANING_START, CLEANING_END) & is_click_through())
    flagged = flag_bots(clicks.select(*INTERACTION_COLUMNS), bots)
    before = flagged.groupBy("widgetId").agg(
        F.count(F.lit(1)).alias("clicks_before"), F.count_if(~F.col("is_bot")).alias("clicks_after_bots")
    )
    _, kept = clean_clicks(interactions, bots)
    after = kept.groupBy(F.col("widgetId").alias("__w")).agg(F.count(F.lit(1)).alias("clicks_after"))
    joined = before.join(after, before["widgetId"].eqNullSafe(after["__w"]), "left")
    return joined.select(
        "widgetId", "clicks_before", "clicks_after_bots", F.coalesce("clicks_after", F.lit(0)).alias("clicks_after")
    )


# ---------------------------------------------------------------- single stages


def split_clicks(spark: SparkSession, base: str) -> DataFrame:
    """Each interaction tagged 'click' or 'other'; rows fitting neither are left out."""
    rows = _interactions(spark, base)
    branch = F.when(is_click_through(), F.lit("click")).when(is_non_click(), F.lit("other"))
    return rows.select("kinesisId", "widgetId", "trigger", "time", branch.alias("branch")).where(
        F.col("branch").isNotNull()
    )


def bot_ip_list(spark: SparkSession, base: str) -> DataFrame:
    """Distinct valid crawler addresses from the downloaded list."""
    return bot_addresses(load(spark, base, "crawler_ips"))


def is_valid_ip_job(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct crawler-list line, as written, flagged as a valid address or not."""
    lines = load(spark, base, "crawler_ips").select("value").distinct()
    return lines.select("value", is_valid_ip("value").alias("valid"))


def drop_bot_clicks(spark: SparkSession, base: str) -> DataFrame:
    """Click-throughs not coming from a listed crawler address."""
    clicks = _interactions(spark, base).where(is_click_through())
    bots = bot_addresses(load(spark, base, "crawler_ips"))
    return drop_bots(clicks, bots).select("kinesisId", "widgetId", "uid", "remoteAddr", "time")


def keep_singleton_clicks(spark: SparkSession, base: str) -> DataFrame:
    """Click-throughs whose (widget, user, address, second) occurs exactly once."""
    clicks = _interactions(spark, base).where(is_click_through()).select(*INTERACTION_COLUMNS)
    return keep_singletons(clicks)


def click_cooldown(spark: SparkSession, base: str, gap: int = COOLDOWN_SECONDS) -> DataFrame:
    """Click-throughs kept by the per-user cooldown, over the whole table."""
    clicks = (
        _interactions(spark, base)
        .where(is_click_through())
        .select("kinesisId", "widgetId", "uid", "remoteAddr", "time")
    )
    return cooldown(clicks, gap=gap)


def bot_traffic_share(spark: SparkSession, base: str) -> DataFrame:
    """Per widget: interactions (one per kinesisId), those from bots, and the bot share."""
    # Replays are identical rows, so a distinct over these columns keeps one per kinesisId.
    rows = _interactions(spark, base).select("kinesisId", "widgetId", "remoteAddr").distinct()
    flagged = flag_bots(rows, bot_addresses(load(spark, base, "crawler_ips")))
    out = flagged.groupBy("widgetId").agg(
        F.count(F.lit(1)).alias("interactions"), F.count_if(F.col("is_bot")).alias("bot_interactions")
    )
    return out.withColumn("bot_share", F.col("bot_interactions") / F.col("interactions"))


def forwarded_bot_share(spark: SparkSession, base: str) -> DataFrame:
    """Interactions per forwarding-chain length and the share from listed crawlers.

    ``hops`` is the number of comma-separated addresses in ``remoteAddr``
    (NULL when the address is missing); a row counts as bot traffic when any
    hop is a listed address.  One row per kinesisId (replays once).
    """
    rows = _interactions(spark, base).select("kinesisId", "remoteAddr").distinct()
    flagged = flag_bots(rows, bot_addresses(load(spark, base, "crawler_ips")))
    hops = F.size(F.split(F.col("remoteAddr"), ",", -1))
    out = flagged.groupBy(F.when(F.col("remoteAddr").isNotNull(), hops).alias("hops")).agg(
        F.count(F.lit(1)).alias("interactions"), F.count_if(F.col("is_bot")).alias("bot_interactions")
    )
    return out.withColumn("bot_share", F.col("bot_interactions") / F.col("interactions"))


def interaction_time_window(
    spark: SparkSession, base: str, start: int = CLEANING_START, end: int = CLEANING_END
) -> DataFrame:
    """Interactions with ``start <= time < end``, all columns."""
    return _interactions(spark, base).where(in_time_range(start, end))


def clickthrough_flag_filter(spark: SparkSession, base: str) -> DataFrame:
    """Interactions whose nested click-through flag is true, whatever the trigger."""
    rows = _interactions(spark, base).where(F.col("extras.clickthrough"))
    return rows.select("kinesisId", "widgetId", "trigger", "time", F.col("extras.clickthrough").alias("clickthrough"))


def widget_in_list(spark: SparkSession, base: str, ids: Sequence[str] = EXAMPLE_WIDGETS) -> DataFrame:
    """Every interaction with a flag telling whether its widget id is listed."""
    member = F.coalesce(F.col("widgetId").isin(list(ids)), F.lit(False)) if ids else F.lit(False)
    return _interactions(spark, base).select("kinesisId", "widgetId", member.alias("in_list"))


SETTABLE_FIELDS = ("section", "os", "device", "browser", "time", "interactionTime")


def set_fields(rows: DataFrame, values: dict[str, object]) -> DataFrame:
    """Overwrite the given fields with literal values on every row, types unchanged."""
    unknown = set(values) - set(SETTABLE_FIELDS)
    if unknown:
        raise ValueError(f"fields cannot be set: {sorted(unknown)}")
    types = dict(rows.dtypes)
    return rows.withColumns({k: F.lit(v).cast(types[k]) for k, v in values.items()})


DEFAULT_FIELD_VALUES = {"section": "home", "os": "iOS", "device": "iPhone", "browser": "Mobile Safari", "interactionTime": 0}


def interaction_set_fields(
    spark: SparkSession, base: str, values: dict[str, object] | None = None
) -> DataFrame:
    """Every interaction with chosen fields overwritten by literal values."""
    return set_fields(_interactions(spark, base), DEFAULT_FIELD_VALUES if values is None else values)


def placeholder_extras() -> Column:
    """Default extras: empty strings and a false click-through flag."""
    return F.struct(
        F.lit("").alias("mobile"),
        F.lit("").alias("adunit"),
        F.lit("").alias("userAgent"),
        F.lit("").alias("guid"),
        F.lit("").alias("device"),
        F.lit(False).alias("clickthrough"),
        F.lit("").alias("others"),
    )


INVALID_ID = "-1"


def placeholders(ids: DataFrame) -> DataFrame:
    """Minimal interaction records for the ids of ``ids`` (column ``kinesisId``),
    plus one invalid record with id '-1'."""
    invalid = ids.sparkSession.range(1).select(F.lit(INVALID_ID).alias("kinesisId"))
    all_ids = ids.select("kinesisId").unionByName(invalid)
    cols = []
    for field in INTERACTION_SCHEMA.fields:
        if field.name == "kinesisId":
            cols.append(F.col("kinesisId"))
        elif field.name == "extras":
            cols.append(placeholder_extras().cast(field.dataType).alias("extras"))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return all_ids.select(*cols)


def interaction_placeholders(spark: SparkSession, base: str) -> DataFrame:
    """Placeholder records for every distinct kinesisId, plus the invalid record."""
    return placeholders(_interactions(spark, base).select("kinesisId").distinct())


# ---------------------------------------------------------------- definition counts


def definition_pairs(interactions: DataFrame, defs: DataFrame, allow: Sequence[str] = ()) -> DataFrame:
    """(interaction, definition) pairs matching widget, trigger, object and response.

    Exact, case-sensitive matches; NULL matches nothing.  Definitions are a
    dimension table and are broadcast after a size check.
    """
    d = defs.select(
        F.col("_id"),
        F.col("code"),
        F.col("trigger").alias("d_trigger"),
        F.col("object").alias("d_object"),
        F.col("response").alias("d_response"),
        F.col("clickthrough"),
    )
    if allow:
        d = d.where(F.col("code").isin(list(allow)))
    i = interactions.select(
        "kinesisId", "widgetId", "trigger", "object", "response", F.col("extras.adunit").alias("adunit")
    )
    cond = (
        (i["widgetId"] == d["code"])
        & (i["trigger"] == d["d_trigger"])
        & (i["object"] == d["d_object"])
        & (i["response"] == d["d_response"])
    )
    return i.join(d, cond)


def count_definitions(pairs: DataFrame, extra_keys: Sequence[Column] = ()) -> DataFrame:
    """Pairs per definition, one interaction per kinesisId (replays count once).

    Counting distinct kinesisIds per definition after the join shuffles only
    matched rows, instead of deduplicating the whole interaction table.
    """
    return pairs.groupBy("code", "_id", "clickthrough", *extra_keys).agg(F.countDistinct("kinesisId").alias("count"))


def interaction_counts(spark: SparkSession, base: str, allow: Sequence[str] = ()) -> DataFrame:
    """Interactions per studio definition."""
    pairs = definition_pairs(_interactions(spark, base), load(spark, base, "interaction_defs"), allow)
    return count_definitions(pairs)


def interaction_counts_by_adunit(spark: SparkSession, base: str, allow: Sequence[str] = ()) -> DataFrame:
    """Interactions per studio definition and ad unit (``extras.adunit``)."""
    pairs = definition_pairs(_interactions(spark, base), load(spark, base, "interaction_defs"), allow)
    return count_definitions(pairs, [F.col("adunit").alias("section")]).select(
        "code", "_id", "clickthrough", "section", "count"
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL written from the definitions above; the cooldown is a recursive
# walk over each user's clicks in order, carrying the last kept time.

_IPV4_OCTET_SQL = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
_VALID_IP_SQL = (
    f"({_IPV4_OCTET_SQL}\\.){{3}}{_IPV4_OCTET_SQL}|[0-9a-f]{{1,4}}(:[0-9a-f]{{1,4}}){{7}}"
)

BOT_IP_LIST_SQL = f"""
SELECT DISTINCT ip FROM (SELECT trim(value, ' \t') AS ip FROM crawler_ips)
WHERE ip <> '' AND regexp_full_match(ip, '{_VALID_IP_SQL}')
"""

IS_VALID_IP_SQL = f"""
SELECT value, regexp_full_match(value, '{_VALID_IP_SQL}') AS valid FROM (SELECT DISTINCT value FROM crawler_ips)
"""

_CLICK_SQL = "trigger = 'click' AND coalesce(extras.clickthrough, false)"
_NON_CLICK_SQL = "trigger IS NOT NULL AND trigger <> 'click'"


def _bot_chains_sql(source: str) -> str:
    return f"""
SELECT DISTINCT remoteAddr FROM (SELECT remoteAddr, unnest(string_split(remoteAddr, ',')) AS part FROM {source}
                                 WHERE remoteAddr IS NOT NULL)
WHERE trim(part) IN ({BOT_IP_LIST_SQL})
"""


def _cooldown_sql(source: str, gap: int = COOLDOWN_SECONDS) -> str:
    """Rows of ``source`` kept by the cooldown (all its columns)."""
    return f"""
WITH RECURSIVE ordered AS (
  SELECT *, row_number() OVER (PARTITION BY remoteAddr, uid
      ORDER BY time ASC NULLS FIRST, widgetId ASC NULLS FIRST, kinesisId ASC NULLS FIRST) AS __rn
  FROM {source}
), walk(remoteAddr, uid, __rn, keep, last_kept) AS (
  SELECT remoteAddr, uid, __rn, true, time FROM ordered WHERE __rn = 1
  UNION ALL
  SELECT o.remoteAddr, o.uid, o.__rn,
         CASE WHEN o.time IS NULL THEN false WHEN w.last_kept IS NULL THEN true
              ELSE o.time - w.last_kept > {gap} END,
         CASE WHEN o.time IS NOT NULL AND (w.last_kept IS NULL OR o.time - w.last_kept > {gap})
              THEN o.time ELSE w.last_kept END
  FROM walk w JOIN ordered o
    ON o.remoteAddr IS NOT DISTINCT FROM w.remoteAddr AND o.uid IS NOT DISTINCT FROM w.uid AND o.__rn = w.__rn + 1
)
SELECT o.* EXCLUDE (__rn) FROM ordered o JOIN walk w
  ON o.remoteAddr IS NOT DISTINCT FROM w.remoteAddr AND o.uid IS NOT DISTINCT FROM w.uid AND o.__rn = w.__rn
WHERE w.keep
"""


SPLIT_CLICKS_SQL = f"""
SELECT kinesisId, widgetId, trigger, time, CASE WHEN {_CLICK_SQL} THEN 'click' ELSE 'other' END AS branch
FROM interactions WHERE ({_CLICK_SQL}) OR ({_NON_CLICK_SQL})
"""

DROP_BOT_CLICKS_SQL = f"""
WITH clicks AS (SELECT * FROM interactions WHERE {_CLICK_SQL})
SELECT kinesisId, widgetId, uid, remoteAddr, time FROM clicks
WHERE remoteAddr IS NULL OR remoteAddr NOT IN ({_bot_chains_sql('clicks')})
"""

KEEP_SINGLETON_CLICKS_SQL = f"""
SELECT * FROM (SELECT * FROM interactions WHERE {_CLICK_SQL})
QUALIFY count(*) OVER (PARTITION BY widgetId, uid, remoteAddr, time) = 1
"""

CLICK_COOLDOWN_SQL = f"""
WITH clicks AS (SELECT kinesisId, widgetId, uid, remoteAddr, time FROM interactions WHERE {_CLICK_SQL})
SELECT * FROM ({_cooldown_sql('clicks')})
"""


def _cleaning_ctes(start: int = CLEANING_START, end: int = CLEANING_END) -> str:
    return f"""
r AS (SELECT * FROM interactions WHERE time >= {start} AND time < {end}),
clicks AS (SELECT * FROM r WHERE {_CLICK_SQL}),
human AS (SELECT * FROM clicks WHERE remoteAddr IS NULL OR remoteAddr NOT IN ({_bot_chains_sql('clicks')})),
single AS (SELECT * FROM human QUALIFY count(*) OVER (PARTITION BY widgetId, uid, remoteAddr, time) = 1),
kept AS ({_cooldown_sql('single')})
"""


CLICK_CLEANING_SQL = f"""
WITH {_cleaning_ctes()}
SELECT * FROM kept UNION ALL SELECT * FROM r WHERE {_NON_CLICK_SQL}
"""

CLEANING_FUNNEL_BY_DAY_SQL = f"""
WITH {_cleaning_ctes()},
days AS (SELECT DISTINCT strftime(make_timestamp(time * 1000000), '%Y-%m-%d') AS day FROM r),
c AS (
  SELECT 'interaction_before' AS stage, strftime(make_timestamp(time * 1000000), '%Y-%m-%d') AS day FROM r
  UNION ALL SELECT 'clickthrough_before', strftime(make_timestamp(time * 1000000), '%Y-%m-%d') FROM clicks
  UNION ALL SELECT 'clickthrough_after_bots', strftime(make_timestamp(time * 1000000), '%Y-%m-%d') FROM human
  UNION ALL SELECT 'deduplicate_1', strftime(make_timestamp(time * 1000000), '%Y-%m-%d') FROM single
  UNION ALL SELECT 'deduplicate_2', strftime(make_timestamp(time * 1000000), '%Y-%m-%d') FROM kept
  UNION ALL SELECT 'joined', strftime(make_timestamp(time * 1000000), '%Y-%m-%d') FROM kept
  UNION ALL SELECT 'interaction_after', strftime(make_timestamp(time * 1000000), '%Y-%m-%d') FROM kept
  UNION ALL SELECT 'interaction_after', strftime(make_timestamp(time * 1000000), '%Y-%m-%d') FROM r
            WHERE trigger IS NOT NULL AND trigger <> 'click'
),
stages AS (SELECT unnest(['interaction_before', 'clickthrough_before', 'clickthrough_after_bots', 'deduplicate_1',
                          'deduplicate_2', 'joined', 'interaction_after']) AS stage)
SELECT d.day, s.stage, count(c.stage) AS rows
FROM days d CROSS JOIN stages s LEFT JOIN c ON c.day = d.day AND c.stage = s.stage
GROUP BY ALL
"""

CLEANING_FUNNEL_SQL = f"""
WITH {_cleaning_ctes()}
SELECT 'interaction_before' AS stage, (SELECT count(*) FROM r) AS rows
UNION ALL SELECT 'clickthrough_before', (SELECT count(*) FROM clicks)
UNION ALL SELECT 'clickthrough_after_bots', (SELECT count(*) FROM human)
UNION ALL SELECT 'deduplicate_1', (SELECT count(*) FROM single)
UNION ALL SELECT 'deduplicate_2', (SELECT count(*) FROM kept)
UNION ALL SELECT 'joined', (SELECT count(*) FROM kept)
UNION ALL SELECT 'interaction_after', (SELECT count(*) FROM kept) + (SELECT count(*) FROM r WHERE {_NON_CLICK_SQL})
"""

CLICK_CLEANING_BY_WIDGET_SQL = f"""
WITH {_cleaning_ctes()},
b AS (SELECT widgetId, count(*) AS clicks_before,
             count(*) FILTER (WHERE remoteAddr IS NULL OR remoteAddr NOT IN ({_bot_chains_sql('clicks')})) AS clicks_after_bots
      FROM clicks GROUP BY widgetId),
k AS (SELECT widgetId, count(*) AS clicks_after FROM kept GROUP BY widgetId)
SELECT b.widgetId, b.clicks_before, b.clicks_after_bots, coalesce(k.clicks_after, 0) AS clicks_after
FROM b LEFT JOIN k ON b.widgetId IS NOT DISTINCT FROM k.widgetId
"""

HOURLY_CLICK_REPORT_SQL = f"""
WITH {_cleaning_ctes()}
SELECT widgetId, time - time % 3600 AS hour, section, os, device, browser, count(*) AS clicks FROM kept GROUP BY ALL
"""

BOT_TRAFFIC_SHARE_SQL = f"""
WITH d AS (SELECT DISTINCT kinesisId, widgetId, remoteAddr FROM interactions),
bc AS ({_bot_chains_sql('d')})
SELECT widgetId, count(*) AS interactions,
       count(*) FILTER (WHERE remoteAddr IN (SELECT remoteAddr FROM bc)) AS bot_interactions,
       (count(*) FILTER (WHERE remoteAddr IN (SELECT remoteAddr FROM bc)))::DOUBLE / count(*) AS bot_share
FROM d GROUP BY widgetId
"""

FORWARDED_BOT_SHARE_SQL = f"""
WITH d AS (SELECT DISTINCT kinesisId, remoteAddr FROM interactions),
bc AS ({_bot_chains_sql('d')})
SELECT CASE WHEN remoteAddr IS NOT NULL THEN len(string_split(remoteAddr, ',')) END::INTEGER AS hops,
       count(*) AS interactions,
       count(*) FILTER (WHERE remoteAddr IN (SELECT remoteAddr FROM bc)) AS bot_interactions,
       (count(*) FILTER (WHERE remoteAddr IN (SELECT remoteAddr FROM bc)))::DOUBLE / count(*) AS bot_share
FROM d GROUP BY 1
"""

INTERACTION_TIME_WINDOW_SQL = f"""
SELECT * FROM interactions WHERE time >= {CLEANING_START} AND time < {CLEANING_END}
"""

CLICKTHROUGH_FLAG_FILTER_SQL = """
SELECT kinesisId, widgetId, trigger, time, extras.clickthrough AS clickthrough FROM interactions
WHERE extras IS NOT NULL AND extras.clickthrough
"""

WIDGET_IN_LIST_SQL = """
SELECT kinesisId, widgetId, coalesce(widgetId IN ('bd_000_000000', 'ad_000_000001'), false) AS in_list
FROM interactions
"""

INTERACTION_SET_FIELDS_SQL = """
SELECT * REPLACE ('home' AS section, 'iOS' AS os, 'iPhone' AS device, 'Mobile Safari' AS browser,
                  0::INTEGER AS interactionTime)
FROM interactions
"""

GROUP_COUNT_SQL = "SELECT trigger, count(*) AS rows FROM interactions GROUP BY trigger"

_DEF_PAIRS_SQL = """
SELECT DISTINCT i.kinesisId, d._id, d.code, d.clickthrough, i.extras.adunit AS section
FROM interactions i JOIN interaction_defs d
  ON i.widgetId = d.code AND i.trigger = d.trigger AND i.object = d.object AND i.response = d.response
"""

INTERACTION_COUNTS_SQL = f"""
SELECT code, _id, clickthrough, count(DISTINCT kinesisId) AS count FROM ({_DEF_PAIRS_SQL}) GROUP BY ALL
"""

INTERACTION_COUNTS_BY_ADUNIT_SQL = f"""
SELECT code, _id, clickthrough, section, count(DISTINCT kinesisId) AS count FROM ({_DEF_PAIRS_SQL}) GROUP BY ALL
"""


def group_count(spark: SparkSession, base: str) -> DataFrame:
    """Interactions per exact trigger value; NULL is one group."""
    return _interactions(spark, base).groupBy("trigger").agg(F.count(F.lit(1)).alias("rows"))
