"""Column expressions shared by the jobs.

All of them are built from ``pyspark.sql.functions``, so they run inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600

# Prefixes of urls that are not real traffic: local files and localhost
# pages.  Compared case-sensitively against the start of the url.
INVALID_URL_PREFIXES = ("file", "http://localhost", "https://localhost")

# Whole-string IPv4: four decimal octets 0-255 without leading zeros.
IPV4_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
IPV4_PATTERN = rf"{IPV4_OCTET}(?:\.{IPV4_OCTET}){{3}}"
# Whole-string IPv6: exactly eight groups of 1-4 lower-case hex digits.
IPV6_PATTERN = r"[0-9a-f]{1,4}(?::[0-9a-f]{1,4}){7}"
# \A and \z anchor the whole string; $ would also match before a final newline.
VALID_IP_REGEX = rf"\A(?:{IPV4_PATTERN}|{IPV6_PATTERN})\z"

# Markup tags removed from post bodies: '<', non-space run, '>' (greedy).
TAG_PATTERN = r"<\S+>"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_bucket(t: str | Column) -> Column:
    """Epoch seconds truncated to the hour, toward zero (sign of ``t`` kept)."""
    t = col_of(t)
    return t - t % F.lit(SECONDS_PER_HOUR)


def is_valid_traffic(url: str | Column = "url", os: str | Column = "os", device: str | Column = "device") -> Column:
    """Known os and device, and a url that is neither a local file nor localhost.

    A NULL url fails; an empty url passes; the browser plays no part.
    """
    url = col_of(url)
    cond = col_of(os).isNotNull() & col_of(device).isNotNull() & url.isNotNull()
    for prefix in INVALID_URL_PREFIXES:
        cond = cond & ~url.startswith(prefix)
    return cond


def is_valid_ip(c: str | Column) -> Column:
    """True when the whole string is a dotted IPv4 or full-form IPv6 address."""
    c = col_of(c)
    return F.coalesce(c.rlike(VALID_IP_REGEX), F.lit(False))


def trim_blanks(c: str | Column) -> Column:
    """Strip leading and trailing spaces and tabs."""
    return F.btrim(col_of(c), F.lit(" \t"))


def split_words(c: str | Column) -> Column:
    """Split a line at single spaces the way ``String.split(" ")`` does.

    Leading and inner empty tokens stay, trailing ones go; an empty line gives
    ``[""]`` and an all-space line gives ``[]``.  NULL stays NULL.
    """
    c = col_of(c)
    trimmed = F.rtrim(c)
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def address_parts(c: str | Column) -> Column:
    """The trimmed comma-separated parts of a forwarding chain of addresses."""
    return F.transform(F.split(col_of(c), ",", -1), trim_blanks)


def epoch_day(t: str | Column) -> Column:
    """The UTC calendar date of epoch seconds, independent of the session zone."""
    return F.date_from_unix_date(F.floor(col_of(t) / F.lit(86400)).cast("int"))


def utc_day_string(t: str | Column) -> Column:
    """'yyyy-MM-dd' of epoch seconds in UTC."""
    return F.date_format(epoch_day(t), "yyyy-MM-dd")


def month_label(t: str | Column, pattern: str = "MM_yyyy") -> Column:
    """UTC month of epoch seconds, formatted (default 'MM_yyyy')."""
    return F.date_format(epoch_day(t), pattern)


def label_contains(c: str | Column, target: str) -> Column:
    """1.0 when the text contains ``target`` (case-sensitive), else 0.0."""
    return F.coalesce(col_of(c).contains(target), F.lit(False)).cast("double")


def clean_post_text(title: str | Column, body: str | Column, tag_pattern: str = TAG_PATTERN) -> Column:
    """One plain text line from a post's title and HTML body.

    Tags matching ``tag_pattern`` become a space, the title leads, newlines
    become spaces and runs of spaces collapse to one.
    """
    plain = F.regexp_replace(col_of(body), tag_pattern, " ")
    text = F.concat(col_of(title), F.lit(" "), plain)
    text = F.regexp_replace(text, "\n", " ")
    return F.regexp_replace(text, " +", " ")


def seeded_hash_bucket(key: str | Column, seed: int, modulus: int = 10000) -> Column:
    """First 8 hex digits of md5('<seed>:<key>') as an unsigned int, mod ``modulus``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col_of(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % F.lit(modulus)


def in_seeded_sample(key: str | Column, seed: int, fraction: float) -> Column:
    """Repeatable Bernoulli-like selection of about ``fraction`` of keys."""
    return seeded_hash_bucket(key, seed) < F.lit(int(round(fraction * 10000)))


def time_of_day_micros(ts: str | Column) -> Column:
    """'HH:mm:ss.ffffff' of a timestamp in UTC, whatever the session zone."""
    micros = F.unix_micros(col_of(ts))
    day = micros % F.lit(86_400_000_000)
    secs = (day / F.lit(1_000_000)).cast("long")
    return F.format_string(
        "%02d:%02d:%02d.%06d",
        (secs / 3600).cast("int"),
        ((secs % 3600) / 60).cast("int"),
        (secs % 60).cast("int"),
        (day % F.lit(1_000_000)).cast("int"),
    )


# Characters String.trim removes: every code point up to and including space.
_JAVA_TRIM = r"^[\x00-\x20]+|[\x00-\x20]+$"


def java_trim(c: str | Column) -> Column:
    """Strip leading and trailing control characters and spaces (code points <= 0x20)."""
    return F.regexp_replace(col_of(c), _JAVA_TRIM, "")


def local_time_to_epoch(text: str, zone: str = "UTC") -> int:
    """Epoch seconds of a 'yyyy-MM-dd HH:mm:ss' wall-clock time in ``zone``."""
    wall = datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    return int(wall.replace(tzinfo=ZoneInfo(zone)).timestamp())
