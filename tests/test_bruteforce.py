"""Jobs without a SQL form, checked against plain-Python versions."""

from __future__ import annotations

import hashlib
import re
import xml.etree.ElementTree as ET

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adpulse.functions.columns import is_valid_ip, split_words


def java_split_space(s: str) -> list[str]:
    """String.split(" "): no match gives the input; trailing empty tokens go."""
    if " " not in s:
        return [s]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def java_trim(s: str) -> str:
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    return s[i:j]


def valid_ip(s: str) -> bool:
    parts = s.split(".")
    if len(parts) == 4 and all(p.isascii() and p.isdigit() for p in parts):
        return all((p == "0" or not p.startswith("0")) and int(p) <= 255 for p in parts)
    groups = s.split(":")
    return len(groups) == 8 and all(1 <= len(g) <= 4 and all(c in "0123456789abcdef" for c in g) for g in groups)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(["a", "B", " ", "\t", "é", ","]), max_size=12), min_size=1, max_size=25))
def test_split_words_matches_java_split(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = [r[0] for r in df.select(split_words("value")).collect()]
    assert got == [java_split_space(v) for v in lines]


# Generated address-like strings, valid and invalid, made up for the test.
octet = st.one_of(st.integers(0, 300).map(str), st.sampled_from(["01", "00", "007", "", "a", "2555"]))
ipv4 = st.lists(octet, min_size=3, max_size=5).map(".".join)
group = st.text(alphabet="0123456789abcdefABCDEF", min_size=0, max_size=5)
ipv6 = st.lists(group, min_size=6, max_size=9).map(":".join)
padded = st.tuples(st.sampled_from(["", " ", "\t"]), st.one_of(ipv4, ipv6), st.sampled_from(["", " ", "\n", "/24"]))


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(ipv4, ipv6, padded.map("".join)), min_size=1, max_size=30))
def test_ip_validation_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(is_valid_ip("v")).collect()]
    assert got == [valid_ip(v) for v in values]


def python_posts(lines):
    posts, bad = [], []
    for raw in lines:
        line = java_trim(raw)
        if line.startswith("<?xml version=") or line in ("<posts>", "</posts>", ""):
            continue
        try:
            el = ET.fromstring(line)
        except ET.ParseError:
            bad.append(line)
            continue
        posts.append(tuple(el.get(a, "") for a in ("Id", "Tags", "Title", "Body")))
    return posts, bad


def exact_auc(scores, labels):
    """Probability that a positive outscores a negative, ties counted half."""
    pos = [s for s, y in zip(scores, labels) if y == 1.0]
    neg = [s for s, y in zip(scores, labels) if y == 0.0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))
