from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adpulse.plans import documents as dc
from adpulse.plans import libsvm as sv
from adpulse.plans import members as mb
from adpulse.testing import frame_rows, same_multiset


def test_stored_documents_parse_new_files_alone(spark, tmp_path):
    # Made-up documents for the test: one isn't whole, one isn't an object.
    base, path = tmp_path / "in", str(tmp_path / "store")
    table = str(base / "profile_docs.parquet")

    def arrive(*lines):
        spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.mode("append").parquet(table)

    arrive('{"_id": "a", "age": 3}', '{"_id": "b", "age": "3", "tags": [1]}', '{"_id": "c"', "[1]", None, "{}")
    first = dc.store_new_documents(spark, str(base), path)
    assert first.count() == 6 and {r.unread for r in first.where("document IS NULL").collect()} == {'{"_id": "c"', "[1]", None}
    kinds = {tuple(r) for r in dc.field_kinds(first.where("document IS NOT NULL")).collect()}
    assert kinds == {("_id", "text", 2), ("age", "number", 1), ("age", "text", 1), ("tags", "array", 1)}
    before = {p.name for p in (tmp_path / "store").glob("*.parquet")}
    arrive('{"_id": "d", "age": null, "on": true}')
    again = dc.store_new_documents(spark, str(base), path)
    new = {p.name for p in (tmp_path / "store").glob("*.parquet")}
    assert again.count() == 7 and before < new and len(new - before) == 1
    assert dc.store_new_documents(spark, str(base), path).count() == 7


def test_member_hand_cases(spark):
    # Made-up member lines for the test.
    lines = ["Ann, 42", "  Bo ,7  ", "", "Cy 5", "Di, 1, x", "Ed, abc", "Fa, 12.5", "Gu, ", "Hy, +3", "Io, 99999999999"]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    good, bad = mb.parse_members_typed(df)
    assert sorted(map(tuple, good.collect())) == [("Ann", 42), ("Bo", 7), ("Hy", 3)]
    assert bad.count() == len(lines) - 3
    loose, short = mb.parse_members_schema(df)
    assert ("  Bo ", "7") in [tuple(r) for r in loose.collect()]
    assert short.count() == 2


def test_teenagers_forms_agree(spark, sf001):
    members = mb.read_member_lines_typed(spark, sf001)
    ok, diff = same_multiset(frame_rows(mb.teenagers_sql(spark, sf001)), frame_rows(mb.teenagers(members)))
    assert ok, diff


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_boosted_trees_quality(spark, sf001, folder):
    base = sf001.replace("sf0.01", folder)
    out = sv.boosted_trees_libsvm(spark, base)
    n = out.count()
    assert n == spark.read.parquet(f"{base}/svm_lines.parquet").where("source = 'test'").count()
    assert sv.area_under_roc(out) >= 0.6
    pos = out.where(F.col("label") == 1.0).count()
    majority = max(pos, n - pos) / n
    acc = out.where(F.col("label") == F.col("prediction")).count() / n
    assert acc >= majority - 0.01
