"""Run one job on a folder of tables and write its result.

    python -m adpulse plans.impressions.impression_report /data/tables --out /data/out/report
    python -m adpulse plans.interactions.click_cleaning /data/tables --format json --out /data/out/clean

The job is named by its module path under ``adpulse`` and function name; it
must take ``(spark, tables_folder)``.  Extra ``--param name=value`` pairs are
passed as keyword arguments (integers and floats are converted).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="adpulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function under adpulse, e.g. plans.impressions.impression_report")
    parser.add_argument("tables", help="folder holding the input tables")
    parser.add_argument("--out", required=True, help="folder to write the result to (replaced)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--param", action="append", default=[], help="name=value keyword argument of the job")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"adpulse.{module_name}"), func_name)
    params = dict(p.split("=", 1) for p in args.param)
    spark = (
        SparkSession.builder.appName(f"adpulse {args.job}")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    result = job(spark, args.tables, **{k: _value(v) for k, v in params.items()})
    writer = result.write.mode("overwrite").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.save(args.out)


if __name__ == "__main__":
    main()
