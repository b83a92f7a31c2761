"""Run one job from the command line and save its result.

    python -m ledgerlens reports.industry_misstatement_counts /data/screening \\
        --out /data/out/industry_counts --format csv

The job is ``<module>.<function>`` under ``ledgerlens.plans``; it reads the input tables
from the data folder.  Without ``--out`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from ledgerlens.sources.writers import write_csv, write_parquet


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> under ledgerlens.plans, e.g. integration.labelled_panel_build")
    parser.add_argument("data_dir", help="folder holding <table>.parquet for each input table")
    parser.add_argument("--out", help="where to save the result")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8] or yarn")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"ledgerlens.plans.{module_name}"), function_name)
    builder = SparkSession.builder
    spark = (builder.master(args.master) if args.master else builder).getOrCreate()
    result = job(spark, args.data_dir)
    if not args.out:
        result.show(20, truncate=False)
    elif args.format == "csv":
        write_csv(result, args.out)
    else:
        write_parquet(result, args.out)


if __name__ == "__main__":
    main()
