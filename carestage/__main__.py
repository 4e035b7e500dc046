"""Command line: ``python -m carestage <job> <data_dir> [--out PATH]``."""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from carestage.jobs import JOBS
from carestage.plans.quality import build_and_test_staging
from carestage.session import builder_with_recommended


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="carestage", description=__doc__)
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder holding the landed <table>.parquet files")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--ui", action="store_true", help="start Spark's web UI (off by default)")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.data_dir:
        parser.error("give a known job and a data folder")
    builder = SparkSession.builder.appName(f"carestage-{args.job}").config("spark.ui.enabled", str(args.ui).lower())
    spark = builder_with_recommended(builder).getOrCreate()
    if args.job == "build_and_test_staging":
        result = build_and_test_staging(spark, args.data_dir)
        failed = result.where("NOT passed").count()
        result.show(truncate=False)
        return 1 if failed else 0
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
