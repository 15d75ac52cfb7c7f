"""Run one job from the command line.

    python -m paystar <job> <data_dir> [--show N] [--out PATH]

``<job>`` is a function of :mod:`paystar.jobs` (for example
``surgeon_leaderboard``).  The result is shown, or written as Parquet to
``--out`` (replacing earlier contents)."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from paystar import jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m paystar")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job, None)
    if job is None or args.job.startswith("_") or not callable(job):
        parser.error(f"unknown job {args.job!r}")
    spark = SparkSession.builder.appName(f"paystar-{args.job}").getOrCreate()
    df = job(spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
