"""Run one job and write its result.

    python -m rivulet payments.payment_routing /data/landing /data/out/routed
    python -m rivulet topics.delivery_report /data/landing --show 20

The job is named as ``module.function`` under ``rivulet.plans``.  With an
output path the result is written as parquet (``--mode`` overwrite by
default); with ``--show`` its first rows are printed instead.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(job: str):
    module, _, name = job.rpartition(".")
    if not module:
        raise SystemExit("name the job as module.function, e.g. payments.payment_routing")
    fn = getattr(importlib.import_module(f"rivulet.plans.{module}"), name, None)
    if fn is None or name.startswith("_") or not callable(fn):
        raise SystemExit(f"no job {job!r}")
    return fn


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m rivulet", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="module.function under rivulet.plans")
    parser.add_argument("base", help="folder holding the landed tables")
    parser.add_argument("output", nargs="?", help="parquet folder for the result")
    parser.add_argument("--mode", default="overwrite", choices=["overwrite", "append", "error", "ignore"])
    parser.add_argument("--show", type=int, default=0, help="print this many rows instead of writing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"rivulet {args.job}").getOrCreate()
    result = resolve(args.job)(spark, args.base)
    if args.output:
        result.write.mode(args.mode).parquet(args.output)
    else:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
