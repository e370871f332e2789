"""Run one job from the command line and store its result.

    python -m batchlens traffic.ip_traffic_totals /data/tables /data/out/ip_totals
    python -m batchlens streaming.streaming_word_count /data/tables /data/out/words --mode overwrite

The job is named as ``<module>.<function>`` of ``batchlens.plans`` (or ``streaming.<function>``); it
reads ``<data_dir>/<table>.parquet`` and its result is written to ``out`` as Parquet (or ``--format``).
The save mode defaults to ``errorifexists``; ``--mode overwrite`` replaces an earlier result.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(name: str):
    module, _, function = name.rpartition(".")
    if not module or not function:
        raise SystemExit(f"name the job as <module>.<function>, got {name!r}")
    package = "batchlens" if module == "streaming" else "batchlens.plans"
    job = getattr(importlib.import_module(f"{package}.{module}"), function, None)
    if job is None or not callable(job):
        raise SystemExit(f"no job {name!r}")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m batchlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function>, e.g. traffic.ip_traffic_totals")
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("out", help="where to write the result")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite", "append", "ignore"])
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"batchlens {args.job}").getOrCreate()
    job(spark, args.data_dir).write.mode(args.mode).format(args.format).save(args.out)


if __name__ == "__main__":
    main()
