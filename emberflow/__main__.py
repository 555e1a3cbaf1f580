"""Run one job over a folder of landed tables and write its result.

    python -m emberflow <job> <data_dir> <output_dir> [--format parquet|json|csv]
    python -m emberflow --list

Jobs that ask a model need ``--scorer`` with the address of its server.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from emberflow.operators.scoring import HttpScorer
from emberflow.plans import climate, detection, history, images, incidents, ingest, monitoring, redrive, scoring, tuning

JOBS = {
    name: getattr(module, name)
    for module in (detection, ingest, scoring, images, monitoring, incidents, tuning, history, climate, redrive)
    for name in getattr(module, "__all__", ())
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="emberflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--scorer", metavar="URL", help="model server that triage or confirmation asks")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.data_dir or not args.output_dir:
        parser.error("need a known job, a data folder and an output folder")
    options = {}
    if "scorer" in inspect.signature(JOBS[args.job]).parameters:
        if not args.scorer:
            parser.error(f"{args.job} asks a model: give its server's address with --scorer")
        # Confirmation reads a reply whatever its status, triage only successful ones.
        options["scorer"] = HttpScorer(args.scorer, any_status=not args.job.startswith("triage"))
    spark = SparkSession.builder.appName(f"emberflow-{args.job}").getOrCreate()
    JOBS[args.job](spark, args.data_dir, **options).write.mode("overwrite").format(args.format).save(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
