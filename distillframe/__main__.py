"""CLI entry point: `python -m distillframe summarize train infer --config config.yaml`."""

import argparse
import json
import logging
from collections.abc import Sequence

from distillframe.config import Config, load_config
from distillframe.plans.run import JOBS, run_job
from distillframe.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="distillframe",
        description="Distil a summarizer on Spark.",
        epilog="jobs:\n"
        + "\n".join(f"  {name:21}{job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "jobs",
        nargs="+",
        choices=JOBS,
        metavar="JOB",
        help="the jobs to run, in this order",
    )
    parser.add_argument(
        "--config",
        help="a YAML file of paths and settings; the defaults apply without it",
    )
    args = parser.parse_args(argv)
    config = load_config(args.config) if args.config else Config()

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("distillframe").setLevel(logging.INFO)
    spark = build_session()
    for job in args.jobs:
        print(json.dumps({"job": job, **run_job(spark, job, config)}))


if __name__ == "__main__":
    main()
