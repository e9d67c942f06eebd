"""Run a corpus job: `python -m tidewell.llm JOB DATA_DIR [--output PATH] [--save PATH]`."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tidewell.llm import jobs
from tidewell.storage.scratch import releasing_steps

JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and save its result or show its first rows."""
    parser = argparse.ArgumentParser(
        prog="tidewell.llm", description="Run a corpus job."
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("data_dir")
    parser.add_argument("--output", help="the folder for the files that the job keeps")
    parser.add_argument("--save", help="write the whole result here as Parquet")
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    options = {"output": args.output} if args.output else {}
    if options and "output" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} keeps no files of its own; use --save for its result")
    with releasing_steps():
        result = job(SparkSession.builder.getOrCreate(), args.data_dir, **options)
        if args.save:
            result.write.parquet(args.save)
        else:
            result.show()


if __name__ == "__main__":
    main()
