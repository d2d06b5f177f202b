"""Command-line entry point: ``python -m foldwise JOB DATA_DIR [OUTPUT]``, or ``--list``."""

import argparse
import inspect
import logging

from foldwise.catalogue import discover_jobs
from foldwise.runtime import build_session
from foldwise.sources.outputs import Output


def main(argv: list[str] | None = None, packages: tuple[str, ...] = ()) -> None:
    jobs = discover_jobs(*packages)
    parser = argparse.ArgumentParser(
        prog="foldwise", description="Run a job and show the first rows of its result."
    )
    parser.add_argument("job", nargs="?", choices=sorted(jobs), metavar="JOB")
    parser.add_argument(
        "data_dir", nargs="?", help="the folder that holds the input tables"
    )
    parser.add_argument(
        "output",
        nargs="?",
        help="where to write the job's tables, and its result under 'result'",
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set one"
    )
    parser.add_argument("--list", action="store_true", help="list the jobs and stop")
    args = parser.parse_args(argv)
    if args.list:
        for name, job in jobs.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    if not args.data_dir:
        parser.error("name a job and its data folder")

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("foldwise").setLevel(logging.INFO)
    spark = build_session(args.master)
    job = jobs[args.job]
    accepts_output = "output" in inspect.signature(job).parameters
    result_df = (
        job(spark, args.data_dir, output=args.output)
        if accepts_output
        else job(spark, args.data_dir)
    )
    if args.output:
        result_df = (
            Output(spark, args.output).child("result").save_all(rows=result_df)["rows"]
        )
    result_df.show(truncate=False)
    if args.output and (version := Output(spark, args.output).current()):
        print(f"The job's tables are in {version.folder}")


if __name__ == "__main__":
    main()
