"""Command line: ``python -m mergecast.llm JOB --input-dir DIR --output-dir DIR`` stores ``JOB.parquet``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from mergecast.llm import jobs
from mergecast.session import build_session
from mergecast.sources.reports import write_table
from mergecast.sources.storage import join_path

JOBS = {
    name: function
    for name, function in inspect.getmembers(jobs, inspect.isfunction)
    if list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    summaries = (
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="mergecast.llm",
        description="Prepare a text corpus for training a language model.",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB", help="what to run")
    parser.add_argument(
        "--input-dir",
        required=True,
        help="folder with one <table>.parquet per corpus table",
    )
    parser.add_argument(
        "--output-dir",
        required=True,
        help="folder for the result and for any files of the job",
    )
    args = parser.parse_args(argv)

    job = JOBS[args.job]
    writes_files = "output_dir" in inspect.signature(job).parameters
    job_kwargs = (
        {"output_dir": join_path(args.output_dir, args.job)} if writes_files else {}
    )
    result = job(build_session(), args.input_dir, **job_kwargs)
    write_table(result, args.output_dir, args.job).show(truncate=40)


if __name__ == "__main__":
    main()
