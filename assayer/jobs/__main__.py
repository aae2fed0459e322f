"""Run a built-in job: ``python -m assayer.jobs NAME DATA_DIR``. Without arguments, list the available jobs."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from assayer.jobs.index import discover_jobs
from assayer.runtime import get_session
from assayer.sources.workspace import Workspace


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, store its report in the workspace, and print the first rows."""
    jobs = discover_jobs()
    parser = argparse.ArgumentParser(prog="python -m assayer.jobs", description=__doc__)
    parser.add_argument("name", nargs="?", choices=jobs, metavar="NAME")
    parser.add_argument(
        "data_dir", nargs="?", help="the folder with one NAME.parquet per table"
    )
    parser.add_argument(
        "--workspace",
        help="where to write (default: a new folder under spark.checkpoint.dir)",
    )
    args = parser.parse_args(argv)

    if args.name is None:
        for name, job in jobs.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    if args.data_dir is None:
        parser.error("give the data folder")

    spark = get_session(args.name)
    job = jobs[args.name]
    workspace = Workspace(spark, args.workspace)
    job_kwargs = (
        {"workspace": workspace}
        if "workspace" in inspect.signature(job).parameters
        else {}
    )
    workspace.store("report", job(spark, args.data_dir, **job_kwargs)).show()
    print(f"The whole report is in {workspace.path('report')}")


if __name__ == "__main__":
    main()
