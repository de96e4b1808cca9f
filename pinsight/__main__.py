"""Run one pinsight job from the command line.

    python -m pinsight JOB TABLE_FOLDER [--output PATH] [--master URL] [--conf KEY=VALUE ...]

With ``--output`` the result is written there as Parquet; otherwise up to 20
rows are shown. Under ``spark-submit`` the master comes from the submit
command. ``python -m pinsight --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect

from pinsight.config import build_session
from pinsight.plans import audience, daily, delivery, history, ingest, lake, topic, tracing, upstream
from pinsight.streaming import jobs

MODULES = (topic, history, ingest, tracing, lake, daily, delivery, audience, upstream, jobs)


def job_catalogue() -> dict:
    """Public job functions of the plan and streaming modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            takes_folder = [p.name for p in params[:2]] == ["spark", "folder"]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if fn.__module__ == module.__name__ and not name.startswith("_") and takes_folder and rest_optional:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pinsight", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--master")
    parser.add_argument("--conf", action="append", default=[])
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    catalogue = job_catalogue()
    if args.list or not args.job:
        print("\n".join(sorted(catalogue)))
        return
    if args.job not in catalogue or not args.folder:
        parser.error(f"unknown job or missing folder; jobs: {', '.join(sorted(catalogue))}")
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(args.master, app_name=f"pinsight-{args.job}", **conf)
    result = catalogue[args.job](spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=True)


if __name__ == "__main__":
    main()
