"""Run one job over a data folder and write its result.

    python -m jobpulse JOB DATA_DIR OUTPUT [--format parquet|json|csv] [--master URL]
    python -m jobpulse --list

The result is written through Spark, in place of what OUTPUT held before.  Stateful
and iterative jobs keep their state under the session's checkpoint folder
(``spark.checkpoint.dir``), which must be set to shared storage.
"""

from __future__ import annotations

import argparse
import inspect

from jobpulse.plans import stream_jobs, table_jobs
from jobpulse.session import build_session


def available_jobs() -> dict:
    """Every public job function of the table and stream plans, by name."""
    found = {}
    for module in (table_jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (not name.startswith("_") and fn.__module__ == module.__name__
                    and params == ["spark", "data_dir"]):
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m jobpulse")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    if args.job not in jobs or not args.data_dir or not args.output:
        parser.error("give a job from --list, a data folder and an output path")
    spark = build_session(args.master, f"jobpulse-{args.job}")
    result = jobs[args.job](spark, args.data_dir)
    result.write.mode("overwrite").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
