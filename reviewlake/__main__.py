"""Run one job from the command line.

    python -m reviewlake JOB TABLES_DIR [--output PATH] [--master URL] [--set key=value ...]

The job's result is written as Parquet to ``--output`` (replacing it), or its
first rows are printed.  ``--set`` passes job parameters, for example
``--set cutoff=1483228800``; integer values are converted.
"""

from __future__ import annotations

import argparse
import importlib

from reviewlake.session import build_session

MODULES = ("reports", "collection", "loads", "exports", "changes", "streams", "graphs", "learned")


def find_job(name: str):
    for module in MODULES:
        job = getattr(importlib.import_module(f"reviewlake.jobs.{module}"), name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def _value(text: str):
    try:
        return int(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m reviewlake", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("--output")
    parser.add_argument("--master")
    parser.add_argument("--set", action="append", default=[], metavar="KEY=VALUE")
    args = parser.parse_args(argv)
    params = dict(item.split("=", 1) for item in args.set)
    spark = build_session(args.master)
    result = find_job(args.job)(spark, args.tables_dir, **{k: _value(v) for k, v in params.items()})
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
