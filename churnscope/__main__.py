"""Command-line runner: ``python -m churnscope <job> <input folder> [--output folder]``.

Runs one job from :mod:`churnscope.jobs` over a folder of the seven raw
Parquet tables. With ``--output`` the result is written as Parquet
(overwriting); otherwise the first rows are printed. Works the same under
``spark-submit``, which supplies the cluster's master and settings.
"""

from __future__ import annotations

import argparse
import inspect

from churnscope import jobs
from churnscope.session import build_session


def available_jobs() -> list[str]:
    """Names of the jobs that take (spark, path)."""
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "path"]
                  and all(p.default is not p.empty for p in list(inspect.signature(fn).parameters.values())[2:]))


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments, run the job, then print or write its result."""
    parser = argparse.ArgumentParser(prog="churnscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("input", help="folder holding <table>.parquet for the seven raw tables")
    parser.add_argument("--output", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--master", default=None, help="Spark master (default: spark-submit's, else local)")
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)

    spark = build_session(args.master, args.shuffle_partitions)
    result = getattr(jobs, args.job)(spark, args.input)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
