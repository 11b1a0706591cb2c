"""Command line: ``python -m pumpline JOB FOLDER [--out PATH] [--show N]``.

Runs one named job over a folder of input tables on a local session (or the session that
``spark-submit`` provides) and either writes the result as Parquet or prints its first rows.
"""

from __future__ import annotations

import argparse
import logging

from . import queries
from .plans import jobs
from .streaming import queries as stream_queries


def job_table():
    table = {}
    for module in (queries, jobs, stream_queries):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                table.setdefault(name, fn)
    table["prepare_from_raw"] = jobs.prepare_from_raw_run
    return table


def main(argv=None) -> None:
    table = job_table()
    parser = argparse.ArgumentParser(prog="pumpline", description="Run a pumpline job over a folder of input tables.")
    parser.add_argument("job", choices=sorted(table))
    parser.add_argument("folder", help="folder holding measurements.parquet, signals.parquet, ...")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--cores", default="*")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")

    from pyspark.sql import SparkSession

    active = SparkSession.getActiveSession()
    if active is None:
        from .session import local_session

        active = local_session(cores=args.cores)
    result = table[args.job](active, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
