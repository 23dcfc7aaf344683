"""Run a warehouse job from the shell, for example

spark-submit --py-files tillwise.zip tillwise/__main__.py etl_from_csv /data/exports /data/run

Exits with 0 when the job has written its tables and with 1 when it failed.
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging
import sys

from tillwise.params import DEFAULT_AS_OF, RunParams
from tillwise.plans import jobs
from tillwise.session import build_session

LOG = logging.getLogger("tillwise")


def main(args: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillwise", description="Run a warehouse job.")
    parser.add_argument("job", choices=["load_staging", "run_etl", "etl_from_csv", "incremental_refresh"])
    parser.add_argument("source", help="folder holding the raw exports")
    parser.add_argument("root", help="folder for the tables that the job writes")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet", help="form of the exports")
    parser.add_argument("--single-lines", action="store_true", help="no CSV value holds a line break, so large files are split among tasks")
    parser.add_argument("--as-of", type=dt.datetime.fromisoformat, default=DEFAULT_AS_OF, help="moment that ages are measured at")
    given = parser.parse_args(args)
    if given.job == "incremental_refresh" and given.format != "parquet":
        parser.error("incremental_refresh reads Parquet exports")
    logging.basicConfig(level=logging.INFO)
    options = {"file_format": given.format} if given.job in ("load_staging", "run_etl") else {}
    if given.job in ("run_etl", "etl_from_csv"):
        options["multi_line"] = not given.single_lines
    try:
        written = getattr(jobs, given.job)(build_session(), given.source, given.root, params=RunParams(as_of=given.as_of), **options)
        written.show(100, truncate=False)
    except Exception:
        LOG.exception("%s failed", given.job)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
