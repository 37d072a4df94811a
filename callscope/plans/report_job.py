"""Batch job: caller activity report from a CSV export to a single CSV file.

    python -m callscope.plans.report_job INPUT OUTPUT_FOLDER [--as-of YYYY-MM-DD]

Reads the headerless 18-column export at INPUT (a file, a folder or a glob),
fails the whole job on any malformed record -- checking every column of
every row -- and writes the report to ``OUTPUT_FOLDER/<input stem>_done.csv``
as one CSV part file with a header row and NULL as an empty field.  The job
fails, writing nothing, if that path already exists.  Without ``--as-of``
the anchor is today's date in UTC, read once per run.
"""

from __future__ import annotations

import argparse
import datetime as dt
import uuid

from pyspark.sql import SparkSession

from callscope.operators.activity import caller_activity_report
from callscope.sources.export_csv import read_export_csv
from callscope.sources.fs import move_new_path, path_exists, remove_own_path
from callscope.sources.sinks import report_output_path, write_single_csv


class OutputExistsError(FileExistsError):
    """The report's output path is already there."""


def run_report(spark: SparkSession, input_path: str, output_folder: str, as_of=None) -> str:
    """Run the report job and return the output path.

    The strict check runs inside the same scan that feeds the aggregation, so
    it costs no extra pass.  The report is written to a new folder beside the
    output path and moved there when complete.  The move fails if another run
    has put a report there meanwhile; only this run's own folder is removed.
    """
    as_of = as_of or dt.datetime.now(dt.timezone.utc).date()
    out = report_output_path(input_path, output_folder)
    if path_exists(spark, out):
        raise OutputExistsError(f"output path already exists: {out}")
    report = caller_activity_report(read_export_csv(spark, input_path, strict=True), as_of)
    own = f"{out}.{uuid.uuid4().hex}"
    try:
        write_single_csv(report, own, sort_by=["aNumber"])
        move_new_path(spark, own, out)
    finally:
        remove_own_path(spark, own)
    return out


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(description="Caller activity report from a CSV signalling export.")
    parser.add_argument("input", help="export file, folder or glob")
    parser.add_argument("output_folder", help="folder that receives <input stem>_done.csv")
    parser.add_argument("--as-of", default=None, help="anchor date YYYY-MM-DD (default: today, UTC)")
    parser.add_argument("--master", default=None, help="Spark master (default: from the deployment)")
    args = parser.parse_args(argv)
    from callscope.session import build_session

    spark = build_session(args.master, app_name="caller-activity-report")
    try:
        out = run_report(spark, args.input, args.output_folder, args.as_of)
        print(out)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
