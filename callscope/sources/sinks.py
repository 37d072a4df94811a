"""Writing a report as one CSV file."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame


def report_output_path(input_path: str, output_folder: str) -> str:
    """``<output_folder>/<input file stem>_done.csv`` for an input export.

    Only a trailing ``.csv`` is removed from the input's name; the name of a
    folder of part files is used as it is.
    """
    name = posixpath.basename(input_path.rstrip("/"))
    stem = name[: -len(".csv")] if name.endswith(".csv") else name
    return f"{output_folder.rstrip('/')}/{stem}_done.csv"


def write_single_csv(df: DataFrame, path: str, sort_by: list[str] | None = None) -> None:
    """Write ``df`` as a CSV folder holding one part file with a header row.

    NULL is written as an empty field, an empty string as ``""``, and
    leading or trailing spaces are kept (a caller ``' '`` stays a caller).
    The write fails, writing nothing, if
    ``path`` exists.  ``repartition(1)`` gathers the rows after the upstream
    aggregation has run at full width (``coalesce(1)`` would squeeze that
    aggregation into a single task as well).
    """
    out = df.repartition(1)
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    out.write.mode("errorifexists").csv(
        path, header=True, sep=",", nullValue="", emptyValue='""',
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
    )
