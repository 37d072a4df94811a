import glob
import os

import pytest

from callscope.functions.periods import DEFAULT_AS_OF
from callscope.operators.activity import caller_activity_joined, caller_activity_report, stage_counts
from callscope.operators.filters import recent_records
from callscope.plans import report_job
from callscope.plans.report_job import OutputExistsError, run_report
from tests.golden import GOLDEN_LINES, GOLDEN_REPORT, write_lines


def _report_dict(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


def test_report_job_writes_one_csv_file(spark, scratch):
    path = write_lines(os.path.join(scratch, "in"), "full_export.csv", GOLDEN_LINES)
    out = run_report(spark, path, os.path.join(scratch, "done"), DEFAULT_AS_OF)
    assert out.endswith("done/full_export_done.csv")
    parts = glob.glob(os.path.join(out, "part-*"))
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as fh:
        text = fh.read().splitlines()
    assert text[0] == "aNumber,outgoing_calls_30,outgoing_calls_30_upd,outgoing_calls_60_upd,outgoing_calls_90_upd"
    assert text[1:] == ["01001,1,1,1,1", "1001,2,2,4,6", "1002,,,,", "1003,,,,2", "1004,,,,"]


def test_report_job_refuses_existing_output(spark, scratch):
    path = write_lines(os.path.join(scratch, "in"), "x.csv", GOLDEN_LINES)
    run_report(spark, path, os.path.join(scratch, "done"), DEFAULT_AS_OF)
    with pytest.raises(OutputExistsError):
        run_report(spark, path, os.path.join(scratch, "done"), DEFAULT_AS_OF)


# Each replacement breaks one golden row on purpose.
BROKEN = {
    "too_few_fields": GOLDEN_LINES[0].rsplit(",", 1)[0],
    "too_many_fields": GOLDEN_LINES[0] + ",0",
    "bad_timestamp": GOLDEN_LINES[0].replace('"2024-01-31 23:59:59"', '"nope"'),
    "impossible_date": GOLDEN_LINES[0].replace('"2024-01-31"', '"2024-02-30"'),
    "unpadded_date": GOLDEN_LINES[0].replace('"2024-01-31"', '"2024-1-31"'),
}


def test_failed_job_writes_nothing(spark, scratch):
    lines = [BROKEN["too_many_fields"]] + GOLDEN_LINES[1:]
    path = write_lines(os.path.join(scratch, "in"), "bad.csv", lines)
    out_folder = os.path.join(scratch, "done")
    with pytest.raises(Exception, match="malformed export record"):
        run_report(spark, path, out_folder, DEFAULT_AS_OF)
    assert not os.path.exists(os.path.join(out_folder, "bad_done.csv"))


def test_report_of_another_run_is_kept(spark, scratch, monkeypatch):
    path = write_lines(scratch, "export.csv", GOLDEN_LINES)
    write = report_job.write_single_csv

    def write_late(df, target, **options):
        os.makedirs(os.path.join(scratch, "out", "export_done.csv"))
        open(os.path.join(scratch, "out", "export_done.csv", "other"), "w").close()
        write(df, target, **options)

    monkeypatch.setattr(report_job, "write_single_csv", write_late)
    with pytest.raises(Exception, match="exist"):
        run_report(spark, path, os.path.join(scratch, "out"), DEFAULT_AS_OF)
    assert os.listdir(os.path.join(scratch, "out")) == ["export_done.csv"]
    assert os.listdir(os.path.join(scratch, "out", "export_done.csv")) == ["other"]


def test_command_line_entry_point(scratch):
    import subprocess
    import sys

    path = write_lines(os.path.join(scratch, "in"), "cli_export.csv", GOLDEN_LINES)
    out_folder = os.path.join(scratch, "done")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo + os.pathsep + os.environ.get("PYTHONPATH", ""))
    proc = subprocess.run(
        [sys.executable, "-m", "callscope.plans.report_job", path, out_folder, "--as-of", "2024-05-31", "--master", "local[2]"],
        capture_output=True, text=True, env=env, timeout=300,
    )
    assert proc.returncode == 0, proc.stderr[-2000:]
    out = proc.stdout.strip().splitlines()[-1]
    assert out.endswith("cli_export_done.csv")
    parts = glob.glob(os.path.join(out, "part-*"))
    with open(parts[0], encoding="utf-8") as fh:
        assert fh.read().splitlines()[1:] == ["01001,1,1,1,1", "1001,2,2,4,6", "1002,,,,", "1003,,,,2", "1004,,,,"]


def test_default_anchor_is_today(spark, scratch):
    import datetime as dt

    from callscope.functions.periods import boundary

    today = dt.datetime.now(dt.timezone.utc).date()
    # One made-up call inside the "30" period counted from today, one far outside it.
    inside = boundary(today, 2) + dt.timedelta(days=1)
    line = GOLDEN_LINES[0].replace('"2024-01-31","2024-01-31 23:59:59"', f'"{inside}","{inside} 12:00:00"')
    path = write_lines(os.path.join(scratch, "in"), "today.csv", [line, GOLDEN_LINES[1]])
    out = run_report(spark, path, os.path.join(scratch, "done"))
    rows = spark.read.csv(out, header=True).collect()
    assert [tuple(r) for r in rows] == [("1001", "1", "1", "1", "1")]


def test_report_job_reads_a_folder_of_daily_files(spark, scratch):
    folder = os.path.join(scratch, "export_2024")
    for i, chunk in enumerate([GOLDEN_LINES[:6], GOLDEN_LINES[6:12], GOLDEN_LINES[12:]]):
        write_lines(folder, f"sw0000{i}_2024060{i + 1}.csv", chunk)
    out = run_report(spark, folder, os.path.join(scratch, "done"), DEFAULT_AS_OF)
    assert out.endswith("done/export_2024_done.csv")
    rows = spark.read.csv(out, header=True, schema="aNumber string, a bigint, b bigint, c bigint, d bigint").collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == GOLDEN_REPORT
