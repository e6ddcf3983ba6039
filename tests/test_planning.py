"""Batches, hour slices and the request work list."""

import datetime as dt
import json

from solarmeld import schemas
from solarmeld.operators.runs import fetch_windows, validate_historical


def windows(spark, rows):
    return spark.createDataFrame(rows, "run_id string, start_day date, end_day date")


def d(s):
    return dt.date.fromisoformat(s)


def test_run_validation_and_windows(spark):
    rows = [("ok", "a", "fetch_historical", dt.datetime(2025, 9, 3, tzinfo=dt.timezone.utc), "2025-9-5", "2025-09-06", None, None, None),
            ("rev", "a", "fetch_historical", dt.datetime(2025, 9, 3, tzinfo=dt.timezone.utc), "2025-10-12", "2025-10-09", None, None, None),
            ("fmt", "a", "fetch_historical", dt.datetime(2025, 9, 3, tzinfo=dt.timezone.utc), "10/02/2025", "2025-10-09", None, None, None),
            ("bad", "a", "fetch_historical", dt.datetime(2025, 9, 3, tzinfo=dt.timezone.utc), "2025-09-31", "2025-10-09", None, None, None),
            ("nul", "a", "fetch_historical", dt.datetime(2025, 9, 3, tzinfo=dt.timezone.utc), None, "", None, None, None),
            ("y", "a", "fetch_yesterday", dt.datetime(2024, 2, 29, 18, 0, tzinfo=dt.timezone.utc), None, None, None, None, None)]
    runs = spark.createDataFrame(rows, schemas.HARVEST_RUNS)
    got = {r.run_id: (r.valid, r.reason, r.start_day) for r in validate_historical(runs).collect()}
    assert got == {"ok": (True, None, d("2025-09-05")), "rev": (False, "reversed", d("2025-10-12")),
                   "fmt": (False, "bad_format", None), "bad": (False, "bad_format", None),
                   "nul": (False, "bad_format", None)}
    win = {r.run_id: (r.start_day, r.end_day) for r in fetch_windows(runs).collect()}
    assert win == {"ok": (d("2025-09-05"), d("2025-09-06")), "y": (d("2024-02-28"), d("2024-02-28"))}
