"""Harvest runs: argument checks and the reading window each run covers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarmeld.functions.timeparse import user_date, utc_date

FETCH_HISTORICAL = "fetch_historical"
FETCH_YESTERDAY = "fetch_yesterday"
SYNC_STATIONS = "sync_stations"
SYNC_DEVICES = "sync_devices"
FETCH_ACTIONS = (FETCH_HISTORICAL, FETCH_YESTERDAY)


def validate_historical(runs: DataFrame) -> DataFrame:
    """Check the typed dates of every ``fetch_historical`` run.

    Columns: run_id, valid, reason ('bad_format', 'reversed' or NULL),
    start_day, end_day.
    """
    hist = runs.filter(F.col("action") == FETCH_HISTORICAL)
    start = user_date(F.col("start_date"))
    end = user_date(F.col("end_date"))
    dated = hist.select("run_id", start.alias("start_day"), end.alias("end_day"))
    reason = (
        F.when(F.col("start_day").isNull() | F.col("end_day").isNull(), "bad_format")
        .when(F.col("start_day") > F.col("end_day"), "reversed")
    )
    return dated.select(
        "run_id", reason.isNull().alias("valid"), reason.alias("reason"),
        "start_day", "end_day")


def previous_utc_day(instant) -> F.Column:
    """The UTC calendar day before an instant (the daily load's day)."""
    return F.date_sub(utc_date(instant), 1)


def fetch_windows(runs: DataFrame) -> DataFrame:
    """Accepted fetch runs with the inclusive day range each may load.

    Historical runs need valid, ordered dates; a daily run covers the UTC day
    before it started.  Columns: run_id, action, started_at, start_day,
    end_day, ps_ids, device_types.
    """
    checked = validate_historical(runs).filter("valid").select("run_id", "start_day", "end_day")
    hist = (runs.filter(F.col("action") == FETCH_HISTORICAL)
            .join(checked, "run_id")
            .select("run_id", "action", "started_at", "start_day", "end_day",
                    "ps_ids", "device_types"))
    day = previous_utc_day(F.col("started_at"))
    daily = runs.filter(F.col("action") == FETCH_YESTERDAY).select(
        "run_id", "action", "started_at", day.alias("start_day"), day.alias("end_day"),
        "ps_ids", "device_types")
    return hist.unionByName(daily)
