"""Jobs over landed minute-data responses: statuses, records, readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarmeld.operators import responses as R
from solarmeld.operators.readings import (DEVICE_DAY, STORED_COLUMNS, filter_date_range as _date_range,
                                          filter_yesterday as _yesterday, newest_points,
                                          resample)
from solarmeld.operators.runs import FETCH_ACTIONS, fetch_windows
from solarmeld.session import new_work_dir
from solarmeld.sources import landed


# Landed bytes whose records one task sorts: about a million points, or 100 MB in memory.
BYTES_A_TASK = 2_000_000
# The same as text, for bodies that are compressed more than usual.
TEXT_A_TASK = 16_000_000


def record_parts(spark: SparkSession, root: str) -> int:
    """How many tasks the records of all landed responses are dealt to.

    Files of similar bodies can be many times smaller than their text, so both sizes count.
    """
    text = landed.minute_responses(spark, root).agg(F.sum(F.octet_length("body").cast("long"))).first()[0] or 0
    return max(2, 1 + landed.table_bytes(spark, root, "minute_responses") // BYTES_A_TASK, 1 + text // TEXT_A_TASK)


def distinct_responses(spark: SparkSession, root: str) -> DataFrame:
    """Landed responses with repeated landings (same ``response_id``) collapsed.

    Few responses land twice.  Their ids are looked up first, from that one
    column, so that only their bodies are shuffled.
    """
    every = landed.minute_responses(spark, root)
    path = new_work_dir(spark, "repeated-landings")
    (every.groupBy("response_id").agg(F.count("*").alias("n")).filter("n > 1").select("response_id")
     .write.mode("overwrite").parquet(path))
    repeated = spark.read.schema("response_id long").parquet(path)
    if repeated.isEmpty():
        return every
    once = every.join(repeated, "response_id", "left_anti")
    return once.unionByName(every.join(repeated, "response_id", "left_semi").dropDuplicates(["response_id"]))


def _checked(spark: SparkSession, root: str):
    routed = R.route(distinct_responses(spark, root))
    ents = R.entries(routed)
    return ents, R.records(ents)


def route_responses(spark: SparkSession, root: str) -> DataFrame:
    """One status per distinct landed response."""
    return R.response_statuses(landed.minute_responses(spark, root)).select(
        "response_id", "run_id", "ps_id", "attempt", "fetched_at", "status", "result_code")


def flatten_readings(spark: SparkSession, root: str) -> DataFrame:
    """One row per device entry and record position of accepted responses."""
    _, checked = _checked(spark, root)
    return checked.select("response_id", "run_id", "fetched_at", "device_ps_key",
                          "record_pos", F.to_json("record").alias("record"))


def parse_reading_time(spark: SparkSession, root: str) -> DataFrame:
    """Compact record stamps parsed to wall-clock TIMESTAMP_NTZ."""
    _, checked = _checked(spark, root)
    return checked.filter(F.col("fields").isNotNull()).select(
        "response_id", "device_ps_key", "record_pos", "stamp_text", "timestamp")


def validate_records(spark: SparkSession, root: str) -> DataFrame:
    """Every device entry and record that cannot become readings, with why."""
    ents, checked = _checked(spark, root)
    return R.record_rejects(ents, checked).select(
        "response_id", "device_ps_key", "record_pos", "reason")


def _exploded(spark: SparkSession, root: str) -> DataFrame:
    _, checked = _checked(spark, root)
    return R.explode_points(R.valid_records(checked))


def explode_points(spark: SparkSession, root: str) -> DataFrame:
    """Long rows of every valid record, with the version ordering replays."""
    return _exploded(spark, root).select(*STORED_COLUMNS)


def parse_point_values(spark: SparkSession, root: str) -> DataFrame:
    """Each returned point value as a number, its text kept."""
    return _exploded(spark, root).filter(F.col("point_id").isNotNull()).select(
        "response_id", "device_ps_key", "record_pos", "point_id", "value_text", "value",
        F.col("value").isNotNull().alias("is_numeric"))


def latest_readings(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of every reading key across all fetches.

    Copies of a response collapse here, so its body is never shuffled.
    """
    records = R.records(R.entries(R.route(landed.minute_responses(spark, root))))
    packed = R.pack_points(R.valid_records(records))
    return R.unpack_points(newest_points(packed, parts=record_parts(spark, root))).select(*STORED_COLUMNS)


def run_records(spark: SparkSession, root: str,
                     actions: tuple[str, ...] = FETCH_ACTIONS) -> DataFrame:
    """Packed records of accepted fetch runs, kept inside each run's day range.

    Responses are joined to the run windows first so
    that responses of refused runs are never parsed.
    """
    windows = (fetch_windows(landed.harvest_runs(spark, root))
               .filter(F.col("action").isin(*actions))
               .select("run_id", "start_day", "end_day"))
    resp = landed.minute_responses(spark, root).join(windows, "run_id")
    checked = R.records(R.entries(R.route(resp, keep=("start_day", "end_day"))))
    day = F.to_date("timestamp")
    valid = checked.filter(F.col("reason").isNull()
                           & day.between(F.col("start_day"), F.col("end_day")))
    return R.pack_points(valid)


def ingested_records(spark: SparkSession, root: str, actions: tuple[str, ...] = FETCH_ACTIONS,
                     deal_by: tuple[str, ...] = DEVICE_DAY) -> DataFrame:
    """The readings table as the loads leave it, its points still packed in their records."""
    return newest_points(run_records(spark, root, actions), deal_by, record_parts(spark, root))


def ingested_readings(spark: SparkSession, root: str, actions: tuple[str, ...] = FETCH_ACTIONS,
                      deal_by: tuple[str, ...] = DEVICE_DAY) -> DataFrame:
    """The readings table as the loads leave it: newest row per key over
    every accepted run of the given kinds.  This is the batch form of the
    streaming ingest and the input of the reading reports."""
    return R.unpack_points(ingested_records(spark, root, actions, deal_by)).select(*STORED_COLUMNS, "ps_id")


def filter_date_range(spark: SparkSession, root: str, start_date: str = "2025-10-01",
                      end_date: str = "2025-10-31") -> DataFrame:
    """Stored readings between two typed dates, whole days included."""
    return _date_range(latest_readings(spark, root), start_date, end_date).select(
        "device_ps_key", "timestamp", "point_id", "value", "value_text", "reading_date")


def filter_yesterday(spark: SparkSession, root: str,
                     as_of: str = "2025-10-22T01:00:00+00:00") -> DataFrame:
    """Stored readings of the UTC day before the instant ``as_of``."""
    return _yesterday(latest_readings(spark, root), as_of).select(
        "device_ps_key", "timestamp", "point_id", "value", "value_text", "reading_date")


def resample_readings(spark: SparkSession, root: str, minutes: int = 5) -> DataFrame:
    """Stored readings on a regular grid of ``minutes``."""
    return resample(latest_readings(spark, root), minutes)
