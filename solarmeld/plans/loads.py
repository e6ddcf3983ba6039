"""Load jobs: the historical backfill and the previous-day load.

Both merge long reading rows into a Parquet ``readings`` table partitioned by
``reading_date``: only the dates a load touches are read back and
rewritten, the newest version per (device, timestamp, point) wins, and a
rerun changes nothing.  Rejects and ingest counts are written per run, so
reruns replace rather than duplicate them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarmeld import schemas
from solarmeld.operators import planning as PL
from solarmeld.operators import reports as RP
from solarmeld.operators import responses as R
from solarmeld.operators.readings import STORED_COLUMNS, merge_points, newest_points, unpack_merged
from solarmeld.operators.runs import (FETCH_ACTIONS, FETCH_HISTORICAL, FETCH_YESTERDAY,
                                      fetch_windows)
from solarmeld.plans import readings as PR
from solarmeld.plans.tables import merge_partitioned, path_exists, read_table, replace_runs
from solarmeld.session import new_work_dir
from solarmeld.sources import landed

READING_SORT = ["device_ps_key", "timestamp", "point_id"]
# Points that one task sorts as long rows.
POINTS_A_TASK = 1_000_000
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@dataclass
class LoadReport:
    """Where a load wrote, and which reading dates it rewrote."""
    warehouse: str
    touched_dates: list = field(default_factory=list)

    @property
    def readings(self) -> str:
        return f"{self.warehouse}/readings"

    @property
    def rejects(self) -> str:
        return f"{self.warehouse}/rejects"

    @property
    def ingest_counts(self) -> str:
        return f"{self.warehouse}/ingest_counts"


def merge_readings(spark: SparkSession, rows: DataFrame, warehouse: str, touched: list | None = None) -> list:
    """Merge long reading rows into ``warehouse``/readings; returns rewritten dates."""
    return merge_partitioned(spark, rows.select(*STORED_COLUMNS), f"{warehouse}/readings",
                             schemas.READINGS, schemas.READING_KEY, schemas.READING_VERSION,
                             "reading_date", READING_SORT, touched)


def merge_records(spark: SparkSession, packed: DataFrame, warehouse: str, touched: list, points: int = 0) -> list:
    """Merge packed records into ``warehouse``/readings; returns rewritten dates.

    Records are compared, gathered by date and sorted before they become a row
    for each point.  ``points`` is about how many those will be, so that as
    many tasks sort them as keep that in memory.
    """
    path, touched = f"{warehouse}/readings", sorted(day for day in touched if day is not None)
    if not touched:
        return []
    parts, order = 1 + points // POINTS_A_TASK, ["reading_date", "device_ps_key", "timestamp"]
    if path_exists(spark, path):
        newest = newest_points(packed, parts=parts)
        stored = spark.read.schema(schemas.READINGS).parquet(path).filter(F.col("reading_date").isin(touched))
        merged = merge_points(stored, newest, parts + stored.count() // POINTS_A_TASK)
        rows = unpack_merged(merged.sortWithinPartitions(*order))
    else:
        newest = newest_points(packed, ("reading_date", "device_ps_key"), parts, in_order=True)
        rows = R.unpack_points(newest.sortWithinPartitions(*order))
    # Each task has few dates.  With their files open together, Spark does not sort the long rows by date once more.
    conf = rows.sparkSession.conf
    before = conf.get(OPEN_FILES)
    conf.set(OPEN_FILES, "20")
    try:
        (rows.select(*[F.col(f.name).cast(f.dataType) for f in schemas.READINGS.fields])
         .write.option("partitionOverwriteMode", "dynamic").mode("overwrite").partitionBy("reading_date").parquet(path))
    finally:
        conf.set(OPEN_FILES, before)
    return touched


def load_responses(spark: SparkSession, responses: DataFrame, windows: DataFrame,
                   warehouse: str, run_reports: bool = True) -> list:
    """Load landed responses of accepted runs into ``warehouse``.

    ``windows`` (run_id, start_day, end_day) bounds each run's rows.  Bodies
    are read once: their packed records are persisted and feed the readings
    merge, the response statuses, the record rejects and the ingest counts.
    Responses are dealt out before that, as landed files may be few or of
    uneven size.  Rejects and counts replace the loaded runs' partitions,
    so a rerun never duplicates them.  With ``run_reports=False`` (a
    stream's micro-batch, which sees only part of a run) statuses and record
    rejects are merged into keyed stores instead, and rejects are derived
    from those.  Returns the rewritten reading dates.
    """
    from pyspark import StorageLevel

    # One short row for each run, so that no body is shuffled by its run.
    scoped = responses.join(F.broadcast(windows.select("run_id", "start_day", "end_day")), "run_id")
    dealt, keep = scoped.repartition("response_id"), ("start_day", "end_day")
    if run_reports:
        dealt, keep = R.with_request_parts(dealt), (*keep, "slice_start")
    facts = R.response_facts(R.route(dealt, keep=keep))
    facts = facts.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid = facts.filter(F.col("points").isNotNull())
        in_range = valid.filter(F.col("reading_date").between(F.col("start_day"), F.col("end_day")))
        # The dates are known from the records, before they become many rows.
        points = dict(in_range.groupBy("reading_date").agg(F.sum(F.size("points") + 1)).collect())
        touched = merge_records(spark, in_range, warehouse, list(points), sum(points.values()))

        statuses = facts.filter(F.col("answer").isNotNull()).select(
            "response_id", "run_id", "fetched_at", "answer.*").dropDuplicates(["response_id"])
        bad = facts.filter(F.col("reason").isNotNull()).select(*schemas.REJECTS.fieldNames()).dropDuplicates(
            ["response_id", "device_ps_key", "record_pos"])
        if not run_reports:
            merge_reject_facts(spark, statuses, bad, warehouse)
            return touched
        rejects = R.response_rejects(statuses).unionByName(bad)
        replace_runs(rejects, windows, f"{warehouse}/rejects")

        batches = PL.date_batches(windows)
        counts = RP.ingest_counts(valid.withColumnRenamed("points", "fields"), batches)
        replace_runs(counts, windows, f"{warehouse}/ingest_counts")
    finally:
        facts.unpersist()
    return touched


def merge_reject_facts(spark: SparkSession, statuses: DataFrame, bad: DataFrame,
                       warehouse: str) -> None:
    """Keyed merge of response statuses and record rejects into the stores
    from which rejects are derived (replays merge into the same rows)."""
    merge_partitioned(spark, statuses, f"{warehouse}/response_status", schemas.RESPONSE_STATUS,
                      ["response_id"], ["fetched_at", "attempt"], "run_id", ["response_id"])
    merge_partitioned(spark, bad, f"{warehouse}/record_rejects", schemas.REJECTS,
                      ["response_id", "device_ps_key", "record_pos"], ["response_id"], "run_id",
                      ["response_id"])


def load_runs(spark: SparkSession, root: str, warehouse: str,
              actions: tuple[str, ...] = FETCH_ACTIONS) -> LoadReport:
    """Load every accepted fetch run of the given kinds into ``warehouse``.

    Runs with bad or reversed dates are refused (they have no window).
    """
    windows = (fetch_windows(landed.harvest_runs(spark, root))
               .filter(F.col("action").isin(*actions)))
    touched = load_responses(spark, landed.minute_responses(spark, root), windows, warehouse)
    return LoadReport(warehouse, touched)


def readings_table(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_table(spark, f"{warehouse}/readings", schemas.READINGS).select(*STORED_COLUMNS)


def backfill(spark: SparkSession, root: str, warehouse: str) -> LoadReport:
    """Historical backfill of every valid ``fetch_historical`` run."""
    return load_runs(spark, root, warehouse, (FETCH_HISTORICAL,))


def previous_day(spark: SparkSession, root: str, warehouse: str) -> LoadReport:
    """Daily load of every ``fetch_yesterday`` run, each bounded to the UTC
    day before it started (the run's start is the clock)."""
    return load_runs(spark, root, warehouse, (FETCH_YESTERDAY,))


def backfill_readings(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Run the backfill into a warehouse folder and return the readings table."""
    warehouse = warehouse or new_work_dir(spark, "backfill")
    backfill(spark, root, warehouse)
    return readings_table(spark, warehouse)


def load_previous_day(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Run the previous-day load into a warehouse folder and return the readings."""
    warehouse = warehouse or new_work_dir(spark, "daily")
    previous_day(spark, root, warehouse)
    return readings_table(spark, warehouse)


def touched_dates(spark: SparkSession, root: str) -> DataFrame:
    """Reading dates each fetch run's in-range accepted records touch."""
    win = fetch_windows(landed.harvest_runs(spark, root)).select("run_id", "start_day", "end_day")
    resp = PR.distinct_responses(spark, root).join(win, "run_id")
    checked = R.records(R.entries(R.route(resp, keep=("start_day", "end_day"))))
    day = F.to_date("timestamp")
    valid = checked.filter(F.col("reason").isNull() & day.between(F.col("start_day"), F.col("end_day")))
    return RP.touched_dates(R.explode_points(valid))


def ingest_counts(spark: SparkSession, root: str) -> DataFrame:
    """What each fetch run ingested, per hour slice, 7-day batch and run."""
    runs = fetch_windows(landed.harvest_runs(spark, root))
    parts = R.with_request_parts(landed.minute_responses(spark, root))
    valid = R.valid_records(R.records(R.entries(R.route(parts, ("slice_start",)))))
    return RP.ingest_counts(valid, PL.date_batches(runs))
