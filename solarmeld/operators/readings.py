"""Reading-table operators: newest version per key, range filters, resampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solarmeld.functions.jsonfields import number_from_text
from solarmeld.functions.timeparse import floor_minutes
from solarmeld.operators.runs import previous_utc_day
from solarmeld.schemas import READING_KEY, READING_VERSION

STORED_COLUMNS = ["device_ps_key", "timestamp", "point_id", "value", "value_text",
                  "reading_date", "fetched_at", "response_id", "record_pos"]


def latest_per_key(rows: DataFrame, key=READING_KEY, version=READING_VERSION,
                   cluster: list[str] | None = None) -> DataFrame:
    """Keep the row with the greatest version for every key.

    A NULL key part is one value.  Identical repeated rows (repeated landings)
    collapse here too, so callers need no separate de-duplication.  Planned
    as one aggregation: ``max_by`` of the whole row by its version is merged
    partially on each task before the exchange, so repeated versions of a
    key never cross the network more than once per task.
    """
    keys = list(cluster or []) + [k for k in key if k not in (cluster or [])]
    payload = [c for c in rows.columns if c not in keys]
    order = F.struct(*[F.col(c) for c in version])
    agg = rows.groupBy(*keys).agg(F.max_by(F.struct(*payload), order).alias("_row"))
    return agg.select(*keys, "_row.*").select(*rows.columns)


# Packed records are dealt out by these; all rows of a key meet in one task.
DEVICE_DAY = ("device_ps_key", "reading_date")


def newest_points(packed: DataFrame, deal_by: tuple[str, ...] = DEVICE_DAY, parts: int | None = None,
                  in_order: bool = False) -> DataFrame:
    """Packed records with only those points that no newer record of the same device and time has.

    Gives the same rows as ``latest_per_key`` once unpacked, but whole records
    are shuffled and sorted, and not a row for each of their points.  Records
    that are left without points go, unless they are the newest one that had none.
    The result stays dealt out by ``deal_by``, which later groupings can use.

    Packed records take many times their shuffled size in memory once they
    are sorted.  With ``parts``, the number of tasks that they are dealt to, a
    caller who knows the size of its input keeps each sort in memory.
    ``in_order`` gives each task a range of ``deal_by`` instead, for writing.
    """
    version = F.struct(*READING_VERSION)
    newest = Window.partitionBy("reading_date", "device_ps_key", "timestamp").orderBy(version.desc())
    deal = packed.repartitionByRange if in_order else packed.repartition
    dealt = deal(*([parts] if parts else []), *deal_by).withColumn("_copy", F.coalesce(F.lag(version).over(newest) == version, F.lit(False)))
    # Null for copies of a record, which are not collected.
    names = F.when(~F.col("_copy"), F.map_keys("points"))
    known = dealt.withColumn("_newer", F.collect_list(names).over(newest.rowsBetween(Window.unboundedPreceding, -1)))
    left = F.when(F.size("_newer") == 0, F.col("points")).otherwise(
        F.map_filter("points", lambda name, _: ~F.exists("_newer", lambda names: F.array_contains(names, name))))
    first_empty = (F.size("points") == 0) & ~F.exists("_newer", lambda names: F.size(names) == 0)
    return (known.filter(~F.col("_copy")).withColumn("_left", left).filter((F.size("_left") > 0) | first_empty)
            .withColumn("points", F.col("_left")).select(*packed.columns))


def merge_points(stored: DataFrame, packed: DataFrame, parts: int) -> DataFrame:
    """Stored long rows merged with packed records, as records that ``unpack_merged`` makes long.

    The newest version of each reading wins whole, and of equal versions the
    packed one.  Neither side may hold a reading twice, as after
    ``newest_points``.  Records meet the stored rows of their device and time,
    so they need not become a row for each point to be compared.
    """
    key = ["reading_date", "device_ps_key", "timestamp"]
    version = lambda row: F.struct(*[row[c] for c in READING_VERSION])
    both = stored.select(*key, F.struct(*READING_VERSION, "point_id", "value", "value_text").alias("_old")).unionByName(
        packed.select(*key, F.struct(*READING_VERSION, "points").alias("_new")), allowMissingColumns=True)
    met = both.repartitionByRange(parts, "reading_date", "device_ps_key").groupBy(*key).agg(
        F.collect_list("_old").alias("_old"), F.collect_list("_new").alias("_new"))

    def holds(new, point):
        return F.when(point.isNull(), F.size(new["points"]) == 0).otherwise(F.array_contains(F.map_keys(new["points"]), point))

    def outdated(new, point):
        return F.exists("_old", lambda old: old["point_id"].eqNullSafe(point) & (version(old) > version(new)))

    kept = F.filter("_old", lambda old: ~F.exists("_new", lambda new: holds(new, old["point_id"]) & (version(new) >= version(old))))
    # A record without points is one reading, whose point is null.
    entries = lambda new: F.when(F.size(new["points"]) > 0, F.map_entries(new["points"])).otherwise(
        F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("string").alias("value"))))
    left = lambda new: F.when(F.size("_old") == 0, entries(new)).otherwise(
        F.filter(entries(new), lambda entry: ~outdated(new, entry["key"])))
    record = lambda row, is_stored, value, points: F.struct(
        *[row[c].alias(c) for c in READING_VERSION], F.lit(is_stored).alias("is_stored"), value.alias("stored_value"), points.alias("points"))
    return met.select(*key, F.inline(F.concat(
        F.transform(kept, lambda old: record(old, True, old["value"], F.array(
            F.struct(old["point_id"].alias("key"), old["value_text"].alias("value"))))),
        F.transform("_new", lambda new: record(new, False, F.lit(None).cast("double"), left(new))))))


def unpack_merged(merged: DataFrame) -> DataFrame:
    """Long rows of ``merge_points``."""
    long = merged.select("*", F.inline("points").alias("point_id", "value_text"))
    value = F.when(F.col("is_stored"), F.col("stored_value")).otherwise(number_from_text(F.col("value_text")))
    return long.withColumn("value", value).select(*STORED_COLUMNS)


def in_windows(rows: DataFrame, windows: DataFrame) -> DataFrame:
    """Rows whose run window (``start_day``..``end_day``) holds their date."""
    return (rows.join(windows.select("run_id", "start_day", "end_day"), "run_id")
            .filter(F.col("reading_date").between(F.col("start_day"), F.col("end_day")))
            .drop("start_day", "end_day"))


def checked_range(start_date: str, end_date: str):
    """Parse user-typed bounds, refusing bad or reversed dates."""
    import datetime as dt
    import re

    def parse(text: str) -> dt.date:
        m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", text or "")
        if not m:
            raise ValueError(f"bad date {text!r}: expected YYYY-MM-DD")
        try:
            return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
        except ValueError as exc:
            raise ValueError(f"bad date {text!r}: {exc}") from None

    start, end = parse(start_date), parse(end_date)
    if start > end:
        raise ValueError(f"start {start} is after end {end}")
    return start, end


def filter_date_range(readings: DataFrame, start_date: str, end_date: str) -> DataFrame:
    """Readings from start 00:00:00 to end 23:59:59, whole days included.

    The bound is on ``reading_date``, the partition column of the stored
    table, so only the touched date folders are read.
    """
    start, end = checked_range(start_date, end_date)
    return readings.filter(F.col("reading_date").between(F.lit(start), F.lit(end)))


def filter_yesterday(readings: DataFrame, as_of) -> DataFrame:
    """Readings of the UTC calendar day before the instant ``as_of``."""
    day = previous_utc_day(F.lit(as_of).cast("timestamp"))
    return readings.filter(F.col("reading_date") == day)


def resample(readings: DataFrame, minutes: int = 5) -> DataFrame:
    """Last sample of each point per ``minutes`` bucket, labelled by bucket start.

    One grouping by (device, day, point, bucket), as no bucket crosses midnight;
    ``max_by`` over a struct of the ordering columns keeps the value of the
    latest sample even when NULL.
    """
    if not 1 <= minutes <= 1440:
        raise ValueError("minutes must be from 1 to 1440")
    rows = readings.filter(F.col("point_id").isNotNull()).select(
        "device_ps_key", "reading_date", "point_id", "value", "value_text",
        floor_minutes(F.col("timestamp"), minutes).alias("bucket_start"),
        F.struct("timestamp", "fetched_at", "response_id", "record_pos").alias("_order"))
    last = F.max_by(F.struct("value", "value_text"), F.col("_order"))
    agg = rows.groupBy("device_ps_key", "reading_date", "point_id", "bucket_start").agg(
        last.alias("_last"), F.count(F.lit(1)).cast("int").alias("n_samples"))
    return agg.select("device_ps_key", "point_id", "bucket_start",
                      "_last.value", "_last.value_text", "n_samples")
