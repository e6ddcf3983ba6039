"""Reports over the readings table: freshness, daily summaries, coverage of
the five-minute grid, flatlines, sketches and data-quality findings.

Per-device windows run over de-duplicated slots or per-key rows, which are
bounded by the time span (288 slots a day), not by how often data was
re-fetched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solarmeld.functions.timeparse import floor_minutes, ntz_epoch_micros
from solarmeld.functions import jsonfields as J
from solarmeld.operators.responses import point_fields

SLOT_MINUTES = 5
SLOTS_PER_DAY = 24 * 60 // SLOT_MINUTES


def latest_reading_per_device(readings: DataFrame) -> DataFrame:
    """Each device's latest reading time and how many points it reported then."""
    per_ts = readings.groupBy("device_ps_key", "reading_date", "timestamp").agg(
        F.count("point_id").alias("n_points"), F.count("value").alias("n_numeric"))
    last = per_ts.groupBy("device_ps_key").agg(
        F.max("timestamp").alias("last_ts"),
        F.max_by(F.struct("n_points", "n_numeric"), "timestamp").alias("_at"))
    return last.select("device_ps_key", "last_ts",
                       F.col("_at.n_points").cast("int").alias("n_points"),
                       F.col("_at.n_numeric").cast("int").alias("n_numeric"))


def daily_point_summary(readings: DataFrame) -> DataFrame:
    """Per device, point and day: counts, min, max, mean and the last value."""
    return readings.filter(F.col("point_id").isNotNull()).groupBy(
        "device_ps_key", "point_id", "reading_date").agg(
        F.count(F.lit(1)).cast("int").alias("samples"),
        F.count("value").cast("int").alias("numeric"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("avg_value"),
        F.max_by("value", "timestamp").alias("last_value"))


def devices_without_readings(measurable: DataFrame, readings: DataFrame) -> DataFrame:
    """Measurable devices with no reading row at all."""
    seen = readings.select("device_ps_key").distinct()
    return measurable.filter("measurable").join(seen, "device_ps_key", "left_anti").select(
        "device_ps_key", "ps_id", "device_class")


def stale_devices(measurable: DataFrame, latest: DataFrame, as_of, max_age_hours: float = 48) -> DataFrame:
    """Measurable devices with no reading since ``as_of`` minus ``max_age_hours``."""
    limit = F.timestamp_add("SECOND", F.lit(int(-max_age_hours * 3600)),
                            F.lit(as_of).cast("timestamp_ntz"))
    joined = measurable.filter("measurable").join(
        latest.select("device_ps_key", "last_ts"), "device_ps_key", "left")
    return joined.filter(F.col("last_ts").isNull() | (F.col("last_ts") < limit)).select(
        "device_ps_key", "ps_id", "last_ts")


def flatline_points(readings: DataFrame, min_samples: int = 12) -> DataFrame:
    """Stretches where a point repeats one numeric value over consecutive samples."""
    rows = readings.filter(F.col("point_id").isNotNull()).select(
        "device_ps_key", "point_id", "timestamp", "value")
    order = Window.partitionBy("device_ps_key", "point_id").orderBy("timestamp")
    prev = F.lag("value").over(order)
    starts = F.when(F.col("value").isNull() | prev.isNull() | (F.col("value") != prev), 1).otherwise(0)
    marked = rows.select("*", starts.alias("_start"))
    grouped = marked.select("*", F.sum("_start").over(
        order.rowsBetween(Window.unboundedPreceding, 0)).alias("_run"))
    runs = grouped.filter(F.col("value").isNotNull()).groupBy("device_ps_key", "point_id", "_run").agg(
        F.min("timestamp").alias("run_start"), F.max("timestamp").alias("run_end"),
        F.count(F.lit(1)).cast("int").alias("n_samples"), F.first("value").alias("value"))
    return runs.filter(F.col("n_samples") >= min_samples).select(
        "device_ps_key", "point_id", "run_start", "run_end", "n_samples", "value")


def approx_distinct_devices_per_day(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of reporting devices per station and day.

    The sketch is merged partially on each task before the exchange, so a
    station holding a large share of the rows costs one small sketch per task.
    """
    return readings.groupBy("ps_id", "reading_date").agg(
        F.approx_count_distinct("device_ps_key", rsd).alias("devices"))


def approx_point_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of every point's values."""
    vals = readings.filter(F.col("value").isNotNull() & F.col("point_id").isNotNull())
    agg = vals.groupBy("point_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.5, 0.95], accuracy).alias("_q"))
    return agg.select("point_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def value_text_anomalies(values: DataFrame) -> DataFrame:
    """Counts of non-numeric value texts by point and text (NULL is a group)."""
    return values.filter(~F.col("is_numeric")).groupBy("point_id", "value_text").agg(
        F.count(F.lit(1)).alias("n"))


def present_slots(readings: DataFrame) -> DataFrame:
    """Distinct (device, day, five-minute slot) with any reading row."""
    return readings.select(
        "device_ps_key", "reading_date",
        floor_minutes(F.col("timestamp"), SLOT_MINUTES).alias("slot")).distinct()


def reading_completeness(readings: DataFrame) -> DataFrame:
    """Share of the day's 288 five-minute slots each device filled."""
    slot = floor_minutes(F.col("timestamp"), SLOT_MINUTES)
    days = readings.groupBy("device_ps_key", "reading_date").agg(
        F.size(F.collect_set(slot)).alias("present_slots"), F.size(F.collect_set("point_id")).alias("points"))
    return days.select("device_ps_key", "reading_date", "present_slots",
                       (F.col("present_slots") / F.lit(float(SLOTS_PER_DAY))).alias("completeness"), "points")


def _slot_index(slot) -> F.Column:
    return (ntz_epoch_micros(slot) / (SLOT_MINUTES * 60_000_000)).cast("long")


def reading_gaps(readings: DataFrame) -> DataFrame:
    """Runs of absent slots between two present slots of one device-day."""
    slots = present_slots(readings)
    order = Window.partitionBy("device_ps_key", "reading_date").orderBy("slot")
    prev = F.lag("slot").over(order)
    with_prev = slots.select("*", prev.alias("_prev"))
    step = F.timestamp_diff("MINUTE", F.col("_prev"), F.col("slot")) / SLOT_MINUTES
    gaps = with_prev.filter(F.col("_prev").isNotNull() & (step > 1))
    return gaps.select(
        "device_ps_key", "reading_date",
        F.timestamp_add("MINUTE", F.lit(SLOT_MINUTES), F.col("_prev")).alias("gap_start"),
        F.timestamp_add("MINUTE", F.lit(-SLOT_MINUTES), F.col("slot")).alias("gap_end"),
        (step - 1).cast("int").alias("n_slots"))


def reporting_periods(readings: DataFrame) -> DataFrame:
    """Maximal unbroken runs of present slots per device, across midnight."""
    slots = present_slots(readings).select("device_ps_key", "slot").distinct()
    order = Window.partitionBy("device_ps_key").orderBy("slot")
    island = _slot_index(F.col("slot")) - F.row_number().over(order)
    marked = slots.select("*", island.alias("_island"))
    return marked.groupBy("device_ps_key", "_island").agg(
        F.min("slot").alias("period_start"), F.max("slot").alias("period_end"),
        F.count(F.lit(1)).cast("int").alias("n_slots")).drop("_island")


def unrequested_points(valid: DataFrame) -> DataFrame:
    """Point fields returned outside the request's point list.

    ``valid`` holds valid records with ``requested`` (the request's point
    ids).  The comparison runs per record, so only the unrequested fields
    are exploded.
    """
    names = F.map_keys(point_fields(F.col("fields")))
    asked = F.coalesce(F.col("requested"), F.array().cast("array<string>"))
    extra = F.filter(names, lambda n: ~F.array_contains(asked, n))
    rows = valid.select("device_ps_key", "fetched_at", F.explode(extra).alias("point_id"))
    return rows.groupBy("point_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("device_ps_key").alias("n_devices"),
        F.min("fetched_at").alias("first_fetched"))


def repeated_records(packed: DataFrame) -> DataFrame:
    """Packed records that share their device and time with another one."""
    same_time = Window.partitionBy("device_ps_key", "timestamp")
    return packed.withColumn("_records", F.count(F.lit(1)).over(same_time)).filter("_records > 1").drop("_records")


def conflicting_duplicates(points: DataFrame) -> DataFrame:
    """Reading keys delivered more than once with different value texts."""
    rows = points.filter(F.col("point_id").isNotNull())
    agg = rows.groupBy("device_ps_key", "timestamp", "point_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_versions"),
        F.size(F.collect_set(F.struct("value_text"))).alias("n_values"),
        F.max_by(F.struct("value_text"), F.struct("fetched_at", "response_id", "record_pos"))
        ["value_text"].alias("latest_value_text"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"))
    return agg.filter(F.col("n_values") >= 2)


def late_arrivals(points: DataFrame, late_days: float = 2) -> DataFrame:
    """Per run: rows, rows fetched more than ``late_days`` after their time, max lag."""
    lag_hours = ((F.unix_micros("fetched_at") - ntz_epoch_micros(F.col("timestamp")))
                 / F.lit(3_600_000_000.0))
    rows = points.select("run_id", lag_hours.alias("lag_hours"))
    return rows.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((F.col("lag_hours") > 24 * late_days).cast("long")).alias("late_rows"),
        F.max("lag_hours").alias("max_lag_hours"))


def dst_collisions(valid: DataFrame) -> DataFrame:
    """Wall-clock times one device reports twice in one response."""
    present = F.map_filter(point_fields(F.col("fields")), lambda k, v: v.isNotNull())
    canon = F.to_json(F.array_sort(F.map_entries(present)))
    rows = valid.select("response_id", "device_ps_key", "timestamp", canon.alias("_canon"))
    agg = rows.groupBy("response_id", "device_ps_key", "timestamp").agg(
        F.count(F.lit(1)).cast("int").alias("n_records"),
        (F.count_distinct("_canon") > 1).alias("values_differ"))
    return agg.filter(F.col("n_records") >= 2)


def request_key_mismatch(routed_ok: DataFrame) -> DataFrame:
    """Keys returned but not requested, and requested but not returned."""
    asked = F.try_variant_get(F.try_parse_json("request"), "$.ps_key_list", "array<string>")
    rows = routed_ok.filter(F.col("result_data").isNotNull()).select(
        "response_id", F.map_keys("result_data").alias("_got"),
        F.coalesce(asked, F.array().cast("array<string>")).alias("_asked"))
    extra = rows.select("response_id", F.explode(F.array_except("_got", "_asked")).alias("device_ps_key"),
                        F.lit("unrequested").alias("kind"))
    lost = rows.select("response_id", F.explode(F.array_except("_asked", "_got")).alias("device_ps_key"),
                       F.lit("not_returned").alias("kind"))
    return extra.unionByName(lost)


def orphan_readings(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Readings whose device key is not in the devices table."""
    per_device = readings.groupBy("device_ps_key").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"))
    return per_device.join(devices.select("device_ps_key"), "device_ps_key", "left_anti")


def ingest_counts(valid: DataFrame, batches: DataFrame) -> DataFrame:
    """Distinct records and point values per run, 7-day batch and hour slice.

    ``valid``: valid records (one row per record, not per point) with
    run_id, device_ps_key, timestamp, fields and the request's
    ``slice_start`` (see ``with_request_parts``).  ``batches``: run_id,
    batch_start, batch_end.  A record's slice is its request's start hour
    and its batch the run batch holding that hour.

    Counting works on records: each carries its set of point names, and a
    (device, timestamp) seen in several records of one group unions its
    sets, so point values are counted without exploding every point.
    """

    names = F.map_keys(point_fields(F.col("fields")))
    rows = valid.select("run_id", "device_ps_key", "timestamp", "slice_start", names.alias("_names"))
    b = batches.select("run_id", "batch_start", "batch_end")
    placed = rows.join(b, (rows["run_id"] == b["run_id"])
                       & (F.to_date(rows["slice_start"]).between(b["batch_start"], b["batch_end"])), "left")
    # All levels are counted from one grouping, so the records are read once.
    seen = placed.groupBy(rows["run_id"], "device_ps_key", "timestamp").agg(
        F.collect_set(F.struct("batch_start", "slice_start", "_names")).alias("_seen"))
    # Records outside every batch (a run without accepted dates) count for the run alone.
    inside = F.filter("_seen", lambda s: s["batch_start"].isNotNull())
    no_date, no_time = F.lit(None).cast("date"), F.lit(None).cast("timestamp_ntz")

    def per_group(level, records, group):
        """A level's groups of one device and time, each with its number of points."""
        points = lambda g: F.size(F.array_distinct(F.flatten(F.transform(
            F.filter(records, lambda s: group(s).eqNullSafe(g)), lambda s: s["_names"]))))
        return F.transform(F.array_distinct(F.transform(records, group)), lambda g: F.struct(
            g["batch_start"].alias("batch_start"), g["slice_start"].alias("slice_start"),
            F.lit(level).alias("level"), points(g).alias("_points")))

    group = lambda batch, slice_start: F.struct(batch.alias("batch_start"), slice_start.alias("slice_start"))
    counted = seen.select("run_id", F.inline(F.concat(
        per_group(2, inside, lambda s: group(s["batch_start"], s["slice_start"])),
        per_group(1, inside, lambda s: group(s["batch_start"], no_time)),
        per_group(0, F.col("_seen"), lambda s: group(no_date, no_time)))))
    return counted.groupBy("run_id", "batch_start", "slice_start", "level").agg(
        F.count(F.lit(1)).alias("records"), F.sum("_points").cast("long").alias("point_values"))


def touched_dates(rows: DataFrame) -> DataFrame:
    """Reading dates each run's in-range rows touch, with row counts."""
    return rows.groupBy("run_id", "reading_date").agg(F.count(F.lit(1)).alias("rows"))
