"""Report jobs over the ingested readings and the landed responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarmeld.operators import reports as RP
from solarmeld.operators import responses as R
from solarmeld.plans import devices as PD
from solarmeld.plans import readings as PR


def latest_reading_per_device(spark: SparkSession, root: str) -> DataFrame:
    """Each device's most recent reading time and the points reported then."""
    return RP.latest_reading_per_device(PR.ingested_readings(spark, root))


def daily_point_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per device, point and day: counts, extremes, mean and last value."""
    return RP.daily_point_summary(PR.ingested_readings(spark, root))


def devices_without_readings(spark: SparkSession, root: str) -> DataFrame:
    """Measurable stored devices with no stored reading."""
    return RP.devices_without_readings(PD.measurable_devices(spark, root),
                                       PR.ingested_readings(spark, root))


def stale_devices(spark: SparkSession, root: str, as_of=None, max_age_hours: float = 48) -> DataFrame:
    """Measurable devices silent for longer than ``max_age_hours`` before ``as_of``.

    Without ``as_of`` the newest stored reading time is the clock, so the
    report is relative to what has been loaded.
    """
    readings = PR.ingested_readings(spark, root)
    if as_of is None:
        as_of = readings.agg(F.max("timestamp")).first()[0]
    latest = RP.latest_reading_per_device(readings)
    return RP.stale_devices(PD.measurable_devices(spark, root), latest, as_of, max_age_hours)


def flatline_points(spark: SparkSession, root: str, min_samples: int = 12) -> DataFrame:
    """Stretches of one repeated numeric value over consecutive samples."""
    return RP.flatline_points(PR.ingested_readings(spark, root, deal_by=("device_ps_key",)), min_samples)


def approx_distinct_devices_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated reporting devices per station and day; every record left has a reading."""
    return RP.approx_distinct_devices_per_day(PR.ingested_records(spark, root))


def approx_point_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile per point."""
    return RP.approx_point_quantiles(PR.ingested_readings(spark, root))


def value_text_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Non-numeric point value texts counted by point and text."""
    return RP.value_text_anomalies(PR.parse_point_values(spark, root))


def reading_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Share of the 288 five-minute slots filled per device and day."""
    return RP.reading_completeness(PR.ingested_readings(spark, root))


def reading_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Holes of missing slots inside each device's day."""
    return RP.reading_gaps(PR.ingested_readings(spark, root))


def reporting_periods(spark: SparkSession, root: str) -> DataFrame:
    """Maximal unbroken reporting periods per device."""
    return RP.reporting_periods(PR.ingested_readings(spark, root))


def _valid_records(spark: SparkSession, root: str) -> DataFrame:
    return R.valid_records(R.records(R.entries(R.route(PR.distinct_responses(spark, root)))))


def unrequested_points(spark: SparkSession, root: str) -> DataFrame:
    """Point fields returned although the request did not list them."""
    parts = R.with_request_parts(PR.distinct_responses(spark, root))
    routed = R.route(parts, ("requested",))
    return RP.unrequested_points(R.valid_records(R.records(R.entries(routed))))


def conflicting_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Reading keys delivered more than once with different values.

    Only records of a repeated device and time are unpacked into points.
    """
    return RP.conflicting_duplicates(R.unpack_points(RP.repeated_records(R.pack_points(_valid_records(spark, root)))))


def late_arrivals(spark: SparkSession, root: str, late_days: float = 2) -> DataFrame:
    """Per run: how many readings were fetched long after their time."""
    return RP.late_arrivals(R.explode_points(_valid_records(spark, root)), late_days)


def dst_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Times one device reports twice in one response (repeated DST hour)."""
    routed = R.route(PR.distinct_responses(spark, root))
    return RP.dst_collisions(R.valid_records(R.records(R.entries(routed))))


def request_key_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Device keys returned versus keys requested, per accepted response."""
    routed = R.route(PR.distinct_responses(spark, root)).filter(F.col("status") == R.OK)
    return RP.request_key_mismatch(routed)


def orphan_readings(spark: SparkSession, root: str) -> DataFrame:
    """Stored readings of device keys missing from the devices table."""
    return RP.orphan_readings(PR.ingested_readings(spark, root), PD.stored_devices(spark, root))


def device_points(spark: SparkSession, root: str) -> DataFrame:
    """Each measurable stored device with the ordered points its class requests."""
    from solarmeld.operators.catalog import catalog_points
    from solarmeld.sources import landed
    points = catalog_points(landed.point_catalog(spark, root)).select("device_class", "points", "n_points")
    devices = PD.measurable_devices(spark, root).filter("measurable")
    return devices.join(points, "device_class").select(
        "device_ps_key", "ps_id", "device_class", "points", "n_points")


def station_day_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per station and day: devices that reported, measurable devices stored,
    and their ratio.

    Every station with measurable devices has a row for every day on which any
    device reported, so a silent station shows with 0.  A device counts for
    the station it is stored under.
    """
    measurable = PD.measurable_devices(spark, root).filter("measurable").select("device_ps_key", "ps_id")
    fleet = measurable.groupBy("ps_id").agg(F.count(F.lit(1)).alias("measurable_devices"))
    seen = PR.ingested_readings(spark, root).select("device_ps_key", "reading_date").distinct()
    reporting = (seen.join(measurable, "device_ps_key").groupBy("ps_id", "reading_date")
                 .agg(F.count(F.lit(1)).alias("_reporting")))
    # The result has this size: a row for each station and day.
    out = fleet.crossJoin(seen.select("reading_date").distinct()).join(reporting, ["ps_id", "reading_date"], "left")
    devices = F.coalesce("_reporting", F.lit(0))
    return out.select("ps_id", "reading_date", devices.alias("reporting_devices"), "measurable_devices",
                      (devices / F.col("measurable_devices")).alias("coverage"))
