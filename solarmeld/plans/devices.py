"""Jobs that classify stored devices and select what each fetch run covers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarmeld.operators import catalog as C
from solarmeld.operators import devices as D
from solarmeld.operators.runs import FETCH_ACTIONS
from solarmeld.plans.listings import devices_from_pages
from solarmeld.sources import landed


def stored_devices(spark: SparkSession, root: str) -> DataFrame:
    return devices_from_pages(landed.device_pages(spark, root))


def classified_devices(spark: SparkSession, root: str) -> DataFrame:
    catalog = landed.point_catalog(spark, root)
    return D.classify(stored_devices(spark, root), catalog)


def measurable_devices(spark: SparkSession, root: str) -> DataFrame:
    catalog = landed.point_catalog(spark, root)
    return D.measurable(D.classify(stored_devices(spark, root), catalog), C.catalog_points(catalog))


def classify_devices(spark: SparkSession, root: str) -> DataFrame:
    """The catalog class of every stored device and the rule that decided it."""
    return classified_devices(spark, root).select(
        "device_ps_key", "ps_id", "type_name", "device_type", "device_class", "method")


def filter_measurable(spark: SparkSession, root: str) -> DataFrame:
    """Classified devices split into fetchable ones and rejects with a reason."""
    return measurable_devices(spark, root).select(
        "device_ps_key", "device_class", "measurable", "reason")


def fetch_runs(spark: SparkSession, root: str) -> DataFrame:
    return landed.harvest_runs(spark, root).filter(F.col("action").isin(*FETCH_ACTIONS))


def filter_by_station(spark: SparkSession, root: str) -> DataFrame:
    """Stored devices each fetch run selects by its station list."""
    return D.filter_by_station(stored_devices(spark, root), fetch_runs(spark, root))


def _selected(spark: SparkSession, root: str, runs: DataFrame | None = None) -> DataFrame:
    runs = runs if runs is not None else fetch_runs(spark, root)
    catalog = landed.point_catalog(spark, root)
    devices = stored_devices(spark, root)
    classified = D.measurable(D.classify(devices, catalog), C.catalog_points(catalog))
    by_station = D.filter_by_station(devices, runs)
    withcls = by_station.join(
        classified.select("device_ps_key", "device_class", "type_name", "measurable"),
        "device_ps_key")
    return D.filter_by_device_type(withcls, runs)


def filter_by_device_type(spark: SparkSession, root: str) -> DataFrame:
    """Station-selected devices kept by the run's type list."""
    return _selected(spark, root).select("run_id", "device_ps_key", "ps_id", "device_class")


def grouped_devices(spark: SparkSession, root: str, runs: DataFrame | None = None) -> DataFrame:
    kept = _selected(spark, root, runs).filter("measurable")
    return D.group_devices(kept)


def group_devices(spark: SparkSession, root: str) -> DataFrame:
    """Sorted key lists of fetchable devices per (run, station, class)."""
    return grouped_devices(spark, root)


def key_chunks(spark: SparkSession, root: str, runs: DataFrame | None = None,
               max_keys: int = D.MAX_KEYS_PER_REQUEST) -> DataFrame:
    kept = _selected(spark, root, runs).filter("measurable")
    return D.chunk_selected_keys(kept, max_keys)


def chunk_device_keys(spark: SparkSession, root: str,
                      max_keys: int = D.MAX_KEYS_PER_REQUEST) -> DataFrame:
    """Request-sized chunks of each station-class key list."""
    return key_chunks(spark, root, None, max_keys)
