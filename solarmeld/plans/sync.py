"""Station and device sync jobs: landed listing pages -> stored tables.

Each sync cuts every listing, projects the accepted objects, and merges
them into a keyed Parquet table (newest object wins whole, nothing is
deleted).  Failed pages and keyless objects go to a quarantine table, and
each listing's stop reason to a listing report; both are written per run,
so a rerun replaces rather than duplicates them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from solarmeld.operators import listings as L
from solarmeld.plans.tables import merge_snapshot, read_table, replace_runs
from solarmeld.session import new_work_dir
from solarmeld.sources import landed


def _table_schema(fields, key_type=T.StringType()) -> T.StructType:
    kinds = {"text": T.StringType(), "double": T.DoubleType(), "int": T.IntegerType()}
    cols = [T.StructField(name, kinds[kind]) for name, _, kind in fields]
    return T.StructType(cols + [T.StructField("fetched_at", T.TimestampType()),
                                T.StructField("response_id", T.LongType()),
                                T.StructField("pos", T.IntegerType())])


STATIONS = _table_schema(L.STATION_FIELDS)
DEVICES = _table_schema(L.DEVICE_FIELDS)


def _sync(spark: SparkSession, pages: DataFrame, warehouse: str, name: str, listing: list[str],
          entity: str, project, key: str, fields, schema: T.StructType) -> DataFrame:
    flags = L.page_flags(pages)
    walked = L.cut_pages(flags, listing)
    objects = L.accepted_objects(flags, walked, entity)
    projected = project(objects)
    stored_cols = [f[0] for f in fields] + ["fetched_at", "response_id", "pos"]
    merge_snapshot(spark, projected.filter(F.col(key).isNotNull()).select(*stored_cols),
                   f"{warehouse}/{name}", schema, [key], L.PAGE_VERSION)

    failed = (pages.select("run_id", "response_id", "page", "body", "error")
              .join(flags.filter("failed").join(walked, "response_id", "left_semi").select("response_id"), "response_id", "left_semi")
              .select("run_id", "response_id", "page", F.lit(None).cast("int").alias("pos"),
                      F.lit(L.FAILED_PAGE).alias("reason"),
                      F.coalesce("error", "body").alias("fragment")))
    keyless = projected.filter(F.col(key).isNull()).join(
        objects.select("response_id", "pos", "page", F.to_json("obj").alias("_obj")), ["response_id", "pos"]
    ).select("run_id", "response_id", "page", "pos", F.lit(f"missing_{key}").alias("reason"),
             F.col("_obj").alias("fragment"))
    replace_runs(failed.unionByName(keyless), pages, f"{warehouse}/{name}_quarantine")
    replace_runs(L.listing_summary(walked, listing), pages, f"{warehouse}/{name}_listings")
    return read_table(spark, f"{warehouse}/{name}", schema)


def sync_stations(spark: SparkSession, pages: DataFrame, warehouse: str) -> DataFrame:
    """Merge landed station-list pages into ``warehouse``/stations."""
    return _sync(spark, pages, warehouse, "stations", L.STATION_LISTING, "station",
                 L.project_stations, "ps_id", L.STATION_FIELDS, STATIONS)


def sync_devices(spark: SparkSession, pages: DataFrame, warehouse: str) -> DataFrame:
    """Merge landed device-list pages into ``warehouse``/devices."""
    return _sync(spark, pages, warehouse, "devices", L.DEVICE_LISTING, "device",
                 L.project_devices, "device_ps_key", L.DEVICE_FIELDS, DEVICES)


def refresh_stations(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Station sync of every landed page; returns the stored stations table."""
    warehouse = warehouse or new_work_dir(spark, "stations")
    table = sync_stations(spark, landed.station_pages(spark, root), warehouse)
    return table.select(*[f[0] for f in L.STATION_FIELDS], "fetched_at")


def refresh_devices(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Device sync of every landed page; returns the stored devices table."""
    warehouse = warehouse or new_work_dir(spark, "devices")
    table = sync_devices(spark, landed.device_pages(spark, root), warehouse)
    return table.select(*[f[0] for f in L.DEVICE_FIELDS], "fetched_at")
