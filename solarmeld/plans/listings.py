"""Station and device sync jobs over landed listing pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solarmeld.functions import jsonfields as J
from solarmeld.operators import listings as L
from solarmeld.operators.readings import latest_per_key
from solarmeld.operators.runs import SYNC_DEVICES
from solarmeld.sources import landed

STATION_COLUMNS = [f[0] for f in L.STATION_FIELDS]
DEVICE_COLUMNS = [f[0] for f in L.DEVICE_FIELDS]


def _station_walk(pages: DataFrame):
    flags = L.page_flags(pages)
    return flags, L.cut_pages(flags, L.STATION_LISTING)


def _device_walk(pages: DataFrame):
    flags = L.page_flags(pages)
    return flags, L.cut_pages(flags, L.DEVICE_LISTING)


def station_objects(pages: DataFrame) -> DataFrame:
    flags, walked = _station_walk(pages)
    return L.accepted_objects(flags, walked, "station")


def device_objects(pages: DataFrame) -> DataFrame:
    flags, walked = _device_walk(pages)
    return L.accepted_objects(flags, walked, "device")


def stations_from_pages(pages: DataFrame) -> DataFrame:
    return L.refresh(L.project_stations(station_objects(pages)), "ps_id", L.STATION_FIELDS)


def devices_from_pages(pages: DataFrame) -> DataFrame:
    return L.refresh(L.project_devices(device_objects(pages)), "device_ps_key", L.DEVICE_FIELDS)


def cut_pages_stations(spark: SparkSession, root: str) -> DataFrame:
    """Accepted pages and stop reason of every station listing."""
    _, walked = _station_walk(landed.station_pages(spark, root))
    return L.listing_summary(walked, L.STATION_LISTING)


def cut_pages_devices(spark: SparkSession, root: str) -> DataFrame:
    """Accepted pages and stop reason of every (run, station) device listing."""
    _, walked = _device_walk(landed.device_pages(spark, root))
    return L.listing_summary(walked, L.DEVICE_LISTING)


def union_pages(spark: SparkSession, root: str) -> DataFrame:
    """All objects of accepted station and device pages, duplicates kept."""
    cols = ["entity", "run_id", "response_id", "page", "pos", "fetched_at",
            F.to_json("obj").alias("obj")]
    st = station_objects(landed.station_pages(spark, root)).select(*cols)
    dv = device_objects(landed.device_pages(spark, root)).select(*cols)
    return st.unionByName(dv)


def project_stations(spark: SparkSession, root: str) -> DataFrame:
    """Accepted station objects as the 17 stored fields, before de-duplication."""
    proj = L.project_stations(station_objects(landed.station_pages(spark, root)))
    return proj.select("response_id", "pos", *STATION_COLUMNS)


def project_devices(spark: SparkSession, root: str) -> DataFrame:
    """Accepted device objects as the 17 stored fields, before de-duplication."""
    proj = L.project_devices(device_objects(landed.device_pages(spark, root)))
    return proj.select("response_id", "pos", *DEVICE_COLUMNS)


def refresh_stations_table(spark: SparkSession, root: str) -> DataFrame:
    """The stations table: newest accepted object per ps_id, never deleting."""
    return stations_from_pages(landed.station_pages(spark, root))


def refresh_devices_table(spark: SparkSession, root: str) -> DataFrame:
    """The devices table: newest accepted object per device key."""
    return devices_from_pages(landed.device_pages(spark, root))


def station_history(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct version of each station with its validity interval."""
    proj = L.project_stations(station_objects(landed.station_pages(spark, root)))
    return L.history(proj, "ps_id", L.STATION_FIELDS,
                     ["ps_name", "description", "online_status", "update_time_api"])


def device_history(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct version of each device, moves included."""
    proj = L.project_devices(device_objects(landed.device_pages(spark, root)))
    return L.history(proj, "device_ps_key", L.DEVICE_FIELDS,
                     ["ps_id", "type_name", "device_type", "dev_status", "dev_fault_status"])


def device_moves(spark: SparkSession, root: str) -> DataFrame:
    """Each change of a device's reported station between accepted listings."""
    return L.moves(L.project_devices(device_objects(landed.device_pages(spark, root))))


def stations_missing_from_listing(spark: SparkSession, root: str) -> DataFrame:
    """Stored stations absent from the latest complete station listing.

    Only the chosen listing's run id (one value) comes back to the driver.
    """
    pages = landed.station_pages(spark, root)
    flags, walked = _station_walk(pages)
    summary = L.listing_summary(walked, L.STATION_LISTING)
    complete = summary.filter(F.col("stop_reason").isin(L.SHORT_PAGE, L.COUNT_REACHED)).select("run_id")
    last_fetch = pages.groupBy("run_id").agg(F.max("fetched_at").alias("_last"))
    latest = (complete.join(last_fetch, "run_id")
              .agg(F.max_by("run_id", F.struct("_last", "run_id")).alias("run_id")).first())
    proj = L.project_stations(L.accepted_objects(flags, walked, "station"))
    keyed = proj.filter(F.col("ps_id").isNotNull())
    if latest is None or latest["run_id"] is None:
        return keyed.select("ps_id", F.col("fetched_at").alias("last_seen"),
                            F.col("run_id").alias("latest_run_id")).limit(0)
    latest_run = latest["run_id"]
    seen = keyed.groupBy("ps_id").agg(F.max("fetched_at").alias("last_seen"))
    in_latest = keyed.filter(F.col("run_id") == latest_run).select("ps_id")
    return (seen.join(in_latest, "ps_id", "left_anti")
            .select("ps_id", "last_seen", F.lit(latest_run).alias("latest_run_id")))


def merge_station_snapshot(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Apply one station listing to the stations stored before it.

    The old table is built from pages of other runs fetched before the
    run's first page; the run's own newest rows replace old rows by ps_id
    when newer, and stations it does not list stay.  Without ``run_id`` the
    most recent station run is applied.
    """
    pages = landed.station_pages(spark, root)
    starts = pages.groupBy("run_id").agg(F.min("fetched_at").alias("_first"))
    if run_id is None:
        row = starts.agg(F.max_by(F.struct("run_id", "_first"), F.struct("_first", "run_id")).alias("r")).first()
        chosen = row["r"] if row else None
    else:
        chosen = starts.filter(F.col("run_id") == run_id).first()
    if chosen is None:
        raise ValueError(f"no station pages for run {run_id!r}")
    run, first = chosen["run_id"], chosen["_first"]
    run_pages = pages.filter(F.col("run_id") == run)
    before = pages.filter((F.col("run_id") != run) & (F.col("fetched_at") < F.lit(first)))
    old = stations_from_pages(before).withColumn("_new", F.lit(0))
    new = stations_from_pages(run_pages).withColumn("_new", F.lit(1))
    merged = latest_per_key(old.unionByName(new), ["ps_id"], ["fetched_at", "_new"])
    return merged.select("ps_id", "ps_name", "description", "update_time_api", "fetched_at")


def device_listing_targets(spark: SparkSession, root: str) -> DataFrame:
    """Stations each device sync had to list, and whether it landed them.

    For a target of 'all' the stations are those stored from station pages
    fetched before the sync started.
    """
    runs = landed.harvest_runs(spark, root).filter(F.col("action") == SYNC_DEVICES)
    target = F.regexp_replace(F.col("sync_target"), r"^\s+|\s+$", "")
    syncs = runs.select("run_id", "started_at", target.alias("_target"))
    single = syncs.filter(F.lower("_target") != "all").select("run_id", F.col("_target").alias("ps_id"))
    all_runs = syncs.filter(F.lower("_target") == "all").select(
        F.col("run_id").alias("_run"), F.col("started_at").alias("_started"))
    # Each 'all' sync walks the listings by itself, over the pages that had come before it started.
    flags = L.page_flags(landed.station_pages(spark, root))
    before = flags.drop("objects").join(all_runs, flags["fetched_at"] < all_runs["_started"])
    accepted = L.cut_pages(before, ["_run", *L.STATION_LISTING]).filter("accepted").select("_run", "response_id")
    listed = flags.select("response_id", F.explode("objects").alias("obj")).select(
        "response_id", J.text_field(F.col("obj"), "ps_id").alias("ps_id")).filter(F.col("ps_id").isNotNull()).distinct()
    known = accepted.join(listed, "response_id").select(F.col("_run").alias("run_id"), "ps_id").distinct()
    targets = single.unionByName(known)
    pages = landed.device_pages(spark, root).groupBy("run_id", F.col("ps_id").cast("string").alias("ps_id")).agg(
        F.count(F.lit(1)).cast("int").alias("pages"))
    joined = targets.join(pages, ["run_id", "ps_id"], "left")
    return joined.select("run_id", "ps_id", F.col("pages").isNotNull().alias("listed"),
                         F.coalesce("pages", F.lit(0)).alias("pages"))
