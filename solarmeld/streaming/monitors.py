"""Streaming monitors: reject counts and device-table upkeep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from solarmeld import schemas
from solarmeld.operators import listings as L
from solarmeld.plans.tables import merge_partitioned, path_exists, read_table, remove_own_folder, replace_runs
from solarmeld.session import new_work_dir
from solarmeld.sources import landed
from solarmeld.streaming.ingest import rejects_view, response_stream, store_reject_facts


def _start(stream: DataFrame, on_batch, checkpoint: str):
    return (stream.writeStream.foreachBatch(on_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def reject_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Current reject counts per (run_id, reason) from the stored facts."""
    return rejects_view(spark, warehouse).groupBy("run_id", "reason").agg(F.count(F.lit(1)).alias("n"))


def streaming_reject_monitor(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Count minute-data rejects by run and reason as responses land.

    Each batch merges keyed reject facts; the counts of the runs a batch
    touched are then recomputed and replace those runs' rows, so repeated
    landings and replayed batches never add to a count, and an expired-token
    attempt stops counting once its retry lands.
    """
    warehouse = warehouse or new_work_dir(spark, "reject-monitor")
    counts_path = f"{warehouse}/reject_counts"

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        store_reject_facts(spark, batch, warehouse)
        counts = reject_counts(spark, warehouse).join(batch.select("run_id"), "run_id", "left_semi")
        replace_runs(counts, batch, counts_path)

    _start(response_stream(spark, root), on_batch, f"{warehouse}/_checkpoint").awaitTermination()
    schema = T.StructType([T.StructField("reason", T.StringType()), T.StructField("n", T.LongType()),
                           T.StructField("run_id", T.StringType())])
    return read_table(spark, counts_path, schema).filter("reason IS NOT NULL").select("run_id", "reason", "n")


PAGE_SCHEMA = schemas.DEVICE_PAGES


def device_status_batch(spark: SparkSession, batch: DataFrame, warehouse: str) -> None:
    """Merge one batch of device pages and rebuild the device table.

    Pages are stored keyed by response id.  The listings of the runs in the
    batch are re-cut over all their stored pages, so a page that arrives
    after its listing was cut never contributes; those runs' accepted
    objects are replaced, and the devices table is rebuilt from all
    accepted objects (a dimension bounded by the fleet).
    """
    merge_partitioned(spark, batch, f"{warehouse}/pages", PAGE_SCHEMA, ["response_id"],
                      ["fetched_at", "attempt"], "run_id", ["ps_id", "page"])
    if batch.isEmpty():
        return
    pages = read_table(spark, f"{warehouse}/pages", PAGE_SCHEMA).join(batch.select("run_id"), "run_id", "left_semi")
    flags = L.page_flags(pages)
    walked = L.cut_pages(flags, L.DEVICE_LISTING)
    projected = L.project_devices(L.accepted_objects(flags, walked, "device"))
    stored = projected.select("run_id", "response_id", "pos", "fetched_at",
                              *[f[0] for f in L.DEVICE_FIELDS])
    replace_runs(stored, batch, f"{warehouse}/objects")
    objects = spark.read.parquet(f"{warehouse}/objects")
    devices = L.refresh(objects, "device_ps_key", L.DEVICE_FIELDS)
    staging = f"{warehouse}/devices.next"
    devices.write.mode("overwrite").parquet(staging)
    spark.read.parquet(staging).write.mode("overwrite").parquet(f"{warehouse}/devices")
    remove_own_folder(spark, staging)


def streaming_device_status(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Keep the devices table up to date from device-list pages as they land."""
    warehouse = warehouse or new_work_dir(spark, "device-status")
    stream = landed.landed_stream(spark, root, "device_pages")
    _start(stream, lambda b, e: device_status_batch(spark, b, warehouse),
           f"{warehouse}/_checkpoint").awaitTermination()
    cols = ["device_ps_key", "ps_id", "dev_status", "dev_fault_status", "fetched_at"]
    if not path_exists(spark, f"{warehouse}/devices"):
        return spark.createDataFrame([], "device_ps_key string, ps_id string, dev_status string, "
                                         "dev_fault_status int, fetched_at timestamp")
    return spark.read.parquet(f"{warehouse}/devices").select(*cols)
