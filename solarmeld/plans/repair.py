"""Finding hours that stored readings lack, and asking for them again."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solarmeld import schemas
from solarmeld.functions.timeparse import EPOCH_NTZ, ntz_epoch_micros, stamp_text
from solarmeld.operators import catalog as C
from solarmeld.operators import planning as PL
from solarmeld.operators.devices import MAX_KEYS_PER_REQUEST
from solarmeld.plans import devices as PD
from solarmeld.plans.loads import load_responses, merge_readings
from solarmeld.plans.stored import SLOT_MINUTES, stored_readings
from solarmeld.plans.tables import path_exists
from solarmeld.session import new_work_dir
from solarmeld.sources import api, landed

SLOTS_AN_HOUR = 60 // SLOT_MINUTES
HOUR_MICROS = 3_600_000_000


def incomplete_hours(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Hours between a device's first and last day in which it lacks slots.

    ``devices`` has a device_ps_key and more columns, which stay; ``hour``
    counts from 1970 on the station's clock.  Each hour's slots are kept as
    bits of one number, so a device's readings shrink to a row an hour before
    they are shuffled.
    """
    micros = ntz_epoch_micros(F.col("timestamp"))
    slot = F.floor(F.pmod(micros, F.lit(HOUR_MICROS)) / (SLOT_MINUTES * 60_000_000))
    seen = readings.groupBy("device_ps_key", F.floor(micros / HOUR_MICROS).alias("hour")).agg(
        F.bit_count(F.bit_or(F.pow(F.lit(2), slot).cast("int"))).alias("slots"))
    days = seen.groupBy("device_ps_key").agg(F.min(F.floor(F.col("hour") / 24)).alias("first"), F.max(F.floor(F.col("hour") / 24)).alias("last"))
    hours = devices.join(days, "device_ps_key").select(
        *devices.columns, F.explode(F.sequence(F.col("first") * 24, F.col("last") * 24 + 23)).alias("hour"))
    lacking = (SLOTS_AN_HOUR - F.coalesce("slots", F.lit(0))).cast("long").alias("missing")
    return hours.join(seen, ["device_ps_key", "hour"], "left").select(*devices.columns, "hour", lacking).filter("missing > 0")


def repair_requests(spark: SparkSession, root: str, readings: DataFrame) -> DataFrame:
    """Few requests that cover every incomplete hour of the measurable devices, and no complete one.

    A request holds an hour of one station's devices of one class, so devices
    that lack the same hour share it.
    """
    devices = PD.measurable_devices(spark, root).filter("measurable").select("device_ps_key", "ps_id", "device_class")
    group = ["ps_id", "device_class", "hour"]
    rank = F.row_number().over(Window.partitionBy(*group).orderBy("device_ps_key"))
    chunks = (incomplete_hours(readings, devices)
              .withColumn("key_chunk", F.floor((rank - 1) / MAX_KEYS_PER_REQUEST).cast("int"))
              .groupBy(*group, "key_chunk").agg(F.array_sort(F.collect_list("device_ps_key")).alias("device_keys"),
                                                F.sum("missing").alias("missing_slots")))
    points = C.chunk_points(C.catalog_points(landed.point_catalog(spark, root))).select(
        "device_class", "point_chunk", F.col("points_csv").alias("points"))
    start = F.timestamp_add("HOUR", F.col("hour").cast("int"), F.lit(EPOCH_NTZ))
    return chunks.join(points, "device_class").select(
        "ps_id", "device_class", start.alias("slice_start"), "key_chunk", "point_chunk", "device_keys", "points", "missing_slots")


def send_repairs(spark: SparkSession, requests: DataFrame, warehouse: str, transport, partitions: int = 1,
                 delay_seconds: float = api.REQUEST_DELAY_SECONDS) -> None:
    """Send repair requests, land the answers in ``warehouse`` and merge them into its readings.

    Requests are due one after another, by hour, and land wave by wave.
    """
    run_id, now = f"repair-{uuid.uuid4().hex[:12]}", dt.datetime.now(dt.timezone.utc)
    line = Window.orderBy("slice_start", F.col("ps_id").asc_nulls_first(), "device_class", "key_chunk", "point_chunk")
    due = F.lit(int(now.timestamp())) + F.row_number().over(line) * delay_seconds
    rendered = PL.render(requests.select(
        F.lit(run_id).alias("run_id"), "*", stamp_text(F.col("slice_start")).alias("start_time_stamp"),
        stamp_text(F.timestamp_add("SECOND", F.lit(3_599), F.col("slice_start"))).alias("end_time_stamp"),
        F.lit(PL.MINUTE_INTERVAL).alias("minute_interval"), F.timestamp_seconds(due).alias("send_at")))
    plan = new_work_dir(spark, "repair-plan")
    rendered.select("run_id", "ps_id", "payload", "send_at", "slice_start").write.mode("overwrite").parquet(plan)
    plan = spark.read.parquet(plan)
    api.fetch_in_waves(spark, plan, transport, f"{warehouse}/repairs", partitions=partitions, delay_seconds=delay_seconds)
    if not path_exists(spark, f"{warehouse}/repairs"):
        return
    answers = spark.read.schema(api.LANDED).parquet(f"{warehouse}/repairs").filter(F.col("run_id") == run_id)
    window = plan.groupBy("run_id").agg(F.min(F.to_date("slice_start")).alias("start_day"), F.max(F.to_date("slice_start")).alias("end_day"))
    load_responses(spark, answers.select(*[F.col(f.name).cast(f.dataType) for f in schemas.MINUTE_RESPONSES]), window, warehouse)


def repair_readings(spark: SparkSession, root: str, warehouse: str | None = None, transport=None, **options) -> DataFrame:
    """The requests that would fill the gaps of the stored readings.

    With a connection to the API they are also sent, and the answers merged
    into the readings of ``warehouse``, which start as the stored ones.
    """
    requests = repair_requests(spark, root, stored_readings(spark, root))
    if transport is not None:
        warehouse = warehouse or new_work_dir(spark, "repair")
        if not path_exists(spark, f"{warehouse}/readings"):
            merge_readings(spark, stored_readings(spark, root), warehouse)
        send_repairs(spark, requests, warehouse, transport, **options)
    return requests
