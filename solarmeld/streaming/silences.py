"""Alarms for devices that fall silent, from readings as they arrive.

What is remembered of a device are its spells: stretches of time in which no
two successive readings are more than the allowed silence apart.  New readings
join, lengthen or connect spells whatever order they come in, and an alarm is
the gap between two spells.  So the alarms always are those of all readings
seen, and a batch that is replayed after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solarmeld import schemas
from solarmeld.functions.timeparse import EPOCH_NTZ, ntz_epoch_micros
from solarmeld.plans.tables import read_table, remove_own_folder
from solarmeld.session import new_work_dir
from solarmeld.sources import landed

SPELLS = "device_ps_key string, first long, last long"


def new_spells(readings: DataFrame, silence: int) -> DataFrame:
    """Readings as short spells: those of one stretch as long as the allowed silence are always close enough."""
    at = ntz_epoch_micros(F.col("timestamp"))
    return readings.groupBy("device_ps_key", F.floor(at / silence).alias("stretch")).agg(
        F.min(at).alias("first"), F.max(at).alias("last")).drop("stretch")


def joined_spells(spells: DataFrame, silence: int) -> DataFrame:
    """Spells that are at most the allowed silence apart, as one."""
    order = Window.partitionBy("device_ps_key").orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first") - before > silence, F.lit(True)).cast("int")
    return (spells.withColumn("begins", begins).withColumn("spell", F.sum("begins").over(order))
            .groupBy("device_ps_key", "spell").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("spell"))


def alarms(spells: DataFrame, silence: int) -> DataFrame:
    """One row per silence; a device's last one is open and counts once any device has reported that much later."""
    following = F.lead("first").over(Window.partitionBy("device_ps_key").orderBy("first"))
    newest = spells.agg(F.max("last")).first()[0]
    found = spells.withColumn("back", following).filter(F.col("back").isNotNull() | (F.lit(newest) - F.col("last") > silence))

    def clock(micros):
        return F.timestamp_add("MICROSECOND", micros, F.lit(EPOCH_NTZ))

    return found.select("device_ps_key", clock(F.col("last")).alias("silent_since"),
                        clock(F.col("last") + silence).alias("alarm_at"), clock(F.col("back")).alias("back_at"))


def watch(spark: SparkSession, readings: DataFrame, folder: str, silence_hours: float):
    """Start keeping spells of a stream of readings in ``folder``, one version for each batch."""
    silence, made = round(silence_hours * 3_600_000_000), set()

    def on_batch(batch: DataFrame, epoch: int) -> None:
        known = read_table(spark, f"{folder}/spells/{epoch - 1}", SPELLS)
        joined_spells(known.unionByName(new_spells(batch, silence)), silence).write.mode("overwrite").parquet(f"{folder}/spells/{epoch}")
        made.add(epoch)
        # The version before is kept, as a replayed batch starts from it.
        if epoch - 2 in made:
            remove_own_folder(spark, f"{folder}/spells/{epoch - 2}")
            made.remove(epoch - 2)

    return (readings.writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(availableNow=True).start())


def latest_spells(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version that a finished batch left."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/spells")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = [int(status.getPath().getName()) for status in (files.listStatus(path) if files.exists(path) else [])
                if files.exists(status.getPath().suffix("/_SUCCESS"))]
    return read_table(spark, f"{folder}/spells/{max(versions, default=0)}", SPELLS)


def silent_device_alarms(spark: SparkSession, root: str, silence_hours: float = 24, folder: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the stored readings as a stream; one row for each time a device was silent for too long.

    With a ``folder`` a later call goes on where the last one stopped.
    """
    if silence_hours <= 0:
        raise ValueError("silence_hours must be positive")
    folder = folder or new_work_dir(spark, "silences")
    stream = landed.landed_stream(spark, root, "stored_readings", max_files_per_trigger, schemas.READINGS)
    watch(spark, stream, folder, silence_hours).awaitTermination()
    return alarms(latest_spells(spark, folder), round(silence_hours * 3_600_000_000))
