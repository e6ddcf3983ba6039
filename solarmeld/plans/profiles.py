"""Daily summaries of readings that answer any range of dates without the readings.

A summary has a point's count, a sketch of its devices and one of its values
for one day.  Sketches of several days merge into that of all of them: device
numbers are within 5 %, and ranks of quantiles within 1 %.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarmeld.plans.stored import numeric_readings
from solarmeld.plans.tables import path_exists
from solarmeld.session import new_work_dir

# Log2 of the device sketch's registers (1.6 % standard error), and the size of the value sketch (0.4 %).
DEVICE_REGISTERS = 12
VALUE_SKETCH = 800
SUMMARY = "point_id string, n long, devices binary, spread binary, day date"


def day_summaries(readings: DataFrame) -> DataFrame:
    """One row per point and day: n, devices (sketch), spread (sketch of values)."""
    return readings.groupBy("point_id", F.to_date("timestamp").alias("day")).agg(
        F.count("*").alias("n"), F.hll_sketch_agg("device_ps_key", DEVICE_REGISTERS).alias("devices"),
        F.kll_sketch_agg_double("value", VALUE_SKETCH).alias("spread"))


def store_summaries(readings: DataFrame, path: str) -> DataFrame:
    """Add summaries of days that the table at ``path`` lacks; stored days are not written again."""
    stored = readings.sparkSession.read.schema(SUMMARY)
    if path_exists(readings.sparkSession, path):
        known = stored.parquet(path).select("day").distinct()
        readings = readings.join(known, F.to_date("timestamp") == F.col("day"), "left_anti")
    (day_summaries(readings).hint("rebalance", "day").write.option("partitionOverwriteMode", "dynamic")
     .mode("overwrite").partitionBy("day").parquet(path))
    return stored.parquet(path)


def range_profile(summaries: DataFrame) -> DataFrame:
    """Profile of each (point_id, until) over all of its summaries."""
    merged = summaries.groupBy("point_id", "until").agg(
        F.sum("n").alias("n"), F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("devices"),
        F.kll_merge_agg_double("spread", VALUE_SKETCH).alias("spread"))
    quantiles = [F.kll_sketch_get_quantile_double("spread", F.lit(q)).alias(name) for q, name in ((0.5, "p50"), (0.95, "p95"))]
    return merged.select("point_id", "until", "n", "devices", *quantiles)


def weekly_point_profile(spark: SparkSession, root: str, days: int = 7, path: str | None = None) -> DataFrame:
    """Per point and day with readings: count, devices, median and 95th percentile of the last ``days`` days."""
    if days < 1:
        raise ValueError("days must be positive")
    summaries = store_summaries(numeric_readings(spark, root), path or new_work_dir(spark, "summaries"))
    ends = F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("until")
    asked = summaries.select("point_id", F.col("day").alias("until"))
    return range_profile(summaries.select("*", ends).join(asked, ["point_id", "until"], "left_semi")).withColumnRenamed("until", "day")
