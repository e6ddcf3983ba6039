"""Declared schemas of the landed and stored tables.

Landed tables are read with these schemas, never inferred, so a new file with
a drifted column type fails loudly instead of silently changing the plan.
"""

from pyspark.sql import types as T

POINT_CATALOG = T.StructType([
    T.StructField("device_class", T.StringType()),
    T.StructField("priority", T.IntegerType()),
    T.StructField("keywords", T.ArrayType(T.StringType())),
    T.StructField("device_type", T.IntegerType()),
    T.StructField("point_specs", T.ArrayType(T.StringType())),
])

HARVEST_RUNS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("account", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("ps_ids", T.StringType()),
    T.StructField("device_types", T.StringType()),
    T.StructField("sync_target", T.StringType()),
])

STATION_PAGES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("page_size", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])

DEVICE_PAGES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("ps_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("page_size", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])

MINUTE_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("ps_id", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("request", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])

LANDED = {
    "point_catalog": POINT_CATALOG,
    "harvest_runs": HARVEST_RUNS,
    "station_pages": STATION_PAGES,
    "device_pages": DEVICE_PAGES,
    "minute_responses": MINUTE_RESPONSES,
}

READINGS = T.StructType([
    T.StructField("device_ps_key", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("point_id", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("value_text", T.StringType()),
    T.StructField("reading_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("response_id", T.LongType()),
    T.StructField("record_pos", T.IntegerType()),
])

READING_KEY = ["device_ps_key", "timestamp", "point_id"]
READING_VERSION = ["fetched_at", "response_id", "record_pos"]

REJECTS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("response_id", T.LongType()),
    T.StructField("device_ps_key", T.StringType()),
    T.StructField("record_pos", T.IntegerType()),
    T.StructField("reason", T.StringType()),
    T.StructField("fragment", T.StringType()),
])

RESPONSE_STATUS = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("ps_id", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("request", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("result_code", T.StringType()),
    T.StructField("fragment", T.StringType()),
])
