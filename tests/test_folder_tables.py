"""Streams and loads over tables stored as folders, and rejects that a later answer clears.

All responses are made up or cut from the landed tables.
"""

import datetime as dt
import glob
import os

from landed_rows import ok_body, response_row, responses_df
from pyspark.sql import functions as F

from solarmeld import schemas
from solarmeld.plans import loads as LD
from solarmeld.streaming import ingest as ST

RUN = ("r1", "acc", "fetch_historical", dt.datetime(2025, 10, 25, tzinfo=dt.timezone.utc), "2025-10-21", "2025-10-21", None, None, None)
RECORD = {"time_stamp": "20251021000500", "p1": "2.5"}


def test_responses_wait_for_their_run(spark, scratch):
    first = responses_df(spark, [response_row(1, ok_body({"A": [RECORD]}))])
    later = responses_df(spark, [])
    runs = spark.createDataFrame([RUN], schemas.HARVEST_RUNS)
    ST.ingest_batch(spark, first, runs.limit(0), scratch, 0)
    assert LD.readings_table(spark, scratch).count() == 0
    ST.ingest_batch(spark, later, runs, scratch, 1)
    assert [r.value for r in LD.readings_table(spark, scratch).collect()] == [2.5]


def test_files_follow_the_data_and_not_the_tasks(spark, data_dir, scratch):
    report = LD.backfill(spark, os.path.join(data_dir, "sf0.001"), scratch)
    for date in report.touched_dates:
        assert len(glob.glob(f"{report.readings}/reading_date={date}/*.parquet")) <= 2
