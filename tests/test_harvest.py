"""One harvest from plan to table, stopped and resumed, and its schedule.

Responses, runs and tokens are made up for the tests.
"""

import datetime as dt
import json
import os
import random
import sys

import pytest
from pyspark import cloudpickle

from solarmeld import schemas
from solarmeld.plans.loads import merge_readings, readings_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@pytest.fixture
def root(data_dir):
    return os.path.join(data_dir, "odd")


class OneAnswer:
    """Gives every request one record for its first device; the first call finds the token expired."""

    calls = 0

    def login(self):
        return "made-up-token"

    def post(self, endpoint, payload, token):
        self.calls += 1
        if self.calls == 1:
            return 200, json.dumps({"result_code": "30001"})
        record = {"time_stamp": payload["start_time_stamp"], payload["points"].split(",")[0]: "41.5"}
        return 200, json.dumps({"result_code": "1", "result_data": {payload["ps_key_list"][0]: [record]}})


class NoAnswer:
    """Fails the test when it is asked."""

    def login(self):
        raise AssertionError("nothing is left to ask")


@pytest.fixture
def new_run(spark, data_dir, scratch):
    """A folder with one run of which nothing has landed."""
    source = os.path.join(data_dir, "sf0.001")
    for name in ("point_catalog", "device_pages", "station_pages", "stored_readings"):
        os.symlink(f"{source}/{name}.parquet", f"{scratch}/{name}.parquet")
    run = ("new", "acc", "fetch_historical", dt.datetime(2025, 10, 25, tzinfo=dt.timezone.utc), "2025-10-21", "2025-10-21",
           None, "meteo_station", None)
    spark.createDataFrame([run], schemas.HARVEST_RUNS).write.parquet(f"{scratch}/harvest_runs.parquet")
    spark.createDataFrame([], schemas.MINUTE_RESPONSES).write.parquet(f"{scratch}/minute_responses.parquet")
    return scratch


def test_of_equal_versions_the_answer_wins(spark, scratch):
    at, fetched = dt.datetime(2025, 10, 1), dt.datetime(2025, 10, 2, tzinfo=dt.timezone.utc)
    for value in (9.0, 1.0):
        row = ("a", at, "p1", value, str(value), at.date(), fetched, 1, 0)
        merge_readings(spark, spark.createDataFrame([row], schemas.READINGS), scratch)
    assert [r.value for r in readings_table(spark, scratch).collect()] == [1.0]
