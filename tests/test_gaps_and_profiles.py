"""Repair requests, silence alarms and summaries against plain answers.

Readings and answers that the tests make are made up.
"""

import datetime as dt
import json
import math
import os
import random
import sys
from collections import defaultdict

import pytest
from pyspark import cloudpickle

from solarmeld import schemas
from solarmeld.plans import profiles as P
from solarmeld.plans import repair as RP
from solarmeld.plans.loads import readings_table
from solarmeld.streaming import silences as S

cloudpickle.register_pickle_by_value(sys.modules[__name__])
HOUR = dt.timedelta(hours=1)


class FullHour:
    """Answers every request with all slots of its hour, for each of its devices."""

    def login(self):
        return "made-up-token"

    def post(self, endpoint, payload, token):
        hour, point = payload["start_time_stamp"][:10], payload["points"].split(",")[0]
        records = [{"time_stamp": f"{hour}{5 * i:02}00", point: "7"} for i in range(12)]
        return 200, json.dumps({"result_code": "1", "result_data": {key: records for key in payload["ps_key_list"]}})


def test_answers_fill_the_gaps(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    few = RP.repair_readings(spark, root).filter("point_chunk = 0").orderBy("slice_start", "ps_id", "device_class").limit(3)
    asked = {(key, r.slice_start) for r in few.collect() for key in r.device_keys}
    RP.send_repairs(spark, few, scratch, FullHour, delay_seconds=0)
    filled = defaultdict(set)
    for r in readings_table(spark, scratch).collect():
        filled[r.device_ps_key, r.timestamp.replace(minute=0)].add(r.timestamp.minute)
    assert filled == {key: set(range(0, 60, 5)) for key in asked}


def readings_frame(spark, rows):
    fetched = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(key, at, "p1", 1.0, "1", at.date(), fetched, 1, i) for i, (key, at) in enumerate(rows)], schemas.READINGS)


def plain_alarms(rows, silence):
    times, newest = defaultdict(set), max(at for _, at in rows)
    for key, at in rows:
        times[key].add(at)
    found = []
    for key, own in times.items():
        own = sorted(own)
        found += [(key, a, a + silence, b) for a, b in zip(own, [*own[1:], None]) if (b or newest) - a > silence]
    return sorted(found, key=str)


def test_alarms_do_not_depend_on_batches(spark, scratch):
    draw, start = random.Random(1), dt.datetime(2025, 10, 1)
    rows = [(f"d{draw.randrange(4)}", start + dt.timedelta(minutes=draw.randrange(20_000))) for _ in range(60)] + [("d9", start)]
    rows += [("d0", start + 400 * HOUR), ("d0", start + 424 * HOUR)]
    os.mkdir(f"{scratch}/in")
    for part in range(3):
        readings_frame(spark, rows[part::3]).coalesce(1).write.mode("append").parquet(f"{scratch}/in/stored_readings.parquet")
        got = S.silent_device_alarms(spark, f"{scratch}/in", 24, f"{scratch}/state", 1)
        seen = [row for n in range(part + 1) for row in rows[n::3]]
        assert sorted((tuple(r) for r in got.collect()), key=str) == plain_alarms(seen, 24 * HOUR)


def test_new_days_leave_stored_summaries_alone(spark, scratch):
    days = [dt.datetime(2025, 10, day, 12) for day in (1, 2, 3)]
    path = f"{scratch}/summaries"
    P.store_summaries(readings_frame(spark, [("a", at) for at in days[:2]]), path)
    before = {name: os.listdir(f"{path}/{name}") for name in os.listdir(path) if "=" in name}
    assert P.store_summaries(readings_frame(spark, [("a", at) for at in days]), path).count() == 3
    assert len(before) == 2 and {name: os.listdir(f"{path}/{name}") for name in before} == before
