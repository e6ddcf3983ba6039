"""Fetch jobs with a made-up in-memory transport (no network).

All responses and tokens here are invented for the test.
"""

import json
import os
import sys
import uuid

import pytest
from pyspark import cloudpickle

from solarmeld.sources import listings

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ScriptedTransport:
    """Answers each endpoint/payload with a scripted list of bodies, in call order."""

    def __init__(self, script):
        self.script = script
        self.seen = {}

    def login(self):
        return "made-up-token"

    def post(self, endpoint, payload, token):
        key = json.dumps(payload, sort_keys=True)
        n = self.seen.get(key, 0)
        self.seen[key] = n + 1
        bodies = self.script.get(key, [])
        if n >= len(bodies):
            raise AssertionError(f"unexpected call {n + 1} for {key}")
        body = bodies[n]
        if body is None:
            raise ConnectionError("made-up timeout")
        return 200, json.dumps(body)


def key(payload):
    return json.dumps(payload, sort_keys=True)


def page(n, count, size=2):
    objs = [{"ps_id": 100 * n + i} for i in range(count)]
    return {"result_code": "1", "result_data": {"rowCount": 5, "pageList": objs}}


def test_station_listing_stops_on_short_page(spark, scratch):
    script = {key({"curPage": p, "size": 2}): [page(p, n)] for p, n in ((1, 2), (2, 2), (3, 1))}
    landed = listings.fetch_station_list(spark, "st", lambda: ScriptedTransport(script), f"{scratch}/land",
                                    delay_seconds=0, page_size=2)
    assert sorted(r.page for r in landed.collect()) == [1, 2, 3]


def test_a_listing_goes_on_after_an_expired_token(spark, scratch):
    from solarmeld.operators import listings as L
    script = {key({"curPage": 1, "size": 2}): [{"result_code": "30001"}, page(1, 2)],
              key({"curPage": 2, "size": 2}): [page(2, 1)]}
    landed = listings.fetch_station_list(spark, "st", lambda: ScriptedTransport(script), f"{scratch}/land",
                                    delay_seconds=0, page_size=2)
    summary = L.listing_summary(L.cut_pages(L.page_flags(landed), L.STATION_LISTING), L.STATION_LISTING).first()
    assert (summary.pages_accepted, summary.objects_accepted, summary.stop_reason) == (2, 3, "short_page")


class LockedTransport(ScriptedTransport):
    """Refuses the first login."""

    logins = 0

    def login(self):
        self.logins += 1
        if self.logins == 1:
            raise RuntimeError("login refused")
        return "made-up-token"


class NumberedList:
    """Lists ``count`` objects page by page and notes each call in a file of its own."""

    def __init__(self, folder, count, told=True):
        self.folder, self.count, self.told = folder, count, told

    def login(self):
        return "made-up-token"

    def post(self, endpoint, payload, token):
        with open(f"{self.folder}/{uuid.uuid4().hex}.call", "w") as file:
            json.dump(payload, file)
        first = (payload["curPage"] - 1) * payload["size"]
        objects = [{"ps_key": f"{payload.get('ps_id')}-{i}"} for i in range(first, min(first + payload["size"], self.count))]
        return 200, json.dumps({"result_code": "1", "result_data": {"pageList": objects} | ({"rowCount": self.count} if self.told else {})})


def calls(folder):
    return [json.load(open(f"{folder}/{name}")) for name in os.listdir(folder) if name.endswith(".call")]


@pytest.mark.parametrize("told", [True, False])
@pytest.mark.parametrize("count", [0, 3, 4, 41])
def test_pages_are_read_once_in_ranges(spark, scratch, count, told):
    listings.connect(spark, lambda: NumberedList(scratch, count, told))
    pages = spark.read.format("station_list").options(run_id="r", page_size=4, delay_seconds=0, tasks=3).load()
    landed = listings.land(pages, f"{scratch}/land")
    asked = sorted(call["curPage"] for call in calls(scratch))
    needed = max(1, -(-count // 4)) if told else count // 4 + 1
    assert asked == list(range(1, needed + 1)) == sorted(r.page for r in landed.collect())
    if told and count == 41:
        assert pages.rdd.getNumPartitions() == 3


def test_a_filter_on_stations_saves_calls(spark, scratch):
    listings.connect(spark, lambda: NumberedList(scratch, 3))
    devices = spark.read.format("device_list").options(run_id="r", ps_ids="1,2,3,4,5", delay_seconds=0, tasks=2).load()
    found = devices.filter("ps_id IN (2, 4, 9) AND page = 1").select("ps_id").collect()
    assert sorted(r.ps_id for r in found) == [2, 4] and sorted(call["ps_id"] for call in calls(scratch)) == ["2", "4"]
    assert devices.filter("ps_id = 7").count() == 0 and len(calls(scratch)) == 2
    with pytest.raises(Exception, match="name the stations"):
        spark.read.format("device_list").load().collect()
