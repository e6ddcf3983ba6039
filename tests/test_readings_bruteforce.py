"""The readings chain against a plain-Python re-derivation over whole tables."""

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from solarmeld.plans import readings as P

NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def parse_stamp(text):
    if text is None or not re.fullmatch(r"[0-9]{14}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y%m%d%H%M%S")
    except ValueError:
        return None


def json_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return repr(v)
    return json.dumps(v)


def norm(v):
    return None if v is None else round(v, 6)


def brute_rows(path):
    table = pq.read_table(path).to_pylist()
    seen = set()
    statuses, points = {}, []
    for r in table:
        if r["response_id"] in seen:
            continue
        seen.add(r["response_id"])
        body, status, code = r["body"], None, None
        doc = None
        if r["error"] is not None or body is None:
            status = "transport_error"
        else:
            try:
                doc = json.loads(body)
            except ValueError:
                doc = None
            if not isinstance(doc, dict):
                status = "bad_json"
        if status is None:
            c = doc.get("result_code")
            code = None if c is None else (str(c) if not isinstance(c, float) else repr(c))
            if code == "1":
                rd = doc.get("result_data", {})
                status = "bad_payload" if ("result_data" in doc and not isinstance(rd, dict)) else "ok"
            elif code == "30001":
                status = "token_expired"
            else:
                status = "api_error"
        statuses[r["response_id"]] = status
        if status != "ok":
            continue
        for key, recs in (doc.get("result_data") or {}).items():
            if not isinstance(recs, list):
                continue
            for pos, rec in enumerate(recs):
                if not isinstance(rec, dict) or key == "":
                    continue
                st = rec.get("time_stamp")
                st = None if st is None else (st if isinstance(st, str) else json_text(st))
                if st is None or st == "":
                    continue
                ts = parse_stamp(st)
                if ts is None:
                    continue
                fields = [(k, v) for k, v in rec.items()
                          if k.lower() != "time_stamp" and k not in ("timestamp", "device_ps_key")]
                if not fields:
                    fields = [(None, None)]
                for k, v in fields:
                    text = json_text(v) if k is not None else None
                    value = float(text) if text is not None and NUMBER.fullmatch(text) else None
                    points.append((key, ts, k, value, r["fetched_at"], r["response_id"], pos))
    return statuses, points


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_explode_and_latest_match_bruteforce(spark, data_dir, name):
    root = os.path.join(data_dir, name)
    statuses, rows = brute_rows(os.path.join(root, "minute_responses.parquet"))

    got_status = {r.response_id: r.status for r in P.route_responses(spark, root).collect()}
    assert got_status == statuses

    got = P.explode_points(spark, root).select(
        "device_ps_key", "timestamp", "point_id", "value", "response_id", "record_pos").collect()
    want = sorted((k, ts, p, norm(v), rid, pos) for k, ts, p, v, _, rid, pos in rows)
    have = sorted((r.device_ps_key, r.timestamp, r.point_id, norm(r.value), r.response_id, r.record_pos)
                  for r in got)
    assert have == want

    latest = {}
    for k, ts, p, v, fetched, rid, pos in rows:
        key = (k, ts, p)
        ver = (fetched, rid, pos)
        if key not in latest or ver > latest[key][0]:
            latest[key] = (ver, v)
    got_latest = {(r.device_ps_key, r.timestamp, r.point_id): (r.response_id, r.record_pos, norm(r.value))
                  for r in P.latest_readings(spark, root).collect()}
    assert got_latest == {k: (ver[1], ver[2], norm(v)) for k, (ver, v) in latest.items()}


def test_newest_points_shuffles_records_and_not_points(spark):
    from datetime import date, datetime

    from solarmeld.operators import readings as RD
    from solarmeld.operators import responses as R

    at, fetched = datetime(2025, 10, 1, 8), [datetime(2025, 10, 2, hour) for hour in range(4)]
    rows = [
        # Made up: a record that landed twice, a correction, an explicit null, and two records without points.
        ("A", at, date(2025, 10, 1), fetched[0], 1, 0, {"p1": "1", "p2": "2"}),
        ("A", at, date(2025, 10, 1), fetched[0], 1, 0, {"p1": "1", "p2": "2"}),
        ("A", at, date(2025, 10, 1), fetched[1], 2, 0, {"p1": "5"}),
        ("A", at, date(2025, 10, 1), fetched[2], 3, 0, {"p3": None}),
        ("A", at, date(2025, 10, 1), fetched[2], 4, 0, {}),
        ("A", at, date(2025, 10, 1), fetched[1], 5, 0, {}),
        ("B", at, date(2025, 10, 1), fetched[0], 1, 0, {"p1": "x"}),
    ]
    packed = spark.createDataFrame(rows, "device_ps_key string, timestamp timestamp_ntz, reading_date date, fetched_at timestamp, "
                                         "response_id long, record_pos int, points map<string,string>")
    long = R.unpack_points(RD.newest_points(packed))
    found = {(r.device_ps_key, r.point_id): (r.value_text, r.value, r.response_id) for r in long.collect()}
    assert long.count() == len(found)
    assert found == {("A", "p1"): ("5", 5.0, 2), ("A", "p2"): ("2", 2.0, 1), ("A", "p3"): (None, None, 3),
                     ("A", None): (None, None, 4), ("B", "p1"): ("x", None, 1)}
    expected = RD.latest_per_key(R.unpack_points(packed))
    assert sorted(map(str, long.collect())) == sorted(map(str, expected.collect()))
    # Later groupings by device and day need no shuffle of their own.
    plan = long.groupBy("device_ps_key", "reading_date", "point_id").count()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
