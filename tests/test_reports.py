"""Reading reports against brute-force answers on small built readings.

All readings, responses and runs here are made up for the tests.
"""

import datetime as dt
import os
import random

from landed_rows import ok_body, response_row, responses_df
from solarmeld import schemas
from solarmeld.operators import reports as RP
from solarmeld.operators import responses as R
from solarmeld.plans import loads as LD

T = dt.datetime
FETCH = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)


def readings(spark, rows):
    out = [(dev, ts, p, v, None if v is None else str(v), ts.date(), FETCH, 1, i)
           for i, (dev, ts, p, v) in enumerate(rows)]
    return spark.createDataFrame(out, schemas.READINGS)


def slot(ts):
    return ts.replace(minute=ts.minute - ts.minute % 5, second=0)


def build(seed=7):
    rnd = random.Random(seed)
    rows = []
    for dev in ("A", "B"):
        for day in (T(2025, 10, 1), T(2025, 10, 2)):
            for k in range(288):
                if rnd.random() < 0.3:
                    continue
                ts = day + dt.timedelta(minutes=5 * k, seconds=rnd.choice([0, 0, 30]))
                rows.append((dev, ts, "p1", float(rnd.choice([1, 1, 1, 2]))))
                if rnd.random() < 0.2:
                    rows.append((dev, ts, None, None))
    # An odd row: a point with only NULL values.
    rows.append(("C", T(2025, 10, 1, 23, 55), "p2", None))
    return rows


def test_slots_gaps_periods_completeness(spark):
    rows = build()
    df = readings(spark, rows)
    slots = {}
    for dev, ts, _, _ in rows:
        slots.setdefault((dev, ts.date()), set()).add(slot(ts))
    comp = {(r.device_ps_key, r.reading_date): r.present_slots for r in RP.reading_completeness(df).collect()}
    assert comp == {k: len(v) for k, v in slots.items()}

    want_gaps = set()
    for (dev, day), s in slots.items():
        ordered = sorted(s)
        for a, b in zip(ordered, ordered[1:]):
            n = int((b - a).total_seconds() // 300) - 1
            if n > 0:
                want_gaps.add((dev, a + dt.timedelta(minutes=5), b - dt.timedelta(minutes=5), n))
    got_gaps = {(r.device_ps_key, r.gap_start, r.gap_end, r.n_slots) for r in RP.reading_gaps(df).collect()}
    assert got_gaps == want_gaps

    per_dev = {}
    for (dev, _), s in slots.items():
        per_dev.setdefault(dev, set()).update(s)
    want_periods = set()
    for dev, s in per_dev.items():
        ordered = sorted(s)
        start = prev = ordered[0]
        for t in ordered[1:] + [None]:
            if t is None or t - prev != dt.timedelta(minutes=5):
                want_periods.add((dev, start, prev, int((prev - start).total_seconds() // 300) + 1))
                start = t
            prev = t if t is not None else prev
    got_periods = {(r.device_ps_key, r.period_start, r.period_end, r.n_slots)
                   for r in RP.reporting_periods(df).collect()}
    assert got_periods == want_periods


def test_flatline_runs(spark):
    rows = build(11)
    df = readings(spark, rows)
    got = {(r.device_ps_key, r.run_start, r.n_samples, r.value) for r in RP.flatline_points(df, 5).collect()}
    want = set()
    series = {}
    for dev, ts, p, v in rows:
        if p is not None:
            series.setdefault((dev, p), []).append((ts, v))
    for (dev, p), pts in series.items():
        pts.sort()
        run = []
        for ts, v in pts + [(None, None)]:
            if run and (v is None or v != run[0][1]):
                if len(run) >= 5:
                    want.add((dev, run[0][0], len(run), run[0][1]))
                run = []
            if v is not None:
                run.append((ts, v))
    assert got == want


def test_duplicates_collisions_and_late_rows(spark):
    rec = {"time_stamp": "20251026023000", "p1": "1"}
    rows = [
        response_row(1, ok_body({"A": [rec, {"time_stamp": "20251026023000", "p1": "2"},
                                       {"time_stamp": "20251026024000", "p1": "3"},
                                       {"time_stamp": "20251026024000", "p1": "3", "p2": None}]}),
                     fetched_at=dt.datetime(2025, 10, 26, 3, 0, tzinfo=dt.timezone.utc)),
        response_row(2, ok_body({"A": [{"time_stamp": "20251026024000", "p1": "4"}]}),
                     fetched_at=dt.datetime(2025, 10, 30, 3, 0, tzinfo=dt.timezone.utc)),
    ]
    valid = R.valid_records(R.records(R.entries(R.route(responses_df(spark, rows)))))
    dst = {(r.response_id, r.timestamp.minute): (r.n_records, r.values_differ)
           for r in RP.dst_collisions(valid).collect()}
    assert dst == {(1, 30): (2, True), (1, 40): (2, False)}
    points = R.explode_points(valid)
    conf = {(r.timestamp.minute, r.point_id): (r.n_versions, r.n_values, r.latest_value_text)
            for r in RP.conflicting_duplicates(points).collect()}
    assert conf == {(30, "p1"): (2, 2, "2"), (40, "p1"): (3, 2, "4")}
    late = {r.run_id: (r.rows, r.late_rows) for r in RP.late_arrivals(points, 2).collect()}
    assert late == {"r1": (6, 1)}


def test_previous_day_load_uses_utc_day_before_start(spark, scratch):
    root = os.path.join(scratch, "landing")
    os.makedirs(root)
    runs = spark.createDataFrame(
        [("y1", "a", "fetch_yesterday", dt.datetime(2025, 10, 22, 1, 0, tzinfo=dt.timezone.utc),
          None, None, None, None, None)], schemas.HARVEST_RUNS)
    body = ok_body({"A": [{"time_stamp": "20251021235500", "p1": "1"},
                          {"time_stamp": "20251022000000", "p1": "2"},
                          {"time_stamp": "20251020120000", "p1": "3"}]})
    resp = responses_df(spark, [response_row(1, body, run_id="y1"), response_row(1, body, run_id="y1")])
    runs.write.parquet(f"{root}/harvest_runs.parquet")
    resp.write.parquet(f"{root}/minute_responses.parquet")
    got = LD.load_previous_day(spark, root, os.path.join(scratch, "wh")).collect()
    assert [(r.timestamp, r.value) for r in got] == [(T(2025, 10, 21, 23, 55), 1.0)]
