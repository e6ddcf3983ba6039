"""Keyed merges into the date-partitioned readings table, and streaming
ingest equal to the batch merge across a restart."""

import datetime as dt
import os

import pyarrow.parquet as pq

from solarmeld import schemas
from solarmeld.plans import loads as LD
from solarmeld.sources import landed
from solarmeld.streaming import ingest as ST

T = dt.datetime
F0 = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)


def rows(spark, data):
    out = []
    for dev, ts, point, value, fetched_days, rid, pos in data:
        out.append((dev, ts, point, value, None if value is None else str(value), ts.date(),
                    F0 + dt.timedelta(days=fetched_days), rid, pos))
    return spark.createDataFrame(out, schemas.READINGS)


def table(spark, wh):
    got = LD.readings_table(spark, wh).collect()
    return {(r.device_ps_key, r.timestamp, r.point_id): r.value for r in got}


def file_times(path):
    out = {}
    for d, _, files in os.walk(path):
        for f in files:
            if f.endswith(".parquet"):
                out[os.path.join(d, f)] = os.path.getmtime(os.path.join(d, f))
    return out


def test_merge_rules(spark, scratch):
    wh = scratch
    d1, d2 = T(2025, 9, 1, 0, 0), T(2025, 9, 2, 0, 0)
    first = rows(spark, [("A", d1, "p1", 1.0, 0, 1, 0), ("A", d1, "p70", 2.0, 0, 1, 0),
                         ("A", d2, "p1", 5.0, 0, 1, 1), ("A", d2, "p1", 6.0, 0, 1, 2)])
    assert LD.merge_readings(spark, first, wh) == [d1.date(), d2.date()]
    assert table(spark, wh) == {("A", d1, "p1"): 1.0, ("A", d1, "p70"): 2.0, ("A", d2, "p1"): 6.0}
    LD.merge_readings(spark, first, wh)
    assert table(spark, wh) == {("A", d1, "p1"): 1.0, ("A", d1, "p70"): 2.0, ("A", d2, "p1"): 6.0}

    before = file_times(f"{wh}/readings/reading_date=2025-09-02")
    newer = rows(spark, [("A", d1, "p1", 3.0, 1, 2, 0)])
    assert LD.merge_readings(spark, newer, wh) == [d1.date()]
    assert file_times(f"{wh}/readings/reading_date=2025-09-02") == before
    assert table(spark, wh)[("A", d1, "p1")] == 3.0 and table(spark, wh)[("A", d1, "p70")] == 2.0

    LD.merge_readings(spark, rows(spark, [("A", d1, "p1", 1.0, -5, 0, 0)]), wh)
    assert table(spark, wh)[("A", d1, "p1")] == 3.0
    LD.merge_readings(spark, rows(spark, [("A", d1, "p1", None, 2, 3, 0)]), wh)
    assert table(spark, wh)[("A", d1, "p1")] is None
    assert LD.merge_readings(spark, rows(spark, []), wh) == []


def test_first_load_equals_a_merge_into_an_empty_table(spark, scratch):
    from datetime import date, datetime

    from solarmeld import schemas
    from solarmeld.operators import responses as R

    at, fetched = datetime(2025, 10, 1, 8), datetime(2025, 10, 2)
    packed = spark.createDataFrame(
        [("A", at, date(2025, 10, 1), fetched, i, 0, {"p1": str(i), f"p{i}": None}) for i in (2, 3)],
        "device_ps_key string, timestamp timestamp_ntz, reading_date date, fetched_at timestamp, "
        "response_id long, record_pos int, points map<string,string>")
    once, again = f"{scratch}/once", f"{scratch}/again"
    for warehouse in (once, again, again):
        assert LD.merge_records(spark, packed, warehouse, [date(2025, 10, 1), None]) == [date(2025, 10, 1)]
    LD.merge_readings(spark, R.unpack_points(packed), f"{scratch}/merged")
    tables = [sorted(map(str, spark.read.schema(schemas.READINGS).parquet(f"{path}/readings").collect()))
              for path in (once, again, f"{scratch}/merged")]
    assert len(tables[0]) == 3 and tables[0] == tables[1] == tables[2]


def test_records_merge_into_stored_readings_by_version(spark, scratch):
    """Older and newer versions, ties, null points and points that only one side has; made up."""
    from datetime import date

    from solarmeld import schemas
    from solarmeld.plans import loads as LD

    def version(response_id):
        return f"timestamp'2025-10-02 00:00:00Z' fetched_at, {response_id}L response_id, 0 record_pos"

    at = "'A' device_ps_key, timestamp_ntz'2025-10-01 08:00' timestamp, date'2025-10-01' reading_date"
    old = spark.sql(f"""SELECT {at}, p point_id, 7D value, 'old' value_text, {version(5)}
        FROM VALUES ('tie'), ('newer'), ('older'), ('kept'), (NULL) t(p)""").select(*schemas.READINGS.fieldNames())
    LD.merge_readings(spark, old, scratch)
    packed = spark.sql(f"""SELECT {at}, {version(5)}, map('tie', '1') points UNION ALL
        SELECT {at}, {version(6)}, map('newer', NULL, 'added', '2') UNION ALL
        SELECT {at}, {version(4)}, map('older', '3', 'first', 'x') UNION ALL
        SELECT {at}, {version(3)}, CAST(map() AS map<string, string>)""")
    for _ in range(2):
        LD.merge_records(spark, packed, scratch, [date(2025, 10, 1)], 3_000_000)
        rows = LD.readings_table(spark, scratch).collect()
        assert len(rows) == 7
        assert {r.point_id: (r.value, r.value_text, r.response_id) for r in rows} == {
            "tie": (1.0, "1", 5), "newer": (None, None, 6), "older": (7.0, "old", 5), "kept": (7.0, "old", 5),
            None: (7.0, "old", 5), "added": (2.0, "2", 6), "first": (None, "x", 4)}


def test_a_load_reads_bodies_once_in_evenly_dealt_tasks(spark, data_dir, scratch, monkeypatch):
    from solarmeld.operators import responses as R
    from solarmeld.operators.runs import fetch_windows
    from solarmeld.sources import landed

    read = []
    route = R.route
    monkeypatch.setattr(R, "route", lambda df, **kept: read.append(df) or route(df, **kept))
    root = f"{data_dir}/sf0.001"
    ST.ingest_batch(spark, landed.minute_responses(spark, root), landed.harvest_runs(spark, root), scratch, 0)
    assert len(read) == 1
    assert "RepartitionByExpression [response_id" in read[0]._jdf.queryExecution().optimizedPlan().toString()
