"""Page cuts, envelope shapes, projection and keyed refresh of listings.

Listing bodies are made up for the tests.
"""

import datetime as dt
import json

import pytest

from solarmeld import schemas
from solarmeld.operators import listings as L

T0 = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)


def page(run, n, size, count, objs=None, nested=True, failed=False, rid=None, fetched=None, ps_id=None):
    objs = objs if objs is not None else [{"ps_id": 1000 * n + i, "ps_name": f"s{i}"} for i in range(size)]
    payload = {"pageList": objs}
    if count is not None:
        payload["rowCount"] = count
    if failed:
        body = json.dumps({"result_code": "E00013", "result_data": None})
    elif nested:
        body = json.dumps({"result_code": "1", "result_data": payload})
    else:
        body = json.dumps({"result_code": 1, **payload})
    return (rid if rid is not None else hash((run, n)) % 10**9, run, n, 20,
            fetched or T0 + dt.timedelta(seconds=n), 1, body, None)


def walk(spark, pages):
    df = spark.createDataFrame(pages, schemas.STATION_PAGES)
    flags = L.page_flags(df)
    walked = L.cut_pages(flags, L.STATION_LISTING)
    return flags, walked, {r.run_id: r for r in L.listing_summary(walked, L.STATION_LISTING).collect()}


@pytest.mark.parametrize("sizes,count,kept,reason", [
    ([20, 5, 20], 99, 25, "short_page"),
    ([20, 20, 20], 40, 40, "count_reached"),
    ([20, 20, 0], None, 40, "empty_page"),
    ([20, 20, 3], 30, 43, "short_page"),
    ([20, 20], 100, 40, "no_more_pages"),
])
def test_page_cut(spark, sizes, count, kept, reason):
    pages = [page("r", i + 1, s, count) for i, s in enumerate(sizes)]
    _, _, summary = walk(spark, pages)
    assert (summary["r"].objects_accepted, summary["r"].stop_reason) == (kept, reason)


def test_failed_page_ends_listing_and_top_level_envelope(spark):
    pages = [page("a", 1, 20, 60), page("a", 2, 20, 60, failed=True), page("a", 3, 20, 60),
             page("b", 1, 20, "45", nested=False), page("b", 2, 20, "45", nested=False),
             page("b", 3, 5, "45", nested=False)]
    flags, walked, summary = walk(spark, pages)
    assert (summary["a"].pages_accepted, summary["a"].stop_reason) == (1, "failed_page")
    # The last page is both short and reaches the count: a short page wins.
    assert (summary["b"].objects_accepted, summary["b"].row_count, summary["b"].stop_reason) == (45, 45, "short_page")
    objs = L.accepted_objects(flags, walked, "station")
    assert objs.filter("run_id = 'a'").count() == 20


def test_project_and_refresh_newest_wins(spark):
    old = {"ps_id": 7, "ps_name": " Old ", "description": "kept?", "latitude": "1.5", "online_status": "x"}
    new = {"ps_id": 7, "ps_name": "New", "latitude": 2, "extra": 1}
    keyless = {"ps_name": "no key"}
    pages = [page("r1", 1, 2, None, objs=[old, keyless], rid=1, fetched=T0),
             page("r2", 1, 1, None, objs=[new], rid=2, fetched=T0 + dt.timedelta(days=1))]
    flags, walked, _ = walk(spark, pages)
    proj = L.project_stations(L.accepted_objects(flags, walked, "station"))
    first = proj.filter("response_id = 1 and pos = 0").first()
    assert (first.ps_id, first.ps_name, first.latitude, first.online_status) == ("7", " Old ", 1.5, None)
    stored = L.refresh(proj, "ps_id", L.STATION_FIELDS).collect()
    assert len(stored) == 1
    assert (stored[0].ps_name, stored[0].description, stored[0].latitude) == ("New", None, 2.0)
    assert L.keyless(proj, "ps_id").count() == 1


def test_later_pages_do_not_change_what_a_sync_had_to_list(spark, scratch):
    from solarmeld.plans import listings as PL
    day = dt.timedelta(days=1)
    pages = [page("s1", 1, 2, 2, rid=1), page("s1", 1, 0, None, failed=True, rid=2, fetched=T0 + 5 * day),
             page("s2", 1, 1, 1, [{"ps_id": 77}], rid=3, fetched=T0 + 5 * day)]
    runs = [(f"d{n}", "acc", "sync_devices", T0 + n * day, None, None, None, None, target) for n, target in ((1, " ALL"), (9, "all"), (3, "5"))]
    device = [(1, "d1", 1000, 1, 50, T0 + day, 1, None, "made-up error")]
    for name, rows in (("station_pages", pages), ("harvest_runs", runs), ("device_pages", device)):
        spark.createDataFrame(rows, schemas.LANDED[name]).write.parquet(f"{scratch}/{name}.parquet")
    got = {(r.run_id, r.ps_id): (r.listed, r.pages) for r in PL.device_listing_targets(spark, scratch).collect()}
    assert got == {("d1", "1000"): (True, 1), ("d1", "1001"): (False, 0), ("d9", "77"): (False, 0), ("d3", "5"): (False, 0)}
