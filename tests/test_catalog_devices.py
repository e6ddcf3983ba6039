"""Point ranges, catalog lists, classification, selection and chunking."""

import pytest
from pyspark.sql import functions as F

from solarmeld import schemas
from solarmeld.operators import catalog as C
from solarmeld.operators import devices as D


def catalog(spark, rows=None):
    rows = rows or [
        ("inverter", 1, ["inverter", "逆变器"], 1, ["p1", "p96-98"]),
        ("meteo_station", 2, ["meteo", "气象站"], 5, ["p2003"]),
        ("meter", 3, ["meter", "电表"], 7, ["p8030-p8031"]),
        ("combiner_box", 4, [], 4, ["p5-3", "pa-b"]),
        ("transformer", 6, None, 6, []),
        ("inverter_legacy", 7, ["pv unit"], 1, ["p1"]),
    ]
    return spark.createDataFrame(rows, schemas.POINT_CATALOG)


@pytest.mark.parametrize("spec,ids", [
    ("p1", ["p1"]), ("p96-98", ["p96", "p97", "p98"]), ("p96-p98", ["p96", "p97", "p98"]),
    ("p5-3", []), ("pa-b", ["pa-b"]), ("p1-2-3", ["p1-2-3"]), ("p08-10", ["p8", "p9", "p10"]),
])
def test_expand_spec(spark, spec, ids):
    df = spark.createDataFrame([(spec,)], "spec string")
    assert df.select(C.expand_spec(F.col("spec")).alias("x")).first().x == ids


def test_catalog_points_and_chunks(spark):
    cat = catalog(spark)
    pts = {r.device_class: (r.points, r.n_points) for r in C.catalog_points(cat).collect()}
    assert pts["inverter"] == (["p1", "p96", "p97", "p98"], 4)
    assert pts["combiner_box"] == (["pa-b"], 1)
    assert pts["transformer"] == ([], 0)
    chunks = C.chunk_points(C.catalog_points(cat), max_points=3).filter("device_class = 'inverter'")
    got = sorted((r.point_chunk, r.chunk_points, r.points_csv) for r in chunks.collect())
    assert got == [(0, ["p1", "p96", "p97"], "p1,p96,p97"), (1, ["p98"], "p98")]
    codes = {r.device_type: r.device_class for r in C.resolve_type_code(cat).collect()}
    assert codes[1] == "inverter" and codes[5] == "meteo_station"


def devices(spark, rows):
    return spark.createDataFrame(rows, "device_ps_key string, ps_id string, type_name string, device_type int")


def test_classify(spark):
    rows = [("a", "1", "String INVERTER", 7), ("b", "1", "逆变器", 7), ("c", "1", "Inverter Meter", 7),
            ("d", "1", "Meteo Meter", 7), ("e", "1", "气象站", 7), ("f", "1", "电表", 1),
            ("g", "1", "Pyranometer", 5), ("h", "1", "Weather Station", 5), ("i", "1", None, 1),
            ("j", "1", "Data Logger", 9), ("k", "1", "transformer", 9)]
    got = {r.device_ps_key: (r.device_class, r.method)
           for r in D.classify(devices(spark, rows), catalog(spark)).collect()}
    assert got == {
        "a": ("inverter", "keyword"), "b": ("inverter", "keyword"), "c": ("inverter", "keyword"),
        "d": ("meteo_station", "keyword"), "e": ("meteo_station", "keyword"),
        "f": ("meter", "keyword"), "g": ("meter", "keyword"), "h": ("meteo_station", "code"),
        "i": ("inverter", "code"), "j": ("unknown", "none"), "k": ("transformer", "name"),
    }
    meas = {r.device_ps_key: (r.measurable, r.reason) for r in D.measurable(
        D.classify(devices(spark, rows), catalog(spark)), C.catalog_points(catalog(spark))).collect()}
    assert meas["j"] == (False, "unknown_class") and meas["k"] == (False, "no_points")
    assert meas["a"] == (True, None)


def runs(spark, rows):
    return spark.createDataFrame(rows, "run_id string, ps_ids string, device_types string")


def test_station_and_type_filters(spark):
    devs = devices(spark, [("m", "10", "Smart Meter", 7), ("l", "10", "Data Logger", 9),
                           ("x", "20", "Inverter", 1), ("n", None, "Inverter", 1)])
    r = runs(spark, [("all", None, None), ("blank", " ,\t, ", ""), ("s10", " 10 ,\t30", None),
                     ("meter1", None, " METER "), ("meter2", "10", "smart meter"),
                     ("smart", None, "smart"), ("logger", None, "data logger")])
    sel = D.filter_by_station(devs, r)
    by_run = {}
    for row in sel.collect():
        by_run.setdefault(row.run_id, set()).add(row.device_ps_key)
    assert by_run["all"] == {"m", "l", "x", "n"} and by_run["blank"] == {"m", "l", "x", "n"}
    assert by_run["s10"] == {"m", "l"}
    classified = D.classify(devs, catalog(spark)).select("device_ps_key", "device_class", "type_name")
    kept = D.filter_by_device_type(sel.join(classified, "device_ps_key"), r)
    kept_by = {}
    for row in kept.collect():
        kept_by.setdefault(row.run_id, set()).add(row.device_ps_key)
    assert kept_by["meter1"] == {"m"} and kept_by["meter2"] == {"m"}
    assert "smart" not in kept_by and kept_by["logger"] == {"l"}


def test_key_chunks(spark):
    keys = [f"k{i:03d}" for i in range(101)]
    groups = spark.createDataFrame([("r", "1", "inverter", keys)],
                                   "run_id string, ps_id string, device_class string, device_keys array<string>")
    groups = groups.withColumn("n_devices", F.size("device_keys"))
    got = sorted((r.key_chunk, r.n_keys, r.chunk_keys[0]) for r in D.chunk_device_keys(groups).collect())
    assert got == [(0, 50, "k000"), (1, 50, "k050"), (2, 1, "k100")]


def test_chunks_without_group_lists_match(spark):
    rows = [("r", str(s), "inverter", f"{s}_{i:03d}") for s in (1, 2) for i in range(0, 130, 1 + s)]
    rows += rows[:5]
    kept = spark.createDataFrame(rows, "run_id string, ps_id string, device_class string, device_ps_key string")
    direct = sorted(tuple(r) for r in D.chunk_selected_keys(kept, 7).collect())
    via_groups = sorted(tuple(r) for r in D.chunk_device_keys(D.group_devices(kept), 7).collect())
    assert direct == via_groups and len(direct) > 4


def test_long_ranges_are_expanded(spark):
    catalog = spark.createDataFrame([("c", 1, None, 1, ["p1-1000002", "p7-p9", "p3-1", "pa-b", "x"])], schemas.POINT_CATALOG)
    ids = C.expand_point_ranges(catalog)
    assert ids.filter("spec_pos = 0").agg(F.count("*"), F.max("point_pos")).first()[:] == (1_000_002, 1_000_001)
    assert ids.filter("point_id = 'p1000002'").first().point_pos == 1_000_001
    assert [r.point_id for r in ids.filter("spec_pos > 0").orderBy("spec_pos", "point_pos").collect()] == ["p7", "p8", "p9", "pa-b", "x"]
    assert C.catalog_points(catalog).first().n_points == 1_000_007
