"""Exactness of the checks on typed and landed text.  All texts are made up."""

import datetime as dt

import pytest
from landed_rows import ok_body, response_row, responses_df
from pyspark.sql import functions as F

from solarmeld.functions import jsonfields as J
from solarmeld.functions.timeparse import compact_stamp, user_date
from solarmeld.operators import devices as D
from solarmeld.operators import readings as RD
from solarmeld.operators.catalog import catalog_points


def each(spark, texts, column):
    """The column's value for each text, in order."""
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    return [r[0] for r in rows.orderBy("i").select(column(F.col("text"))).collect()]


def test_one_complete_json_object(spark):
    whole = ['{"a":1}', '\n {"a":{"b":[1]}} \n', "{}"]
    not_whole = ['{"a":1} {"b":2}', '{"a":1}}', '{"a":1', '[{"a":1}]', "1", "", '{"a":1},{"b":2}', '{"a":1}],[{"b":2}', None, '"x"']
    assert each(spark, whole + not_whole, lambda t: J.parse_object(t).isNotNull()) == [True] * 3 + [False] * 10


def test_a_repeated_field_keeps_its_last_value(spark, scratch):
    from solarmeld.plans.readings import explode_points
    body = '{"result_code":"1","result_data":{"A":[{"time_stamp":"20251021000500","p1":"1","p1":"2"}]}}'
    responses_df(spark, [response_row(1, body)]).write.parquet(f"{scratch}/minute_responses.parquet")
    assert [r.value for r in explode_points(spark, scratch).collect()] == [2.0]


def test_nothing_may_follow_a_number_stamp_or_date(spark):
    assert each(spark, ["12", "12\n", "-1.5e3", "1."], J.number_from_text) == [12.0, None, -1500.0, None]
    assert each(spark, ["20251002030405", "20251002030405\n"], compact_stamp) == [dt.datetime(2025, 10, 2, 3, 4, 5), None]
    assert each(spark, ["2025-10-02", "2025-10-02\n"], user_date) == [dt.date(2025, 10, 2), None]


def test_point_ranges_with_very_large_numbers(spark):
    big = "99999999999999999999"
    catalog = spark.createDataFrame([("c", [f"p{big}-5", f"p{big}-p100000000000000000001", "p3-p5", "p5-3", "pa-b", "p7"])],
                                    "device_class string, point_specs array<string>")
    assert catalog_points(catalog).first().points == [
        f"p{big}", "p100000000000000000000", "p100000000000000000001", "p3", "p4", "p5", "pa-b", "p7"]


def test_station_lists_take_text_as_it_is(spark):
    devices = spark.createDataFrame([("a", "10"), ("b", "20"), ("n", None)], "device_ps_key string, ps_id string")
    runs = spark.createDataFrame([("star", "*"), ("wide", " 10　, "), ("blank", "　"), ("none", None)],
                                 "run_id string, ps_ids string")
    got = sorted((r.run_id, r.device_ps_key) for r in D.filter_by_station(devices, runs).collect())
    assert got == [(run, key) for run in ("blank", "none") for key in "abn"] + [("wide", "a")]


def test_catalogs_of_any_size_classify(spark):
    catalog = spark.range(12_000).select(
        F.concat(F.lit("class"), "id").alias("device_class"), F.col("id").cast("int").alias("priority"),
        F.array(F.concat(F.lit("<"), "id", F.lit(">"))).alias("keywords"), F.col("id").cast("int").alias("device_type"))
    devices = spark.createDataFrame([("a", "X <11999> <7>", 1), ("b", "CLASS5", 1), ("c", "other", 9), ("d", None, None)],
                                    "device_ps_key string, type_name string, device_type int")
    got = {r.device_ps_key: (r.device_class, r.method) for r in D.classify(devices, catalog).collect()}
    assert got == {"a": ("class7", "keyword"), "b": ("class5", "name"), "c": ("class9", "code"), "d": ("unknown", "none")}


@pytest.mark.parametrize("minutes, start", [(7, (0, 7)), (1440, (0, 0)), (5, (0, 10))])
def test_any_interval_resamples(spark, minutes, start):
    at = dt.datetime(2025, 10, 2, 0, 13)
    rows = spark.createDataFrame([("A", at, "p1", 1.0, "1", at.date(), at, 1, 0)],
                                 "device_ps_key string, timestamp timestamp_ntz, point_id string, value double, value_text string, "
                                 "reading_date date, fetched_at timestamp, response_id long, record_pos int")
    assert RD.resample(rows, minutes).first().bucket_start == dt.datetime(2025, 10, 2, *start)


def test_repeated_landings_collapse(spark, scratch):
    from solarmeld.plans.readings import distinct_responses
    rows = [response_row(i, ok_body({"A": []})) for i in (1, 2, 2, 3, 3, 3)]
    responses_df(spark, rows).write.parquet(f"{scratch}/minute_responses.parquet")
    assert sorted(r.response_id for r in distinct_responses(spark, scratch).collect()) == [1, 2, 3]
