"""Routing, unnesting and record checks of minute-data responses.

All bodies here are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from landed_rows import ok_body, response_row, responses_df
from solarmeld.operators import responses as R


def statuses(spark, rows):
    got = R.response_statuses(responses_df(spark, rows)).collect()
    return {r.response_id: (r.status, r.result_code) for r in got}


def test_route_statuses(spark):
    rows = [
        response_row(1, ok_body({"A": []})),
        response_row(2, {"result_code": 1, "result_data": {}}),
        response_row(3, {"result_code": "30001", "result_msg": "token expired"}),
        response_row(4, {"result_code": "E00003"}),
        response_row(5, None, error="ReadTimeout"),
        response_row(6, '{"result_code": "1", "result_data": {"A": [1'),
        response_row(7, '{"result_code": "1"} trailing'),
        response_row(8, {"result_code": "1", "result_data": None}),
        response_row(9, {"result_code": "1", "result_data": "oops"}),
        response_row(10, {"result_code": "1"}),
        response_row(11, "[1, 2]"),
        response_row(12, {"result_msg": "no code"}),
        response_row(1, ok_body({"A": []})),
    ]
    got = statuses(spark, rows)
    assert got == {
        1: ("ok", "1"), 2: ("ok", "1"), 3: ("token_expired", "30001"),
        4: ("api_error", "E00003"), 5: ("transport_error", None), 6: ("bad_json", None),
        7: ("bad_json", None), 8: ("bad_payload", "1"), 9: ("bad_payload", "1"),
        10: ("ok", "1"), 11: ("bad_json", None), 12: ("api_error", None),
    }


def checked_rows(spark, data):
    df = responses_df(spark, [response_row(1, ok_body(data))])
    ents = R.entries(R.route(df))
    checked = R.records(ents)
    rejects = R.record_rejects(ents, checked).collect()
    valid = R.valid_records(checked)
    return ents, checked, rejects, valid


def test_record_checks(spark):
    data = {
        "A": [
            {"time_stamp": "20251021000000", "p1": "12.50"},
            7,
            {"p1": "1"},
            {"time_stamp": "", "p1": "1"},
            {"TIME_STAMP": "20251021000500"},
            {"time_stamp": "20240230000000"},
            {"time_stamp": "20240101240000"},
            {"time_stamp": "20240101000060"},
            {"time_stamp": "202401011200"},
            {"time_stamp": 20251021001000, "p1": 3},
            {"time_stamp": None},
        ],
        "B": "oops",
        "C": [],
        "": [{"time_stamp": "20251021000000"}],
    }
    _, checked, rejects, valid = checked_rows(spark, data)
    reasons = {(r.device_ps_key, r.record_pos): r.reason for r in rejects}
    assert reasons == {
        ("A", 1): "not_an_object", ("A", 2): "missing_timestamp", ("A", 3): "missing_timestamp",
        ("A", 4): "missing_timestamp", ("A", 5): "bad_timestamp", ("A", 6): "bad_timestamp",
        ("A", 7): "bad_timestamp", ("A", 8): "bad_timestamp", ("A", 10): "missing_timestamp",
        ("B", None): "not_a_list", ("", 0): "missing_device_key",
    }
    good = {(r.device_ps_key, r.record_pos): r.timestamp for r in valid.collect()}
    assert good == {("A", 0): dt.datetime(2025, 10, 21, 0, 0),
                    ("A", 9): dt.datetime(2025, 10, 21, 0, 10)}
    # Every element is either valid or rejected, never both.
    elements = checked.count()
    assert elements == len([k for k in reasons if k[1] is not None]) + len(good)


def test_explode_points(spark):
    data = {"A": [
        {"time_stamp": "20251021000000", "p1": "12.50", "p2": "--", "p3": None,
         "p9999": 4, "timestamp": "x", "device_ps_key": "y", "Time_Stamp": "z", "p4": ""},
        {"time_stamp": "20251021000500"},
        {"time_stamp": "20251021000500"},
    ]}
    _, _, _, valid = checked_rows(spark, data)
    rows = R.explode_points(valid).select("record_pos", "point_id", "value", "value_text").collect()
    got = sorted((r.record_pos, r.point_id, r.value, r.value_text) for r in rows
                 if r.point_id is not None)
    assert got == [(0, "p1", 12.5, "12.50"), (0, "p2", None, "--"), (0, "p3", None, None),
                   (0, "p4", None, ""), (0, "p9999", 4.0, "4")]
    empty = [(r.record_pos, r.value) for r in rows if r.point_id is None]
    assert sorted(empty) == [(1, None), (2, None)]


def test_compact_stamp_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        _, _, _, valid = checked_rows(spark, {"A": [{"time_stamp": "20240310023000"}]})
        assert [r.timestamp for r in valid.collect()] == [dt.datetime(2024, 3, 10, 2, 30)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_retried_expired_token_is_not_a_reject(spark):
    req = '{"ps_key_list":["A"],"points":"p1"}'
    rows = [
        response_row(1, {"result_code": "30001"}, request=req, attempt=1),
        response_row(2, ok_body({}), request=req, attempt=2),
        response_row(3, {"result_code": "30001"}, request="other", attempt=1),
        response_row(4, {"result_code": "30001"}, request="third", attempt=1),
        response_row(5, {"result_code": "30001"}, request="third", attempt=2),
    ]
    statuses = R.response_statuses(responses_df(spark, rows))
    got = sorted((r.response_id, r.reason) for r in R.response_rejects(statuses).collect())
    assert got == [(3, "token_expired"), (5, "token_expired")]


def test_parse_runs_once_per_response(spark):
    df = responses_df(spark, [response_row(1, ok_body({"A": [{"time_stamp": "20251021000000"}]}))])
    plan = R.readings_from(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert R.readings_from(df).filter(F.col("point_id").isNull()).count() == 1


def test_facts_hold_the_same_records_rejects_and_statuses(spark):
    """Made-up bodies: devices without records, with bad ones, with none at all, and a failed response."""
    record = {"time_stamp": "20251001080000", "p1": "2.5", "p2": None, "timestamp": "x", "Time_Stamp": "y", "p3": {"a": 1}}
    rows = [response_row(1, ok_body({"A": [], "B": [record, None, 7, {"p1": "1"}], "C": "text", "D": None})),
            response_row(2, ok_body({})), response_row(3, {"result_code": "30001"}), response_row(4, ok_body({"A": []}))]
    routed = R.route(responses_df(spark, rows))
    ents = R.entries(routed)
    checked = R.records(ents)
    facts = R.response_facts(routed)
    lines = lambda df: sorted(map(str, df.collect()))

    packed = R.pack_points(R.valid_records(checked))
    assert lines(facts.filter("points IS NOT NULL").select(packed.columns)) == lines(packed) != []
    rejects = R.record_rejects(ents, checked)
    assert lines(facts.filter("reason IS NOT NULL").select(rejects.columns)) == lines(rejects) != []
    statuses = R.response_statuses(responses_df(spark, rows))
    found = facts.filter("answer IS NOT NULL").select("response_id", "run_id", "fetched_at", "answer.*")
    assert lines(found.select(statuses.columns)) == lines(statuses) and found.count() == 4
