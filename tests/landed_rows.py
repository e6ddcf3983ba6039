"""Rows of landed minute-data responses, made up for the tests."""

import datetime as dt
import json

from solarmeld import schemas

FETCHED = dt.datetime(2025, 10, 24, 1, 0, tzinfo=dt.timezone.utc)


def response_row(response_id, body, run_id="r1", ps_id=1, attempt=1, request=None,
                 fetched_at=FETCHED, error=None):
    """A landed minute-data response row; bodies given as dicts are encoded."""
    if isinstance(body, (dict, list)):
        body = json.dumps(body)
    if request is None:
        request = json.dumps({"ps_key_list": ["A"], "points": "p1,p2",
                              "start_time_stamp": "20251021000000",
                              "end_time_stamp": "20251021005959", "minute_interval": 5})
    return (response_id, run_id, ps_id, attempt, request, fetched_at, 200, body, error)


def responses_df(spark, rows):
    return spark.createDataFrame(rows, schemas.MINUTE_RESPONSES)


def ok_body(data):
    return {"result_code": "1", "result_msg": "success", "result_data": data}
