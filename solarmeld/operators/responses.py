"""Minute-data responses: status routing, unnesting, record checks, points.

All steps are narrow (no shuffle) and work on batch and streaming frames
alike.  Each landed body is parsed once into a VARIANT; later steps read
fields out of the binary variant without re-parsing text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solarmeld.functions import jsonfields as J
from solarmeld.functions.timeparse import compact_stamp

RESPONSE_META = ["response_id", "run_id", "ps_id", "attempt", "fetched_at"]
# Columns carried from a response down to its long reading rows when present.
# The request text is deliberately not carried: it is long, and the few
# reports that need part of it derive that part per response first.
CARRY = ("run_id", "ps_id", "start_day", "end_day", "slice_start", "requested")
FRAGMENT_CHARS = 200

# Response statuses, in the order they are tested.
TRANSPORT_ERROR = "transport_error"
BAD_JSON = "bad_json"
BAD_PAYLOAD = "bad_payload"
OK = "ok"
TOKEN_EXPIRED = "token_expired"
API_ERROR = "api_error"

# Envelope result codes: success and expired session token.
CODE_SUCCESS = "1"
CODE_TOKEN_EXPIRED = "30001"

# Record reject reasons.
NOT_A_LIST = "not_a_list"
NOT_AN_OBJECT = "not_an_object"
MISSING_DEVICE_KEY = "missing_device_key"
MISSING_TIMESTAMP = "missing_timestamp"
BAD_TIMESTAMP = "bad_timestamp"

# Record fields that are never points: the stamp (any case) and two names
# that would collide with the reading key.
STAMP_FIELD = "time_stamp"
KEY_FIELDS = ("timestamp", "device_ps_key")


def route(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Give every landed response one status.

    Adds ``status``, ``result_code`` and ``result_data`` (the payload object
    as ``map<string, variant>``, NULL unless the status is 'ok').  Row count
    is unchanged; repeated landings are not collapsed here.  The body is
    parsed once, and the envelope fields are read from the parsed variant
    once each.
    """
    base = [c for c in RESPONSE_META + ["request", "body", "error"] + list(keep)
            if c in responses.columns]
    parsed = responses.select(*base, J.parse_object(F.col("body")).alias("_doc"))
    doc = F.col("_doc")
    read = J.evaluate_once(
        parsed, base,
        _parsed=doc.isNotNull(),
        result_code=J.result_code(doc),
        _payload_present=J.field(doc, "result_data").isNotNull(),
        _payload=J.as_object(doc, "$.result_data"))
    code = F.col("result_code")
    status = (
        F.when(F.col("error").isNotNull() | F.col("body").isNull(), TRANSPORT_ERROR)
        .when(~F.col("_parsed"), BAD_JSON)
        .when(code == CODE_SUCCESS,
              F.when(F.col("_payload_present") & F.col("_payload").isNull(), BAD_PAYLOAD)
              .otherwise(OK))
        .when(code == CODE_TOKEN_EXPIRED, TOKEN_EXPIRED)
        .otherwise(API_ERROR)
    )
    with_status = read.select("*", status.alias("status"))
    return with_status.select(
        *base, "status", "result_code",
        F.when(F.col("status") == OK, F.col("_payload")).alias("result_data"))


def entries(routed: DataFrame) -> DataFrame:
    """One row per (accepted response, device key) of ``result_data``.

    ``records`` is the device's value as an array, NULL when it is not one.
    Only accepted responses carry a ``result_data`` map, so no status
    filter is needed; the outer explode keeps Catalyst from inferring a
    filter on the map that it would push below the parse.
    """
    internal = {"status", "result_code", "result_data", "body", "error"}
    meta = [c for c in routed.columns if c not in internal]
    exploded = (routed.select(*meta, F.explode_outer("result_data").alias("device_ps_key", "_entry"))
                .filter(F.col("_entry").isNotNull()))
    return J.evaluate_once(exploded, meta + ["device_ps_key", "_entry"],
                           records=J.as_array(F.col("_entry")))


def records(device_entries: DataFrame) -> DataFrame:
    """One row per array element, with its checks.

    Adds ``record_pos`` (0-based), ``record`` (variant), ``fields`` (the
    object as a map from name to text, NULL when the element is not an object),
    ``stamp_text``, ``timestamp`` and ``reason`` (NULL for a valid record).
    """
    meta = [c for c in device_entries.columns if c not in ("_entry", "records")]
    exploded = (device_entries.select(*meta, F.posexplode_outer("records").alias("record_pos", "record"))
                .filter(F.col("record_pos").isNotNull()))
    with_fields = J.evaluate_once(exploded, meta + ["record_pos", "record"],
                                  fields=J.as_texts(F.col("record")))
    stamp = F.try_element_at(F.col("fields"), F.lit(STAMP_FIELD))
    checked = J.evaluate_once(with_fields, meta + ["record_pos", "record", "fields"],
                              stamp_text=stamp, timestamp=compact_stamp(stamp))
    reason = (
        F.when(F.col("fields").isNull(), NOT_AN_OBJECT)
        .when(F.col("device_ps_key") == "", MISSING_DEVICE_KEY)
        .when(F.col("stamp_text").isNull() | (F.col("stamp_text") == ""), MISSING_TIMESTAMP)
        .when(F.col("timestamp").isNull(), BAD_TIMESTAMP)
    )
    return checked.select("*", reason.alias("reason"))


def with_request_parts(responses: DataFrame) -> DataFrame:
    """Add, per response, what reports need from its request text.

    ``slice_start``: the request's start stamp floored to the hour;
    ``requested``: the requested point ids.  Derived once per response so
    the long request text never travels with exploded rows.
    """
    from solarmeld.functions.timeparse import floor_minutes
    req = F.try_parse_json("request")
    start = compact_stamp(J.as_text(req, "$.start_time_stamp"))
    return responses.select(
        "*", floor_minutes(start, 60).alias("slice_start"),
        F.split(J.as_text(req, "$.points"), ",").alias("requested"))


def record_rejects(device_entries: DataFrame, checked: DataFrame) -> DataFrame:
    """Device entries that are not lists and records that fail a check."""
    not_list = device_entries.filter(F.col("records").isNull()).select(
        "response_id", "run_id", "device_ps_key",
        F.lit(None).cast("int").alias("record_pos"),
        F.lit(NOT_A_LIST).alias("reason"),
        F.left(F.to_json("_entry"), F.lit(FRAGMENT_CHARS)).alias("fragment"),
    )
    bad = checked.filter(F.col("reason").isNotNull()).select(
        "response_id", "run_id", "device_ps_key", "record_pos", "reason",
        F.left(F.to_json("record"), F.lit(FRAGMENT_CHARS)).alias("fragment"),
    )
    return not_list.unionByName(bad)


def point_fields(fields: Column) -> Column:
    """The record fields that are points.

    Most names are shorter than any other field's, so their length tells.
    """
    shortest = min(map(len, (STAMP_FIELD, *KEY_FIELDS)))
    return F.map_filter(
        fields,
        lambda k, v: (F.length(k) < shortest) | ((F.lower(k) != STAMP_FIELD) & ~k.isin(*KEY_FIELDS)))


def response_facts(routed: DataFrame) -> DataFrame:
    """Packed records, rejects and statuses in one frame, so that bodies are read once for all.

    Valid records have ``points``.  Others, and device entries that are not
    lists, have a ``reason`` and the other columns of ``record_rejects``.  The
    first row of each response, which may have neither, has the rest of its
    status in ``answer``.
    """
    answer = F.struct("attempt", "ps_id", "request", "status", "result_code", _fragment().alias("fragment"))
    extra = [c for c in CARRY if c in routed.columns]
    meta = ["response_id", "fetched_at", *extra]
    exploded = routed.select(*meta, answer.alias("_answer"), F.posexplode_outer("result_data").alias("_place", "device_ps_key", "_entry"))
    meta += ["_answer", "_place", "device_ps_key"]
    listed = J.evaluate_once(exploded, [*meta, "_entry"], records=J.as_array(F.col("_entry")))
    # What is not a list passes as its own only record, and so does a missing or empty one, to keep its row.
    every = records(listed.select(
        *meta, F.col("records").isNotNull().alias("_is_list"),
        (F.col("_entry").isNull() | F.coalesce(F.size("records") == 0, F.lit(False))).alias("_is_empty"),
        F.when(F.size("records") > 0, F.col("records")).otherwise(F.array("_entry")).alias("records")))
    reason = F.when(~F.col("_is_empty"), F.when(F.col("_is_list"), F.col("reason")).otherwise(NOT_A_LIST))
    is_first = (F.coalesce("_place", F.lit(0)) == 0) & (F.col("record_pos") == 0)
    return every.select(
        "device_ps_key", "timestamp", F.to_date("timestamp").alias("reading_date"), "fetched_at", "response_id",
        F.when(F.col("_is_list"), F.col("record_pos")).alias("record_pos"), *extra,
        F.when(~F.col("_is_empty") & reason.isNull(), point_fields(F.col("fields"))).alias("points"), reason.alias("reason"),
        F.when(reason.isNotNull(), F.left(F.to_json("record"), F.lit(FRAGMENT_CHARS))).alias("fragment"),
        F.when(is_first, F.col("_answer")).alias("answer"))


def pack_points(valid: DataFrame) -> DataFrame:
    """Each record with its date and one map from point to value text.

    Carries the version (``fetched_at``, ``response_id``, ``record_pos``)
    that orders replays, plus ``run_id`` and ``ps_id`` of the response.
    """
    extra = [c for c in CARRY if c in valid.columns]
    return valid.select(
        "device_ps_key", "timestamp", F.to_date("timestamp").alias("reading_date"),
        "fetched_at", "response_id", "record_pos", *extra,
        point_fields(F.col("fields")).alias("points"))


def unpack_points(packed: DataFrame) -> DataFrame:
    """Long rows of packed records; one without points gives a row with NULL point."""
    rest = [c for c in packed.columns if c not in ("device_ps_key", "timestamp", "points", "reading_date")]
    long = packed.select("device_ps_key", "timestamp", "reading_date", *rest,
                         F.explode_outer("points").alias("point_id", "value_text"))
    return long.select("device_ps_key", "timestamp", "point_id", J.number_from_text(F.col("value_text")).alias("value"),
                       "value_text", "reading_date", *rest)


def explode_points(valid: DataFrame) -> DataFrame:
    """Long rows: one per device, timestamp and returned point field.

    A valid record without point fields keeps one row with NULL point.
    Carries the version (``fetched_at``, ``response_id``, ``record_pos``)
    that orders replays, plus ``run_id`` and ``ps_id`` of the response.
    """
    extra = [c for c in CARRY if c in valid.columns]
    long = valid.select(
        "device_ps_key", "timestamp", "fetched_at", "response_id", "record_pos", *extra,
        F.explode_outer(point_fields(F.col("fields"))).alias("point_id", "value_text"),
    )
    return long.select(
        "device_ps_key", "timestamp", "point_id",
        J.number_from_text(F.col("value_text")).alias("value"),
        "value_text",
        F.to_date("timestamp").alias("reading_date"),
        "fetched_at", "response_id", "record_pos", *extra,
    )


def valid_records(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNull())


def readings_from(responses: DataFrame) -> DataFrame:
    """Landed responses to long reading rows (route, unnest, check, explode)."""
    return explode_points(valid_records(records(entries(route(responses)))))


def _fragment() -> Column:
    return F.left(F.coalesce("error", "body"), F.lit(FRAGMENT_CHARS))


def response_statuses(responses: DataFrame) -> DataFrame:
    """One row per distinct ``response_id`` with its status.

    Only narrow columns cross the shuffle: the body is parsed map-side and
    repeated landings collapse in the partial aggregation before exchange.
    """
    routed = route(responses)
    return routed.select(
        *RESPONSE_META, "request", "status", "result_code",
        _fragment().alias("fragment"),
    ).dropDuplicates(["response_id"])


def attempt_outcomes(statuses: DataFrame) -> DataFrame:
    """Mark each response with whether it is the final attempt of its request.

    A request is a distinct (run_id, request) text; attempts are ordered by
    (attempt, fetched_at, response_id).  Input must hold each response once.
    """
    w = Window.partitionBy("run_id", "request").orderBy(
        F.col("attempt").desc(), F.col("fetched_at").desc(), F.col("response_id").desc())
    return statuses.withColumn("is_final", F.row_number().over(w) == 1)


def response_rejects(statuses: DataFrame) -> DataFrame:
    """Failed responses, except an expired-token attempt that was retried."""
    marked = attempt_outcomes(statuses)
    failed = marked.filter(
        (F.col("status") != OK)
        & ~((F.col("status") == TOKEN_EXPIRED) & ~F.col("is_final")))
    return failed.select(
        "run_id", "response_id",
        F.lit(None).cast("string").alias("device_ps_key"),
        F.lit(None).cast("int").alias("record_pos"),
        F.col("status").alias("reason"),
        "fragment",
    )
